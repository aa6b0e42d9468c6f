"""Corpus operators against plain Python versions, on small rows made here."""

from __future__ import annotations

import itertools
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ragloom.llm import near_duplicates
from ragloom.llm.decontaminate import drop_contaminated, find_benchmark_text
from ragloom.llm.language_crf import _features, detect_languages, in_pieces
from ragloom.llm.license_scan import Templates, find_licenses, known_templates, scan
from ragloom.llm.maxent_lm import _add_up, score_texts
from ragloom.llm.mixing import repeat_to_rates, tempered_rates
from ragloom.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from ragloom.llm.packed_tokens import pack_ids, read_documents, unpack_ids, write_tokens
from ragloom.llm.quality_votes import drop_low_quality, judge_quality
from ragloom.llm.severity import grade_toxicity
from ragloom.llm.shard_table import assign_shards, lookup_table
from ragloom.llm.words import words_of

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, score string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")
RNG = random.Random(5)
VOCABULARY = ["".join(RNG.choices("abcdefgh", k=RNG.randint(2, 7))) for _ in range(300)]


def words(n: int, seed: int) -> list[str]:
    return random.Random(seed).choices(VOCABULARY, k=n)


def table(spark, texts, first: int = 0):
    rows = [(i + first, t, "en", f"s{i % 3}" if i % 7 else None, len(t or ""), "x", None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


ODD = [None, "", "  \n\t ", "one", "One two", "a b c d", "é ü ß 漢字 end", "x" * 50_000, "1 2 3 | %% !!"]


def test_groups_equal_brute_force(spark):
    texts = list(ODD)
    for k in range(12):
        base = words(120, k)
        texts.append(" ".join(base))
        for change in range(6):
            copy = list(base)
            for at in random.Random(100 * k + change).sample(range(120), change):
                copy[at] = f"new{k}{change}"
            texts.append(" ".join(copy).upper() if change == 0 else " ".join(copy))
    sets = []
    for t in texts:
        w = [x.lower() for x in WORD.findall(t or "")]
        sets.append({tuple(w[i:i + 4]) for i in range(max(1, len(w) - 3))} if w else set())
    root = list(range(len(texts)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, j in itertools.combinations(range(len(texts)), 2):
        if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
            a, b = find(i), find(j)
            root[max(a, b)] = min(a, b)
    docs = table(spark, texts)
    got = {r.doc_id: r for r in near_duplicate_groups(docs, shingle_words=4).collect()}
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in got.items()} == \
        {i: (len(sets[i]), find(i), find(i) == i) for i in range(len(texts))}
    left = drop_near_duplicates(docs, shingle_words=4)
    assert left.columns == docs.columns
    assert {r.doc_id for r in left.collect()} == {i for i in range(len(texts)) if find(i) == i}


def test_outliers_of_a_large_bucket_find_each_other(spark):
    base, rng = words(400, 5), random.Random(6)

    def edited(places):
        return " ".join(f"new{p}" if p in places else w for p, w in enumerate(base))

    texts = [edited(rng.sample(range(400), rng.randint(0, 3))) for _ in range(150)]
    for _ in range(60):  # pairs close to each other, far from everything else
        places = rng.sample(range(400), 13)
        texts += [edited(places[1:]), edited(places[:-1])]
    sets = [{tuple(t.split()[i:i + 5]) for i in range(396)} for t in texts]
    group = list(range(len(texts)))
    for i, j in itertools.combinations(range(len(texts)), 2):
        both = len(sets[i] & sets[j])
        if 100 * both >= 80 * (len(sets[i]) + len(sets[j]) - both) and group[i] != group[j]:
            low, high = sorted((group[i], group[j]))
            group = [low if g == high else g for g in group]
    assert len(set(group)) > 20
    got = {r.doc_id: r.component_id for r in near_duplicate_groups(table(spark, texts)).collect()}
    assert got == dict(enumerate(group))


def test_tiles_of_a_neighbourhood_cover_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "TILE_SHINGLES", 40)
    rows = [(0, i, i, 5) for i in range(40)]
    members = spark.createDataFrame(rows, "main long, id long, group long, n_shingles long")
    sets = spark.createDataFrame([(i, [100 * (i % 10) + k for k in range(4)] + [5000 + i % 10 * (i % 3)])
                                  for i in range(40)], "id long, shingles array<long>")
    held = {r.id: set(r.shingles) for r in sets.collect()}
    links = near_duplicates._links_of_outliers(members, sets, 0.6)
    assert {tuple(sorted(r)) for r in links.collect()} == \
        {(i, j) for i, j in itertools.combinations(range(40), 2)
         if 100 * len(held[i] & held[j]) >= 60 * len(held[i] | held[j])}


@pytest.mark.parametrize("part_bytes", [60, 512 << 10])
def test_benchmark_hits_equal_brute_force(spark, part_bytes):
    items = [(1, " ".join(words(30, 1))), (2, "Short, question?"), (3, None), (4, " ".join(words(13, 4)))]
    quoted = items[0][1].split()[5:25]
    texts = ODD + [" ".join(words(40, 9) + quoted + words(100, 8)), "A short   QUESTION; here", items[3][1].title() + "!",
                   " ".join(quoted[:12])]
    plain = lambda t: re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    want = {}
    for i, t in enumerate(texts):
        w, hit, ids = plain(t), set(), set()
        for item, text in items:
            v = plain(text)
            for window in {tuple(v[k:k + 13]) for k in range(max(1, len(v) - 12))} if v else ():
                for at in range(len(w) - len(window) + 1):
                    if tuple(w[at:at + len(window)]) == window:
                        hit.update(range(at, at + len(window)))
                        ids.add(str(item))
        want[i] = (len(w), len(hit), sorted(ids), bool(hit) and 20 * len(hit) >= len(w))
    docs, bench = table(spark, texts), spark.createDataFrame(items, "item_id long, text string")
    rows = find_benchmark_text(docs, bench, part_bytes=part_bytes).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r.item_ids, r.contaminated) for r in rows} == want
    for r in rows:
        assert sum(len(plain(texts[r.doc_id][s.start:s.end])) for s in r.spans) == r.n_hit
    assert {r.doc_id for r in drop_contaminated(docs, bench, part_bytes=part_bytes).collect()} == {i for i in want if not want[i][3]}


def test_token_files_round_trip(spark, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ODD + ["It's <|endoftext|> Fine. end.", *(" ".join(words(50, i)) for i in range(20))]
    write_tokens(table(spark, texts).repartition(4), str(tmp_path / "tokens"), path, end_id=2)
    rows = sorted(read_documents(spark, str(tmp_path / "tokens")).collect())
    start, tokenizer = 0, Tokenizer.from_file(path)
    for r, text in zip(rows, texts, strict=True):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


@pytest.mark.parametrize("width", [1, 7, 8, 13, 16, 17, 32])
def test_any_range_of_packed_ids_reads_back(width):
    ids = np.random.default_rng(width).integers(0, 2 ** width, 101).astype(np.uint32)
    packed = pack_ids(ids, width)
    assert len(packed) == -(-101 * width // 8)
    for lo, hi in [(0, 101), (3, 4), (50, 50), (17, 99)]:
        assert (unpack_ids(packed, width, lo, hi) == ids[lo:hi]).all()


def test_quality_counts_and_verdicts(spark):
    good = [" ".join(words(80, i)) + "." for i in range(60)]
    junk = [" | ".join(words(80, i)) for i in range(8)] + [" ".join(w.upper() + "!!" for w in words(80, i)) for i in range(8)]
    texts = ODD + good + junk + ["same line here\n" * 30]
    docs = table(spark, texts)
    rows = {r.doc_id: r for r in judge_quality(docs).collect()}
    for i, t in enumerate(texts):
        w = WORD.findall(t or "")
        lines = [x for x in (t or "").split("\n") if WORD.search(x)]
        at = {}
        for k in range(len(w) - 2):
            at.setdefault(tuple(w[k:k + 3]), []).append(k)
        repeated = {k + j for ks in at.values() if len(ks) > 1 for k in ks for j in range(3)}
        r = rows[i]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == \
            (len(w), sum(map(len, w)), len(lines) - len(set(lines)), len(repeated))
        assert r.n_symbols == len(re.findall(r"[#*$%&|<>]", t or ""))
    kept = {i for i, r in rows.items() if r.kept}
    assert kept == set(range(len(ODD), len(ODD) + len(good)))
    assert {r.doc_id for r in drop_low_quality(docs).collect()} == kept


def test_mix_reaches_rates_and_repeats_itself(spark):
    docs = table(spark, ["t"] * 6000).withColumn("source", F.when(F.col("doc_id") < 4000, "big").when(F.col("doc_id") < 5000, "mid"))
    rates = spark.createDataFrame([("big", 0.5), ("mid", 40.0), (None, 2.0), ("none", 3.0)], "source string, rate double")
    mixed = repeat_to_rates(docs, rates)
    sizes = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    for source, mean in [("big", 2000), ("mid", 40_000), (None, 2000)]:
        assert abs(sizes[source] - mean) < 5 * mean ** 0.5
    again = repeat_to_rates(docs.repartition(3), rates)
    assert mixed.exceptAll(again).count() == 0 and mixed.count() == again.count()
    shares = {r.source: r.rate for r in tempered_rates(docs).collect()}
    assert shares["big"] < 1 < shares["mid"] and set(shares) == {"big", "mid", None}


def test_shards_are_even_and_stable(spark):
    names = [f"n{i}" for i in range(10)]
    full, less = lookup_table(names), lookup_table(names[:-1])
    counts = [full.count(n) for n in names]
    assert max(counts) - min(counts) <= 1
    moved = sum(a != b for a, b in zip(full, less) if a != names[-1])
    assert moved < 0.1 * len(full)
    placed = assign_shards(table(spark, ODD * 40).withColumn("shard", F.lit("old")), names)
    assert placed.count() == len(ODD) * 40 and placed.columns.count("shard") == 1
    assert {r.shard for r in placed.collect()} <= set(names)


def test_licenses_are_found_in_place(spark):
    notice = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and" \
             " associated documentation files (the \"Software\"), to deal in the Software without restriction"
    texts = ODD + [" ".join(words(70, 3)) + " é\nReleased under the\nMIT license. " + " ".join(words(70, 4)),
                   " ".join(words(33, 3)) + "\n" + notice.upper() + "\n" + " ".join(words(70, 4)),
                   "Released under the full MIT License.", "Licensed under CC BY-NC 4.0."]
    rows = {r.doc_id: r for r in find_licenses(table(spark, texts)).collect()}
    found = {i - len(ODD): r.licenses for i, r in rows.items() if r.licenses}
    assert found == {0: ["MIT"], 1: ["MIT"], 3: ["CC-BY-NC-4.0"]}
    place = rows[len(ODD)].found[0]
    assert texts[len(ODD)][place.start:place.end] == "Released under the\nMIT license"


def test_language_model_beats_counts_on_unseen_texts(spark):
    # Made-up text in two "languages" whose words never mix.
    halves = [VOCABULARY[:150], VOCABULARY[150:]]
    texts = ODD + [" ".join(random.Random(i).choices(halves[i % 2], k=60)) for i in range(600)]
    rows = score_texts(table(spark, texts), F.col("doc_id") % 10 == 0).collect()
    assert len(rows) == len(texts)
    counts: dict[str, int] = {}
    split = [[*(w.lower() for w in WORD.findall(t or "")), "\0end"] for t in texts]
    for i, w in enumerate(split):
        for x in w if i % 10 else []:
            counts[x] = counts.get(x, 0) + 1
    total = sum(counts.values())
    for r in rows:
        w = split[r.doc_id]
        base = sum(np.log10((counts.get(x, 0) + 0.1) / (total + 0.1 * (len(counts) + 1))) for x in w)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(w), sum(x in counts for x in w), total)
        assert r.base_score == pytest.approx(base)
    unseen = [r for r in rows if r.held_out and r.n_tokens > 50]
    assert sum(r.score for r in unseen) > sum(r.base_score for r in unseen) + len(unseen)


def test_licenses_get_their_own_name():
    known = Templates(known_templates())
    gpl = "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General" \
          " Public License as published by the Free Software Foundation; either version 2 of the License, or (at your" \
          " option) any later version."
    texts = {"Licensed under the MIT License": {"MIT"}, gpl: {"GPL-2.0"}, "It is released under the ISC license.": {"ISC"},
             "Redistribution and use in source and binary forms, with or without modification, are permitted provided"
             " that the following conditions are met:": {"BSD-2-Clause", "BSD-3-Clause"}}
    texts |= {text: {name} for name, text in known_templates() if len(text) > 500}
    for (text, want), found in zip(texts.items(), scan(list(texts), known, 0.8), strict=True):
        assert {f["license"] for f in found} == want, text[:200]


def gain_of_right_word(spark, fillers: list[str], hints: list[str]) -> float:
    """How much likelier unseen texts are with the word that the one before it
    calls for. The made-up texts have 11 words, so it always stands at the same place."""
    def text(i: int, wrong: int = 0) -> str:
        own = random.Random(i)
        w, hint = own.choices(fillers, k=9), own.randrange(len(hints))
        return " ".join([*w[:5], hints[hint], ["left", "right"][(hint + wrong) % 2], *w[5:]])

    n, tried = 24_000, 200
    texts = [text(i) for i in range(n + tried)] + [text(i, 1) for i in range(n, n + tried)]
    rows = score_texts(table(spark, texts), F.col("doc_id") >= n).where("held_out").collect()
    return sum(r.score * (1 if r.doc_id < n + tried else -1) for r in rows) / tried


def test_language_model_learns_from_every_position(spark):
    assert gain_of_right_word(spark, VOCABULARY, VOCABULARY[:8]) > 0.2


@pytest.mark.parametrize("n", [1, 63, 64, 65, 9000])
def test_gradients_of_a_key_add_up(n):
    rng = np.random.default_rng(n)
    keys = np.concatenate([np.full(n, 65_535), rng.integers(0, 400, 2000), [7] * n])
    values, at = rng.random((50, 3)), rng.integers(0, 50, len(keys))
    want = np.zeros((65_536, 3))
    np.add.at(want, keys, values[at])
    found, sums = _add_up(keys, values, at)
    assert sorted(found.tolist()) == np.unique(keys).tolist()
    np.testing.assert_allclose(sums, want[found])


def test_every_letter_of_a_long_word_counts():
    plain = ["wartungsvertragsverlängerung", "设备维护记录显示泵的密封件已经磨损", "short one"]
    words, begins = in_pieces(words_of(plain))
    data = words.data.tobytes()
    pieces = [data[a:b].decode() for a, b in zip(words.starts, words.ends)]
    assert "".join(pieces) == "".join(plain).replace(" ", "") and begins.sum() == 4
    assert words.counts.sum() == len(pieces) and max(words.ends - words.starts) <= 11
    rows = lambda text: _features(w := in_pieces(words_of([text]))[0], np.arange(len(w.hashes)))
    for text in plain[:2]:
        for i in range(len(text)):
            changed = text[:i] + ("q" if text[i].isascii() else "图") + text[i + 1:]
            assert not np.array_equal(rows(text), rows(changed))


def test_languages_of_mixed_texts(spark):
    halves = [VOCABULARY[:150], VOCABULARY[150:]]
    texts = [" ".join(random.Random(i).choices(halves[i % 2], k=60)) for i in range(200)]
    docs = table(spark, texts).withColumn("lang", F.when(F.col("doc_id") % 2 == 0, "aa").otherwise("bb"))
    mixed = " ".join(halves[0][:40] + halves[1][:20])
    docs = docs.union(table(spark, [*ODD, mixed], first=1000))
    rows = {r.doc_id: r for r in detect_languages(docs, F.col("doc_id") < 150).collect()}
    assert all(rows[i].lang_pred == ("bb" if i % 2 else "aa") for i in range(150, 200))
    assert [rows[1000 + i].lang_pred for i in (0, 1, 2, 8)] == ["und"] * 4 and rows[1000].score == 0
    last = rows[1000 + len(ODD)]
    assert last.lang_pred == "aa" and [r.language for r in last.runs][:1] == ["aa"] and last.runs[-1].language == "bb"
    assert sum(r.n_words for r in last.runs) == 60


def test_toxic_texts_are_graded(spark):
    insults = ["rottenhead", "dungface", "mudbrain"]  # made up for this test

    def text(i: int) -> str:
        own = random.Random(i)
        return " ".join(words(60, i) + own.choices(insults, k=own.randint(1, 9)) * (i % 4 == 0))

    docs = table(spark, [text(i) for i in range(800)]).union(table(spark, ODD, first=2000))
    labels = docs.where("doc_id < 500").select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic"))
    rows = {r.doc_id: r for r in grade_toxicity(docs, labels).collect()}
    assert sum(rows[i].is_toxic == (i % 4 == 0) for i in range(500, 800)) >= 295
    assert not any(rows[2000 + i].is_toxic for i in range(len(ODD)))
    assert all(0 <= r.severity <= 3 for r in rows.values())


def test_rare_insults_count_however_many_labels(spark):
    # Made-up insults; each is in 15 of the toxic texts and in no other.
    def text(i: int) -> str:
        return " ".join([*words(20, i), f"{'abcdefghijklmnopqrstuvwxyz'[i // 2 % 20] * 3}wretch"][:20 + i % 2])

    docs = table(spark, [text(i) for i in range(700)])
    labels = docs.where("doc_id < 600").select("doc_id", (F.col("doc_id") % 2).cast("int").alias("toxic"))
    rows = grade_toxicity(docs, labels).where("doc_id >= 600").collect()
    assert all(r.is_toxic == (r.doc_id % 2 == 1) for r in rows)


@pytest.mark.parametrize("run", [
    near_duplicate_groups, judge_quality, drop_low_quality, drop_near_duplicates, find_licenses, tempered_rates,
    lambda d: score_texts(d, F.lit(False)), lambda d: detect_languages(d, F.lit(True)),
    lambda d: grade_toxicity(d, d.select("doc_id", F.lit(1).alias("toxic"))), lambda d: assign_shards(d, ["a"]),
    lambda d: find_benchmark_text(d, d.select(F.col("doc_id").alias("item_id"), "text")),
    lambda d: repeat_to_rates(d, tempered_rates(d)),
])
def test_empty_tables_give_empty_results(spark, run):
    assert run(table(spark, ["x"]).where("doc_id < 0")).count() == 0


def test_new_words_are_encoded_together(monkeypatch):
    from ragloom.llm.packed_tokens import WordEncoder
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as f:
        encoder = WordEncoder(f.read())
    sent, encode = [], encoder._encode
    monkeypatch.setattr(encoder, "_encode", lambda texts: sent.extend(texts) or encode(texts))
    texts = [" ".join(f"w{i}x{i * 7} a,b{i % 3}" for i in range(400)), "1,5 ， , é́ \x01 漢字", *map(str, ODD)]
    plain = Tokenizer.from_file(path)
    got = encoder(texts)
    assert [np.frombuffer(g, np.uint32).tolist() if g else [] for g in got] == \
        [plain.encode(t, add_special_tokens=False).ids for t in texts]
    assert len(sent) < 100
