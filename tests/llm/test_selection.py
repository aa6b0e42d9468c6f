"""Spelling variants, target-like draws and learned quality rules against plain
Python versions, on small rows made here."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ragloom.llm.checksums import crc32_ranges
from ragloom.llm.fm_index import WordIndex
from ragloom.llm.radix_rank import radix_rank
from ragloom.llm.resampling import draw_like_target, feature_buckets, rank_like_target
from ragloom.llm.rule_ensemble import STATISTICS, RuleEnsemble, score_quality, text_statistics
from ragloom.llm.spelling import spelling_variants

SCHEMA = "doc_id long, text string, lang string, n long, score string, rank string, word string, id string"
ODD = [None, "", "  \n\t ", "one", "One two", "é ü ß 漢字 end", "y" * 70_000, "1 2 3 | %% !!"]
PLAIN_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def table(spark, texts):
    """Documents with extra columns named like those of the results."""
    return spark.createDataFrame([(i, t, "en", 1, "x", "x", "x", "x") for i, t in enumerate(texts)], SCHEMA)


def lower(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_checksums_equal_zlib():
    data = np.frombuffer(random.Random(1).randbytes(5000), np.uint8)
    begin = np.array([0, 0, 7, 100, 1000, 4999, 5000])
    end = np.array([0, 5, 8, 163, 5000, 5000, 5000])
    start = np.arange(7)
    assert crc32_ranges(data, begin, end, start).tolist() == \
        [zlib.crc32(data[a:b], s) for a, b, s in zip(begin, end, start.tolist())]


@pytest.mark.parametrize("letters", ["ab", "abcdé漢"])
def test_every_near_word_is_found_once(letters):
    for seed in range(60):
        rng = random.Random(seed)
        words = sorted({"".join(rng.choices(letters, k=rng.randint(2, 9))) for _ in range(rng.choice([1, 5, 90]))})
        held = words[::2]
        found = []
        for backward in (False, True):
            query, word = WordIndex(held, backward).one_apart(words)
            found += [(words[q], held[w]) for q, w in zip(query, word)]
        assert sorted(found) == [(a, b) for a in words for b in held if near(a, b)]


@pytest.mark.parametrize("block_letters", [60, 1 << 19])
def test_spelling_variants_equal_brute_force(spark, block_letters):
    rng = random.Random(4)
    stems = ["".join(rng.choices("abé", k=rng.randint(4, 7))) for _ in range(60)]
    texts = [" ".join(rng.choices(stems, weights=range(1, 61), k=80)).title() for _ in range(12)] + ["y" * 900, None, "", "a1b 漢字"] * 3
    texts.append("lantern " * 12 + "lanterm " * 6 + "lamterm " * 3)  # a variant of a variant
    n = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", lower(t)))
    n = {w: k for w, k in n.items() if len(w) >= 5 and k >= 3}
    assert "y" * 900 in n
    close = {w: [v for v in n if near(w, v)] for w in n}
    form = {}
    for w, vs in close.items():
        best = min(vs, key=lambda v: (-n[v], v), default=None)
        form[w] = best if best and n[best] >= 2 * n[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    assert any(form[w] and root(w) != form[w] for w in n)
    got = {tuple(r) for r in spelling_variants(table(spark, texts), block_letters=block_letters).collect()}
    assert got == {(w, form[w], root(w), n[w], len(close[w]), n.get(form[w])) for w in n}


@pytest.mark.parametrize("low, high", [(0, 1), (-5, 5), (-3 * 10**9, 10**9), (-2**63, 2**63 - 1)])
def test_radix_rank_equals_sorting(spark, low, high):
    rng = random.Random(2)
    keys = [(rng.choice([low, high, rng.randint(low, high)]), i % 17) for i in range(500)]
    rows = spark.createDataFrame(keys, "a long, b long").repartition(7)
    got = [(r.a, r.b) for r in radix_rank(rows, ["a", "b"]).orderBy("rank").collect()]
    assert got == sorted(keys)
    assert [r.rank for r in radix_rank(rows, ["a"]).select("rank").orderBy("rank").collect()] == list(range(1, 501))


def test_equal_keys_are_numbered_once_each(spark):
    rows = spark.createDataFrame([(3,)] * 40, "a long").repartition(5)
    assert sorted(r.rank for r in radix_rank(rows, ["a"]).collect()) == list(range(1, 41))
    assert radix_rank(rows.where("a > 3"), ["a"]).count() == 0


def brute_ranks(texts, target, percent, min_words, longest, buckets, seed):
    def found(text):
        words = PLAIN_WORD.findall(lower(text))
        runs = [" ".join(words[i:i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1)]
        return len(words), [zlib.crc32(r.encode()) % buckets for r in runs]

    own, other = ([found(t) for t in group] for group in (texts, target))
    s, t = (Counter(b for _, bs in group for b in bs) for group in (own, other))
    gain = lambda b: math.floor(1000 * math.log(
        (t[b] + 1) * (s.total() + buckets) / ((s[b] + 1) * (t.total() + buckets))))
    rows = {}
    for i, (n_words, features) in enumerate(own):
        h = int(hashlib.sha256(f"{seed}:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain, features))
        rows[i] = [len(features), weight, weight + math.floor(-1000 * math.log(-math.log((h + .5) / 2**32))), None]
    able = sorted((-rows[i][2], i) for i, (n, _) in enumerate(own) if n >= min_words)
    for rank, (_, i) in enumerate(able[:percent * len(able) // 100], 1):
        rows[i][3] = rank
    return {i: tuple(r) for i, r in rows.items()}


@pytest.mark.parametrize("longest", [1, 3])
def test_target_like_ranks_equal_brute_force(spark, longest):
    rng = random.Random(3)
    vocabulary = ["Abc", "déf", "x1", "q'r", "and", "THE", "of"]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randint(1, 60))) for _ in range(60)] + ODD
    target = ["the THE of", None, "déf x1 and"]
    options = dict(percent=40, min_words=5, longest=longest, buckets=50, seed=9)
    docs = table(spark, texts)
    got = {r[0]: tuple(r)[1:] for r in rank_like_target(docs, table(spark, target), **options).collect()}
    want = brute_ranks(texts, target, **options)
    assert got == want
    drawn = draw_like_target(docs, table(spark, target), **options)
    assert drawn.columns == docs.columns
    assert {r.doc_id for r in drawn.collect()} == {i for i, r in want.items() if r[3]}


def test_features_do_not_cross_texts():
    bucket, text, n_words = feature_buckets(["a b", None, "c"], 2, 1000)
    assert sorted(text.tolist()) == [0, 0, 0, 2] and n_words.tolist() == [2, 0, 1]
    assert zlib.crc32(b"a b") % 1000 in bucket.tolist()


def test_statistics_of_a_text():
    s = dict(zip(STATISTICS, text_statistics(["", "A a a b!! $$\nx y\nx y\n", None])[:, 1]))
    assert s["words"] == 9 and s["marks"] == 2 / 9 and s["exclamations"] == 2 / 9
    assert s["doubled_words"] == 1 / 9 and s["distinct_words"] == 1 - 3 / 9
    assert s["repeated_lines"] == 1 / 3 and s["words_per_line"] == 3 and s["capitals"] == 1 / 8
    assert not text_statistics(["", None, " "]).any()


def test_rules_find_held_out_junk(spark):
    rng = random.Random(6)

    def text(i):
        words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(60)]
        junk = [lambda: " ".join(w + "$$" for w in words), lambda: " ".join([words[0]] * 60), lambda: " ".join(words).upper()]
        return junk[i % 3]() if i % 5 == 0 else " ".join(words)

    docs = table(spark, [text(i) for i in range(400)] + ODD)
    labels = spark.createDataFrame([(i, int(i % 5 != 0), "x") for i in range(300)] + [(None, 1, "x"), (3, None, "x")],
                                   "doc_id long, quality int, text string")
    rows = {r.doc_id: r for r in score_quality(docs, labels).collect()}
    assert len(rows) == 400 + len(ODD) and all(0 <= r.score <= 1 for r in rows.values())
    assert sum(rows[i].predicted == int(i % 5 != 0) for i in range(300, 400)) >= 97
    assert score_quality(docs, labels.where("quality = 1")).where("predicted = 0").count() == 0


def test_rule_expression(spark):
    rules = RuleEnsemble(1.0, {frozenset({("words", True, 5.0), ("marks", False, 0.5)}): -3.0})
    rows = spark.createDataFrame([(6.0, 0.1), (5.0, 0.1), (6.0, 0.6)], "words double, marks double")
    got = [r[0] for r in rows.select(rules.score()).collect()]
    assert got == pytest.approx([1 / (1 + math.exp(2)), 1 / (1 + math.exp(-1)), 1 / (1 + math.exp(-1))])


def test_empty_tables(spark):
    docs = table(spark, ["a b"]).where(F.lit(False))
    labels = spark.createDataFrame([], "doc_id long, quality int")
    for result in (spelling_variants(docs), rank_like_target(docs, docs), draw_like_target(docs, docs),
                   score_quality(docs, labels)):
        assert result.count() == 0
