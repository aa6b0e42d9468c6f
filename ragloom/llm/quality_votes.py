"""Text quality from many weak rules, weighed by how far they can be trusted.

Each rule votes that a text is good or bad, or abstains. Nobody labels
texts: expectation-maximisation over the counts of all vote patterns
estimates how often each rule votes which way on good and on bad texts, and
from that the probability that a text with a given pattern is good. With
eight rules there are at most 6,561 patterns, so the estimate uses every
document and still fits on the driver.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ragloom.llm.words import mix, text_blocks, window_hashes, words_of
from ragloom.session import materialize, ship_package

SYMBOLS = b"#*$%&|<>"
WHITE = " \t\n\v\f\r"
# (name, votes good below, votes bad above); between the two a rule abstains.
RULES = [
    ("symbols_per_word", 0.05, 0.20),
    ("repeated_word_share", 0.10, 0.45),
    ("duplicate_line_share", 0.05, 0.50),
    ("exclamations_per_word", 0.05, 0.25),
    ("capitals_share", 0.25, 0.60),
    ("same_word_twice_share", 0.03, 0.20),
    ("word_length_excess", 6.0, 12.0),
    ("digits_share", 0.10, 0.40),
]
BAD, ABSTAIN, GOOD = 0, 1, 2
# The thresholds above are set so that a rule rejects at most this share of good
# texts. Without that bound, a kind of junk that only one rule notices would
# count as good, because all the other rules praise it.
FALSE_ALARMS = 0.001
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _per_text(flags: np.ndarray, begins: np.ndarray) -> np.ndarray:
    return np.add.reduceat(flags, begins, dtype=np.int64)


def _repeated_words(hashes: np.ndarray, text_of: np.ndarray, n_texts: int) -> np.ndarray:
    """Per text, the words inside 3-word windows that occur twice or more in it."""
    covered = np.zeros(len(hashes), bool)
    if len(hashes) >= 3:
        window = mix(window_hashes(hashes, 3) + text_of[:-2].astype(np.uint64))
        inside = np.flatnonzero(text_of[:-2] == text_of[2:])
        order = inside[np.argsort(window[inside])]
        same = window[order[1:]] == window[order[:-1]]
        twice = np.concatenate([order[1:][same], order[:-1][same]])
        for k in range(3):
            covered[twice + k] = True
    return np.bincount(text_of[covered], minlength=n_texts)


def measure(texts: list[str | None]) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """(counts per text, vote pattern per text) of a block of texts.

    The counts are words, code points in words, symbols, lines with a word
    that equal an earlier line, and words in repeated 3-word windows.
    """
    words = words_of(texts, lower=False)
    data, begins, text_of, n = words.data, words.offsets[:-1], words.text_of, words.counts
    count = lambda lo, hi: _per_text((data >= ord(lo)) & (data <= ord(hi)), begins)
    lines = [[x for x in (t or "").split("\n") if x.strip(WHITE)] for t in texts]
    blank = np.isin(data, np.frombuffer(WHITE.encode(), np.uint8))
    symbol = np.isin(data, np.frombuffer(SYMBOLS, np.uint8))
    counts = {
        "n_words": n,
        "word_chars": _per_text(~blank & ((data & 0xC0) != 0x80), begins),
        "n_symbols": _per_text(symbol, begins),
        "n_dup_lines": np.array([len(x) - len(set(x)) for x in lines], np.int64),
        "n_repeat_words": _repeated_words(words.hashes, text_of, len(texts)),
    }
    twice = np.flatnonzero((words.hashes[1:] == words.hashes[:-1]) & (text_of[1:] == text_of[:-1]))
    upper, lower = count("A", "Z"), count("a", "z")
    some, chars = np.maximum(n, 1), np.maximum(counts["word_chars"], 1)
    shares = np.stack([
        counts["n_symbols"] / some,
        counts["n_repeat_words"] / some,
        counts["n_dup_lines"] / np.maximum([len(x) for x in lines], 1),
        count("!", "!") / some,
        upper / np.maximum(upper + lower, 1),
        np.bincount(text_of[twice], minlength=len(texts)) / some,
        np.abs(chars / some - 6),
        count("0", "9") / chars,
    ])
    good, bad = (np.array([r[k] for r in RULES])[:, None] for k in (1, 2))
    votes = np.where(shares > bad, BAD, np.where(shares < good, GOOD, ABSTAIN))
    votes[:, n == 0] = ABSTAIN
    return counts, (votes * 3 ** np.arange(len(RULES))[:, None]).sum(0)


def fit_votes(patterns: dict[int, int], steps: int = 100) -> dict[int, float]:
    """For each vote pattern the probability that its texts are good.

    ``patterns`` counts the texts of each pattern. The estimate starts from
    the suspicion that a text with any vote against it is bad, and alternates between weighing texts by the rules'
    reliability and measuring that reliability on the weighed texts.
    """
    if not patterns:
        return {}
    codes = np.array(sorted(patterns))
    weight = np.array([patterns[c] for c in codes.tolist()], float)
    votes = codes[:, None] // 3 ** np.arange(len(RULES)) % 3
    is_vote = np.stack([votes == v for v in (BAD, ABSTAIN, GOOD)], 2).astype(float)
    good = np.where((votes == BAD).any(1), 0.1, 0.9)
    for _ in range(steps):
        log = []
        for share in (good, 1 - good):
            mass = share * weight
            rates = np.einsum("p,prv->rv", mass, is_vote) + 0.5
            rates /= rates.sum(1, keepdims=True)
            if share is good:
                rates[:, BAD] = np.minimum(rates[:, BAD], FALSE_ALARMS)
            log.append(np.log((mass.sum() + 1) / (weight.sum() + 2)) + (is_vote * np.log(rates)).sum((1, 2)))
        good = 1 / (1 + np.exp(np.clip(log[1] - log[0], -50, 50)))
    return dict(zip(codes.tolist(), good.tolist()))


def _measured(docs: DataFrame) -> DataFrame:
    """Columns id, the counts and ``pattern`` for columns id and text."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_blocks(batches, "text"):
            counts, pattern = measure(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), *(pa.array(counts[c], pa.int64()) for c in COUNTS),
                 pa.array(pattern, pa.int32())], ["id", *COUNTS, "pattern"])

    ship_package(docs.sparkSession)
    return docs.mapInArrow(run, f"id {docs.schema['id'].dataType.simpleString()}, "
                           + ", ".join(f"{c} long" for c in COUNTS) + ", pattern int")


def _reliability(measured: DataFrame) -> dict[int, float]:
    return fit_votes({r.pattern: r["count"] for r in measured.groupBy("pattern").count().collect()})


def passes_base(n_words, n_repeat_words, min_words: int, max_repeat: int):
    """Enough words, and not mostly repetition (works on columns and arrays)."""
    return (n_words >= min_words) & (100 * n_repeat_words <= max_repeat * n_words)


def judge_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  min_words: int = 50, max_repeat: int = 50, threshold: float = 0.5) -> DataFrame:
    """One row per document: id, the counts of ``measure``, base_failed,
    quality (the probability that the text is good) and kept.

    Texts of under ``min_words`` words, or with more than ``max_repeat``
    percent of words in repeated windows, fail whatever the rules say. Null
    and empty texts have no words and fail. Repeated rows are judged each;
    other columns are ignored; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    measured = materialize(_measured(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))),
                           spark, "measured")
    quality = _reliability(measured)
    rows = spark.createDataFrame(list(quality.items()), "pattern int, quality double")
    passed = passes_base(F.col("n_words"), F.col("n_repeat_words"), min_words, max_repeat)
    return measured.join(F.broadcast(rows), "pattern").select(
        F.col("id").alias(id_col), *COUNTS, (~passed).alias("base_failed"), "quality",
        (passed & (F.col("quality") >= threshold)).alias("kept"))


def drop_low_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     min_words: int = 50, max_repeat: int = 50, threshold: float = 0.5) -> DataFrame:
    """``docs`` without the documents that ``judge_quality`` does not keep.

    Reads the texts twice, to learn and to filter, and shuffles none.
    """
    quality = _reliability(_measured(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_blocks(batches, text_col):
            counts, pattern = measure(batch.column(text_col).to_pylist())
            good = np.array([quality.get(p, 0.0) for p in pattern.tolist()]) >= threshold
            yield batch.filter(pa.array(good & passes_base(
                counts["n_words"], counts["n_repeat_words"], min_words, max_repeat)))

    return docs.mapInArrow(run, docs.schema)
