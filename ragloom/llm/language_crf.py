"""The language of each word in mixed-language texts, by a linear-chain
conditional random field, and from that the language of the text.

A word's evidence is its hashed form (a learned lexicon), its beginnings and
endings, and its three-byte n-grams. Long words, and sentences of scripts
without spaces, are taken in pieces, so that every byte counts; learned transitions say how likely the
language changes between neighbours. Forward-backward gives the probability
of every language at every word. A text's language is the one its words
spend most probability on.

Labelled texts have one language each, so training joins short stretches of
texts in different languages. A chain covers at most 128 words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ragloom.llm.words import Words, text_blocks, words_of
from ragloom.session import ship_package

TABLE_BITS = 17
CHAIN = 128
WHOLE, PIECE = 11, 8  # bytes of the longest word taken whole, and of a piece of longer ones
UNKNOWN = "und"


@dataclass
class Field:
    """Languages, feature weights (rows x languages) and transition scores."""

    languages: list[str]
    weights: np.ndarray
    moves: np.ndarray


def in_pieces(words: Words) -> tuple[Words, np.ndarray]:
    """``words`` with long ones cut into pieces of whole characters, and whether
    each piece begins a word. A piece is short enough for its features to cover it."""
    size = words.ends - words.starts
    many = np.where(size > WHOLE, -(-size // PIECE), 1)
    number = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
    starts = np.repeat(words.starts, many) + number * PIECE
    last = np.repeat(words.ends, many)
    for _ in range(3):  # a character has at most three bytes after its first
        starts += (starts < last) & (number > 0) & ((words.data[np.minimum(starts, last - 1)] & 0xC0) == 0x80)
    starts, number = starts[starts < last], number[starts < last]
    ends = np.minimum(np.append(starts[1:], len(words.data)), words.ends[np.searchsorted(words.starts, starts, "right") - 1])
    return replace(words, hashes=words.pieces(starts, ends), first=np.searchsorted(starts, words.offsets),
                   starts=starts, ends=ends), number == 0


def _features(words: Words, which: np.ndarray) -> np.ndarray:
    """Weight rows of the given words: (features, words). Row 0 weighs nothing."""
    begin, end = words.starts[which], words.ends[which]
    size = end - begin
    out = []

    def add(kind: int, lo: np.ndarray, hi: np.ndarray, there: np.ndarray) -> None:
        lo, hi = np.where(there, lo, begin), np.where(there, hi, begin)
        rows = (words.pieces(lo, hi) + np.uint64(kind)) * np.uint64(0x9E3779B97F4A7C15)
        out.append(np.where(there, (rows >> np.uint64(64 - TABLE_BITS)).astype(np.int64) | 1, 0))

    add(1, begin, end, size > 0)
    for n in (1, 2, 3):
        add(1 + n, begin, begin + n, size > n)
        add(4 + n, end - n, end, size > n)
    for at in range(1, 6):
        add(9, begin + at, begin + at + 3, size > at + 3)
    return np.stack(out)


def _emissions(weights: np.ndarray, rows: np.ndarray) -> np.ndarray:
    total = weights[rows[0]]
    for r in rows[1:]:
        total += weights[r]
    return total


def _marginals(scores: np.ndarray, length: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over chains (steps, chains, languages) of given lengths.

    Returns the probability of each language at each step, and the expected
    number of moves between languages over all chains.
    """
    steps = len(scores)
    fit = np.exp(scores - scores.max(2, keepdims=True))
    change = np.exp(moves - moves.max())
    ahead, back = np.empty_like(fit), np.ones_like(fit)
    ahead[0] = fit[0] / fit[0].sum(1, keepdims=True)
    for t in range(1, steps):
        ahead[t] = ahead[t - 1] @ change * fit[t]
        ahead[t] /= ahead[t].sum(1, keepdims=True)
    pairs = np.zeros_like(change)
    for t in range(steps - 2, -1, -1):
        inside = (t + 1 < length)[:, None]
        later = fit[t + 1] * back[t + 1]
        back[t] = np.where(inside, later @ change.T, 1)
        back[t] /= back[t].sum(1, keepdims=True)
        norm = ((ahead[t] @ change) * later).sum(1, keepdims=True)
        pairs += (np.where(inside, ahead[t] / norm, 0).T @ later) * change
    share = ahead * back
    return share / share.sum(2, keepdims=True), pairs


def train_field(samples: list[tuple[str, str]], epochs: int = 4, rate: float = 0.3, seed: int = 3) -> Field:
    """Fit a field on (text, language) pairs by gradient steps on the
    likelihood of chains that switch language every few words."""
    languages = sorted({language for _, language in samples})
    field = Field(languages, np.zeros((1 << TABLE_BITS, len(languages)), np.float32),
                  np.zeros((len(languages),) * 2, np.float32))
    words, _ = in_pieces(words_of([t for t, _ in samples]))
    if not len(words.hashes):
        return field
    rows = _features(words, np.arange(len(words.hashes)))
    label = np.array([languages.index(x) for _, x in samples])[words.text_of]
    rng = np.random.default_rng(seed)
    squares, move_squares = np.full_like(field.weights, 1e-6), np.full_like(field.moves, 1e-6)
    for _ in range(epochs):
        # Stretches of 20 words on average, in random order, laid end to end.
        cuts = np.flatnonzero((rng.random(len(label)) < 0.05) | (np.diff(words.text_of, prepend=-1) != 0))
        parts = np.split(np.arange(len(label)), cuts[1:])
        line = np.concatenate([parts[i] for i in rng.permutation(len(parts))])
        for lo in range(0, len(line), CHAIN * 64):
            part = line[lo:lo + CHAIN * 64]
            steps = min(CHAIN, len(part))
            chain = part[:len(part) // steps * steps].reshape(-1, steps).T
            truth = np.eye(len(languages), dtype=np.float32)[label[chain]]
            flat = rows[:, chain.ravel()]
            scores = _emissions(field.weights, flat).reshape(truth.shape)
            share, pairs = _marginals(scores, np.full(chain.shape[1], steps), field.moves)
            slope = (share - truth).reshape(-1, len(languages))
            keys = flat.ravel()
            order = np.argsort(keys, kind="stable")
            begins = np.flatnonzero(np.diff(keys[order], prepend=-1))
            total = np.add.reduceat(slope[order % len(slope)], begins, axis=0)
            touched = keys[order][begins]
            squares[touched] += total ** 2
            field.weights[touched] -= rate * total / np.sqrt(squares[touched])
            field.weights[0] = 0
            slope = pairs - np.einsum("tci,tcj->ij", truth[:-1], truth[1:])
            move_squares += slope ** 2
            field.moves -= rate * slope / np.sqrt(move_squares)
    return field


def label_words(words: Words, field: Field) -> np.ndarray:
    """The probability of each language (columns) at each word (rows)."""
    n = len(words.hashes)
    if not n:
        return np.zeros((0, len(field.languages)), np.float32)
    _, at, inverse = np.unique(words.hashes, return_index=True, return_inverse=True)
    scores = _emissions(field.weights, _features(words, at))
    counts = words.counts
    chains = -(-counts // CHAIN)
    number = np.arange(chains.sum()) - np.repeat(np.cumsum(chains) - chains, chains)
    begin = np.repeat(words.first[:-1], chains) + number * CHAIN
    length = np.minimum(np.repeat(words.first[1:], chains) - begin, CHAIN)
    out = np.empty((n, len(field.languages)), np.float32)
    order = np.argsort(-length, kind="stable")  # chains of like length together
    for lo in range(0, len(order), 2048):
        pick = order[lo:lo + 2048]
        steps = np.arange(length[pick[0]])[:, None]
        place, inside = begin[pick] + steps, steps < length[pick]
        share, _ = _marginals(scores[inverse[np.where(inside, place, 0)]], length[pick], field.moves)
        out[place[inside]] = share[inside]
    return out


def _runs(words: Words, begins_word: np.ndarray, best: np.ndarray, languages: list[str]) -> pa.Array:
    """Per text, its stretches of words in one language; a word counts where it begins."""
    text_of = words.text_of
    begins = np.flatnonzero((np.diff(best, prepend=-1) != 0) | (np.diff(text_of, prepend=-1) != 0))
    runs = pa.StructArray.from_arrays(
        [pa.array(languages, pa.string()).take(pa.array(best[begins])),
         pa.array(np.add.reduceat(begins_word, begins, dtype=np.int64) if len(begins) else begins, pa.int64())], ["language", "n_words"])
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(begins, words.first), pa.int32()), runs)


def _samples(texts: DataFrame, per_language: int, most: int, n_words: int) -> list[tuple[str, str]]:
    """About ``per_language`` stretches of texts in each language."""
    counts = texts.groupBy("lang").count().collect()
    if not counts:
        return []
    goal = min(per_language, most // len(counts) + 1)
    shares = texts.sparkSession.createDataFrame(
        [(r.lang, min(1.0, goal / r["count"])) for r in counts], "lang string, share double")
    words = F.split("text", r"[ \t\n\x0B\f\r]+")
    begin = F.pmod(F.xxhash64("id"), F.greatest(F.size("words") - n_words, F.lit(1))).cast("int") + 1
    chosen = texts.join(F.broadcast(shares), "lang") \
        .where(F.pmod(F.xxhash64(F.lit("sample"), "id"), F.lit(1_000_000)) < F.col("share") * 1_000_000) \
        .select("id", "lang", words.alias("words")) \
        .select(F.array_join(F.slice("words", begin, n_words), " ").alias("text"), "lang", "id")
    return [(r.text, r.lang) for r in chosen.orderBy("lang", "id", "text").collect()]


def detect_languages(docs: DataFrame, learn_from: Column, id_col: str = "doc_id", text_col: str = "text",
                     lang_col: str = "lang", per_language: int = 500, most_samples: int = 4000,
                     sample_words: int = 200) -> DataFrame:
    """One row per document: id, lang_pred, score and runs.

    The field is trained on the driver with about ``per_language`` stretches
    of ``sample_words`` words for each language (``most_samples`` in all),
    taken from rows where ``learn_from`` is true and text and language are
    not null. ``score`` is the share of the text that speaks for
    ``lang_pred``, and ``runs`` are the stretches of words in one language.
    A null text, or one without a letter, is ``und`` with score 0, and so is
    every text when there is nothing to learn from. Very long texts are read
    whole. Rows that repeat an id are judged each; other columns are ignored; an
    empty table gives an empty result.
    """
    spark = docs.sparkSession
    ship_package(spark)
    labelled = docs.where(learn_from).select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang")) \
        .where("text is not null and lang is not null")
    shared = spark.sparkContext.broadcast(train_field(_samples(labelled, per_language, most_samples, sample_words)))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        field = shared.value
        for batch in text_blocks(batches, "text"):
            texts = batch.column("text").to_pylist()
            words, begins_word = in_pieces(words_of(texts))
            share = label_words(words, field)
            if field.languages:
                full = np.concatenate([share, np.zeros((1, share.shape[1]), np.float32)])
                total = np.add.reduceat(full, words.first[:-1], axis=0, dtype=np.float64)
                total /= np.maximum(words.counts, 1)[:, None]
            speaks = np.array([bool(field.languages) and any(map(str.isalpha, t or "")) for t in texts])
            best = total.argmax(1) if field.languages else np.zeros(len(texts), int)
            names = [field.languages[b] if s else UNKNOWN for b, s in zip(best, speaks)]
            score = np.where(speaks, np.clip(total.max(1), 0, 1), 0.0) if field.languages else speaks * 0.0
            word_best = share.argmax(1) if field.languages else np.zeros(len(share), int)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(names), pa.array(score),
                 _runs(words, begins_word, word_best, field.languages or [UNKNOWN])], ["id", "lang_pred", "score", "runs"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        run, f"id {kind}, lang_pred string, score double,"
             " runs array<struct<language: string, n_words: bigint>>").withColumnRenamed("id", id_col)
