"""Groups of spelling variants among the words of all documents.

Words are counted over all texts. Two words are near if one inserted, deleted
or replaced letter parts them. A word that is at least half as rare as its most
frequent near word is taken for a variant of it, and the variants of variants
lead to the root of their group.

Near words share their first or their last letters, so the vocabulary is laid
out in blocks by both, and each block is searched with an FM-index (see
``fm_index``). Large blocks are cut into parts that meet each other part once.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ragloom.llm.fm_index import WordIndex
from ragloom.llm.words import Words, text_blocks, words_of
from ragloom.session import materialize, ship_package

BLOCK_LETTERS = 1 << 19  # in the index of one task
QUERIES = 1 << 14  # searched at once
TEXT_BYTES = 1 << 20  # counted at once
_LETTER = np.array([chr(b).isalpha() for b in range(128)] + [False] * 128)
_ACCENTED = 0xC3  # first byte of U+00C0 to U+00FF


def letter_runs(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """(begin, end) in the block's bytes of every run of A-Z, a-z and U+00C0 to U+00FF."""
    lead = words.data == _ACCENTED
    inside = _LETTER[words.data] | lead
    inside[1:] |= lead[:-1]
    edges = np.flatnonzero(np.diff(inside.view(np.int8), prepend=0, append=0))
    return edges[::2], edges[1::2]


def count_words(docs: DataFrame, text_col: str, min_letters: int, min_count: int) -> DataFrame:
    """(word, n) of the words with enough letters and occurrences, A-Z as a-z."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_blocks(batches, text_col, TEXT_BYTES):
            words = words_of(batch.column(0).to_pylist())
            begin, end = letter_runs(words)
            accents = np.concatenate([[0], np.cumsum(words.data == _ACCENTED)])
            long = end - begin - (accents[end] - accents[begin]) >= min_letters
            begin, end = begin[long], end[long]
            _, first, n = np.unique(words.pieces(begin, end), return_index=True, return_counts=True)
            data = words.data.tobytes()
            found = [data[a:b].decode() for a, b in zip(begin[first].tolist(), end[first].tolist())]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.string()), pa.array(n)], ["word", "n"])

    return docs.select(text_col).mapInArrow(run, "word string, n long") \
        .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def _laid_out(words: DataFrame, affix: int, block_letters: int) -> DataFrame:
    """Every word once for each block that must search or hold it.

    ``backward`` blocks are chosen by a word's last ``affix`` letters, the
    others by its first. A block over the limit has several parts; part i of
    its index meets part j of its queries in block (i, j).
    """
    size = F.least(F.length("word") + 1, F.lit(block_letters))  # a longer word fills one part
    total = words.agg(F.sum(size)).first()[0] or 0
    sides = words.withColumn("backward", F.explode(F.array(F.lit(False), F.lit(True))))
    affixes = F.when(F.col("backward"), F.right("word", F.lit(affix))).otherwise(F.left("word", F.lit(affix)))
    sides = sides.withColumn("bin", F.pmod(F.xxhash64(affixes), F.lit(total // block_letters + 1)))
    parts = sides.groupBy("backward", "bin").agg((F.floor(F.sum(size) / block_letters) + 1).alias("parts"))
    own, others = F.pmod(F.xxhash64("word"), F.col("parts")), F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)
    cell = lambda i, j, held: F.struct(i.alias("i"), j.alias("j"), F.lit(held).alias("held"))
    cells = F.concat(F.transform(others, lambda o: cell(own, o, True)), F.transform(others, lambda o: cell(o, own, False)))
    return sides.join(parts, ["backward", "bin"]).select("word", "n", "backward", "bin", F.explode(cells).alias("c")) \
        .select("word", "n", "backward", "bin", "c.i", "c.j", "c.held")


def _search(table: pa.Table) -> pa.Table:
    """(word, n_near, best_n, best) for the queries of one block with near words in it."""
    held = table.filter(table["held"])
    held = held.sort_by([("n", "descending"), ("word", "ascending")])  # bytes sort as code points do
    words, n = held["word"].to_pylist(), held["n"].to_numpy()
    queries = table.filter(pc.invert(table["held"]))["word"].to_pylist()
    backward = table["backward"][0].as_py()
    out = []
    if words:
        index = WordIndex(words, backward)
        for lo in range(0, len(queries), QUERIES):
            part = queries[lo:lo + QUERIES]
            query, near = index.one_apart(part)
            best = np.full(len(part), len(words))
            np.minimum.at(best, query, near)
            hit = np.flatnonzero(best < len(words))
            many = np.bincount(query, minlength=len(part))[hit]
            out.append(pa.table({"word": pa.array([part[i] for i in hit.tolist()], pa.string()), "n_near": many,
                                 "best_n": n[best[hit]], "best": pa.array([words[i] for i in best[hit].tolist()], pa.string())}))
    return pa.concat_tables(out) if out else \
        pa.table({"word": pa.array([], pa.string()), "n_near": pa.array([], pa.int64()),
                  "best_n": pa.array([], pa.int64()), "best": pa.array([], pa.string())})


def near_words(words: DataFrame, min_letters: int, block_letters: int = BLOCK_LETTERS) -> DataFrame:
    """(word, n_near, best_n, best): how many near words each word has, and the
    most frequent of them (ties: the first in code-point order)."""
    found = _laid_out(words, max(1, min_letters // 2), block_letters).groupBy("backward", "bin", "i", "j") \
        .applyInArrow(_search, "word string, n_near long, best_n long, best string")
    best = F.min(F.struct((-F.col("best_n")).alias("minus"), "best")).alias("b")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best) \
        .select("word", "n_near", (-F.col("b.minus")).alias("best_n"), "b.best")


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root) for every row of (word, form, n), following forms to the last.

    Each round doubles the steps a word has taken. A form is at least twice as
    frequent as its word, which bounds the steps by the largest count's bits.
    """
    spark = forms.sparkSession
    most = forms.agg(F.max("form_n")).first()[0] or 1
    roots = forms.select("word", F.col("form").alias("root"))
    for _ in range(most.bit_length().bit_length()):
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = materialize(roots.join(onward, "root", "left")
                            .select("word", F.coalesce("next", "root").alias("root")), spark, "roots")
    return roots


def spelling_variants(docs: DataFrame, text_col: str = "text", min_letters: int = 5, min_count: int = 3,
                      ratio: int = 2, block_letters: int = BLOCK_LETTERS) -> DataFrame:
    """One row per word: word, form, root, n, n_near and form_n.

    Words are runs of A-Z, a-z and U+00C0 to U+00FF with at least
    ``min_letters`` letters and ``min_count`` occurrences; only A-Z are
    lower-cased. ``n_near`` counts a word's near words. ``form`` is the most
    frequent of them if it occurs at least ``ratio`` (2 or more) times as often
    as the word, else null, with ``form_n`` its count; ``root`` is the last
    form reached from the word, or the word itself.

    Null and empty texts have no words; very long texts and words are used
    whole; repeated rows count each; other columns are ignored; an empty table
    gives an empty result.
    """
    if min_letters < 2 or ratio < 2:
        raise ValueError("min_letters and ratio must be at least 2")
    spark = docs.sparkSession
    ship_package(spark)
    words = materialize(count_words(docs, text_col, min_letters, min_count), spark, "vocabulary")
    is_form = F.col("best_n") >= ratio * F.col("n")
    found = materialize(words.join(near_words(words, min_letters, block_letters), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_form, F.col("best")).alias("form"), F.when(is_form, F.col("best_n")).alias("form_n")), spark, "near")
    roots = _roots(found.where("form is not null"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
