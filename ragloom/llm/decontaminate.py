"""Benchmark passages inside documents, found with an Aho-Corasick automaton.

Benchmark items (questions and answers) are cut into windows of consecutive
words. One automaton holds all windows, so a document is read once however
many windows there are. Texts are compared as lower-case ASCII words parted
by single spaces; found places are mapped back to the original text.

An automaton takes some hundred times the space of its texts, so a benchmark of
over ``part_bytes`` is dealt into parts. Documents then pass the automaton of each
part in turn and carry the words hit so far, so the result is that of one.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ragloom.llm.words import text_blocks
from ragloom.session import materialize, ship_package

# ASCII letters, digits and everything beyond ASCII make up words.
WORD = re.compile("[0-9A-Za-z\x80-\U0010ffff]+")
_PLAIN = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())
PART_BYTES = 512 << 10  # benchmark text in one automaton
SPANS = "array<struct<start: int, end: int>>"
_last: list = [None, None]  # the window table a worker got last, and its automaton


def normal_words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(_PLAIN).split()


def item_windows(items: list[tuple[str | None, str | None]], size: int) -> dict[str, set[str]]:
    """Each window, with a space at both ends, and the ids of its items."""
    found: dict[str, set[str]] = {}
    for item_id, text in items:
        words = normal_words(text)
        for i in range(max(1, len(words) - size + 1) if words else 0):
            key = " " + b" ".join(words[i:i + size]).decode("utf-8", "replace") + " "
            found.setdefault(key, set()).update([] if item_id is None else [item_id])
    return found


def _automaton(shared) -> ahocorasick.Automaton:
    """The automaton of a broadcast window table, built once per worker."""
    if _last[0] is not shared.value:
        automaton = ahocorasick.Automaton()
        for key, ids in shared.value.items():
            automaton.add_word(key, (key.count(" ") - 1, ids))
        if len(automaton):
            automaton.make_automaton()
        _last[:] = shared.value, automaton
    return _last[1]


def scan(text: str | None, automaton: ahocorasick.Automaton) -> tuple[int, list[tuple[int, int]], set[str]]:
    """(words, hit ranges of words in order, ids of items found) of a text."""
    words = normal_words(text)
    if not words or not len(automaton):
        return len(words), [], set()
    plain = " " + b" ".join(words).decode("utf-8", "replace") + " "
    found = list(automaton.iter(plain))
    if not found:
        return len(words), [], set()
    spaces = np.flatnonzero(np.frombuffer(plain.encode("utf-32-le"), np.uint32) == 32)
    last = np.searchsorted(spaces, [end for end, _ in found])
    ranges = zip((last - [length for _, (length, _) in found]).tolist(), last.tolist())
    return len(words), unite(ranges), set().union(*(ids for _, (_, ids) in found))


def unite(ranges: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """The same words as ranges that neither overlap nor touch, in order."""
    out: list[tuple[int, int]] = []
    for lo, hi in sorted(ranges):
        if out and lo <= out[-1][1]:
            out[-1] = out[-1][0], max(hi, out[-1][1])
        else:
            out.append((lo, hi))
    return out


def spans(text: str | None, ranges: list[tuple[int, int]]) -> list[dict[str, int]]:
    """Character offsets in the original text of ranges of words."""
    places = [m.span() for m in WORD.finditer(text)] if ranges else []
    return [{"start": places[lo][0], "end": places[hi - 1][1]} for lo, hi in ranges]


def _item_parts(items: DataFrame, item_col: str, item_text: str, size: int,
                part_bytes: int) -> Iterator[tuple[bool, dict[str, set[str]]]]:
    """The windows of all items, in tables of about ``part_bytes`` of text, each
    with whether it is the last.

    Long items are cut into slices that overlap by all but one word of a
    window, so slices have the same windows as the item.
    """
    step = max(1, part_bytes // 10)  # words

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = [], []
            for item_id, text in zip(*(c.to_pylist() for c in batch.columns)):
                words = normal_words(text)
                for lo in range(0, max(1, len(words) - size + 1) if words else 0, step):
                    ids.append(item_id)
                    texts.append(b" ".join(words[lo:lo + step + size - 1]).decode("utf-8", "replace"))
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.string()), pa.array(texts, pa.string())], ["id", "text"])

    ship_package(items.sparkSession)
    slices = materialize(items.select(F.col(item_col).cast("string"), item_text).distinct()
                         .mapInArrow(run, "id string, text string"), items.sparkSession, "benchmark")
    weight = slices.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = weight // part_bytes + 1
    for i in range(parts):
        rows = slices.where(F.pmod(F.xxhash64("id", "text"), F.lit(parts)) == i).collect()
        yield i + 1 == parts, item_windows([tuple(r) for r in rows], size)


def _scanned(docs: DataFrame, items: DataFrame, text_col: str, item_col: str, item_text: str, window: int,
             part_bytes: int, finish: Callable[[pa.RecordBatch, list, list, list], pa.RecordBatch],
             schema: str | T.StructType) -> DataFrame:
    """``docs`` after all automata: ``finish`` gets each batch with the number of
    words, the hit ranges and the item ids of its texts."""
    spark, columns = docs.sparkSession, docs.columns
    carried = T.StructType([*docs.schema.fields, T.StructField("_ranges", T.ArrayType(T.ArrayType(T.IntegerType()))),
                            T.StructField("_items", T.ArrayType(T.StringType()))])

    def step(shared, last: bool):
        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            automaton = _automaton(shared)
            for batch in text_blocks(batches, text_col):
                found = [scan(t, automaton) for t in batch.column(text_col).to_pylist()]
                words, ranges, ids = map(list, zip(*found))
                if len(batch.columns) > len(columns):  # hits of earlier parts
                    before = [batch.column(len(columns) + i).to_pylist() for i in (0, 1)]
                    ranges = [unite([*r, *map(tuple, old)]) for r, old in zip(ranges, before[0])]
                    ids = [i.union(old) for i, old in zip(ids, before[1])]
                own = pa.RecordBatch.from_arrays(batch.columns[:len(columns)], columns)
                if last:
                    yield finish(own, words, ranges, ids)
                else:
                    hits = [pa.array(ranges, pa.list_(pa.list_(pa.int32()))), pa.array(map(sorted, ids), pa.list_(pa.string()))]
                    yield pa.RecordBatch.from_arrays([*own.columns, *hits], carried.names)
        return run

    rows = docs
    for last, windows in _item_parts(items, item_col, item_text, window, part_bytes):
        scanned = rows.mapInArrow(step(spark.sparkContext.broadcast(windows), last), schema if last else carried)
        rows = scanned if last else materialize(scanned, spark, "scanned")
    return rows


def is_contaminated(n_words: int, n_hit: int, percent: int) -> bool:
    return n_hit > 0 and 100 * n_hit >= percent * n_words


def _hit(ranges: list[tuple[int, int]]) -> int:
    return sum(hi - lo for lo, hi in ranges)


def find_benchmark_text(docs: DataFrame, items: DataFrame, id_col: str = "doc_id",
                        text_col: str = "text", item_col: str = "item_id",
                        item_text: str = "text", window: int = 13, percent: int = 5,
                        part_bytes: int = PART_BYTES) -> DataFrame:
    """One row per document: id, n_words, n_hit, item_ids, spans, contaminated.

    A word is hit when it lies in an occurrence of any window of ``window``
    consecutive item words; an item of fewer words is one window. ``spans``
    are the hit passages as character offsets into the original text. A
    document is contaminated when at least ``percent`` of its words are hit.

    Null and empty texts have no words; very long texts are read whole; an item
    without an id can be hit but is not listed. Repeated rows give repeated
    results, and columns other than the named ones are ignored. Without
    documents the result is empty, and without a benchmark nothing is hit.
    """
    def finish(batch: pa.RecordBatch, words: list, ranges: list, ids: list) -> pa.RecordBatch:
        n_hit = [_hit(r) for r in ranges]
        places = [spans(t, r) for t, r in zip(batch.column("text").to_pylist(), ranges)]
        return pa.RecordBatch.from_arrays([
            batch.column("id"), pa.array(words, pa.int64()), pa.array(n_hit, pa.int64()),
            pa.array(map(sorted, ids), pa.list_(pa.string())),
            pa.array(places, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
            pa.array([is_contaminated(w, h, percent) for w, h in zip(words, n_hit)]),
        ], ["id", "n_words", "n_hit", "item_ids", "spans", "contaminated"])

    kind = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return _scanned(texts, items, "text", item_col, item_text, window, part_bytes, finish,
                    f"id {kind}, n_words long, n_hit long, item_ids array<string>, spans {SPANS},"
                    " contaminated boolean").withColumnRenamed("id", id_col)


def drop_contaminated(docs: DataFrame, items: DataFrame, text_col: str = "text",
                      item_col: str = "item_id", item_text: str = "text", window: int = 13,
                      percent: int = 5, part_bytes: int = PART_BYTES) -> DataFrame:
    """``docs`` without contaminated documents, without a shuffle.

    Documents with null or empty texts stay, as do repeated rows; an empty table
    gives an empty result.
    """
    def finish(batch: pa.RecordBatch, words: list, ranges: list, ids: list) -> pa.RecordBatch:
        return batch.filter(pa.array([not is_contaminated(w, _hit(r), percent) for w, r in zip(words, ranges)], pa.bool_()))

    return _scanned(docs, items, text_col, item_col, item_text, window, part_bytes, finish, docs.schema)
