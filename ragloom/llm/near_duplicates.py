"""Groups of documents that are copies of each other, or nearly so.

Two documents are linked when the Jaccard similarity of their sets of
distinct word shingles reaches a threshold; groups are the connected
components of these links. Candidates come from circulant MinHash: one
random permutation scatters the shingles over a ring, a second one ranks
the places of the ring, and coordinate k of a signature is the lowest rank
found after turning the ring by k places. Signatures are cut into bands,
documents that agree on a band are candidates, and every link is confirmed
on the full shingle sets.

No step lists all pairs of a group. Exact copies are first reduced to one
representative. Each bucket of candidates is then compared with its most
central member, the one that shares most buckets with others, which joins
nearly every true group at once. Where members of a bucket stay apart from
that main group, they are compared with all members, tile by tile.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ragloom.llm.words import mix, text_blocks, window_hashes, words_of
from ragloom.session import materialize, ship_package

RING_BITS = 18
TILE_SHINGLES = 1 << 18


@functools.lru_cache(maxsize=2)
def _turned_ranks(length: int, seed: int = 7) -> np.ndarray:
    """Row p holds the ranks of the ``length`` places that follow place p."""
    ranks = np.random.default_rng(seed).permutation(1 << RING_BITS).astype(np.int32)
    return np.lib.stride_tricks.sliding_window_view(np.concatenate([ranks, ranks[:length]]), length)


def circulant_signature(shingles: np.ndarray, length: int) -> np.ndarray:
    """``length`` MinHash coordinates of a non-empty set of shingle hashes."""
    turned = _turned_ranks(length)
    places = (mix(shingles) >> np.uint64(64 - RING_BITS)).astype(np.int64)
    low = turned[places[0]].copy()
    for lo in range(0, len(places), 512):
        np.minimum(low, turned[places[lo:lo + 512]].min(0), out=low)
    return low


def _shingle_sets(texts: list[str | None], size: int) -> Iterator[np.ndarray]:
    """For each text its sorted distinct shingles; a shorter text is one shingle."""
    words = words_of(texts)
    shingles = window_hashes(words.hashes, size)
    for lo, hi in zip(words.first[:-1], words.first[1:]):
        if hi - lo >= size:
            yield np.unique(shingles[lo:hi - size + 1])
        else:
            yield window_hashes(words.hashes[lo:hi], hi - lo) if hi > lo else shingles[:0]


def _band_keys(shingles: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One key per band, different between bands."""
    if not len(shingles):
        return np.zeros(0, np.int64)
    parts = circulant_signature(shingles, bands * rows).reshape(bands, rows).astype(np.uint64)
    keys = np.arange(1, bands + 1, dtype=np.uint64)
    for column in parts.T:
        keys = mix(keys + column)
    return keys.view(np.int64)


def _signatures(docs: DataFrame, size: int, bands: int, rows: int) -> DataFrame:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_blocks(batches, "text"):
            sets = list(_shingle_sets(batch.column("text").to_pylist(), size))
            yield pa.RecordBatch.from_arrays([
                batch.column("id"),
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets]),
                pa.array([_band_keys(s, bands, rows) for s in sets], pa.list_(pa.int64())),
            ], ["id", "n_shingles", "same", "bands"])

    return docs.mapInArrow(run, f"id {docs.schema['id'].dataType.simpleString()},"
                                " n_shingles long, same binary, bands array<long>")


def _full_sets(docs: DataFrame, size: int) -> DataFrame:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_blocks(batches, "text"):
            sets = [s.view(np.int64) for s in _shingle_sets(batch.column("text").to_pylist(), size)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(sets, pa.list_(pa.int64()))], ["id", "shingles"])

    return docs.mapInArrow(run, f"id {docs.schema['id'].dataType.simpleString()}, shingles array<long>")


def connected_components(edges: DataFrame) -> DataFrame:
    """(id, component) for every id in edges (a, b) that is not the smallest
    of its component; a component is named by its smallest id.

    Alternates two steps that re-attach neighbours to the smallest id seen
    (large-star and small-star) until every id hangs on one that hangs on no
    other, which takes about the logarithm of the longest path. Links stay
    distributed; each round is written to the shared work folder.
    """
    spark = edges.sparkSession
    links = edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    while True:
        both = links.union(links.select("v", "u"))
        low = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(low, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        low = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(low, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        links = materialize(small.union(low).distinct(), spark, "links")
        ends = links.select("u", F.lit(1).alias("hangs"), F.lit(0).alias("holds")) \
            .union(links.select("v", F.lit(0), F.lit(1)))
        if ends.groupBy("u").agg(F.sum("hangs").alias("hangs"), F.max("holds").alias("holds")) \
                .where("hangs > 1 or hangs = 1 and holds = 1").isEmpty():
            return links.toDF("id", "component")


def _joined_to(links: DataFrame) -> DataFrame:
    """(id, group) for every id in links (a, b, rank_a, rank_b): ids of one
    group are connected, though a component may still have several groups.

    Each id follows its most central neighbour, and that one's, if they are
    more central than itself.
    """
    a, b = (F.struct(F.col(f"rank_{x}").alias("rank"), F.col(x).alias("id")) for x in "ab")
    most = F.greatest(a, b).alias("most")
    step = links.select(F.col("a").alias("id"), most).union(links.select("b", most)) \
        .groupBy("id").agg(F.max("most").getField("id").alias("next"))
    onward = step.select(F.col("id").alias("next"), F.col("next").alias("group"))
    return step.join(onward, "next").select("id", "group")


def _confirmed(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The distinct rows of ``pairs`` (a, b, ...) whose full shingle sets are
    similar enough."""
    left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("sa"))
    right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("sb"))
    both = F.size(F.array_intersect("sa", "sb"))
    percent = round(100 * similarity)
    return pairs.distinct().join(left, "a").join(right, "b") \
        .where(100 * both >= percent * (F.size("sa") + F.size("sb") - both)).select(*pairs.columns)


def _links_of_outliers(members: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Links (a, b) that connect different groups of one neighbourhood.

    ``members`` has main (the group that names the neighbourhood), id, group and
    n_shingles. One end of each such link lies outside main, so only those
    members ask, and all are asked. Both sides are cut into tiles of about
    ``TILE_SHINGLES`` and each task compares two tiles, so no task holds a whole
    neighbourhood. Of the links from one member to another group, one is given.
    """
    percent = round(100 * similarity)

    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks().sort_by("asks")
        lists = table["shingles"].combine_chunks()
        size = np.diff(lists.offsets.to_numpy())
        first = np.concatenate([[0], np.cumsum(size)])
        kinds, code = np.unique(lists.flatten().to_numpy(), return_inverse=True)
        group = table["group"].combine_chunks().dictionary_encode().indices.to_numpy()
        asked = table.num_rows - pc.sum(table["asks"]).as_py()
        held = np.zeros(len(kinds), bool)
        a, b = [], []
        for i in range(asked, table.num_rows):
            own = code[first[i]:first[i + 1]]
            held[own] = True
            both = np.add.reduceat(held[code[:first[asked]]], first[:asked], dtype=np.int64)
            held[own] = False
            found = np.flatnonzero((100 * both >= percent * (size[i] + size[:asked] - both))
                                   & (group[:asked] != group[i]))
            found = found[np.unique(group[found], return_index=True)[1]]
            a += [i] * len(found)
            b += found.tolist()
        return pa.table({"a": table["id"].take(pa.array(a, pa.int64())),
                         "b": table["id"].take(pa.array(b, pa.int64()))})

    def own(tiles: str) -> Column:
        return F.pmod(F.xxhash64("id"), F.col(tiles)).cast("int")

    def each(tiles: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(tiles).cast("int") - 1))

    outside = F.when(F.col("group") != F.col("main"), F.col("n_shingles"))
    tiles = members.groupBy("main").agg(F.ceil(F.sum("n_shingles") / TILE_SHINGLES).alias("tiles"),
                                        F.ceil(F.sum(outside) / TILE_SHINGLES).alias("ask_tiles"))
    rows = members.join(tiles, "main")
    asking = rows.where("group != main").select(
        "main", own("ask_tiles").alias("ask_tile"), each("tiles").alias("tile"), "id", "group",
        F.lit(True).alias("asks"))
    asked = rows.select(
        "main", each("ask_tiles").alias("ask_tile"), own("tiles").alias("tile"), "id", "group", F.lit(False))
    kind = members.schema["id"].dataType.simpleString()
    return asking.union(asked).join(sets, "id") \
        .groupBy("main", "ask_tile", "tile").applyInArrow(compare, f"a {kind}, b {kind}")


def _pair(x: Column, y: Column) -> list[Column]:
    return [F.least(x, y).alias("a"), F.greatest(x, y).alias("b")]


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle_words: int = 5, similarity: float = 0.8,
                          bands: int = 40, rows: int = 6) -> DataFrame:
    """One row per document: id, n_shingles, component_id and kept.

    ``component_id`` is the smallest id among all documents reachable over
    links and ``kept`` marks the document that bears it. At the default
    bands a pair of exactly 0.8 similarity escapes with a chance of 5 in a
    million. ASCII letters are compared without case. A text with fewer
    words than a shingle is one shingle; a null text, or one without words,
    is linked with nothing. A row with a null id is linked with nothing,
    has a null ``component_id`` and is kept. Rows that repeat an id are one
    document and all bear the same ``component_id`` and ``kept``. Other columns of
    the input are ignored. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    signed = materialize(_signatures(texts, shingle_words, bands, rows), spark, "signatures")
    usable = signed.where("id is not null and n_shingles > 0")
    alike = usable.groupBy("same").agg(F.min("id").alias("id"))
    firsts = usable.groupBy("same").agg(F.min("id").alias("id"), F.first("n_shingles").alias("n_shingles"),
                                        F.first("bands").alias("bands"))
    member = firsts.select("id", "n_shingles", F.explode("bands").alias("key"))
    shared = member.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    member = materialize(member.join(shared, "key"), spark, "buckets")
    sets = materialize(_full_sets(texts.join(member.select("id").distinct(), "id", "left_semi"),
                                  shingle_words), spark, "shingles")

    # Sets of too different sizes cannot reach the similarity.
    fits = F.least("n_shingles", "n") >= similarity * F.greatest("n_shingles", "n") - 1e-9
    centre = member.groupBy("id").agg(F.sum("size").alias("rank"))
    ranked = materialize(member.join(centre, "id"), spark, "ranked")
    hubs = ranked.groupBy("key").agg(F.max(F.struct("rank", "id", F.col("n_shingles").alias("n"))).alias("hub")) \
        .select("key", F.col("hub.rank").alias("hub_rank"), F.col("hub.id").alias("hub"), "hub.n")
    first = F.col("id") < F.col("hub")
    pairs = ranked.join(hubs, "key").where((F.col("id") != F.col("hub")) & fits).select(
        *_pair(F.col("id"), F.col("hub")),
        F.when(first, F.col("rank")).otherwise(F.col("hub_rank")).alias("rank_a"),
        F.when(first, F.col("hub_rank")).otherwise(F.col("rank")).alias("rank_b"))
    links = materialize(_confirmed(pairs, sets, similarity), spark, "confirmed")

    named = ranked.join(_joined_to(links), "id", "left").withColumn("group", F.coalesce("group", "id"))
    mixed = named.groupBy("key").agg(F.min("group").alias("lo"), F.max("group").alias("hi"),
                                     F.max(F.struct("rank", "id", "group")).getField("group").alias("main")) \
        .where("lo < hi").select("key", "main")
    apart = materialize(named.join(mixed, "key").select("main", "id", "group", "n_shingles").distinct(),
                        spark, "apart")
    more = materialize(_links_of_outliers(apart, sets, similarity), spark, "links-of-outliers")
    groups = connected_components(links.select("a", "b").union(more))

    of_set = alike.join(groups, "id", "left") \
        .select("same", F.coalesce("component", "id").alias("component"))
    # An id that repeats with other texts belongs to the smallest of their groups.
    of_id = usable.join(of_set, "same").groupBy("id").agg(F.min("component").alias("component"))
    return signed.join(of_id, "id", "left").select(
        F.col("id").alias(id_col), "n_shingles",
        F.coalesce("component", "id").alias("component_id"),
        F.coalesce(F.coalesce("component", "id") == F.col("id"), F.lit(True)).alias("kept"))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """``docs`` without the documents that ``near_duplicate_groups`` does not
    keep; columns are unchanged and rows with a null id stay."""
    groups = near_duplicate_groups(docs, id_col, **options)
    dropped = groups.where(~F.col("kept")).select(id_col).distinct()
    return docs.join(dropped, id_col, "left_anti").select(*docs.columns)
