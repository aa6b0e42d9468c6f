"""Index validation, build, sync-equals-rebuild and direct upserts."""

from __future__ import annotations

import os
import random

import numpy as np

from ragloom.functions.embedders import HashingEmbedder
from ragloom.operators import index
from ragloom.operators.segments import SegmentedTable
from ragloom.plans.notes import note_chunks, sync_notes_index, update_chunk_table


class CountingEmbedder(HashingEmbedder):
    """Hashing embedder that counts the texts it is asked to embed."""

    def __init__(self, counter, dim=64, name="hash-md5"):
        super().__init__(dim, name)
        self.counter = counter

    def embed(self, texts):
        self.counter.add(len(texts))
        return super().embed(texts)


LONG = " ".join(f"word{i}" for i in range(700))
SCHEMA = "id long, investigation_notes string, resolution_notes string"
OLD = [(1, "pump seal leak", "replaced seal"), (2, "bearing noise", "greased"),
       (3, LONG, "rebuilt"), (4, None, "nothing"), (6, "", "empty note")]
NEW = [(1, "pump seal leak", "replaced seal"), (2, "bearing noise at night", "greased"),
       (4, None, "nothing"), (5, "new fault on the valve", "closed"),
       (6, "", "empty note"), (7, "pump seal leak", "same text as note 1")]


def _rows(df):
    return sorted((r.id, r.chunk_no, r.chunk_exploded, r.resolution_notes, r.embedder_id,
                   tuple(r.vector)) for r in df.collect())


def test_sync_equals_rebuild_and_embeds_only_new_texts(spark, tmp_path):
    acc = spark.sparkContext.accumulator(0)
    e = CountingEmbedder(acc)
    store = index.IndexStore(spark, str(tmp_path / "idx"))
    sync_notes_index(spark, store, spark.createDataFrame(OLD, SCHEMA), e)
    first = acc.value
    assert first == 2 + 2 + 1   # distinct non-empty texts: 2 short, 2 chunks of LONG, ""
    synced = sync_notes_index(spark, store, spark.createDataFrame(NEW, SCHEMA), e)
    assert acc.value - first == 2   # only the two new texts
    fresh = sync_notes_index(spark, index.IndexStore(spark, str(tmp_path / "fresh")),
                             spark.createDataFrame(NEW, SCHEMA), HashingEmbedder(64))
    assert _rows(synced) == _rows(fresh)
    before = acc.value
    again = sync_notes_index(spark, store, spark.createDataFrame(NEW, SCHEMA), e)
    assert acc.value == before and _rows(again) == _rows(fresh)
    other = CountingEmbedder(acc, name="other-model")
    rebuilt = sync_notes_index(spark, store, spark.createDataFrame(NEW, SCHEMA), other)
    assert acc.value - before == 4 and {r.embedder_id for r in rebuilt.collect()} == {other.id}


def test_empty_source_gives_empty_index(spark, tmp_path):
    store = index.IndexStore(spark, str(tmp_path / "idx"))
    out = sync_notes_index(spark, store, spark.createDataFrame([], SCHEMA), HashingEmbedder(8))
    assert out.count() == 0 and store.exists()


def test_validation_reasons(spark):
    good = [1.0, 0.0, 0.0]
    rows = [(1, "a", good), (1, "a", good),             # exact repeat: one row
            (2, "b", None), (3, "c", [1.0, 2.0]), (4, "d", [0.0, 0.0, 0.0]),
            (5, "e", good), (5, "e", [0.0, 1.0, 0.0]),   # one key, two rows
            (6, "f", [0.0, 0.0])]
    df = spark.createDataFrame(rows, "id long, chunk_exploded string, embeddings array<float>")
    got = sorted(tuple(r) for r in index.validation_report(df, ["id", "chunk_exploded"],
                                                           "embeddings", 3).collect())
    assert got == [(2, "b", "null_vector"), (3, "c", "wrong_dimension"),
                   (4, "d", "zero_vector"), (5, "e", "duplicate_key"),
                   (5, "e", "duplicate_key"), (6, "f", "wrong_dimension")]
    good_rows, bad = index.build_from_vectors(df, ["id", "chunk_exploded"], "embeddings", 3)
    assert [tuple(r)[:2] for r in good_rows.collect()] == [(1, "a")]


def test_direct_upsert_is_idempotent(spark, tmp_path):
    schema = "id long, chunk_exploded string, note string, embeddings array<float>"
    idx = spark.createDataFrame([(1, "a", "x", [1.0, 0.0]), (2, "b", "y", [0.0, 1.0]),
                                 (3, "c", "z", [1.0, 1.0])], schema)
    ups = spark.createDataFrame([(2, "b", "new", [0.5, 0.5]), (4, "d", "added", [2.0, 0.0]),
                                 (9, "z", "bad", [1.0])], schema)
    dels = spark.createDataFrame([(3, "c"), (8, "gone")], "id long, chunk_exploded string")
    key = ["id", "chunk_exploded"]
    store = index.IndexStore(spark, str(tmp_path / "index"))
    store.write(idx, {"key": key, "vector": "embeddings", "dim": 2})
    want = [(1, "a", "x", [1.0, 0.0]), (2, "b", "new", [0.5, 0.5]), (4, "d", "added", [2.0, 0.0])]
    for _ in range(2):
        rejected = index.upsert_delete(store, ups, dels)
        assert sorted(tuple(r) for r in store.read().collect()) == sorted(want)
        assert [r.id for r in rejected.collect()] == [9]
    index.upsert_delete(store, ups, ups.select(*key))
    assert [r.id for r in store.read().collect()] == [1]  # deletes come last


def test_updated_chunk_table_equals_chunking_everything(spark, tmp_path):
    # Note 3 keeps its long text but gets a new resolution; 1 and 6 stay;
    # 2 is edited; 5 and 7 are new; 4 has no chunks (null text).
    after = spark.createDataFrame(
        [(1, "pump seal leak", "replaced seal"), (2, "bearing noise at night", "greased"),
         (3, LONG, "rebuilt twice"), (4, None, "nothing"), (6, "", "empty note"),
         (5, "new fault on the valve", "closed"), (7, "pump seal leak", "same text")], SCHEMA)
    table = SegmentedTable(spark, str(tmp_path / "chunks"), ["id", "chunk_no"])
    update_chunk_table(spark, table, spark.createDataFrame(OLD, SCHEMA))
    got = update_chunk_table(spark, table, after)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, note_chunks(after).collect()))
    version = table.latest_version()
    update_chunk_table(spark, table, after)
    assert table.latest_version() == version


def test_segments_read_like_a_rebuild_and_follow_the_change(spark, tmp_path):
    rng = random.Random(8)
    table = SegmentedTable(spark, str(tmp_path / "table"), ["id"])
    want = {i: "old" for i in range(400)}
    rows = lambda d: spark.createDataFrame(list(d.items()), "id long, value string")
    table.replace(rows(want), {"note": "x"})
    for step in range(9):
        new = {rng.randrange(420): f"{step}" for _ in range(rng.choice([1, 1, 5]))}
        gone = [rng.randrange(420) for _ in range(2)]
        before = {n for n, _ in table.segments()}
        table.update(rows(new), gone=spark.createDataFrame([(g,) for g in gone], "id long"))
        want = {i: v for i, v in want.items() if i not in gone} | new
        assert {r.id: r.value for r in table.read().collect()} == want
        written = sum(n for s, n in table.segments() if s not in before)
        assert written < 60 and len(table.segments()) <= 5
        assert table.settings() == {"note": "x"}
    named = {f"_segment={n}" for v in (-1, 0) for n, _ in table.segments(table.latest_version() + v)}
    assert {n for n in os.listdir(tmp_path / "table" / "segments") if n.startswith("_segment")} == named
    table.update(rows({i: "new" for i in range(420)}))
    assert len(table.segments()) == 1 and table.read().where("value = 'new'").count() == 420


def test_one_changed_note_writes_one_small_segment(spark, tmp_path):
    notes = {i: (i, f"fault number {i}", "fixed") for i in range(200)}
    store = index.IndexStore(spark, str(tmp_path / "index"))
    frame = lambda: spark.createDataFrame(list(notes.values()), SCHEMA)
    sync_notes_index(spark, store, frame(), HashingEmbedder(8))
    notes[7] = (7, "another fault", "open")
    sync_notes_index(spark, store, frame(), HashingEmbedder(8))
    assert [n for _, n in store.segments()] == [200, 2]  # the new row, and a mark for the old one


def test_text_index_embeds_each_text_once(spark):
    acc = spark.sparkContext.accumulator(0)
    notes = spark.createDataFrame([(i, f"fault {i % 4}") for i in range(12)] + [(20, None)], "id long, text string")
    rows, _ = index.build_from_text(notes, ["id"], "text", CountingEmbedder(acc), [])
    assert rows.count() == 12
    assert acc.value == 4


def test_repeats_collapse_and_rows_that_share_a_key_are_kept_out(spark):
    rows = [(1, "a", [1.0, 0.0], "x")] * 3 + [(1, "b", [0.0, 1.0], "x"), (2, "a", [1.0, 1.0], "x"), (2, "a", [1.0, 1.0], None),
                                             (3, "a", None, "x"), (4, "a", [0.0, 0.0], "x"), (5, "a", [1.0], "x")]
    df = spark.createDataFrame(rows, "id long, chunk string, v array<float>, note string")
    good, bad = index.build_from_vectors(df, ["id", "chunk"], "v", 2)
    assert sorted((r.id, r.chunk) for r in good.collect()) == [(1, "a"), (1, "b")]
    assert sorted((r.id, r.reason) for r in bad.collect()) == [
        (2, "duplicate_key"), (2, "duplicate_key"), (3, "null_vector"), (4, "zero_vector"), (5, "wrong_dimension")]


def test_vectors_are_handed_over_as_whole_arrays(spark):
    from ragloom.functions.embedders import FunctionEmbedder, HashingEmbedder
    from ragloom.operators.embedding import embed_column, vector_array
    one, other = np.array([1, 2], np.float32), np.array([3], np.float32)
    assert vector_array([None, one, None, other]).to_pylist() == [None, [1.0, 2.0], None, [3.0]]
    assert vector_array([None]).to_pylist() == [None] and len(vector_array([])) == 0
    texts = ["pump leak", None, "", "leak, leak", "valve"]
    df = spark.createDataFrame(list(enumerate(texts)), "id int, t string").coalesce(1)
    length = FunctionEmbedder(lambda ts: [[float(len(t))] for t in ts], 1, "length")
    for model in (HashingEmbedder(16), length):
        got = {r.id: r.v for r in df.select("id", embed_column("t", model, batch_size=2).alias("v")).collect()}
        want = [None if t is None else model.embed([t])[0] for t in texts]
        assert got == {i: None if v is None or not np.any(v) else [float(x) for x in v] for i, v in enumerate(want)}
