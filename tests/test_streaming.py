"""Stream jobs: restarts resume, retries add nothing, results equal batch jobs."""

from __future__ import annotations

from pyspark.sql import functions as F

from ragloom.functions.embedders import HashingEmbedder
from ragloom.operators.changes import apply_changes
from ragloom.operators.index import IndexStore
from ragloom.plans.notes import sync_notes_index
from ragloom.plans.serving import score_requests
from ragloom.streaming import jobs as sj

REQ_SCHEMA = "request_id long, client_id string, received_at timestamp, body string"


def _answer_fn(texts):
    return texts.select("qkey", F.concat(F.lit("re: "), "question").alias("answer"))


def test_request_stream_equals_batch_scoring(spark, tmp_path):
    # Made-up request log for the test: request 2 is retried in a later file.
    log = [(1, "c1", "2024-01-01 00:00:00", '{"dataframe_split": {"data": [["a"], ["b"]]}}'),
           (2, "c1", "2024-01-01 00:00:01", '{"dataframe_split": {"data": [["c"]]}}'),
           (3, "c2", "2024-01-01 00:00:02", "not json"),
           (2, "c1", "2024-01-01 00:00:05", '{"dataframe_split": {"data": [["c"]]}}'),
           (4, "c2", "2024-01-01 00:00:06", '{"dataframe_split": {"data": []}}')]
    df = spark.createDataFrame(log, "request_id long, client_id string, t string, body string") \
        .select("request_id", "client_id", F.col("t").cast("timestamp").alias("received_at"), "body")
    land, out, ck = (str(tmp_path / p) for p in ("land", "out", "ck"))
    files = [df.where("request_id in (1, 2) and received_at < '2024-01-01 00:00:03'"),
             df.where("request_id = 3"),
             df.where("received_at >= '2024-01-01 00:00:05'")]
    schema = df.schema
    result = None
    for i, part in enumerate(files):
        part.write.parquet(f"{land}/f{i}")
        stream = sj.stream_files(spark, f"{land}/f*", schema, max_files_per_trigger=1)
        result = sj.answer_request_stream(spark, stream,
                                          lambda b: score_requests(spark, b, _answer_fn), out, ck)
    batch = score_requests(spark, df, _answer_fn)
    assert sorted(map(tuple, result.collect())) == sorted(map(tuple, batch.collect()))
    assert result.count() == 4


def test_change_stream_sync_equals_merge_then_build(spark, tmp_path):
    notes = spark.createDataFrame([(1, "pump leak", "fixed"), (2, "noise", "greased"),
                                   (3, "valve stuck", "freed")],
                                  "id long, investigation_notes string, resolution_notes string")
    cs = "change_seq long, id long, change_type string, investigation_notes string, " \
         "resolution_notes string, changed_at timestamp"
    batches = [[(1, 1, "update", "pump leak again", "sealed", None),
                (2, 3, "delete", None, None, None), (3, 9, "insert", "new fan", "ok", None)],
               [(1, 1, "update", "pump leak again", "sealed", None),   # replayed copy
                (4, 9, "delete", None, None, None), (5, 2, "update", "loud noise", "x", None),
                (6, 9, "insert", "fan back", "ok", None)]]
    land, root, ck = (str(tmp_path / p) for p in ("land", "root", "ck"))
    e = HashingEmbedder(32)
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, cs).write.parquet(f"{land}/f{i}")
        stream = sj.stream_files(spark, f"{land}/f*", spark.createDataFrame([], cs).schema)
        got = sj.sync_index_from_changes(spark, stream, root, e, ck, initial_notes=notes)
    all_changes = spark.createDataFrame([r for b in batches for r in b], cs)
    want = sync_notes_index(spark, IndexStore(spark, str(tmp_path / "fresh")),
                            apply_changes(notes, all_changes), e)

    def key(df):
        return sorted((r.id, r.chunk_no, r.chunk_exploded, r.resolution_notes) for r in df.collect())

    assert key(got) == key(want)
    assert {r.id for r in got.collect()} == {1, 2, 9}


def test_small_part_files_of_a_table_share_a_batch(spark, tmp_path):
    spark.range(60).repartition(6).write.parquet(f"{tmp_path}/numbers.parquet")
    sizes = []
    sj.run_available(sj.stream_table(spark, str(tmp_path), "numbers"), lambda batch, _: sizes.append(batch.count()),
                     f"{tmp_path}/ck")
    assert sizes == [60]
