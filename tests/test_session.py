"""Session helpers: spreading rows over cores and writing work tables."""

from __future__ import annotations

from ragloom.session import materialize, spread, work_root


def test_spread_keeps_every_row_and_uses_all_cores(spark):
    # A repeated value stands in for a hot key; placement must not depend on it.
    df = spark.createDataFrame([("hot",)] * 300 + [(f"t{i}",) for i in range(50)], "t string")
    out = spread(df.coalesce(1), spark)
    assert out.rdd.getNumPartitions() >= spark.sparkContext.defaultParallelism
    assert sorted(r.t for r in out.collect()) == sorted(r.t for r in df.collect())


def test_materialize_round_trips_under_the_work_folder(spark):
    df = spark.createDataFrame([(1, None), (2, "x")], "id long, v string")
    out = materialize(df, spark, "roundtrip")
    assert sorted(map(tuple, out.collect())) == [(1, None), (2, "x")]
    def bare(path):
        return path.replace("file:", "").lstrip("/")

    assert bare(out.inputFiles()[0]).startswith(bare(work_root(spark)))
