"""Keyed tables whose upkeep costs what the change costs.

A table is a list of immutable segments (Parquet folders), oldest first. An
update writes one small segment with the new rows and with marks for vanished
keys; a reader takes the rows whose key no newer segment holds. Small segments
are merged into larger ones when an update has grown to half their size, so a
table of n rows has about log(n) segments and a row is rewritten about as often.

Every version is a small file that names its segments. It appears last and at
once, so readers never see half an update. One writer at a time is safe.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ragloom.session import list_dir, read_text, remove_folder, write_text

MERGE_RATIO = 2  # merge an older segment of at most this many times the newer rows


class SegmentedTable:
    """The versions of one table under ``root``, keyed by the columns ``key``."""

    def __init__(self, spark: SparkSession, root: str, key: list[str] | None = None):
        self.spark, self.root, self.key = spark, root.rstrip("/"), key
        self._made: dict[int, str] = {}

    def latest_version(self) -> int | None:
        names = [n[1:-5] for n in list_dir(self.spark, f"{self.root}/versions") if n.endswith(".json")]
        return max(map(int, names), default=None)

    def exists(self) -> bool:
        return self.latest_version() is not None

    def _version(self, version: int | None = None) -> dict:
        v = self.latest_version() if version is None else version
        if v is None:
            raise FileNotFoundError(f"no table version under {self.root}")
        return json.loads(read_text(self.spark, f"{self.root}/versions/v{v:06d}.json"))

    def settings(self, version: int | None = None) -> dict:
        """What the writer noted about a version; empty without one."""
        return self._version(version)["settings"] if self.exists() else {}

    def segments(self, version: int | None = None) -> list[tuple[int, int]]:
        """(number, rows and marks) of a version's segments, oldest first."""
        return [tuple(s) for s in self._version(version)["segments"]]

    def read(self, version: int | None = None) -> DataFrame:
        """The rows of a version, by default the latest."""
        found = self._version(version)
        return self._newest([n for n, _ in found["segments"]], found["key"]).where(~F.col("_gone")).drop("_gone")

    def _path(self, segment: int) -> str:
        return f"{self.root}/segments/_segment={segment}"

    def _newest(self, segments: list[int], key: list[str]) -> DataFrame:
        """For each key the rows and marks of the newest segment that has it.

        Only the keys of all but the oldest segment are joined; Spark
        broadcasts them while they are few, and the oldest rows stay in place.
        """
        rows = self.spark.read.option("basePath", f"{self.root}/segments").parquet(*map(self._path, segments))
        if len(segments) > 1:
            newer = rows.where(F.col("_segment") > segments[0]) \
                .select(*[F.col(k).alias(f"_new_{k}") for k in key], F.col("_segment").alias("_newer")).distinct()
            later = F.col("_newer") > F.col("_segment")
            for k in key:
                later &= F.col(k).eqNullSafe(F.col(f"_new_{k}"))
            rows = rows.join(newer, later, "left_anti")
        return rows.drop("_segment")

    def _write(self, rows: DataFrame, segment: int) -> tuple[int, int]:
        """Write a segment, replacing what a failed attempt may have left."""
        rows.write.mode("overwrite").parquet(self._path(segment))
        self._made[segment] = self._path(segment)
        return segment, self.spark.read.parquet(self._path(segment)).count()

    def _publish(self, segments: list[tuple[int, int]], settings: dict) -> int:
        last = self.latest_version()
        v = (last or 0) + 1
        write_text(self.spark, f"{self.root}/versions/v{v:06d}.json",
                   json.dumps({"segments": segments, "key": self.key, "settings": settings}, sort_keys=True))
        # Readers may still use the version before; older segments that this
        # object wrote itself are removed.
        used = {n for n, _ in segments} | ({n for n, _ in self.segments(last)} if last else set())
        for segment in [s for s in self._made if s not in used]:
            remove_folder(self.spark, self._made.pop(segment))
        return v

    def _next_segment(self) -> int:
        return max((n for n, _ in self.segments()), default=0) + 1 if self.exists() else 1

    def replace(self, rows: DataFrame, settings: dict) -> int:
        """A new version that holds exactly ``rows``; returns its number."""
        segment = self._write(rows.withColumn("_gone", F.lit(False)), self._next_segment())
        return self._publish([segment], settings)

    def update(self, rows: DataFrame, gone: DataFrame | None = None) -> int:
        """A new version in which ``rows`` replace the rows with their keys and
        all other rows with a key in ``gone`` are missing.

        Without rows and keys, the current version stays. Only segments of up
        to about the size of the change are written.
        """
        found = self._version()
        self.key = found["key"]
        new = rows.withColumn("_gone", F.lit(False))
        if gone is not None:
            marks = gone.select(*self.key).distinct().withColumn("_gone", F.lit(True))
            new = new.unionByName(marks, allowMissingColumns=True)
        segments = [tuple(s) for s in found["segments"]]
        added = self._write(new, self._next_segment())
        if not added[1]:
            return self.latest_version()
        segments.append(added)
        start, size = len(segments) - 1, added[1]
        while start and segments[start - 1][1] <= MERGE_RATIO * size:
            start -= 1
            size += segments[start][1]
        if start < len(segments) - 1:
            merged = self._newest([n for n, _ in segments[start:]], self.key)
            if not start:  # nothing older is left to hide
                merged = merged.where(~F.col("_gone"))
            segments[start:] = [self._write(merged, added[0] + 1)]
        return self._publish(segments, found["settings"])
