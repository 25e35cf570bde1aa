"""A merge-on-read Parquet table with numbered revisions, for jobs that upsert rows.

Each revision is written to a new segment folder and is committed once the table's pointer lists it. An upsert therefore
writes only its own rows, and is atomic and idempotent. Whenever COMPACTION_FAN_IN segments of the same generation
accumulate, they are compacted into one segment of the next generation. The number of segments per read and the write
amplification thus grow only logarithmically with the number of revisions.
"""

import uuid
from collections.abc import Collection, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, struct
from pyspark.sql.types import StructType

from doorstep.sources import files
from doorstep.sources.tables import create_small_dataframe

REVISION = "revision"
COMPACTION_FAN_IN = 8
NUM_BUCKETS = 1024

_BUCKET = "bucket"


@dataclass(frozen=True)
class _Segment:
    """A folder holding revisions ``first`` to ``last``, with one subfolder for each of its ``buckets``."""

    name: str
    first: int
    last: int
    generation: int
    buckets: list[int]


class UpsertTable:
    """A table stored as revisions in a folder. A revision's rows replace all earlier rows with the same ``key``.

    Rows are hashed on the ``cluster`` expressions into NUM_BUCKETS subfolders, which allows bucket pruning on read.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema_ddl: str,
        key: Sequence[str] = (),
        cluster: Sequence[Column] = (),
    ):
        self._spark = spark
        self._folder = folder
        self._key = list(key)
        self._schema = StructType.fromDDL(f"{schema_ddl}, {REVISION} bigint")
        self._bucket = (
            pmod(F.hash(*cluster), NUM_BUCKETS).alias(_BUCKET) if cluster else None
        )

    def has(self, revision: int) -> bool:
        """Return whether the revision is committed."""
        return any(first <= revision <= last for first, last in self._state()[0])

    def latest(self) -> int | None:
        """Return the highest committed revision, or None if there is none."""
        return max((last for _, last in self._state()[0]), default=None)

    def commit(self, df: DataFrame, revision: int) -> None:
        """Write a revision unless it is already committed. Revision numbers must be strictly increasing."""
        if self.has(revision):
            return
        self.compact()
        ranges, segments = self._state()
        if ranges and revision < ranges[-1][1]:
            raise ValueError(
                f"revision {ranges[-1][1]} is committed, so this one needs a higher number than {revision}"
            )
        first = (
            ranges.pop()[0] if ranges and revision == ranges[-1][1] + 1 else revision
        )
        new_segment = self._write(
            df.withColumn(REVISION, lit(revision).cast("long")), revision, revision, 0
        )
        self._switch([*ranges, [first, revision]], [*segments, new_segment])

    def compact(self) -> None:
        """Merge eligible segments, dropping superseded rows. An interrupted compaction leaves the table intact."""
        ranges, segments = self._state()
        while (
            len(tail := segments[-COMPACTION_FAN_IN:]) == COMPACTION_FAN_IN
            and tail[0].generation == tail[-1].generation
        ):
            merged = self._write(
                self._current(self._scan(tail)),
                tail[0].first,
                tail[-1].last,
                tail[0].generation + 1,
            )
            segments = [*segments[:-COMPACTION_FAN_IN], merged]
            self._switch(ranges, segments)

    def revision(self, revision: int) -> DataFrame:
        """Return the rows written by one revision, except those that compaction has dropped."""
        matching_segments = [
            segment
            for segment in self._state()[1]
            if segment.first <= revision <= segment.last
        ]
        return self._scan(matching_segments).filter(col(REVISION) == revision)

    def history(self, near: DataFrame | None = None) -> DataFrame:
        """Return all stored rows with their REVISION, even if superseded. ``near`` prunes to its rows' buckets."""
        buckets = (
            None
            if near is None
            else {row[0] for row in near.select(self._bucket).distinct().collect()}
        )
        return self._scan(self._state()[1], buckets)

    def read(self) -> DataFrame:
        """Return the rows of the latest revision for each key, or all rows if the table has no key."""
        return self._current(self.history()).drop(REVISION)

    def unused_folders(self) -> list[str]:
        """List folders orphaned by compaction or interrupted writes. Delete them only while the table is not in use."""
        active_names = {segment.name for segment in self._state()[1]}
        segment_paths = files.glob_paths(
            self._spark, files.join_path(self._folder, "revisions-*")
        )
        return [
            path
            for path in segment_paths
            if path.rpartition("/")[2] not in active_names
        ]

    def _state(self) -> tuple[list[list[int]], list[_Segment]]:
        """Return the ranges of consecutive committed revisions and the segments, oldest first."""
        state = files.read_pointer(self._spark, self._folder) or {
            "revisions": [],
            "segments": [],
        }
        return state["revisions"], [
            _Segment(**segment) for segment in state["segments"]
        ]

    def _switch(self, ranges: list[list[int]], segments: list[_Segment]) -> None:
        files.switch_pointer(
            self._spark,
            self._folder,
            {"revisions": ranges, "segments": list(map(asdict, segments))},
        )

    def _write(self, df: DataFrame, first: int, last: int, generation: int) -> _Segment:
        name = f"revisions-{first}-{last}-{uuid.uuid4().hex}"
        path = files.join_path(self._folder, name)
        df = df.select(*self._schema.names)
        if self._bucket is None:
            df.write.parquet(files.join_path(path, f"{_BUCKET}=0"))
        else:
            df.select("*", self._bucket).hint("rebalance", _BUCKET).write.parquet(
                path, partitionBy=_BUCKET
            )
        bucket_folders = files.glob_paths(
            self._spark, files.join_path(path, f"{_BUCKET}=*")
        )
        return _Segment(
            name,
            first,
            last,
            generation,
            [int(folder.rpartition("=")[2]) for folder in bucket_folders],
        )

    def _scan(
        self, segments: list[_Segment], buckets: Collection[int] | None = None
    ) -> DataFrame:
        paths = [
            files.join_path(self._folder, segment.name, f"{_BUCKET}={bucket}")
            for segment in segments
            for bucket in segment.buckets
            if buckets is None or bucket in buckets
        ]
        if not paths:
            return create_small_dataframe(self._spark, [], self._schema)
        return self._spark.read.schema(self._schema).parquet(*paths)

    def _current(self, df: DataFrame) -> DataFrame:
        if not self._key:
            return df
        # Joining on a struct forces a dedicated shuffle on each side, which lets Spark split skewed keys.
        join_key = struct(*self._key, REVISION)
        latest_df = (
            df.groupBy(*self._key)
            .agg(F.max(REVISION).alias(REVISION))
            .select(join_key.alias("latest"))
        )
        return df.join(latest_df, join_key == col("latest"), "left_semi")
