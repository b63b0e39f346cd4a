"""Parquet tables with exactly-once upserts and appends, tracked by batch ID."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from statloom.operators.ranking import deduplicate_by_key
from statloom.sources.folders import Folder
from statloom.workspace import create_local_df

MAX_SEGMENTS = 16
# When committing many batches in sequence, defer compaction until the segment count exceeds this limit.
_MAX_WAITING_SEGMENTS = 1024

VersionResolver = Callable[[DataFrame], DataFrame]
"""Reduces rows tagged with a `_batch` ID to one per key. Pre-reducing consecutive batches must not change the result."""


def keep_latest(keys: Sequence[str], order_by: Sequence[str] = ()) -> VersionResolver:
    """Return a resolver that keeps the last row per key in `order_by` order, breaking ties by latest batch."""
    return lambda versions: deduplicate_by_key(
        versions, keys, [*order_by, "_batch"], last=True
    )


class StoredTable:
    """A merge-on-read table that commits each batch as a new segment, so write cost scales with the batch, not the table.

    Reads use `resolve` to merge the versions of each key. When segments accumulate, the newest are compacted into one,
    along with any older ones that are not much larger, so a row is rewritten only a logarithmic number of times.

    A commit lists the current segments. Readers see the previous snapshot until the commit is written, so an interrupted
    job loses no data and can retry the batch. Concurrent writers are not supported. Columns prefixed with an underscore
    are used only by `resolve` and are hidden from readers.
    """

    def __init__(
        self, spark: SparkSession, folder: str, schema: str, resolve: VersionResolver
    ):
        self._spark = spark
        self._schema = StructType.fromDDL(f"{schema}, _batch bigint")
        self._resolve = resolve
        self._data = Folder(spark, f"{folder}/data")
        self._commits = Folder(spark, f"{folder}/commits")

    def _last_commit(self) -> dict:
        names = self._commits.names()
        return (
            json.loads(self._commits.first_line(names[-1]))
            if names
            else {"number": 0, "batch": -1, "segments": []}
        )

    def _commit(self, previous: dict, **changes) -> dict:
        commit = {**previous, "number": previous["number"] + 1, **changes}
        self._commits.create(
            f"{commit['number']:020d}.json", json.dumps(commit).encode()
        )
        return commit

    def _resolved(self, segments: Sequence[str]) -> DataFrame:
        if not segments:
            return create_local_df(self._spark, [], self._schema)
        versions = self._spark.read.schema(self._schema).parquet(
            *[f"{self._data.path}/{name}" for name in segments]
        )
        return self._resolve(versions) if len(segments) > 1 else versions

    def _write(self, rows: DataFrame, *partition_cols: str) -> str:
        name = f"segment-{uuid.uuid4().hex[:16]}"
        typed_df = rows.select(
            *[F.col(field.name).cast(field.dataType) for field in self._schema],
            *partition_cols,
        )
        typed_df.write.partitionBy(*partition_cols).parquet(f"{self._data.path}/{name}")
        return name

    def _compact(self, commit: dict, most: int) -> dict:
        segments = commit["segments"]
        if len(segments) <= most:
            return commit
        sizes = [self._data.size(name) for name in segments]
        merge_start = MAX_SEGMENTS - 1
        while merge_start and sizes[merge_start - 1] <= sum(sizes[merge_start:]):
            merge_start -= 1
        merged_df = self._resolved(segments[merge_start:]).withColumn(
            "_batch", F.lit(commit["batch"])
        )
        return self._commit(
            commit, segments=[*segments[:merge_start], self._write(merged_df)]
        )

    @property
    def last_batch(self) -> int:
        """The ID of the last committed batch, or -1 if there is none."""
        return self._last_commit()["batch"]

    def read(self) -> DataFrame:
        """Read the table as of the latest commit."""
        visible_cols = [name for name in self._schema.names if not name.startswith("_")]
        return self._resolved(self._last_commit()["segments"]).select(*visible_cols)

    def upsert(self, batch_id: int, batch: DataFrame) -> None:
        """Upsert a batch unless it is already committed. The batch must have at most one row per key."""
        commit = self._last_commit()
        if batch_id > commit["batch"]:
            segments = [
                *commit["segments"],
                self._write(batch.withColumn("_batch", F.lit(batch_id))),
            ]
            self._compact(
                self._commit(commit, batch=batch_id, segments=segments), MAX_SEGMENTS
            )

    def upsert_in_turn(self, batches: DataFrame, sequence_col: str) -> None:
        """Upsert batches numbered from 1 by `sequence_col`, writing them in one job and committing each separately."""
        commit = self._last_commit()
        base_batch_id = commit["batch"]
        segment_dir = self._write(
            batches.withColumn("_batch", F.col(sequence_col) + base_batch_id),
            sequence_col,
        )
        for offset in sorted(
            int(name.removeprefix(f"{sequence_col}="))
            for name in self._data.names(segment_dir)
        ):
            segments = [*commit["segments"], f"{segment_dir}/{sequence_col}={offset}"]
            commit = self._commit(
                commit, batch=base_batch_id + offset, segments=segments
            )
            commit = self._compact(commit, _MAX_WAITING_SEGMENTS)
        self._compact(commit, MAX_SEGMENTS)

    def superseded(self) -> list[str]:
        """Return the folders not referenced by the latest commit, for cleanup by a retention policy."""
        active_dirs = {
            segment.split("/")[0] for segment in self._last_commit()["segments"]
        }
        return [
            f"{self._data.path}/{name}"
            for name in self._data.names()
            if name not in active_dirs
        ]


class AppendedTable:
    """An append-only table that writes each batch to a hidden staging folder and commits it with a rename."""

    def __init__(self, spark: SparkSession, folder: str, schema: str | StructType):
        self._spark = spark
        self._schema = schema
        self._data = Folder(spark, f"{folder}/data")

    def append(self, batch_id: int, batch: DataFrame) -> None:
        """Append a batch unless it is already committed."""
        batch_dir = f"batch-{batch_id:012d}"
        staging_dir = f"_draft-{uuid.uuid4().hex}"
        if not self._data.exists(batch_dir):
            batch.write.parquet(f"{self._data.path}/{staging_dir}")
            self._data.rename(staging_dir, batch_dir)

    def read(self) -> DataFrame:
        if not self._data.exists("."):
            return create_local_df(self._spark, [], self._schema)
        return (
            self._spark.read.schema(self._schema)
            .option("recursiveFileLookup", True)
            .parquet(self._data.path)
        )
