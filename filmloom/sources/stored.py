"""Parquet tables with atomic commits and idempotent batch writes.

Rows are first staged in a new directory under ``data/``. They become visible when a JSON commit
file under ``log/`` references that directory, so readers see either the old version or the new one.
The commit log also serves as the audit trail. This module never deletes data: directories that the
latest commit does not reference may be removed by the storage retention policy.
"""

import json
import time
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count_if, expr
from pyspark.sql.types import StructType

from filmloom.sources.filesystem import FileSystem
from filmloom.workspace import is_broadcastable, new_scratch_path

MAX_PENDING_PARTS = 16


class BatchId(NamedTuple):
    """Idempotency key for a write: a source and a batch number that increases per source."""

    source: str
    number: int = 0


@dataclass(frozen=True)
class StagedWrite:
    """Rows that have been written to storage but not yet committed."""

    folder: str
    schema: StructType
    rows: int
    seconds: float
    measured: Mapping[str, Any]

    @property
    def part(self) -> dict[str, int]:
        """This write as an entry of ``LogEntry.parts``."""
        return {self.folder: self.rows}


@dataclass(frozen=True)
class LogEntry:
    """The table state after a commit. ``parts`` maps data directories to their row counts."""

    version: int = 0
    rows_loaded: int = 0
    seconds: float = 0.0
    parts: Mapping[str, int] = field(default_factory=dict)
    batches: Mapping[str, int] = field(default_factory=dict)
    details: Mapping[str, Any] = field(default_factory=dict)
    schema: Mapping[str, Any] | None = None


class StoredTable:
    """A versioned Parquet table at ``path``. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._files = FileSystem(spark, self.path)
        self._newest_seen = LogEntry()

    def _log_path(self, version: int) -> str:
        return f"{self.path}/log/{version:010d}.json"

    def latest(self) -> LogEntry:
        """Return the latest log entry, or version 0 if the table does not exist.

        Older entries may have been removed. The log is only re-listed if the cached entry is stale.
        """
        cached = self._newest_seen
        has_next, has_cached = (
            self._files.count(self._log_path(cached.version + n)) for n in (1, 0)
        )
        if has_next or not has_cached:
            name = self._files.last_name(f"{self.path}/log/[0-9]*.json")
            fields = (
                json.loads(self._files.read_text(f"{self.path}/log/{name}"))
                if name
                else {}
            )
            self._newest_seen = cached = LogEntry(**fields)
        return cached

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self.latest().version > 0

    def has_applied(self, batch_id: BatchId | None) -> bool:
        """Return whether this batch, or a later one from the same source, has been committed."""
        return (
            batch_id is not None
            and self.latest().batches.get(batch_id.source, -1) >= batch_id.number
        )

    def history(self, details_type: str = "map<string,string>") -> DataFrame:
        """Return the commit history: ``version``, ``rows_loaded``, ``seconds`` and ``details``."""
        schema = f"version bigint, rows_loaded bigint, seconds double, details {details_type}"
        return self.spark.read.json(f"{self.path}/log", schema)

    def _scan(self, schema: StructType, parts: Mapping[str, int]) -> DataFrame:
        part_paths = [
            f"{self.path}/{folder}" for folder, row_count in parts.items() if row_count
        ]
        if not part_paths:
            return self.spark.createDataFrame([], schema.toNullable()).limit(0)
        return self.spark.read.schema(schema).parquet(*part_paths)

    def _current(self) -> tuple[StructType, Mapping[str, int]]:
        entry = self.latest()
        if not entry.version:
            raise FileNotFoundError(f"No table at {self.path}")
        return StructType.fromJson(entry.schema), entry.parts

    def read(self) -> DataFrame:
        """Read a snapshot as of the latest commit; later writes do not affect the result."""
        return self._scan(*self._current())

    def read_staged(self, staged: StagedWrite) -> DataFrame:
        """Read the rows of a staged write, whether or not it has been committed."""
        return self._scan(staged.schema, staged.part)

    def stage(self, df: DataFrame, **metrics: Column) -> StagedWrite:
        """Write rows without committing, collecting the row count and ``metrics`` in one pass."""
        return self._write(df, [], metrics)

    def stage_where(
        self, df: DataFrame, condition: Column, columns: Sequence[str]
    ) -> tuple[StagedWrite, DataFrame]:
        """Stage ``columns`` of the rows that match ``condition``, and return the rejected rows too.

        Both outputs come from a single pass, so an expensive ``df`` is only computed once.
        """
        flagged_df = df.withColumn("accepted", condition.eqNullSafe(True))
        staged = self._write(
            flagged_df, ["accepted"], {"accepted": count_if("accepted")}
        )
        n_accepted = staged.measured["accepted"]
        rejected_df = self._scan(
            df.schema, {f"{staged.folder}/accepted=false": staged.rows - n_accepted}
        )
        schema = StructType([df.schema[name] for name in columns])
        accepted = StagedWrite(
            f"{staged.folder}/accepted=true", schema, n_accepted, staged.seconds, {}
        )
        return accepted, rejected_df

    def _write(
        self, df: DataFrame, partition_by: Sequence[str], metrics: Mapping[str, Column]
    ) -> StagedWrite:
        folder = f"data/{uuid.uuid4().hex}"
        observation = Observation()
        aggregates = [metric.alias(name) for name, metric in metrics.items()]
        start_time = time.monotonic()
        observed_df = df.observe(observation, expr("count(1) AS _rows"), *aggregates)
        observed_df.write.parquet(
            f"{self.path}/{folder}", partitionBy=partition_by or None
        )
        metric_values = dict(observation.get)
        row_count = metric_values.pop("_rows")
        return StagedWrite(
            folder, df.schema, row_count, time.monotonic() - start_time, metric_values
        )

    def commit(
        self,
        staged: StagedWrite,
        retained_parts: Mapping[str, int] | None = None,
        batch_id: BatchId | None = None,
        details: Mapping[str, Any] | None = None,
    ) -> LogEntry:
        """Commit a new table version consisting of ``retained_parts`` and the staged rows."""
        previous = self.latest()
        if (
            retained_parts
            and StructType.fromJson(previous.schema).toNullable()
            != staged.schema.toNullable()
        ):
            raise ValueError(f"The new rows do not have the columns of {self.path}")
        entry = LogEntry(
            version=previous.version + 1,
            rows_loaded=staged.rows,
            seconds=staged.seconds,
            parts={**(retained_parts or {}), **staged.part},
            batches={
                **previous.batches,
                **({batch_id.source: batch_id.number} if batch_id else {}),
            },
            details=staged.measured if details is None else details,
            schema=staged.schema.jsonValue(),
        )
        self._files.create_text(
            self._log_path(entry.version), json.dumps(asdict(entry))
        )
        self._newest_seen = entry
        return entry

    def create(self, df: DataFrame) -> LogEntry:
        """Create the table from ``df``. If it already exists, raise without modifying it."""
        if self.exists():
            raise FileExistsError(f"The table at {self.path} exists already")
        return self.replace(df)

    def replace(self, df: DataFrame) -> LogEntry:
        """Overwrite the table with ``df``."""
        return self.commit(self.stage(df))

    def append(self, df: DataFrame, batch_id: BatchId | None = None) -> LogEntry:
        """Append rows, skipping the write if the batch has already been committed."""
        if self.has_applied(batch_id):
            return self.latest()
        return self.commit(self.stage(df), self.latest().parts, batch_id)


def create_scratch_table(spark: SparkSession, name: str) -> StoredTable:
    """Return a table at a new path in the shared scratch directory."""
    return StoredTable(spark, new_scratch_path(spark, name))


def _split_base_and_pending(
    parts: Mapping[str, int],
) -> tuple[dict[str, int], dict[str, int]]:
    base, *pending = parts.items()
    return dict([base]), dict(pending)


class KeyedTable(StoredTable):
    """A merge-on-read table with one row per key. Upsert cost scales with changes, not table size.

    ``fold`` reduces rows to one per key, for example by taking the latest version or summing
    counts, and must give the same result when applied incrementally. Keys must not be null. Changes
    are appended and merged at read time until enough accumulate to justify compaction.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        fold: Callable[[DataFrame], DataFrame],
    ):
        super().__init__(spark, path)
        self.keys = list(keys)
        self.fold = fold

    def read(self, staged: StagedWrite | None = None) -> DataFrame:
        """Read one row per key, optionally merging in the uncommitted changes in ``staged``."""
        schema, parts = self._current()
        if staged:
            parts = {**parts, **staged.part}
        base_part, pending_parts = _split_base_and_pending(parts)
        base_df = self._scan(schema, base_part)
        if not pending_parts:
            return base_df
        changes_df = self._scan(schema, pending_parts)
        changed_keys_df = changes_df.select(*self.keys)
        if is_broadcastable(base_df) or not is_broadcastable(changed_keys_df):
            return self.fold(self._scan(schema, parts))
        # The changed keys are small enough to broadcast, so unchanged rows avoid a shuffle.
        merged_df = self.fold(
            base_df.join(changed_keys_df, self.keys, "semi").unionByName(changes_df)
        )
        return merged_df.unionByName(base_df.join(changed_keys_df, self.keys, "anti"))

    def lookup(self, keys: DataFrame) -> DataFrame:
        """Return the rows for ``keys``. Pending changes are merged for those keys only."""
        return self.fold(super().read().join(keys.distinct(), self.keys, "semi"))

    def merge(self, df: DataFrame, batch_id: BatchId | None = None) -> LogEntry:
        """Upsert rows, creating the table if needed. Already committed batches are skipped."""
        if self.has_applied(batch_id):
            return self.latest()
        return self.merge_staged(self.stage(self.fold(df)), batch_id)

    def merge_staged(
        self, staged: StagedWrite, batch_id: BatchId | None = None
    ) -> LogEntry:
        """Commit staged changes, which must have one row per key, and compact if needed."""
        entry = self.commit(staged, self.latest().parts, batch_id)
        base_part, pending_parts = _split_base_and_pending(entry.parts)
        if len(pending_parts) > MAX_PENDING_PARTS:
            if 4 * sum(pending_parts.values()) >= sum(base_part.values()):
                self.compact()
            else:
                self.commit(
                    self.stage(self.fold(self._scan(staged.schema, pending_parts))),
                    base_part,
                )
        return entry

    def compact(self) -> LogEntry:
        """Rewrite the table as a single part that plain Parquet readers can read directly."""
        return self.replace(self.read())
