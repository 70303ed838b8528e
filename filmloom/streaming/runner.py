"""Read a landing directory as a stream and start queries that resume from their checkpoints."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, unix_seconds
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from filmloom.functions.casts import epoch_to_date
from filmloom.session import temporary_settings
from filmloom.sources.raw import RATING_COLUMNS, RATINGS_FILE_SCHEMA, SCHEMAS
from filmloom.sources.stored import BatchId
from filmloom.workspace import scratch_scope

FILES_PER_BATCH = 10_000
SMALL_SPLIT_BYTES = 4 * 2**20

# Keep state in RocksDB on local disk rather than on the heap, and merge sessions within each
# partition before the shuffle so that a very active user does not skew a single task.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}


def with_small_splits(spark: SparkSession) -> SparkSession:
    """Clone the session with small input splits, for streams whose tasks buffer input in memory.

    Regardless of batch size, each task then reads about ``SMALL_SPLIT_BYTES``, or one Parquet row
    group if that is larger. A source uses the split settings of the session that created it.
    """
    session = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    session.conf.set("spark.sql.files.maxPartitionBytes", SMALL_SPLIT_BYTES)
    return session


def read_raw_stream(
    spark: SparkSession,
    landing_dir: str,
    table_name: str,
    file_format: str = "parquet",
    **options: object,
) -> DataFrame:
    """Stream the files that arrive in ``landing_dir`` using the declared schema of a raw table.

    ``options`` are passed to Spark's file source, e.g. ``maxBytesPerTrigger`` to limit batch size.
    """
    reader = spark.readStream.format(file_format).schema(SCHEMAS[table_name])
    return reader.load(landing_dir, recursiveFileLookup=True, **options)


def read_ratings_csv_stream(
    spark: SparkSession, landing_dir: str, **options: object
) -> DataFrame:
    """Stream the ratings CSV files that arrive in ``landing_dir`` as raw ratings.

    ``received_on`` is the file's modification date in UTC. Unparseable values become null, which
    the jobs treat as invalid. A header mismatch fails the stream with an error naming the file.
    """
    schema = ", ".join(
        f"`{name}` {data_type}" for name, data_type in RATINGS_FILE_SCHEMA.items()
    )
    reader = spark.readStream.format("csv").schema(schema)
    ratings_df = reader.load(
        landing_dir,
        header=True,
        enforceSchema=False,
        escape='"',
        recursiveFileLookup=True,
        **options,
    )
    modified_epoch_s = unix_seconds(col("_metadata.file_modification_time"))
    return ratings_df.select("*", epoch_to_date(modified_epoch_s)).toDF(
        *RATING_COLUMNS, "received_on"
    )


def read_file_path_stream(
    spark: SparkSession, landing_dir: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream the ``path`` of each non-empty file in ``landing_dir`` without reading its content."""
    schema = "path string, modificationTime timestamp, length long, content binary"
    reader = spark.readStream.format("binaryFile").schema(schema)
    files_df = reader.load(
        landing_dir, recursiveFileLookup=True, maxFilesPerTrigger=files_per_batch
    )
    return files_df.select("path")


@dataclass(frozen=True)
class StreamRun:
    """The checkpoint location and trigger interval of a streaming job.

    With an ``interval`` such as ``"1 minute"``, the job runs until it is stopped. Without one, it
    processes all available files and terminates.
    """

    checkpoint: str
    interval: str | None = None

    def branch(self, name: str) -> "StreamRun":
        """Return a run with its own checkpoint subdirectory, for one query of a multi-query job."""
        return replace(self, checkpoint=f"{self.checkpoint}/{name}")

    def append_to(
        self, df: DataFrame, path: str, partition_by: Sequence[str] = ()
    ) -> StreamingQuery:
        """Append each row exactly once to the Parquet table at ``path``."""
        writer = (
            df.writeStream.format("parquet")
            .option("path", path)
            .partitionBy(*partition_by)
        )
        spark = df.sparkSession
        settings = {
            name: spark.conf.get(name, value)
            for name, value in STATE_STORE_DEFAULTS.items()
        }
        with temporary_settings(spark, settings):
            return self._start(writer)

    def for_each_batch(
        self, df: DataFrame, process_batch: Callable[[DataFrame, BatchId], object]
    ) -> StreamingQuery:
        """Call ``process_batch`` on each micro-batch with an ID that is stable across replays."""

        def process_with_batch_id(batch_df: DataFrame, batch_number: int) -> None:
            # The query ID is stored in the checkpoint, so it resets only when batch numbers do.
            spark_context = batch_df.sparkSession.sparkContext
            batch_id = BatchId(
                spark_context.getLocalProperty("sql.streaming.queryId"), batch_number
            )
            with scratch_scope(batch_df.sparkSession):
                process_batch(batch_df, batch_id)

        return self._start(df.writeStream.foreachBatch(process_with_batch_id))

    def _start(self, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return writer.trigger(**trigger).start(checkpointLocation=self.checkpoint)
