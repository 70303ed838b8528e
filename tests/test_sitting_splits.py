"""Tests that a large micro-batch of synthetic ratings is split into partitions of bounded size."""

from pyspark.sql.functions import spark_partition_id

from filmloom.session import temporary_settings
from filmloom.streaming.ratings import start_sessionization_stream
from filmloom.streaming.runner import StreamRun, read_raw_stream, with_small_splits
from tests.rows import make_rating, make_raw_df


def test_partition_size_does_not_scale_with_batch_size(spark, tmp_path):
    ratings_df = make_raw_df(
        spark, "ratings", [make_rating(user, 1, 4.0) for user in range(6)]
    ).coalesce(1)
    ratings_df.write.option("maxRecordsPerFile", 1).parquet(f"{tmp_path}/landing")
    # Spark counts each file as 4 MiB and, with one core, would pack them all into one partition.
    with temporary_settings(spark, {"spark.sql.files.minPartitionNum": "1"}):
        stream_df = read_raw_stream(
            with_small_splits(spark), f"{tmp_path}/landing", "ratings"
        )
    keyed_by_partition_df = stream_df.withColumn(
        "user_id", spark_partition_id().cast("bigint")
    )
    query = start_sessionization_stream(
        keyed_by_partition_df, f"{tmp_path}/table", StreamRun(f"{tmp_path}/checkpoint")
    )
    assert query.awaitTermination(120)
    assert spark.read.format("statestore").load(f"{tmp_path}/checkpoint").count() == 6
