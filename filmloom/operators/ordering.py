"""Order-dependent operators. The ordering is always explicit, never the physical row order."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    expr,
    lag,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
)

from filmloom.functions.names import quoted
from filmloom.workspace import materialize

ROWS_PER_CHUNK = 100_000


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column], n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group, with a 1-based row number in ``place``.

    Spark limits each group to ``n`` rows before the shuffle (for ``n`` up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``), so large groups do not cause skew.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).where(col("place") <= n)


def dedup_keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column]
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row by ``order_by``. Null keys compare equal."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_copy", row_number).where("_copy = 1").drop("_copy")


def slice_rows(df: DataFrame, start: int, n: int, order_by: Sequence[str]) -> DataFrame:
    """Return ``n`` rows from offset ``start``, with their 0-based positions in ``row_no``."""
    sortable_row = struct(struct(*order_by).alias("order"), struct("*").alias("row"))
    return (
        df.orderBy(*order_by)
        .offset(start)
        .limit(n)
        .agg(sort_array(collect_list(sortable_row)).alias("rows"))
        .select(posexplode("rows"))
        .select((col("pos").cast("bigint") + start).alias("row_no"), "col.row.*")
    )


def head_rows(df: DataFrame, n: int, order_by: Sequence[str]) -> DataFrame:
    """Return the first ``n`` rows, with a 1-based row number in ``place``."""
    head_df = slice_rows(df, 0, n, order_by)
    return head_df.selectExpr("int(row_no + 1) AS place", *map(quoted, df.columns))


def cumulative_sum(
    df: DataFrame, key: str, block: str, order_by: str, value: Column, name: str
) -> DataFrame:
    """Add a running total of ``value`` per key, ordered by ``block`` and then ``order_by``.

    Each block is summed independently and then offset by the total of the preceding blocks, so a
    key may have any number of rows.
    """
    values_df = materialize(df.withColumn("_value", value))
    key_window = Window.partitionBy(key).orderBy(block)
    block_offsets = (
        values_df.groupBy(key, block)
        .agg(F.sum("_value").alias("_sum"))
        .select(
            key, block, (F.sum("_sum").over(key_window) - col("_sum")).alias("_offset")
        )
    )
    block_running_sum = F.sum("_value").over(
        Window.partitionBy(key, block).orderBy(order_by)
    )
    return (
        values_df.join(materialize(block_offsets), [key, block])
        .withColumn(name, block_running_sum + col("_offset"))
        .drop("_value", "_offset")
    )


def row_number_across_blocks(
    df: DataFrame, keys: Sequence[str], block: Column, name: str
) -> DataFrame:
    """Add a 1-based row number per group, assuming rows are already sorted within ordered blocks.

    A block is a file split or a sorted partition in which each group's rows are contiguous. The
    window function only processes one count per block and group, so groups may be of any size.
    """
    indexed_df = materialize(
        df.withColumns({"_block": block, "_id": monotonically_increasing_id()})
    )
    # Wrap the keys in a struct to make the join null-safe.
    indexed_df = indexed_df.withColumn("_group", struct(lit(0), *keys))
    running_count = F.sum("_rows").over(Window.partitionBy("_group").orderBy("_block"))
    block_offsets = (
        indexed_df.groupBy("_group", "_block")
        .agg(count("*").alias("_rows"), F.max("_id").alias("_last"))
        .select("_group", "_block", (running_count - col("_last")).alias("_shift"))
    )
    return indexed_df.join(materialize(block_offsets), ["_group", "_block"]).selectExpr(
        *map(quoted, df.columns), f"_id + _shift AS {quoted(name)}"
    )


def distributed_row_number(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column], name: str
) -> DataFrame:
    """Compute ``row_number`` for groups too large for one task, using range partitioning."""
    sorted_df = df.repartitionByRange(*keys, *order_by).sortWithinPartitions(
        *keys, *order_by
    )
    return row_number_across_blocks(sorted_df, keys, spark_partition_id(), name)


def distributed_lag(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    value: str,
    rows_per_chunk: int = ROWS_PER_CHUNK,
) -> DataFrame:
    """Add the ``lag`` of ``value`` as ``previous``, for groups too large for one task.

    Groups are split into chunks, and the last row of each chunk is replicated into the next.
    """
    chunk_id = expr(f"(_row - 1) DIV {rows_per_chunk}")
    next_row_chunk_id = expr(f"_row DIV {rows_per_chunk}")
    chunk_window = Window.partitionBy(*keys, "_chunk").orderBy("_row")
    return (
        distributed_row_number(df, keys, order_by, "_row")
        .withColumn("_chunk", explode(sequence(chunk_id, next_row_chunk_id)))
        .withColumn("previous", lag(value).over(chunk_window))
        .where(col("_chunk") == chunk_id)
        .drop("_row", "_chunk")
    )
