"""Load ratings into their table, either in bulk or incrementally by monthly delivery."""

import datetime
from collections.abc import Callable, Sequence
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, last_day, lit, trunc

from filmloom.plans.downloads import read_ratings_download
from filmloom.sources.stored import LogEntry, StoredTable
from filmloom.workspace import in_scratch_scope

DELIVERIES_PER_STEP = 12
_LOG_DETAILS_SCHEMA = "map<string, struct<rows_loaded bigint, step_seconds double>>"


class LoadMismatchError(RuntimeError):
    """Raised when a delivery's row count differs between the load log, table and source."""


@in_scratch_scope
def load_ratings(
    spark: SparkSession, path: str, table: StoredTable, append: bool = False
) -> LogEntry:
    """Load every row of the ratings CSV files under ``path`` into ``table``, unchanged.

    Overwrites the table unless ``append`` is set. Returns the committed log entry, which records
    the number of rows loaded and the duration in seconds.
    """
    ratings = read_ratings_download(spark, path)
    return table.append(ratings) if append else table.replace(ratings)


def _count_rows_per_delivery(ratings: DataFrame) -> dict[str, int]:
    month = trunc("received_on", "month").cast("string")
    return dict(
        ratings.groupBy("received_on").count().groupBy(month).sum("count").collect()
    )


def _filter_by_months(ratings: DataFrame, months: Sequence[str]) -> DataFrame:
    first_month, last_month = (
        lit(datetime.date.fromisoformat(months[i])) for i in (0, -1)
    )
    # The range predicate enables file skipping; the second filter handles non-contiguous months.
    return ratings.where(
        col("received_on").between(first_month, last_day(last_month))
    ).where(
        trunc("received_on", "month").isin(*map(datetime.date.fromisoformat, months))
    )


def load_deliveries(
    ratings: DataFrame,
    table: StoredTable,
    deliveries_per_step: int = DELIVERIES_PER_STEP,
    on_written: Callable[[Sequence[str]], None] | None = None,
) -> None:
    """Append the deliveries missing from ``table``. A delivery is one month of ``received_on``.

    Each step stages a batch of deliveries and then commits it to the log, which makes it visible
    in the table. A restart therefore skips committed deliveries and retries the rest. A loaded
    month is immutable: the job fails if its row count differs between the source, log and table.

    ``on_written`` is called with each step's months before the commit, and may raise to abort.
    """
    source_counts = _count_rows_per_delivery(ratings)
    load_log = dict(table.latest().details)
    for months in batched(
        sorted(source_counts.keys() - load_log.keys()), deliveries_per_step
    ):
        staged = table.stage(_filter_by_months(ratings, months))
        if staged.rows != sum(source_counts[month] for month in months):
            raise LoadMismatchError(
                f"The source changed while {', '.join(months)} were loaded"
            )
        if on_written:
            on_written(months)
        for month in months:
            load_log[month] = {
                "rows_loaded": source_counts[month],
                "step_seconds": staged.seconds,
            }
        table.commit(staged, table.latest().parts, details=load_log)
    if not table.exists():
        table.create(ratings.limit(0))

    expected_counts = {month: entry["rows_loaded"] for month, entry in load_log.items()}
    mismatches = (
        expected_counts.items() ^ _count_rows_per_delivery(table.read()).items()
    ) | (source_counts.items() - expected_counts.items())
    if mismatches:
        months = sorted({month for month, _ in mismatches})
        raise LoadMismatchError(
            f"Row counts differ from the log in {', '.join(months)}"
        )


def read_delivery_log(table: StoredTable) -> DataFrame:
    """Read the load log as ``delivery_month``, ``rows_loaded`` and cumulative ``total_rows``."""
    entries_to_date = "map_values(map_filter(details, (other, _) -> other <= month))"
    return (
        table.history(_LOG_DETAILS_SCHEMA)
        .where(col("version") == table.latest().version)
        .select("details", explode("details").alias("month", "delivery"))
        .selectExpr(
            "date(month) AS delivery_month",
            "delivery.rows_loaded",
            f"aggregate({entries_to_date}, 0L, (total, entry) -> total + entry.rows_loaded) AS total_rows",
        )
    )
