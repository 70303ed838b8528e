"""Consistency checks between pages and the catalogue. Every function takes the joined pairs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, datediff, expr, lit, year

from filmloom.functions.dates import (
    DATE_FORMATS,
    EXTENDED_DATE_FORMATS,
    parse_date_text,
)
from filmloom.operators.columns import select_columns
from filmloom.operators.filters import filter_mismatch, is_missing
from filmloom.operators.profiling import constant_columns, source_agreement
from filmloom.operators.quantiles import exact_quantiles
from filmloom.plans.films import (
    MEASURE_SOURCE_COLUMNS,
    PAIR_COLUMNS,
    is_false_match,
    drop_false_matches,
)
from filmloom.workspace import materialize

BILLION = 1e9
# Outliers lie more than this many interquartile ranges outside the quartiles.
IQR_MULTIPLIER = 1.5


def find_title_mismatches(pairs: DataFrame) -> DataFrame:
    """Return pairs whose titles are not exactly equal; a missing title counts as a mismatch."""
    mismatched_df = filter_mismatch(pairs, "title_wiki", "title_kaggle")
    return mismatched_df.select("row_pos", "imdb_id", "title_wiki", "title_kaggle")


def find_missing_title_or_date(pairs: DataFrame) -> DataFrame:
    """Return pairs missing a catalogue title or release date, along with the page's values."""
    return pairs.select(
        "row_pos",
        "imdb_id",
        is_missing("title_kaggle", blank=True).alias("no_title"),
        is_missing("release_date_kaggle").alias("no_date"),
        "title_wiki",
        "release_date_wiki",
    ).where("no_title OR no_date")


def false_matches(pairs: DataFrame) -> DataFrame:
    """Return pairs that reconciliation drops because their release dates are incompatible."""
    return pairs.where(is_false_match()).select(
        "row_pos",
        "page_pos",
        "imdb_id",
        "title_wiki",
        "title_kaggle",
        "release_date_wiki",
        "release_date_kaggle",
    )


def find_constant_pair_columns(pairs: DataFrame) -> DataFrame:
    """Report which of the identifier and overlapping columns have a single distinct value."""
    return constant_columns(select_columns(pairs, PAIR_COLUMNS))


def _unpivot_measures(pairs: DataFrame) -> DataFrame:
    """Unpivot to one row per pair and ``measure``, with its ``page`` and ``catalogue`` values."""
    stack_args = ", ".join(
        f"'{measure}', double({page_col}), double({catalogue_col})"
        for measure, (page_col, catalogue_col) in MEASURE_SOURCE_COLUMNS.items()
    )
    return pairs.selectExpr(
        f"stack({len(MEASURE_SOURCE_COLUMNS)}, {stack_args}) AS (measure, page, catalogue)"
    )


def build_agreement_grid(pairs: DataFrame, bins: int = 20) -> DataFrame:
    """Build a 2D histogram of page versus catalogue values per measure, treating nulls as 0.

    A second revenue series excludes box office values of a billion or more, which skew the scale.
    """
    series_sql = f"""
        if(measure = 'revenue' AND page < {BILLION}D,
           array(measure, 'revenue_under_billion'), array(measure))
    """
    points = _unpivot_measures(pairs).selectExpr(
        f"explode({series_sql}) AS measure",
        "round(coalesce(page, 0)) AS page",
        "round(coalesce(catalogue, 0)) AS catalogue",
    )
    grid = source_agreement(points, "measure", "page", "catalogue", bins)
    return grid.toDF("measure", "wiki_bin", "kaggle_bin", "n_films")


def build_release_year_grid(pairs: DataFrame) -> DataFrame:
    """Count pairs and exact date matches per page year and catalogue year."""
    return (
        pairs.dropna(subset=["release_date_wiki", "release_date_kaggle"])
        .groupBy(
            year("release_date_wiki").alias("wiki_year"),
            year("release_date_kaggle").alias("kaggle_year"),
        )
        .agg(
            count("*").alias("n_films"),
            expr("count_if(release_date_wiki = release_date_kaggle) AS n_same_day"),
        )
    )


def compare_date_format_precision(pairs: DataFrame, text_col: str) -> DataFrame:
    """Count year, month and day matches between dates parsed from ``text_col`` and the catalogue.

    Returns one row for the current date formats and one for the extended formats, to show the
    benefit of adopting the latter.
    """
    format_sets = {"in_use": DATE_FORMATS, "every_day": EXTENDED_DATE_FORMATS}
    parsed_dates = {
        name: parse_date_text(col(text_col), formats)
        for name, formats in format_sets.items()
    }
    return (
        pairs.withColumns(parsed_dates)
        .withColumnRenamed("release_date_kaggle", "known")
        .unpivot("known", list(parsed_dates), "date_forms", "parsed")
        .groupBy("date_forms")
        .agg(
            expr("count(known, parsed) AS n_dated"),
            expr("count_if(year(known) = year(parsed)) AS n_same_year"),
            expr(
                "count_if(trunc(known, 'month') = trunc(parsed, 'month')) AS n_same_month"
            ),
            expr("count_if(known = parsed) AS n_same_day"),
        )
    )


def gap_fill_report(pairs: DataFrame) -> DataFrame:
    """Report how often a page value fills a zero catalogue value, per measure.

    Also reports the correlation and median ratio of the two sources where both are positive.
    """
    unpivoted_df = materialize(_unpivot_measures(drop_false_matches(pairs)))
    both_positive = "page > 0 AND catalogue > 0"
    count_conditions = {
        "n_kept": "catalogue != 0",
        "n_null": "catalogue IS NULL",
        "n_filled": "catalogue = 0 AND page != 0",
        "n_unfilled": "catalogue = 0 AND coalesce(page, 0) = 0",
        "n_both": both_positive,
    }
    # Computed manually because corr() fails in ANSI mode when either column is constant.
    correlation_sql = "try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))"
    totals = (
        unpivoted_df.selectExpr(
            "*",
            f"if({both_positive}, page, NULL) AS x",
            f"if({both_positive}, catalogue, NULL) AS y",
        )
        .groupBy("measure")
        .agg(
            *(
                expr(f"count_if({condition}) AS {name}")
                for name, condition in count_conditions.items()
            ),
            expr(f"nanvl({correlation_sql}, NULL) AS correlation"),
        )
    )
    ratios = unpivoted_df.where(both_positive).selectExpr(
        "measure", "try_divide(page, catalogue) AS ratio"
    )
    medians = exact_quantiles(ratios, "ratio", [0.5], ["measure"])
    measures = pairs.sparkSession.tvf.explode(lit(list(MEASURE_SOURCE_COLUMNS))).toDF(
        "measure"
    )
    return (
        measures.join(totals, "measure", "left")
        .join(
            medians.selectExpr("measure", "quantiles[0] AS median_ratio"),
            "measure",
            "left",
        )
        .fillna(0, list(count_conditions))
    )


def find_release_gap_outliers(pairs: DataFrame) -> DataFrame:
    """Return pairs whose release date gap is an IQR outlier, flagging known false matches."""
    gaps = materialize(
        pairs.select(
            "row_pos",
            "imdb_id",
            datediff("release_date_wiki", "release_date_kaggle").alias("gap_days"),
            is_false_match().alias("known_rule"),
        ).dropna(subset="gap_days")
    )
    return (
        gaps.withColumn("q", exact_quantiles(gaps, "gap_days", [0.25, 0.75]).scalar())
        .selectExpr(
            "row_pos",
            "imdb_id",
            "gap_days",
            f"q[0] - {IQR_MULTIPLIER}D * (q[1] - q[0]) AS low_fence",
            f"q[1] + {IQR_MULTIPLIER}D * (q[1] - q[0]) AS high_fence",
            "known_rule",
        )
        .where("gap_days < low_fence OR gap_days > high_fence")
    )
