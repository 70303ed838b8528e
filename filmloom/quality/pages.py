"""Profiling, parser coverage and drift checks for the raw wiki pages."""

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    map_filter,
    map_keys,
    size,
    struct,
    substring,
    when,
    xxhash64,
)

from filmloom.functions.cells import cell_kind, is_filled, join_list
from filmloom.functions.money import MONEY_PATTERNS, parse_money, strip_citations
from filmloom.functions.text import (
    combine_patterns,
    first_match,
    matches_pattern,
    text_shape,
)
from filmloom.operators.columns import is_dense
from filmloom.operators.filters import filter_unmatched
from filmloom.operators.records import evaluate_once, explode_cells, filter_non_string
from filmloom.plans.pages import (
    FREE_TEXT_FIELDS,
    FREE_TEXT_KEYS,
    FULL_TITLE_ID_PATTERN,
    FreeTextField,
    parse_pages,
    get_string_field,
    extract_title_id,
)

# Additional regex patterns to evaluate, keyed by field and then by a caller-defined name.
CandidatePatterns = Mapping[str, Mapping[str, str]] | None

SHORT_ID_LENGTH = 9
# An HLL sketch with 2^14 registers uses 8 kB and has a typical relative error of 0.8%.
SKETCH_PRECISION = 14


def profile_keys(records: DataFrame, counted_from: DataFrame) -> DataFrame:
    """Count the pages containing each ``page_key``, by value type, and those where it is null.

    ``counted_from`` holds the same pages unparsed, so they can be counted without reading the JSON.
    """
    n_pages = counted_from.select(count("*")).scalar()
    return (
        explode_cells(records)
        .select(col("key").alias("page_key"), cell_kind(col("cell")).alias("kind"))
        .groupBy("page_key")
        .agg(
            expr("count(1) AS n_present"),
            expr("count_if(kind = 'string') AS n_string"),
            expr("count_if(kind = 'list') AS n_list"),
            expr("count_if(kind NOT IN ('string', 'list')) AS n_other"),
        )
        .withColumn("n_null", n_pages - expr("n_string + n_list + n_other"))
    )


def estimate_key_cardinality(records: DataFrame) -> DataFrame:
    """Return the count and approximate distinct count of text values per ``page_key``."""
    # Hash the values first because the HLL sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("text"), SKETCH_PRECISION)
    return (
        explode_cells(records)
        .withColumn("text", evaluate_once(join_list(col("cell"))))
        .where("text IS NOT NULL")
        .groupBy(col("key").alias("page_key"))
        .agg(
            count("*").alias("n_values"),
            hll_sketch_estimate(sketch).alias("approx_distinct"),
        )
    )


def find_non_string_cells(records: DataFrame) -> DataFrame:
    """Return non-string money, date and duration cells, with length and joined text for lists."""
    cell = col("cell")
    is_list = col("kind") == "list"
    return filter_non_string(records, FREE_TEXT_KEYS).select(
        "page_pos",
        col("key").alias("page_key"),
        col("kind").alias("value_kind"),
        when(is_list, size(cell.try_cast("array<variant>"))).alias("n_elements"),
        join_list(cell).alias("joined_text"),
    )


def _with_text_structs(
    records: DataFrame, fields: Mapping[str, FreeTextField]
) -> DataFrame:
    """Add ``raw`` and ``tested`` structs with each field's text before and after cleaning."""
    raw = struct(*(spec.raw_text().alias(name) for name, spec in fields.items()))
    cleaned = (
        spec.tidy(col(f"raw.{name}")).alias(name) for name, spec in fields.items()
    )
    with_raw = records.withColumn("raw", evaluate_once(raw))
    return with_raw.withColumn("tested", evaluate_once(struct(*cleaned)))


def _unpivot_text_fields(
    records: DataFrame, fields: Mapping[str, FreeTextField]
) -> DataFrame:
    stack_args = ", ".join(f"'{name}', raw.{name}, tested.{name}" for name in fields)
    return _with_text_structs(records, fields).selectExpr(
        "page_pos",
        f"stack({len(fields)}, {stack_args}) AS (field, raw_text, tested_text)",
    )


def with_candidate_patterns(candidates: CandidatePatterns) -> dict[str, FreeTextField]:
    """Return the free-text field specs with the candidate patterns merged in."""
    fields = dict(FREE_TEXT_FIELDS)
    for name, patterns in (candidates or {}).items():
        fields[name] = replace(fields[name], forms={**fields[name].forms, **patterns})
    return fields


def pattern_coverage(
    records: DataFrame, fields: Mapping[str, FreeTextField] = FREE_TEXT_FIELDS
) -> DataFrame:
    """Count pattern matches per ``field`` and ``form``. The form ``none`` counts unmatched values.

    Pass custom ``fields`` to evaluate new patterns before adopting them.
    """
    counts = []
    for name, spec in fields.items():
        text = col(f"tested.{name}")
        conditions = {
            form: matches_pattern(text, pattern) for form, pattern in spec.forms.items()
        }
        conditions["none"] = ~matches_pattern(
            text, combine_patterns(spec.forms.values())
        )
        counts += [
            struct(lit(name), lit(form), count(text), count_if(condition))
            for form, condition in conditions.items()
        ]
    return (
        _with_text_structs(records, fields)
        .agg(array(*counts).alias("counts"))
        .select(inline("counts").alias("field", "form", "n_texts", "n_matched"))
    )


def find_unmatched_texts(
    records: DataFrame, fields: Mapping[str, FreeTextField] = FREE_TEXT_FIELDS
) -> DataFrame:
    """Return the raw and cleaned text of values that match none of their field's patterns."""
    patterns = {name: spec.forms.values() for name, spec in fields.items()}
    return filter_unmatched(
        _unpivot_text_fields(records, fields), "tested_text", patterns, by="field"
    )


def find_suspect_money_values(records: DataFrame) -> DataFrame:
    """Return money values that the parser drops or misparses, with the reason in ``doubt``."""
    fields = {
        name: spec
        for name, spec in FREE_TEXT_FIELDS.items()
        if spec.parser is parse_money
    }
    any_amount = combine_patterns(MONEY_PATTERNS.values())
    raw_text = col("raw_text")
    tested_text = col("tested_text")
    amount = first_match(tested_text, any_amount)
    reason = (
        when(
            amount != "",
            when(matches_pattern(amount, r"\.\d{3}\z"), "dotted_thousands"),
        )
        .when(matches_pattern(raw_text, any_amount), "erased_by_range")
        .when(
            matches_pattern(strip_citations(tested_text), any_amount),
            "split_by_citation",
        )
        .when(matches_pattern(raw_text, r"[\p{Sc}&&[^$]]\s*\d"), "other_currency")
        .when(
            matches_pattern(raw_text, r"(?i)\$\s*\d+(,\d{3})+\s[mb]illion"),
            "grouped_with_unit",
        )
        .when(
            matches_pattern(tested_text, r"\$\s*\d++(?![.,]?\d|\s*\p{L})"),
            "ungrouped_digits",
        )
        .when(matches_pattern(raw_text, r"\$\s*\.?\d"), "unknown_form")
    )
    return (
        _unpivot_text_fields(records, fields)
        .withColumns({"dollars": parse_money(tested_text), "doubt": reason})
        .where("doubt IS NOT NULL")
        .drop("tested_text")
    )


def find_pages_with_keys(records: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the URL of each page with a value for any of ``keys``, and that value as JSON."""
    return (
        explode_cells(records.withColumn("url", get_string_field("url")), keys)
        .where(is_filled(col("cell")))
        .selectExpr("page_pos", "key AS page_key", "url", "to_json(cell) AS cell")
    )


def find_truncated_id_collisions(records: DataFrame) -> DataFrame:
    """Return seven-digit IMDb IDs truncated from longer IDs, and flag those that collide."""
    return (
        records.select(
            evaluate_once(extract_title_id(FULL_TITLE_ID_PATTERN)).alias("full_id")
        )
        .dropna()
        .groupBy("full_id")
        .count()
        .groupBy(substring("full_id", 1, SHORT_ID_LENGTH).alias("imdb_id"))
        .agg(
            expr("sum(count) AS n_pages"),
            expr("count(1) AS n_full_ids"),
            expr("array_join(sort_array(collect_list(full_id)), '|') AS full_ids"),
        )
        .where("full_ids != imdb_id")
        .withColumn("collides", col("n_full_ids") > 1)
    )


def _union_old_and_new_records(pages: DataFrame, updates: DataFrame) -> DataFrame:
    """Union and parse the snapshot and its updates; snapshot rows have a null ``update_id``."""
    snapshot = pages.selectExpr("CAST(NULL AS bigint) AS update_id", "page_json")
    return parse_pages(snapshot.union(updates.select("update_id", "page_json")))


def detect_key_drift(pages: DataFrame, updates: DataFrame) -> DataFrame:
    """Detect schema drift by comparing each key's fill rate in the snapshot and the updates.

    ``drift`` is ``new``, ``gone``, ``crossed`` (the sparsity threshold, in either direction) or
    ``stable``.
    """
    filled_keys = map_keys(map_filter("record", lambda _, cell: is_filled(cell))).alias(
        "keys"
    )
    old_keys = parse_pages(pages).select(lit(False).alias("is_new"), filled_keys)
    # Deduplicate redelivered rows after selecting the keys, to avoid shuffling whole pages.
    new_keys = parse_pages(updates).select("update_id", filled_keys).distinct()
    totals = {
        "old": pages.select(count("*")).scalar(),
        "new": updates.select(count_distinct("update_id")).scalar(),
    }
    dense_before, dense_now = (
        is_dense(expr(f"total_{side} - n_{side}"), col(f"total_{side}"))
        for side in totals
    )
    drift = (
        when(col("n_old") == 0, "new")
        .when(col("n_new") == 0, "gone")
        .when(dense_before != dense_now, "crossed")
        .otherwise("stable")
    )
    return (
        old_keys.union(new_keys.selectExpr("true AS is_new", "keys"))
        .select("is_new", explode("keys").alias("page_key"))
        .groupBy("page_key")
        .agg(expr("count_if(NOT is_new) AS n_old"), expr("count_if(is_new) AS n_new"))
        .withColumns({f"total_{side}": total for side, total in totals.items()})
        .select(
            "page_key",
            "n_old",
            "n_new",
            *(
                expr(f"n_{side} / greatest(total_{side}, 1) AS share_{side}")
                for side in totals
            ),
            drift.alias("drift"),
        )
    )


def find_new_text_formats(pages: DataFrame, updates: DataFrame) -> DataFrame:
    """Return money, date and duration formats found only in the updates, each with an example."""
    return (
        explode_cells(_union_old_and_new_records(pages, updates), FREE_TEXT_KEYS)
        .withColumn("text", evaluate_once(join_list(col("cell"))))
        .where("text IS NOT NULL")
        .select(
            col("key").alias("page_key"),
            text_shape(col("text")).alias("shape"),
            "update_id",
            expr("if(update_id IS NULL, NULL, text) AS text"),
        )
        .distinct()
        .groupBy("page_key", "shape")
        .agg(
            expr("count(update_id) AS n_updates"),
            expr("min(update_id) AS first_update_id"),
            expr("min_by(text, update_id) AS example"),
            expr("bool_or(update_id IS NULL) AS known"),
        )
        .where("NOT known")
        .drop("known")
    )
