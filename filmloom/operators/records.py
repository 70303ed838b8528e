"""Operators for semi-structured records with varying keys, such as scraped infoboxes.

Records are stored in a ``record`` column of type ``map<string,variant>``. Map keys are
case-sensitive, whereas column names would conflate ``Release Date`` and ``Release date``, and a
variant distinguishes the list ``[7]`` from the string ``"[7]"``. Malformed records are null.
"""

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    arrays_overlap,
    coalesce,
    col,
    concat,
    count,
    count_if,
    create_map,
    explode,
    expr,
    from_json,
    lit,
    map_concat,
    map_filter,
    map_keys,
    posexplode,
    size,
    transform_keys,
    when,
)

from filmloom.functions.cells import cell_kind, is_filled
from filmloom.functions.names import quoted_col, typed_lit, quoted
from filmloom.operators.columns import MAX_NULL_FRACTION, is_dense
from filmloom.operators.counting import column_labels

RECORD_TYPE = "map<string,variant>"
STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}
_SENTINEL_KEY = f"seal_{uuid.uuid4().hex[:16]}"


def parse_json(
    df: DataFrame, json_col: str, data_type: str, output_col: str
) -> DataFrame:
    """Parse ``json_col`` into ``output_col``; null unless it is exactly one value of that type."""
    # Spark stops parsing after one value. Wrapping the input in an array that must end with a
    # random sentinel also rejects trailing text, and input that closes the array and opens another.
    is_map = data_type.startswith("map")
    sentinel = f'{{"{_SENTINEL_KEY}":0}}' if is_map else f'["{_SENTINEL_KEY}"]'
    envelope = from_json(
        concat(
            lit(f'{{"{_SENTINEL_KEY}":['), quoted_col(json_col), lit(f",{sentinel}]}}")
        ),
        f"{_SENTINEL_KEY} array<{data_type}>, error string",
        STRICT_JSON_OPTIONS,
    )
    payload = f"_json.{_SENTINEL_KEY}"
    trailer = f"map_keys(get({payload}, 1))" if is_map else f"get({payload}, 1)"
    is_valid = f"_json.error IS NULL AND size({payload}) = 2 AND string(get({trailer}, 0)) = '{_SENTINEL_KEY}'"
    value = evaluate_once(expr(f"if({is_valid}, {payload}[0], NULL)"))
    return df.withColumn("_json", envelope).withColumn(output_col, value).drop("_json")


def reject_duplicate_keys(records: DataFrame) -> DataFrame:
    """Set records with duplicate keys to null, since the intended value is ambiguous."""
    has_distinct_keys = "size(array_distinct(map_keys(record))) = size(record)"
    return records.withColumn(
        "record", evaluate_once(expr(f"if({has_distinct_keys}, record, NULL)"))
    )


def parse_records(df: DataFrame, json_col: str) -> DataFrame:
    """Parse the JSON object in ``json_col`` into ``record``, which is null if it is malformed."""
    return reject_duplicate_keys(parse_json(df, json_col, RECORD_TYPE, "record"))


def evaluate_once(value: Column) -> Column:
    """Wrap ``value`` in a one-row generator so Spark cannot inline it into downstream filters."""
    return explode(array(value))


def _key_array_lit(keys: Sequence[str]) -> Column:
    return typed_lit(list(keys), "array<string>")


def has_keys(
    any_of: Sequence[str] = (), all_of: Sequence[str] = (), none_of: Sequence[str] = ()
) -> Column:
    """Build a key-presence predicate. JSON null counts as present; malformed records fail."""
    record = col("record")
    condition = record.isNotNull()
    if any_of:
        condition &= first_present(any_of).isNotNull()
    for key in all_of:
        condition &= record[key].isNotNull()
    if none_of:
        condition &= first_present(none_of).isNull()
    return condition


def filter_by_keys(
    records: DataFrame,
    any_of: Sequence[str] = (),
    all_of: Sequence[str] = (),
    none_of: Sequence[str] = (),
) -> DataFrame:
    """Return the records that satisfy :func:`has_keys`."""
    return records.where(has_keys(any_of, all_of, none_of))


def first_present(keys: Sequence[str]) -> Column:
    """Return the cell for the first of ``keys`` present in the record, even if it is JSON null."""
    record = col("record")
    return coalesce(*(record[key] for key in keys))


def select_keys(keys: Sequence[str]) -> Column:
    """Return the record with only the given keys."""
    return map_filter(
        "record", lambda key, _: array_contains(_key_array_lit(keys), key)
    )


def drop_keys(keys: Sequence[str]) -> Column:
    """Return the record without the given keys."""
    return map_filter(
        "record", lambda key, _: ~array_contains(_key_array_lit(keys), key)
    )


def set_cell(records: DataFrame, key: str, cell: Column) -> DataFrame:
    """Set ``key`` in every record for which the variant ``cell`` is not null."""
    updated = map_concat(drop_keys([key]), create_map(lit(key), cell))
    return records.withColumn(
        "record", when(cell.isNull(), col("record")).otherwise(updated)
    )


def explode_cells(records: DataFrame, keys: Sequence[str] | None = None) -> DataFrame:
    """Explode ``record`` into one row per entry, replacing it with ``key`` and ``cell``."""
    record = col("record") if keys is None else select_keys(keys)
    return records.select("*", explode(record).alias("key", "cell")).drop("record")


def filter_non_string(records: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the populated non-string cells for ``keys``, with their ``kind``."""
    cells = explode_cells(records, keys).withColumn("kind", cell_kind(col("cell")))
    return cells.where("kind != 'string'")


def nest_keys_as_map(
    records: DataFrame, keys: Sequence[str], output_col: str
) -> DataFrame:
    """Move ``keys`` from each record into the map ``output_col``, null if none are present."""
    nested = col(output_col)
    return records.withColumns(
        {output_col: select_keys(keys), "record": drop_keys(keys)}
    ).withColumn(output_col, when(size(nested) > 0, nested))


def merge_key_aliases(
    records: DataFrame, aliases: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Store each field under its canonical name, using the highest-priority alias present.

    ``aliases`` lists each field's alternative keys, highest priority first; the canonical name
    ranks last. Lower-priority keys are dropped, and values are never combined.
    """
    key_to_field, higher_priority_keys = {}, {}
    for field, field_aliases in aliases.items():
        for rank, key in enumerate([*field_aliases, field]):
            key_to_field[key] = field
            if rank:
                higher_priority_keys[key] = list(field_aliases[:rank])
    precedence_map = typed_lit(higher_priority_keys, "map<string,array<string>>")
    deduplicated = map_filter(
        "record",
        lambda key, _: ~arrays_overlap(
            precedence_map[key], map_keys("record")
        ).eqNullSafe(True),
    )
    field_map = typed_lit(key_to_field, "map<string,string>")
    return records.withColumn(
        "record",
        transform_keys(deduplicated, lambda key, _: coalesce(field_map[key], key)),
    )


def field_density(
    records: DataFrame,
    max_null_fraction: float = MAX_NULL_FRACTION,
    n_records: int | None = None,
) -> DataFrame:
    """Return ``n_filled`` and ``n_null`` per ``field``, with ``kept`` true if it is dense enough.

    Pass ``n_records``, if known, to avoid an extra scan.
    """
    if n_records is None:
        n_records = records.select(count("*")).scalar()
    n_filled = col("n_filled")
    n_null = col("n_null")
    return (
        explode_cells(records)
        .groupBy(col("key").alias("field"))
        .agg(count_if(is_filled(col("cell"))).alias("n_filled"))
        .withColumn("n_null", n_records - n_filled)
        .withColumn("kept", is_dense(n_null, n_filled + n_null, max_null_fraction))
    )


def discover_keys(records: DataFrame) -> list[str]:
    """Return all distinct record keys, sorted. Fails if they exceed the table column limit."""
    return column_labels(records.select(explode(map_keys("record"))))


def records_to_table(records: DataFrame, column_to_key: Mapping[str, str]) -> DataFrame:
    """Flatten ``record`` into one column per entry of ``column_to_key``, null for missing keys."""
    record = col("record")
    passthrough_cols = [
        quoted_col(name) for name in records.columns if name != "record"
    ]
    cells = [record[key].alias(name) for name, key in column_to_key.items()]
    return records.select(*passthrough_cols, *cells)


def table_to_cells(df: DataFrame, column_to_key: Mapping[str, str]) -> DataFrame:
    """Unpivot :func:`records_to_table` output to one ``key``, ``cell`` row per non-null cell."""
    cells = expr(f"array({', '.join(map(quoted, column_to_key))})")
    passthrough_cols = [
        quoted_col(name) for name in df.columns if name not in column_to_key
    ]
    return (
        df.select(*passthrough_cols, posexplode(cells).alias("key", "cell"))
        .where("cell IS NOT NULL")
        .withColumn("key", _key_array_lit(list(column_to_key.values()))[col("key")])
    )
