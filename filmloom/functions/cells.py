"""Accessors for cells: JSON values of any type, stored as Spark variants.

A missing key yields SQL NULL, whereas an explicit JSON null yields a variant null. ``is_filled``
is false for both.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    is_variant_null,
    rint,
    schema_of_variant,
    substring,
    transform,
    try_element_at,
    when,
)

from filmloom.functions.names import typed_lit

# JSON type names, keyed by the first three letters of the type from ``schema_of_variant``.
KIND_OF_TYPE = {
    "STR": "string",
    "ARR": "list",
    "OBJ": "object",
    "BOO": "boolean",
    "BIG": "number",
    "DEC": "number",
    "DOU": "number",
}


def is_filled(cell: Column) -> Column:
    """Return whether the cell is neither SQL NULL nor JSON null."""
    return cell.isNotNull() & ~is_variant_null(cell)


def cell_kind(cell: Column) -> Column:
    """Return ``string``, ``list``, ``number``, ``boolean`` or ``object``; null for a null cell."""
    type_prefix = substring(schema_of_variant(cell), 1, 3)
    return try_element_at(typed_lit(KIND_OF_TYPE, "map<string,string>"), type_prefix)


def cell_string(cell: Column) -> Column:
    """Return the cell's value if it is a string, otherwise null."""
    return when(schema_of_variant(cell) == "STRING", cell.cast("string"))


def cell_to_string_array(cell: Column) -> Column:
    """Return a list's string elements, or wrap a string in an array; null for any other type."""
    variant_type = schema_of_variant(cell)
    items = when(variant_type == "ARRAY<STRING>", cell.cast("array<string>")).otherwise(
        transform(cell.try_cast("array<variant>"), cell_string)
    )
    singleton = array(cell.cast("string"))
    return when(variant_type == "STRING", singleton).otherwise(array_compact(items))


def join_list(cell: Column, separator: str = " ") -> Column:
    """Join a list's string elements, or return a string unchanged; null for any other type."""
    return array_join(cell_to_string_array(cell), separator)


def cell_whole_number(cell: Column) -> Column:
    """Return the cell as a bigint if it is a number with no fractional part, otherwise null."""
    number = when(cell_kind(cell) == "number", cell.try_cast("double"))
    return when(number == rint(number), number.try_cast("bigint"))
