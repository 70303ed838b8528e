"""Apply vectorized functions to text DataFrames, slicing Arrow batches to bound task memory."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from filmloom.functions.names import quoted
from filmloom.llm.ragged import sizes_to_offsets

SLICE_BYTES = 2**19
SLICE_ROWS = 1024


def slice_batches(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    slice_bytes: int = SLICE_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Yield slices with at most ``slice_bytes`` in ``column``, or a single oversized row."""
    for batch in batches:
        lengths = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        offsets = sizes_to_offsets(np.maximum(lengths, slice_bytes // SLICE_ROWS))
        start = 0
        while start < len(batch):
            end_within_limit = (
                np.searchsorted(offsets, offsets[start] + slice_bytes, "right") - 1
            )
            end = max(int(end_within_limit), start + 1)
            yield batch[start:end]
            start = end


def map_arrow_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[Sequence]],
    schema: StructType | str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields columns as lists, NumPy or Arrow arrays."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    use_large_types = (
        df.sparkSession.conf.get("spark.sql.execution.arrow.useLargeVarTypes") == "true"
    )
    arrow_schema = to_arrow_schema(schema, prefers_large_types=use_large_types)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            arrays = [
                (
                    values.cast(arrow_type)
                    if isinstance(values, pa.Array)
                    else pa.array(values, arrow_type)
                )
                for values, arrow_type in zip(columns, arrow_schema.types, strict=True)
            ]
            yield pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)

    return df.mapInArrow(process_batches, schema)


def map_texts(
    docs: DataFrame,
    func: Callable[[pa.RecordBatch], Sequence],
    fields_ddl: str,
    keep_cols: Sequence[str] = ("doc_id",),
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Map each row to its ``keep_cols``, followed by the ``fields_ddl`` columns from ``func``.

    A new field replaces a kept column of the same name. All columns of ``docs`` are serialized to
    Python, so select only the required ones first.
    """
    added_schema = StructType.fromDDL(fields_ddl)
    passthrough_cols = [
        name for name in keep_cols if name.lower() not in added_schema.names
    ]

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for batch in slice_batches(batches, "text", slice_bytes):
            yield [*(batch[name] for name in passthrough_cols), *func(batch)]

    return map_arrow_batches(
        docs,
        process_batches,
        StructType(
            [docs.schema[name] for name in passthrough_cols] + added_schema.fields
        ),
    )


def filter_texts(
    docs: DataFrame,
    annotate: Callable[[DataFrame, Sequence[str]], DataFrame],
    condition: Column,
) -> DataFrame:
    """Return the rows whose annotations satisfy ``condition``, with only their original columns.

    ``annotate`` receives a DataFrame and the columns to keep. The caller's columns are packed into
    a struct to avoid name collisions with the annotation columns.
    """
    other_cols = [quoted(name) for name in docs.columns if name != "text"]
    packed = docs.select("text", struct(*other_cols).alias("others"))
    filtered = annotate(packed, packed.columns).where(condition)
    return filtered.select("text", "others.*").select(*map(quoted, docs.columns))


def select_text_columns(docs: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    """Drop all columns except ``text`` and ``keep_cols``."""
    return docs.drop(
        *(name for name in docs.columns if name not in (*keep_cols, "text"))
    )
