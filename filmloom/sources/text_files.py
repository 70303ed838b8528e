"""Split text files into numbered records, in parallel even within a single large file.

Small files are read whole and parsed in the reading task, with no shuffle. Large files are read by
input split, and their records are numbered using a one-row summary of each split.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    expr,
    get,
    lag,
    last,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    substr,
    try_element_at,
    when,
    zeroifnull,
)

from filmloom.operators.ordering import row_number_across_blocks, distributed_row_number
from filmloom.operators.skew import salted_join
from filmloom.sources.filesystem import FileSystem
from filmloom.workspace import materialize

# A file, directory or glob pattern, or a list of individual files.
Paths = str | list[str]

MAX_WHOLE_FILE_BYTES = 16 * 2**20
COMPRESSION_SUFFIX = r"\.(?:gz|bz2|zst|zstd|lz4|snappy|deflate)"
# Prevent Spark from splitting large files or packing small files into one task.
ONE_TASK_PER_FILE_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": 2**42,
    "spark.sql.files.openCostInBytes": 2**42,
    "spark.sql.files.maxPartitionNum": 2**31 - 1,
}

# A CSV field is quoted only if it starts with a quote; elsewhere a quote is a literal character.
OPEN_QUOTED_FIELD = r'"(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:{OPEN_QUOTED_FIELD}"?)?+(?:[^,\r\n]++|\r(?!\n|\z))*+'
_CSV_RECORD_PATTERN = rf"({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)\r?(?:\n|\z)"
_ENDS_IN_QUOTED_FIELD = (
    rf'\A(?:(?:{OPEN_QUOTED_FIELD}"|(?!"))[^,]*+,)*+{OPEN_QUOTED_FIELD}\z'
)


def strip_byte_order_mark(text: Column) -> Column:
    """Remove a leading byte-order mark (BOM), if present."""
    return when(text.startswith("\ufeff"), substr(text, lit(2))).otherwise(text)


class HiddenFileError(ValueError):
    """Raised when Spark would skip a data file because its name marks it as hidden."""


def require_no_hidden_files(spark: SparkSession, path: Paths) -> None:
    """Raise ``HiddenFileError`` naming the first hidden data file under ``path``, if any."""
    if isinstance(path, str) and (
        hidden_file := next(FileSystem(spark, path).hidden_data(path), None)
    ):
        raise HiddenFileError(
            f"{hidden_file} cannot be read: its name starts with '_' or '.'"
        )


def _scan(
    spark: SparkSession, path: Paths, file_filter: Column | None, **options: object
) -> DataFrame:
    scan_df = spark.read.text(path, recursiveFileLookup=True, **options)
    return (scan_df if file_filter is None else scan_df.where(file_filter)).selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS split",
        "value AS text",
    )


def list_files(spark: SparkSession, path: Paths) -> DataFrame:
    """List each ``file`` under ``path`` with its ``length``, including empty files scans skip."""
    scan_df = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    # Keep the paths in the JVM, where the file index already holds them.
    file_paths = (
        getattr(spark._jvm, "scala.Predef")
        .genericWrapArray(scan_df._jdf.inputFiles())
        .toSeq()
    )
    string_encoder = getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
    paths_df = DataFrame(
        spark._jsparkSession.createDataset(file_paths, string_encoder).toDF(), spark
    )
    lengths_df = scan_df.selectExpr("_metadata.file_path AS file", "length")
    # Force a sort-merge join: paths compress so well that Spark would broadcast a huge listing.
    return (
        paths_df.select(regexp_replace("value", r"\A(\w+):///", "$1:/").alias("file"))
        .join(lengths_df.hint("merge"), "file", "left")
        .fillna(0)
    )


def read_whole_files(
    spark: SparkSession, path: Paths, file_filter: Column | None = None
) -> DataFrame:
    """Read non-empty files as ``file`` and ``text``; ``file_filter`` applies to ``_metadata``."""
    return _scan(spark, path, file_filter, wholetext=True).select(
        "file", strip_byte_order_mark(col("text")).alias("text")
    )


def read_delimited_chunks(
    spark: SparkSession, path: Paths, file_filter: Column, separator: str
) -> DataFrame:
    """Read delimited ``text`` chunks, in order within each ``file`` and ``split`` (byte offset)."""
    return _scan(spark, path, file_filter, lineSep=separator)


def is_large_file(whole_file_bytes: int) -> Column:
    """Return a ``_metadata`` predicate matching files that may be too large to read whole."""
    is_compressed = col("_metadata.file_name").rlike(COMPRESSION_SUFFIX + "$")
    return (col("_metadata.file_size") > whole_file_bytes) | is_compressed


def _filter_non_empty_lines(lines_df: DataFrame) -> DataFrame:
    return lines_df.where("text NOT IN ('', '\\r')").withColumn(
        "text", _strip_trailing_cr()
    )


def _strip_trailing_cr() -> Column:
    return expr("if(endswith(text, '\\r'), left(text, length(text) - 1), text)")


def read_lines(spark: SparkSession, path: Paths) -> DataFrame:
    """Read non-empty lines as ``file``, ``split`` and ``text``, stripping any byte-order mark."""
    lines_df = _scan(spark, path, None, lineSep="\n")
    return _filter_non_empty_lines(
        lines_df.withColumn("text", strip_byte_order_mark(col("text")))
    )


def read_first_lines(spark: SparkSession, path: Paths) -> DataFrame:
    """Read the first non-empty line of each file, if any, as ``file`` and ``text``.

    Each file gets one task that stops after that line, so the cost is independent of file size. The
    scan is created in a cloned session so that its settings do not affect other jobs.
    """
    require_no_hidden_files(spark, path)
    session = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    for name, value in ONE_TASK_PER_FILE_SETTINGS.items():
        session.conf.set(name, value)
    first_line_df = (
        read_lines(session, path).where("split = 0").select("file", "text").limit(1)
    )
    # limit() is planned as a per-task LocalLimit under a GlobalLimit. Keep only the LocalLimit.
    local_limit_plan = first_line_df._jdf.queryExecution().analyzed().child()
    dataset_class = getattr(spark._jvm, "org.apache.spark.sql.classic.Dataset")
    return DataFrame(
        dataset_class.ofRows(spark._jsparkSession, local_limit_plan), spark
    )


def read_records(
    spark: SparkSession,
    path: Paths,
    *,
    files: Column | None = None,
    quoted_line_breaks: bool = False,
    parse_header: Callable[[Column], Column] | None = None,
    whole_file_bytes: int = MAX_WHOLE_FILE_BYTES,
) -> DataFrame:
    """Read non-empty records under ``path`` as ``file``, ``record_no`` (1-based) and ``text``.

    Records end in LF or CRLF, except inside a quoted CSV field if ``quoted_line_breaks`` is set.
    If ``parse_header`` is given, each file's first record is parsed with it instead of being
    returned, and the result is added to the file's other records as a ``header`` column.

    If a quote is never closed, every line from the start of that record onward is returned as a
    separate record, flagged as ``unclosed``.
    """
    require_no_hidden_files(spark, path)
    file_filter = lit(True) if files is None else files
    is_large = is_large_file(whole_file_bytes)

    small_files_df = read_whole_files(spark, path, file_filter & ~is_large)
    records_df = _split_files_into_records(
        small_files_df, quoted_line_breaks, parse_header
    )
    lines_df = read_delimited_chunks(spark, path, file_filter & is_large, "\n")
    if lines_df.isEmpty():
        return records_df
    if quoted_line_breaks:
        large_file_df = _join_quoted_lines(lines_df)
    else:
        large_file_df = row_number_across_blocks(
            _filter_non_empty_lines(lines_df), ["file"], col("split"), "record_no"
        )
        large_file_df = large_file_df.withColumn("unclosed", lit(False))
    if parse_header:
        large_file_df = _attach_headers(large_file_df, parse_header)
    return records_df.unionByName(large_file_df.select(*records_df.columns))


def _split_files_into_records(
    files_df: DataFrame,
    quoted_line_breaks: bool,
    parse_header: Callable[[Column], Column] | None,
) -> DataFrame:
    def split_lines(text: Column) -> Column:
        return array_remove(split(text, r"\r?\n|\r\z"), "")

    text = col("text")
    if quoted_line_breaks:
        record_texts = array_remove(
            regexp_extract_all(text, lit(_CSV_RECORD_PATTERN), 1), ""
        )
        last_record = try_element_at("texts", lit(-1))
        n_unclosed = (
            last_record.rlike(_ENDS_IN_QUOTED_FIELD).eqNullSafe(True).cast("int")
        )
        fallback_texts = concat(
            F.slice("texts", 1, "n_closed"), split_lines(last_record)
        )
        has_unclosed_quote = expr("n_closed < size(texts)")
        files_df = (
            files_df.select("file", explode(array(record_texts)).alias("texts"))
            .withColumn("n_closed", explode(array(size("texts") - n_unclosed)))
            .withColumn(
                "texts",
                when(has_unclosed_quote, fallback_texts).otherwise(col("texts")),
            )
        )
    else:
        files_df = files_df.select(
            "file", explode(array(split_lines(text))).alias("texts")
        )
        files_df = files_df.withColumn("n_closed", size("texts"))
    if parse_header:
        files_df = files_df.withColumns(
            {
                "header": parse_header(get("texts", 0)),
                "texts": F.slice("texts", 2, size("texts")),
                "n_closed": col("n_closed") - 1,
            }
        )
    return (
        files_df.select("*", posexplode("texts").alias("record_no", "text"))
        .withColumn("record_no", expr("bigint(record_no) + 1"))
        .withColumn("unclosed", expr("record_no > n_closed"))
        .drop("texts", "n_closed")
    )


def _attach_headers(
    records_df: DataFrame, parse_header: Callable[[Column], Column]
) -> DataFrame:
    header = parse_header(col("text")).alias("header")
    headers_df = materialize(records_df.where("record_no = 1").select("file", header))
    body_df = records_df.where("record_no > 1").withColumn(
        "record_no", col("record_no") - 1
    )
    return salted_join(body_df, headers_df, ["file"], ["record_no"])


def _propagate_quote_states(
    chunks_df: DataFrame, ordered_window: WindowSpec
) -> DataFrame:
    """Compute the cumulative quote state after each chunk of text (a prefix scan).

    ``from_outside`` and ``from_inside`` indicate whether a chunk ends inside a quoted field when it
    starts outside or inside one. A chunk either preserves, flips or forces the state, so the state
    after it is the last forced value, inverted once for each subsequent flip.
    """
    running_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    flip_count = count_if(expr("from_outside AND NOT from_inside")).over(running_window)
    forced_state = expr("if(from_outside = from_inside, from_outside != flipped, NULL)")
    return (
        chunks_df.withColumn("flipped", flip_count % 2 == 1)
        .withColumn("forced", last(forced_state, ignorenulls=True).over(running_window))
        .withColumn("from_outside", expr("coalesce(forced, false) != flipped"))
        .withColumn("from_inside", expr("coalesce(forced, true) != flipped"))
        .drop("flipped", "forced")
    )


def _join_quoted_lines(lines_df: DataFrame) -> DataFrame:
    """Assemble CSV records from lines, handling input splits that start inside a quoted field.

    Each split is evaluated for both possible starting states, and the summaries of the preceding
    splits determine which one applies.
    """
    split_window = Window.partitionBy("file", "split").orderBy("line")
    file_window = Window.partitionBy("file").orderBy("split")
    preceding_frame = (Window.unboundedPreceding, -1)
    record_counts = {
        f"ended_{start_state}": count_if(expr(f"NOT blank AND NOT from_{start_state}"))
        for start_state in ("outside", "inside")
    }
    resolved_count = expr("if(starts_inside, ended_inside, ended_outside)")

    lines_df = lines_df.withColumns(
        {
            "line": monotonically_increasing_id(),
            "blank": col("text").isin("", "\r"),
            "from_outside": col("text").rlike(_ENDS_IN_QUOTED_FIELD),
            "from_inside": concat(lit('"'), "text").rlike(_ENDS_IN_QUOTED_FIELD),
        }
    )
    prefix_columns = {
        name: count.over(split_window.rowsBetween(*preceding_frame))
        for name, count in record_counts.items()
    }
    for start_state in ("outside", "inside"):
        prefix_columns[f"continues_{start_state}"] = lag(
            f"from_{start_state}", 1, start_state == "inside"
        ).over(split_window)
    lines_df = materialize(
        _propagate_quote_states(lines_df, split_window).withColumns(prefix_columns)
    )
    split_summaries_df = lines_df.groupBy("file", "split").agg(
        expr("max_by(from_outside, line) AS from_outside"),
        expr("max_by(from_inside, line) AS from_inside"),
        *(count.alias(name) for name, count in record_counts.items()),
    )
    full_file_window = file_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    has_unclosed_quote = last("from_outside").over(full_file_window)
    start_states_df = materialize(
        _propagate_quote_states(split_summaries_df, file_window)
        .withColumn("starts_inside", lag("from_outside", 1, False).over(file_window))
        .withColumn(
            "ended_before",
            F.sum(resolved_count).over(file_window.rowsBetween(*preceding_frame)),
        )
        .withColumn(
            "open_record",
            when(has_unclosed_quote, F.sum(resolved_count).over(full_file_window) + 1),
        )
        .select("file", "split", "starts_inside", "ended_before", "open_record")
    )
    lines_df = (
        lines_df.join(start_states_df, ["file", "split"])
        .where("NOT blank OR if(starts_inside, from_inside, from_outside)")
        .withColumn("record_no", zeroifnull("ended_before") + resolved_count + 1)
        .withColumn("unclosed", expr("record_no <=> open_record"))
    )
    sorted_lines = sort_array(collect_list(struct("split", "line", "text")))
    # Most records are a single line, so only shuffle the lines of multiline records.
    is_multiline = expr(
        "if(starts_inside, continues_inside OR from_inside, continues_outside OR from_outside)"
    )
    closed_df = lines_df.where("NOT unclosed")
    records_df = (
        closed_df.where(is_multiline)
        .groupBy("file", "record_no", "unclosed")
        .agg(array_join(sorted_lines["text"], "\n").alias("text"))
        .union(
            closed_df.where(~is_multiline).select(
                "file", "record_no", "unclosed", "text"
            )
        )
    )
    if not start_states_df.where("open_record IS NOT NULL").isEmpty():
        unclosed_df = distributed_row_number(
            lines_df.where("unclosed AND NOT blank"), ["file"], ["split", "line"], "n"
        )
        records_df = records_df.union(
            unclosed_df.selectExpr("file", "record_no + n - 1", "unclosed", "text")
        )
    return records_df.withColumn("text", _strip_trailing_cr())
