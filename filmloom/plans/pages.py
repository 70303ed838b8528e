"""Clean scraped infobox pages: identify film pages and parse their fields."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    coalesce,
    col,
    count,
    expr,
    from_json,
    inline,
    lit,
    map_keys,
    parse_json,
    schema_of_variant,
    to_variant_object,
    transform_values,
    when,
)

from filmloom.functions.cells import (
    cell_string,
    cell_to_string_array,
    is_filled,
    join_list,
)
from filmloom.functions.dates import DATE_FORMATS, parse_date_text
from filmloom.functions.durations import DURATION_PATTERNS, parse_duration
from filmloom.functions.money import (
    MONEY_PATTERNS,
    collapse_range,
    parse_money,
    strip_citations,
)
from filmloom.functions.names import typed_lit, sanitize_column_names
from filmloom.functions.text import extract_first
from filmloom.operators.columns import MissingColumnError
from filmloom.operators.ordering import dedup_keep_first
from filmloom.operators.profiling import drop_sparse_columns
from filmloom.operators.records import (
    discover_keys,
    field_density,
    filter_by_keys,
    first_present,
    nest_keys_as_map,
    has_keys,
    merge_key_aliases,
    select_keys,
    parse_records,
    records_to_table,
    set_cell,
)
from filmloom.operators.skew import salted_join, repartition_if_few_splits
from filmloom.sources.stored import LogEntry, StoredTable
from filmloom.workspace import in_scratch_scope, materialize, materialize_with_count

# Matches the IMDb title id in a link. The join key uses only the first seven digits.
TITLE_ID_PATTERN = r"tt\d{7}"
FULL_TITLE_ID_PATTERN = r"tt\d{7,}"

# A film page has a director and an IMDb link; an episode count indicates a series.
DIRECTOR_KEYS = ("Director", "Directed by")
LINK_KEY = "imdb_link"
SERIES_KEY = "No. of episodes"

# Aliases of each field, highest priority first. The canonical name has the lowest priority.
KEY_ALIASES = {
    "Writer(s)": (
        "Written by",
        "Story by",
        "Screenplay by",
        "Screen story by",
        "Adaptation by",
    ),
    "Release date": ("Released", "Release Date", "Original release"),
    "Producer(s)": ("Producer", "Produced by"),
    "Composer(s)": ("Theme music composer", "Music by"),
    "Production company(s)": ("Productioncompany ", "Productioncompanies "),
    "Country": ("Country of origin",),
    "Director": ("Directed by",),
    "Distributor": ("Distributed by",),
    "Editor(s)": ("Edited by",),
    "Running time": ("Length",),
}

# Keys that hold the film's title in another language or script.
ALTERNATE_TITLE_KEYS = (
    "Also known as",
    "Arabic",
    "Cantonese",
    "Chinese",
    "French",
    "Hangul",
    "Hebrew",
    "Hepburn",
    "Japanese",
    "Literally",
    "Mandarin",
    "McCune-Reischauer",
    "McCune–Reischauer",
    "Original title",
    "Polish",
    "Revised Romanization",
    "Romanized",
    "Russian",
    "Simplified",
    "Traditional",
    "Yiddish",
)

# Array columns of a cleaned page, mapped to their source fields.
LIST_FIELDS = {
    "language": "Language",
    "production_company": "Production company(s)",
    "country": "Country",
    "distributor": "Distributor",
    "producers": "Producer(s)",
    "director": "Director",
    "starring": "Starring",
    "cinematography": "Cinematography",
    "editors": "Editor(s)",
    "writers": "Writer(s)",
    "composers": "Composer(s)",
    "based_on": "Based on",
}
STRING_FIELDS = ("url", "title", LINK_KEY)


def get_source_keys(field: str) -> list[str]:
    """Return the aliases and canonical name of ``field``, highest priority first."""
    return [*KEY_ALIASES.get(field, ()), field]


@dataclass(frozen=True)
class FreeTextField:
    """Parsing spec for a free-text field: its formats, parser and preprocessing steps."""

    field: str
    forms: Mapping[str, str]
    parser: Callable[[Column], Column]
    tidying: Sequence[Callable[[Column], Column]] = ()

    def raw_text(self) -> Column:
        """Return the field's raw text from ``record``, joining list values with spaces."""
        return join_list(first_present(get_source_keys(self.field)))

    def tidy(self, text: Column) -> Column:
        """Apply the preprocessing steps to ``text`` in order."""
        for step in self.tidying:
            text = step(text)
        return text

    def parse(self, text: Column) -> Column:
        """Preprocess the raw text and parse it into a typed value."""
        return self.parser(self.tidy(text))


FREE_TEXT_FIELDS = {
    "box_office": FreeTextField(
        "Box office", MONEY_PATTERNS, parse_money, [collapse_range]
    ),
    "budget": FreeTextField(
        "Budget", MONEY_PATTERNS, parse_money, [collapse_range, strip_citations]
    ),
    "release_date": FreeTextField(
        "Release date",
        {name: fmt.pattern for name, fmt in DATE_FORMATS.items()},
        parse_date_text,
    ),
    "running_time": FreeTextField("Running time", DURATION_PATTERNS, parse_duration),
}
PAGE_COLUMNS = ("imdb_id", *STRING_FIELDS, *FREE_TEXT_FIELDS, *LIST_FIELDS)
FREE_TEXT_KEYS = tuple(spec.field for spec in FREE_TEXT_FIELDS.values())
_SOURCE_FIELDS = (*STRING_FIELDS, *FREE_TEXT_KEYS, *LIST_FIELDS.values())
REQUIRED_FIELDS = ("imdb_id", *_SOURCE_FIELDS)


def parse_pages(pages: DataFrame) -> DataFrame:
    """Parse ``page_json`` into a new ``record`` column."""
    return parse_records(repartition_if_few_splits(pages), "page_json")


def get_string_field(key: str) -> Column:
    """Return the value of ``key`` in ``record`` if it is a string, otherwise null."""
    return cell_string(col("record")[key])


def extract_title_id(pattern: str = TITLE_ID_PATTERN) -> Column:
    """Extract the title id from the record's IMDb link, or null if there is none."""
    return extract_first(get_string_field(LINK_KEY), pattern)


def is_film() -> Column:
    """Return a predicate that is true when ``record`` describes a film."""
    return has_keys(DIRECTOR_KEYS, [LINK_KEY], [SERIES_KEY])


@cache
def _build_typing_steps() -> tuple[dict[str, Column], ...]:
    """Build the expressions that extract the page fields and convert them to typed columns.

    Cached because building several hundred expression nodes is slower than cleaning a small batch.
    """
    raw_cols = {
        **{name: spec.raw_text() for name, spec in FREE_TEXT_FIELDS.items()},
        **{
            name: first_present(get_source_keys(field))
            for name, field in LIST_FIELDS.items()
        },
    }
    typed_cols = {
        "imdb_id": extract_title_id(),
        **{key: get_string_field(key) for key in STRING_FIELDS},
        **{name: spec.parse(col(name)) for name, spec in FREE_TEXT_FIELDS.items()},
        **{name: cell_to_string_array(col(name)) for name in LIST_FIELDS},
    }
    return raw_cols, typed_cols


def with_page_columns(records: DataFrame) -> DataFrame:
    """Add the typed ``PAGE_COLUMNS``. Spark prunes any that are not used downstream."""
    for columns in _build_typing_steps():
        records = records.withColumns(columns)
    return records


def deduplicate_pages(pages: DataFrame) -> DataFrame:
    """Keep the page with the lowest ``page_pos`` per ``imdb_id``; null ids form one group."""
    return dedup_keep_first(pages, ["imdb_id"], ["page_pos"])


def filter_film_records(records: DataFrame) -> DataFrame:
    """Keep the records that describe a film, including duplicates."""
    return filter_by_keys(records, DIRECTOR_KEYS, [LINK_KEY], [SERIES_KEY])


def clean_pages(records: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """Return one typed row per title id.

    The output has ``page_pos``, ``PAGE_COLUMNS`` and the passthrough columns listed in ``also``.
    Fields are parsed before deduplication to avoid shuffling the raw records.
    """
    typed_df = with_page_columns(filter_film_records(records)).selectExpr(
        "page_pos", *PAGE_COLUMNS, *also
    )
    return deduplicate_pages(typed_df)


def _check_required_fields(kept_fields: Sequence[str], films: DataFrame) -> None:
    missing_fields = [field for field in REQUIRED_FIELDS if field not in kept_fields]
    if missing_fields and not films.isEmpty():
        raise MissingColumnError(
            f"Page fields too sparse to keep: {', '.join(missing_fields)}"
        )


def clean_and_validate_pages(records: DataFrame) -> DataFrame:
    """Run :func:`clean_pages`, raising if a required field is too sparse (source schema drift)."""
    # One column per flag: inside a single struct, Spark would derive constraints for every subset.
    flag_to_field = {
        f"_given_{index}": field for index, field in enumerate(_SOURCE_FIELDS)
    }
    flagged_df = records.withColumns(
        {
            flag: when(is_filled(first_present(get_source_keys(field))), True)
            for flag, field in flag_to_field.items()
        }
    )
    pages = materialize(clean_pages(flagged_df, also=list(flag_to_field)))
    dense_df = drop_sparse_columns(pages.select("imdb_id", *flag_to_field))
    _check_required_fields(
        [flag_to_field.get(name, name) for name in dense_df.columns], pages
    )
    return pages.drop(*flag_to_field)


def classify_pages(records: DataFrame) -> DataFrame:
    """Return each page's ``imdb_id`` and ``verdict``: ``kept`` or the first rejection reason."""
    rejection_reason = (
        when(col("record").isNull(), "broken")
        .when(~has_keys(any_of=DIRECTOR_KEYS), "no_director")
        .when(~has_keys(all_of=[LINK_KEY]), "no_link")
        .when(has_keys(all_of=[SERIES_KEY]), "series")
    )
    pages = materialize(
        records.select(
            "page_pos",
            extract_title_id().alias("imdb_id"),
            rejection_reason.alias("objection"),
        )
    ).withColumn("title", expr("coalesce(imdb_id, '')"))
    duplicate_titles = (
        pages.where("objection IS NULL")
        .groupBy("title")
        .agg(F.min("page_pos").alias("first_pos"), count("*").alias("n_pages"))
        .where("n_pages > 1")
    )
    return salted_join(
        pages, duplicate_titles, ["title"], ["page_pos"], "left"
    ).selectExpr(
        "page_pos",
        "imdb_id",
        "coalesce(objection, if(page_pos > first_pos, 'duplicate', 'kept')) AS verdict",
    )


def resolve_key_aliases(records: DataFrame) -> DataFrame:
    """Return the selected key, its value and the number of keys present per page and aliased field."""
    field_keys = [
        {"field": field, "keys": get_source_keys(field)} for field in KEY_ALIASES
    ]
    present_keys = array_intersect("keys", map_keys("record"))
    return (
        records.select(
            "page_pos",
            "record",
            inline(
                typed_lit(field_keys, "array<struct<field string, keys array<string>>>")
            ),
        )
        .withColumn("present", present_keys)
        .where("size(present) > 0")
        .selectExpr(
            "page_pos",
            "field",
            "present[0] AS source_key",
            "size(present) AS n_sources",
            "record[present[0]] AS cell",
        )
    )


def collect_alternate_titles(records: DataFrame) -> DataFrame:
    """Move each record's alternate titles into the ``alt_titles`` map, null if there are none."""
    return nest_keys_as_map(records, ALTERNATE_TITLE_KEYS, "alt_titles")


def normalize_film_records(records: DataFrame) -> DataFrame:
    """Return ``page_pos`` and the full ``record`` for the first film page of each title id.

    Key aliases are merged, and ``alt_titles`` and ``imdb_id`` are added to the record.
    """
    films = filter_film_records(records).select(
        "page_pos", "record", extract_title_id().alias("imdb_id")
    )
    films = merge_key_aliases(
        collect_alternate_titles(deduplicate_pages(films)), KEY_ALIASES
    )
    films = set_cell(films, "alt_titles", to_variant_object("alt_titles"))
    id_variant = coalesce(col("imdb_id").cast("variant"), parse_json(lit("null")))
    return set_cell(films, "imdb_id", id_variant).select("page_pos", "record")


@dataclass(frozen=True)
class PrunedPages:
    """Film pages with sparse fields removed, and the density statistics used to prune them."""

    records: DataFrame
    density: DataFrame
    kept_fields: Sequence[str]


def prune_sparse_fields(records: DataFrame) -> PrunedPages:
    """Drop the fields that are null in at least 90% of films."""
    films, n_films = materialize_with_count(normalize_film_records(records))
    density = field_density(films, n_records=n_films)
    # Safe to collect: each kept field occurs in over 10% of pages, so there are at most ten times
    # as many of them as an average page has fields.
    kept_fields = sorted(row.field for row in density.where("kept").collect())
    return PrunedPages(
        films.withColumn("record", select_keys(kept_fields)), density, kept_fields
    )


@in_scratch_scope
def store_clean_pages(records: DataFrame, table: StoredTable) -> LogEntry:
    """Overwrite ``table`` with the typed page columns, followed by all other non-sparse fields.

    Raises ``MissingColumnError`` naming any source field of ``PAGE_COLUMNS`` that is too sparse.
    """
    pruned = prune_sparse_fields(records)
    _check_required_fields(pruned.kept_fields, pruned.records)
    typed_df = with_page_columns(pruned.records).selectExpr(
        "page_pos", *PAGE_COLUMNS, "record"
    )
    extra_columns = sanitize_column_names(
        set(pruned.kept_fields) - set(REQUIRED_FIELDS), taken=typed_df.columns
    )
    return table.commit(
        table.stage(records_to_table(typed_df, extra_columns)), details=extra_columns
    )


@in_scratch_scope
def store_wide_table(records: DataFrame, table: StoredTable) -> LogEntry:
    """Overwrite ``table`` with one row per page and one column per key found in any page.

    Each cell is an array of strings; values that are neither strings nor lists are kept as JSON
    text. The log entry's ``details`` maps column names back to their source keys.
    """
    # Variants sort object keys and normalize 1.0 to 1, so read those values from the raw JSON.
    raw_values = from_json("page_json", "map<string,string>")

    def to_string_array(key: Column, cell: Column) -> Column:
        is_int_or_bool = schema_of_variant(cell).isin("BIGINT", "BOOLEAN")
        json_text = when(is_int_or_bool, cell.cast("string")).otherwise(raw_values[key])
        return when(
            is_filled(cell), coalesce(cell_to_string_array(cell), array(json_text))
        )

    normalized_df = materialize(
        records.select(
            "page_pos", transform_values("record", to_string_array).alias("record")
        )
    )
    column_to_key = sanitize_column_names(
        discover_keys(normalized_df), taken=normalized_df.columns
    )
    return table.commit(
        table.stage(records_to_table(normalized_df, column_to_key)),
        details=column_to_key,
    )
