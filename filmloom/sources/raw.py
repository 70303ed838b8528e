"""Schemas and readers for the raw tables: uncleaned data landed as Parquet in one directory."""

from pyspark.sql import DataFrame, SparkSession

# Metadata record fields, in CSV column order.
METADATA_FIELDS = (
    "adult",
    "belongs_to_collection",
    "budget",
    "genres",
    "id",
    "imdb_id",
    "original_language",
    "original_title",
    "overview",
    "popularity",
    "production_companies",
    "production_countries",
    "release_date",
    "revenue",
    "runtime",
    "spoken_languages",
    "tagline",
    "title",
    "video",
    "vote_average",
    "vote_count",
)
METADATA_TEXT_FIELDS = tuple(name for name in METADATA_FIELDS if name != "id")

# Column names and types in a ratings file, followed by the corresponding names in our tables.
RATINGS_FILE_SCHEMA = {
    "userId": "bigint",
    "movieId": "bigint",
    "rating": "double",
    "timestamp": "bigint",
}
RATING_COLUMNS = ("user_id", "movie_id", "rating", "epoch_s")

_METADATA_SCHEMA = ", ".join(
    f"{name} {'string' if name in METADATA_TEXT_FIELDS else 'bigint'}"
    for name in METADATA_FIELDS
)
_FETCH_SCHEMA = "update_id bigint, fetched_at timestamp_ntz"
_FILE_SCHEMA = "file_id bigint, file_name string, file_text string"

SCHEMAS = {
    "wiki_pages": "page_pos bigint, page_json string",
    "film_metadata": f"row_pos bigint, {_METADATA_SCHEMA}",
    "ratings": "user_id bigint, movie_id bigint, rating double, epoch_s bigint, received_on date",
    "wiki_updates": f"{_FETCH_SCHEMA}, page_json string",
    "metadata_updates": f"{_FETCH_SCHEMA}, {_METADATA_SCHEMA}",
    "wiki_files": _FILE_SCHEMA,
    "metadata_files": _FILE_SCHEMA,
    "ratings_files": _FILE_SCHEMA,
    "metadata_id_texts": "row_pos bigint, id_text string",
    "link_reviews": (
        "review_id bigint, page_pos bigint, film_id bigint, verdict string, reviewed_on date"
    ),
}


def read_raw(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``<data_dir>/<table>.parquet``, a file or directory, with its declared schema."""
    return spark.read.schema(SCHEMAS[table]).parquet(f"{data_dir}/{table}.parquet")


def read_raw_tables(
    spark: SparkSession, data_dir: str, *tables: str
) -> list[DataFrame]:
    """Read multiple raw tables with :func:`read_raw`."""
    return [read_raw(spark, data_dir, table) for table in tables]
