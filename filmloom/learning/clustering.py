"""Deterministic k-means clustering, independent of input partitioning and row order."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from filmloom.functions.names import quoted
from filmloom.plans.ratings import pivot_rating_counts
from filmloom.workspace import materialize_with_count

ROWS_PER_TASK = 10_000
MAX_TASKS = 20_000
SEED = 1


def assign_clusters(
    df: DataFrame,
    key_col: str,
    k: int,
    max_iterations: int,
    init_mode: str = "k-means||",
) -> DataFrame:
    """Cluster on the ``features`` vector column and add ``cluster_no``, from 0 to ``k - 1``."""
    df, n_rows = materialize_with_count(df)
    if not n_rows:
        return df.withColumn("cluster_no", lit(0))
    # Initial centroids are sampled by row position, which must depend only on the unique key.
    n_partitions = min(n_rows // ROWS_PER_TASK + 1, MAX_TASKS)
    sorted_df = df.repartition(n_partitions, key_col).sortWithinPartitions(key_col)
    # Use the row solver: the block solver fails if initialization finds under k distinct points.
    k_means = KMeans(
        k=k, maxIter=max_iterations, initMode=init_mode, seed=SEED, solver="row"
    )
    return k_means.setPredictionCol("cluster_no").fit(sorted_df).transform(df)


def cluster_rating_shapes(
    ratings: DataFrame, k: int = 5, min_ratings: int = 20
) -> DataFrame:
    """Cluster films by their half-star rating distribution (e.g. loved, disliked, divisive)."""
    counts = pivot_rating_counts(ratings)
    count_cols = [quoted(name) for name in counts.columns if name != "movie_id"]
    proportions = expr(
        f"array({', '.join(f'{count_col} / n_ratings' for count_col in count_cols)})"
    )
    distributions = (
        counts.withColumn("n_ratings", expr(" + ".join(count_cols)))
        .where(col("n_ratings") >= min_ratings)
        .select("movie_id", "n_ratings", array_to_vector(proportions).alias("features"))
    )
    return assign_clusters(distributions, "movie_id", k, max_iterations=20).drop(
        "features"
    )
