"""Predict ratings and recommend films. Inputs have one rating per user and film."""

from pyspark.ml.feature import IDF, HashingTF, Normalizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    count,
    desc,
    expr,
    greatest,
    least,
    lit,
    pmod,
    xxhash64,
    zeroifnull,
)

from filmloom.analytics.audience import BiasModel
from filmloom.learning.clustering import assign_clusters
from filmloom.operators.ordering import distributed_row_number, top_per_group
from filmloom.operators.skew import salted_join
from filmloom.plans.ratings import HALF_STAR_VALUES
from filmloom.workspace import frees_its_steps, materialize, materialize_with_count

PREDICTION_ITERATIONS = 2
NUM_TASTE_CLUSTERS = 32
TASTE_ITERATIONS = 8
# Hashing films to codes and codes to features bounds user profile size without dropping ratings.
FILM_CODES = 2**20
NUM_TASTE_FEATURES = 2**15
RANKS_PER_PAGE = 256


def predict_ratings(training: DataFrame, to_predict: DataFrame) -> DataFrame:
    """Add a ``predicted`` rating to ``to_predict``: the global mean plus film and user biases.

    Films and users missing from the training data get a bias of zero.
    """
    model = BiasModel(training, PREDICTION_ITERATIONS)
    film_biases = materialize(model.film_biases().select("movie_id", "film_bias"))
    user_biases = materialize(model.user_biases())
    min_rating = HALF_STAR_VALUES[0]
    max_rating = HALF_STAR_VALUES[-1]
    mean = (min_rating + max_rating) / 2 if model.mean is None else model.mean
    # Round off floating-point noise, which depends on the order in which task results are summed.
    estimate = F.round(mean + zeroifnull("film_bias") + zeroifnull("user_bias"), 6)
    predicted = least(greatest(estimate, lit(min_rating)), lit(max_rating))
    with_film_bias = salted_join(
        to_predict, film_biases, ["movie_id"], ["user_id"], "left"
    )
    with_biases = salted_join(
        with_film_bias, user_biases, ["user_id"], ["movie_id"], "left"
    )
    return with_biases.select(*to_predict.columns, predicted.alias("predicted"))


@frees_its_steps
def recommend_films(
    training: DataFrame, n: int = 10, min_ratings: int = 5
) -> DataFrame:
    """Recommend ``n`` unseen films to each user with at least ``min_ratings`` ratings.

    Users are clustered by all the films they have rated and get their cluster's most popular films;
    ``score`` is the fraction of the cluster that rated the film. Each cluster's ranking is read
    only as deep as a user needs, which avoids scoring every user against every film. Users left
    with too few candidates are backfilled with the most rated films overall, with negative scores.
    """
    interactions = materialize(training.select("user_id", "movie_id"))
    film_code = pmod(xxhash64("movie_id"), lit(FILM_CODES))
    profiles, n_users = materialize_with_count(
        interactions.groupBy("user_id")
        .agg(count("*").alias("n_rated"), collect_set(film_code).alias("codes"))
        .where(col("n_rated") >= min_ratings)
    )
    users = (
        _assign_taste_clusters(profiles)
        if n_users
        else profiles.withColumn("cluster_no", lit(0))
    )

    cluster_scores = (
        salted_join(interactions, users, ["user_id"], ["movie_id"])
        .groupBy("cluster_no", "movie_id")
        .count()
    )
    # Safe to broadcast: at most NUM_TASTE_CLUSTERS rows.
    cluster_sizes = broadcast(
        users.groupBy("cluster_no").agg(count("*").alias("n_users"))
    )
    cluster_scores = cluster_scores.join(cluster_sizes, "cluster_no").selectExpr(
        "cluster_no", "movie_id", "count / n_users AS score"
    )
    recommendations = materialize(
        _top_unseen_films(users, cluster_scores, interactions, n)
    )

    users_to_backfill = users.join(
        recommendations.where(col("place") == n), "user_id", "anti"
    )
    if users_to_backfill.isEmpty():
        return recommendations
    popularity = interactions.groupBy("movie_id").count()
    global_scores = popularity.selectExpr(
        "0 AS cluster_no", "movie_id", "-1 / count AS score"
    )
    excluded = interactions.union(recommendations.select("user_id", "movie_id"))
    backfill = _top_unseen_films(
        users_to_backfill.withColumn("cluster_no", lit(0)), global_scores, excluded, n
    )
    return _top_recommendations(recommendations.union(backfill), n)


def _assign_taste_clusters(profiles: DataFrame) -> DataFrame:
    hashing_tf = HashingTF(
        inputCol="codes", outputCol="seen", numFeatures=NUM_TASTE_FEATURES
    )
    hashed = hashing_tf.transform(profiles).drop("codes")
    weighted = IDF(inputCol="seen", outputCol="weighted").fit(hashed).transform(hashed)
    vectors = Normalizer(inputCol="weighted", outputCol="features").transform(weighted)
    # With this many clusters and dimensions, k-means|| initialization is not worth its cost.
    clustered = assign_clusters(
        vectors.drop("seen", "weighted"),
        "user_id",
        NUM_TASTE_CLUSTERS,
        TASTE_ITERATIONS,
        "random",
    )
    return materialize(clustered.drop("features"))


def _top_unseen_films(
    users: DataFrame, film_scores: DataFrame, excluded: DataFrame, n: int
) -> DataFrame:
    """Return the top ``n`` films in each user's cluster, skipping the ``excluded`` pairs.

    For a user with r ratings, only the cluster's top r + n films need to be considered.
    """
    ranked_films = distributed_row_number(
        film_scores, ["cluster_no"], [desc("score"), "movie_id"], "rank"
    )
    # Generate ranks in pages so that array size does not grow with a user's rating count.
    user_ranks = (
        users.selectExpr("user_id", "cluster_no", f"n_rated + {n} AS depth")
        .withColumn(
            "page_start", expr(f"explode(sequence(1L, depth, {RANKS_PER_PAGE}))")
        )
        .withColumn(
            "page_end", expr(f"least(page_start + {RANKS_PER_PAGE - 1}, depth)")
        )
        .selectExpr(
            "user_id", "cluster_no", "explode(sequence(page_start, page_end)) AS rank"
        )
    )
    candidates = salted_join(
        *map(materialize, (user_ranks, ranked_films)),
        ["cluster_no", "rank"],
        ["user_id"],
    )
    return _top_recommendations(
        candidates.join(excluded, ["user_id", "movie_id"], "anti"), n
    )


def _top_recommendations(candidates: DataFrame, n: int) -> DataFrame:
    top_n = top_per_group(candidates, ["user_id"], [desc("score"), "movie_id"], n)
    return top_n.select("user_id", "place", "movie_id", "score")
