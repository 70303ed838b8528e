"""Impute missing values in the catalogue. Inputs are cleaned rows, one per film.

Each model is trained on older films with a known value. It scores both the ``unknown`` films that
need imputing and the newer holdout films, marked ``test``, so that its error can be measured.
"""

import datetime

from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    exp,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    log,
    lower,
    regexp_extract_all,
    size,
    upper,
    when,
    zeroifnull,
)

from filmloom.functions.text import entry_names, matches_pattern
from filmloom.operators.ordering import dedup_keep_first
from filmloom.operators.skew import salted_join
from filmloom.workspace import materialize

HOLDOUT_START_DATE = datetime.date(2013, 1, 1)
# Numeric predictors of revenue. Each is log-transformed and gets a missing-value indicator.
REVENUE_FEATURES = ("budget", "runtime", "popularity", "vote_count", "vote_average")
NUM_CATEGORY_FEATURES = 128
# Divided by the training row count, so regularization weakens as the catalogue grows.
RIDGE_PENALTY = 10
# Natural-log bounds on predictions: from one dollar to far more than any film has earned.
LOG_REVENUE_RANGE = (0.0, 42.0)
# G-statistic threshold for a word to count as a genre keyword (a significance level of about 1%).
KEYWORD_SIGNIFICANCE = 6.0


def _assign_split(has_label: Column, holdout_start: datetime.date) -> Column:
    is_holdout = col("release_date") >= holdout_start
    return when(has_label, when(is_holdout, "test").otherwise("training")).otherwise(
        "unknown"
    )


def _main_genre() -> Column:
    return get(entry_names(col("genres")), 0)


def impute_revenue(
    films: DataFrame, holdout_start: datetime.date = HOLDOUT_START_DATE
) -> DataFrame:
    """Estimate revenue in dollars as ``predicted``, using ridge regression on log revenue."""
    dataset = materialize(
        films.select(
            "kaggle_id",
            _assign_split(col("revenue") > 0, holdout_start).alias("row_set"),
            expr("if(revenue > 0, revenue, NULL) AS revenue"),
            _main_genre().alias("genre"),
            "original_language",
            col("belongs_to_collection").isNotNull().alias("in_collection"),
            *(log(name).alias(name) for name in REVENUE_FEATURES),
        )
    ).withColumn("label", log("revenue"))
    is_training = col("row_set") == "training"
    n_training, min_label, max_label, *means = (
        dataset.where(is_training)
        .agg(count("*"), F.min("label"), F.max("label"), *map(avg, REVENUE_FEATURES))
        .first()
    )
    if min_label == max_label:
        predictions = dataset.withColumn("prediction", lit(min_label or 0.0))
    else:
        features = _build_revenue_features(dataset, dict(zip(REVENUE_FEATURES, means)))
        regression = LinearRegression(
            solver="normal", regParam=RIDGE_PENALTY / n_training
        )
        predictions = regression.fit(features.where(is_training)).transform(features)
    lower_bound, upper_bound = map(lit, LOG_REVENUE_RANGE)
    # Round off floating-point noise, which depends on the order in which task results are summed.
    predicted = exp(F.round(least(greatest("prediction", lower_bound), upper_bound), 4))
    return predictions.where(~is_training).select(
        "kaggle_id", "row_set", "revenue", predicted.alias("predicted")
    )


def _build_revenue_features(df: DataFrame, means: dict[str, float | None]) -> DataFrame:
    numeric_cols = {}
    for name, mean in means.items():
        numeric_cols[f"excess_{name}"] = zeroifnull(col(name) - (mean or 0.0))
        numeric_cols[f"no_{name}"] = col(name).isNull().cast("double")
    # Interaction terms let the audience features carry more weight when the budget is missing.
    for name in ("popularity", "vote_count"):
        numeric_cols[f"{name}_alone"] = (
            numeric_cols["no_budget"] * numeric_cols[f"excess_{name}"]
        )
    hasher = FeatureHasher(
        inputCols=["genre", "original_language"],
        outputCol="kinds",
        numFeatures=NUM_CATEGORY_FEATURES,
    )
    input_cols = [*numeric_cols, "in_collection", "kinds"]
    assembler = VectorAssembler(inputCols=input_cols, outputCol="features")
    return assembler.transform(hasher.transform(df.withColumns(numeric_cols)))


def predict_missing_genres(
    films: DataFrame, holdout_start: datetime.date = HOLDOUT_START_DATE
) -> DataFrame:
    """Predict each film's main genre as ``predicted``, from the words in its overview.

    Uses naive Bayes restricted to genre keywords, since other words only add noise. If no training
    film has a genre, there are no classes to predict and the result is empty.
    """
    # Uppercase before lowercasing so that "ß" and "SS" normalize to the same word.
    words = regexp_extract_all(lower(upper("overview")), lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    dataset = materialize(
        films.where(matches_pattern(col("overview"), r"\S"))
        .withColumn("genre", _main_genre())
        .withColumn("row_set", _assign_split(col("genre").isNotNull(), holdout_start))
        .select("kaggle_id", "row_set", "genre", words.alias("words"))
    )
    training = dataset.where("row_set = 'training'")
    to_predict = dataset.where("row_set != 'training'")
    genre_stats = materialize(
        training.groupBy(col("genre").alias("predicted")).agg(
            log(count("*")).alias("prior"), F.sum(size("words")).alias("n_words")
        )
    )
    film_cols = ["kaggle_id", "row_set", "genre"]
    film_words = to_predict.select(*film_cols, explode("words").alias("word"))
    keyword_scores = (
        salted_join(
            film_words,
            materialize(_select_genre_keywords(training, genre_stats)),
            ["word"],
            ["kaggle_id"],
        )
        .groupBy(*film_cols, "predicted")
        .agg(expr("round(max(prior) + sum(weight), 6) AS score"))
    )
    most_common_genre = genre_stats.selectExpr(
        "max(struct(prior AS score, predicted))"
    ).scalar()
    fallback_scores = to_predict.select(
        *film_cols, most_common_genre.alias("guess")
    ).select(*film_cols, "guess.*")
    candidates = keyword_scores.unionByName(fallback_scores.dropna(subset="predicted"))
    return dedup_keep_first(
        candidates, ["kaggle_id"], [desc("score"), "predicted"]
    ).drop("score")


def _select_genre_keywords(training: DataFrame, genre_stats: DataFrame) -> DataFrame:
    """Select each genre's significantly overrepresented words, weighted by smoothed log lift."""
    total_words = genre_stats.select(F.sum("n_words")).scalar()
    counts = (
        training.select(col("genre").alias("predicted"), explode("words").alias("word"))
        .groupBy("word", "predicted")
        .agg(count("*").alias("seen"))
        .withColumn(
            "share", F.sum("seen").over(Window.partitionBy("word")) / total_words
        )
    )
    g_statistic = expr("2 * (seen * ln(seen / expected) - (seen - expected))")
    return (
        salted_join(counts, genre_stats, ["predicted"], ["word"])
        .withColumn("expected", expr("share * n_words"))
        .where((col("seen") > col("expected")) & (g_statistic > KEYWORD_SIGNIFICANCE))
        .selectExpr(
            "word", "predicted", "prior", "ln((seen + 1) / (expected + 1)) AS weight"
        )
    )
