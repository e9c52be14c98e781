"""Evaluate how well gender, age and occupation predict a user's favourite genre."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    col,
    create_map,
    explode,
    isnotnull,
    lit,
    log,
    log1p,
    pmod,
    struct,
    to_json,
    when,
)

from reelwords.functions.stats import best
from reelwords.operators.facts import DEMOGRAPHICS, RatingTables
from reelwords.operators.genres import genre_views, get_most_viewed_genre
from reelwords.scaling import lookup_join
from reelwords.sources.folders import materialize

_GLOBAL_FEATURE = "everyone"


def _demographic_features() -> Column:
    """Encode demographics as categorical features, plus one feature shared by all users. Null is its own category."""
    return array(
        lit(_GLOBAL_FEATURE),
        *(to_json(create_map(lit(name), name)) for name in DEMOGRAPHICS)
    )


def _fit_naive_bayes_weights(
    users: DataFrame, n_folds: int, smoothing: float
) -> DataFrame:
    """Fit naive Bayes log weights per fold, feature and genre, training on the users in all other folds.

    Each feature's genre distribution is smoothed towards the global prior, which gives unseen combinations a
    weight of 0, so only observed combinations need a row.
    """
    counts = (
        users.filter(isnotnull("actual"))
        .select(
            col("kind.fold").alias("own_fold"),
            explode("kind.traits").alias("trait"),
            "actual",
        )
        .groupBy("own_fold", "trait", col("actual").alias("genre"))
        .count()
        .withColumn(
            "fold", explode(array_remove(lit(list(range(n_folds))), col("own_fold")))
        )
        .groupBy("fold", "trait", "genre")
        .agg(F.sum("count").alias("n"))
    )
    share = col("n") / F.sum("n").over(Window.partitionBy("fold", "trait"))
    is_global = col("trait") == _GLOBAL_FEATURE
    prior = F.max(when(is_global, col("share"))).over(
        Window.partitionBy("fold", "genre")
    )
    weight = when(is_global, log("prior")).otherwise(
        log1p(col("n") / (smoothing * col("prior")))
    )
    with_prior = counts.withColumn("share", share).withColumn("prior", prior)
    return with_prior.select("fold", "trait", "genre", weight.alias("weight"))


def predict_favourite_genres(
    tables: RatingTables, n_folds: int = 10, smoothing: float = 50
) -> DataFrame:
    """Return each user's ``actual`` favourite genre, if any, and the one ``predicted`` from their demographics.

    Users are hashed into folds, and each fold is scored by a naive Bayes model trained on the other folds, so a
    user's own label never leaks into their prediction. All models are fitted from a single counting pass.
    """
    favourites = get_most_viewed_genre(genre_views(tables), ["user_id"])
    profile = struct(
        pmod(F.hash("user_id"), lit(n_folds)).alias("fold"),
        _demographic_features().alias("traits"),
    )
    users = materialize(
        tables.users.join(favourites, "user_id", "left").select(
            "user_id",
            col("genre").alias("actual"),
            profile.alias("kind"),
            to_json(profile).alias("kind_id"),
        )
    )
    profiles = users.select("kind_id", "kind").distinct()
    scores = (
        profiles.select("kind_id", "kind.fold", explode("kind.traits").alias("trait"))
        .join(_fit_naive_bayes_weights(users, n_folds, smoothing), ["fold", "trait"])
        .groupBy("kind_id", "genre")
        .agg(F.round(F.sum("weight"), 9).alias("score"))
    )
    predictions = materialize(
        scores.groupBy("kind_id").agg(best("genre", "score").alias("predicted"))
    )
    return lookup_join(users.drop("kind"), predictions, "kind_id", "left").select(
        "user_id", "actual", "predicted"
    )
