"""Grouping users into audiences by the mix of genres they watch."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    from_json,
    lit,
    sort_array,
    sqrt,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import StructType

from reelwords.operators.facts import RatingTables
from reelwords.operators.genres import genre_views
from reelwords.scaling import lookup_join, add_global_row_number
from reelwords.sources.folders import ScratchSpace, materialize


def _compute_genre_shares(tables: RatingTables) -> DataFrame:
    views = genre_views(tables).join(tables.users, "user_id", "left_semi")
    with_total = views.withColumn(
        "n_pieces", F.sum("n_views").over(Window.partitionBy("user_id"))
    )
    return with_total.select(
        "user_id",
        "n_pieces",
        "genre",
        (col("n_views") / col("n_pieces")).alias("share"),
    )


def _build_feature_vectors(
    shares: DataFrame, axes: DataFrame, n_genres: int
) -> DataFrame:
    """Each user's shares as a sparse vector of ``features``, with an ``axis`` for every genre."""
    entries = sort_array(
        collect_list(struct((col("axis") - 1).alias("index"), "share"))
    )
    mixes = (
        lookup_join(shares, axes, "genre")
        .groupBy("user_id")
        .agg(entries.alias("entries"))
    )
    # SQL has no constructor for sparse vectors, but it parses their stored form, in which type 0 means sparse.
    stored_form = expr(
        f"struct(0 AS type, {n_genres} AS size, entries.index AS indices, entries.share AS values)"
    )
    vector = from_json(
        to_json(struct(stored_form.alias("features"))),
        StructType().add("features", VectorUDT()),
    )
    return mixes.select("user_id", vector["features"].alias("features"))


def _cluster_users(shares: DataFrame, k: int, seed: int) -> DataFrame:
    """``user_id, cluster_id`` from k-means over all genres."""
    with ScratchSpace() as scratch:
        axes = scratch.store(
            add_global_row_number(shares.select("genre").distinct(), ["genre"], "axis")
        )
        if not (n_genres := axes.count()):
            return shares.select("user_id", lit(0).alias("cluster_id"))
        points = scratch.store(_build_feature_vectors(shares, axes, n_genres))
        model = KMeans(
            k=k, seed=seed, maxIter=30, tol=5e-3, predictionCol="cluster_id"
        ).fit(points)
        return materialize(model.transform(points).drop("features"))


def segment_users_by_genre(
    tables: RatingTables, k: int = 10, seed: int = 1
) -> DataFrame:
    """Put each user with any genre into one of ``k`` audiences.

    ``n_pieces`` counts the genre pieces of the user's facts. ``distance`` is Euclidean, over all genres,
    from the user's genre shares to the mean shares of their audience.
    """
    shares = materialize(_compute_genre_shares(tables))
    clusters = _cluster_users(shares, k, seed)
    members = shares.join(clusters, "user_id")

    of_cluster = Window.partitionBy("cluster_id")
    mean = col("mean")
    means = materialize(
        members.groupBy("cluster_id", "genre")
        .agg(F.sum("share").alias("share_sum"))
        .join(clusters.groupBy("cluster_id").count(), "cluster_id")
        .select("cluster_id", "genre", (col("share_sum") / col("count")).alias("mean"))
        .withColumns(
            {
                "norm": F.sum(mean**2).over(of_cluster),
                "n_genres": count("*").over(of_cluster),
            }
        )
    )

    # Only the user's own genres have rows. Each other genre of the audience adds its squared mean.
    own = F.sum((col("share") - mean) ** 2)
    others = when(
        count("*") < F.max("n_genres"), F.abs(F.max("norm") - F.sum(mean**2))
    ).otherwise(0)
    return (
        lookup_join(members, means, "genre", skew_of=shares, also_on=["cluster_id"])
        .groupBy("user_id", "n_pieces", "cluster_id")
        .agg(sqrt(own + others).alias("distance"))
    )
