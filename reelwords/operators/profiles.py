"""Nested user profiles: a user's attributes with one ``(title, rating, genres)`` entry per fact.

A typical profile is one row. A very long history, such as a shared kiosk account's, does not fit in one
array, so a profile with more than ``part_size`` entries is split across several rows, identified by ``part``.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    explode,
    flatten,
    inline,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from reelwords.functions.stats import total
from reelwords.operators.facts import DEMOGRAPHICS, RatingTables
from reelwords.scaling import (
    repartition_by_row_count,
    hint_shuffle_hash,
    lookup_join,
    get_shuffle_partitions,
)
from reelwords.sources.folders import materialize

USER_COLUMNS = ("user_id", *DEMOGRAPHICS)
ENTRY_FIELDS = ("title", "rating", "genres")
PART_SIZE = 100_000

_PROFILE_KEY = ["user_id", "part"]
_USER_BUCKETS = 1 << 16


def _find_oversized_profiles(tables: RatingTables, part_size: int) -> DataFrame:
    """Return the users whose profiles need multiple parts, with their ``n_facts`` and ``n_parts``."""
    ratings = tables.ratings.select("user_id", "movie_id")
    movies = tables.counted(tables.movies.select("movie_id"))
    sizes = (
        lookup_join(
            ratings, hint_shuffle_hash(movies), "movie_id", skew_of=tables.ratings
        )
        .groupBy("user_id")
        .agg(
            F.sum("copies").alias("n_facts"),
            ceil(F.sum("copies") / part_size).cast("int").alias("n_parts"),
        )
    )
    return materialize(sizes.filter("n_parts > 1"))


def _assign_parts(
    tables: RatingTables, oversized: DataFrame, part_size: int
) -> DataFrame:
    """Assign each rating to a ``part`` of its user's profile."""
    ratings = tables.ratings.select("user_id", "movie_id", "rating")
    # Duplicate ratings would hash to the same part, so count them, distribute them in small chunks, then re-expand.
    chunk_size = max(1, part_size // 16)
    multipart_ratings = (
        lookup_join(ratings, oversized, "user_id", skew_of=tables.ratings)
        .groupBy(*ratings.columns, "n_parts")
        .count()
        .withColumn("remaining", explode(sequence("count", lit(1), lit(-chunk_size))))
        .withColumn("part", pmod(F.hash(*ratings.columns, "remaining"), "n_parts"))
        .repartition(get_shuffle_partitions(ratings.sparkSession), "user_id", "part")
        .withColumn(
            "copy", explode(sequence(lit(1), least("remaining", lit(chunk_size))))
        )
    )
    single_part_ratings = lookup_join(
        ratings, oversized, "user_id", "left_anti", skew_of=tables.ratings
    ).withColumn("part", lit(0))
    return single_part_ratings.unionByName(
        multipart_ratings.select(single_part_ratings.columns)
    )


def nest_profiles(
    tables: RatingTables, *extra_user_columns: str, part_size: int = PART_SIZE
) -> DataFrame:
    """Nest the facts into rows of ``USER_COLUMNS``, ``n_parts, part, n_ratings`` and sorted ``ratings``.

    Rows are keyed by user and ``part``. ``n_ratings`` is the user's total fact count, repeated on each of
    their rows, and ``n_parts`` is that count divided by ``part_size``, rounded up.

    Titles and genres are shuffled once, to their output row's partition, where user attributes are joined in.
    """
    group_columns = (*USER_COLUMNS, *extra_user_columns, "n_facts", "n_parts", "part")
    oversized = _find_oversized_profiles(tables, part_size)
    movies = hint_shuffle_hash(tables.movies.select("movie_id", "title", "genres"))
    with_movies = lookup_join(
        _assign_parts(tables, oversized, part_size),
        movies,
        "movie_id",
        skew_of=tables.ratings,
    )
    user_parts = (
        lookup_join(
            tables.users.select(*USER_COLUMNS, *extra_user_columns),
            oversized,
            "user_id",
            "left",
        )
        .fillna(1, ["n_parts"])
        .withColumn("part", explode(sequence(lit(0), col("n_parts") - 1)))
    )
    facts = repartition_by_row_count(
        with_movies.drop("movie_id"), tables.ratings.count(), *_PROFILE_KEY
    ).join(user_parts, _PROFILE_KEY)
    n_ratings = coalesce("n_facts", count("*"))
    entries = sort_array(collect_list(struct(*ENTRY_FIELDS)))
    return (
        facts.groupBy(*group_columns)
        .agg(n_ratings.alias("n_ratings"), entries.alias("ratings"))
        .drop("n_facts")
    )


def merge_profile_parts(profiles: DataFrame) -> DataFrame:
    """Merge parts for consumers that need exactly one row per profile. Each profile must fit in one row.

    Only multipart profiles are shuffled.
    """
    attributes = [
        name for name in profiles.columns if name not in ("n_parts", "part", "ratings")
    ]
    entries = sort_array(flatten(collect_list("ratings")))
    merged_profiles = (
        profiles.filter(col("n_parts") > 1)
        .groupBy(attributes)
        .agg(entries.alias("ratings"))
    )
    return (
        profiles.filter(col("n_parts") == 1)
        .select(merged_profiles.columns)
        .unionByName(merged_profiles)
    )


def flatten_profiles(profiles: DataFrame) -> DataFrame:
    """Return one row per entry, with its user's attributes. The inverse of ``nest_profiles``."""
    return profiles.select(*USER_COLUMNS, inline("ratings"))


def build_profile_upserts(
    existing: DataFrame, batch: RatingTables, part_size: int = PART_SIZE
) -> DataFrame:
    """Build the rows to upsert on ``user_id, part`` to add a batch's facts to the ``existing`` profiles.

    New entries go into a user's last part if they fit, and into new parts otherwise, so a long history
    is neither moved nor rewritten. ``n_new`` is how many of a row's ``n_entries`` came from the batch.
    """
    last_part_stats = existing.groupBy("user_id").agg(
        F.max("part").alias("last_part"), max_by("n_entries", "part").alias("last_size")
    )
    users = batch.users.join(last_part_stats, "user_id", "left")
    batch_profiles = nest_profiles(
        replace(batch, users=users), "last_part", "last_size", part_size=part_size
    )

    fits_last_part = (col("part") == 0) & (
        col("last_size") + size("ratings") <= part_size
    )
    target_part = when(fits_last_part, col("last_part")).otherwise(
        zeroifnull(col("last_part") + 1) + col("part")
    )
    sealed_parts = materialize(
        existing.filter(col("part") > 0).select(
            "user_id", (col("part") - 1).alias("part")
        )
    )
    last_parts = lookup_join(
        existing, sealed_parts, "user_id", "left_anti", also_on=["part"]
    )
    existing_entries = last_parts.select(*_PROFILE_KEY, col("ratings").alias("earlier"))
    merged_entries = sort_array(concat(coalesce("earlier", array()), "ratings"))
    return (
        batch_profiles.withColumn("part", target_part)
        .join(
            repartition_by_row_count(
                existing_entries,
                last_parts.agg(total("n_entries")).first()[0],
                *_PROFILE_KEY,
            ),
            _PROFILE_KEY,
            "left",
        )
        .select(
            *USER_COLUMNS,
            "part",
            size("ratings").alias("n_new"),
            merged_entries.alias("ratings"),
        )
        .withColumn("n_entries", size("ratings"))
    )


def part_totals() -> dict[str, Column]:
    """Return expressions for the entry count, rating sum and distinct title count of one profile part."""
    rating_sum = aggregate(
        "ratings.rating",
        lit(0).cast("bigint"),
        lambda acc, rating: acc + zeroifnull(rating),
    )
    n_titles = size(array_compact(array_distinct("ratings.title")))
    return {
        "part_size": size("ratings.rating"),
        "part_stars": rating_sum,
        "part_titles": n_titles,
    }


def summarize_profiles(profiles: DataFrame, upserts: DataFrame) -> DataFrame:
    """Return each user's entry count, rating sum, distinct title count and change status from ``upserts``.

    ``profiles`` may include precomputed ``part_totals`` columns. Titles are shuffled only for multipart profiles.
    """
    parts = profiles.withColumns(
        {
            name: expr
            for name, expr in part_totals().items()
            if name not in profiles.columns
        }
    )
    totals = materialize(
        parts.groupBy("user_id").agg(
            count("*").alias("n_parts"),
            F.sum("part_size").alias("n_ratings"),
            total("part_stars").alias("star_sum"),
            F.max("part_titles").alias("part_titles"),
        )
    )
    # Unlike a join, a filter is applied at scan time, before any shuffle that resolves row versions.
    bucket = pmod(F.hash("user_id"), lit(_USER_BUCKETS))
    multipart_buckets = [
        bucket_id
        for (bucket_id,) in totals.filter(col("n_parts") > 1)
        .select(bucket)
        .distinct()
        .collect()
    ]
    entries = flatten_profiles(profiles.filter(bucket.isin(*multipart_buckets)))
    title_counts = entries.groupBy("user_id").agg(
        count_distinct("title").alias("n_titles")
    )
    summary = totals.filter(col("n_ratings") > 0).join(title_counts, "user_id", "left")
    summary = summary.withColumn("n_titles", coalesce("n_titles", "part_titles"))
    new_entry_counts = upserts.groupBy("user_id").agg(F.sum("n_new").alias("n_new"))
    n_new = col("n_new")
    status = (
        when(n_new == 0, "unchanged")
        .when(n_new == col("n_ratings"), "inserted")
        .otherwise("updated")
    )
    return (
        summary.join(new_entry_counts, "user_id", "left")
        .fillna(0, ["n_new"])
        .select(
            "user_id",
            "n_ratings",
            "n_new",
            "star_sum",
            "n_titles",
            status.alias("status"),
        )
    )
