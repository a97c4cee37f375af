"""Social feed analytics: hashtag trends, species mentions and reply threads."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallywing.functions.dates import week_start
from tallywing.operators.graphs import find_roots
from tallywing.operators.joins import null_safe_join
from tallywing.operators.ranking import descending_order, top_per_group
from tallywing.operators.search import match_phrases
from tallywing.plans.reports import tag_uses
from tallywing.sources.scratch import materialize_with_metrics


def find_trending_hashtags(posts: DataFrame, top_n: int = 5) -> DataFrame:
    """Find each week's `top_n` hashtags by week-over-week increase in posts."""
    previous_week_window = (
        Window.partitionBy("hashtag")
        .orderBy(F.unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    weekly_counts = (
        tag_uses(posts)
        .groupBy(week_start("created_at").alias("week_start"), "hashtag")
        .agg(F.count_distinct("post_id").alias("n_posts"))
        .withColumn(
            "previous_posts",
            F.coalesce(F.max("n_posts").over(previous_week_window), F.lit(0)),
        )
        .withColumn("gain", F.col("n_posts") - F.col("previous_posts"))
    )
    trending = top_per_group(
        weekly_counts,
        ["week_start"],
        descending_order("gain", "hashtag"),
        top_n,
        "trend_rank",
    )
    return trending.select(
        "week_start", "trend_rank", "hashtag", "n_posts", "previous_posts", "gain"
    )


def find_frequent_hashtags(posts: DataFrame, threshold_divisor: int = 200) -> DataFrame:
    """Find hashtags that account for at least `1 / threshold_divisor` of all hashtag uses.

    Posts can be ingested more than once, so uses must be deduplicated first. After that shuffle, exact counts
    cost no more than a sketch would.
    """
    counts = (
        tag_uses(posts)
        .groupBy("hashtag")
        .agg(F.count_distinct("post_id").alias("n_posts"))
    )
    counts, metrics = materialize_with_metrics(
        counts, "hashtag-counts", uses=F.sum("n_posts")
    )
    return counts.filter(F.col("n_posts") * threshold_divisor >= (metrics["uses"] or 0))


def count_species_mentions(
    species: DataFrame, posts: DataFrame, observations: DataFrame
) -> DataFrame:
    """Return the number of posts mentioning each species, along with its total observed count."""
    names = (
        species.select(F.col("american_english_name").alias("bird_name"))
        .dropna()
        .distinct()
    )
    phrases = names.withColumn("phrase", F.trim("bird_name"))
    mentions = match_phrases(
        posts.select("post_id", "content"), "content", phrases, "phrase"
    )
    mention_counts = mentions.groupBy("bird_name").agg(
        F.count_distinct("post_id").alias("n_posts")
    )
    totals = observations.groupBy("bird_name").agg(
        F.sum("species_count").alias("total_count")
    )
    return (
        names.join(mention_counts, "bird_name", "left")
        .join(totals, "bird_name", "left")
        .fillna({"n_posts": 0})
    )


def resolve_thread_roots(posts: DataFrame) -> DataFrame:
    """Resolve each post's thread root, depth and thread size. The root is null if the reply chain has a cycle."""
    edges = posts.groupBy(F.col("post_id").alias("node")).agg(
        F.min("in_reply_to_id").alias("parent")
    )
    post_roots = find_roots(edges).toDF("post_id", "root_id", "depth")
    sizes = (
        post_roots.filter(F.col("root_id").isNotNull())
        .groupBy("root_id")
        .agg(F.count("*").alias("thread_size"))
    )
    return null_safe_join(post_roots, sizes, ["root_id"], "left")
