"""Analytics that use the checklist as the unit of survey effort. `observations` is the main model."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallywing.functions.dates import calendar_year
from tallywing.functions.ordering import nulls_last_key
from tallywing.operators.baskets import cooccurrence, frequent_itemsets, to_baskets
from tallywing.operators.joins import null_safe_join
from tallywing.sources.scratch import materialize


def filter_dated_checklists(observations: DataFrame) -> DataFrame:
    """Filter to observations with a non-null checklist id and date, and add the calendar `year`."""
    dated = observations.filter(
        F.col("checklist_id").isNotNull() & F.col("obs_date").isNotNull()
    )
    return dated.withColumn("year", calendar_year("obs_date"))


def summarize_checklists(observations: DataFrame) -> DataFrame:
    """Return each checklist's site, date, number of species, total count and most abundant species."""
    site_date_aggs = [
        F.min("loc_id").alias("loc_id"),
        F.min("obs_date").alias("obs_date"),
    ]
    top_species = F.min(
        nulls_last_key(fewer=-F.col("individuals"), code=F.col("species_code"))
    )["code"]
    return (
        observations.filter(F.col("checklist_id").isNotNull())
        .groupBy("checklist_id", "species_code")
        .agg(*site_date_aggs, F.sum("species_count").alias("individuals"))
        .groupBy("checklist_id")
        .agg(
            *site_date_aggs,
            F.count("*").alias("n_species"),
            F.sum("individuals").alias("total_count"),
            top_species.alias("top_species_code"),
        )
    )


def count_checklists_per_species(
    observations: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Count distinct checklists per group and species (`n_reporting`) and per group overall (`n_checklists`).

    Grouping sets compute both in one pass, so each group also has a subtotal row with a null species_code.
    """
    return (
        observations.filter(F.col("checklist_id").isNotNull())
        .groupingSets([[*keys, "species_code"], list(keys)], *keys, "species_code")
        .agg(F.count_distinct("checklist_id").alias("n_reporting"), *aggregates)
        .withColumn(
            "n_checklists", F.max("n_reporting").over(Window.partitionBy(*keys))
        )
    )


def compute_reporting_rates(observations: DataFrame) -> DataFrame:
    """Compute each species' reporting rate and count per checklist by year and region, to normalize for effort."""
    group_keys = ["year", "country", "region"]
    individuals = F.sum("species_count").alias("individuals")
    counts = count_checklists_per_species(
        filter_dated_checklists(observations), group_keys, individuals
    )
    return counts.filter(F.col("species_code").isNotNull()).select(
        *group_keys,
        "species_code",
        "n_reporting",
        "n_checklists",
        (F.col("n_reporting") / F.col("n_checklists")).alias("reporting_rate"),
        (F.coalesce("individuals", F.lit(0)) / F.col("n_checklists")).alias(
            "count_per_checklist"
        ),
    )


def zero_fill_counts(observations: DataFrame) -> DataFrame:
    """Add a zero-count row for each species missing from a checklist but reported at its site in the same year.

    Work is partitioned by checklist rather than by site, and the zero rows are generated after the last shuffle.
    """
    site_year_keys = ["loc_id", "year"]
    checklist_keys = [*site_year_keys, "checklist_id"]
    totals = (
        filter_dated_checklists(observations)
        .groupBy(*checklist_keys, "species_code")
        .agg(F.sum("species_count").alias("species_count"))
    )
    reported = materialize(totals, "reported-counts")
    site_species = reported.groupBy(*site_year_keys).agg(
        F.collect_set("species_code").alias("known")
    )
    checklist_species = reported.groupBy(*checklist_keys).agg(
        F.collect_set("species_code").alias("listed")
    )
    zero_rows = null_safe_join(checklist_species, site_species, site_year_keys).select(
        *checklist_keys,
        F.explode(F.array_except("known", "listed")),
        F.lit(False),
        F.lit(0),
    )
    return reported.select(
        *checklist_keys, "species_code", F.lit(True).alias("reported"), "species_count"
    ).union(zero_rows)


def compute_species_cooccurrence(observations: DataFrame) -> DataFrame:
    """Compute the Jaccard index and lift for each pair of species that co-occur on a checklist."""
    n_both = F.col("n_both")
    n_a = F.col("n_a")
    n_b = F.col("n_b")
    return cooccurrence(
        to_baskets(observations, "checklist_id", "species_code")
    ).select(
        F.col("a").alias("species_a"),
        F.col("b").alias("species_b"),
        n_both,
        n_a,
        n_b,
        (n_both / (n_a + n_b - n_both)).alias("jaccard"),
        (n_both.cast("double") * F.col("n_baskets") / (n_a.cast("double") * n_b)).alias(
            "lift"
        ),
    )


def find_frequent_itemsets(
    observations: DataFrame, min_percent: int = 3, min_checklists: int = 20
) -> DataFrame:
    """Find all species itemsets, of any size, that meet the minimum support across checklists."""
    baskets = to_baskets(observations, "checklist_id", "species_code")
    return frequent_itemsets(baskets, min_percent, min_checklists).select(
        F.array_join("items", "|").alias("species_codes"),
        F.size("items").alias("set_size"),
        F.col("freq").alias("n_checklists"),
    )
