"""Pre-build validation of source rows that the main model would drop, fail on, misparse or duplicate."""

import operator
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywing.functions.dates import try_make_date
from tallywing.operators.joins import with_match_count
from tallywing.plans import models
from tallywing.session import run_concurrently, tasks_sized_for
from tallywing.sources.datasets import SITE_KEY
from tallywing.sources.scratch import materialize
from tallywing.sources.warehouse import Warehouse

FAULTS = ("not_valid", "no_site", "no_species", "bad_date", "bad_count")


def _with_match_counts(
    birds: DataFrame, sites: DataFrame, species: DataFrame
) -> DataFrame:
    with_sites = with_match_count(birds, sites, SITE_KEY, "site_rows")
    return with_match_count(with_sites, species, ["species_code"], "species_rows")


def with_quality_flags(
    birds: DataFrame, sites: DataFrame, species: DataFrame
) -> DataFrame:
    """Add one failure flag per quality check to every observation. The flags are independent and never null."""
    has_date_parts = (
        F.col("year").isNotNull()
        & F.col("month").isNotNull()
        & F.col("day").isNotNull()
    )
    return _with_match_counts(birds, sites, species).select(
        *birds.columns,
        F.expr(f"({models.IS_ACCEPTED_EXPR}) IS NOT TRUE").alias("not_valid"),
        (F.col("site_rows") == 0).alias("no_site"),
        (F.col("species_rows") == 0).alias("no_species"),
        (has_date_parts & try_make_date().isNull()).alias("bad_date"),
        (
            F.col("how_many").isNotNull() & F.expr(models.SPECIES_COUNT_EXPR).isNull()
        ).alias("bad_count"),
    )


def screen_observations(
    birds: DataFrame, sites: DataFrame, species: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Split the observations into the `birds_clean` and `birds_quarantine` tables, and return the quarantined rows."""
    failed = reduce(operator.or_, map(F.col, FAULTS))
    with tasks_sized_for(birds):
        flagged = materialize(
            with_quality_flags(birds, sites, species).withColumn("faulty", failed),
            "screened",
            "faulty",
        )
    run_concurrently(
        warehouse.spark,
        partial(
            warehouse.replace,
            "birds_quarantine",
            flagged.filter("faulty").drop("faulty"),
        ),
        partial(
            warehouse.replace,
            "birds_clean",
            flagged.filter("NOT faulty").drop("faulty", *FAULTS),
        ),
    )
    return warehouse.read("birds_quarantine")


def _has_null(keys: Sequence[str]) -> Column:
    return reduce(operator.or_, (F.col(key).isNull() for key in keys))


def _count_key_failures(
    name: str,
    df: DataFrame,
    keys: Sequence[str],
    birds: DataFrame | None = None,
    orphan_test_name: str = "",
) -> DataFrame:
    """Count null and duplicate keys in `df`, and report unmatched `birds` rows, if given, as `orphan_test_name`."""
    key_rows = df.select(*keys, F.lit(True).alias("own"))
    if birds is not None:
        key_rows = key_rows.union(birds.select(*keys, F.lit(False)))
    key_counts = key_rows.groupBy(*keys).agg(
        F.count_if("own").alias("rows"), F.count_if(~F.col("own")).alias("uses")
    )
    tests = {
        f"{name}_key_null": F.sum(F.when(_has_null(keys), F.col("rows"))),
        f"{name}_key_repeated": F.count_if(~_has_null(keys) & (F.col("rows") > 1)),
    }
    if birds is not None:
        tests[orphan_test_name] = F.sum(
            F.when(_has_null(keys) | (F.col("rows") == 0), F.col("uses"))
        )
    return key_counts.agg(
        *(num_failures.alias(test_name) for test_name, num_failures in tests.items())
    )


def check_sources(
    birds: DataFrame, sites: DataFrame, species: DataFrame, tickets: DataFrame
) -> DataFrame:
    """Run not-null, uniqueness and referential integrity tests on the models' sources, returning one row per test."""
    results = [
        _count_key_failures("birds", birds, ["obs_id"]),
        _count_key_failures("sites", sites, SITE_KEY, birds, "birds_without_site"),
        _count_key_failures(
            "species", species, ["species_code"], birds, "birds_without_species"
        ),
        tickets.agg(
            F.count_if(F.col("created_at").isNull()).alias("tickets_created_at_null")
        ),
    ]
    unpivoted = (
        result.unpivot([], result.columns, "test_name", "num_failures")
        for result in results
    )
    return (
        reduce(DataFrame.union, unpivoted)
        .fillna(0)
        .withColumn("passed", F.col("num_failures") == 0)
    )


def _audit_column(df: DataFrame, column: str, decode_expr: str) -> DataFrame:
    return (
        df.groupBy(column)
        .agg(F.count("*").alias("num_rows"))
        .select(
            F.lit(column).alias("source_column"),
            F.col(column).cast("string").alias("raw_value"),
            F.expr(decode_expr).cast("string").alias("decoded"),
            "num_rows",
        )
    )


def audit_casts(birds: DataFrame, sites: DataFrame) -> DataFrame:
    """Show how the main model casts or decodes each distinct raw count, flag and code, with its row count."""
    audits = [
        _audit_column(birds, "how_many", models.SPECIES_COUNT_EXPR),
        _audit_column(birds, "valid", models.IS_ACCEPTED_EXPR),
        _audit_column(
            birds,
            "subnational1_code",
            f"concat({models.COUNTRY_EXPR}, '/', {models.REGION_EXPR})",
        ),
        _audit_column(sites, "population_atleast", models.POPULATION_CITY_EXPR),
        _audit_column(sites, "count_area_size_sq_m_atleast", models.SITE_SIZE_EXPR),
    ]
    return reduce(DataFrame.union, audits)


def audit_fanout(birds: DataFrame, sites: DataFrame, species: DataFrame) -> DataFrame:
    """Measure how missing and duplicate join keys reduce or inflate the main model's totals per season and region."""
    fanout = F.col("site_rows") * F.col("species_rows")
    bird_count = F.col("count")
    accepted = birds.filter(models.IS_ACCEPTED_EXPR).withColumn(
        "count", F.coalesce(F.expr(models.SPECIES_COUNT_EXPR), F.lit(0))
    )
    return (
        _with_match_counts(accepted, sites, species)
        .groupBy("proj_period_id", "subnational1_code")
        .agg(
            F.count("*").alias("source_rows"),
            F.count_if(fanout == 0).alias("dropped_rows"),
            F.count_if(fanout > 1).alias("multiplied_rows"),
            F.sum(fanout).alias("model_rows"),
            F.sum(bird_count).alias("source_count"),
            F.sum(bird_count * fanout).alias("model_count"),
        )
    )
