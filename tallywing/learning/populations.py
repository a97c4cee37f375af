"""Population estimates corrected for uneven effort and imperfect detection. `observations` is the main data model."""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywing.analytics.checklists import (
    count_checklists_per_species,
    filter_dated_checklists,
)
from tallywing.sources.scratch import materialize, materialize_with_metrics
from tallywing.sources.tasks import pickle_by_value

_OCCUPANCY_SCHEMA = "year bigint, species_code string, n_sites bigint, n_detected bigint, occupancy double, detection double"


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def _safe_divide(numerator: Column, denominator: Column) -> Column:
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def _fit_year_effects(
    patterns: DataFrame, num_years: int, iterations: int
) -> DataFrame:
    """Fit the year effects of all species together, with one Spark job per iteration."""
    effects = (
        patterns.select("species_code")
        .distinct()
        .withColumn("effects", F.array_repeat(F.lit(1.0), num_years))
    )
    site_exposure = _array_sum(
        F.zip_with("effort", "effects", lambda effort, effect: effort * effect)
    )
    year_effects = [
        _safe_divide(
            F.sum(F.col("totals")[i]), F.sum(F.col("effort")[i] * F.col("site_effect"))
        )
        for i in range(num_years)
    ]
    for _ in range(iterations):
        updated_effects = (
            patterns.join(effects, "species_code")
            .withColumn(
                "site_effect", _safe_divide(_array_sum(F.col("totals")), site_exposure)
            )
            .groupBy("species_code")
            .agg(F.array(*year_effects).alias("effects"))
        )
        effects = materialize(updated_effects, "year-effects")
    return effects


def _bigint_array(values: Iterable[Column]) -> Column:
    return F.array(*values).cast("array<bigint>")


def _sum_yearly_totals(num_years: int) -> Column:
    return _bigint_array(F.sum(F.col("totals")[i]) for i in range(num_years)).alias(
        "totals"
    )


def _aggregate_by_effort_pattern(
    observations: DataFrame,
) -> tuple[DataFrame, list[int]]:
    """Sum each species' yearly `totals` over sites with the same yearly `effort`.

    Returns the materialized result and the sorted list of years.
    """
    visits = observations.groupBy("loc_id", "year").agg(
        F.count_distinct("checklist_id").alias("visits")
    )
    visits, metrics = materialize_with_metrics(
        visits, "site-effort", years=F.sort_array(F.collect_set("year"))
    )
    years = list(metrics["years"])

    def sum_by_year(input_col: str, output_col: str) -> Column:
        sums = (
            F.sum(F.when(F.col("year") == year, F.col(input_col)).otherwise(0))
            for year in years
        )
        return _bigint_array(sums).alias(output_col)

    patterns = (
        observations.filter(F.col("species_count") > 0)
        .groupBy("species_code", "loc_id")
        .agg(sum_by_year("species_count", "totals"))
        .join(visits.groupBy("loc_id").agg(sum_by_year("visits", "effort")), "loc_id")
        .groupBy("species_code", "effort")
        .agg(_sum_yearly_totals(len(years)))
    )
    return materialize(patterns, "effort-patterns"), years


def abundance_index(observations: DataFrame, iterations: int = 20) -> DataFrame:
    """Estimate each species' yearly trend, corrected for site participation and reporting effort.

    Fits count = checklists x site effect x year effect by iterative proportional fitting; the index is the year
    effect divided by its mean. Sites with identical yearly checklist counts are pooled, so the fit needs only one
    row per species and effort pattern.
    """
    patterns, years = _aggregate_by_effort_pattern(
        filter_dated_checklists(observations)
    )
    yearly = F.arrays_zip(_bigint_array(map(F.lit, years)), "totals", "effects")
    return (
        patterns.groupBy("species_code")
        .agg(_sum_yearly_totals(len(years)))
        .join(_fit_year_effects(patterns, len(years), iterations), "species_code")
        .withColumn("mean_effect", _array_sum(F.col("effects")) / F.size("effects"))
        .select(
            "species_code",
            "mean_effect",
            F.inline(yearly).alias("year", "total_count", "effect"),
        )
        .withColumn(
            "abundance_index", _safe_divide(F.col("effect"), F.col("mean_effect"))
        )
        .drop("effect", "mean_effect")
    )


def _safe_divide_arrays(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return np.divide(
        numerator, denominator, out=np.zeros_like(numerator), where=denominator != 0
    )


def _fit_occupancy(iterations: int, histogram: pa.Table) -> pa.Table:
    """Fit one year's occupancy model for all species from a histogram of `sites` and `detections` by `visits`."""
    visits, col_idx = np.unique(histogram["visits"].to_numpy(), return_inverse=True)
    species = histogram["species_code"].combine_chunks().dictionary_encode()
    # The all-sites histogram has a null species code; map it to the last row.
    row_idx = species.indices.fill_null(-1).to_numpy()
    sites, detections = np.zeros(
        (2, len(species.dictionary) + 1, len(visits)), np.int64
    )
    sites[row_idx, col_idx], detections[row_idx, col_idx] = (
        histogram["sites"].to_numpy(),
        histogram["detections"].to_numpy(),
    )
    detected = sites[:-1]
    undetected = sites[-1] - sites[:-1]
    num_sites = sites[-1].sum()

    occupancy = detection = np.full(len(detected), 0.5)
    for _ in range(iterations):
        p_missed = occupancy[:, None] * (1 - detection[:, None]) ** visits
        occupied = detected + undetected * _safe_divide_arrays(
            p_missed, p_missed + 1 - occupancy[:, None]
        )
        occupancy = occupied.sum(axis=1) / num_sites
        detection = detections[:-1].sum(axis=1) / (occupied @ visits)
    return pa.table(
        {
            "year": pa.repeat(histogram["year"][0], len(detected)),
            "species_code": species.dictionary,
            "n_sites": np.full(len(detected), num_sites),
            "n_detected": detected.sum(axis=1),
            "occupancy": occupancy,
            "detection": detection,
        }
    )


def estimate_occupancy(observations: DataFrame, iterations: int = 25) -> DataFrame:
    """Estimate the share of occupied sites and the per-visit detection probability for each year and species.

    Fits the single-season occupancy model (MacKenzie et al., 2002) by expectation maximisation. The model
    distinguishes sites only by visit count, so Spark aggregates them into a histogram of that count, which has at
    most sqrt(2n) bins for n checklists. The iterations then need no further passes over the data.
    """

    def fit(histogram: pa.Table) -> pa.Table:
        return _fit_occupancy(iterations, histogram)

    return (
        count_checklists_per_species(
            filter_dated_checklists(observations), ["year", "loc_id"]
        )
        .groupBy("year", "species_code", F.col("n_checklists").alias("visits"))
        .agg(F.count("*").alias("sites"), F.sum("n_reporting").alias("detections"))
        .groupBy("year")
        .applyInArrow(pickle_by_value(fit), _OCCUPANCY_SCHEMA)
    )
