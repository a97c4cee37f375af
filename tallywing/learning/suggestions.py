"""Recommendations of new species that a site is likely to report next."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywing.functions.geo import lat_lon_grid_cell
from tallywing.operators.joins import null_safe_join
from tallywing.sources.scratch import materialize

_CELL_DEGREES = 4
_RADIUS_CELLS = 2
_BANDWIDTH_CELLS = 1.25


def _build_neighbour_weights(cells: DataFrame) -> DataFrame:
    """Pair each `home` cell with every cell in its neighbourhood, with a Gaussian distance `weight`."""
    offsets = F.explode(F.sequence(F.lit(-_RADIUS_CELLS), F.lit(_RADIUS_CELLS)))
    north, east = F.col("north"), F.col("east")
    row = F.col("cell.row") + north
    column = F.pmod(F.col("cell.column") + east, 360 // _CELL_DEGREES)
    return (
        cells.withColumn("north", offsets)
        .withColumn("east", offsets)
        .select(
            F.col("cell").alias("home"),
            F.struct(row.alias("row"), column.alias("column")).alias("cell"),
            F.exp(-(north * north + east * east) / (2 * _BANDWIDTH_CELLS**2)).alias(
                "weight"
            ),
        )
    )


def suggest_species(history: DataFrame, top_k: int = 5) -> DataFrame:
    """Recommend the `top_k` species that each site has not reported, ranked by popularity among nearby sites.

    `history` holds rows of the main data model. A species' score is its site count, weighted by grid cell distance;
    species with no nearby reports follow in order of global site count. Species are ranked once per cell, which
    avoids a cross join of sites and species.
    """
    sightings = history.groupBy(
        "loc_id", "species_code", "latitude", "longitude"
    ).count()
    primary_cell = F.max_by(
        "cell", F.when(F.col("cell").isNotNull(), F.struct("count", "cell"))
    )
    species_by_site = (
        sightings.withColumn("cell", lat_lon_grid_cell(_CELL_DEGREES))
        .groupBy("loc_id")
        .agg(F.collect_set("species_code").alias("seen"), primary_cell.alias("cell"))
    )
    sites = materialize(species_by_site, "site-lists")
    site_counts = (
        sites.select("cell", F.explode("seen").alias("species_code"))
        .groupBy("cell", "species_code")
        .count()
    )

    # Round the scores so that floating-point summation order doesn't affect tie-breaking.
    ranked_species = F.sort_array(
        F.collect_list(F.struct(-F.round("votes", 6), "species_code"))
    )["species_code"]
    local_rankings = (
        site_counts.join(
            _build_neighbour_weights(sites.select("cell").dropna().distinct()), "cell"
        )
        .groupBy("home", "species_code")
        .agg(F.sum(F.col("count") * F.col("weight")).alias("votes"))
        .groupBy(F.col("home").alias("cell"))
        .agg(ranked_species.alias("nearby"))
    )
    global_ranking = (
        site_counts.groupBy("species_code")
        .agg(F.sum("count").alias("votes"))
        .agg(ranked_species)
        .scalar()
    )
    # Take enough candidates to leave `top_k` after removing the species that the site has already reported.
    limit = F.size("seen") + top_k
    candidates = F.concat(
        F.slice(F.coalesce("nearby", F.array()), 1, limit),
        F.slice(global_ranking, 1, limit),
    )
    return (
        null_safe_join(sites, local_rankings, ["cell"], "left")
        .select(
            "loc_id",
            F.slice(F.array_except(candidates, "seen"), 1, top_k).alias("best"),
        )
        .select("loc_id", F.posexplode("best").alias("offset", "species_code"))
        .select(
            "loc_id", (F.col("offset") + 1).alias("suggestion_rank"), "species_code"
        )
    )
