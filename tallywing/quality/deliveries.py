"""Report delivered data that a refresh rejects, and the impact of a new species list."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallywing.plans.deliveries import DELIVERIES, Delivery
from tallywing.plans.models import all_birds
from tallywing.sources.archives import select_csv_files, is_csv_file
from tallywing.sources.csv_reader import FILE_KEY, is_kind, read_records
from tallywing.sources.scratch import materialize


def _find_rejected_files_and_records(files: DataFrame) -> list[DataFrame]:
    """Find CSV files whose column count differs from `width`, and malformed records in the remaining files."""
    width_matches = F.col("num_columns") == F.col("width")
    num_fields = F.size("fields")
    error = F.when(
        width_matches & is_kind("malformed"),
        F.struct("record_no", num_fields.alias("num_fields")),
    )
    file_columns = [*FILE_KEY, "dataset", "member"]
    grouped = read_records(files).groupBy(
        *file_columns, "width", "num_columns", "block", error.alias("fault")
    )
    counts = materialize(
        grouped.agg(F.count_if(~is_kind("header")).alias("records")), "csv-tallies"
    )

    # Record numbers are relative to their block, so offset them by the record count of the preceding blocks.
    block_key = [*FILE_KEY, "block"]
    file_window = Window.partitionBy(*FILE_KEY).orderBy("block")
    block_sizes = counts.groupBy(*block_key).agg(F.sum("records").alias("size"))
    offsets = block_sizes.select(
        *block_key, (F.sum("size").over(file_window) - F.col("size")).alias("earlier")
    )
    bad_files = (
        counts.filter(~width_matches)
        .select(*file_columns, F.col("num_columns").alias("num_fields"))
        .distinct()
    )
    bad_records = counts.dropna(subset="fault").join(offsets, block_key)
    return [
        bad_files.selectExpr("*", "'file' AS level", "'wrong_width' AS reason"),
        bad_records.selectExpr(
            *file_columns,
            "'record' AS level",
            "if(fault.num_fields < width, 'too_few_fields', 'too_many_fields') AS reason",
            "fault.num_fields",
            "earlier + fault.record_no AS record_no",
        ),
    ]


def rejections(
    entries: DataFrame, deliveries: Sequence[Delivery] = DELIVERIES
) -> DataFrame:
    """List every archive, file and record in an extraction that loading `deliveries` by column position rejects.

    The contents of a rejected archive or file are not listed separately. `record_no` starts at 1 after a file's header.
    """
    expected_widths = (
        F.when(delivery.is_source, len(delivery.columns)) for delivery in deliveries
    )
    entries = entries.withColumn("width", F.coalesce(*expected_widths))
    reason = F.when(F.col("status") != "sound", F.col("status")).when(
        F.col("width").isNull(), "unknown_dataset"
    )
    archives = entries.select(
        "archive_id", "dataset", F.lit("archive").alias("level"), reason.alias("reason")
    )
    accepted = entries.filter(reason.isNull())
    non_csv_files = accepted.filter(~F.col("is_dir") & ~is_csv_file())
    rejected_dfs = [
        archives.dropna(subset="reason").distinct(),
        non_csv_files.selectExpr(
            *FILE_KEY, "dataset", "member", "'file' AS level", "'not_csv' AS reason"
        ),
        *_find_rejected_files_and_records(
            select_csv_files(accepted, "dataset", "width")
        ),
    ]
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), rejected_dfs
    ).select(
        "archive_id",
        "dataset",
        "level",
        "position",
        "member",
        "record_no",
        "reason",
        "num_fields",
    )


def species_list_impact(
    old: DataFrame, new: DataFrame, birds: DataFrame, sites: DataFrame
) -> DataFrame:
    """List the codes whose names differ between two species lists, with row and bird counts under each list.

    The main model's join fans out each observation to one row per matching species row. The model is therefore built
    once, with a single species row per differing code, and its totals are multiplied by the code's rows in each list.
    """
    sides = {"old": old, "new": new}
    name_col = F.col("american_english_name")
    combined = reduce(
        DataFrame.union,
        (
            df.select("species_code", name_col, F.lit(side))
            for side, df in sides.items()
        ),
    )
    name_counts = (
        combined.toDF("species_code", "name", "side")
        .dropna(subset="species_code")
        .groupBy("species_code", "name")
        .agg(*(F.count_if(F.col("side") == side).alias(side) for side in sides))
    )
    difference = F.expr(
        """CASE WHEN sum(old) = 0 THEN 'added' WHEN sum(new) = 0 THEN 'removed'
                WHEN any(old = 0 OR new = 0) THEN 'renamed' WHEN any(old <> new) THEN 'repeats' END"""
    )
    codes = name_counts.groupBy("species_code").agg(
        difference.alias("difference"),
        *(
            F.min(F.when(F.col(side) > 0, F.col("name"))).alias(f"{side}_name")
            for side in sides
        ),
        *(F.sum(side).alias(f"{side}_copies") for side in sides),
    )
    codes = materialize(codes.dropna(subset="difference"), "differing-codes")

    grouped = all_birds(
        birds, sites, codes.withColumn("american_english_name", F.lit(None))
    ).groupBy("species_code")
    totals = grouped.agg(
        F.count("*").alias("rows"), F.sum("species_count").alias("count")
    )

    def scale_by_fanout(side: str, metric: str) -> Column:
        return F.nullifzero(f"{side}_copies") * F.col(metric)

    return codes.join(totals, "species_code", "left").select(
        "species_code",
        "difference",
        *(f"{side}_name" for side in sides),
        *(
            F.zeroifnull(scale_by_fanout(side, "rows")).alias(f"{side}_rows")
            for side in sides
        ),
        *(scale_by_fanout(side, "count").alias(f"{side}_count") for side in sides),
    )
