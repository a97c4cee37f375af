"""Cube aggregation with exact distinct counts, without replicating each row for every grouping set."""

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywing.operators.grouping import collect_sets_per_key
from tallywing.sources.scratch import materialize


def _subtotal_cells(dimensions: Sequence[str], cell: Column) -> Column:
    """Return every cube cell that `cell` rolls up into, including itself."""
    bits = {name: 1 << position for position, name in enumerate(reversed(dimensions))}

    def roll_up(mask: int) -> Column:
        dimension_cols = (
            F.when(F.lit(not mask & bits[name]), cell[name]).alias(name)
            for name in dimensions
        )
        return F.struct(*dimension_cols, F.lit(mask).alias("rolled_up"))

    return F.array(*map(roll_up, range(1 << len(dimensions))))


def _count_distinct_by_cells(
    df: DataFrame, keys: Sequence[str], cell: Column, value_col: str, output_col: str
) -> DataFrame:
    """Count the distinct non-null values of `value_col`, grouped by `keys` and the set of `cells` they occur in.

    Each value is shuffled once with its keys and cells, whose number is bounded by the cube's row count.
    """
    grouped_df = collect_sets_per_key(
        df.filter(F.col(value_col).isNotNull()), [value_col], F.struct(*keys), cell
    )
    # The arrays are never empty. Plain `inline` would add an emptiness check that recomputes each array.
    cell_sets = grouped_df.select(F.inline_outer("sets")).select(
        "key.*", F.col("members").alias("cells")
    )
    return cell_sets.groupBy(*keys, "cells").agg(F.count("*").alias(output_col))


def cube(
    df: DataFrame,
    keys: Sequence[str],
    dimensions: Sequence[str],
    distinct: Mapping[str, str],
    sums: Mapping[str, str],
) -> DataFrame:
    """Aggregate by `keys` and every subset of `dimensions`; `distinct` and `sums` map output names to input columns.

    `rolled_up` is a bitmask of the omitted dimensions, with the first dimension as the most significant bit. Spark's
    built-in cube replicates each row per grouping set and distinct count. Here each counted value is reduced to the set
    of cells it occurs in (usually one), values with the same set are counted together, and only those few sets are
    rolled up. The required columns are materialized first, so upstream joins run once rather than once per count.
    """
    df = materialize(
        df.select(
            *dict.fromkeys([*keys, *dimensions, *distinct.values(), *sums.values()])
        ),
        "cube",
    )
    cell = F.struct(*dimensions)
    partial_aggs = [
        _count_distinct_by_cells(df, keys, cell, column, name)
        for name, column in distinct.items()
    ]
    # Initialize the counts to zero so that cells with only null values still appear in the output.
    zeros = (F.lit(0).alias(name) for name in distinct)
    totals = df.groupBy(*keys, *dimensions).agg(
        *zeros, *(F.sum(column).alias(name) for name, column in sums.items())
    )
    partial_aggs.append(
        totals.select(*keys, F.array(cell).alias("cells"), *distinct, *sums)
    )
    subtotals = F.array_distinct(
        F.flatten(
            F.transform(
                "cells", lambda base_cell: _subtotal_cells(dimensions, base_cell)
            )
        )
    )
    return (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), partial_aggs)
        .select(*keys, *distinct, *sums, F.inline(subtotals))
        .groupBy(*keys, *dimensions, "rolled_up")
        .agg(*(F.sum(name).alias(name) for name in (*distinct, *sums)))
    )
