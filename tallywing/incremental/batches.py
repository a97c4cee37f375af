"""Split a backlog of changes into batches."""

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def split_into_batches(
    feed: DataFrame, offset_col: str, max_batches: int
) -> list[DataFrame]:
    """Split a feed into at most `max_batches` roughly equal batches by ranges of the non-null `offset_col`."""
    quantiles = [i / max_batches for i in range(1, max_batches)]
    bounds = (
        sorted(
            set(feed.agg(F.percentile_approx(offset_col, quantiles)).first()[0] or [])
        )
        if quantiles
        else []
    )
    if not bounds:
        return [feed]
    offset = F.col(offset_col)
    inner_ranges = ((offset > low) & (offset <= high) for low, high in pairwise(bounds))
    return [
        feed.filter(condition)
        for condition in (offset <= bounds[0], *inner_ranges, offset > bounds[-1])
    ]
