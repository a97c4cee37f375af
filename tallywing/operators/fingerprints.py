"""Fingerprints for comparing groups of rows without collecting or shuffling them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywing.functions.names import quoted

_SEEDS = (1, 2)
_SHIFTS = (0, 21, 42)
_LANE_MASK = (1 << 21) - 1
HASH_COLUMNS = [f"lane_{seed}_{shift}" for seed in _SEEDS for shift in _SHIFTS]


def with_hash_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add `HASH_COLUMNS`: a 126-bit hash of `columns`, split so that sums over trillions of rows don't overflow.

    The sums form an order-independent fingerprint of a group: two groups with the same multiset of rows have the
    same sums.
    """
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    fields = ", ".join(f"{quoted(name)} IS NULL, {quoted(name)}" for name in columns)
    hashes = {f"_hash_{seed}": F.expr(f"xxhash64({seed}, {fields})") for seed in _SEEDS}
    hash_parts = (
        F.expr(f"shiftright({name}, {shift}) & {_LANE_MASK}")
        for name in hashes
        for shift in _SHIFTS
    )
    return (
        df.withColumns(hashes)
        .withColumns(dict(zip(HASH_COLUMNS, hash_parts)))
        .drop(*hashes)
    )
