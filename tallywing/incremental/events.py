"""Exactly-once replication of append-only tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywing.sources.warehouse import Warehouse


def append_new_rows(
    warehouse: Warehouse,
    table: str,
    source: DataFrame,
    key_col: str = "id",
    cursor_col: str = "stored_at",
) -> None:
    """Append the `source` rows missing from `table`, recording the run number in `load_run`.

    The source sets `cursor_col` on insert, and it must never decrease. Both sides are read from the checkpointed
    cursor onward, inclusive, because more rows with that value may have arrived. The anti-join on the key also
    makes it safe to retry after a failure between writing the rows and saving the checkpoint.
    """
    journal = warehouse.journal(table)
    checkpoint = journal.latest() or {"run": 0, "cursor": None}

    def filter_from_cursor(df: DataFrame) -> DataFrame:
        if checkpoint["cursor"] is None:
            return df
        return df.filter(
            F.col(cursor_col)
            >= F.lit(checkpoint["cursor"]).cast(source.schema[cursor_col].dataType)
        )

    new_rows = filter_from_cursor(source)
    if warehouse.exists(table):
        new_rows = new_rows.join(
            filter_from_cursor(warehouse.read(table)), key_col, "left_anti"
        )
    warehouse.append(
        table,
        new_rows.select(
            *source.columns, F.lit(checkpoint["run"] + 1).alias("load_run")
        ),
    )
    high_water_mark = (
        filter_from_cursor(warehouse.read(table))
        .agg(F.max(cursor_col).cast("string"))
        .first()[0]
    )
    journal.add({"run": checkpoint["run"] + 1, "cursor": high_water_mark})
