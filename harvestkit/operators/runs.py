"""Numbers runs of successive rows in the same state, without gathering a key's rows in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_run_numbers(rows: DataFrame, keys: list[str], part: str, order: list[str], state: str, number: str) -> DataFrame:
    """Adds ``number``, counting from 1 each key's longest runs of successive rows with equal ``state``.

    ``part`` names a column that never falls along ``order``, such as the hour.
    Runs are numbered part by part: one window covers a key's rows of one part,
    and only one summary row per part is ordered over the whole time.  A key that
    holds a large share of all rows is therefore spread over many tasks.
    """
    within = Window.partitionBy(*keys, part).orderBy(*order)
    changed = (F.row_number().over(within) > 1) & ~F.lag(state).over(within).eqNullSafe(F.col(state))
    rows = rows.withColumn("_turn", changed.cast("long"))
    rows = rows.withColumn("_turns", F.sum("_turn").over(within.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    parts = rows.groupBy(*keys, part).agg(
        F.min_by(state, F.struct(*order)).alias("first"),
        F.max_by(state, F.struct(*order)).alias("last"),
        F.max("_turns").alias("inner"),
    )
    across = Window.partitionBy(*keys).orderBy(part)
    opens = (F.row_number().over(across) == 1) | ~F.lag("last").over(across).eqNullSafe(F.col("first"))
    parts = parts.withColumn("opens", opens.cast("long"))
    so_far = F.sum(F.col("opens") + F.col("inner")).over(across.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    parts = parts.select(*keys, part, (so_far - F.col("inner")).alias("_base"))
    return rows.join(parts, [*keys, part]).withColumn(number, F.col("_base") + F.col("_turns")).drop("_turn", "_turns", "_base")
