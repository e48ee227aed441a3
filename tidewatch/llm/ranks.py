"""Positions in a global order, found without gathering a series in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from tidewatch.llm.shared import stored

#: ``monotonically_increasing_id`` keeps the partition above these bits and the row below them.
_ROW_BITS = 33


def with_rank(df: DataFrame, series: Sequence[str], order: Sequence[str | Column], label: str) -> DataFrame:
    """Adds ``rank`` (from 0) of each row in its ``series`` and ``series_rows``, the rows of that series.

    Rows are dealt out by ranges of their order, so a series that holds most rows
    spreads over many tasks; only one count for each task and series is then added up.
    The sorted rows are written once, because ranges can't be drawn twice alike.
    Null is a series of its own. Rows equal in ``order`` get ranks in any sequence.
    """
    series = list(series)
    placed = stored(df.repartitionByRange(*series, *order).sortWithinPartitions(*series, *order)
                    .withColumn("_place", F.monotonically_increasing_id())
                    .withColumn("_part", F.shiftright("_place", _ROW_BITS)), label)
    whole = Window.partitionBy(*series)
    before = whole.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = placed.groupBy(*series, "_part").agg(F.min("_place").alias("_first"), F.count("*").alias("_rows"))
    parts = parts.select(*(F.col(c).alias(f"_of_{c}") for c in series), F.col("_part").alias("_of_part"), "_first",
                         F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"), F.sum("_rows").over(whole).alias("series_rows"))
    same = F.col("_part") == F.col("_of_part")
    for c in series:
        same &= F.col(c).eqNullSafe(F.col(f"_of_{c}"))
    return (placed.join(parts, same)
            .withColumn("rank", F.col("_before") + F.col("_place") - F.col("_first"))
            .select(*df.columns, "rank", "series_rows"))
