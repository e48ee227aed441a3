"""Ordered scans over long series without funnelling a series into one task.

Arrival-order rules ("some earlier row has input_ts >= t", "the i-th row of
this partition") are prefix computations. A plain window partitioned by run
would send a whole run — possibly billions of records — to a single task. The
scans below split each series into blocks of consecutive order values:

1. aggregate every block (a partial aggregation, so the shuffle is tiny);
2. scan the block summaries per series (one row per block);
3. join the block prefix back and finish with a window inside the block, whose
   size is bounded by ``block``.

The join and the in-block window share the (series, block) partitioning, so the
data itself is shuffled once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK = 1 << 16
#: Records that one task sorts at a time, about; see :func:`tasks_for`.
ROWS_PER_TASK = 1 << 17


def tasks_for(table: DataFrame) -> int:
    """Tasks that share the rows of a stored table, so that a task's memory stays level as the table grows.

    Counting a Parquet table reads no rows, only what its files say of themselves.
    """
    return max(table.sparkSession.sparkContext.defaultParallelism, -(-table.count() // ROWS_PER_TASK))


def spread(df: DataFrame, tasks: int | None, *by: str) -> DataFrame:
    """Rows that are equal in ``by`` come together, in ``tasks`` tasks (None: as many as the session has for shuffles)."""
    return df.repartition(tasks, *by) if tasks else df.repartition(*by)


def _block(order: str, block: int):
    return F.floor(F.col(order) / F.lit(block)).cast("long")


def with_prior_max(df: DataFrame, by: Sequence[str], order: str, value: str,
                   out: str, block: int = DEFAULT_BLOCK, dedupe: bool = False,
                   keep_block: bool = False, tasks: int | None = None) -> DataFrame:
    """Add ``out``: the greatest ``value`` among rows of the same ``by`` group
    whose ``order`` is smaller (null for the first row).

    ``order`` must be unique within a group — or, with ``dedupe``, rows equal
    in ``by`` and ``order`` must be exact copies: they are then removed inside
    the same (group, block) partitioning the scan needs, so the rows are
    shuffled once for both. Copies never change a maximum, so block summaries
    are taken before removing them.

    ``keep_block`` keeps ``_scan_block``, which the result is partitioned by together
    with ``by``, for a reduction that needs no further shuffle. ``tasks`` is the number of
    tasks that share the rows (see :func:`tasks_for`).
    """
    by = list(by)
    blk = "_scan_block"
    d = df.withColumn(blk, _block(order, block))
    summary = d.groupBy(*by, blk).agg(F.max(value).alias("_block_max"))
    before = Window.partitionBy(*by).orderBy(blk).rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.select(*by, blk, F.max("_block_max").over(before).alias("_before_block"))
    if tasks:
        summary = spread(summary, tasks, *by, blk)
    if tasks or dedupe:
        d = spread(d, tasks, *by, blk)
    if dedupe:
        d = d.dropDuplicates(by + [blk, order])
    inside = Window.partitionBy(*by, blk).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return (d.join(summary, by + [blk], "left")
            .withColumn(out, F.greatest(F.col("_before_block"), F.max(value).over(inside)))
            .drop("_before_block", *([] if keep_block else [blk])))


def with_row_index(df: DataFrame, by: Sequence[str], order: Sequence[str] | str,
                   out: str, block_on: str | None = None,
                   block: int = DEFAULT_BLOCK) -> DataFrame:
    """Add ``out``: 0-based position of the row within its ``by`` group when
    sorted by ``order``. ``block_on`` (default: the first order column) must be
    numeric and non-decreasing along ``order``."""
    by = list(by)
    order = [order] if isinstance(order, str) else list(order)
    blk = "_scan_block"
    d = df.withColumn(blk, _block(block_on or order[0], block))
    summary = d.groupBy(*by, blk).agg(F.count(F.lit(1)).alias("_block_rows"))
    before = Window.partitionBy(*by).orderBy(blk).rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.select(
        *by, blk, F.coalesce(F.sum("_block_rows").over(before), F.lit(0)).alias("_rows_before"))
    inside = Window.partitionBy(*by, blk).orderBy(*order)
    return (d.join(summary, by + [blk], "left")
            .withColumn(out, F.col("_rows_before") + F.row_number().over(inside) - 1)
            .drop(blk, "_rows_before"))


def with_running_sum(df: DataFrame, by: Sequence[str], order: str, value: str,
                     out: str, block: int = DEFAULT_BLOCK) -> DataFrame:
    """Add ``out``: the sum of ``value`` over rows of the same ``by`` group with
    ``order`` up to and including this row (``order`` unique per group)."""
    by = list(by)
    blk = "_scan_block"
    d = df.withColumn(blk, _block(order, block))
    summary = d.groupBy(*by, blk).agg(F.sum(value).alias("_block_sum"))
    before = Window.partitionBy(*by).orderBy(blk).rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.select(
        *by, blk, F.coalesce(F.sum("_block_sum").over(before), F.lit(0)).alias("_sum_before"))
    inside = Window.partitionBy(*by, blk).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    return (d.join(summary, by + [blk], "left")
            .withColumn(out, F.col("_sum_before") + F.sum(value).over(inside))
            .drop(blk, "_sum_before"))
