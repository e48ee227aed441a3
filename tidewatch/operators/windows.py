"""Event time, watermarks and sliding-window reductions of the stream job.

Windows are half-open ``[start, start + size)`` with starts at multiples of
the slide since the epoch; a tumbling window is ``size == slide``. Size and
slide may be literals or per-row columns (per-run parameters), which
``F.window`` cannot take, so window starts are generated arithmetically.

The job's window reduce keeps the *latest* record: greatest ``input_ts``, a
tie going to the later arrival (greater ``seq``). With in-order merging the
survivor is rekeyed once when the window holds more than one record.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.functions.codec import floor_div
from tidewatch.functions.keys import rekey
from tidewatch.operators.scan import DEFAULT_BLOCK, spread, with_prior_max

#: Consecutive windows of a group that one task reduces together.
SPAN = 64


def _col(c) -> Column:
    return c if isinstance(c, Column) else F.lit(c)


def validate_window(size_ms: int, slide_ms: int) -> None:
    if size_ms <= 0 or slide_ms <= 0:
        raise ValueError("window size and slide must be positive")
    if slide_ms > size_ms:
        raise ValueError("window slide must not exceed its size")


def with_event_time(df: DataFrame, mode: str, out: str = "event_time",
                    arrival_col: str = "timestamp", clock: Column | None = None) -> DataFrame:
    """Choose the time notion of a pipeline.

    ``event``: the record's creation time ``input_ts``; ``ingestion``: the
    source's arrival timestamp; ``processing``: the clock column when given
    (replayable), else the micro-batch's current time.
    """
    if mode == "event":
        t = F.timestamp_millis(F.col("input_ts"))
    elif mode == "ingestion":
        t = F.col(arrival_col)
    elif mode == "processing":
        t = clock if clock is not None else F.current_timestamp()
    else:
        raise ValueError(f"unknown time notion {mode!r}")
    return df.withColumn(out, t)


def with_ascending_watermark(df: DataFrame, by: Sequence[str], order: str = "seq",
                             event: str = "input_ts", dedupe: bool = False,
                             tasks: int | None = None) -> DataFrame:
    """Per ``by`` series in ``order``: ``watermark`` = greatest event time so
    far minus 1 ms (never falls), ``previous_watermark`` = the value after the
    previous row, and ``behind`` = the row is at or behind that watermark."""
    d = with_prior_max(df, by, order, event, "_prior_max", dedupe=dedupe, tasks=tasks)
    prev = F.col("_prior_max") - 1
    return (d.withColumn("watermark", F.greatest(F.col("_prior_max"), F.col(event)) - 1)
             .withColumn("previous_watermark", prev)
             .withColumn("behind", F.coalesce(F.col(event) <= prev, F.lit(False)))
             .drop("_prior_max"))


def window_index_range(ts: Column, size, slide) -> tuple[Column, Column]:
    """First and last index k of the windows ``[k*slide, k*slide + size)`` holding ``ts``."""
    size, slide = _col(size), _col(slide)
    return floor_div(ts - size, slide) + 1, floor_div(ts, slide)


def _index_array(lo: Column, hi: Column) -> Column:
    return F.when(lo <= hi, F.sequence(lo, hi)).otherwise(F.array().cast("array<long>"))


def explode_windows(df: DataFrame, ts: str, size, slide, out: str = "window_start",
                    closed_before: str | None = None) -> DataFrame:
    """One row per (row, window containing ``ts``).

    With ``closed_before`` (a column holding the greatest event time of earlier
    arrivals), windows that had already ended when the row arrived are skipped:
    the row is late for them and a watermarked aggregation would drop it.
    """
    lo, hi = window_index_range(F.col(ts), size, slide)
    if closed_before is not None:
        first_open = floor_div(F.col(closed_before) - _col(size), _col(slide)) + 1
        lo = F.greatest(lo, F.coalesce(first_open, lo))
    return (df.withColumn("_k", F.explode(_index_array(lo, hi)))
              .withColumn(out, F.col("_k") * _col(slide)).drop("_k"))


def explode_closed_windows(df: DataFrame, ts: str, size, slide, closed_before: str,
                           out: str = "window_start") -> DataFrame:
    """One row per (row, window containing ``ts`` that ended before the row
    arrived), i.e. the pairs a watermarked window aggregation loses."""
    lo, hi = window_index_range(F.col(ts), size, slide)
    last_closed = floor_div(F.col(closed_before) - _col(size), _col(slide))
    hi = F.least(hi, last_closed)
    return (df.where(F.col(closed_before).isNotNull())
              .withColumn("_k", F.explode(_index_array(lo, hi)))
              .withColumn(out, F.col("_k") * _col(slide)).drop("_k"))


def latest_record() -> list[Column]:
    """Aggregates of the window reduce: ``n`` and the survivor struct."""
    return [F.count(F.lit(1)).alias("n"),
            F.max(F.struct("input_ts", "seq", "data", "key")).alias("_survivor")]


def latest_per_pane(df: DataFrame, by: Sequence[str], ts: str, size, slide, closed_before: str) -> DataFrame:
    """Reduce rows that share a group and a range of windows before any row is copied into its windows.

    ``first`` and ``last`` are the range's window indexes; windows that had ended when a row arrived are
    left out of it (see :func:`explode_windows`). With the columns that ``df`` is partitioned by among
    ``by``, this moves no rows.
    """
    lo, hi = window_index_range(F.col(ts), size, slide)
    first_open = floor_div(F.col(closed_before) - _col(size), _col(slide)) + 1
    d = df.withColumn("first", F.greatest(lo, F.coalesce(first_open, lo))).withColumn("last", hi)
    return d.where(F.col("first") <= F.col("last")).groupBy(*by, "first", "last").agg(*latest_record())


def latest_per_window(panes: DataFrame, by: Sequence[str], slide: str, group_key: str | None,
                      tasks: int | None = None) -> DataFrame:
    """The latest record of each window with its ``n`` rows, from the panes of
    :func:`latest_per_pane`; the survivor is rekeyed once when ``n > 1``.

    ``by`` names the group within a window and must include ``key_space`` and ``slide``.
    ``group_key`` names the grouping key whose value seeds the output key
    (keyed windows); when None the survivor's own ``key`` is used (global
    windows).

    Panes are moved to the ``tasks`` tasks that hold their spans of ``SPAN`` windows, and are copied into the
    windows only there.
    """
    spans = panes.withColumn("_span", F.explode(F.sequence(floor_div(F.col("first"), SPAN), floor_div(F.col("last"), SPAN))))
    inside = F.sequence(F.greatest("first", F.col("_span") * SPAN), F.least("last", F.col("_span") * SPAN + SPAN - 1))
    agg = (spread(spans, tasks, *by, "_span").withColumn("_k", F.explode(inside)).groupBy(*by, "_span", "_k")
           .agg(F.sum("n").alias("n"), F.max("_survivor").alias("_survivor")))
    base = F.col(group_key) if group_key else F.col("_survivor.key")
    key = F.when(F.col("n") == 1, base).otherwise(rekey(base, F.col("key_space")))
    s = F.col("_survivor")
    cols = [F.col(c) for c in by if c not in ("key_space", slide)]
    return agg.select(*cols, (F.col("_k") * F.col(slide)).alias("window_start"), s["input_ts"].alias("input_ts"),
                      s["data"].alias("data"), key.alias("key"), F.col("n"))


def fold_latest_exact(df: DataFrame, by: Sequence[str], block: int = DEFAULT_BLOCK,
                      dedupe: bool = False, tasks: int | None = None) -> DataFrame:
    """The reduce folded in arrival order over whole groups.

    Per ``by`` group: ``n``, the survivor (greatest ``input_ts``, ties to the
    greater ``seq``) and ``winner_pos``, its 1-based arrival position. A plain
    left fold rekeys the survivor on every merge after it first wins, which is
    ``n - max(winner_pos, 2) + 1`` times.

    Each block of ``block`` arrivals is summed up as its row count, its winner and the winner's position.
    Such summaries merge in order: the later winner wins ties, and its position counts the rows
    of the blocks before. A group with most rows is thus reduced by as many tasks as it has blocks. With
    ``dedupe``, rows equal in ``by`` and ``seq`` must be exact copies and count once. ``tasks`` tasks share the rows.
    """
    by = list(by)
    blk = [*by, "_block"]
    d = df.select(*by, "seq", "input_ts", "data", F.floor(F.col("seq") / F.lit(block)).cast("long").alias("_block"))
    if tasks or dedupe:
        d = spread(d, tasks, *blk)
    if dedupe:
        d = d.dropDuplicates([*blk, "seq"])
    in_block = Window.partitionBy(*blk).orderBy("seq")
    winner = F.max(F.struct("input_ts", "seq", "data", "_pos")).alias("_winner")
    summaries = (d.withColumn("_pos", F.row_number().over(in_block)).groupBy(*blk)
                 .agg(F.count(F.lit(1)).alias("_rows"), winner))
    before = Window.partitionBy(*by).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    moved = summaries.withColumn("_pos", F.col("_winner._pos") + F.coalesce(F.sum("_rows").over(before), F.lit(0)))
    merged = moved.groupBy(*by).agg(F.sum("_rows").alias("n"), F.max(F.struct("_winner.input_ts", "_winner.seq", "_winner.data", "_pos")).alias("_w"))
    return (merged.select(*by, "n", "_w.input_ts", "_w.seq", "_w.data", F.col("_w._pos").alias("winner_pos"))
            .withColumn("rekeys", F.col("n") - F.greatest(F.col("winner_pos"), F.lit(2)) + 1))
