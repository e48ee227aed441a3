"""Exact interpolated percentiles that scale with the number of distinct values.

The percentile at fractional position ``q*(n-1)`` of a group's sorted values is
found from a value histogram: ``(group, value) -> count`` is a partial
aggregation (duplicates are combined map-side), and only the histogram — whose
size is the number of distinct values, e.g. distinct latencies in a bucket — is
scanned in order. No group's raw rows are ever collected into one task.

Positions and interpolated values are computed in whole numbers, as fractions of
the quantile's denominator, so a result that is exactly a whole number is never
truncated to the one below.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_percentiles(df: DataFrame, by: Sequence[str], value: str,
                      quantiles: dict[str, float], rows_col: str = "rows",
                      sum_col: str | None = None) -> DataFrame:
    """One row per ``by`` group: ``rows_col`` (count) and one long column per
    entry of ``quantiles`` (name -> q), the linear-interpolated percentile
    truncated toward zero. Null values are ignored. ``sum_col`` optionally
    adds the exact sum of the values."""
    by = list(by)
    hist = (df.where(F.col(value).isNotNull())
            .groupBy(*by, value).agg(F.count(F.lit(1)).alias("_cnt")))
    upto = Window.partitionBy(*by).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy(*by)
    hist = (hist.withColumn("_hi", F.sum("_cnt").over(upto))
                .withColumn("_n", F.sum("_cnt").over(whole))
                .withColumn("_lo", F.col("_hi") - F.col("_cnt")))
    aggs = [F.first("_n").alias(rows_col)]
    if sum_col:
        aggs.append(F.sum(F.col(value) * F.col("_cnt")).alias(sum_col))
    for name, q in quantiles.items():
        exact = Fraction(str(q))
        pos = (F.col("_n") - 1) * F.lit(exact.numerator)
        frac = F.pmod(pos, F.lit(exact.denominator))
        idx_lo = ((pos - frac) / exact.denominator).cast("long")
        idx_hi = idx_lo + (frac > 0).cast("long")
        in_lo = (F.col("_lo") <= idx_lo) & (idx_lo < F.col("_hi"))
        in_hi = (F.col("_lo") <= idx_hi) & (idx_hi < F.col("_hi"))
        aggs += [F.min(F.when(in_lo, F.col(value))).alias(f"_{name}_lo"),
                 F.min(F.when(in_hi, F.col(value))).alias(f"_{name}_hi"),
                 F.first(frac).alias(f"_{name}_frac")]
    out = hist.groupBy(*by).agg(*aggs)
    cols = [*[F.col(c) for c in by], F.col(rows_col)] + ([F.col(sum_col)] if sum_col else [])
    for name in quantiles:
        parts = Fraction(str(quantiles[name])).denominator
        cols.append(F.expr(f"(_{name}_lo * {parts} + (_{name}_hi - _{name}_lo) * _{name}_frac) div {parts}").alias(name))
    return out.select(*cols)
