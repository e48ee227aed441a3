"""Approximate reports stay within their stated error bounds."""

import math
import os

from pyspark.sql import functions as F

from tidewatch.plans import latency


def test_percentile_rank_error_within_one_percent(spark, data_root):
    folder = os.path.join(data_root, "odd")
    approx = {(r.run_id, r.bucket_start): r for r in latency.approx_latency_percentiles(spark, folder).collect()}
    lat = latency.append_latency_job(spark, folder).withColumn(
        "bucket_start", F.col("output_ts") - F.pmod(F.col("output_ts"), F.lit(10_000)))
    exact = lat.groupBy("run_id", "bucket_start").agg(F.sort_array(F.collect_list("latency")).alias("v"))
    checked = 0
    for r in exact.collect():
        a = approx[(r.run_id, r.bucket_start)]
        n = len(r.v)
        assert a.rows == n
        for q, got in ((0.5, a.p50), (0.9, a.p90), (0.99, a.p99)):
            lo = min(max(math.floor((q - 0.01) * n), 0), n - 1)
            hi = min(max(math.ceil((q + 0.01) * n) - 1, 0), n - 1)
            assert got in r.v[lo:hi + 1], (q, got, r.v[lo], r.v[hi])
            checked += 1
    assert checked > 0


def test_distinct_estimate_within_two_percent(spark, data_root):
    folder = os.path.join(data_root, "odd")
    approx = {r.run_id: r for r in latency.approx_delivered_ids(spark, folder).collect()}
    exact = latency.parsed_output(spark, folder).groupBy("run_id").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("data").alias("distinct"))
    for r in exact.collect():
        a = approx[r.run_id]
        assert a.output_rows == r.rows
        assert abs(a.approx_distinct - r.distinct) <= 0.02 * r.distinct
        assert a.approx_extra == a.output_rows - a.approx_distinct
