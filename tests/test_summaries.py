"""Stored summaries against exact answers from the same tables."""

import math
from collections import defaultdict

import pytest
from compare import duckdb_rows
from pyspark.sql import functions as F

from tidewatch.plans import reference_sql, summaries
from tidewatch.sources import tables as tb


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_recovery_curve_within_one_percent(spark, data_root, data):
    folder = f"{data_root}/{data}"
    _, rows = duckdb_rows(folder, f"""
        SELECT r.config, l.run_id, floor((l.output_ts - k.kill_ts) / 1000)::BIGINT, l.latency
        FROM ({reference_sql('append_latency_job')}) l JOIN runs r USING (run_id) JOIN (SELECT run_id, min(kill_ts) AS kill_ts FROM kills GROUP BY run_id) k USING (run_id)""")
    attempts, latencies = defaultdict(set), defaultdict(list)
    for config, run, second, latency in rows:
        attempts[config].add(run)
        latencies[config, second].append(latency)
    found = summaries.recovery_curve(spark, folder).collect()
    assert sorted((r.config, r.second) for r in found) == sorted((c, s) for c in attempts for s in range(-30, 90))
    for row in found:
        exact = sorted(latencies[row.config, row.second])
        assert (row.attempts, row.rows) == (len(attempts[row.config]), len(exact))
        assert row.mean_rate == len(exact) / row.attempts
        for q, value in ((0.5, row.p50), (0.99, row.p99)):
            low, high = math.floor((q - 0.01) * len(exact)), math.ceil((q + 0.01) * len(exact))
            assert value in exact[max(low, 0):high] if exact else value is None


def test_new_attempts_extend_the_curve(spark, data_root, tmp_path):
    folder, part = f"{data_root}/sf0.001", f"{tmp_path}/part"
    first = tb.runs(spark, folder).agg(F.min("run_id")).first()[0]
    for name in ("runs", "kills", "output_log"):
        tb.read_table(spark, folder, name).where(F.col("run_id") == first).write.parquet(f"{part}/{name}.parquet")
    summaries.add_attempts(spark, part, f"{tmp_path}/store")
    for _ in range(2):
        summaries.add_attempts(spark, folder, f"{tmp_path}/store")
    got = summaries.read_recovery_curve(spark, folder, f"{tmp_path}/store").collect()
    assert sorted(map(str, got)) == sorted(map(str, summaries.recovery_curve(spark, folder).collect()))


def _backlog(rows):
    """Exact counts from (run, is_input, id, tick) rows."""
    out = {}
    for run in {r[0] for r in rows}:
        mine = [r for r in rows if r[0] == run]
        for mark in {r[3] for r in mine}:
            ins, outs = ([r[2] for r in mine if r[1] == side and r[3] <= mark] for side in (True, False))
            out[run, mark] = (len(ins), len(outs), len(set(ins)), len(set(ins) - set(outs)), len(set(outs) - set(ins)))
    return out


def test_backlog_is_exact_for_small_runs(spark, data_root):
    folder = f"{data_root}/sf0.001"
    _, rows = duckdb_rows(folder, f"""
        WITH r AS (SELECT run_id FROM runs WHERE operator = 'map' AND run_id IN (SELECT run_id FROM input_log))
        SELECT run_id, true, data, (epoch_ms(l."timestamp") // 10000 + 1) * 10000
        FROM ({reference_sql('input_records')}) JOIN input_log l USING (run_id, "partition", "offset") JOIN r USING (run_id)
        UNION ALL SELECT run_id, false, data, (output_ts // 10000 + 1) * 10000 FROM ({reference_sql('parsed_output')}) JOIN r USING (run_id)""")
    found = {(r.run_id, r.mark): tuple(r)[2:] for r in summaries.delivery_backlog(spark, folder).collect()}
    assert found == _backlog(rows)


def test_backlog_of_many_ids_is_within_one_percent(spark):
    ids = spark.range(3_000_000).select(F.lit(1).cast("long").alias("run_id"), F.col("id").alias("data"), (F.col("id") % 3 * 10_000).alias("time"))
    both = summaries.id_summaries(ids.where("data < 2000000"), "input", F.col("time")).unionByName(
        summaries.id_summaries(ids.where("data >= 500000"), "output", F.col("time")))
    last = max(summaries.backlog(both).collect(), key=lambda r: r.mark)
    for got, exact in ((last.input_ids, 2_000_000), (last.outstanding, 500_000), (last.unexpected, 1_000_000)):
        assert abs(got - exact) <= 30_000
