"""Blocked ordered scans equal a plain sequential scan, across many blocks."""

import random

from tidewatch.operators.scan import with_prior_max, with_row_index, with_running_sum


def _rows(seed=7):
    rnd = random.Random(seed)
    rows = []
    for g in range(3):
        for order in rnd.sample(range(200), 60):
            rows.append((g, order, rnd.randint(-50, 50)))
    return rows


def test_prior_max_across_blocks(spark):
    rows = _rows()
    copies = rows[:10]
    df = spark.createDataFrame(rows + copies, "g long, o long, v long")
    got = {(r.g, r.o): r.p for r in with_prior_max(df, ["g"], "o", "v", "p", block=4, dedupe=True).collect()}
    assert len(got) == len(rows)
    for g in range(3):
        best = None
        for o, v in sorted((o, v) for gg, o, v in rows if gg == g):
            assert got[(g, o)] == best
            best = v if best is None else max(best, v)


def test_row_index_and_running_sum_across_blocks(spark):
    rows = _rows(11)
    df = spark.createDataFrame(rows, "g long, o long, v long")
    idx = {(r.g, r.o): r.i for r in with_row_index(df, ["g"], "o", "i", block=5).collect()}
    run = {(r.g, r.o): r.s for r in with_running_sum(df, ["g"], "o", "v", "s", block=5).collect()}
    for g in range(3):
        total = 0
        for i, (o, v) in enumerate(sorted((o, v) for gg, o, v in rows if gg == g)):
            total += v
            assert idx[(g, o)] == i
            assert run[(g, o)] == total
