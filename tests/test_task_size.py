"""Scans over captured messages are shared by more tasks as the table grows, with the same rows."""

import re

import pytest
from compare import assert_same

from tidewatch.operators import scan
from tidewatch.plans import pipelines, reference_sql
from tidewatch.sources import tables as tb


@pytest.mark.parametrize("name", [
    "keyed_window_job",
    "late_row_drops",
    "latest_reduce_exact",
    "watermark_trace",
])
def test_tasks_grow_with_the_table(spark, data_root, monkeypatch, capsys, name):
    monkeypatch.setattr(scan, "ROWS_PER_TASK", 100)
    folder = f"{data_root}/sf0.001"
    found = getattr(pipelines, name)(spark, folder)
    found.explain()
    tasks = [int(n) for n in re.findall(r"(\d+)\), REPARTITION_BY_NUM", capsys.readouterr().out)]
    assert tasks and min(tasks) >= tb.raw_messages(spark, folder).count() / 100
    assert_same(found, folder, reference_sql(name))
