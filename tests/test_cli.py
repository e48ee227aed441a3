import os
import tempfile

from tidewatch.__main__ import main
from tidewatch.plans.catalog import PLAN_NAMES


def test_list(capsys):
    assert main(["list"]) == 0
    assert capsys.readouterr().out.split() == list(PLAN_NAMES)


def test_run_writes_partitioned_parquet(spark, data_root):
    out = os.path.join(tempfile.mkdtemp(prefix="tw-cli-"), "health")
    assert main(["run", "job_health", os.path.join(data_root, "sf0.001"), out]) == 0
    assert any(p.startswith("run_id=") for p in os.listdir(out))
    assert spark.read.parquet(out).count() > 0


def test_usage():
    assert main([]) == 2
