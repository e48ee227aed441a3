"""Stateful processors load in Python processes that cannot import the library."""

import os
import subprocess
import sys

import pytest
from pyspark.cloudpickle import dumps

from tidewatch.streaming import graph_job, state_versions, topic_jobs, topic_windows, winning_bids


@pytest.mark.parametrize("processor", [
    graph_job._Stage(),
    state_versions._Versions(),
    topic_jobs._Copies(1000),
    topic_windows._PartitionClock(),
    topic_windows._OpenWindows(),
    winning_bids._Auctioneer(),
], ids=lambda p: type(p).__name__)
def test_loads_without_the_library(processor, tmp_path):
    code = "import pickle, sys; print(type(pickle.load(sys.stdin.buffer)).__name__)"
    environment = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    loaded = subprocess.run([sys.executable, "-c", code], input=dumps(processor), capture_output=True, cwd=tmp_path, env=environment)
    assert loaded.stdout.decode().strip() == type(processor).__name__, loaded.stderr.decode()
