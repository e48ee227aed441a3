"""Jobs that keep state of their own run in a session that has Spark's default state store."""

import pytest
from compare import assert_same

from tidewatch.plans import reference_sql, streams

STORE = "spark.sql.streaming.stateStore.providerClass"
DEFAULT = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"


@pytest.mark.parametrize("name", [
    "graph_only_job",
    "stage_state_versions",
    "streaming_output_dedup",
    "topic_window_job",
    "winning_bids",
])
def test_runs_with_the_default_store(spark, data_root, name):
    session = spark.newSession()
    session.conf.set(STORE, DEFAULT)
    folder = f"{data_root}/sf0.001"
    assert_same(getattr(streams, name)(session, folder), folder, reference_sql(name))
    assert session.conf.get(STORE) == DEFAULT
