"""Running streaming queries over bounded replays."""

from __future__ import annotations

import sys
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.cloudpickle import register_pickle_by_value
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

_STORE = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def sent_whole(processor: type) -> type:
    """Class decorator: Spark gets the processor's code itself instead of the name of its module.

    A query with state of its own first starts a Python process beside the session, which doesn't see files
    added with ``addPyFile`` or folders added to ``sys.path``. It could not import the module.
    """
    register_pickle_by_value(sys.modules[processor.__module__])
    return processor


@contextmanager
def rocksdb_state(spark: SparkSession) -> Iterator[None]:
    """Queries started in this block keep their state in RocksDB, whatever the session's own setting.

    Spark's default state store refuses jobs that define state of their own. A query takes over the
    setting when it starts and saves it in its checkpoint, so the session gets its own one back.
    """
    before = spark.conf.get(_STORE, None)
    spark.conf.set(_STORE, _ROCKSDB)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(_STORE)
        else:
            spark.conf.set(_STORE, before)


def run_to_end(query: StreamingQuery) -> StreamingQuery:
    """Wait until an ``availableNow`` query has processed all available input."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"streaming query failed: {query.exception()}")
    return query


def start_batches(df: DataFrame, writer, checkpoint: str, name: str | None = None,
                  output_mode: str = "append", available_now: bool = True,
                  interval: str = "1 second") -> StreamingQuery:
    """Start ``df`` with a ``foreachBatch`` writer and a checkpoint.

    ``available_now`` processes what is available and stops (a bounded
    replay); otherwise a micro-batch starts every ``interval``. Either way a
    restart with the same checkpoint resumes from the saved offsets and state.
    """
    w = (df.writeStream.foreachBatch(writer).outputMode(output_mode)
         .option("checkpointLocation", checkpoint))
    if name:
        w = w.queryName(name)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=interval)
    return w.start()
