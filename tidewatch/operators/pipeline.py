"""Compose the stream job from its parameters.

``map``: d stateful stages; ``window``: d - 1 stages, then the latest-record
window. Shuffle mode rekeys at every stage; forward mode keeps records in
their lane with lane-local keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OPERATORS = ("map", "window")


def pipeline(records: DataFrame, params: DataFrame, operator: str, shuffle: bool) -> DataFrame:
    """Run the job on decoded records.

    ``map`` takes input-topic records (run_id, partition, offset, input_ts,
    data) and returns the output records; ``window`` takes ``messages`` rows
    and returns the emitted windows. ``params`` comes from
    :func:`tidewatch.sources.tables.run_params`.
    """
    from tidewatch.plans import pipelines as pl
    if operator not in OPERATORS:
        raise ValueError(f"unknown operator {operator!r}; expected one of {OPERATORS}")
    p = params.where(F.col("shuffle") == F.lit(shuffle))
    if operator == "map":
        return pl.keyed_map_records(records, p) if shuffle else pl.forward_map_records(records, p)
    msgs = records.join(pl.window_params(p), "run_id")
    return pl.keyed_window_records(msgs) if shuffle else pl.global_window_records(msgs)
