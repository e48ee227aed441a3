"""Ingest saved run folders of the benchmark harness.

A results root holds one folder per run with text files: ``configuration``
(tab-separated header and one row), ``killtime`` (the kill log, space
separated, no header), ``throughput`` (``TIME THROUGHPUT PART-i``),
``latency`` (``INPUT-i OUTPUT-i VISIBLE-i LATENCY-i`` or ``TIME LATENCY``)
and ``network/network-*`` (``TIME RX TX``). Folders written by Spark with
``key=value`` names (``run=..``, ``kind=..``, ``series=..``) are read too.

Everything is read as text in one scan; the run, kind and series come from
each line's file path. A file's header is found by content (a line of
upper-case names), so stray debug lines are skipped: only lines with as many
fields as the header are data. The result is long: one row per data field.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

KINDS = ("configuration", "killtime", "throughput", "latency", "network")
#: Columns of the kill log, which has no header.
KILL_COLUMNS = ("host", "depth", "subtask", "kill_ts")
#: Header of the current configuration file (the old layout has the first 14).
CONFIGURATION_HEADER = ("CI SS P D KD ST WSIZE WSLIDE AS OPERATOR TRANS TC LTI WI DSD KILLTYPE "
                        "ATTEMPTS SYSTEM SHUFFLE OVERHEAD THROUGHPUT PTI KEYS").split()

_HEADER = r"^[A-Z][A-Z0-9_-]*(\s+[A-Z][A-Z0-9_-]*)*$"


def _segment(path, key: str, position: int):
    """Folder value ``key=value``, else the ``position``-th segment below the root."""
    named = F.regexp_extract(path, rf"(^|/){key}=([^/]+)", 2)
    return F.when(named != "", named).otherwise(F.get(F.split(path, "/"), position))


def result_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every line under ``root`` with its run, kind, series and split fields."""
    root = root.rstrip("/")
    raw = (spark.read.option("recursiveFileLookup", "true").text(root)
           .select(F.col("value").alias("line"), F.col("_metadata.file_path").alias("path")))
    rel = F.regexp_replace(F.regexp_replace(F.col("path"), r"^[a-z]+:(//)?", "/"),
                           r"^.*?" + root.replace("/", r"\/").split(":", 1)[-1] + "/", "")
    d = raw.withColumn("_rel", rel)
    kind = _segment(F.col("_rel"), "kind", 1)
    kind = F.when(kind.isin(*KINDS), kind).otherwise(
        F.when(F.col("_rel").rlike(r"(^|/)network"), F.lit("network")))
    series = F.when(kind == "network", F.regexp_extract(F.col("_rel"), r"(network-[^/]+)", 1)) \
        .otherwise(kind)
    return d.select(
        _segment(F.col("_rel"), "run", 0).alias("run"), kind.alias("kind"), series.alias("series"),
        "path", "line",
        F.when(F.col("line").contains("\t"), F.split(F.col("line"), "\t", -1))
        .otherwise(F.split(F.trim(F.col("line")), r"\s+")).alias("fields"))


def read_results(spark: SparkSession, root: str) -> DataFrame:
    """Long format: run (folder name), run_id (as a number when it is one),
    kind, series, row_key (first field of the row), pos and column (the
    field's position and header name), value (text) and number (the value
    as a double when numeric; empty fields give null)."""
    lines = result_lines(spark, root).where(F.col("kind").isNotNull())
    headed = lines.where(F.col("kind") != "killtime")
    headers = (headed.where(F.trim(F.col("line")).rlike(_HEADER))
               .groupBy("path").agg(F.first("fields").alias("header")))
    data = (headed.where(~F.trim(F.col("line")).rlike(_HEADER)).join(headers, "path")
            .where(F.size("fields") == F.size("header")))
    kills = (lines.where((F.col("kind") == "killtime") & (F.size("fields") == len(KILL_COLUMNS)))
             .withColumn("header", F.array(*[F.lit(c) for c in KILL_COLUMNS])))
    rows = data.unionByName(kills)
    long = rows.select("run", "kind", "series", F.get("fields", 0).alias("row_key"),
                       F.posexplode(F.arrays_zip(F.col("header").alias("column"),
                                                 F.col("fields").alias("value"))).alias("pos", "f"))
    return long.select("run", F.col("run").try_cast("long").alias("run_id"), "kind", "series",
                       "row_key", "pos", F.col("f.column").alias("column"),
                       F.col("f.value").alias("value"),
                       F.col("f.value").try_cast("double").alias("number"))


def read_latency_summaries(spark: SparkSession, root: str) -> DataFrame:
    """Latency summaries that the console monitor saved, one folder for each run below ``root``.

    All folders are read in one scan. A data line has four fields between tabs, and the first is a whole number; debug lines
    that the monitor mixes in, and headers, are skipped wherever they stand. ``run_id`` is the folder's name or what
    follows ``=`` in it. Latencies that aren't whole numbers are null.
    """
    number = r"^-?[0-9]+\z"
    lines = spark.read.option("recursiveFileLookup", "true").text(root.rstrip("/"))
    folder = F.element_at(F.split(F.col("_metadata.file_path"), "/"), -2)
    rows = lines.select(F.substring_index(folder, "=", -1).try_cast("long").alias("run_id"), F.split("value", "\t", -1).alias("_f"))
    fields = [F.when(F.get("_f", F.lit(i)).rlike(number), F.get("_f", F.lit(i)).try_cast("long")) for i in range(4)]
    names = ("ts", "latency_mean", "latency_median", "latency_p99")
    return (rows.where((F.size("_f") == 4) & fields[0].isNotNull())
            .select("run_id", *[f.alias(name) for f, name in zip(fields, names)]))
