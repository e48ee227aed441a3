"""Small pieces that several operators use: durable tables, hash folds, bounded samples."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, functions as F


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def shared_folder(spark: SparkSession) -> str:
    """The folder in ``spark.checkpoint.dir``; a temporary one only in an unconfigured local session."""
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        folder = tempfile.mkdtemp(prefix="llm-checkpoints-")
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


def stored(df: DataFrame, label: str) -> DataFrame:
    """Writes the rows to the shared folder and reads them back.

    Later steps then start from files that outlive any executor, and work that
    came before is not repeated.
    """
    path = f"{shared_folder(df.sparkSession)}/{label}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fold(key: str, folds: int) -> Column:
    """crc32 of the key's decimal text modulo ``folds``; null keys count as empty text."""
    return F.crc32(F.coalesce(F.col(key).cast("string"), F.lit("")).cast("binary")) % folds


def sample_per_class(df: DataFrame, label: str, key: str, rows: int) -> DataFrame:
    """About ``rows`` rows of each class, at most twice that, chosen by a hash of ``key``.

    A first pass counts the classes, so that the second one reads texts of the
    chosen rows only. The same rows are chosen on every run.
    """
    sizes = df.where(F.col(label).isNotNull()).groupBy(F.col(label).alias("_sampled")).agg(F.count("*").alias("_sampled_rows"))
    unit = F.pmod(F.xxhash64(F.col(key)), F.lit(1_000_003)) / F.lit(1_000_003.0)
    return (df.join(sizes, F.col(label) == F.col("_sampled"))
            .where(unit * F.col("_sampled_rows") < rows)
            .drop("_sampled", "_sampled_rows"))
