"""Mixes the sources of a corpus to target weights by repeating and thinning documents.

Words are counted for each source, and each source gets a target. Target over size is the
source's repetition rate: every document is taken as often as the whole part of the rate says,
and once more with a probability equal to the fraction, decided by a hash of its id.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tidewatch.llm.ranks import with_rank
from tidewatch.llm.shared import read_table, stored

#: Anything between ASCII white space is a word.
WORD = r"[^\x20\x09-\x0D]+"
#: Weights of the sources in the order of their names, repeated as long as there are sources.
WEIGHTS = (3, 1, 2)
#: Words of the mixture for each word of the corpus, and the most often that a source may be used.
SHARE, MOST = 1.5, 2.0
#: Each source uses that one of so many seeds whose draws come nearest to its target.
SEEDS = 32


def word_count(text: str) -> Column:
    """Number of words; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE, most: float = MOST) -> DataFrame:
    """Target words of each source.

    ``sizes`` has one row for each ``source`` with its ``source_size``. Sources are sorted by
    name (null last) and get ``weights`` in turn. What a source can't use beyond ``most`` times its
    size goes to the others by weight, until none is above. One pass over the sources settles
    each round of that; only two sums reach the driver.
    """
    turn = (F.col("rank") % len(weights)).cast("int")
    limits = stored(with_rank(sizes, [], [F.col("source").asc_nulls_last()], "mix-sources").select(
        "source", "source_size", (F.col("source_size") * float(most)).alias("_limit"),
        F.get(F.array(*(F.lit(float(w)) for w in weights)), turn).alias("_weight")), "mix-limits")
    level, before = 0.0, -1.0
    while level > before:
        full = F.col("_limit") <= F.lit(level) * F.col("_weight")
        rest, weight = limits.agg(
            F.sum(F.col("source_size") * float(share)) - F.coalesce(F.sum(F.when(full, F.col("_limit"))), F.lit(0.0)),
            F.sum(F.when(~full, F.col("_weight")))).first()
        level, before = (max(level, rest / weight) if weight else level), level
    return limits.select("source", "source_size", F.least("_limit", F.lit(level) * F.col("_weight")).alias("target"))


def _draw(key: str, seed: Column) -> Column:
    """A number in [0, 1) that depends on the key and the seed alone."""
    return F.shiftrightunsigned(F.xxhash64(F.col(key), seed), 11) / F.lit(float(2**53))


def repetition_rates(sizes: DataFrame, key: str = "doc_id", **targets) -> DataFrame:
    """Rate and seed of each source, with its size and target.

    ``sizes`` has ``key``, ``source`` and ``size`` of every document. A few very long documents can
    pull a source off its target, so its draws are tried with ``SEEDS`` seeds, all in one aggregation.
    A source without words gets rate 0.
    """
    per_source = source_targets(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), **targets)
    rates = per_source.withColumn("rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0))
    sums = (_with_rates(sizes, rates).groupBy("_source", "source_size", "target", "rate")
            .agg(*(F.sum(F.when(_draw(key, F.lit(s)) < F.col("rate") % 1, F.col("size")).otherwise(0)).alias(f"_{s}") for s in range(SEEDS))))
    missing = F.col("target") - F.floor("rate") * F.col("source_size")
    tried = F.array(*(F.struct(F.abs(F.col(f"_{s}") - missing).alias("off"), F.lit(s).alias("seed")) for s in range(SEEDS)))
    return stored(sums.select(F.col("_source").alias("source"), "source_size", "target", "rate", F.array_min(tried)["seed"].alias("seed")),
                  "mix-rates")


def _with_rates(docs: DataFrame, rates: DataFrame) -> DataFrame:
    return docs.join(rates.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))


def copies(key: str, rate: Column, seed: Column) -> Column:
    """How often the mixture takes a document."""
    return (F.floor(rate) + (_draw(key, seed) < rate % 1).cast("int")).cast("int")


def document_sizes(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Key, source and words of every document, written down so that texts are read once."""
    return stored(docs.select(key, "source", word_count(text).alias("size")), "mix-sizes")


def mix_sources(docs: DataFrame, text: str = "text", key: str = "doc_id", **targets) -> DataFrame:
    """The documents of the mixture: all columns of ``docs``, a row for each time a document is taken.

    Null texts have no words, null sources are one source, and rows equal in ``key`` and source are
    taken equally often. The same documents give the same mixture on every run. Takes an empty table.
    """
    rates = repetition_rates(document_sizes(docs, text, key), key, **targets)
    chosen = rates.select(F.col("source").alias("_mix_source"), F.col("rate").alias("_mix_rate"), F.col("seed").alias("_mix_seed"))
    taken = docs.join(chosen, F.col("source").eqNullSafe(F.col("_mix_source")))
    return taken.withColumn("_mix_copy", F.explode(F.array_repeat(F.lit(0), copies(key, F.col("_mix_rate"), F.col("_mix_seed"))))).select(*docs.columns)


def source_mixture_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per document of ``documents``, the words that the mixture takes of it, repeats counted."""
    sizes = document_sizes(read_table(spark, folder, "documents"))
    taken = copies("doc_id", F.col("rate"), F.col("seed")) * F.col("size")
    return _with_rates(sizes, repetition_rates(sizes)).select("doc_id", "size", "source_size", "target", taken.alias("taken"))
