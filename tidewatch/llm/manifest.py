"""Merkle manifest of a data set: one digest for all rows, and a proof for each.

Rows are leaves. Each source has a tree over its rows, and one more tree joins the sources'
roots. A node carries the interval of leaf ranks that it covers. Its ancestor one level up is the
node of the same bucket whose interval contains its own, and the siblings are what
that ancestor covers besides.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

from tidewatch.llm.ranks import with_rank
from tidewatch.llm.shared import stored

#: Children of a node.
FAN = 16
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def record_digest(*fields: Column) -> Column:
    """sha256 (hex) of fields, each written as its length in bytes, ``:`` and its text, or ``-`` if null."""
    text = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in text)), 256)


def _joined(nodes: Column) -> Column:
    return F.array_join(F.transform(nodes, lambda n: n["digest"]), "")


def _tree(leaves: DataFrame, label: str) -> list[DataFrame]:
    """Levels above the leaves, lowest first; the last has one node for each source.

    ``leaves`` has source, rank, series_rows, digest and item. A source that is down to one node passes it
    on unchanged (``hashed`` is false), so all sources have equally many levels. A group never holds over ``FAN`` nodes.
    """
    size = leaves.agg(F.max("series_rows")).first()[0] or 0
    nodes = leaves.select("source", "series_rows", F.col("rank").alias("low"), (F.col("rank") + 1).alias("high"), "digest", "item")
    levels, span = [], 1
    while not levels or span < size:
        wider = span * FAN
        children = F.struct("low", "high", "digest", *(["item"] if not levels else []))
        level = (nodes.groupBy("source", "series_rows", F.expr(f"low div {wider}").alias("bucket"))
                 .agg(F.sort_array(F.collect_list(children)).alias("children"))
                 .withColumn("hashed", F.col("series_rows") > span)
                 .withColumn("low", F.get("children", F.lit(0))["low"])
                 .withColumn("high", F.element_at("children", -1)["high"])
                 .withColumn("digest", F.when(F.col("hashed"), F.sha2(_joined(F.col("children")), 256)).otherwise(F.get("children", F.lit(0))["digest"])))
        nodes = stored(level, f"{label}-{len(levels) + 1}")
        levels.append(nodes)
        span = wider
    return levels


def _step(children: Column, low: Column, hashed: Column, path: Column) -> Column:
    """The path of a child: the siblings before and after its interval, then its parent's path."""
    own = F.struct(_joined(F.filter(children, lambda c: c["low"] < low)).alias("before"),
                   _joined(F.filter(children, lambda c: c["low"] > low)).alias("after"))
    return F.when(hashed, F.concat(F.array(own), path)).otherwise(path)


def _paths(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """Each leaf's item with its path to the root, and the columns that ``tops`` has for its source.

    ``tops`` has ``of_source``, ``path`` (of the source's root) and further columns.
    """
    kept = [c for c in tops.columns if c not in ("of_source", "path")]
    above = levels[-1].join(tops, F.col("source").eqNullSafe(F.col("of_source"))).drop("of_source")
    for depth in range(len(levels) - 1, 0, -1):
        span = FAN ** (depth + 1)
        parents = above.select(F.col("source").alias("of_source"), F.col("bucket").alias("of_bucket"), F.col("low").alias("from"), F.col("high").alias("to"),
                               F.col("children").alias("family"), F.col("hashed").alias("family_hashed"), F.col("path").alias("rest"), *kept)
        contained = (F.col("source").eqNullSafe(F.col("of_source")) & (F.expr(f"low div {span}") == F.col("of_bucket"))
                     & (F.col("low") >= F.col("from")) & (F.col("high") <= F.col("to")))
        above = (levels[depth - 1].join(parents, contained)
                 .withColumn("path", _step(F.col("family"), F.col("low"), F.col("family_hashed"), F.col("rest")))
                 .drop("of_source", "of_bucket", "from", "to", "family", "family_hashed", "rest"))
    return (above.withColumn("child", F.explode("children"))
            .select("source", F.col("child.item").alias("item"), F.col("child.digest").alias("leaf"),
                    _step(F.col("children"), F.col("child.low"), F.col("hashed"), F.col("path")).alias("path"), *kept))


def build_manifest(leaves: DataFrame, order: str = "doc_id") -> DataFrame:
    """Paths and roots of leaves.

    ``leaves`` has ``source``, ``leaf`` (a digest) and ``order``, which sorts the leaves of a source, and may have
    further columns. Returns all of these with ``subroot``, ``root`` and ``path``: for each level from the
    leaf up, the digests ``before`` and ``after`` it in its run of 16.

    Null sources are one source, sorted first. Rows equal in ``order`` are sorted by their digest, so equal
    rows change nothing by their sequence. An empty table gives no rows.
    """
    ranked = with_rank(leaves.select("source", F.col(order).alias("_order"), F.col("leaf").alias("digest"), F.struct(*leaves.columns).alias("item")),
                       ["source"], ["_order", "digest"], "manifest-leaves")
    trees = _tree(ranked, "manifest-level")
    subroots = with_rank(trees[-1].select("source", "digest"), [], ["source"], "manifest-sources")
    forest = _tree(subroots.select(F.lit(None).cast("string").alias("source"), "rank", "series_rows", "digest", F.col("source").alias("item")), "manifest-top")
    top = forest[-1].select(F.lit(None).cast("string").alias("of_source"), F.array().cast("array<struct<before:string,after:string>>").alias("path"),
                            F.col("digest").alias("root"))
    tops = _paths(forest, top).select(F.col("item").alias("of_source"), "path", F.col("leaf").alias("subroot"), "root")
    return _paths(trees, stored(tops, "manifest-roots")).select("item.*", "subroot", "root", "path")


def root_from(leaf: Column, path: Column) -> Column:
    """The root that a leaf digest leads to along a path; equals the manifest's root only if the row is unchanged."""
    return F.aggregate(path, leaf, lambda digest, step: F.sha2(F.concat(step["before"], digest, step["after"]), 256))


def proof_digest(path: Column) -> Column:
    """sha256 of all siblings on a path, from the leaf up and left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), ""), 256)


def check_copy(docs: DataFrame, text_now: str) -> DataFrame:
    """Builds the manifest of ``docs`` and checks a copy against it whose texts are in column ``text_now``.

    Returns ``doc_id``, the manifest's ``leaf``, ``subroot``, ``root`` and ``proof_sha256``, and with the copy's text
    ``folded_root`` and whether that is the root (``verified``). Nulls have a digest of their own; other columns play no part.
    """
    present = record_digest(*(F.col(text_now if field == "text" else field) for field in FIELDS))
    leaves = docs.select("doc_id", "source", record_digest(*map(F.col, FIELDS)).alias("leaf"), present.alias("leaf_now"))
    found = build_manifest(stored(leaves, "manifest-digests")).withColumn("folded_root", root_from(F.col("leaf_now"), F.col("path")))
    return found.select("doc_id", "leaf", "subroot", "root", proof_digest(F.col("path")).alias("proof_sha256"), "folded_root",
                        (F.col("folded_root") == F.col("root")).alias("verified"))
