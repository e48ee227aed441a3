"""Near-duplicate documents by SimHash fingerprints and a Gray-order hierarchical index.

Fingerprints sorted by their rank in the Gray code have neighbours that differ in few
bits. Groups of neighbours share masked bit patterns; these form the upper nodes of
an index. Two groups whose shared bits already differ in more places than allowed are
passed over as a whole.

Fingerprints within ``d`` bits of each other agree on at least one of ``d + 1`` blocks of
bits. Each block deals all fingerprints out to tasks, which index and search their share.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tidewatch.llm.components import smallest_reachable
from tidewatch.llm.shared import read_table, stored

#: Entries under a node, node pairs examined at a time, and fingerprints of one block value in a task.
FAN, PAIRS_AT_ONCE, SHARE = 16, 1 << 15, 20_000

ALL_BITS = np.uint64(0xFFFF_FFFF_FFFF_FFFF)


def fingerprint(text: str | None, shingle: int = 3, seed: int = 42) -> int:
    """A bit is set if it is set in over half of the hashes of the text's word shingles."""
    words = (text or "").encode().lower().split()  # bytes: A to Z and ASCII white space only
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(shingle))) if len(words) > shingle else [words]
    digest, join = xxhash.xxh64_intdigest, b" ".join
    hashes = np.array([digest(join(s), seed) for s in shingles], dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for part in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[part:part + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<u8")[0])


def gray_rank(values: np.ndarray) -> np.ndarray:
    """Positions of the values in the reflected Gray code."""
    ranks = values.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        ranks ^= ranks >> np.uint64(shift)
    return ranks


def index_levels(values: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """(pattern, mask of shared bits) of every node, from the sorted fingerprints up to one small level."""
    levels = [(values, np.full(len(values), ALL_BITS))]
    while len(levels[-1][0]) > FAN:
        pattern, mask = levels[-1]
        starts = np.arange(0, len(pattern), FAN)
        shared = np.bitwise_and.reduceat(mask, starts)
        ones = np.bitwise_and.reduceat(pattern | ~mask, starts)
        any_one = np.bitwise_or.reduceat(pattern & mask, starts)
        shared &= ones | ~any_one
        levels.append((ones & shared, shared))
    return levels


def close_pairs(values: np.ndarray, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs i < j of sorted distinct fingerprints within the distance, in batches of bounded size."""
    levels = index_levels(values)
    top = len(levels) - 1
    a, b = np.triu_indices(len(levels[top][0]))
    work = [(top, a, b)]
    offset = np.arange(FAN)
    while work:
        level, a, b = work.pop()
        if len(a) > PAIRS_AT_ONCE:
            work += [(level, a[PAIRS_AT_ONCE:], b[PAIRS_AT_ONCE:])]
            a, b = a[:PAIRS_AT_ONCE], b[:PAIRS_AT_ONCE]
        pattern, mask = levels[level]
        near = np.bitwise_count((pattern[a] ^ pattern[b]) & mask[a] & mask[b]) <= distance
        a, b = a[near], b[near]
        if level == 0:
            if (a < b).any():
                yield a[a < b], b[a < b]
        elif len(a):
            below = len(levels[level - 1][0])
            for part in range(0, len(a), PAIRS_AT_ONCE // FAN):
                left = (a[part:part + PAIRS_AT_ONCE // FAN, None, None] * FAN + offset[:, None])
                right = (b[part:part + PAIRS_AT_ONCE // FAN, None, None] * FAN + offset)
                left, right = (x.ravel() for x in np.broadcast_arrays(left, right))
                real = (left <= right) & (right < below)
                work.append((level - 1, left[real], right[real]))


def local_roots(size: int, pairs: Iterator[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """The smallest index that each of ``size`` entries reaches over the pairs."""
    root = np.arange(size)
    for a, b in pairs:
        while (differ := root[a] != root[b]).any():
            a, b = a[differ], b[differ]
            low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
            np.minimum.at(root, high, low)
            while (root[root] != root).any():
                root = root[root]
    return root


def link_fingerprints(fingerprints: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints ``fp`` within the distance.

    A task returns a spanning set of its links, not each pair. A block value that more than
    ``SHARE`` fingerprints have is split: its parts meet pairwise in tasks of their own.
    """
    blocks = distance + 1
    edges = [64 * i // blocks for i in range(blocks + 1)]
    width = [b - a for a, b in zip(edges, edges[1:])]
    value = lambda i: F.shiftrightunsigned("fp", edges[i]).bitwiseAND(F.lit((1 << width[i]) - 1))
    dealt = fingerprints.select("fp", F.posexplode(F.array(*(value(i) for i in range(blocks)))).alias("block", "value"))
    crowded = (dealt.groupBy("block", "value").count().where(F.col("count") > SHARE)
               .select("block", "value", F.ceil(F.col("count") / SHARE).cast("int").alias("parts")))
    own = F.pmod(F.xxhash64("fp"), F.col("parts")).cast("int")
    cells = (dealt.join(crowded, ["block", "value"], "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
             .withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .select("fp", "block", "value", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [np.stack([b.column(0).to_numpy().view(np.uint64), b.column(1).to_numpy().astype(np.uint64)]) for b in batches]
        rows = np.concatenate(rows, axis=1) if rows else np.empty((2, 0), np.uint64)
        for block in np.unique(rows[1]).tolist():
            values = np.unique(rows[0][rows[1] == block])
            # the block's bits lead, so that its equal values stand together
            turn = np.uint64((64 - edges[block + 1]) % 64)
            turned = values << turn | values >> np.uint64(64) - turn if turn else values
            values = values[np.argsort(gray_rank(turned))]
            root = local_roots(len(values), close_pairs(values, distance))
            linked = np.flatnonzero(root != np.arange(len(values)))
            yield pa.RecordBatch.from_arrays([pa.array(values[linked].view(np.int64)), pa.array(values[root[linked]].view(np.int64))], ["a", "b"])

    return cells.repartition("block", "value", "low", "high").select("fp", "block").mapInArrow(search, "a long, b long")


def text_version(text: str) -> Column:
    return F.xxhash64(F.coalesce(F.col(text), F.lit("")))


def near_duplicates(docs: DataFrame, distance: int = 2, shingle: int = 3, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per input row: key, version of its text, fingerprint ``fp`` and component_id.

    ``component_id`` is the smallest key that links of at most ``distance`` differing bits lead
    to. Null texts and texts without words have fingerprint 0. Null keys take part, but name a component
    only if it has no other key: then it is null. Repeated rows stay.
    """
    kind = docs.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), shingle) for t in batch.column(2)], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(found.view(np.int64))], ["_key", "version", "fp"])

    rows = stored(docs.select(F.col(key).alias("_key"), text_version(text).alias("version"), F.col(text).alias("_text"))
                  .mapInArrow(run, f"_key {kind}, version long, fp long"), "fingerprints")
    distinct = stored(rows.groupBy("fp").agg(F.min("_key").alias("least")), "distinct-fingerprints")
    roots = smallest_reachable(link_fingerprints(distinct.select("fp"), distance))
    rooted = distinct.join(roots, distinct.fp == roots.node, "left").select("fp", "least", F.coalesce("root", "fp").alias("root"))
    names = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    return (rows.join(rooted.join(names, "root").select("fp", "component_id"), "fp")
            .select(F.col("_key").alias(key), "version", "fp", "component_id"))


def near_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents: three-word shingles, at most two differing bits."""
    found = near_duplicates(read_table(spark, folder, "documents"), distance=2, shingle=3)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each(docs: DataFrame, distance: int = 2, shingle: int = 3, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One document of each group of near duplicates, with its columns as they came.

    The smallest key stays; among rows with equal keys, the one with the smallest text hash.
    """
    found = near_duplicates(docs, distance, shingle, key, text)
    first = F.min(F.struct(F.col(key).isNull().alias("none"), F.col(key).alias("key"), F.col("version")))
    # a group without any key is told apart by its fingerprint
    group = found.groupBy("component_id", F.when(F.col("component_id").isNull(), F.col("fp")).alias("fp"))
    chosen = group.agg(first.alias("chosen")).select("chosen.key", "chosen.version").distinct()
    rows = docs.select(F.col(key).alias("_key"), text_version(text).alias("_version"), F.struct("*").alias("row"))
    return (rows.join(chosen, F.col("_key").eqNullSafe(F.col("key")) & (F.col("_version") == F.col("version")), "left_semi")
            .dropDuplicates(["_key", "_version"]).select("row.*"))
