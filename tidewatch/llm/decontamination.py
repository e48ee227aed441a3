"""Finds passages of benchmark items in documents, a few substituted words included.

A spaced seed is a mask over consecutive words: the chosen positions are hashed and the
others ignored, so a changed word there doesn't hide a match. Document positions whose
seeds occur in the benchmark are joined with the items, and each hit is
verified word by word around it.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from tidewatch.llm.shared import read_table, stored

#: Words chosen (1) and ignored (0) by each seed. One of them fits whichever words of a window are changed, if enough agree.
MASKS = ("111011011", "110110111", "101111101", "110101111", "111001111", "11101111")
#: Words compared around a hit and the share of them that must agree.
WINDOW, AGREEMENT = 13, 0.8
#: Documents whose words are held in memory at a time.
DOCUMENTS = 1000
#: Slots of the bitmap that tells which seeds the benchmark may have.
SLOTS = 1 << 23

SPAN = max(map(len, MASKS))
_BLANKS = bytes.maketrans(string.punctuation.encode(), b" " * len(string.punctuation))


def word_hashes(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """32-bit hashes of all words, and where each text's words start; case and ASCII punctuation don't count."""
    words = [(t or "").lower().encode().translate(_BLANKS).split() for t in texts]
    starts = np.cumsum([0, *map(len, words)])
    flat = np.empty(int(starts[-1]), dtype=object)
    flat[:] = [w for ws in words for w in ws]
    return (pd.util.hash_array(flat, categorize=False) >> np.uint64(32)).astype(np.uint32), starts


def seeds(hashes: np.ndarray, mask: str) -> np.ndarray:
    """The seed's hash at each position where the mask fits."""
    n = max(0, len(hashes) - len(mask) + 1)
    out = np.full(n, len(mask) * 1_000_003 + int(mask, 2), dtype=np.uint64)
    for i, chosen in enumerate(mask):
        if chosen == "1":
            out = (out ^ hashes[i:i + n]) * np.uint64(0x9E3779B97F4A7C15)
            out ^= out >> np.uint64(29)
    return out


def masks_for(length: int) -> list[str]:
    """The masks for a text of so many words; one shorter than a window gets a mask for each way to change as many words as may differ."""
    if length >= WINDOW or not length:
        return list(MASKS) if length else []
    changed = combinations(range(length), length - math.ceil(AGREEMENT * length))
    return ["".join("01"[i not in c] for i in range(length)) for c in changed]


def benchmark_seeds(items: DataFrame, key: str, text: str) -> DataFrame:
    """Rows (item, words, at, seed) for every seed of every item."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, starts = word_hashes(batch.column(1).to_pylist())
            rows, words, at, found = [], [], [], []
            for i, (a, b) in enumerate(zip(starts, starts[1:])):
                for mask in masks_for(b - a):
                    values = seeds(hashes[a:b], mask)
                    rows += [i] * len(values)
                    words += [hashes[a:b].tobytes()] * len(values)
                    at += range(len(values))
                    found += values.view(np.int64).tolist()
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows, pa.int64())), pa.array(words, pa.binary()),
                                              pa.array(at, pa.int32()), pa.array(found, pa.int64())], ["item", "words", "at", "seed"])

    kind = items.schema[key].dataType.simpleString()
    return items.select(F.col(key).alias("_key"), F.col(text).alias("_text")).where("_key is not null").mapInArrow(
        run, f"item {kind}, words binary, at int, seed long")


def suspect_regions(docs: DataFrame, bitmap: np.ndarray, short: list[int], key: str, text: str) -> DataFrame:
    """Stretches of documents whose seeds the benchmark may have, with a window's width of words on both sides."""
    masks = [*MASKS, *(m for n in short for m in masks_for(n))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(i, DOCUMENTS) for b in batches for i in range(0, len(b), DOCUMENTS)):
            hashes, starts = word_hashes(batch.column(1).to_pylist())
            hits = []
            for mask in masks:
                values = seeds(hashes, mask)
                slot = values % np.uint64(SLOTS)
                where = np.flatnonzero(bitmap[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8) & 1)
                owner = np.searchsorted(starts, where, side="right") - 1
                inside = where + len(mask) <= starts[owner + 1]
                hits.append(np.stack([owner[inside], where[inside], values[where[inside]].view(np.int64)], axis=1))
            found = np.concatenate(hits)
            found = found[np.lexsort((found[:, 1], found[:, 0]))]
            new = np.flatnonzero((np.diff(found[:, 0], prepend=-1) > 0) | (np.diff(found[:, 1], prepend=0) > WINDOW))
            rows, begin, words, at, values = [], [], [], [], []
            for a, b in zip(new, [*new[1:], len(found)]):
                owner, first = found[a, :2]
                begins = max(starts[owner], first - WINDOW)
                rows.append(owner)
                begin.append(begins - starts[owner])
                words.append(hashes[begins:min(starts[owner + 1], found[b - 1, 1] + SPAN + WINDOW)].tobytes())
                at.append((found[a:b, 1] - begins).tolist())
                values.append(found[a:b, 2].tolist())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(begin, pa.int64()), pa.array(words, pa.binary()),
                 pa.array(at, pa.list_(pa.int32())), pa.array(values, pa.list_(pa.int64()))],
                ["_key", "begin", "region", "places", "seeds"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(F.col(key).alias("_key"), F.col(text).alias("_text")).mapInArrow(
        run, f"_key {kind}, begin long, region binary, places array<int>, seeds array<long>")


def verified(region: bytes, item: bytes, shift: int) -> tuple[int, int, int] | None:
    """Agreeing words, first and end of the overlap in the region, if some window of it agrees well enough."""
    a, b = np.frombuffer(region, np.uint32), np.frombuffer(item, np.uint32)
    first, end = max(0, shift), min(len(a), shift + len(b))
    same = (a[first:end] == b[first - shift:end - shift]).astype(np.int64)
    width = min(WINDOW, len(b))
    if len(same) < width:
        return None
    in_window = np.convolve(same, np.ones(width, dtype=np.int64), "valid")
    good = np.flatnonzero(in_window >= AGREEMENT * width)
    return (int(same.sum()), first + int(good[0]), first + int(good[-1]) + width) if len(good) else None


def find_overlaps(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text", item_key: str = "item_id",
                  item_text: str = "text") -> DataFrame:
    """One row per document and item that share a passage: keys, first_word, last_word and matching_words.

    A passage is ``WINDOW`` consecutive words, or a whole shorter item, of which the share
    ``AGREEMENT`` is equal. Null or empty texts and null item keys match nothing; repeated
    rows of a document give one row; an empty benchmark gives no rows.
    """
    known = stored(benchmark_seeds(items, item_key, item_text), "benchmark-seeds")
    # at most SLOTS numbers, whatever the benchmark's size
    slots = known.select(F.expr(f"cast(seed & {SLOTS - 1} as int)").alias("slot")).distinct().toPandas()["slot"].to_numpy(np.int64)
    bits = np.zeros(SLOTS, dtype=np.uint8)
    bits[slots] = 1
    short = [r[0] for r in known.select((F.length("words") / 4).cast("int").alias("n")).where(F.col("n") < WINDOW).distinct().collect()]
    regions = stored(suspect_regions(docs, np.packbits(bits, bitorder="little"), sorted(short), key, text), "suspect-regions")

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, out = [], []
            for i, (begin, region, words, shift) in enumerate(zip(*(batch.column(n).to_pylist() for n in ("begin", "region", "words", "shift")))):
                if hit := verified(region, words, shift):
                    rows.append(i)
                    out.append((hit[0], begin + hit[1], begin + hit[2] - 1))
            chosen = pa.array(rows, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("_key").take(chosen), batch.column("item").take(chosen),
                 *(pa.array([o[k] for o in out], pa.int64()) for k in range(3))], ["_key", "item", "matching", "first", "last"])

    hits = (regions.select("_key", "begin", F.xxhash64("region").alias("version"), F.arrays_zip("places", "seeds").alias("hit"))
            .select("_key", "begin", "version", F.explode("hit").alias("hit"))
            .join(known.select("item", "at", "seed"), F.col("hit.seeds") == F.col("seed"))
            .select("_key", "begin", "version", "item", (F.col("hit.places") - F.col("at")).alias("shift")).distinct())
    texts = known.groupBy("item").agg(F.first("words").alias("words"))
    distinct_regions = regions.select(F.col("_key").alias("_owner"), F.col("begin").alias("_begin"), "region").distinct()
    pairs = (hits.join(distinct_regions, F.col("_key").eqNullSafe(F.col("_owner")) & (F.col("begin") == F.col("_begin"))
                       & (F.col("version") == F.xxhash64("region")))
             .join(texts, "item").select("_key", "item", "begin", "region", "words", "shift"))
    schema = (f"_key {docs.schema[key].dataType.simpleString()}, item {items.schema[item_key].dataType.simpleString()}, "
              "matching long, first long, last long")
    return (pairs.mapInArrow(verify, schema).groupBy("_key", "item")
            .agg(F.min("first").alias("first_word"), F.max("last").alias("last_word"), F.max("matching").alias("matching_words"))
            .withColumnsRenamed({"_key": key, "item": item_key}))


def decontamination_job(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold passages of the benchmark, with the items."""
    return find_overlaps(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def drop_contaminated(docs: DataFrame, items: DataFrame, key: str = "doc_id") -> DataFrame:
    """The documents without benchmark passages, with their columns as they came.

    A key goes with all its rows if one of them has a passage.
    """
    found = find_overlaps(docs, items, key).select(F.col(key).alias("_found")).distinct()
    rows = docs.select(F.struct("*").alias("row"))
    return rows.join(found, F.col(f"row.{key}").eqNullSafe(F.col("_found")), "left_anti").select("row.*")
