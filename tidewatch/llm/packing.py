"""Packs tokenized documents into sequences of a fixed capacity.

Piece lengths are whole numbers up to the capacity, so the counts of the lengths
are all that a packing plan needs: at most ``capacity`` rows, whatever the number of
documents. The plan looks for lengths whose sums fill a gap exactly, first one,
then two, then three, and takes each combination as often as its lengths are
available. What no combination fills is closed as tightly as possible. Pieces then find
their places by their rank among the pieces of equal length.
"""

from __future__ import annotations

import os
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tidewatch.llm.bpe import id_bytes, read_vocabulary
from tidewatch.llm.shared import read_table, stored


def exact_fill(left: np.ndarray, gap: int, most: int = 3) -> list[int] | None:
    """Up to ``most`` available lengths that sum to ``gap``; large ones first. ``left[n]``: pieces of length n."""
    if gap < len(left) and left[gap]:
        return [gap]
    if most > 1:
        low = np.arange(max(1, gap - len(left) + 1), gap // 2 + 1)
        pairs = low[(left[low] > 0) & (left[gap - low] > (low * 2 == gap))]
        if len(pairs):
            return [gap - int(pairs[0]), int(pairs[0])]
    if most > 2:
        for first in np.flatnonzero(left[:gap])[::-1]:
            if first * 3 < gap:
                break
            left[first] -= 1
            rest = exact_fill(left, gap - int(first), 2)
            left[first] += 1
            if rest:
                return [int(first), *rest]
    return None


def packing_plan(counts: dict[int, int], capacity: int) -> list[tuple[int, dict[int, int]]]:
    """Sequence patterns as (times used, {length: pieces of it in one sequence}).

    Each pattern is used until one of its lengths runs out, so there are no more
    patterns than lengths.
    """
    left = np.zeros(capacity + 1, dtype=np.int64)
    for length, n in counts.items():
        left[length] = n
    plan = []
    while left.any():
        available = left.copy()
        pattern: Counter[int] = Counter()
        gap = capacity

        def take(lengths: list[int]) -> None:
            nonlocal gap
            for x in lengths:
                pattern[x] += 1
                available[x] -= 1
                gap -= x

        take([int(np.flatnonzero(available)[-1])])
        while gap and (sizes := np.flatnonzero(available[:gap + 1])).size:
            largest = int(sizes[-1])
            if 3 * largest < gap:
                take([largest] * max(1, min(int(available[largest]), gap // largest - 3)))
                continue
            smallest = int(sizes[0])
            best = next((f for target in range(gap, smallest - 1, -1) if (f := exact_fill(available, target))), None)
            take(best or [largest])
        times = min(int(left[x]) // n for x, n in pattern.items())
        for x, n in pattern.items():
            left[x] -= times * n
        plan.append((times, dict(pattern)))
    return plan


def places(plan: list[tuple[int, dict[int, int]]]) -> np.ndarray:
    """Rows (length, first rank, first sequence, pieces of the length per sequence, offset of the first), sorted."""
    used: Counter[int] = Counter()
    rows, sequence = [], 0
    for times, pattern in plan:
        offset = 0
        for length, n in pattern.items():
            rows.append((length, used[length], sequence, n, offset))
            used[length] += times * n
            offset += length * n
        sequence += times
    return np.array(sorted(rows), dtype=np.int64).reshape(-1, 5)


def token_pieces(docs: DataFrame, vocabulary: str, capacity: int, end_id: int, key: str, text: str,
                 with_ids: bool) -> DataFrame:
    """Tokenizes documents and cuts those over the capacity; numbers equal lengths within each task."""
    schema = (f"_key {docs.schema[key].dataType.simpleString()}, piece int, start long, length long, ids_crc32 long, "
              "block int, place_in_block long" + ", ids binary" * with_ids)
    end = np.array([end_id], dtype="<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache, block, seen = id_bytes(vocabulary), TaskContext.get().partitionId(), Counter()
        for batch in batches:
            rows, out = [], []
            for i, value in enumerate(batch.column(1)):
                ids = cache.encode(value.as_py() or "") + end
                n = len(ids) // 4
                cuts = [0, *range(n % capacity or capacity, n + 1, capacity)]
                for piece, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    part = ids[4 * a:4 * b]
                    out.append((piece, a, b - a, zlib.crc32(part), block, seen[b - a], part if with_ids else None))
                    seen[b - a] += 1
                    rows.append(i)
            piece, start, length, crc, where, place, part = zip(*out, strict=True) if out else [()] * 7
            columns = [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(piece, pa.int32()),
                       pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(crc, pa.int64()),
                       pa.array(where, pa.int32()), pa.array(place, pa.int64())]
            names = ["_key", "piece", "start", "length", "ids_crc32", "block", "place_in_block"]
            if with_ids:
                columns, names = [*columns, pa.array(part, pa.binary())], [*names, "ids"]
            yield pa.RecordBatch.from_arrays(columns, names)

    return docs.select(F.col(key).alias("_key"), F.col(text).alias("_text")).mapInArrow(run, schema)


def pack_documents(docs: DataFrame, vocabulary: str, capacity: int = 2048, end_id: int = 0, key: str = "doc_id",
                   text: str = "text", with_ids: bool = False) -> DataFrame:
    """One row per piece: key, piece, start, length, ids_crc32, sequence_id and offset, and the ids if asked for.

    A document is its token ids and one ``end_id``. Only documents over the
    capacity are cut; their first piece may be shorter than the others. A null or
    empty text is its end id alone. Repeated rows are packed as often as they come, null
    keys stay null and other columns are ignored. An empty table gives no rows.
    """
    pieces = stored(token_pieces(docs, vocabulary, capacity, end_id, key, text, with_ids), "pieces")
    blocks = pieces.groupBy("length", "block").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("length").orderBy("block").rowsBetween(Window.unboundedPreceding, -1))
    offsets = blocks.select("length", "block", F.coalesce(before, F.lit(0)).alias("before"))
    # at most one row per length up to the capacity
    counts = {r[0]: r[1] for r in pieces.groupBy("length").agg(F.count("*")).collect()}
    table = places(packing_plan(counts, capacity))
    order = table[:, 0] << 44 | table[:, 1]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(n).to_numpy(zero_copy_only=False) for n in ("length", "rank"))
            row = table[np.searchsorted(order, length << 44 | rank, side="right") - 1] if len(length) else table[:0]
            turn, nth = np.divmod(rank - row[:, 1], row[:, 3])
            kept = {n: batch.column(n) for n in batch.schema.names if n != "rank"}
            yield pa.RecordBatch.from_pydict(
                kept | {"sequence_id": pa.array(row[:, 2] + turn), "offset": pa.array(row[:, 4] + nth * length)})

    ranked = (pieces.join(offsets, ["length", "block"])
              .select("_key", "piece", "start", "length", "ids_crc32", *["ids"] * with_ids,
                      (F.col("before") + F.col("place_in_block")).alias("rank")))
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in ranked.schema if f.name != "rank")
    return ranked.mapInArrow(place, schema + ", sequence_id long, offset long").withColumnRenamed("_key", key)


def pack_documents_job(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """All documents in sequences of 2,048 tokens."""
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_documents(read_table(spark, folder, "documents"), read_vocabulary(path))
