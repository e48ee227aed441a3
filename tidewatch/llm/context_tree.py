"""Text likelihood by context-tree weighting over bytes.

A text is its words in lower case, each followed by a blank, and a line break at the end.
Every byte is eight yes-or-no decisions. Each decision has estimates, Krichevsky and Trofimov's,
given no context, one preceding byte, two and so on up to the whole beginning of its word. The
weight of each depth follows from how well it and all deeper ones coded the
training texts. Contexts end where a word starts, so a word costs the same wherever it
stands, and each distinct word is scored once.

Two things before a word change its cost in a text. The training texts' topics, such as languages, show
which words go together: each word read so far makes some topics likelier, and they make their own words
likelier. And words that the text has already used are likely to return.

Counts of contexts up to ``DEPTH`` bytes share a table of ``SLOTS`` entries, which is small enough to
send to all tasks. Word beginnings, whose number grows with the corpus, are
counted where their words are.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F

from tidewatch.llm.shared import read_table, stored

DEPTH, SLOTS = 5, 1 << 21
#: Words per task and per step when scoring words; tokens in a block of documents.
TASK_WORDS, STEP_WORDS, BLOCK_TOKENS = 500_000, 30_000, 4_000_000
#: Most topics told apart; rarer ones count as one. After ``REUSE`` words a text's own words weigh as much as the corpus.
TOPICS, REUSE = 8, 5000

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def log_estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log probability that the estimator gives to so many zeros and ones, in any order."""
    return _log_gamma_of_half(2 * zeros + 1) + _log_gamma_of_half(2 * ones + 1) - _log_gamma_of_half(2 * (zeros + ones) + 2) - math.log(math.pi)


def _log_gamma_of_half(twice: np.ndarray) -> np.ndarray:
    """For whole numbers of halves; most are small and are looked up."""
    at = np.minimum(twice, len(_SMALL) - 1).astype(np.int64)
    found = _SMALL[at]
    large = at == len(_SMALL) - 1
    found[large] = _log_gamma(twice[large] / 2)
    return found


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series after moving small arguments up by eight."""
    x = np.asarray(x, dtype=np.float64)
    shift = np.ones_like(x)
    for i in range(8):
        shift *= x + i
    small = x < 1e6
    y = np.where(small, x + 8, x)
    series = (y - 0.5) * np.log(y) - y + 0.5 * math.log(2 * math.pi) + 1 / (12 * y) - 1 / (360 * y ** 3)
    return series - np.where(small, np.log(np.where(small, shift, 1.0)), 0.0)


#: Log gamma of 1/2, 1, 3/2 and so on; there is none of 0.
_SMALL = np.concatenate([[np.inf], _log_gamma(np.arange(1, 4096) / 2)])


class Decisions:
    """All bytes of some words as decisions: slots by depth, and keys of the word beginnings before them."""

    def __init__(self, words: list[bytes]) -> None:
        coded = [w + b" " if w else b"\n" for w in words]
        sizes = np.array([len(c) for c in coded], dtype=np.int64)
        pad = b" " * DEPTH
        data = np.frombuffer(pad + pad.join(coded), dtype=np.uint8)
        begins = np.cumsum(sizes + DEPTH) - sizes
        self.word = np.repeat(np.arange(len(words)), sizes)
        at = np.arange(len(self.word)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        where = begins[self.word] + at
        byte = data[where].astype(np.uint64)
        #: One row per bit, highest first: the bits before it with a leading one, and the bit.
        self.path = np.stack([((byte | np.uint64(256)) >> np.uint64(8 - j)).astype(np.uint16) for j in range(8)])
        self.bit = np.stack([((byte >> np.uint64(7 - j)) & np.uint64(1)).astype(bool) for j in range(8)])
        context = np.zeros(len(where), dtype=np.uint64)
        self.contexts = [context]
        for d in range(1, DEPTH + 1):
            context = context * np.uint64(257) + data[where - d] + np.uint64(1)
            self.contexts.append(context)
        self.deep = at >= DEPTH
        # a polynomial over the bytes since the word's start
        with np.errstate(over="ignore"):
            powers = np.cumprod(np.full(len(data), _BASE, dtype=np.uint64))
            total = np.concatenate([[np.uint64(0)], np.cumsum(mixed(data.astype(np.uint64) + np.uint64(7)) * powers)])
            back = np.cumprod(np.full(len(data), _INVERSE, dtype=np.uint64))
            start = begins[self.word[self.deep]]
            self.prefixes = mixed((total[where[self.deep]] - total[start]) * back[start])
            self.beginnings = mixed(self.prefixes + self.path[:, self.deep].astype(np.uint64) * np.uint64(_BASE))

    def slots(self, depth: int) -> np.ndarray:
        with np.errstate(over="ignore"):
            key = mixed(self.contexts[depth] * np.uint64(_BASE) + np.uint64(depth + 1))
            # a row at a time, as only the slots themselves are small
            return np.stack([((mixed(key + path.astype(np.uint64) * np.uint64(0xD1342543DE82EF95)) >> np.uint64(20)) & np.uint64(SLOTS - 1)).astype(np.int32)
                             for path in self.path])

    def counted_beginnings(self, counts: np.ndarray, shared: SharedCounts | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each decision after a long beginning, its group, and each group's zeros and ones in training.

        Groups in ``shared`` have their counts from there.
        """
        keys, group = np.unique(self.beginnings, return_inverse=True)
        group = group.reshape(self.beginnings.shape)
        weight = np.broadcast_to(counts[self.word[self.deep]], group.shape)
        bit = self.bit[:, self.deep]
        zeros, ones = (np.bincount(group.ravel(), (weight * b).ravel(), len(keys)) for b in (~bit, bit))
        if shared:
            here, at = shared.find(keys)
            zeros[here], ones[here] = shared.zeros[at], shared.ones[at]
        return group, zeros, ones


class SharedCounts:
    """Zeros and ones after the long beginnings that several parts of some sorted words have."""

    def __init__(self, parts: list[tuple[list[bytes], np.ndarray]]) -> None:
        # words with an equal beginning are neighbours, so the first word of a later part has each shared one
        common = np.unique(Decisions([words[0] for words, _ in parts[1:]]).prefixes)
        found = []
        for words, counts in parts:
            d = Decisions(words)
            deep = np.isin(d.prefixes, common)
            bit = d.bit[:, d.deep][:, deep].ravel()
            weight = np.broadcast_to(counts[d.word[d.deep][deep]], (8, int(deep.sum()))).ravel()
            keys, group = np.unique(d.beginnings[:, deep].ravel(), return_inverse=True)
            found.append((keys, *(np.bincount(group, weight * b, len(keys)) for b in (~bit, bit))))
        keys, zeros, ones = (np.concatenate(column) for column in zip(*found, strict=True))
        self.keys, group = np.unique(keys, return_inverse=True)
        self.zeros, self.ones = (np.bincount(group, n, len(self.keys)) for n in (zeros, ones))

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the sorted ``keys`` are shared, and their places here."""
        _, here, at = np.intersect1d(keys, self.keys, assume_unique=True, return_indices=True)
        return here, at

    def use_up(self, keys: np.ndarray) -> None:
        """Sets the counts of ``keys`` to zero, so that later parts don't add them again."""
        at = np.isin(self.keys, keys)
        self.zeros[at] = self.ones[at] = 0


def _steps(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[bytes], np.ndarray]]:
    """Sorted words and their counts by topic in steps that never part words with an equal beginning."""
    words: list[bytes] = []
    counts = np.zeros((0, 0), dtype=np.int64)
    for batch in batches:
        if not len(batch):
            continue
        more = batch.column(1).flatten().to_numpy().reshape(len(batch), -1)
        counts = np.concatenate([counts, more]) if words else more
        words += batch.column(0).to_pylist()
        while len(words) > STEP_WORDS and words[-1][:DEPTH] != words[STEP_WORDS - 1][:DEPTH]:
            cut = next(i for i in range(STEP_WORDS, len(words)) if words[i][:DEPTH] != words[i - 1][:DEPTH])
            yield words[:cut], counts[:cut]
            words, counts = words[cut:], counts[cut:]
    if words:
        yield words, counts


def in_parts(steps: Iterable[tuple[list[bytes], np.ndarray]]) -> Iterator[tuple[list[bytes], np.ndarray, np.ndarray, SharedCounts | None]]:
    """Words, their counts by topic and in all, fewer than twice ``STEP_WORDS`` at a time, however many have an equal beginning."""
    for words, counts in steps:
        total = counts.sum(axis=1).astype(np.float64)
        n = max(1, round(len(words) / STEP_WORDS))
        parts = [slice(len(words) * i // n, len(words) * (i + 1) // n) for i in range(n)]
        shared = SharedCounts([(words[part], total[part]) for part in parts]) if n > 1 else None
        for part in parts:
            yield words[part], counts[part], total[part], shared


def by_beginning(words: DataFrame, size: int) -> DataFrame:
    """Words (word, counts) with an equal beginning next to each other, about ``TASK_WORDS`` in a task."""
    tasks = max(1, size // TASK_WORDS)
    return (words.select("word", "counts").repartition(tasks, F.substring("word", 1, DEPTH))
            .sortWithinPartitions("word").coalesce(tasks))


def train_contexts(words: DataFrame, size: int) -> tuple[np.ndarray, np.ndarray]:
    """For every slot the probability of a one, negative if unseen, and the weight of stopping there."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, deeper = np.zeros((2, SLOTS)), np.zeros(SLOTS)
        parent, depth_of = np.zeros(SLOTS, dtype=np.int32), np.zeros(SLOTS, dtype=np.int8)
        for words, _, counts, shared in in_parts(_steps(batches)):
            d = Decisions(words)
            weight = np.broadcast_to(counts[d.word], d.bit.shape)
            above = d.slots(0)
            for depth in range(DEPTH + 1):
                slots = d.slots(depth) if depth else above
                seen[0] += np.bincount(slots.ravel(), (weight * ~d.bit).ravel(), SLOTS)
                seen[1] += np.bincount(slots.ravel(), (weight * d.bit).ravel(), SLOTS)
                parent[slots], depth_of[slots] = above, depth
                above = slots
            group, zeros, ones = d.counted_beginnings(counts, shared)
            owner = np.zeros(len(zeros), dtype=np.int64)
            owner[group] = above[:, d.deep]
            deeper += np.bincount(owner, log_estimate(zeros, ones), SLOTS)
            if shared:
                shared.use_up(d.beginnings)
        used = np.flatnonzero(seen.any(axis=0))
        for part in np.array_split(used, len(used) // 100_000 + 1):
            yield pa.RecordBatch.from_arrays(
                [pa.array(part, pa.int32()), pa.array(parent[part]), pa.array(depth_of[part]), pa.array(seen[0][part]),
                 pa.array(seen[1][part]), pa.array(deeper[part])], ["slot", "parent", "depth", "zeros", "ones", "deeper"])

    # at most SLOTS rows, whatever the corpus
    table = (by_beginning(words.where("exists(counts, n -> n > 0)"), size)
             .mapInArrow(count, "slot int, parent int, depth byte, zeros double, ones double, deeper double")
             .groupBy("slot").agg(F.min("parent").alias("parent"), F.max("depth").alias("depth"),
                                  *(F.sum(c).alias(c) for c in ("zeros", "ones", "deeper"))).toArrow())
    slot, parent, depth, zeros, ones, deeper = (table[c].to_numpy() for c in ("slot", "parent", "depth", "zeros", "ones", "deeper"))
    below = np.zeros(SLOTS)
    below[slot] = deeper
    one, stop = np.full(SLOTS, -1.0, dtype=np.float32), np.ones(SLOTS, dtype=np.float32)
    own = log_estimate(zeros, ones)
    one[slot] = (ones + 0.5) / (zeros + ones + 1)
    for level in range(DEPTH, -1, -1):
        here = depth == level
        at, estimate = slot[here], own[here]
        leaf = below[at] == 0
        both = np.where(leaf, estimate, np.logaddexp(estimate, below[at]) - math.log(2))
        stop[at] = np.where(leaf, 1.0, np.exp(np.minimum(0, estimate - math.log(2) - both)))
        if level:
            np.add.at(below, parent[here], both)
    return one, stop


def score_words(words: DataFrame, size: int, one: np.ndarray, stop: np.ndarray) -> DataFrame:
    """Rows (word, counts, code): ``counts`` are packed, ``code`` is the log10 probability of the word and the blank after it."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words, counts, total, shared in in_parts(_steps(batches)):
            d = Decisions(words)
            group, zeros, ones = d.counted_beginnings(total, shared)
            chance = np.full(d.bit.shape, -1.0)
            known = (zeros + ones > 0)[group]
            chance[:, d.deep] = np.where(known, ((ones + 0.5) / (zeros + ones + 1))[group], -1.0)
            for depth in range(DEPTH, -1, -1):
                slots = d.slots(depth)
                own, weight = one[slots], stop[slots]
                chance = np.where(own < 0, chance, np.where(chance < 0, own, weight * own + (1 - weight) * chance))
            chance[chance < 0] = 0.5
            bits = np.log10(np.where(d.bit, chance, 1 - chance)).sum(axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(words, pa.binary()), packed(counts),
                                              pa.array(np.bincount(d.word, bits, len(words)), pa.float32())], ["word", "counts", "code"])

    return by_beginning(words, size).mapInArrow(score, "word binary, counts binary, code float")


def _lists(rows: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1) * rows.shape[1], pa.int32()), pa.array(rows.ravel()))


def packed(counts: np.ndarray) -> pa.Array:
    """Each row of counts as bytes, as many for each count as the row's largest needs. Every block that has a word gets such a row."""
    largest = counts.max(axis=1, initial=0)
    width = 1 + sum((largest >> 8 * i > 0).astype(np.int64) for i in range(1, 8))
    data = np.ascontiguousarray(counts, dtype="<i8").view(np.uint8).reshape(*counts.shape, 8)
    used = np.broadcast_to(np.arange(8) < width[:, None, None], data.shape)
    ends = np.concatenate([[0], np.cumsum(width * counts.shape[1])]).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(counts), [None, pa.py_buffer(ends), pa.py_buffer(data[used])])


def unpacked(rows: list[bytes], columns: int) -> np.ndarray:
    """The counts that :func:`packed` put into each row."""
    width = np.array([len(row) for row in rows], dtype=np.int64) // columns
    data = np.zeros((len(rows), columns, 8), dtype=np.uint8)
    data[np.broadcast_to(np.arange(8) < width[:, None, None], data.shape)] = np.frombuffer(b"".join(rows), dtype=np.uint8)
    return data.view("<i8")[:, :, 0]


def by_place(numbers: np.ndarray) -> bytes:
    """32-bit numbers as bytes: the lowest bytes of all, then the next ones. The high ones, mostly zero, compress to little."""
    return numbers.astype("<i4").view(np.uint8).reshape(-1, 4).T.tobytes()


def from_places(data: bytes) -> np.ndarray:
    """The numbers that :func:`by_place` wrote."""
    return np.ascontiguousarray(np.frombuffer(data, dtype=np.uint8).reshape(4, -1).T).view("<i4")[:, 0]


def topic_gains(counts: np.ndarray, topics: np.ndarray) -> np.ndarray:
    """Log10 of how much likelier each topic makes each word; ``topics`` are the topics' shares of all words."""
    return np.log10((counts + topics) / (counts.sum(axis=1, keepdims=True) + 1) / topics)


def text_code(numbers: np.ndarray, code: np.ndarray, gains: np.ndarray, topics: np.ndarray) -> float:
    """Log10 probability of a text, given as numbers of words, from the words' own ones."""
    so_far = np.log10(topics) + np.concatenate([np.zeros((1, len(topics))), np.cumsum(gains[numbers], axis=0)])
    most = so_far.max(axis=1)
    all_topics = most + np.log10((np.exp((so_far - most[:, None]) * math.log(10))).sum(axis=1))
    own = code[numbers] + np.diff(all_topics) + math.log10(REUSE)
    order = np.argsort(numbers, kind="stable")
    ordered = numbers[order]
    used = np.empty(len(numbers))
    used[order] = np.arange(len(numbers)) - np.searchsorted(ordered, ordered)
    again = used > 0
    own[again] = np.log10(used[again] + 10 ** own[again])
    return float((own - np.log10(np.arange(len(numbers)) + REUSE)).sum())


def number_words(docs: DataFrame, topics: int) -> DataFrame:
    """Documents as word numbers, and the numbered words, per block of documents.

    ``docs`` has ``_key``, ``_text``, ``_training`` and ``_topic``, a number below ``topics``.
    Rows of documents have ``_key``, ``training``, ``numbers`` and ``size``, the bytes of all words and their ends; rows of words have
    ``number``, ``word`` and their ``counts`` by topic in the block's training texts.
    """
    kind = docs.schema["_key"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers: dict[bytes, int] = defaultdict(count().__next__)
        counts = np.zeros((topics, 1 << 16), dtype=np.int64)
        block, tokens = TaskContext.get().partitionId() << 24, 0

        def vocabulary() -> Iterator[pa.RecordBatch]:
            words = list(numbers)
            for at in range(0, len(words), 100_000):
                part = words[at:at + 100_000]
                n = len(part)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([block] * n, pa.int64()), pa.nulls(n, key_type), pa.nulls(n, pa.bool_()), pa.nulls(n, pa.binary()), pa.nulls(n, pa.int64()),
                     pa.array(np.arange(at, at + n), pa.int32()), pa.array(part, pa.binary()),
                     _lists(counts[:, at:at + n].T)], names)

        names = ["block", "_key", "training", "numbers", "size", "number", "word", "counts"]
        key_type = pa.int64()
        for batch in batches:
            key_type = batch.column(0).type
            coded, sizes = [], []
            for text, trains, topic in zip(batch.column(1), *(batch.column(i).to_pylist() for i in (2, 3)), strict=True):
                words = (text.as_py() or "").encode().lower().split()  # bytes: A to Z and ASCII white space only
                words.append(b"")  # the end
                own = np.fromiter(map(numbers.__getitem__, words), np.int32, len(words))
                if len(numbers) > counts.shape[1]:
                    counts = np.pad(counts, ((0, 0), (0, len(numbers))))
                if trains:
                    np.add.at(counts[topic], own, 1)
                tokens += len(own)
                coded.append(by_place(own))
                sizes.append(sum(map(len, words)) + len(words))
            n = len(coded)
            yield pa.RecordBatch.from_arrays(
                [pa.array([block] * n, pa.int64()), batch.column(0), batch.column(2), pa.array(coded, pa.binary()), pa.array(sizes, pa.int64()),
                 pa.nulls(n, pa.int32()), pa.nulls(n, pa.binary()), pa.nulls(n, pa.list_(pa.int64()))], names)
            if tokens > BLOCK_TOKENS:
                yield from vocabulary()
                numbers, counts, tokens, block = defaultdict(count().__next__), np.zeros((topics, 1 << 16), dtype=np.int64), 0, block + 1
        yield from vocabulary()

    return docs.select("_key", "_text", "_training", "_topic").mapInArrow(
        run, f"block long, _key {kind}, training boolean, numbers binary, size long, number int, word binary, counts array<long>")


def score_texts(docs: DataFrame, training: str = "true", key: str = "doc_id", text: str = "text",
                topic: str | None = None) -> DataFrame:
    """One row per input row with the log10 probability of its text under a model of the training rows.

    ``training`` is a condition on ``_key``, the row's key. ``topic`` names a column whose values tell kinds of training texts
    apart; it is never read for the text that is scored. Returns the key, training, n_tokens, n_known,
    train_tokens, base_score (single words with add-one smoothing), score, and bits_per_byte. Null and empty texts
    are the end alone, null topics are one of the rare topics, repeated rows stay, and without training rows every bit of a
    word's first use costs one bit.
    """
    rows = docs.select(F.col(key).alias("_key"), F.col(text).alias("_text"), (F.col(topic) if topic else F.lit(None)).cast("string").alias("_name"))
    rows = rows.withColumn("_training", F.expr(training))
    common = [r[0] for r in rows.where("_training and _name is not null").groupBy("_name").count()
              .orderBy(F.desc("count"), "_name").limit(TOPICS).collect()] if topic else []
    number = F.coalesce(F.array_position(F.array(*map(F.lit, common)).cast("array<string>"), F.col("_name")), F.lit(0)).cast("int")
    numbered = stored(number_words(rows.withColumn("_topic", number), len(common) + 1), "numbered-words")
    vocabulary = numbered.where("number is not null")
    words = stored(vocabulary.groupBy("word").agg(F.array(*(F.sum(F.col("counts")[i]) for i in range(len(common) + 1))).alias("counts")), "words")
    size, distinct, *by_topic = words.agg(F.count("*"), F.count_if(F.expr("exists(counts, n -> n > 0)")), *(
        F.coalesce(F.sum(F.col("counts")[i]), F.lit(0)) for i in range(len(common) + 1))).first()
    total = sum(by_topic)
    shares = (np.array(by_topic) + 1) / (total + len(by_topic))
    scored = score_words(words, size, *train_contexts(words, size))
    costs = vocabulary.select("block", "number", "word").join(scored, "word").select("block", "number", "counts", "code")

    def add_up(texts: pa.Table, costs: pa.Table) -> pa.Table:
        order = np.argsort(costs["number"].to_numpy())
        code = costs["code"].to_numpy()[order].astype(np.float64)
        counts = unpacked(costs["counts"].to_pylist(), len(shares))[order]
        seen, gains = counts.sum(axis=1), topic_gains(counts, shares)
        base = np.log10((seen + 1) / (total + distinct + 1))
        rows = [from_places(x.as_py()) for x in texts["numbers"]]
        sums = [(len(r), int((seen[r] > 0).sum()), float(base[r].sum()), text_code(r, code, gains, shares)) for r in rows]
        n_tokens, n_known, base_sum, code_sum = zip(*sums, strict=True) if sums else ((),) * 4
        return pa.table({"_key": texts["_key"], "training": texts["training"], "n_tokens": pa.array(n_tokens, pa.int64()),
                         "n_known": pa.array(n_known, pa.int64()), "base_score": pa.array(base_sum, pa.float64()),
                         "score": pa.array(code_sum, pa.float64()),
                         "bits_per_byte": pa.array([-s / math.log10(2) / n for s, n in zip(code_sum, texts["size"].to_pylist(), strict=True)], pa.float64())})

    kind = docs.schema[key].dataType.simpleString()
    texts = numbered.where("numbers is not null").select(F.col("block").alias("text_block"), "_key", "training", "numbers", "size")
    return (texts.groupBy("text_block").cogroup(costs.groupBy("block")).applyInArrow(
        add_up, f"_key {kind}, training boolean, n_tokens long, n_known long, base_score double, score double, bits_per_byte double")
        .withColumn("train_tokens", F.lit(int(total)).cast("long")).withColumnRenamed("_key", key))


def text_likelihood_job(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of all documents under a model of six of seven folds."""
    docs = read_table(spark, folder, "documents")
    scored = score_texts(docs, topic="lang", training="crc32(cast(coalesce(cast(_key as string), '') as binary)) % 7 != 2")
    return scored.select("doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score",
                         "score", "bits_per_byte")
