"""Toxicity scores that see through disguised spelling.

Writers hide words with look-alike characters, repeated letters or letters set apart.
Such a word is read as a lattice: each position offers the letters it may stand
for. The most likely path under a character model gives the restored word. Words and their
beginnings carry the weights learned from labelled texts.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tidewatch.llm.shared import fold, read_table, stored

#: Letters that a character often stands for.
LOOKALIKES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
              "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "€": "e"}
#: Beginnings of words that are features, by length.
BEGINNINGS = range(4, 9)
#: Longest word that is decoded; longer ones are keys, hashes or addresses.
LONGEST = 40
#: Log probability of letter triples that were not seen; no triple counts as less likely.
UNSEEN = -9.0
#: Features that a task counts before it hands them on.
COUNTED_AT_ONCE = 1_000_000

#: Multipliers that put hashes of word sequences in different orders; the smallest of each order marks a text.
_ORDERS = np.array([1, 0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], dtype="u8")

_EDGES = ".,;:?\"'()[]{}<>«»„“”…"
_SET_APART = re.compile(r"(?<!\S)\S(?:[ .\-_*]{1,3}\S){2,}(?!\S)")
_SEPARATORS = re.compile(r"[\s.\-_*]+")
_DISGUISED = re.compile(r"(\w)\1\1|(?=.*[a-z]).*[0134578@$!|+€9]|\w[ .\-_*]\w")


class ToxicityModel(NamedTuple):
    """Weights of words (ending in a blank) and beginnings, letter triples, and the rate of toxic texts."""

    weights: dict[str, float]
    letters: dict[str, float]
    rate: float


def features(word: str) -> list[str]:
    return [word[:n] for n in BEGINNINGS if n <= len(word)] + [word + " "]


def restore(word: str, letters: dict[str, float], breaks: bool = False) -> str:
    """The most likely plain spelling of a word, by dynamic programming over its lattice.

    With ``breaks`` it may be several words, with blanks between them.
    """
    unseen = letters.get("", -12.0)
    paths = {"  ": (0.0, "")}  # by the last two letters
    for char, run in groupby(_SEPARATORS.sub("", word)):
        n = len(list(run))
        readings = [r * k for r in {char, *LOOKALIKES.get(char, "")} for k in ({1, 2} if n > 1 else {1})]
        if breaks:
            readings += [f"{r[0]} {r[0]}" for r in readings if len(r) > 1]
            readings += [" " + r for r in readings]
        found: dict[str, tuple[float, str]] = {}
        for last, (cost, done) in paths.items():
            for reading in readings:
                context, total = last, cost
                for letter in reading:
                    total += letters.get(context + letter, unseen)
                    context = context[1] + letter if letter != " " else "  "
                if context not in found or (total, done + reading) > found[context]:
                    found[context] = total, done + reading
        paths = found
    return max((cost + letters.get(last + " ", unseen), done) for last, (cost, done) in paths.items())[1]


def words(text: str) -> set[str]:
    """Distinct lower-case words, with letters set apart joined into one word as well."""
    text = text.lower()
    found = {w.strip(_EDGES) for w in set(text.split())}
    found.update(m.group() for m in _SET_APART.finditer(text))
    return found


class WordWeights(dict):
    """The weight of a word as written or as restored; 0 without evidence."""

    def __init__(self, model: ToxicityModel) -> None:
        super().__init__()
        self.model = model

    def __missing__(self, word: str) -> float:
        known = self.model.weights
        weight = max(known.get(f, 0.0) for f in features(word))
        if _SET_APART.fullmatch(word):  # may hold several words
            plain, clean = _SEPARATORS.sub("", word), 1 - weight
            parts = (restore(plain[i:i + 5 * LONGEST], self.model.letters, breaks=True) for i in range(0, len(plain), 4 * LONGEST))
            for found in {w for part in parts for w in part.split()}:
                clean *= 1 - max(known.get(f, 0.0) for f in features(found))
            weight = 1 - clean
        elif not weight and len(word) <= LONGEST and _DISGUISED.search(word):
            weight = max(known.get(f, 0.0) for f in features(restore(word, self.model.letters)))
        if len(word) <= LONGEST and len(self) < 500_000:
            self[word] = weight
        return weight

    def score(self, text: str) -> float:
        clean = 1.0
        for weight in map(self.__getitem__, words(text)):
            if weight:
                clean *= 1 - weight
        return 1 - clean * (1 - self.model.rate / 10)


def without_copies(texts: DataFrame) -> DataFrame:
    """Rows (_label, _id, _text) without near copies of a text of the same class with a smaller id.

    Texts count as copies if the least hash of their five-word sequences agrees in one of
    four orders, as it nearly always does from a similarity of 0.8 on.
    """
    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = []
            for text in batch.column(1).to_pylist():
                found = (text or "").lower().split()
                hashes = {xxhash.xxh64_intdigest(" ".join(found[i:i + 5])) for i in range(max(1, len(found) - 4))}
                values = np.fromiter(hashes, "u8", len(hashes))
                marks.append([f"{k} {(values * order).min()}" for k, order in enumerate(_ORDERS)])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(marks, pa.list_(pa.string()))], ["row", "marks"])

    row = F.struct("_label", "_id", F.xxhash64("_text").alias("hash"))
    shape = texts.select(row.alias("row")).schema["row"].dataType.simpleString()
    marked = texts.select(row.alias("row"), "_text").mapInArrow(mark, f"row {shape}, marks array<string>")
    # a text is no copy if it comes first among those that share a mark with it, in all orders
    first = (marked.where("row._id is not null").select("row", F.explode("marks").alias("mark")).groupBy("row._label", "mark")
             .agg(F.min(F.struct("row._id", "row.hash")).alias("first")))
    kept = (first.groupBy("_label", "first").count().where(F.col("count") == len(_ORDERS))
            .groupBy("first._id").agg(F.collect_set(F.concat_ws(" ", "_label", "first.hash")).alias("_kept")))
    this = F.concat_ws(" ", "_label", F.xxhash64("_text"))
    return (texts.join(kept.hint("shuffle_hash"), "_id", "left").where(F.col("_id").isNull() | F.array_contains("_kept", this))
            .select(*texts.columns))


def train_toxicity(labelled: DataFrame, label: str = "toxic", key: str = "doc_id", text: str = "text",
                   most_features: int = 50_000, texts: DataFrame | None = None) -> ToxicityModel:
    """Learns from every labelled text.

    ``texts`` has the texts if ``labelled`` doesn't. They are moved once, to their labels. Labels without a key are left out.

    Near copies count once, or all words of a text with many copies would seem toxic.

    A feature counts if chance alone would hardly make any feature lean so far towards toxic
    texts. Its weight is the share of toxic texts among those that have it. At most ``most_features`` weights are kept, those seen most often first.
    """
    labelled = labelled.where(F.col(label).isin(0, 1))
    sizes = {r[0]: r[1] for r in labelled.groupBy(label).count().collect()}
    rate = (sizes.get(1, 0) + 0.5) / (sum(sizes.values()) + 1)
    labels = labelled.select(F.col(label).cast("int").alias("_label"), F.col(key).alias("_id")).distinct()
    texts = (labelled if texts is None else texts).select(F.col(key).alias("_id"), F.col(text).alias("_text"))
    learned = without_copies(texts.join(labels.hint("shuffle_hash"), "_id").select("_label", "_id", "_text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: tuple[Counter[str], Counter[str]] = Counter(), Counter()
        spelled: Counter[str] = Counter()
        texts = [0, 0]

        def counts() -> pa.RecordBatch:
            triples: Counter[str] = Counter()
            for word, n in spelled.items():
                padded = f"  {word} "
                for i in range(len(word) + 1):
                    triples[padded[i:i + 3]] += n
            names = list({**seen[0], **seen[1]})
            found = pa.RecordBatch.from_arrays(
                [pa.array(["", *names, *triples], pa.string()),
                 pa.array(["texts"] + ["word"] * len(names) + ["letters"] * len(triples), pa.string()),
                 pa.array([texts[0], *(seen[0][n] for n in names), *triples.values()], pa.int64()),
                 pa.array([texts[1], *(seen[1][n] for n in names), *[0] * len(triples)], pa.int64())], ["name", "kind", "clean", "toxic"])
            for counter in (*seen, spelled):
                counter.clear()
            texts[:] = 0, 0
            return found

        for batch in batches:
            for toxic, value in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                found = words(value or "")
                texts[toxic] += 1
                seen[toxic].update({f for w in found for f in features(w)})
                spelled.update(filter(str.isalpha, found))
                if len(seen[0]) + len(seen[1]) > COUNTED_AT_ONCE:
                    yield counts()
        yield counts()

    counted = (learned.select("_label", "_text").mapInArrow(count, "name string, kind string, clean long, toxic long")
               .groupBy("name", "kind").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")))
    counted = stored(counted, "toxicity-features")
    names = counted.where("kind = 'word'").count()
    used = counted.where("kind = 'texts'").select("clean", "toxic").first() or (0, 0)
    share = used[1] / max(1, sum(used))
    # where one class has more copies, a text of it stands for more texts
    clean = F.col("clean") * (share * (1 - rate) / (rate * (1 - share)) if 0 < share < 1 else 1.0)
    seen = F.col("toxic") + F.col("clean")
    surprise = (F.col("toxic") * F.log(F.col("toxic") / (seen * share))
                + F.when(F.col("clean") > 0, F.col("clean") * F.log(F.col("clean") / (seen * (1 - share)))).otherwise(0))
    kept = (counted.where("kind = 'word' and toxic > 0")
            .where((F.col("toxic") > seen * share) & (surprise > math.log(names + 1) + 2))
            .select("name", "toxic", (F.col("toxic") / (F.col("toxic") + clean + 0.5)).alias("weight"))
            .where("weight >= 0.8").orderBy(F.desc("toxic"), "name").limit(most_features).collect()) if 0 < share < 1 else []
    # letter triples of the alphabets in use; rare ones count as unseen
    triples = (counted.where("kind = 'letters' and clean > 2").orderBy(F.desc("clean"), "name").limit(most_features)
               .select("name", "clean").collect())
    pairs: Counter[str] = Counter()
    for name, n in triples:
        pairs[name[:2]] += n
    letters = {name: max(UNSEEN, math.log(n / (pairs[name[:2]] + 50))) for name, n in triples}
    return ToxicityModel({name: weight for name, _, weight in kept}, letters | {"": UNSEEN}, rate)


@lru_cache(maxsize=2)
def _weights(key: int, model: tuple) -> WordWeights:
    return WordWeights(ToxicityModel(dict(model[0]), dict(model[1]), model[2]))


def score_toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = 0.3, key: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """All input columns, in a struct ``row``, with score and predicted.

    Null and empty texts get the lowest score. Repeated rows stay.
    """
    sent = tuple(model.weights.items()), tuple(model.letters.items()), model.rate
    version = hash(sent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = _weights(version, sent)
        for batch in batches:
            scores = [weights.score(t.as_py() or "") for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(scores, pa.float64()), pa.array([int(s >= threshold) for s in scores], pa.int32())],
                ["row", "score", "predicted"])

    shape = docs.select(F.struct("*").alias("row")).schema["row"].dataType.simpleString()
    return docs.select(F.struct("*").alias("row"), F.col(text).alias("_text")).mapInArrow(
        run, f"row {shape}, score double, predicted int")


def train_on_folder(spark: SparkSession, folder: str) -> ToxicityModel:
    """Learns from the folder's documents and toxicity labels, without the fold held out for tests."""
    labels = read_table(spark, folder, "labels").where(fold("doc_id", 4) != 2)
    return train_toxicity(labels, texts=read_table(spark, folder, "documents").where(fold("doc_id", 4) != 2))


def toxicity_job(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all documents, learned from three of four folds of the labels."""
    model = train_on_folder(spark, folder)
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return score_toxicity(docs, model).select("row.doc_id", "score", "predicted").select(
        "doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "score", "predicted")


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.3) -> DataFrame:
    """The documents below the threshold, with their columns as they came."""
    return score_toxicity(docs, model, threshold).where("predicted = 0").select("row.*")
