"""Language identification by compression.

Each language gets a zstandard dictionary of raw example text. A text belongs to the
language whose dictionary lets it compress best. Long texts are compressed in blocks
that don't see each other, so that the dictionary counts from start to end.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, functions as F

from tidewatch.llm.shared import fold, read_table, sample_per_class

#: Bytes compressed at a time.
BLOCK = 8192


def train_dictionaries(labelled: DataFrame, label: str = "lang", key: str = "doc_id", text: str = "text",
                       rows: int = 400, excerpt: int = 300) -> dict[str, bytes]:
    """Raw-content dictionaries, one for each label.

    They are made from about ``rows`` texts of each label, ``excerpt`` characters each, so
    their size doesn't depend on the table's. Null labels and texts are left out.
    """
    chosen = sample_per_class(labelled.where(F.col(text).isNotNull()).select(
        F.col(label).alias("_label"), F.col(key).alias("_id"), F.col(text).alias("_text")), "_label", "_id", rows)
    content: dict[str, list[str]] = {}
    examples = chosen.select("_label", "_id", F.lower(F.substring("_text", 1, excerpt)).alias("_text"))
    for name, _, example in sorted(map(tuple, examples.distinct().collect()), key=str):
        content.setdefault(name, []).append(example)
    return {name: "\n".join(examples).encode() for name, examples in content.items()}


@lru_cache(maxsize=4)
def _compressors(model: tuple[tuple[str, bytes], ...]) -> list[tuple[str, zstandard.ZstdCompressor]]:
    out = []
    for name, content in model:
        examples = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        # matches from four bytes on tell the languages of short texts apart
        settings = zstandard.ZstdCompressionParameters.from_level(
            6, source_size=BLOCK, dict_size=len(content), min_match=4, strategy=zstandard.STRATEGY_LAZY, write_content_size=0)
        examples.precompute_compress(compression_params=settings)
        out.append((name, zstandard.ZstdCompressor(dict_data=examples, compression_params=settings)))
    return out


def compressed_sizes(text: str, model: tuple[tuple[str, bytes], ...]) -> list[tuple[int, str]]:
    """Compressed bytes under each dictionary, smallest first; ties go by name."""
    data = text.lower().encode()
    blocks = [data[i:i + BLOCK] for i in range(0, len(data), BLOCK)]
    return sorted((sum(len(c.compress(b)) for b in blocks), name) for name, c in _compressors(model))


def identify_language(docs: DataFrame, dictionaries: dict[str, bytes], min_margin: float = 0.02,
                      key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per input row: key, lang_pred, score and accepted.

    ``score`` grows with the bytes that the best dictionary saves against the others.
    ``accepted`` is false when the runner-up needs less than ``min_margin`` more bytes.
    Null texts and texts without letters get ``und`` and score 0, as do all texts when
    there are no dictionaries. Other columns are ignored and repeated rows stay.
    """
    model = tuple(sorted(dictionaries.items()))
    schema = f"_key {docs.schema[key].dataType.simpleString()}, lang_pred string, score double, accepted boolean"

    def judge(value: str | None) -> tuple[str, float, bool]:
        if not model or not value or not any(map(str.isalpha, value)):
            return "und", 0.0, False
        (best, name), *others = compressed_sizes(value, model)
        score = 1 / (1 + sum(math.exp((best - size) / 4) for size, _ in others))
        return name, score, not others or others[0][0] - best >= min_margin * best

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [judge(t.as_py()) for t in batch.column(1)]
            names, scores, accepted = zip(*found, strict=True) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(names, pa.string()), pa.array(scores, pa.float64()), pa.array(accepted, pa.bool_())],
                ["_key", "lang_pred", "score", "accepted"])

    return docs.select(F.col(key).alias("_key"), F.col(text).alias("_text")).mapInArrow(run, schema).withColumnRenamed("_key", key)


def language_job(spark: SparkSession, folder: str) -> DataFrame:
    """Languages of all documents, learned from three of four folds."""
    docs = read_table(spark, folder, "documents")
    model = train_dictionaries(docs.where(fold("doc_id", 4) != 2))
    found = identify_language(docs, model)
    return found.select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score", "accepted")
