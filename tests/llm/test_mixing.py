"""Targets against plain resharing, and what the mixture takes."""

import random
import re

import pytest
from pyspark.sql import functions as F

from tidewatch.llm.mixing import WORD, document_sizes, mix_sources, repetition_rates, source_targets

SCHEMA = "doc_id long, source string, text string, rate string, seed string, target string, size string"


def plain_targets(sizes, share=1.5, most=2.0, weights=(3, 1, 2)):
    """Shares what is left among the open sources by weight until none is above its limit."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[k % len(weights)] for k, s in enumerate(names)}
    full = set()
    while True:
        rest = share * sum(sizes.values()) - sum(most * sizes[s] for s in full)
        open_weight = sum(weight[s] for s in names if s not in full)
        target = {s: most * sizes[s] if s in full else rest * weight[s] / open_weight for s in names}
        above = {s for s in names if s not in full and target[s] > most * sizes[s]}
        if not above:
            return target
        full |= above


@pytest.mark.parametrize("seed", range(4))
def test_targets_equal_plain_resharing(spark, seed):
    pick = random.Random(seed)
    sizes = {name: pick.choice([0, 1, 10, 1000, 50_000]) + pick.randrange(50) for name in [None, "", "é", "Z", "a", "b", "c", "src10", "src9"][seed:]}
    found = source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long")).collect()
    assert {r.source: r.target for r in found} == pytest.approx(plain_targets(sizes))


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up rows: one source has most documents, lengths differ widely, and some columns are named like the operator's own."""
    pick = random.Random(1)
    rows = [(k, "hot" if k % 3 else pick.choice(["a", "b", None]), "word\tand more \n" * int(pick.paretovariate(1.1)), "r", "s", "t", "z") for k in range(3000)]
    return spark.createDataFrame([*rows, (3000, "a", None, "r", "s", "t", "z"), (3001, "none", "", "r", "s", "t", "z"), (None, "b", "one", "r", "s", "t", "z")], SCHEMA)


def test_each_source_comes_near_its_target(spark, docs):
    mixed = mix_sources(docs)
    assert mixed.columns == docs.columns
    rates = {r.source: r for r in repetition_rates(document_sizes(docs)).collect()}
    rows = mixed.collect()
    taken, copies = {}, {}
    for row in rows:
        taken[row.source] = taken.get(row.source, 0) + len(re.findall(WORD, row.text or ""))
        copies[row.doc_id] = copies.get(row.doc_id, 0) + 1
    assert max(copies.values()) <= 2
    for source in ("hot", "a", "b", None):
        assert taken[source] == pytest.approx(rates[source].target, rel=0.05)
    assert sorted(rows, key=str) == sorted(mix_sources(docs.repartition(7)).collect(), key=str)


def test_an_empty_table_and_texts_without_words(spark, docs):
    assert mix_sources(docs.where("false")).collect() == []
    assert mix_sources(docs.withColumn("text", F.lit(" "))).collect() == []
