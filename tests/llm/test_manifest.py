"""The manifest's digests and proofs against a plain computation, and odd rows."""

import hashlib

import pytest
from pyspark.sql import functions as F

from tidewatch.llm.manifest import FAN, build_manifest, check_copy, root_from

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, root string, path string, low string"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row):
    values = ("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5])
    return sha("".join(values))


def tree(digests):
    levels = [digests]
    while len(levels[-1]) > 1:
        levels.append([sha("".join(levels[-1][i:i + FAN])) for i in range(0, len(levels[-1]), FAN)])
    return levels


def siblings(levels, place):
    out = ""
    for level in levels[:-1]:
        start = place - place % FAN
        out += "".join(level[start:place] + level[place + 1:start + FAN])
        place //= FAN
    return out


def plain(rows):
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: tree([leaf(r) for r in sorted((r for r in rows if r[1] == s), key=lambda r: r[0])]) for s in sources}
    top = tree([trees[s][-1][0] for s in sources])
    found = {}
    for k, s in enumerate(sources):
        for i, row in enumerate(sorted((r for r in rows if r[1] == s), key=lambda r: r[0])):
            found[row[0]] = (leaf(row), trees[s][-1][0], top[-1][0], sha(siblings(trees[s], i) + siblings(top, k)))
    return found


def rows_of(sizes):
    """Made-up rows; sizes gives the number of rows by source."""
    ids = iter(range(1, 10_000))
    return [(next(ids), s, None if k % 3 else "en", None if k % 5 == 1 else k, None if k % 7 == 2 else f"Rope {'é' * (k % 4)}:{k}", "r", "p", "l")
            for s, n in sizes for k in range(n)]


@pytest.mark.parametrize("sizes", [[("a", 1)], [("a", 17), (None, 1)], [("b", 300), ("", 16), ("é", 33), (None, 2)],
                                   [(f"s{k}", 1 + k % 3) for k in range(40)]])
def test_digests_and_proofs_equal_a_plain_computation(spark, sizes):
    rows = rows_of(sizes)
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    changed = docs.withColumn("now", F.when(F.col("doc_id") % 4 == 1, F.concat(F.coalesce("text", F.lit("")), F.lit("!"))).otherwise(F.col("text")))
    found = check_copy(changed, "now").collect()
    expected = plain(rows)
    assert len(found) == len(rows)
    for row in found:
        assert (row.leaf, row.subroot, row.root, row.proof_sha256) == expected[row.doc_id]
        assert row.verified == (row.doc_id % 4 != 1) == (row.folded_root == row.root)


def test_repeated_and_null_keys_and_an_empty_table(spark):
    rows = [(None, None, None, None, None, "r", "p", "l")] * 20 + [(3, "a", "en", 1, "x", "r", "p", "l")] * 2
    docs = spark.createDataFrame(rows, SCHEMA)
    found = check_copy(docs, "text").collect()
    assert len(found) == 22 and all(r.verified for r in found)
    assert check_copy(docs.where("false"), "text").collect() == []


def test_leaves_keep_their_columns(spark):
    leaves = spark.createDataFrame([(k, "a", sha(str(k)), f"file-{k}") for k in range(20)], "place long, source string, leaf string, file string")
    found = build_manifest(leaves, "place").withColumn("again", root_from(F.col("leaf"), F.col("path"))).collect()
    assert {(r.place, r.file) for r in found} == {(k, f"file-{k}") for k in range(20)}
    assert all(r.again == r.root for r in found)
