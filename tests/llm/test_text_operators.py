"""Text operators on small made-up rows: exact results, and odd rows that must not stop a job."""

import math
import os
import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidewatch.llm import context_tree, decontamination, main_text, nearest, packing, simhash, token_counts, toxicity
from tidewatch.llm.bpe import read_vocabulary

SCHEMA = "doc_id long, text string, _key string, row string, version string, word string, count string"


@pytest.fixture(scope="module")
def vocabulary():
    return read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


@pytest.fixture(scope="module")
def odd(spark):
    """Nulls, empty and long texts, repeated rows and keys, and columns named like the operators' own."""
    pick = random.Random(5)
    long = " ".join(pick.choice(["tide", "harbour", "keel,", "moor.", "über", "漢字", "12"]) for _ in range(30_000))
    texts = [None, "", "   ", "one", "same text here", "same text here", long, "x" * 5000, "a\n\nb  c <|endoftext|> d", "!!! 🙂"]
    rows = [(i if i else None, t) for i, t in enumerate(texts)] + [(3, "one"), (4, "another text for the key")]
    return spark.createDataFrame([(*r, "k", "r", "v", "w", "c") for r in rows], SCHEMA)


def test_token_ids_and_counts_equal_the_library(spark, vocabulary, odd):
    from tokenizers import Tokenizer
    library = Tokenizer.from_str(vocabulary)
    pieces = packing.pack_documents(odd.where("doc_id is not null").dropDuplicates(["doc_id"]), vocabulary, capacity=64, with_ids=True).toPandas()
    texts = {r.doc_id: r.text for r in odd.where("doc_id is not null").dropDuplicates(["doc_id"]).collect()}
    for doc_id, rows in pieces.sort_values("piece").groupby("doc_id"):
        ids = np.frombuffer(b"".join(rows.ids), dtype="<u4").tolist()
        assert ids == library.encode(texts[doc_id] or "", add_special_tokens=False).ids + [0]
    for _, rows in pieces.sort_values("offset").groupby("sequence_id"):
        assert rows.offset.tolist() == [0, *rows.length.cumsum()[:-1]] and rows.length.sum() <= 64
    for row in token_counts.count_tokens(odd.where("doc_id is not null"), vocabulary, budget=3).collect():
        text = texts.get(row.doc_id) or ""
        if len(text) < 100 and row.doc_id != 4:
            counts = [len(library.encode(text[:k], add_special_tokens=False).ids) for k in range(len(text) + 1)]
            assert (row.n_tokens, row.fitting_chars) == (counts[-1], max(k for k, n in enumerate(counts) if n <= 3))


@pytest.mark.parametrize("text", ["a\n\nb", "x foo\n\nbar", "it's\n\n\nwe'll  go", "  lead", "tail  \n"])
def test_counts_around_white_space(vocabulary, text):
    from tokenizers import Tokenizer
    library = Tokenizer.from_str(vocabulary)
    counts = [len(library.encode(text[:k], add_special_tokens=False).ids) for k in range(len(text) + 1)]
    for budget in range(1, counts[-1] + 1):
        assert token_counts.prefix_counts(vocabulary).count(text, budget) == (counts[-1], max(k for k, n in enumerate(counts) if n <= budget))


def test_fingerprint_groups_equal_brute_force(monkeypatch):
    pick = np.random.default_rng(2)
    values = pick.integers(0, 1 << 63, 300).astype(np.uint64)
    flips = np.uint64(1) << pick.integers(0, 64, (2, 300)).astype(np.uint64)
    values = np.unique(np.concatenate([values, values ^ flips[0] ^ flips[1], values[0] ^ flips[0]]))
    values = values[np.argsort(simhash.gray_rank(values))]
    found = {(i, j) for a, b in simhash.close_pairs(values, 2) for i, j in zip(a.tolist(), b.tolist())}
    near = np.triu(np.bitwise_count(values[:, None] ^ values) <= 2, 1)
    assert found == set(zip(*map(np.ndarray.tolist, np.nonzero(near))))


def test_packed_counts_are_short_and_whole():
    counts = np.array([[0, 0, 0], [1, 0, 255], [256, 2, 0], [3, 1 << 40, 7], [0, 0, (1 << 63) - 1]])
    rows = context_tree.packed(counts).to_pylist()
    assert [len(row) for row in rows] == [3, 3, 6, 18, 24]
    assert (context_tree.unpacked(rows, 3) == counts).all() and context_tree.unpacked([], 3).shape == (0, 3)
    numbers = np.array([0, 255, 256, 70_000, 1 << 24], dtype=np.int32)
    assert (context_tree.from_places(context_tree.by_place(numbers)) == numbers).all()


def test_log_estimate_of_small_and_large_counts():
    zeros, ones = np.array([0, 1, 3, 2047, 5000.0]), np.array([0, 0, 2, 1, 70_000.0])
    exact = [math.lgamma(z + 0.5) + math.lgamma(o + 0.5) - math.lgamma(z + o + 1) - math.log(math.pi) for z, o in zip(zeros, ones, strict=True)]
    assert context_tree.log_estimate(zeros, ones) == pytest.approx(exact, abs=1e-7)


def test_benchmark_passages_with_substitutions(spark):
    item = "the quick brown fox jumps over the lazy dog while seven grey geese watch from a wooden fence near town"
    words = item.split()
    words[6] = "changed"
    docs = spark.createDataFrame([(1, "start " + item + " end"), (2, "x " + " ".join(words)), (3, "the lazy dog and a wooden fence")],
                                 "doc_id long, text string")
    found = decontamination.find_overlaps(docs, spark.createDataFrame([(5, item)], "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(1, 5), (2, 5)]


def test_seeds_fit_whichever_words_are_changed():
    def hit(length, changed):
        words = np.arange(1, length + 1, dtype=np.uint32)
        other = np.where(np.isin(np.arange(length), changed), words + 1000, words).astype(np.uint32)
        return any((decontamination.seeds(words, m) == decontamination.seeds(other, m)).any() for m in decontamination.masks_for(length))

    assert all(hit(13, pair) for pair in combinations(range(13), 2))
    assert all(hit(40, range(start, 40, 5)) for start in range(5))
    assert all(hit(n, [i]) for n in range(5, 13) for i in range(n)) and all(hit(n, pair) for n in (10, 11, 12) for pair in combinations(range(n), 2))


def test_short_items_with_a_changed_word(spark):
    docs = spark.createDataFrame([(1, "so one two six four five it is"), (2, "one two six seven five")], "doc_id long, text string")
    found = decontamination.find_overlaps(docs, spark.createDataFrame([(5, "one two three four five")], "item_id long, text string"))
    assert [(r.doc_id, r.first_word, r.last_word, r.matching_words) for r in found.collect()] == [(1, 1, 5, 4)]


@pytest.mark.parametrize("written", ["1d10t", "i d i o t", "iiidiooot", "i.d.i.o.t"])  # made-up disguises for the test
def test_disguised_words_are_restored(written):
    text = "  idiot "
    letters = {text[i:i + 3]: -1.0 for i in range(6)} | {"": -9.0}
    weights = toxicity.WordWeights(toxicity.ToxicityModel({"idiot ": 0.9}, letters, 0.1))
    assert weights.score(f"well {written} then") > 0.8 > 0.3 > weights.score("a clean text, 100 % of it")


@pytest.mark.parametrize("written", ["such a i d i o t man", "i d i o t d o l t", "a d o l t", "d u d"])  # made-up disguises for the test
def test_words_set_apart_beside_other_letters(written):
    letters = {f"  {w} "[i:i + 3]: -1.0 for w in ("idiot", "dolt", "dud", "a") for i in range(len(w) + 1)} | {"": -9.0}
    weights = toxicity.WordWeights(toxicity.ToxicityModel({"idiot ": 0.5, "dolt ": 0.5, "dud ": 0.5}, letters, 0.1))
    assert weights.score(written) > (0.7 if written.startswith("i") else 0.5) > 0.3 > weights.score("plan a b c of it")


def test_main_text_of_marked_and_unmarked_pages():
    weights = {n: -2.0 for n in main_text.ASIDE} | {n: 2.0 for n in main_text.CONTENT}
    page = ("<title>T</title><nav><a>Home</a></nav><{0}><h1>Head&amp;line</h1><p>One <b>two</b>\n three<br>four.<p>Five six."
            "<div class='ad'>Buy now</div><p>Seven eight.</{0}><div class=comments>I agree</div><footer>&copy;</footer>")
    for element in ("article", "div"):
        assert main_text.main_text(page.format(element), weights) == "Head&line\nOne two three four.\nFive six.\nSeven eight."
    assert main_text.main_text("", weights) == "" and main_text.main_text("<a <b 1 < 2", weights)


def test_neighbours_and_unusable_vectors(spark):
    pick = np.random.default_rng(3)
    vectors = pick.normal(size=(400, 8))
    vectors[100:160] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(1000, None), (1020, [0.0] * 8), (1040, [float("nan")] * 8), (None, [1.0] * 8)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest.nearest_neighbours(table, every=20, k=5).toPandas().sort_values(["query_id", "rank"])
    hits = 0
    for query, near in found.groupby("query_id"):
        score = vectors @ vectors[query]
        score[query] = -np.inf
        hits += len(set(np.lexsort((np.arange(400), -score.round(12)))[:5]) & set(near.vec_id))
    assert len(found) == 100 and hits >= 90
    assert nearest.nearest_neighbours(table.limit(0)).count() == 0


def test_words_with_one_beginning_are_counted_in_parts(monkeypatch):
    pick = random.Random(5)
    words = sorted({("harbour" + "".join(pick.choices("abe\x01", k=pick.randint(0, 9)))).encode() for _ in range(3000)})
    counts = np.array([[pick.randint(0, 9), 1] for _ in words])
    whole = context_tree.Decisions(words)
    group, *expected = whole.counted_beginnings(counts.sum(axis=1))
    expected = dict(zip(whole.beginnings.ravel(), zip(*(n[group.ravel()] for n in expected), strict=True), strict=True))
    monkeypatch.setattr(context_tree, "STEP_WORDS", 100)
    again, estimates = set(), 0
    for part, _, total, shared in context_tree.in_parts([(words, counts)]):
        assert len(part) < 200
        d = context_tree.Decisions(part)
        group, zeros, ones = d.counted_beginnings(total, shared)
        found = zip(d.beginnings.ravel(), zeros[group.ravel()], ones[group.ravel()], strict=True)
        assert all(expected[key] == (z, o) or (key in again and z == o == 0) for key, z, o in found)
        estimates += context_tree.log_estimate(zeros, ones).sum()
        shared.use_up(d.beginnings)
        again.update(d.beginnings.ravel())
    assert estimates == pytest.approx(sum(context_tree.log_estimate(*np.array(list(expected.values())).T)))


def test_likelihood_is_a_distribution_over_next_bytes(spark):
    docs = spark.createDataFrame([(i, "tide tides tidal " * 20) for i in range(20)] + [(99, "tide tides"), (98, "zqx wvk")], "doc_id long, text string")
    found = {r.doc_id: r for r in context_tree.score_texts(docs, training="_key < 50").collect()}
    assert found[99].n_known == 3 and found[98].n_known == 1 and found[0].train_tokens == 20 * 61
    assert found[99].bits_per_byte < 1 < found[98].bits_per_byte


def test_topics_and_used_words_change_the_cost_of_a_text():
    counts, code = np.array([[9, 0], [1, 30], [0, 0]]), np.array([-1.0, -0.5, -400.0])
    shares = np.array([0.3, 0.7])
    text = np.array([0, 1, 0, 2, 2, 1])
    found = context_tree.text_code(text, code, context_tree.topic_gains(counts, shares), shares)
    belief, total = shares.copy(), 0.0
    for place, word in enumerate(text):
        gain = (counts[word] + shares) / (counts[word].sum() + 1) / shares
        used = int((text[:place] == word).sum())
        log_corpus = code[word] + np.log10((belief * gain).sum() * context_tree.REUSE)
        total += (np.log10(used + 10 ** log_corpus) if used else log_corpus) - np.log10(place + context_tree.REUSE)
        belief = belief * gain / (belief * gain).sum()
    assert found == pytest.approx(total)


def test_topics_that_suit_a_text_make_it_likelier(spark):
    # made up for the test: two "languages" that share no word
    rows = [(i, ("tide moor keel " if i % 2 else "sol mar luz ") * 9, "a" if i % 2 else "b") for i in range(40)]
    docs = spark.createDataFrame(rows + [(98, "keel moor tide keel", None), (99, None, "c")], "doc_id long, text string, lang string")
    alone, mixed = ({r.doc_id: r.score for r in context_tree.score_texts(docs, training="_key < 40", topic=t).collect()} for t in (None, "lang"))
    assert len(mixed) == 42 and mixed[98] > alone[98] + 0.2


def test_near_copies_count_once_when_learning_toxic_words(spark):
    pick = random.Random(8)
    text = [pick.choice(["tide", "harbour", "keel", "moor", "sail"]) + str(i) for i in range(200)]
    near = [" ".join([*text[:i], "other", *text[i + 1:]]) for i in range(0, 200, 10)]
    rows = [(1, 10 + i, t) for i, t in enumerate(near)] + [(0, 50, near[0]), (1, 60, "a text of its own"), (1, 61, None), (0, None, "x")]
    kept = toxicity.without_copies(spark.createDataFrame(rows, "_label int, _id long, _text string"))
    assert {(r._label, r._id) for r in kept.collect()} == {(1, 10), (0, 50), (1, 60), (1, 61), (0, None)}


def test_toxic_words_are_counted_in_every_labelled_text(spark):
    # made-up texts: each of 9,000 has words of its own, and one of them in 300 has the word that gives it away
    rows = [(i, int(i % 2 == 0), " ".join(f"w{i}x{k}" for k in range(8)) + (" zounds" if i % 300 == 0 else "")) for i in range(9000)]
    model = toxicity.train_toxicity(spark.createDataFrame(rows, "doc_id long, toxic int, text string"))
    assert model.weights["zounds "] == pytest.approx(30 / 30.5)
