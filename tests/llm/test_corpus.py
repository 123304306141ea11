"""Operators that look at the whole corpus, on texts made up for the tests."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from lumenstat.llm.components import connected_components
from lumenstat.llm.lm_score import Shape, follow_gradient, score_documents
from lumenstat.llm.near_dup import near_duplicates

import plain


def sentence(rng, n, alphabet="abcdefghij"):
    return " ".join("".join(rng.choices(alphabet, k=3)) for _ in range(n))


def near_copies(rng, text, copies, changes):
    for _ in range(copies):
        words = text.split()
        for _ in range(changes):
            words[rng.randrange(len(words))] = "changed%d" % rng.randrange(10**6)
        yield " ".join(words)


def test_components(spark):
    rng = random.Random(5)
    links = [(i, i + 1) for i in range(60)] + [(rng.randrange(100, 400), rng.randrange(100, 400)) for _ in range(200)] + [(7, 7), (500, 501), (501, 500)]
    group = {n: n for link in links if link[0] != link[1] for n in link}
    for _ in group:
        for a, b in links:
            if a != b:
                group[a] = group[b] = min(group[a], group[b])
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert len(found) == len(group) and {r.node: r.component for r in found} == group


@pytest.mark.parametrize("size, percent", [(5, 80), (3, 85)])
def test_near_duplicates_equal_all_pairs(spark, size, percent):
    rng = random.Random(size)
    texts = [None, "", " \n", "one", "ONE", "one two", "two one"]
    passage = sentence(rng, 60)
    texts += [sentence(rng, 40) + " " + passage for _ in range(150)]  # share a passage, yet differ
    for copies, changes in ((2, 1), (5, 3), (12, 2), (150, 2)):
        base = sentence(rng, 150)
        texts += [base, base.upper(), *near_copies(rng, base, copies, changes)]
    order = list(range(len(texts)))
    rng.shuffle(order)
    rows = dict(zip(order, texts))
    docs = spark.createDataFrame([(k, t, "x") for k, t in rows.items()] + [(order[5], texts[5], "y"), (None, "one", "")], "doc_id long, text string, component string")
    found = near_duplicates(docs, size=size, percent=percent, node_rows=8).collect()
    assert len(found) == len(texts) + 2
    expected = plain.near_groups(rows, size, percent)
    for r in found:
        assert r.component_id == expected.get(r.doc_id)
        assert r.kept == (r.component_id == r.doc_id)
        assert r.n_shingles == len(plain.shingles(rows.get(r.doc_id, "one"), size))


@pytest.mark.parametrize("block_rows", [4096, 256])
def test_near_duplicates_under_a_long_template(spark, block_rows):
    rng = random.Random(3)
    template, texts = sentence(rng, 160), []
    for _ in range(600):  # pairs share 84% of their shingles, other texts about 67%
        own = sentence(rng, 40)
        texts += [f"{template} {own}", f"{template} {' '.join(own.split()[:22])} {sentence(rng, 18)}"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in near_duplicates(docs, block_rows=block_rows).collect()}
    assert found == {i: i - i % 2 for i in range(len(texts))}


def test_near_duplicates_of_nothing(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicates(empty).count() == 0
    assert [tuple(r) for r in near_duplicates(empty.union(spark.createDataFrame([(4, None)], empty.schema))).collect()] == [(4, 0, 4, True)]


def test_language_model(spark):
    rng = random.Random(11)
    # Two made-up languages: the words before tell which one comes next.
    texts = [sentence(rng, 80, rng.choice(["abcde", "vwxyz"])) for _ in range(1500)] + [None, "", "Ünseen ſ words", "A a\x85b"]
    docs = spark.createDataFrame([(i, t, 0.0) for i, t in enumerate(texts)] + [(None, "aaa", 0.0)], "doc_id long, text string, score double")
    tokens = lambda t: [w.encode().lower() for w in plain.WORD.findall(t or "")] + [None]
    held = lambda k: k is not None and zlib.crc32(str(k).encode()) % 7 == 2
    every = [*enumerate(texts), (None, "aaa")]
    counts = Counter(w for k, t in every if not held(k) for w in tokens(t))
    total, known = sum(counts.values()), len(counts)
    found = {r.doc_id: r for r in score_documents(docs, shape=Shape(classes=128)).collect()}
    assert len(found) == len(every)
    gain = 0.0
    for k, t in every:
        r, words = found[k], tokens(t)
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held(k), len(words), sum(counts[w] > 0 for w in words), total)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (total + known + 1)) for w in words))
        assert r.score <= 0
        gain += (r.score - r.base_score) / len(words) if held(k) and len(words) > 50 else 0
    assert gain / sum(held(k) for k, _ in every) > 0.1
    assert score_documents(docs.where("false")).count() == 0


def test_language_model_tells_words_of_a_class_apart(spark):
    rng = random.Random(4)
    # Made-up words that all end alike; which ones follow depends on the word before.
    words = [[f"{kind}{i}ing" for i in range(40)] for kind in "ab"]
    texts = [" ".join(rng.choices(words[i % 2], k=80)) for i in range(1500)] + words[0] + words[1]
    found = score_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    gains = [(r.score - r.base_score) / r.n_tokens for r in found if r.held_out and r.n_tokens > 50]
    assert sum(gains) / len(gains) > 0.1
    assert sum(10 ** r.score for r in found if r.n_tokens == 2) <= 1


def test_language_model_grows_with_the_corpus():
    assert Shape.fitting(10**6) == Shape()
    small, large = Shape.fitting(10**8), Shape.fitting(10**10)
    assert Shape().buckets < small.buckets < large.buckets and small.classes < large.classes and small.marks < large.marks


def test_language_model_weights_travel_in_slices(spark, monkeypatch):
    from lumenstat.llm import lm_score

    docs = spark.createDataFrame([(i, f"made up words {i % 5} for the test {i % 3}") for i in range(60)], "doc_id long, text string")
    scores = lambda: [r.score for r in lm_score.score_documents(docs, shape=lm_score.Shape(4, 4, 64)).orderBy("doc_id").collect()]
    whole = scores()
    monkeypatch.setattr(lm_score, "SLICE", 50)
    assert scores() == pytest.approx(whole, rel=1e-5)


@pytest.mark.parametrize("classes", [3, 4])
@pytest.mark.parametrize("size", [1, 80])
def test_language_model_step_equals_a_plain_one(classes, size):
    rng = np.random.default_rng(3)  # weights, counts and words made up for the test
    weights, power = rng.normal(size=(30, classes + 8)).astype(np.float32) * size, np.full((30, 3), 25, np.float32)
    prior, mass = np.full(classes, -1, np.float32), rng.uniform(1, 9, (classes, 4, 4)).astype(np.float32)
    feature, words = rng.integers(0, 10, (3, 50)) + [[0], [10], [20]], tuple(rng.integers(0, n, 50) for n in (classes, 4, 4))
    step = np.zeros(weights.shape)
    for f, y, one, other in zip(feature.T, *words):
        parts = np.split(weights[f].sum(axis=0, dtype=float), [classes, classes + 4])
        chance = np.exp(parts[0] + prior - parts[0].max())
        pairs = np.exp(parts[1][:, None] + parts[2] - parts[1].max() - parts[2].max()) * mass[y]
        error = -np.concatenate([chance / chance.sum(), pairs.sum(axis=1) / pairs.sum(), pairs.sum(axis=0) / pairs.sum()])
        error[[y, classes + one, classes + 4 + other]] += 1
        step[f] += error
    squares = 25 + np.stack([(p * p).sum(axis=1) for p in np.split(step, [classes, classes + 4], axis=1)], axis=1)
    expected = weights + step / np.sqrt(np.repeat(squares, [classes, 4, 4], axis=1))
    follow_gradient(weights, power, prior, mass, feature, words, 1.0)
    assert weights == pytest.approx(expected, abs=1e-3)
