"""Repeated passages, hard negatives and conversation repair against plain versions, on rows made up for the tests."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from lumenstat.llm.conversations import repair_conversations
from lumenstat.llm.negatives import mine_hard_negatives
from lumenstat.llm.repeats import remove_repeats
from plain import cheapest_audit, without_repeats


def made_up_texts():
    rng = random.Random(5)
    words = [f"w{i}" for i in range(300)] + ["the", "of", "Ünï", "日本"]
    passage = lambda n: " ".join(rng.choices(words, k=n))
    shared = [passage(n) for n in (9, 10, 11, 30, 200)]
    texts = ["\n".join(rng.choice([passage(rng.randint(0, 40)), rng.choice(shared)]) for _ in range(5)) for _ in range(150)]
    texts += [None, "", " \t\n", "a " * 30, "b " + "a " * 25 + "c", "a b " * 20, "x " + "a b " * 12, "\x85 \xa0 " * 8, "long " * 200_000, passage(60_000)]
    return texts + texts[:20] + [" ".join(texts[3:9])]


@pytest.mark.parametrize("window, block_words, slice_names", [(10, 2_000, 50), (10, 1_000_000, 1 << 21), (3, 5_000, 500)])
def test_repeats_equal_a_set_of_all_windows(spark, window, block_words, slice_names):
    rows = list(enumerate(made_up_texts()))
    docs = spark.createDataFrame(random.Random(1).sample(rows, len(rows)), "doc_id long, text string").withColumn("block", F.lit(1))
    left = remove_repeats(docs.repartition(5), window=window, block_words=block_words, slice_names=slice_names)
    assert left.columns == ["doc_id", "n_words", "n_removed", "text"]
    assert {r[0]: tuple(r[1:]) for r in left.collect()} == without_repeats(rows, window)


def test_repeats_with_shared_and_missing_ids(spark):
    text = " ".join(map(str, range(50)))
    docs = spark.createDataFrame([(None, text), (4, text), (4, text), (7, "1 2"), (None, None)], "doc_id long, text string")
    left = sorted(((r.doc_id is None, r.doc_id or 0, r.n_removed) for r in remove_repeats(docs, window=20).collect()))
    assert left == [(False, 4, 0), (False, 4, 50), (False, 7, 0), (True, 0, 0), (True, 0, 50)]
    assert remove_repeats(docs.where("false")).count() == 0


def test_hard_negatives_equal_full_sort(spark):
    rng = np.random.default_rng(8)
    vectors = np.repeat(rng.integers(-9, 20, (150, 4)), 3, axis=0)
    labels = rng.integers(0, 3, len(vectors))
    rows = [(i, int(b), [int(x) for x in v]) for i, (b, v) in enumerate(zip(labels, vectors))]
    odd = [(900, None, [1] * 4), (910, 1, None), (None, 1, [1] * 4), (920, 1, [5]), (930, 1, []), (0, 9, [99] * 4), rows[10]]
    table = spark.createDataFrame(rows + odd, "vec_id long, label int, vector array<long>").withColumn("score", F.lit("x"))
    found = mine_hard_negatives(table, F.col("vec_id") % 10 == 0, block_rows=100, block_anchors=20)
    ids, expected = np.arange(len(vectors)), set()
    for a in range(0, len(vectors), 10):
        scores = vectors @ vectors[a]
        order = [i for i in np.lexsort((ids, -scores)) if i != a]
        for p in [i for i in order if labels[i] == labels[a]][:5]:
            fit = [i for i in order if labels[i] != labels[a] and 30 * scores[p] <= 100 * scores[i] <= 90 * scores[p]]
            expected |= {(a, p, n + 1, i, scores[p], scores[i]) for n, i in enumerate(fit[:10])}
    assert {tuple(r) for r in found.collect()} == expected
    assert mine_hard_negatives(table.where("false"), F.lit(True)).count() == 0


def test_repairs_equal_exhaustive_search(spark):
    rng = random.Random(2)
    roles, texts = ["system", "user", "user", "assistant", "assistant", "tool", ""], ["Yes.", "No!", "cut off", "", " \n", "Why?", "More."]
    talks = {c: [(rng.choice(roles), rng.choice(texts) + rng.choice(["", "", str(i) + "."])) for i in range(rng.randint(1, 9))] for c in range(120)}
    rows = [(c, t, *turn) for c, talk in talks.items() for t, turn in enumerate(talk)]
    turns = spark.createDataFrame(rng.sample(rows, len(rows)), "conv_id long, turn int, role string, text string").withColumn("place", F.lit(0))
    for piece_rows in (4, 4_096):
        edits = {}
        for r in repair_conversations(turns, piece_rows=piece_rows).orderBy("piece", "step").collect():
            cost, audit, lines = edits.get(r.conv_id, (0, "", ()))
            edits[r.conv_id] = (cost + r.cost, audit + r.edit, lines + ((f"{r.role[0]}:{r.text}",) if r.edit != "D" else ()))
        assert edits == {c: cheapest_audit(talk) for c, talk in talks.items()}


def test_repair_of_odd_rows(spark):
    long = "word " * 300_000 + "."
    rows = [(None, None, None, None), (None, 1, "user", long), (None, 1, "user", long), (None, 2, "assistant", "Fine."), (3, None, "user", "Hm?")]
    found = repair_conversations(spark.createDataFrame(rows, "conv_id int, turn int, role string, text string"))
    got = [(r.conv_id, r.edit, r.fault, r.turn, r.role) for r in found.orderBy("conv_id", "piece", "step").collect()]
    assert got == [(None, "D", "blank", None, None), (None, "K", None, 1, "user"), (None, "D", "duplicate", 1, None),
                   (None, "K", None, 2, "assistant"), (3, "D", None, None, None)]
    assert found.where("false").count() == 0
    assert repair_conversations(found.select("conv_id", "turn", "role", "text").where("false")).count() == 0
