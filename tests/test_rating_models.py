"""Recommendations, cross-validation, factors, classifier, forest and numbering on rows made up for the tests."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from lumenstat.operators.bayes import class_moments, classify
from lumenstat.operators.forest import fit_forest
from lumenstat.operators.recommend import best_unseen, free_places
from lumenstat.sources.text import read_ratings_file


def test_best_unseen_equals_a_full_list_for_each_user(spark):
    rng = random.Random(3)
    scores = {i: rng.choice([0.5, 0.25, 0.1]) + rng.choice([0.0, 3e-7, 6e-7, 0.2]) for i in range(60)}
    offsets = {u: rng.random() for u in range(40)}
    seen = {(u, i) for u in offsets for i in rng.sample(range(70), rng.choice([0, 3, 30, 55]))} | {(1, i) for i in range(60)} | {(99, 1)}
    found = best_unseen(spark.createDataFrame(list(offsets.items()), "user long, offset double"), spark.createDataFrame(list(scores.items()), "item long, score double"),
                        spark.createDataFrame(sorted(seen) * 2, "user long, item long"), k=7)
    expected = set()
    for u, offset in offsets.items():
        free = sorted((-math.floor((offset + s) * 1e6 + 0.5), i) for i, s in scores.items() if (u, i) not in seen)
        expected |= {(u, n + 1, i, round(-p / 1e6, 6)) for n, (p, i) in enumerate(free[:7])}
    assert {(r.user, r.pos, r.item, round(r.predicted, 6)) for r in found.collect()} == expected


def test_equal_scores_are_not_crossed_with_users(spark):
    users = spark.createDataFrame([(u, u / 7) for u in range(20)], "user long, offset double")
    ranked = spark.createDataFrame([(p, 1.0 if p <= 300 else 1.0 - 3e-7) for p in range(1, 601)], "place long, score double")
    had = spark.createDataFrame([(3, [1, 2, 302])], "user long, had array<long>")
    places = free_places(users, ranked, had, 5, 600, 2e-6).groupBy("user").agg(F.sort_array(F.collect_list("place")).alias("p"))
    usual = [1, 2, 3, 4, 5, 301, 302, 303, 304, 305]
    assert {r.user: r.p for r in places.collect()} == {u: [3, 4, 5, 6, 7, 301, 303, 304, 305, 306] if u == 3 else usual for u in range(20)}


def test_classifier_equals_plain_version(spark):
    rng = np.random.default_rng(2)
    label = rng.integers(0, 4, 300)
    x = rng.normal(size=(300, 3)) + label[:, None] * [1, 0, 0.5]
    df = spark.createDataFrame([(f"c{b}", *map(float, v)) for b, v in zip(label, x)] + [(None, 1.0, 1.0, 1.0)], "label string, a double, b double, c double")
    moments = [(np.mean(label == k), x[label == k].mean(0), x[label == k].var(0) + 0.01) for k in range(4)]
    cost = np.array([[((np.log(v) + (row - m) ** 2 / v).sum()) / 2 - np.log(p) for p, m, v in moments] for row in x])
    got = classify(df.where("label is not null"), class_moments(df, "label", "abc"), "abc").collect()
    assert sorted((r.a, r.predicted) for r in got) == sorted((float(row[0]), f"c{k}") for row, k in zip(x, cost.argmin(1)))


def test_forest_takes_unseen_levels(spark):
    rows = [(float(i % 5 == 0) * 3 + i % 2, f"k{i % 5}", float(i % 2)) for i in range(200)]
    forest = fit_forest(spark.createDataFrame(rows, "y double, kind string, x double"), "y", ["kind", "x"], trees=10, depth=4, seed=1)
    new = spark.createDataFrame([("k0", 1.0), ("k1", 0.0), ("new", 1.0)], "kind string, x double")
    got = {r.kind: r.prediction for r in forest.transform(new).collect()}
    assert got["k0"] > 2.5 and got["k1"] < 1 and math.isfinite(got["new"])


def test_ratings_file_sets_bad_lines_aside(spark, tmp_path):
    bad = ["", "1::2::3", "1::2::3::4::5", "x::2::3::4", "1::2::NaN::4", "1::2::3::99999999999999999999", "1:2:3:4"]
    (tmp_path / "ratings.dat").write_text("\n".join(["1::2::3.5::4", " 5::6::::7\r", *bad]) + "\n", encoding="utf-8")
    rows = read_ratings_file(spark, str(tmp_path / "ratings.dat"), str(tmp_path / "rejected"))
    assert sorted(map(tuple, rows.collect())) == [(1, 2, 3.5, 4), (5, 6, None, 7)]
    assert sorted(r.value for r in spark.read.parquet(str(tmp_path / "rejected" / "*")).collect()) == sorted(bad)
