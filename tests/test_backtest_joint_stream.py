"""Backtest, joint effects, choice of factors and current values against plain versions, on rows made up for the tests."""

import random

import numpy as np
import pytest
from lumenstat.operators.backtest import backtest
from lumenstat.operators.selection import forward_selection
from lumenstat.streaming.latest import follow_latest


def some_ratings(n=500, seed=7):
    rng = random.Random(seed)
    return [(rng.choice([None, *range(9)]), rng.choice([None, *range(20)]), rng.choice([1.0, 2.5, 4.0, 5.0]), rng.choice([2001, 2002, 2004, 2009])) for _ in range(n)]


def test_backtest_equals_separate_fits(spark):
    rows = some_ratings(120)
    found = {r.year: tuple(r)[1:] for r in backtest(spark.createDataFrame(rows, "film int, user int, y double, year int"), "y", ("film", "user"), "year").collect()}
    assert sorted(found) == [2002, 2004, 2009]
    for year, got in found.items():
        past, now = [r for r in rows if r[3] < year], [r for r in rows if r[3] == year]
        mu = np.mean([r[2] for r in past])
        film = {f: np.mean([r[2] - mu for r in past if r[0] == f]) for f in {r[0] for r in past} - {None}}
        # A film without an effect leaves its row out of the user's.
        user = {u: [r[2] - mu - film[r[0]] for r in past if r[1] == u and r[0] in film] for u in {r[1] for r in past} - {None}}
        user = {u: np.mean(v) for u, v in user.items() if v}
        effects = [film[f] + user[u] if f in film and u in user else None for f, u, *_ in now]
        rmse = lambda guess: np.sqrt(np.mean([(r[2] - mu - g) ** 2 for r, g in zip(now, guess)]))
        assert got == (len(past), len(now), sum(e is not None for e in effects), pytest.approx(rmse([0] * len(now))), pytest.approx(rmse([e or 0 for e in effects])))


def test_backtest_without_a_past(spark):
    df = spark.createDataFrame([(1, 1, 3.0, 2001)], "film int, user int, y double, year int")
    assert backtest(df, "y", ("film", "user"), "year").count() == backtest(df.where("false"), "y", ("film", "user"), "year").count() == 0


def test_forward_selection_equals_trying_all(spark):
    rows = [(f, u, y + (f or 0) / 4, y > 2, "train" if i % 3 else ("test", "validation")[i % 2]) for i, (f, u, y, _) in enumerate(some_ratings(240))]
    df = spark.createDataFrame(rows, "film int, user int, y double, high boolean, split string")
    names, train = ("film", "user", "high", "again"), [r for r in rows if r[4] == "train"]
    df = df.selectExpr("*", "high as again")  # ties with the column it repeats
    value = lambda r, k: r[{"film": 0, "user": 1}.get(k, 3)]
    mu, chosen, expected = np.mean([r[2] for r in train]), {}, []
    for step in range(1, 5):
        tried = {}
        for k in [n for n in names if n not in chosen]:
            rest = {}
            for r in train:
                rest.setdefault(value(r, k), []).append(r[2] - mu - sum(e[value(r, c)] for c, e in chosen.items()))
            effects = chosen | {k: {v: np.mean(x) for v, x in rest.items()}}
            known = lambda r: all(value(r, c) is not None and value(r, c) in e for c, e in effects.items())
            guess = lambda r: mu + (sum(e[value(r, c)] for c, e in effects.items()) if known(r) else 0)
            tried[k] = {s: np.sqrt(np.mean([(r[2] - guess(r)) ** 2 for r in rows if r[4] == s])) for s in ("test", "validation")}, effects
        best = min(tried, key=lambda k: round(tried[k][0]["test"], 9))
        chosen = tried[best][1]
        expected.append((step, best, pytest.approx(tried[best][0])))
    assert forward_selection(df.where("split = 'train'"), df.where("split != 'train'"), "y", names, "test") == expected


def test_stream_goes_on_and_ignores_order_and_repeats(spark, tmp_path):
    rows = [(f, u, y, at) for f, u, y, at in some_ratings(200)] + [(1, 1, None, 2020)]
    source, schema = str(tmp_path / "ratings"), "film int, user int, y double, at int"
    add = lambda part: spark.createDataFrame(part, schema).write.mode("append").parquet(source)

    def current(folder):
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 3).parquet(source)
        return {(r.film, r.user): (tuple(r.latest), tuple(r.first), r.n) for r in follow_latest(stream, ("film", "user"), "y", "at", str(tmp_path / folder)).collect()}

    def expected(rows):
        given = {}
        for f, u, y, at in rows:
            if y is not None:
                given.setdefault((f, u), set()).add((at, y))
        return {k: (max(v), min(v), len(v)) for k, v in given.items()}

    add([(None, None, None, 1)])
    assert current("table") == {}
    add(rows[100:])
    assert current("table") == expected(rows[100:]) == current("table")
    add(rows[:120])
    assert current("table") == expected(rows) == current("other")


def test_stream_keeps_no_past_rows_in_memory(spark, tmp_path):
    spark.createDataFrame([(1, 1, 3.0, 5)] * 3, "film int, user int, y double, at int").write.parquet(str(tmp_path / "ratings"))
    stream = spark.readStream.schema("film int, user int, y double, at int").parquet(str(tmp_path / "ratings"))
    assert [r.n for r in follow_latest(stream, ("film", "user"), "y", "at", str(tmp_path / "table")).collect()] == [1]
    assert (tmp_path / "table" / "position").exists() and not (tmp_path / "table" / "position" / "state").exists()
