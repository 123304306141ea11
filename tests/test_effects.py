"""The additive-effects model on a worked example and its penalty grid against separate fits."""

import pytest
from pyspark.sql import functions as F

from lumenstat.operators import effects
from lumenstat.operators.effects import LAMBDA_GRID, effect_rows, fit_effects, predict_effects, score_models

TRAIN = [(1, 10, 5.0), (1, 20, 3.0), (2, 10, 4.0), (3, 20, 2.0)]
TEST = [(2, 20, 2.5), (3, 10, 4.0), (9, 10, 4.5)]
SCHEMA = "user_id long, movie_id long, rating double"


@pytest.fixture
def frames(spark):
    return spark.createDataFrame(TRAIN, SCHEMA), spark.createDataFrame(TEST, SCHEMA)


@pytest.mark.parametrize("lam, items, users, preds, rmse", [
    (0.0, {10: 1.0, 20: -1.0}, {1: 0.5, 2: -0.5, 3: -0.5}, [2.0, 4.0, 3.5], 0.645497),
    (2.0, {10: 0.5, 20: -0.5}, {1: 0.25, 2: 0.0, 3: -1 / 3}, [3.0, 11 / 3, 3.5], 0.673575),
])
def test_worked_model(frames, lam, items, users, preds, rmse):
    train, test = frames
    m = fit_effects(train, "rating", ["movie_id", "user_id"], lams=(lam,))
    assert m.mu == 3.5
    eff = {(r.factor, r.key): r.effect for r in effect_rows(m).collect()}
    for k, v in items.items():
        assert eff[("movie_id", k)] == pytest.approx(v)
    for k, v in users.items():
        assert eff[("user_id", k)] == pytest.approx(v)
    got = predict_effects(m, test).orderBy("user_id").collect()
    assert [r.prediction for r in got] == pytest.approx(preds)
    assert [r.fallback for r in got] == [False, False, True]
    s = score_models(test, {"m": m}, "rating").first()
    assert s.rmse == pytest.approx(rmse, abs=1e-6)


def test_grid_rows_equal_separate_fits(spark, frames):
    train, test = frames
    grid = fit_effects(train, "rating", ["movie_id", "user_id"], lams=LAMBDA_GRID)
    curve = {r.lam: r.rmse for r in score_models(test, {"g": grid}, "rating").collect()}
    for lam in (0.0, 0.25, 3.0, 10.0):
        single = fit_effects(train, "rating", ["movie_id", "user_id"], lams=(lam,))
        assert curve[lam] == pytest.approx(score_models(test, {"s": single}, "rating").first().rmse)


def test_null_key_never_matches_unless_null_safe(spark):
    train = spark.createDataFrame([(None, 5.0), (None, 4.0), ("a", 0.0)], "k string, rating double")
    test = spark.createDataFrame([(None, 5.0)], "k string, rating double")
    plain = predict_effects(fit_effects(train, "rating", ["k"]), test).first()
    safe = predict_effects(fit_effects(train, "rating", ["k"], null_safe=[True]), test).first()
    assert plain.fallback and plain.prediction == pytest.approx(3.0)
    assert not safe.fallback and safe.prediction == pytest.approx(4.5)


def test_at_selects_one_grid_position(spark, frames):
    train, _ = frames
    grid = fit_effects(train, "rating", ["movie_id"], lams=(0.0, 2.0))
    at2 = effect_rows(grid.at(1)).where(F.col("key") == 10).first().effect
    assert at2 == pytest.approx(0.5)


def test_one_grid_position_predicts_like_a_single_fit(frames):
    train, test = frames
    grid = fit_effects(train, "rating", ["movie_id", "user_id"], lams=(0.0, 2.0))
    assert grid.factors[0].table.columns == ["movie_id", "n", "total", "effect"]
    single = fit_effects(train, "rating", ["movie_id", "user_id"], lams=(2.0,))
    guesses = lambda model: [r.prediction for r in predict_effects(model, test).orderBy("user_id").collect()]
    assert guesses(grid.at(1)) == pytest.approx(guesses(single))


def test_wide_effects_do_not_travel(spark, frames, monkeypatch):
    # With every table too large to broadcast, rows still meet the effects of a whole grid last.
    monkeypatch.setattr("lumenstat.operators.effects._SMALL", 0)
    train, test = frames
    grid = fit_effects(train, "rating", ["movie_id", "user_id"], lams=LAMBDA_GRID)
    models = {"grid": grid, "film": fit_effects(train, "rating", ["movie_id"]), "user": fit_effects(train, "rating", ["user_id"])}
    read = []
    join = effects._join_factor
    monkeypatch.setattr(effects, "_join_factor", lambda df, f, alias: (read.append((f.key, f.width)), join(df, f, alias))[1])
    scores = score_models(test, models, "rating").where("lam = 0").collect()
    assert read == [("movie_id", 2), ("movie_id", 2), ("user_id", 2), ("user_id", 41)]
    assert {r.model: r.rmse for r in scores}["grid"] == pytest.approx(0.645497)


def test_small_tables_are_broadcast_whatever_their_width(spark, frames):
    train, test = frames
    grid = fit_effects(train, "rating", ["movie_id", "user_id"], lams=LAMBDA_GRID)
    assert [f.levels for f in grid.factors] == [2, 3]
    plan = score_models(test, {"grid": grid}, "rating")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("strategy=broadcast") == 2
