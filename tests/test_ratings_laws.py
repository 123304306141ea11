"""What the ratings study's tables must have in common with each other."""

import os

import numpy as np
import pytest

from lumenstat.plans import ratings


@pytest.fixture(scope="module")
def source(data_root):
    return os.path.join(data_root, "odd")


def test_tuning_curve_has_the_tuned_and_the_plain_model(spark, source):
    curve = ratings.ratings_sweep_three_factors(spark, source).toPandas()
    board = ratings.ratings_effects_leaderboard(spark, source).toPandas().set_index("seq")
    assert list(curve.lam) == [i / 4 for i in range(41)]
    best = curve.sort_values(["rmse", "lam"]).iloc[0]
    assert (best.lam, best.rmse) == pytest.approx((board.lam[15], board.rmse[15]))
    assert curve.rmse[0] == pytest.approx(board.rmse[11])


def test_years_add_up_to_the_validation_score(spark, source):
    years = ratings.ratings_validation_by_year(spark, source).toPandas()
    compared = ratings.ratings_split_compare(spark, source).toPandas().set_index("seq")
    for seq, column in ((2, "rmse_film"), (11, "rmse_film_user_genre"), (15, "rmse_tuned")):
        assert np.sqrt(np.average(years[column] ** 2, weights=years.n)) == pytest.approx(compared.validation_rmse[seq])


def test_film_features_are_derived_once_for_each_film(spark):
    rated = spark.createDataFrame([(1, 7, 4.0, 0), (2, 7, None, 86400 * 366), (2, 8, 3.0, 0)], "user_id long, movie_id long, rating double, epoch_s long")
    films = spark.createDataFrame([(7, "Made Up (1999)", "Sci-Fi|Drama")], "movie_id long, title string, genres string")
    enriched = ratings.enrich_ratings(rated, films)
    got = {(r.user_id, r.movie_id): (r.pri_genre, r.release_year, r.rating_year, r.movie_age_yr) for r in enriched.collect()}
    assert got == {(1, 7): ("Sci", 1999, 1970, 20), (2, 7): ("Sci", 1999, 1971, 20), (2, 8): (None, None, 1970, None)}
    above_join = enriched._jdf.queryExecution().optimizedPlan().toString().split("Join")[0]
    assert "regexp_extract" not in above_join
