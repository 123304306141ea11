"""Every query with reference SQL returns the same rows as DuckDB running that SQL."""

import os

import duckdb
import pytest

from frames import diff_frames
from lumenstat.plans import coffee, games, ratings
from lumenstat.plans.reference_sql import reference_queries

TABLES = ("movie_ratings", "film_lines", "game_rows", "coffee_grades")
SQL = reference_queries()


def _query(name):
    if name == "predict_effects":
        return ratings.predict_effects_table
    for mod in (ratings, games, coffee):
        if hasattr(mod, name):
            return getattr(mod, name)
    raise KeyError(name)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def source(request, data_root):
    path = os.path.join(data_root, request.param)
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}/{t}.parquet')")
    return path, con


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, source, name):
    path, con = source
    expected = con.execute(SQL[name]).df()
    got = _query(name)(spark, path).toPandas()
    assert list(got.columns) == [c for c in got.columns if c in expected.columns]
    problems = diff_frames(got, expected)
    assert not problems, "\n".join(problems)
