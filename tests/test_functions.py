"""Column helpers and relational operators on small hand-built rows, odd ones included."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lumenstat.functions.dates import parse_mdy
from lumenstat.functions.text import leading_word, lump_values, rescale_score, suffix_year, title_year
from lumenstat.operators import chartdata, profile, relational
from lumenstat.operators.evaluate import best_row
from lumenstat.sources.csv import blanks_to_null
from lumenstat.sources.text import split_fixed


def col_values(df, c):
    """Values of column ``c`` (a name, or a position in ``df``) in row order."""
    return [r[c] for r in df.collect()]


def test_split_fixed_keeps_extra_separators(spark):
    df = spark.createDataFrame([("2::T::a::b",), ("3::x",), ("",)], "line string")
    fields = split_fixed(F.col("line"), "::", 3)
    rows = df.select(*[f.alias(f"f{i}") for i, f in enumerate(fields)]).collect()
    assert [tuple(r) for r in rows] == [("2", "T", "a::b"), ("3", "x", ""), ("", "", "")]


def test_blank_tokens_become_null_but_na_text_stays(spark):
    df = spark.createDataFrame([("",), (" ",), ("NA",), ("  ",)], "v string")
    assert col_values(blanks_to_null(df), "v") == [None, None, "NA", "  "]


def test_leading_word(spark):
    df = spark.createDataFrame([("Sci-Fi",), ("Film-Noir",), ("(no genres listed)",), (None,), ("Été|Drama",)],
                               "g string")
    assert col_values(df.select(leading_word(F.col("g"))), 0) == ["Sci", "Film", "", None, "Été"]


def test_title_year(spark):
    df = spark.createDataFrame([("Heat (1995)",), ("No year",), ("Film (1994/II)",), ("ab",), (None,)], "t string")
    assert col_values(df.select(title_year(F.col("t"))), 0) == [1995, None, None, None, None]


def test_suffix_year(spark):
    df = spark.createDataFrame([("2014",), ("March 2010",), ("2013/2014",), ("2009-2010",), ("13/14 crop",),
                                ("2014f",), ("2014d",)], "h string")
    assert col_values(df.select(suffix_year(F.col("h"))), 0) == [2014.0, 2010.0, None, -2010.0, None, None, None]


def test_parse_mdy(spark):
    df = spark.createDataFrame([("April 4th, 2015",), ("August 21st, 2012\n",), ("junk",), ("march 3rd, 2011",)],
                               "d string")
    assert col_values(df.select(parse_mdy(F.col("d"))), 0) == [
        dt.date(2015, 4, 4), dt.date(2012, 8, 21), None, dt.date(2011, 3, 3)]


def test_rescale_score_truncates(spark):
    df = spark.createDataFrame([("8.3",), ("8.37",), ("tbd",), (None,), ("Infinity",), ("NaN",), ("1e12",), ("8.3d",), (" 9 ",)],
                               "s string")
    assert col_values(df.select(rescale_score(F.col("s"))), 0) == [83, 83, None, None, None, None, None, None, 90]


def test_lump_values(spark):
    df = spark.createDataFrame([("E",), ("AO",), (None,)], "r string")
    assert col_values(df.select(lump_values(F.col("r"), ["E", "E10+", "M", "T"])), 0) == ["E", "Other", "Other"]


def test_convert_units_is_idempotent(spark):
    df = spark.createDataFrame([(1000.0, "ft"), (1000.0, "m"), (None, "ft")], "a double, u string")
    once = relational.convert_units(df, ["a"], "u", "ft", "m", 0.3048)
    twice = relational.convert_units(once, ["a"], "u", "ft", "m", 0.3048)
    rows = [tuple(r) for r in twice.collect()]
    assert rows[0][0] == pytest.approx(304.8) and rows[0][1] == "m"
    assert rows[1] == (1000.0, "m") and rows[2] == (None, "m")


def test_null_keys_match_in_keep_seen_not_in_lookups(spark):
    left = spark.createDataFrame([(1, None), (2, "a"), (3, "b")], "id int, k string")
    right = spark.createDataFrame([(None,), ("a",)], "k string")
    assert sorted(col_values(relational.keep_seen(left, right, ["k"]), "id")) == [1, 2]
    joined = left.join(right.withColumn("hit", F.lit(1)), "k", "left")
    assert sorted(r.id for r in joined.where("hit = 1").collect()) == [2]


def test_rows_not_in_keeps_left_repeats(spark):
    left = spark.createDataFrame([("a",), ("a",), ("b",), ("b",), (None,)], "v string")
    right = spark.createDataFrame([("a",), (None,)], "v string")
    assert col_values(relational.rows_not_in(left, right), "v") == ["b", "b"]


def test_distinct_counts_count_null_once(spark):
    df = spark.createDataFrame([(1,), (2,), (4,), (8,), (None,), (None,)], "v int")
    prof = profile.cardinality_profile(df).collect()
    assert prof[0]["n_distinct"] == 5


def test_six_number_summary_type7(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (4.0,), (8.0,)], "v double")
    r = profile.six_number_summary(df, "v").first()
    assert (r.q1, r.median, r.q3, r.mean) == (1.75, 3.0, 5.0, 3.75)


def test_pearson_of_constant_is_null(spark):
    df = spark.createDataFrame([(1.0, 2.0), (1.0, 3.0), (1.0, 5.0)], "a double, b double")
    assert df.agg(profile.pearson(F.col("a"), F.col("b"))).first()[0] is None


def test_top_groups_keep_ties(spark):
    df = spark.createDataFrame([("a", 9.0), ("b", 7.0), ("c", 7.0), ("d", 1.0)], "k string, v double")
    assert sorted(col_values(relational.top_groups(df, "k", "v", 2), "k")) == ["a", "b", "c"]


def test_best_row_takes_first_on_ties(spark):
    df = spark.createDataFrame([(1.0, 0.5), (2.0, 0.5), (3.0, 0.7), (4.0, None)], "lam double, rmse double")
    assert best_row(df, "rmse", "lam").first()["lam"] == 1.0


def test_box_stats_whiskers_and_outliers(spark):
    df = spark.createDataFrame([("g", float(v)) for v in (1, 2, 3, 4, 100)], "g string, v double")
    r = chartdata.box_stats(df, "v", ["g"]).first()
    assert (r.q1, r.median, r.q3, r.lower, r.upper, r.n_outliers) == (2.0, 3.0, 4.0, 1.0, 4.0, 1)


def test_histogram_counts_add_up_and_keep_empty_bins(spark):
    vals = [0.5, 1.0, 1.0, 5.0, None]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    h = chartdata.histogram(df, "x", 10).orderBy("bin").collect()
    assert sum(r.n for r in h) == 4
    assert [r.bin for r in h] == list(range(len(h)))
    assert any(r.n == 0 for r in h)


def test_histogram_of_constant_is_one_bin(spark):
    df = spark.createDataFrame([(2.0,), (2.0,)], "x double")
    h = chartdata.histogram(df, "x", 30).collect()
    assert len(h) == 1 and h[0].n == 2


def test_odd_scores_do_not_stop_the_games_study(spark, tmp_path):
    from lumenstat.plans.games import games_ingest

    # Made-up sales rows; only the first and the last have a usable score.
    scores = ["8.3", "Infinity", "1e12", "8.3d", "tbd", "7"]
    rows = [(i, "game", "PS2", "2001", "Action", "P", 1.0, 1.0, 1.0, 1.0, 4.0, 80, 10, s, 10, "D", "E") for i, s in enumerate(scores)]
    spark.createDataFrame(rows, "game_row long, name string, platform string, year_of_release string, genre string, "
                          "publisher string, na_sales double, eu_sales double, jp_sales double, other_sales double, "
                          "global_sales double, critic_score int, critic_count int, user_score string, user_count int, "
                          "developer string, rating string").write.parquet(str(tmp_path / "game_rows.parquet"))
    assert sorted((r.game_row, r.user_score) for r in games_ingest(spark, str(tmp_path)).collect()) == [(0, 83), (5, 70)]
