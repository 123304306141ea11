"""Properties of the stratified split: exact sizes, disjoint cover, independence from
partitioning, coverage after repair."""

import hashlib
import math

from pyspark.sql import functions as F

from lumenstat.operators.split import Cut, holdout_split, mark_holdout, three_way_split


def _rows(n):
    # Made-up ratings with a hot user and a hot film.
    return [(i % 37 if i % 3 else 7, (i * 7) % 53 if i % 5 else 14, float(1 + i % 9) / 2, 1000 + i) for i in range(n)]


def _df(spark, n=3000, parts=4):
    return spark.createDataFrame(_rows(n), "user_id long, movie_id long, rating double, epoch_s long").repartition(parts)


def _text():
    return F.concat_ws("|", *[F.col(c).cast("string") for c in ("user_id", "movie_id", "rating", "epoch_s")])


def test_holds_out_ceil_p_n_per_stratum(spark):
    df = _df(spark)
    marked = mark_holdout(df, Cut("rating", _text(), 0.1, 1), "held").toPandas()
    qs = sorted(set(marked.rating.quantile([0, 0.25, 0.5, 0.75, 1.0], interpolation="linear")))
    strata = marked.rating.apply(lambda v: sum(v > b for b in qs[1:-1]))
    for s, grp in marked.groupby(strata):
        assert grp.held.sum() == math.ceil(len(grp) / 10)


def test_independent_of_partitioning(spark):
    a = holdout_split(_df(spark, parts=1), Cut("rating", _text(), 0.1, 1), ("user_id", "movie_id"))
    b = holdout_split(_df(spark, parts=7), Cut("rating", _text(), 0.1, 1), ("user_id", "movie_id"))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_three_way_is_disjoint_cover_with_coverage(spark):
    df = _df(spark)
    s = three_way_split(df, "rating", _text(), ("user_id", "movie_id"))
    assert s.count() == df.count()
    assert s.drop("split").exceptAll(df).count() == 0
    counts = {r.split: r["count"] for r in s.groupBy("split").count().collect()}
    assert set(counts) == {"train", "test", "validation"}
    train = s.where("split = 'train'")
    for k in ("user_id", "movie_id"):
        unseen = s.where("split = 'test'").join(train.select(k).distinct(), k, "left_anti")
        assert unseen.count() == 0


def test_repair_moves_both_rows_of_an_unseen_user(spark):
    # User 99 has exactly two rows; with p = 1 both are held out and must come back.
    rows = _rows(200) + [(99, 3, 4.0, 1), (99, 3, 4.0, 2)]
    df = spark.createDataFrame(rows, "user_id long, movie_id long, rating double, epoch_s long")
    s = holdout_split(df, Cut("rating", _text(), 1.0, 1), ("user_id", "movie_id"))
    assert {r.split for r in s.where("user_id = 99").collect()} == {"train"}


def test_cut_inside_large_strata_and_repeated_rows(spark, monkeypatch):
    # Buckets are divided down to single hashes; one row makes up a third of the table.
    monkeypatch.setattr("lumenstat.operators.split._ROWS_SORTED", 10)
    df = spark.createDataFrame(_rows(1000) + [(1, 1, 3.0, 5)] * 500, "user_id long, movie_id long, rating double, epoch_s long")
    for seed in range(1, 5):
        marked = mark_holdout(df, Cut("rating", _text(), 0.5, seed), "held").withColumn("text", _text()).toPandas()
        assert len(marked) == 1500
        qs = sorted(set(marked.rating.quantile([0, 0.25, 0.5, 0.75, 1.0])))
        for _, rows in marked.groupby(marked.rating.apply(lambda v: sum(v > b for b in qs[1:-1]))):
            order = sorted((hashlib.md5(f"{seed}:{t}".encode()).hexdigest(), t) for t in rows.text)
            expected = order[:math.ceil(len(rows) / 2)]
            assert sorted(rows.text[rows.held]) == sorted(t for _, t in expected)


def test_rows_are_not_hashed_again_to_filter_them(spark):
    split = holdout_split(_df(spark), Cut("rating", _text(), 0.1, 1), ("user_id", "movie_id"))
    plan = split._jdf.queryExecution().optimizedPlan().toString()
    assert not [line for line in plan.splitlines() if "Filter" in line and "md5(" in line]
