"""The ratings study: predict film ratings from film, user, genre and age effects.

Inputs are a ratings table ``(user_id, movie_id, rating, epoch_s)`` and the raw film
catalog, one ``movie_id::Title (YYYY)::Genre|Genre`` line per row. Every public function
takes ``(spark, source_dir)`` and returns a DataFrame; intermediate tables (the enriched
ratings, the splits, the model scores) are persisted below ``spark.checkpoint.dir`` and
keyed by the exact input files, so a restarted job resumes instead of redrawing.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lumenstat.functions.dates import age_in_years, epoch_timestamp, epoch_utc_date
from lumenstat.functions.text import leading_word, signed_integer_text, strip_outer, title_year
from lumenstat.operators import chartdata, profile
from lumenstat.operators.backtest import backtest
from lumenstat.operators.effects import (LAMBDA_GRID, EffectsModel, add_factor, effect_rows, fit_effects,
                                         predict_effects, score_models, train_mean)
from lumenstat.operators.evaluate import best_row, flag_best
from lumenstat.operators.factors import fit_factors
from lumenstat.operators.joint import joint_effects
from lumenstat.operators.recommend import best_unseen
from lumenstat.operators.selection import forward_selection
from lumenstat.operators.split import Cut, holdout_split, three_way_split
from lumenstat.operators.validation import cross_validate
from lumenstat.session import digest, table_path, work_dir
from lumenstat.sources.artifacts import archive_and_verify, save_artifacts
from lumenstat.sources.persist import persisted, published, source_fingerprint, stored
from lumenstat.sources.tables import stream_table
from lumenstat.sources.text import split_fixed
from lumenstat.streaming.latest import follow_latest

RATING_COLS = ("user_id", "movie_id", "rating", "epoch_s")
ENRICHED_COLS = ("user_id", "movie_id", "rating", "epoch_s", "title", "genres", "pri_genre", "release_year",
                 "ts", "rating_date", "rating_year", "rating_age_yr", "movie_age_yr")
AS_OF_YEAR = 2019

# The fifteen models of the leaderboard: factors in fitting order; the last three are tuned.
MODEL_NAMES = {
    1: "mean", 2: "movie", 3: "user", 4: "primary genre", 5: "genres", 6: "movie age", 7: "rating age",
    8: "movie + user", 9: "movie + primary genre", 10: "movie + user + primary genre",
    11: "movie + user + genres", 12: "movie + user + movie age",
    13: "regularised movie", 14: "regularised movie + user", 15: "regularised movie + user + genres",
}
VALIDATED = (2, 11, 15)


def row_text() -> Column:
    """``user_id|movie_id|rating|epoch_s`` in default text forms: the tie-free order key of a rating."""
    return F.concat_ws("|", *[F.col(c).cast("string") for c in RATING_COLS])


# ---------------------------------------------------------------- catalog and enrichment

def parse_catalog_lines(lines: DataFrame) -> DataFrame:
    """One row per catalog line: ``line_no, movie_id, id_text, title, genres, genre_list``.

    The line is stripped of outer white space and split at its first two ``::``; the third
    field keeps any further ``::``. ``movie_id`` is null unless field one is a signed integer.
    """
    id_text, title, genres = split_fixed(strip_outer(F.col("line")), "::", 3)
    return lines.select(
        "line_no", signed_integer_text(id_text).alias("movie_id"), id_text.alias("id_text"),
        title.alias("title"), genres.alias("genres"), F.split(genres, r"\|").alias("genre_list"))


def catalog_entries(parsed: DataFrame) -> DataFrame:
    """One entry per movie_id, the smallest line_no winning, fields trimmed."""
    valid = parsed.where(F.col("movie_id").isNotNull())
    best = valid.groupBy("movie_id").agg(F.min_by(F.struct("title", "genres"), F.col("line_no")).alias("e"))
    return best.select("movie_id", strip_outer(F.col("e.title")).alias("title"),
                       strip_outer(F.col("e.genres")).alias("genres"))


def enrich_ratings(ratings: DataFrame, catalog: DataFrame, as_of_year: int = AS_OF_YEAR) -> DataFrame:
    """Attach title and genres to every rating and derive the genre, year and age features.

    What follows from the film alone is derived once for each film, not for each rating. Further columns of
    ``ratings``, such as the split of each row, come last.
    """
    films = catalog.select("movie_id", "title", "genres", leading_word(F.col("genres")).alias("pri_genre"),
                           title_year(F.col("title")).alias("release_year"))
    joined = ratings.join(films, "movie_id", "left")
    date = epoch_utc_date(F.col("epoch_s"))
    out = joined.select(
        "user_id", "movie_id", "rating", "epoch_s", "title", "genres", "pri_genre", "release_year",
        epoch_timestamp(F.col("epoch_s")).alias("ts"),
        date.alias("rating_date"),
        F.year(date).alias("rating_year"),
        *[c for c in ratings.columns if c not in RATING_COLS])
    return out.withColumns({
        "rating_age_yr": age_in_years(F.col("rating_year"), as_of_year),
        "movie_age_yr": age_in_years(F.col("release_year"), as_of_year)})


class RatingsStudy:
    """Shared, persisted stages of the ratings study over one source folder."""

    def __init__(self, spark: SparkSession, source_dir: str, as_of_year: int = AS_OF_YEAR, p: float = 0.1):
        self.spark, self.source_dir, self.as_of_year, self.p = spark, source_dir, as_of_year, p

    def _path(self, name: str, *params) -> str:
        return work_dir(self.spark, "ratings", f"{name}-{digest(self.fingerprint, self.as_of_year, self.p, *params)}")

    @cached_property
    def fingerprint(self):
        return source_fingerprint(self.spark, [table_path(self.source_dir, "movie_ratings"),
                                               table_path(self.source_dir, "film_lines")])

    @property
    def ratings(self) -> DataFrame:
        return self.spark.read.parquet(table_path(self.source_dir, "movie_ratings"))

    @property
    def lines(self) -> DataFrame:
        return self.spark.read.parquet(table_path(self.source_dir, "film_lines"))

    @property
    def parsed_catalog(self) -> DataFrame:
        return parse_catalog_lines(self.lines)

    def write_enriched(self) -> DataFrame:
        """Write new versions of the enriched ratings and of the quarantined catalog lines."""
        published(self.parsed_catalog.where(F.col("movie_id").isNull()), self._path("quarantine"))
        return published(self.with_features(self.ratings), self._path("enriched"))

    @cached_property
    def enriched(self) -> DataFrame:
        return persisted(self.spark, self._path("enriched"), lambda: self.with_features(self.ratings))

    @property
    def rated(self) -> DataFrame:
        return self.enriched.where(F.col("rating").isNotNull())

    def with_features(self, ratings: DataFrame) -> DataFrame:
        return enrich_ratings(ratings, catalog_entries(self.parsed_catalog), self.as_of_year)

    @property
    def to_split(self) -> DataFrame:
        return self.ratings.where(F.col("rating").isNotNull()).select(*RATING_COLS)

    @cached_property
    def holdout(self) -> DataFrame:
        """90/10 stratified hold-out with coverage repair; ``split`` is train or test."""
        return persisted(self.spark, self._path("holdout"), lambda: holdout_split(
            self.to_split, Cut("rating", row_text(), self.p, 1), ("user_id", "movie_id")), ("split",))

    @cached_property
    def three_way(self) -> DataFrame:
        """About 81/9/10 train, test and validation, each cut repaired for coverage."""
        return persisted(self.spark, self._path("split3"), lambda: three_way_split(
            self.to_split, "rating", row_text(), ("user_id", "movie_id"), self.p), ("split",))

    @cached_property
    def three_way_features(self) -> DataFrame:
        """The three-way split with the features that models use, written once for all of them."""
        return persisted(self.spark, self._path("split3-features"),
                         lambda: self.with_features(self.three_way).drop("title", "ts"), ("split",))

    def part(self, split: DataFrame, name: str) -> DataFrame:
        return split.where(F.col("split") == name)

    # ------------------------------------------------------------ the fifteen models

    def fifteen_models(self, train: DataFrame) -> tuple[dict[int, EffectsModel], dict[int, EffectsModel]]:
        """Fixed models 1-12 and the penalty-grid fits behind 13-15, sharing fitted prefixes."""
        mu = train_mean(train, "rating")
        base = EffectsModel("rating", mu, (0.0,))
        grid = EffectsModel("rating", mu, LAMBDA_GRID)
        g1 = add_factor(grid, train, "movie_id")
        g2 = add_factor(g1, train, "user_id")
        g3 = add_factor(g2, train, "genres")
        m = {1: base, 2: g1.at(0)}
        for seq, key in ((3, "user_id"), (4, "pri_genre"), (5, "genres"), (6, "movie_age_yr"), (7, "rating_age_yr")):
            m[seq] = add_factor(base, train, key)
        m[8] = g2.at(0)
        m[9] = add_factor(m[2], train, "pri_genre")
        m[10] = m[8].plus(m[9].factors[-1])
        m[11] = g3.at(0)
        m[12] = add_factor(m[8], train, "movie_age_yr", null_safe=True)
        return m, {13: g1, 14: g2, 15: g3}

    @cached_property
    def scores(self) -> DataFrame:
        """Long score table ``(split, model, lam_index, lam, rmse, n, n_fallback)`` over test and
        validation, every model and grid value scored in a single pass."""
        def build():
            split = self.three_way_features
            train = self.part(split, "train")
            fixed, grids = self.fifteen_models(train)
            models = {str(k): v for k, v in {**fixed, **grids}.items()}
            scored = split.where(F.col("split").isin("test", "validation"))
            return score_models(scored, models, "rating", by=("split",))
        return persisted(self.spark, self._path("scores"), build)

    @cached_property
    def model_scores(self) -> DataFrame:
        """One row per (seq, split) with the RMSE of that model; tuned models at the lambda
        with least test RMSE (smallest lambda on ties)."""
        s = self.scores.withColumn("seq", F.col("model").cast("int"))
        test = s.where(F.col("split") == "test")
        tuned = best_row(test.where(F.col("seq") >= 13), "rmse", "lam_index", ("seq",)).select(
            "seq", F.col("lam_index").alias("best_index"))
        chosen = (s.join(tuned, "seq", "left")
                  .where(F.col("best_index").isNull() | (F.col("lam_index") == F.col("best_index"))))
        return chosen.select("seq", "split", "rmse", F.when(F.col("seq") == 1, F.lit(None).cast("double"))
                             .otherwise(F.col("lam")).alias("lam"))


# ---------------------------------------------------------------- query functions

def film_catalog_parse(spark: SparkSession, source_dir: str) -> DataFrame:
    return parse_catalog_lines(RatingsStudy(spark, source_dir).lines)


def ratings_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    return RatingsStudy(spark, source_dir).write_enriched().select(*ENRICHED_COLS)


def ratings_null_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return profile.null_audit(RatingsStudy(spark, source_dir).enriched.select(*ENRICHED_COLS))


def ratings_holdout_split(spark: SparkSession, source_dir: str) -> DataFrame:
    return RatingsStudy(spark, source_dir).holdout.select(*RATING_COLS, "split")


def ratings_three_way_split(spark: SparkSession, source_dir: str) -> DataFrame:
    return RatingsStudy(spark, source_dir).three_way.select(*RATING_COLS, "split")


def _holdout_parts(spark, source_dir):
    st = RatingsStudy(spark, source_dir)
    return st, st.part(st.holdout, "train"), st.part(st.holdout, "test")


def _holdout_features(spark, source_dir):
    """Train and test rows of the hold-out with the features of every rating."""
    st, train, test = _holdout_parts(spark, source_dir)
    return st.with_features(train), st.with_features(test)


def mean_baseline_rmse(spark: SparkSession, source_dir: str) -> DataFrame:
    _, train, test = _holdout_parts(spark, source_dir)
    mu = train.agg(F.avg("rating").alias("mu"))
    d = F.col("rating") - F.col("mu")
    return (test.crossJoin(F.broadcast(mu))
            .groupBy("mu").agg(F.sqrt(F.avg(d * d)).alias("rmse"), F.count(F.lit(1)).alias("n"))
            .select("mu", "rmse", "n"))


def ratings_item_user_slice(spark: SparkSession, source_dir: str) -> DataFrame:
    """The minimum question: how much better than the mean do film plus user effects predict?"""
    _, train, test = _holdout_parts(spark, source_dir)
    mean = fit_effects(train, "rating", [])
    item_user = fit_effects(train, "rating", ["movie_id", "user_id"], mu=mean.mu)
    s = score_models(test, {"1": mean, "2": item_user}, "rating")
    return s.select(F.col("model").cast("int").alias("seq"),
                    F.when(F.col("model") == "1", "mean").otherwise("item + user").alias("model"),
                    "rmse", F.col("n").cast("long").alias("n"))


def film_effects(spark: SparkSession, source_dir: str) -> DataFrame:
    _, train, _ = _holdout_parts(spark, source_dir)
    m = fit_effects(train, "rating", ["movie_id"])
    return effect_rows(m).select(F.col("key").alias("movie_id"), "n", "effect")


def user_effects_after_film(spark: SparkSession, source_dir: str) -> DataFrame:
    _, train, _ = _holdout_parts(spark, source_dir)
    m = fit_effects(train, "rating", ["movie_id", "user_id"])
    return effect_rows(m).where(F.col("factor") == "user_id").select(F.col("key").alias("user_id"), "n", "effect")


def regularized_effects(spark: SparkSession, source_dir: str, lam: float = 3.0) -> DataFrame:
    _, train, _ = _holdout_parts(spark, source_dir)
    return effect_rows(fit_effects(train, "rating", ["movie_id", "user_id"], lams=(lam,)))


def predict_effects_table(spark: SparkSession, source_dir: str) -> DataFrame:
    _, train, test = _holdout_parts(spark, source_dir)
    m = fit_effects(train, "rating", ["movie_id", "user_id"])
    return predict_effects(m, test.select(*RATING_COLS))


def _sweep(train: DataFrame, test: DataFrame) -> tuple[EffectsModel, DataFrame]:
    g = fit_effects(train, "rating", ["movie_id", "user_id"], lams=LAMBDA_GRID)
    return g, score_models(test, {"sweep": g}, "rating")


def lambda_sweep(spark: SparkSession, source_dir: str) -> DataFrame:
    _, train, test = _holdout_parts(spark, source_dir)
    _, curve = _sweep(train, test)
    return curve.select("lam", "rmse", F.col("n").cast("long").alias("n"))


def tune_effects(spark: SparkSession, source_dir: str) -> DataFrame:
    _, train, test = _holdout_parts(spark, source_dir)
    g, curve = _sweep(train, test)
    best = best_row(curve, "rmse", "lam").first()
    effects = effect_rows(g.at(best["lam_index"]))
    return effects.withColumns({"best_lam": F.lit(float(best["lam"])), "best_rmse": F.lit(float(best["rmse"]))})


def genre_effects_chain(spark: SparkSession, source_dir: str) -> DataFrame:
    train, test = _holdout_features(spark, source_dir)
    m = fit_effects(train, "rating", ["movie_id", "user_id", "genres"])
    effects = effect_rows(m, key_type="string")
    s = score_models(test, {"chain": m}, "rating")
    return effects.unionByName(s.select(F.lit("rmse").alias("factor"), F.lit(None).cast("string").alias("key"),
                                        F.col("n").cast("long").alias("n"), F.col("rmse").alias("effect")))


def rmse_by_group(spark: SparkSession, source_dir: str) -> DataFrame:
    train, test = _holdout_features(spark, source_dir)
    m = fit_effects(train, "rating", ["movie_id", "user_id"])
    pred = predict_effects(m, test.select(*RATING_COLS, "rating_year"))
    ok = F.col("rating").isNotNull() & F.col("prediction").isNotNull()
    d = F.col("rating") - F.col("prediction")
    return pred.groupBy("rating_year").agg(
        F.count_if(ok).alias("n"), F.count_if(~ok).alias("n_missing"),
        F.count_if(F.col("fallback")).alias("n_fallback"),
        F.sqrt(F.try_divide(F.sum(F.when(ok, d * d)), F.count_if(ok))).alias("rmse"))


def ratings_effects_leaderboard(spark: SparkSession, source_dir: str) -> DataFrame:
    st = RatingsStudy(spark, source_dir)
    return (st.model_scores.where(F.col("split") == "test")
            .select(F.col("seq").cast("int").alias("seq"), "rmse", "lam"))


def ratings_split_compare(spark: SparkSession, source_dir: str) -> DataFrame:
    st = RatingsStudy(spark, source_dir)
    s = st.model_scores
    test = s.where(F.col("split") == "test").select("seq", F.col("rmse").alias("test_rmse"))
    val = (s.where((F.col("split") == "validation") & F.col("seq").isin(*VALIDATED))
           .select("seq", F.col("rmse").alias("validation_rmse")))
    t = flag_best(test.join(val, "seq", "left"), "test_rmse", "seq", out="best_test")
    t = flag_best(t, "validation_rmse", "seq", out="best_validation")
    return t.select(F.col("seq").cast("int").alias("seq"), "test_rmse", "validation_rmse", "best_test",
                    "best_validation")


def effects_leaderboard_best(spark: SparkSession, source_dir: str) -> DataFrame:
    cmp = ratings_split_compare(spark, source_dir)
    long = cmp.select("seq", F.inline(F.array(
        F.struct(F.lit("test").alias("split"), F.col("test_rmse").alias("rmse")),
        F.struct(F.lit("validation").alias("split"), F.col("validation_rmse").alias("rmse")))))
    return best_row(long, "rmse", "seq", ("split",)).select("split", "seq", "rmse")


def rating_histogram_annotated(spark: SparkSession, source_dir: str, bins: int = 10) -> DataFrame:
    _, train, _ = _holdout_parts(spark, source_dir)
    return chartdata.annotated_histogram(train, "rating", bins)


def _mean_histogram(train: DataFrame, key: str, bins: int, min_count: int) -> DataFrame:
    means = (train.groupBy(key).agg(F.avg("rating").alias("mean"), F.count(F.lit(1)).alias("cnt"))
             .where(F.col("cnt") >= min_count))
    return chartdata.histogram(means, "mean", bins)


def film_mean_histogram(spark: SparkSession, source_dir: str, min_count: int = 1) -> DataFrame:
    _, train, _ = _holdout_parts(spark, source_dir)
    return _mean_histogram(train, "movie_id", 10, min_count)


def user_mean_histogram(spark: SparkSession, source_dir: str, min_count: int = 10) -> DataFrame:
    _, train, _ = _holdout_parts(spark, source_dir)
    return _mean_histogram(train, "user_id", 30, min_count)


def primary_genre_ranked_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    train, _ = _holdout_features(spark, source_dir)
    return chartdata.ranked_counts(train, "pri_genre").orderBy("display_rank")


def rating_year_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    train, _ = _holdout_features(spark, source_dir)
    kinds = F.array(F.struct(F.lit("rating_year").alias("kind"), F.col("rating_year").alias("year")),
                    F.struct(F.lit("release_year").alias("kind"), F.col("release_year").alias("year")))
    return (train.select(F.inline(kinds)).groupBy("kind", "year").agg(F.count(F.lit(1)).alias("n")))


def split_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    s = RatingsStudy(spark, source_dir).three_way_features
    profiled = s.groupBy("split").agg(
        F.count(F.lit(1)).alias("n_rows"), F.avg("rating").alias("mean_rating"), F.stddev_samp("rating").alias("sd_rating"),
        F.min("rating").alias("min_rating"), F.max("rating").alias("max_rating"), F.max("rating_date").alias("latest_date"))
    values = s.groupBy("split", "rating").agg(F.count("*").alias("n"))
    medians = values.groupBy("split").agg(F.percentile("rating", 0.5, F.col("n")).alias("median_rating"))
    # One pass for each key: counting all of them in one would repeat every row for each.
    for table in (medians, *[s.select("split", key).distinct().groupBy("split").agg(F.count("*").alias(n))
                             for key, n in (("user_id", "n_users"), ("movie_id", "n_films"), ("genres", "n_genres"))]):
        profiled = profiled.join(table, "split")
    return profiled.select("split", "n_rows", "n_users", "n_films", "n_genres", "mean_rating", "sd_rating", "median_rating",
                           "min_rating", "max_rating", "latest_date")


def _means(ratings: DataFrame, key: str) -> DataFrame:
    return ratings.groupBy(key).agg(F.count(F.lit(1)).alias("n"), F.count("rating").alias("n_rated"),
                                    F.avg("rating").alias("mean"))


def film_mean_rating(spark: SparkSession, source_dir: str) -> DataFrame:
    return _means(RatingsStudy(spark, source_dir).ratings, "movie_id")


def user_mean_rating(spark: SparkSession, source_dir: str) -> DataFrame:
    return _means(RatingsStudy(spark, source_dir).ratings, "user_id")


def rating_value_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    counts = profile.value_counts(RatingsStudy(spark, source_dir).ratings, "rating")
    return counts.select("rating", "n", F.dense_rank().over(Window.orderBy(F.desc("n"))).cast("int").alias("rank"),
                         (F.col("rating") != F.floor("rating")).alias("half_star")).orderBy("rank", "rating")


def ratings_quiz_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    e = RatingsStudy(spark, source_dir).enriched.select(*ENRICHED_COLS)
    g = F.col("genres")
    return e.agg(F.count(F.lit(1)).alias("n_rows"), F.lit(len(ENRICHED_COLS)).alias("n_cols"),
                 F.count_if(F.col("rating") == 0).alias("n_zero"), F.count_if(F.col("rating") == 3).alias("n_three"),
                 F.count_distinct("movie_id").alias("n_films"), F.count_distinct("user_id").alias("n_users"),
                 *[F.count_if(F.coalesce(g.contains(w), F.lit(False))).alias(f"n_{w.lower()}")
                   for w in ("Drama", "Comedy", "Thriller", "Romance")])


def genre_pattern_filter(spark: SparkSession, source_dir: str, pattern: str = "Sci-Fi|Film-Noir") -> DataFrame:
    e = RatingsStudy(spark, source_dir).enriched
    return e.where(F.col("genres").rlike(pattern)).select("user_id", "movie_id", "rating", "epoch_s", "title", "genres")


def most_rated_titles(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    counts = RatingsStudy(spark, source_dir).enriched.groupBy("title").agg(F.count(F.lit(1)).alias("n"))
    ranked = counts.withColumn("rank", F.rank().over(Window.orderBy(F.desc("n"))).cast("int"))
    return ranked.where(F.col("rank") <= k).orderBy("rank", "title")


def explode_tags(df: DataFrame, col: str = "genres", sep: str = "|", out: str = "tag") -> DataFrame:
    """One row per tag of a delimited list; a null list gives one null tag."""
    import re
    return df.withColumn(out, F.explode_outer(F.split(F.col(col), re.escape(sep))))


def genre_tag_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate per genre string first, then explode the few distinct strings into tags."""
    rated = RatingsStudy(spark, source_dir).rated
    per_string = rated.groupBy("genres").agg(F.count(F.lit(1)).alias("cnt"), F.sum("rating").alias("total"))
    tags = explode_tags(per_string)
    return tags.groupBy("tag").agg(F.sum("cnt").alias("n"), (F.sum("total") / F.sum("cnt")).alias("mean"))


def _tags_per_film(st: RatingsStudy) -> DataFrame:
    films = st.enriched.select("movie_id", "genres").distinct()
    n = F.when(F.col("genres").isNull(), F.lit(0)).otherwise(F.size(F.array_distinct(F.split("genres", r"\|"))))
    return films.select("movie_id", n.cast("int").alias("n_tags"))


def tags_per_film(spark: SparkSession, source_dir: str) -> DataFrame:
    return _tags_per_film(RatingsStudy(spark, source_dir))


def film_mean_by_tag_count(spark: SparkSession, source_dir: str) -> DataFrame:
    st = RatingsStudy(spark, source_dir)
    means = _means(st.ratings, "movie_id").where(F.col("mean").isNotNull())
    joined = means.join(_tags_per_film(st), "movie_id")
    b = chartdata.box_stats(joined, "mean", ["n_tags"])
    return b.select("n_tags", F.col("n").alias("n_films"), "q1", "median", "q3", "lower", "upper", "n_outliers")


def approx_rating_quantiles(spark: SparkSession, source_dir: str,
                            probs=(0.1, 0.25, 0.5, 0.75, 0.9), accuracy: int = 10000) -> DataFrame:
    r = RatingsStudy(spark, source_dir).ratings.where(F.col("rating").isNotNull())
    year = F.year(epoch_utc_date(F.col("epoch_s"))).alias("rating_year")
    agg = r.groupBy(year).agg(F.percentile_approx("rating", list(probs), accuracy).alias("_q"),
                              F.count(F.lit(1)).alias("n"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(p)) for p in probs]).alias("prob"), F.col("_q").alias("q"))
    return agg.select("rating_year", F.inline(pairs), "n").select("rating_year", "prob", "q", "n")


def approx_distinct_profile(spark: SparkSession, source_dir: str, rsd: float = 0.02) -> DataFrame:
    r = RatingsStudy(spark, source_dir).ratings
    year = F.year(epoch_utc_date(F.col("epoch_s"))).alias("rating_year")
    g = r.groupBy(year).agg(F.count(F.lit(1)).alias("n_rows"), F.approx_count_distinct("user_id", rsd).alias("u"),
                            F.approx_count_distinct("movie_id", rsd).alias("f"))
    return g.select("rating_year", "n_rows", F.least("u", "n_rows").alias("n_users"),
                    F.least("f", "n_rows").alias("n_films"))


def ratings_sweep_three_factors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Test RMSE of the film, user and genre model at each penalty of the grid."""
    curve = RatingsStudy(spark, source_dir).scores.where("model = '15' and split = 'test'")
    return curve.select("lam", "rmse", F.col("n").cast("long").alias("n")).orderBy("lam")


def ratings_validation_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether the tuned model's gain on validation rows is stable over the years."""
    st = RatingsStudy(spark, source_dir)
    train, validation = (st.part(st.three_way_features, name) for name in ("train", "validation"))
    lam = st.model_scores.where("seq = 15 and split = 'test'").first()["lam"]
    keys = ["movie_id", "user_id", "genres"]
    models = {"rmse_film": fit_effects(train, "rating", keys[:1]), "rmse_film_user_genre": fit_effects(train, "rating", keys),
              "rmse_tuned": fit_effects(train, "rating", keys, lams=(lam,))}
    scores = score_models(validation, models, "rating", by=("rating_year",))
    return scores.groupBy("rating_year").agg(
        F.first("n").cast("long").alias("n"), *[F.max(F.when(F.col("model") == m, F.col("rmse"))).alias(m) for m in models])


def ratings_recommendations(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """For every user the films, not rated yet, that the tuned film, user and genre model rates highest."""
    st = RatingsStudy(spark, source_dir)
    lam = st.model_scores.where("seq = 15 and split = 'test'").first()["lam"]
    model = fit_effects(st.part(st.three_way_features, "train"), "rating", ["movie_id", "user_id", "genres"], lams=(lam,))
    film, user, genres = (f.table.select(f.key, F.col("effect")[0].alias(f"by_{f.key}")) for f in model.factors)
    catalog = catalog_entries(st.parsed_catalog)
    films = catalog.join(film, "movie_id").join(genres, "genres").select(
        F.col("movie_id").alias("item"), (F.col("by_movie_id") + F.col("by_genres")).alias("score"))
    users = user.select(F.col("user_id").alias("user"), (F.lit(model.mu) + F.col("by_user_id")).alias("offset"))
    best = best_unseen(users, films, st.ratings.select(F.col("user_id").alias("user"), F.col("movie_id").alias("item")), k)
    return best.join(catalog, best["item"] == catalog["movie_id"]).select(
        F.col("user").alias("user_id"), "pos", "movie_id", "title", "predicted")


def ratings_cross_validation(spark: SparkSession, source_dir: str, folds: int = 5) -> DataFrame:
    """The tuning curve of the film, user and genre model by cross-validation, and how its best penalty does on new rows."""
    st = RatingsStudy(spark, source_dir)
    keys, rows = ["movie_id", "user_id", "genres"], st.three_way_features
    working = rows.where("split in ('train', 'test')")
    checksum = F.conv(F.substring(F.md5(F.concat(F.lit("3:"), row_text())), 1, 8), 16, 10).cast("long")
    dealt = stored(working.select("rating", *keys, (checksum % folds).cast("int").alias("fold")), "folds")
    curve = cross_validate(dealt, "rating", keys, LAMBDA_GRID, "fold", folds)
    curve = stored(flag_best(curve.withColumnRenamed("rmse", "cv_rmse"), "cv_rmse", "lam"), "cv-curve")
    lam = curve.where("best").first()["lam"]
    final = score_models(st.part(rows, "validation"), {"chosen": fit_effects(working, "rating", keys, lams=(lam,))}, "rating").first()
    validation = F.when(F.col("best"), F.lit(final["rmse"]).cast("double"))
    return curve.select("lam", "cv_rmse", F.col("n").cast("long").alias("n"), "best", validation.alias("validation_rmse")).orderBy("lam")


def ratings_latent_factors(spark: SparkSession, source_dir: str, rank: int = 8, penalty: float = 0.2, lam: float = 3.0) -> DataFrame:
    """Whether learned factors of users and films add to the mean and to film and user effects, on validation rows.

    The factors are learned by alternating least squares from what penalised effects leave of the train ratings.
    """
    st = RatingsStudy(spark, source_dir)
    train, validation = (st.part(st.three_way, name) for name in ("train", "validation"))
    plain = fit_effects(train, "rating", ["movie_id", "user_id"])
    offsets = fit_effects(train, "rating", ["movie_id", "user_id"], lams=(lam,), mu=plain.mu)
    factors = fit_factors(predict_effects(offsets, train).select(
        "user_id", "movie_id", (F.col("rating") - F.col("prediction")).alias("left")), "user_id", "movie_id", "left", rank, penalty)
    scored = predict_effects(plain, validation, "effects", None)
    scored = factors.predict(predict_effects(offsets, scored, "offset", None), "factors")
    learned = F.coalesce(F.col("offset") + F.col("factors"), F.lit(plain.mu))
    error = lambda p: F.sqrt(F.avg((F.col("rating") - p) ** 2))
    return scored.agg(F.count("*").alias("n"), error(F.lit(plain.mu)).alias("rmse_mean"), error(F.col("effects")).alias("rmse_effects"),
                      error(learned).alias("rmse_factors"))


#: The tables that the study leaves for a report.
REPORT = (ratings_split_compare, ratings_effects_leaderboard, ratings_sweep_three_factors, split_profile,
          rating_histogram_annotated, film_mean_histogram, user_mean_histogram, primary_genre_ranked_counts,
          rating_year_histogram)


def ratings_study(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """The whole study: ingest, split, fit and tune the fifteen models, validate three.

    Also saves the tables of ``REPORT`` in ``out_dir``, by default below the checkpoint root.
    """
    st = RatingsStudy(spark, source_dir)
    st.write_enriched()
    save_artifacts({table.__name__: table(spark, source_dir) for table in REPORT}, out_dir or st._path("report"))
    cmp = ratings_split_compare(spark, source_dir)
    lam = st.model_scores.where(F.col("split") == "test").select("seq", "lam")
    names = spark.createDataFrame(list(MODEL_NAMES.items()), "seq int, model string")
    return cmp.join(lam, "seq").join(names, "seq").select("seq", "model", "lam", "test_rmse", "validation_rmse",
                                                          "best_test", "best_validation")


def ratings_results_archive(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Save the study's result and chart tables for a later report process, then verify them."""
    st = RatingsStudy(spark, source_dir)
    out_dir = out_dir or st._path("archive")
    tables = {"ratings_split_compare": ratings_split_compare(spark, source_dir),
              "ratings_effects_leaderboard": ratings_effects_leaderboard(spark, source_dir),
              "rating_histogram_annotated": rating_histogram_annotated(spark, source_dir)}
    return archive_and_verify(spark, tables, out_dir)


def ratings_backtest_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Would film and user effects of all earlier years have predicted each year's ratings?"""
    rated = RatingsStudy(spark, source_dir).to_split.withColumn("rating_year", F.year(epoch_utc_date(F.col("epoch_s"))))
    return backtest(rated, "rating", ("movie_id", "user_id"), "rating_year")


def ratings_joint_effects(spark: SparkSession, source_dir: str, lam: float = 5.0) -> DataFrame:
    """Each film's rating without its raters' generosity, each user's without their choice of films, and the test error.

    ``value`` is the train mean plus the effect; the row ``rmse`` has the error over all test rows.
    """
    _, train, test = _holdout_parts(spark, source_dir)
    mu = train_mean(train, "rating")
    films, users = joint_effects(train, "rating", mu, ("movie_id", "user_id"), lam)
    named = lambda table, key: table.select(F.lit(key).alias("factor"), F.col(key).cast("string").alias("key"), "n", (F.lit(mu) + F.col("effect")).alias("value"))
    guessed = (test.join(films.select("movie_id", F.col("effect").alias("film")), "movie_id", "left")
               .join(users.select("user_id", F.col("effect").alias("user")), "user_id", "left"))
    error = F.col("rating") - mu - F.coalesce("film", F.lit(0.0)) - F.coalesce("user", F.lit(0.0))
    rmse = guessed.agg(F.count("*").alias("n"), F.sqrt(F.avg(error * error)).alias("value")).select(
        F.lit("rmse").alias("factor"), F.lit(None).cast("string").alias("key"), "n", "value")
    return named(films, "movie_id").unionByName(named(users, "user_id")).unionByName(rmse)


def ratings_current_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """The current rating of every film by every user, from the ratings table read as a stream.

    Calls over the same files go on where the last one stopped.
    """
    files = source_fingerprint(spark, [table_path(source_dir, "movie_ratings")])
    folder = work_dir(spark, "ratings", f"current-{digest(files)}")
    return follow_latest(stream_table(spark, source_dir, "movie_ratings"), ("user_id", "movie_id"), "rating", "epoch_s", folder).select(
        "user_id", "movie_id", "latest.rating", F.col("latest.epoch_s").alias("rated_at"),
        F.col("first.rating").alias("first_rating"), F.col("n").alias("n_ratings"))


def ratings_factor_search(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which factor lowers the test error most, given those before it? One row per step."""
    st = RatingsStudy(spark, source_dir)
    split = st.three_way_features
    steps = forward_selection(st.part(split, "train"), split.where(F.col("split").isin("test", "validation")), "rating",
                              ("movie_id", "user_id", "pri_genre", "genres", "movie_age_yr", "rating_age_yr"), choose_on="test")
    return spark.createDataFrame([(step, key, rmse.get("test"), rmse.get("validation")) for step, key, rmse in steps],
                                 "step int, factor string, test_rmse double, validation_rmse double")
