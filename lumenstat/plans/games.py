"""The games study: explain global sales of video games from scores, genre, platform and
publisher, with three linear models scored against the train mean.

Input is the raw sales table, one row per game and platform, where empty text cells hold
``''`` or ``' '``. Every public function takes ``(spark, source_dir)``.
"""

from __future__ import annotations

import math
from functools import cached_property

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumenstat.functions.text import lenient_cast, lump_values, rescale_score
from lumenstat.operators import chartdata, profile, relational
from lumenstat.operators.evaluate import flag_best
from lumenstat.operators.forest import fit_forest
from lumenstat.operators.linear import OlsFit, coefficient_table, fitted_band, ols, residual_summary
from lumenstat.operators.numbering import number_rows
from lumenstat.operators.split import flag_members, shared_levels, three_way_split
from lumenstat.operators.splines import penalised_trend
from lumenstat.session import digest, table_path, work_dir
from lumenstat.sources.artifacts import save_artifacts
from lumenstat.sources.csv import NULL_TOKENS, blanks_to_null
from lumenstat.sources.persist import persisted, published, source_fingerprint, stored

KEPT_RATINGS = ("E", "E10+", "M", "T")
TARGET = "global_sales"
MAIN_PREDICTORS = ("critic_score", "user_score", "genre", "year_of_release", "n_platforms", "critic_count",
                   "user_count", "rating", "top_pub", "top_dev")
MINIMAL_PREDICTORS = ("critic_score", "genre", "year_of_release", "platform", "rating", "top_pub", "top_dev")
STRING_COLS = ("name", "platform", "genre", "publisher", "developer", "rating")
LEVEL_COLS = ("genre", "platform", "rating")
CLEAN_COLS = ("game_row", "name", "platform", "year_of_release", "genre", "publisher", "na_sales", "eu_sales",
              "jp_sales", "other_sales", "global_sales", "critic_score", "critic_count", "user_score", "user_count",
              "developer", "rating", "n_platforms", "top_pub", "top_dev")


def complete_games(raw: DataFrame) -> DataFrame:
    """Null tokens to null, lenient casts, then only rows complete in every column."""
    typed = blanks_to_null(raw, NULL_TOKENS).withColumns({
        "year_of_release": lenient_cast(F.col("year_of_release"), "int"),
        "user_score": rescale_score(F.col("user_score")),
    })
    return typed.dropna("any")


def add_features(complete: DataFrame, top_n: int = 10) -> DataFrame:
    """Platform counts per name, lumped age ratings and top-publisher/developer flags.

    The flags rank summed sales over all rows before any split (the published design).
    """
    df = relational.with_group_size(complete, "name", "n_platforms")
    df = df.withColumn("rating", lump_values(F.col("rating"), KEPT_RATINGS))
    for attr, out in (("publisher", "top_pub"), ("developer", "top_dev")):
        top = relational.top_groups(complete, attr, TARGET, top_n).select(attr)
        df = flag_members(df, attr, top, out).withColumn(out, F.col(out).cast("int"))
    return df.select(*CLEAN_COLS)


def clean_games(raw: DataFrame) -> DataFrame:
    return add_features(complete_games(raw))


class GamesStudy:
    def __init__(self, spark: SparkSession, source_dir: str, p: float = 0.1):
        self.spark, self.source_dir, self.p = spark, source_dir, p

    @cached_property
    def fingerprint(self):
        return source_fingerprint(self.spark, [table_path(self.source_dir, "game_rows")])

    def _path(self, name: str) -> str:
        return work_dir(self.spark, "games", f"{name}-{digest(self.fingerprint, self.p)}")

    @property
    def raw(self) -> DataFrame:
        return self.spark.read.parquet(table_path(self.source_dir, "game_rows"))

    def write_clean(self) -> DataFrame:
        return published(clean_games(self.raw), self._path("clean"))

    @cached_property
    def clean(self) -> DataFrame:
        return persisted(self.spark, self._path("clean"), lambda: clean_games(self.raw))

    @cached_property
    def split(self) -> DataFrame:
        """Clean rows with ``split`` in train, test, validation; persisted for all models."""
        def build():
            return three_way_split(self.clean, TARGET, F.col("game_row").cast("string"), (), self.p)
        return persisted(self.spark, self._path("split3"), build, ("split",))

    def rows(self, *names: str) -> DataFrame:
        return self.split.where(F.col("split").isin(*names))

    @cached_property
    def log_rows(self) -> DataFrame:
        return self.split.withColumn("log_sales", F.log(F.when(F.col(TARGET) > 0, F.col(TARGET))))

    @cached_property
    def main(self) -> OlsFit:
        return ols(self.rows("train"), TARGET, MAIN_PREDICTORS)

    @cached_property
    def log_model(self) -> OlsFit:
        return ols(self.log_rows.where(F.col("split") == "train"), "log_sales", MAIN_PREDICTORS)

    @cached_property
    def minimal(self) -> OlsFit:
        return ols(self.rows("train"), TARGET, MINIMAL_PREDICTORS)

    @cached_property
    def train_mean(self) -> float:
        return float(self.rows("train").agg(F.avg(TARGET)).first()[0])

    def score(self, fit: OlsFit | None, split: str, log: bool = False) -> DataFrame:
        """``rmse, n, n_unscored`` of one model on one split; ``fit`` None is the train mean."""
        src = self.log_rows.where(F.col("split") == split)
        src = src.withColumn("prediction", F.lit(self.train_mean)) if fit is None else fit.predict(src)
        y, pred = F.col("log_sales") if log else F.col(TARGET), F.col("prediction")
        ok = y.isNotNull() & pred.isNotNull()
        d = y - pred
        return src.agg(F.sqrt(F.try_divide(F.sum(F.when(ok, d * d)), F.count_if(ok))).alias("rmse"),
                       F.count_if(ok).alias("n"), F.count_if(~ok).alias("n_unscored"))


# ---------------------------------------------------------------- query functions

def games_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    return GamesStudy(spark, source_dir).write_clean()


def games_three_way_split(spark: SparkSession, source_dir: str) -> DataFrame:
    return GamesStudy(spark, source_dir).split.select("game_row", "split")


def games_shared_levels(spark: SparkSession, source_dir: str) -> DataFrame:
    return shared_levels(GamesStudy(spark, source_dir).split, LEVEL_COLS)


def games_mean_baseline(spark: SparkSession, source_dir: str) -> DataFrame:
    st = GamesStudy(spark, source_dir)
    s = st.score(None, "test")
    return s.select(F.lit(st.train_mean).alias("mu"), "rmse", "n")


def games_ols_main(spark: SparkSession, source_dir: str) -> DataFrame:
    st = GamesStudy(spark, source_dir)
    return coefficient_table(spark, st.main)


def games_ols_minimal(spark: SparkSession, source_dir: str) -> DataFrame:
    st = GamesStudy(spark, source_dir)
    return coefficient_table(spark, st.minimal)


def games_ols_log(spark: SparkSession, source_dir: str) -> DataFrame:
    st = GamesStudy(spark, source_dir)
    r = st.score(st.log_model, "test", log=True).first()
    return coefficient_table(spark, st.log_model, [("(rmse_test_log)", r["rmse"], None, None, None)])


def _fit_stats(rows: DataFrame, fit: OlsFit) -> DataFrame:
    """Size, residual quartiles and goodness of fit of one model over the rows it was fitted on."""
    res = residual_summary(rows, fit, MAIN_PREDICTORS)
    stats = rows.sparkSession.createDataFrame(
        [(fit.n, fit.rank, fit.df_resid, fit.sigma, fit.r2, fit.adj_r2, fit.f_stat)],
        "n long, p int, df long, sigma double, r2 double, adj_r2 double, f_stat double")
    return stats.crossJoin(res).select("n", "p", "df", "res_min", "res_q1", "res_median", "res_q3", "res_max",
                                       "sigma", "r2", "adj_r2", "f_stat")


def games_ols_fit_stats(spark: SparkSession, source_dir: str, study: GamesStudy | None = None) -> DataFrame:
    st = study or GamesStudy(spark, source_dir)
    return _fit_stats(st.rows("train"), st.main)


def games_ols_log_fit_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """As ``games_ols_fit_stats``, for the model of log sales and on that scale."""
    st = GamesStudy(spark, source_dir)
    return _fit_stats(st.log_rows.where("split = 'train'"), st.log_model)


def games_leaderboard(spark: SparkSession, source_dir: str, study: GamesStudy | None = None) -> DataFrame:
    st = study or GamesStudy(spark, source_dir)
    plan = [(1, "naive", None, "test", False), (2, "main", st.main, "test", False),
            (3, "log", st.log_model, "test", True), (4, "minimal", st.minimal, "test", False),
            (5, "log", st.log_model, "validation", True), (6, "main", st.main, "validation", False)]
    parts = [st.score(fit, split, log).select(F.lit(seq).alias("seq"), F.lit(name).alias("model"),
                                              F.lit(split).alias("split"),
                                              F.lit("log" if log else "raw").alias("scale"), "rmse", "n", "n_unscored")
             for seq, name, fit, split, log in plan]
    board = parts[0]
    for p in parts[1:]:
        board = board.unionByName(p)
    return flag_best(board, "rmse", "seq", ("split", "scale")).select(
        F.col("seq").cast("int").alias("seq"), "model", "split", "scale", "rmse", "n", "n_unscored", "best")


def games_completeness(spark: SparkSession, source_dir: str, study: GamesStudy | None = None) -> DataFrame:
    return profile.completeness_profile((study or GamesStudy(spark, source_dir)).raw, NULL_TOKENS)


def games_complete_columns(spark: SparkSession, source_dir: str, threshold: float = 0.9) -> DataFrame:
    prof = games_completeness(spark, source_dir)
    return profile.complete_columns(prof, threshold).select("column", "completeness")


def games_cardinality(spark: SparkSession, source_dir: str, study: GamesStudy | None = None) -> DataFrame:
    return profile.cardinality_profile((study or GamesStudy(spark, source_dir)).clean, STRING_COLS)


def games_correlations(spark: SparkSession, source_dir: str, study: GamesStudy | None = None) -> DataFrame:
    clean = (study or GamesStudy(spark, source_dir)).clean
    cols = profile.numeric_columns(clean, exclude=("game_row",))
    return profile.correlation_matrix(clean, cols, digits=2).select("col_a", "col_b", "r")


def games_repeated_names(spark: SparkSession, source_dir: str, study: GamesStudy | None = None) -> DataFrame:
    clean = (study or GamesStudy(spark, source_dir)).clean
    return (clean.groupBy("name").agg(F.count(F.lit(1)).alias("n"), F.count_distinct("platform").alias("n_platforms"))
            .where(F.col("n") > 1).orderBy(F.desc("n"), "name"))


def games_multi_valued_names(spark: SparkSession, source_dir: str, study: GamesStudy | None = None) -> DataFrame:
    clean = (study or GamesStudy(spark, source_dir)).clean
    parts = [relational.multi_valued_keys(clean, "name", a).select(F.lit(a).alias("attribute"), "name", "n_values")
             for a in ("developer", "publisher")]
    return parts[0].unionByName(parts[1])


def games_year_span(spark: SparkSession, source_dir: str, study: GamesStudy | None = None) -> DataFrame:
    return relational.value_span((study or GamesStudy(spark, source_dir)).clean, "name", "year_of_release")


def games_name_drilldown(spark: SparkSession, source_dir: str, study: GamesStudy | None = None) -> DataFrame:
    clean = (study or GamesStudy(spark, source_dir)).clean
    names = relational.multi_valued_keys(clean, "name", "developer")
    return relational.filter_members(clean, "name", names).select(
        "game_row", "name", "platform", "developer", "publisher", "year_of_release")


def top_sales_groups(spark: SparkSession, source_dir: str, n: int = 10, study: GamesStudy | None = None) -> DataFrame:
    clean = (study or GamesStudy(spark, source_dir)).clean
    parts = [relational.top_groups(clean, k, TARGET, n).select(
        F.lit(k).alias("kind"), F.col(k).alias("value"), "total", F.col("rank").cast("int").alias("rank"))
        for k in ("publisher", "developer")]
    return parts[0].unionByName(parts[1])


def games_sales_by_category(spark: SparkSession, source_dir: str, study: GamesStudy | None = None) -> DataFrame:
    clean = (study or GamesStudy(spark, source_dir)).clean
    kinds = F.array(*[F.struct(F.lit(k).alias("kind"), F.col(k).alias("value")) for k in ("platform", "genre", "rating")])
    return (clean.select(F.col(TARGET), F.inline(kinds))
            .groupBy("kind", "value").agg(F.count(F.lit(1)).alias("n"), F.sum(TARGET).alias("total")))


def games_rating_lumping(spark: SparkSession, source_dir: str) -> DataFrame:
    st = GamesStudy(spark, source_dir)
    before = complete_games(st.raw).groupBy("rating").agg(F.count(F.lit(1)).alias("n"))
    after = st.clean.groupBy("rating").agg(F.count(F.lit(1)).alias("n"))
    return (before.select(F.lit("before").alias("stage"), "rating", "n")
            .unionByName(after.select(F.lit("after").alias("stage"), "rating", "n")))


def games_period_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return chartdata.period_totals(GamesStudy(spark, source_dir).clean, "year_of_release", TARGET)


def games_sales_histograms(spark: SparkSession, source_dir: str, bins: int = 30, study: GamesStudy | None = None) -> DataFrame:
    clean = (study or GamesStudy(spark, source_dir)).clean
    scales = F.array(F.struct(F.lit("raw").alias("scale"), F.col(TARGET).alias("x")),
                     F.struct(F.lit("log10").alias("scale"),
                              F.log10(F.when(F.col(TARGET) > 0, F.col(TARGET))).alias("x")))
    return chartdata.histogram(clean.select(F.inline(scales)), "x", bins, by=["scale"])


def games_sales_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    st = GamesStudy(spark, source_dir)
    test = st.rows("test")
    series = [profile.six_number_summary(st.clean.select(F.col(TARGET).alias("v")), "v")
              .withColumn("series", F.lit("global_sales"))]
    for name, fit in (("main_test", st.main), ("log_test", st.log_model), ("minimal_test", st.minimal)):
        preds = stored(fit.predict(test, "v").select("v"), "predictions")
        series.append(profile.six_number_summary(preds, "v").withColumn("series", F.lit(name)))
    out = series[0]
    for s in series[1:]:
        out = out.unionByName(s)
    return out.select("series", "min", "q1", "median", "mean", "q3", "max", "n")


def spline_basis(x: np.ndarray | float, knots, lo: float, hi: float):
    """Cubic regression spline in truncated-power form on x rescaled to [0, 1]."""
    span = (hi - lo) or 1.0
    u = (np.asarray(x, dtype=float) - lo) / span
    cols = [u, u ** 2, u ** 3] + [np.maximum(u - (k - lo) / span, 0.0) ** 3 for k in knots]
    return np.stack(cols, axis=-1)


def smooth_trend(df: DataFrame, x: str, y: str, points: int = 80, level: float = 0.95) -> list[tuple]:
    """Least-squares cubic spline of ``y`` on ``x`` with knots at the quartiles of ``x``,
    evaluated on an even grid, with a confidence band for the fitted mean."""
    data = df.select(F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y")).dropna("any")
    st = data.agg(F.min("x").alias("lo"), F.max("x").alias("hi"),
                  F.percentile("x", [0.25, 0.5, 0.75]).alias("q")).first()
    lo, hi = float(st["lo"]), float(st["hi"])
    knots = sorted(set(float(k) for k in st["q"]))
    span = (hi - lo) or 1.0
    u = (F.col("x") - F.lit(lo)) / F.lit(span)
    basis = {"b1": u, "b2": u * u, "b3": u * u * u}
    for i, k in enumerate(knots):
        t = F.greatest(u - F.lit((k - lo) / span), F.lit(0.0))
        basis[f"k{i}"] = t * t * t
    fit = ols(data.withColumns(basis), "y", list(basis))
    grid = np.linspace(lo, hi, points)
    yhat, half = fitted_band(fit, spline_basis(grid, knots, lo, hi))
    return [(x, i, float(g), float(f), float(f - h), float(f + h)) for i, (g, f, h) in enumerate(zip(grid, yhat, half))]


def games_smooth_trend(spark: SparkSession, source_dir: str, points: int = 80) -> DataFrame:
    clean = GamesStudy(spark, source_dir).clean
    rows = smooth_trend(clean, "critic_score", TARGET, points) + smooth_trend(clean, "user_score", TARGET, points)
    rows = [tuple(None if isinstance(v, float) and not math.isfinite(v) else v for v in r) for r in rows]
    return spark.createDataFrame(rows, "x_col string, point int, x double, fit double, lower double, upper double")


def games_penalised_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Curves of global sales by critic and user score that choose their own smoothness."""
    clean = GamesStudy(spark, source_dir).clean
    rows = [(x, *r) for x in ("critic_score", "user_score") for r in penalised_trend(clean, x, TARGET)]
    rows = [tuple(None if isinstance(v, float) and not math.isfinite(v) else v for v in r) for r in rows]
    return spark.createDataFrame(rows, "x_col string, point int, x double, fit double, lower double, upper double, edf double")


def games_preview(spark: SparkSession, source_dir: str, rows: int = 6) -> DataFrame:
    """The first rows of the raw table, as they are."""
    return GamesStudy(spark, source_dir).raw.orderBy("game_row").limit(rows)


def games_multi_platform_catalogue(spark: SparkSession, source_dir: str) -> DataFrame:
    """The games released on several platforms, numbered by name and newest release."""
    games = GamesStudy(spark, source_dir).clean.where("n_platforms > 1").select(
        "game_row", "name", "year_of_release", "developer", "publisher", "global_sales")
    numbered = number_rows(games, ["name", F.desc("year_of_release"), "game_row"])
    return numbered.select("pos", "game_row", "name", "year_of_release", "developer", "publisher", "global_sales").orderBy("pos")


def flags_from_train(split: DataFrame, top_n: int = 10) -> DataFrame:
    """The split with top-publisher and top-developer flags that rank the sales of train rows only."""
    train, out = split.where("split = 'train'"), split.drop("top_pub", "top_dev")
    for attr, flag in (("publisher", "top_pub"), ("developer", "top_dev")):
        top = relational.top_groups(train, attr, TARGET, top_n)
        out = flag_members(out, attr, top, flag).withColumn(flag, F.col(flag).cast("int"))
    return out


def games_top_flag_leak(spark: SparkSession, source_dir: str) -> DataFrame:
    """What flags that rank all sales, held-out ones included, gain over flags from train rows alone."""
    leaky, clean = GamesStudy(spark, source_dir), GamesStudy(spark, source_dir)
    clean.split = stored(flags_from_train(leaky.split), "train-flags")
    changed = leaky.split.select("game_row", F.struct("top_pub", "top_dev").alias("was")).join(clean.split, "game_row").where(
        (F.col("was.top_pub") != F.col("top_pub")) | (F.col("was.top_dev") != F.col("top_dev")))
    changed = stored(changed.drop("was"), "changed-flags")
    n_changed = {}
    for model in ("main", "log_model", "minimal"):
        scored = getattr(leaky, model).predict(changed).where("prediction is not null" + " and global_sales > 0" * (model == "log_model"))
        n_changed[model] = {r["split"]: r["count"] for r in scored.groupBy("split").count().collect()}  # a row for each split
    rows = []
    for seq, model, split in ((2, "main", "test"), (3, "log_model", "test"), (4, "minimal", "test"), (5, "log_model", "validation"), (6, "main", "validation")):
        log = model == "log_model"
        both = [study.score(getattr(study, model), split, log).first() for study in (leaky, clean)]
        rows.append((seq, "log" if log else model, split, "log" if log else "raw", both[0]["rmse"], both[1]["rmse"], both[0]["n"], n_changed[model].get(split, 0)))
    return spark.createDataFrame(rows, "seq int, model string, split string, scale string, rmse_all double, rmse_train double, n long, n_changed long")


def games_forest_sales(spark: SparkSession, source_dir: str, trees: int = 60, depth: int = 8, seed: int = 1) -> DataFrame:
    """Whether a random forest predicts log sales better than the log regression, on the rows that one can score."""
    st = GamesStudy(spark, source_dir)
    forest = fit_forest(st.log_rows.where("split = 'train' and log_sales is not null"), "log_sales", MAIN_PREDICTORS, trees, depth, seed)
    mean = st.log_rows.where("split = 'train'").agg(F.avg("log_sales")).first()[0]
    held_out = st.log_model.predict(st.log_rows.where("split <> 'train' and log_sales is not null"), "linear").where("linear is not null")
    error = lambda p: F.sqrt(F.avg((F.col("log_sales") - p) ** 2))
    scores = forest.transform(held_out).groupBy("split").agg(
        F.count("*").alias("n"), error(F.lit(mean)).alias("rmse_mean"), error(F.col("linear")).alias("rmse_linear"),
        error(F.col("prediction")).alias("rmse_forest"))
    both = spark.createDataFrame([("test",), ("validation",)], "split string")
    return both.join(scores, "split", "left").withColumn("n", F.coalesce("n", F.lit(0)))


#: The tables that the study leaves for a report.
REPORT = (games_completeness, games_cardinality, games_correlations, games_repeated_names, games_multi_valued_names,
          games_year_span, games_name_drilldown, top_sales_groups, games_sales_by_category, games_sales_histograms,
          games_ols_fit_stats, games_leaderboard)


def games_study(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean, audit names, profile, split, fit the three linear models and return the six result rows.

    Also saves the tables of ``REPORT`` in ``out_dir``, by default below the checkpoint root.
    """
    st = GamesStudy(spark, source_dir)
    st.write_clean()
    out_dir = out_dir or st._path("report")
    save_artifacts({table.__name__: table(spark, source_dir, study=st) for table in REPORT}, out_dir)
    return games_leaderboard(spark, source_dir, st)
