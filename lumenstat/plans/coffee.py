"""The coffee study: what drives the total cup points of graded coffee lots.

Input is the raw grading table, where empty text cells hold ``''`` or ``' '`` and about a
tenth of the altitudes are in feet. Every public function takes ``(spark, source_dir)``.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumenstat.functions.dates import parse_mdy
from lumenstat.functions.text import suffix_year
from lumenstat.operators import chartdata, profile, relational
from lumenstat.operators.bayes import class_moments, classify
from lumenstat.operators.effects import fit_effects, score_models
from lumenstat.operators.linear import OlsFit, coefficient_table, ols, residual_summary
from lumenstat.operators.split import three_way_split
from lumenstat.session import digest, table_path, work_dir
from lumenstat.sources.artifacts import save_artifacts
from lumenstat.sources.csv import NULL_TOKENS, blanks_to_null
from lumenstat.sources.persist import persisted, published, source_fingerprint, stored

TARGET = "total_cup_points"
DROPPED = ("species", "ico_number", "altitude", "number_of_bags", "bag_weight", "in_country_partner", "expiration",
           "certification_body", "certification_address", "certification_contact")
ALTITUDES = ("altitude_low_meters", "altitude_high_meters", "altitude_mean_meters")
FEET_TO_METRES = 0.3048
CLEAN_COLS = ("x", "owner", "country_of_origin", "farm_name", "lot_number", "mill", "company", "region", "producer",
              "harvest_year", "grading_date", "owner_1", "variety", "processing_method", "aroma", "flavor",
              "aftertaste", "acidity", "body", "balance", "uniformity", "clean_cup", "sweetness", "cupper_points",
              "total_cup_points", "moisture", "category_one_defects", "quakers", "color", "category_two_defects",
              "unit_of_measurement", "altitude_low_meters", "altitude_high_meters", "altitude_mean_meters")
PARTY_KEYS = ("owner", "country_of_origin", "region", "farm_name", "lot_number", "mill", "company", "producer")
BOX_BY = ("category_one_defects", "category_two_defects", "quakers", "moisture")
SCATTER_X = ("cupper_points", "moisture", "altitude_mean_meters")
SENSORY = ("cupper_points", "aroma", "flavor", "aftertaste", "acidity", "body", "balance")
ORIGIN = ("country_of_origin", "region", "moisture", "category_one_defects", "category_two_defects", "cupper_points")
FLAVOR = ("country_of_origin", "region", "flavor", "aftertaste", "balance")
SCORES = ("aroma", "flavor", "aftertaste", "acidity", "body", "balance", "uniformity", "clean_cup", "sweetness", "cupper_points")
ALTITUDE_SHOWN_BELOW = 5000


def clean_coffee(raw: DataFrame) -> DataFrame:
    """Drop unused columns, null tokens to null, parse years and dates, feet to metres."""
    df = blanks_to_null(raw.drop(*DROPPED), NULL_TOKENS)
    df = df.withColumns({"harvest_year": suffix_year(F.col("harvest_year")),
                         "grading_date": parse_mdy(F.col("grading_date"))})
    df = relational.convert_units(df, ALTITUDES, "unit_of_measurement", "ft", "m", FEET_TO_METRES)
    return df.select(*CLEAN_COLS)


class CoffeeStudy:
    def __init__(self, spark: SparkSession, source_dir: str, p: float = 0.1):
        self.spark, self.source_dir, self.p = spark, source_dir, p
        self.fits: dict[tuple[str, ...], OlsFit] = {}

    @cached_property
    def fingerprint(self):
        return source_fingerprint(self.spark, [table_path(self.source_dir, "coffee_grades")])

    def _path(self, name: str) -> str:
        return work_dir(self.spark, "coffee", f"{name}-{digest(self.fingerprint, self.p)}")

    @property
    def raw(self) -> DataFrame:
        return self.spark.read.parquet(table_path(self.source_dir, "coffee_grades"))

    def write_clean(self) -> DataFrame:
        return published(clean_coffee(self.raw), self._path("clean"))

    @cached_property
    def clean(self) -> DataFrame:
        return persisted(self.spark, self._path("clean"), lambda: clean_coffee(self.raw))

    @cached_property
    def split(self) -> DataFrame:
        def build():
            return three_way_split(self.clean, TARGET, F.col("x").cast("string"), (), self.p)
        return persisted(self.spark, self._path("split3"), build, ("split",))

    def rows(self, *names: str) -> DataFrame:
        return self.split.where(F.col("split").isin(*names))

    @property
    def modelling(self) -> DataFrame:
        """Train and test rows together: the rows the linear fits and charts use."""
        return self.rows("train", "test")

    def kept_heldout(self) -> DataFrame:
        return relational.keep_seen(self.rows("test", "validation"), self.rows("train"), PARTY_KEYS)

    def fit(self, predictors: tuple[str, ...]) -> OlsFit:
        if predictors not in self.fits:
            self.fits[predictors] = ols(self.modelling, TARGET, predictors)
        return self.fits[predictors]


# ---------------------------------------------------------------- query functions

def coffee_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    return CoffeeStudy(spark, source_dir).write_clean()


def coffee_split(spark: SparkSession, source_dir: str) -> DataFrame:
    return CoffeeStudy(spark, source_dir).split.select("x", "split")


def coffee_keep_seen(spark: SparkSession, source_dir: str) -> DataFrame:
    return CoffeeStudy(spark, source_dir).kept_heldout().select("x", "split")


def coffee_rows_not_in(spark: SparkSession, source_dir: str) -> DataFrame:
    st = CoffeeStudy(spark, source_dir)
    left = st.rows("test", "validation")
    return relational.rows_not_in(left, st.kept_heldout(), on=CLEAN_COLS).select("x", "split")


def coffee_profile(spark: SparkSession, source_dir: str, threshold: float = 0.9, study: CoffeeStudy | None = None) -> DataFrame:
    clean = (study or CoffeeStudy(spark, source_dir)).clean
    card = profile.cardinality_profile(clean)
    comp = profile.completeness_profile(clean).select("column", "completeness")
    return card.join(comp, "column").select("column", "n_distinct", "completeness",
                                            (F.col("completeness") >= threshold).alias("complete"))


def coffee_correlations(spark: SparkSession, source_dir: str, study: CoffeeStudy | None = None) -> DataFrame:
    clean = (study or CoffeeStudy(spark, source_dir)).clean
    return profile.correlation_matrix(clean, profile.numeric_columns(clean, exclude=("x",)), digits=2)


def coffee_pair_correlation(spark: SparkSession, source_dir: str, col: str = "moisture") -> DataFrame:
    rows = CoffeeStudy(spark, source_dir).modelling
    pair = rows.select(F.col(col).cast("double").alias("a"), F.col(TARGET).alias("b")).dropna("any")
    return pair.agg(F.lit(col).alias("col"), F.count(F.lit(1)).alias("n"),
                    profile.pearson(F.col("a"), F.col("b")).alias("r"))


def coffee_box_stats(spark: SparkSession, source_dir: str, study: CoffeeStudy | None = None) -> DataFrame:
    rows = (study or CoffeeStudy(spark, source_dir)).modelling
    stacked = chartdata.stack_columns(rows, BOX_BY, TARGET)
    return chartdata.box_stats(stacked, TARGET, ["by", "value"])


def coffee_scatter_fit(spark: SparkSession, source_dir: str, study: CoffeeStudy | None = None) -> DataFrame:
    rows = (study or CoffeeStudy(spark, source_dir)).modelling
    return chartdata.scatter_with_fit(rows, TARGET, SCATTER_X,
                                      show={"altitude_mean_meters": F.col("altitude_mean_meters") < ALTITUDE_SHOWN_BELOW})


def coffee_effects_leaderboard(spark: SparkSession, source_dir: str, study: CoffeeStudy | None = None) -> DataFrame:
    st = study or CoffeeStudy(spark, source_dir)
    train, test = st.rows("train"), st.rows("test")
    mean = fit_effects(train, TARGET, [])
    models = {"1": mean,
              "2": fit_effects(train, TARGET, ["country_of_origin"], mu=mean.mu),
              "3": fit_effects(train, TARGET, ["cupper_points"], mu=mean.mu)}
    names = F.when(F.col("model") == "1", "mean").when(F.col("model") == "2", "country").otherwise("cupper_points")
    return score_models(test, models, TARGET).select(
        F.col("model").cast("int").alias("seq"), names.alias("model"), "rmse", "n", "n_fallback")


def _ols_with_r2(spark, fit: OlsFit) -> DataFrame:
    return coefficient_table(spark, fit, [("(r2)", fit.r2, None, None, None)])


def coffee_ols_sensory(spark: SparkSession, source_dir: str) -> DataFrame:
    st = CoffeeStudy(spark, source_dir)
    return coefficient_table(spark, st.fit(SENSORY))


def coffee_ols_origin(spark: SparkSession, source_dir: str) -> DataFrame:
    return _ols_with_r2(spark, CoffeeStudy(spark, source_dir).fit(ORIGIN))


def coffee_ols_flavor(spark: SparkSession, source_dir: str) -> DataFrame:
    return _ols_with_r2(spark, CoffeeStudy(spark, source_dir).fit(FLAVOR))


OLS_MODELS = (("sensory", SENSORY), ("origin", ORIGIN), ("flavor", FLAVOR))


def coffee_ols_fit_stats(spark: SparkSession, source_dir: str, study: CoffeeStudy | None = None) -> DataFrame:
    """Fit statistics of the three coffee regressions, one row per model, so the fits can
    be compared on one scale: rows used, rank, residual degrees of freedom, residual
    minimum, quartiles and maximum, sigma, R squared, adjusted R squared and F."""
    st = study or CoffeeStudy(spark, source_dir)
    out = None
    for name, preds in OLS_MODELS:
        fit = st.fit(preds)
        row = residual_summary(st.modelling, fit, preds).select(
            F.lit(name).alias("model"), F.lit(fit.n).cast("long").alias("n"), F.lit(fit.rank).cast("int").alias("p"),
            F.lit(fit.df_resid).cast("long").alias("df"), "res_min", "res_q1", "res_median", "res_q3", "res_max",
            *[F.lit(v).cast("double").alias(k) for k, v in
              (("sigma", fit.sigma), ("r2", fit.r2), ("adj_r2", fit.adj_r2), ("f_stat", fit.f_stat))])
        out = row if out is None else out.unionByName(row)
    return out


def coffee_split_summary(spark: SparkSession, source_dir: str, study: CoffeeStudy | None = None) -> DataFrame:
    s = (study or CoffeeStudy(spark, source_dir)).split
    y = F.col(TARGET)
    return s.groupBy("split").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct(F.struct("country_of_origin")).alias("n_countries"),
        F.avg(y).alias("mean"), F.stddev_samp(y).alias("sd"), F.median(y).alias("median"),
        F.min(y).alias("min"), F.max(y).alias("max"), F.max("grading_date").alias("latest_grading"))


def coffee_approx_cardinality(spark: SparkSession, source_dir: str, rsd: float = 0.02) -> DataFrame:
    raw = CoffeeStudy(spark, source_dir).raw
    est = profile.cardinality_profile(raw, approx_rsd=rsd)
    n = raw.agg(F.count(F.lit(1)).alias("n_rows"))
    return est.crossJoin(F.broadcast(n)).select("column", F.least("n_distinct", "n_rows").alias("n_distinct"), "n_rows")


def coffee_category_strength(spark: SparkSession, source_dir: str, study: CoffeeStudy | None = None) -> DataFrame:
    """How much of the variance of the total each text column explains, by its own levels.

    ``adj_r2`` makes columns with many levels comparable to those with few.
    """
    rows = (study or CoffeeStudy(spark, source_dir)).modelling.select(*CLEAN_COLS)
    cells = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("level")) for c in profile.string_columns(rows)])
    levels = (rows.select(F.col(TARGET).alias("y"), F.inline(cells)).groupBy("column", "level")
              .agg(F.count("y").alias("n"), F.avg("y").alias("mean"), (F.var_pop("y") * F.count("y")).alias("within"),
                   F.min("y").alias("low"), F.max("y").alias("high")))
    used = F.col("level").isNotNull()
    columns = levels.groupBy("column").agg(
        F.sum(F.when(used, F.col("n")).otherwise(0)).alias("rows"), F.count("level").alias("n_levels"),
        (F.sum(F.when(used, F.col("n") * F.col("mean"))) / F.sum(F.when(used, F.col("n")))).alias("m"),
        F.sum(F.when(used, F.col("within"))).alias("within"),
        (F.max(F.when(used, F.col("high"))) > F.min(F.when(used, F.col("low")))).alias("varies"))
    between = (levels.where(used).select("column", "n", "mean").join(columns.select("column", "m"), "column")
               .groupBy("column").agg(F.sum(F.col("n") * (F.col("mean") - F.col("m")) ** 2).alias("between")))
    r2 = F.when(F.col("varies"), F.col("between") / (F.col("between") + F.col("within")))
    adjusted = 1 - F.try_divide((1 - r2) * (F.col("rows") - 1), F.col("rows") - F.col("n_levels"))
    return columns.join(between, "column", "left").select(
        "column", F.col("rows").alias("n"), "n_levels", F.round(r2, 6).alias("r2"), F.round(adjusted, 6).alias("adj_r2"))


def coffee_country_classifier(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which countries the ten scores of a lot are taken for, against always naming the commonest country."""
    rows = CoffeeStudy(spark, source_dir).split.where("country_of_origin is not null")
    countries = stored(class_moments(rows.where("split = 'train'"), "country_of_origin", SCORES), "country-moments")
    commonest = countries.agg(F.min_by("label", F.struct(-F.col("n"), F.col("label"))).alias("commonest"))
    found = classify(rows.where("split = 'test'"), countries, SCORES).groupBy(
        F.col("country_of_origin").alias("actual"), "predicted").agg(F.count("*").alias("n"))
    found = stored(found.crossJoin(F.broadcast(commonest)), "confusion")
    share = lambda hit: (F.sum(F.when(hit, F.col("n")).otherwise(0)) / F.sum("n"))
    totals = found.agg(share(F.col("actual") == F.col("predicted")).alias("accuracy"), share(F.col("actual") == F.col("commonest")).alias("baseline"))
    return found.drop("commonest").crossJoin(F.broadcast(totals))


#: The tables that the study leaves for a report.
REPORT = (coffee_profile, coffee_correlations, coffee_split_summary, coffee_category_strength, coffee_box_stats,
          coffee_scatter_fit, coffee_effects_leaderboard, coffee_ols_fit_stats)


def coffee_study(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean, profile, split, fit the three effects models and six linear fits; one result row each.

    Also saves the tables of ``REPORT`` in ``out_dir``, by default below the checkpoint root.
    """
    st = CoffeeStudy(spark, source_dir)
    st.write_clean()
    save_artifacts({table.__name__: table(spark, source_dir, study=st) for table in REPORT}, out_dir or st._path("report"))
    effects = coffee_effects_leaderboard(spark, source_dir, st).select(
        F.lit("effects").alias("kind"), "model", F.lit("rmse_test").alias("metric"), F.col("rmse").alias("value"),
        F.col("n").cast("long").alias("n"))
    lines = coffee_scatter_fit(spark, source_dir, st).select(
        F.lit("line").alias("kind"), F.col("x_col").alias("model"), F.lit("r2").alias("metric"),
        F.col("r2").alias("value"), F.col("n").cast("long").alias("n"))
    fits = [(name, st.fit(preds)) for name, preds in OLS_MODELS]
    ols_rows = spark.createDataFrame([("ols", name, "r2", f.r2, f.n) for name, f in fits],
                                     "kind string, model string, metric string, value double, n long")
    return effects.unionByName(lines).unionByName(ols_rows)
