"""Random forests over numeric and text predictors."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame


def fit_forest(df: DataFrame, target: str, predictors: Sequence[str], trees: int, depth: int, seed: int) -> PipelineModel:
    """A forest that splits text predictors by sets of their levels; ``transform`` adds ``prediction``.

    Levels unseen in ``df`` are one level of their own. Rows with a null predictor are left out of the fit,
    and ``transform`` drops them.
    """
    text = [f.name for f in df.schema.fields if f.name in predictors and f.dataType.typeName() == "string"]
    indexed = [f"{c}_level" if c in text else c for c in predictors]
    steps = [StringIndexer(inputCol=c, outputCol=f"{c}_level", handleInvalid="keep") for c in text]
    levels = [df.select(c).distinct().count() + 1 for c in text]
    return Pipeline(stages=[
        *steps, VectorAssembler(inputCols=indexed, outputCol="predictors", handleInvalid="skip"),
        RandomForestRegressor(featuresCol="predictors", labelCol=target, numTrees=trees, maxDepth=depth, seed=seed, maxBins=max(32, *levels, 2)),
    ]).fit(df.select(target, *predictors).dropna())
