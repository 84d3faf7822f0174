"""Per-target regression models on the monthly feature tables (Spark MLlib).

One model is fitted per target on the same feature columns.  The fits of the
different targets are independent Spark jobs and run concurrently from a
small thread pool.  Fitted models are kept in a per-session store keyed by
the training rows and the parameters, so scoring, importances and forecasts
that need the same models reuse one fit.
"""

from __future__ import annotations

import math
import threading
from concurrent.futures import ThreadPoolExecutor
from dataclasses import astuple, dataclass
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor, RandomForestRegressor
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimcast.functions.columns import clamp_non_negative
from claimcast.operators.series import TARGETS
from claimcast.session import ensure_checkpoint_dir

ROWS_PER_TRAINING_PARTITION = 200_000
MOST_STORED = 32


@dataclass(frozen=True)
class BoostingParams:
    """Squared-loss gradient boosting.

    ``learning_rate`` is the shrinkage applied to each tree fitted to the
    residuals.  MLlib fits its trees to the loss gradient, which for squared
    error is twice the residual, so its ``stepSize`` is half the rate.
    MLlib has no minimum-rows-to-split setting; ``min_rows_per_leaf`` rows on
    each side already require ``2 * min_rows_per_leaf`` rows to split.
    """
    n_trees: int = 200
    learning_rate: float = 0.05
    max_depth: int = 5
    min_rows_to_split: int = 5
    min_rows_per_leaf: int = 3
    seed: int = 42
    max_bins: int = 128

    def estimator(self, label: str, features: str = "features") -> GBTRegressor:
        return GBTRegressor(featuresCol=features, labelCol=label, predictionCol=f"pred_{label}",
                            lossType="squared", maxIter=self.n_trees,
                            stepSize=self.learning_rate / 2.0, maxDepth=self.max_depth,
                            minInstancesPerNode=max(self.min_rows_per_leaf,
                                                    math.ceil(self.min_rows_to_split / 2)),
                            maxBins=self.max_bins, subsamplingRate=1.0,
                            featureSubsetStrategy="all", seed=self.seed)


@dataclass(frozen=True)
class ForestParams:
    """Random forest of regression trees (variance impurity)."""
    n_trees: int = 100
    max_depth: int = 8
    min_rows_per_leaf: int = 1
    feature_subset: str = "onethird"
    seed: int = 42
    max_bins: int = 128

    def estimator(self, label: str, features: str = "features") -> RandomForestRegressor:
        return RandomForestRegressor(featuresCol=features, labelCol=label,
                                     predictionCol=f"pred_{label}", numTrees=self.n_trees,
                                     maxDepth=self.max_depth,
                                     minInstancesPerNode=self.min_rows_per_leaf,
                                     featureSubsetStrategy=self.feature_subset,
                                     maxBins=self.max_bins, seed=self.seed)


@dataclass(frozen=True)
class RidgeParams:
    """Minimise sum((y - b - x.w)^2) + alpha * |w|^2 on unscaled features,
    with an unpenalised intercept."""
    alpha: float = 1.0


_STORE: dict[tuple, dict] = {}
_STORE_LOCK = threading.Lock()


def assemble(df: DataFrame, feature_cols: Sequence[str], out: str = "features") -> DataFrame:
    return VectorAssembler(inputCols=list(feature_cols), outputCol=out,
                           handleInvalid="error").transform(df)


def drop_incomplete(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows with a value in every one of ``columns``."""
    return df.dropna(subset=list(columns))


def _training_frame(train: DataFrame, feature_cols: Sequence[str], targets: Sequence[str]) -> DataFrame:
    cols = [F.col(c).cast("double").alias(c) for c in [*feature_cols, *targets]]
    complete = drop_incomplete(train.select(*cols), [*feature_cols, *targets])
    return assemble(complete, feature_cols).select("features", *targets).cache()


def _fingerprint(frame: DataFrame) -> tuple:
    """Row count and summed row hashes: equal for equal training rows in any order."""
    row = F.xxhash64(vector_to_array("features"), *[c for c in frame.columns if c != "features"])
    return tuple(frame.agg(F.count(F.lit(1)), F.sum(row.cast("decimal(38,0)"))).first())


def _store_key(kind: str, frame: DataFrame, params, feature_cols, targets) -> tuple:
    spark = frame.sparkSession
    return (spark.sparkContext.applicationId, kind, _fingerprint(frame), astuple(params),
            tuple(feature_cols), tuple(targets))


def _fit_each(frame: DataFrame, targets: Sequence[str], make) -> dict:
    with ThreadPoolExecutor(max_workers=max(1, len(targets))) as pool:
        futures = {t: pool.submit(lambda t=t: make(t).fit(frame)) for t in targets}
        return {t: f.result() for t, f in futures.items()}


def _fit_cached(kind: str, train: DataFrame, feature_cols, targets, params, make) -> dict:
    frame = _training_frame(train, feature_cols, targets)
    try:
        key = _store_key(kind, frame, params, feature_cols, targets)
        with _STORE_LOCK:
            if key in _STORE:
                return _STORE[key]
        rows = frame.coalesce(max(1, math.ceil(key[2][0] / ROWS_PER_TRAINING_PARTITION)))
        if kind == "boosted":
            # Each tree takes several jobs, whose tasks all carry the plan behind their rows.
            ensure_checkpoint_dir(frame.sparkSession)
            rows = rows.checkpoint()
        models = _fit_each(rows, targets, make)
    finally:
        frame.unpersist()
    with _STORE_LOCK:
        _STORE[key] = models
        while len(_STORE) > MOST_STORED:
            del _STORE[next(iter(_STORE))]
    return models


def fit_boosted(train: DataFrame, feature_cols: Sequence[str], targets: Sequence[str] = TARGETS,
                params: BoostingParams = BoostingParams()) -> dict:
    """One boosted model per target, fitted on the same feature columns."""
    return _fit_cached("boosted", train, feature_cols, targets, params, params.estimator)


def save_models(models: dict, path: str) -> None:
    """Write each target's model to a folder of its own under ``path``, which must be new."""
    for target, model in models.items():
        model.save(f"{path}/{target}")


def load_boosted(path: str, targets: Sequence[str] = TARGETS) -> dict:
    """The boosted models that ``save_models`` wrote."""
    return {t: GBTRegressionModel.load(f"{path}/{t}") for t in targets}


def fit_forest(train: DataFrame, feature_cols: Sequence[str], targets: Sequence[str] = TARGETS,
               params: ForestParams = ForestParams()) -> dict:
    """One random forest per target."""
    return _fit_cached("forest", train, feature_cols, targets, params, params.estimator)


class RidgeModel:
    """A fitted ridge regression that adds its prediction as a column expression."""

    def __init__(self, coefficients: np.ndarray, intercept: float, features: str, prediction: str):
        self.coefficients = Vectors.dense(coefficients)
        self.intercept = intercept
        self.features = features
        self.prediction = prediction

    def copy(self) -> RidgeModel:
        return RidgeModel(self.coefficients.toArray(), self.intercept, self.features, self.prediction)

    def setFeaturesCol(self, name: str) -> None:
        self.features = name

    def setPredictionCol(self, name: str) -> None:
        self.prediction = name

    def transform(self, df: DataFrame) -> DataFrame:
        weights = F.array(*[F.lit(float(w)) for w in self.coefficients.toArray()])
        products = F.zip_with(vector_to_array(F.col(self.features)), weights, lambda x, w: x * w)
        return df.withColumn(self.prediction, F.aggregate(products, F.lit(self.intercept), lambda a, x: a + x))


@dataclass(frozen=True)
class RidgeEstimator:
    """Ridge by QR decomposition, which stays exact where features differ widely in scale.

    Each partition of the centred rows is reduced to its triangular factor, and
    the factors to one, so only a matrix as wide as the features reaches the driver.
    """
    label: str
    alpha: float

    def fit(self, frame: DataFrame) -> RidgeModel:
        means = frame.agg(Summarizer.mean(F.col("features")).alias("x"), F.avg(self.label).alias("y")).first()
        if means["x"] is None:
            raise ValueError("no complete training rows")
        center = np.append(means["x"].toArray(), means["y"])
        width = len(center)

        def triangle(batches, middle):
            held = np.empty((0, width))
            for batch in batches:
                held = np.linalg.qr(np.vstack([held, np.stack(batch["row"]) - middle]), mode="r")
            yield pd.DataFrame({"row": list(held)})

        rows = frame.select(F.array_append(vector_to_array("features"), F.col(self.label)).alias("row"))
        parts = rows.mapInPandas(lambda b: triangle(b, center), "row array<double>")
        whole = parts.repartition(1).mapInPandas(lambda b: triangle(b, 0.0), "row array<double>").toPandas()
        penalty = np.hstack([np.sqrt(self.alpha) * np.eye(width - 1), np.zeros((width - 1, 1))])
        r = np.linalg.qr(np.vstack([np.stack(whole["row"]), penalty]), mode="r")
        weights = np.linalg.solve(r[:width - 1, :width - 1], r[:width - 1, -1])
        return RidgeModel(weights, float(center[-1] - center[:-1] @ weights), "features", f"pred_{self.label}")


def fit_ridge(train: DataFrame, feature_cols: Sequence[str], targets: Sequence[str] = TARGETS,
              params: RidgeParams = RidgeParams()) -> dict:
    """One ridge regression per target: the exact minimiser of the objective in ``RidgeParams``."""
    return _fit_cached("ridge", train, feature_cols, targets, params, lambda t: RidgeEstimator(t, params.alpha))


def model_scorer(models: dict, feature_cols: Sequence[str], clamp: bool = False):
    """A ``DataFrame -> DataFrame`` scorer adding ``pred_<target>`` columns.

    Models are applied one after another to the same assembled vector, so
    every target is scored from the same feature row.
    """
    def score(df: DataFrame) -> DataFrame:
        out = assemble(df, feature_cols, "_features")
        for t, model in models.items():
            m = model.copy()
            m.setFeaturesCol("_features")
            m.setPredictionCol(f"pred_{t}")
            out = m.transform(out)
        out = out.drop("_features")
        if clamp:
            out = out.withColumns({f"pred_{t}": clamp_non_negative(f"pred_{t}") for t in models})
        return out
    return score


def feature_importance(models: dict, feature_cols: Sequence[str]) -> DataFrame:
    """Impurity importance per target and feature, ranked within each target
    (largest first, ties by feature name)."""
    from pyspark.sql import SparkSession
    spark = SparkSession.getActiveSession()
    rows = []
    for t, model in models.items():
        values = model.featureImportances.toArray().tolist()
        rows += [(t, f, float(v)) for f, v in zip(feature_cols, values)]
    schema = T.StructType([T.StructField("target", T.StringType()),
                           T.StructField("feature", T.StringType()),
                           T.StructField("importance", T.DoubleType())])
    df = spark.createDataFrame(rows, schema)
    w = Window.partitionBy("target").orderBy(F.desc("importance"), F.asc("feature"))
    return df.withColumn("rank", F.row_number().over(w).cast("int"))


def ridge_coefficients(models: dict, feature_cols: Sequence[str]) -> DataFrame:
    """Intercept and coefficients of fitted linear models as rows."""
    from pyspark.sql import SparkSession
    spark = SparkSession.getActiveSession()
    rows = []
    for t, model in models.items():
        rows.append((t, "intercept", float(model.intercept)))
        rows += [(t, f, float(v)) for f, v in zip(feature_cols, model.coefficients.toArray().tolist())]
    return spark.createDataFrame(rows, "target string, term string, coefficient double")
