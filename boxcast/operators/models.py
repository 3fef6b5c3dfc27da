"""Model presets on Spark MLlib and a saveable bundle of preprocessing plus model.

Linear models are fitted on standardized inputs (see
:class:`boxcast.operators.preprocess.Preprocessor`) with MLlib's own
standardization off, and their penalties are converted so the fitted
coefficients equal those of the usual textbook objectives:

* logistic regression with inverse strength ``C`` on the summed loss is fitted
  by Newton's method (:mod:`boxcast.operators.newton`);
* ridge with strength ``alpha`` on the summed squared error:
  ``regParam = alpha * sd(y) / n``;
* elastic net with strength ``alpha`` and L1 share ``rho`` on the mean
  squared error: ``regParam = alpha*rho + alpha*(1-rho)*sd(y)`` and
  ``elasticNetParam = alpha*rho / regParam``,

where ``sd(y)`` is the population deviation of the training label (MLlib
fits on the label scaled by it). Trees use seed 42; ``balanced`` models read a
per-row class weight.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field
from typing import Callable

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import GBTRegressor, LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxcast.operators.newton import NewtonLogistic
from boxcast.operators.preprocess import Preprocessor, balanced_weights
from boxcast.session import checkpoint_dir

SEED = 42
# Training rows per partition: linear fits are cheap per row and pay per task; tree fits are compute-heavy.
ROWS_PER_PARTITION = {"linear": 200_000, "trees": 2_000}
FEATURES = "__features"
WEIGHT = "__weight"


@dataclass(frozen=True)
class TrainStats:
    """What penalty conversions need to know about the training rows."""

    rows: int
    weight_total: float
    label_sd: float


@dataclass(frozen=True)
class ModelSpec:
    """A named model: its task, whether it balances classes, and how to build it."""

    name: str
    task: str  # "classification" or "regression"
    build: Callable[[TrainStats, str], object]
    balanced: bool = False
    family: str = "trees"  # "linear" or "trees": sets how finely the training rows are spread


def _weight(balanced: bool) -> dict:
    return {"weightCol": WEIGHT} if balanced else {}


def logistic(name: str = "logistic_regression", C: float = 1.0, max_iter: int = 2000, balanced: bool = False) -> ModelSpec:
    def build(s: TrainStats, label: str):
        return NewtonLogistic(FEATURES, label, WEIGHT if balanced else None, 1.0 / C, max_iter)

    return ModelSpec(name, "classification", build, balanced, "linear")


def forest_classifier(
    name: str = "random_forest", trees: int = 250, depth: int = 10, leaf: int = 5, balanced: bool = True,
    max_bins: int = 64,
) -> ModelSpec:
    def build(s: TrainStats, label: str):
        return RandomForestClassifier(
            featuresCol=FEATURES, labelCol=label, numTrees=trees, maxDepth=depth, minInstancesPerNode=leaf,
            featureSubsetStrategy="sqrt", seed=SEED, maxBins=max_bins, maxMemoryInMB=512, cacheNodeIds=True,
            **_weight(balanced),
        )

    return ModelSpec(name, "classification", build, balanced)


def boosted_classifier(
    name: str = "gradient_boosting", trees: int = 150, rate: float = 0.05, depth: int = 2, max_bins: int = 64
) -> ModelSpec:
    def build(s: TrainStats, label: str):
        return GBTClassifier(
            featuresCol=FEATURES, labelCol=label, maxIter=trees, stepSize=rate, maxDepth=depth, seed=SEED,
            maxBins=max_bins, cacheNodeIds=True,
        )

    return ModelSpec(name, "classification", build, False)


def ridge(name: str = "ridge", alpha: float = 10.0) -> ModelSpec:
    def build(s: TrainStats, label: str):
        reg = alpha * s.label_sd / max(s.rows, 1)
        return LinearRegression(
            featuresCol=FEATURES, labelCol=label, regParam=reg, elasticNetParam=0.0, solver="normal",
            standardization=False,
        )

    return ModelSpec(name, "regression", build, False, "linear")


def elastic_net(name: str = "elastic_net", alpha: float = 0.1, l1_ratio: float = 0.5) -> ModelSpec:
    def build(s: TrainStats, label: str):
        reg = alpha * l1_ratio + alpha * (1 - l1_ratio) * s.label_sd
        enet = alpha * l1_ratio / reg if reg > 0 else 0.0
        return LinearRegression(
            featuresCol=FEATURES, labelCol=label, regParam=reg, elasticNetParam=enet, standardization=False,
            maxIter=1000, tol=1e-6,
        )

    return ModelSpec(name, "regression", build, False, "linear")


def forest_regressor(
    name: str = "random_forest", trees: int = 300, depth: int = 12, leaf: int = 1, max_bins: int = 64
) -> ModelSpec:
    def build(s: TrainStats, label: str):
        return RandomForestRegressor(
            featuresCol=FEATURES, labelCol=label, numTrees=trees, maxDepth=depth, minInstancesPerNode=leaf,
            featureSubsetStrategy="all", seed=SEED, maxBins=max_bins, maxMemoryInMB=512, cacheNodeIds=True,
        )

    return ModelSpec(name, "regression", build)


def boosted_regressor(
    name: str = "gradient_boosting", trees: int = 100, rate: float = 0.05, depth: int = 2, max_bins: int = 64
) -> ModelSpec:
    def build(s: TrainStats, label: str):
        return GBTRegressor(
            featuresCol=FEATURES, labelCol=label, maxIter=trees, stepSize=rate, maxDepth=depth, lossType="squared",
            seed=SEED, maxBins=max_bins, cacheNodeIds=True,
        )

    return ModelSpec(name, "regression", build)


def train_stats(train: DataFrame, label: str, weight: str | None) -> TrainStats:
    y = F.col(label).cast("double")
    w = F.col(weight) if weight else F.lit(1.0)
    row = train.agg(F.count(F.lit(1)).alias("n"), F.sum(w).alias("w"), F.stddev_pop(y).alias("sd")).first()
    return TrainStats(int(row["n"]), float(row["w"] or 0.0), float(row["sd"] or 0.0))


@dataclass
class FittedModel:
    """A fitted model with its preprocessing and the ordered feature list it reads.

    ``score`` applies the saved preprocessing and model to any table holding
    the feature columns (missing columns fail) and returns the ``keep``
    columns with ``pred`` (and ``prob``, the class-1 probability, for
    classifiers).
    """

    name: str
    task: str
    label: str
    pre: Preprocessor
    pipeline: PipelineModel
    meta: dict = field(default_factory=dict)

    @property
    def features(self) -> list[str]:
        return self.pre.features

    def score(self, df: DataFrame, keep: list[str]) -> DataFrame:
        cols = [F.col(f"`{k}`") for k in keep]
        out = self.pipeline.transform(df.select(*cols, array_to_vector(self.pre.values()).alias(FEATURES)))
        if self.task == "classification":
            return out.select(
                *cols, F.col("prediction").cast("int").alias("pred"),
                vector_to_array(F.col("probability"))[1].alias("prob"),
            )
        return out.select(*cols, F.col("prediction").alias("pred"))

    def attach(self, df: DataFrame, name: str) -> DataFrame:
        """``df`` with column ``name``: the class-1 probability of a classifier, else the predicted value.

        Several models can so be applied to the same rows in one pass.
        """
        out = self.model_stage().transform(df.withColumn(FEATURES, array_to_vector(self.pre.values())))
        found = vector_to_array(F.col("probability"))[1] if self.task == "classification" else F.col("prediction")
        return out.select(*[F.col(f"`{c}`") for c in df.columns], found.alias(name))

    def model_stage(self):
        return self.pipeline.stages[-1]

    def save(self, path: str) -> None:
        """Write the bundle under ``path`` (any Hadoop-compatible folder), replacing earlier output."""
        spark = SparkSession.builder.getOrCreate()
        self.pipeline.write().overwrite().save(f"{path}/model")
        info = {"name": self.name, "task": self.task, "label": self.label, "pre": self.pre.to_json(), "meta": self.meta}
        spark.createDataFrame([(json.dumps(info),)], "json string").coalesce(1).write.mode("overwrite").text(f"{path}/info")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FittedModel":
        info = json.loads(spark.read.text(f"{path}/info").first()[0])
        return cls(
            info["name"], info["task"], info["label"], Preprocessor.from_json(info["pre"]),
            PipelineModel.load(f"{path}/model"), info.get("meta", {}),
        )


def fit_model(
    spec: ModelSpec,
    train: DataFrame,
    features: list[str],
    label: str,
    pre: Preprocessor | None = None,
    **pre_options,
) -> FittedModel:
    """Fit preprocessing (unless given) and the model on ``train``.

    Rows without a label are left out. The preprocessed training matrix is
    spread over about one partition per ``ROWS_PER_PARTITION[family]`` rows,
    so linear fits do not pay for many nearly empty
    tasks in every iteration while tree fits use every core. The matrix is not
    persisted here: MLlib caches its own compact form of the rows (feature
    blocks or binned tree points) for the iterations. Callers that fit several
    models on one split should persist the split itself.
    """
    # Tree learners cut the lineage of their node caches every 10 iterations in the shared checkpoint folder.
    checkpoint_dir(train.sparkSession)
    rows = train.filter(F.col(label).isNotNull())
    if spec.task == "classification":
        rows = rows.withColumn(label, F.col(label).cast("double"))
    if pre is None:
        pre = Preprocessor.fit(rows, features, **pre_options)
    if spec.balanced:
        rows = balanced_weights(rows, label, WEIGHT)
    weight = [WEIGHT] if spec.balanced else []
    x = rows.select(F.col(label).cast("double").alias(label), *weight, array_to_vector(pre.values()).alias(FEATURES))
    stats = train_stats(x, label, WEIGHT if spec.balanced else None)
    estimator = spec.build(stats, label)
    parts = max(1, -(-stats.rows // ROWS_PER_PARTITION[spec.family]))
    pipeline = Pipeline(stages=[estimator]).fit(x.repartition(parts))
    meta = {"train_rows": stats.rows}
    return FittedModel(spec.name, spec.task, label, pre, pipeline, meta)
