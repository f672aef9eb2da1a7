"""Runtime models: the model frame, four regressors, predictions and metrics.

The runtime label is heavy-tailed, so three of the four models learn
ln(runtime + 1) and report exp(prediction) seconds (one second high, as the
workload has always reported it; ``exact=True`` uses expm1).  The short-queue
model learns seconds directly.  Models are MLlib estimators trained on a
cached frame; categorical features are encoded by joins against
tables fitted on training rows only, so test rows never change an encoder.

Frames may hold equal rows once, with their number in the column ``copies``:
they then weigh as much in models, encoders and metrics as all their copies.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, field

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import DecisionTreeRegressionModel, DecisionTreeRegressor, GBTRegressionModel, GBTRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobcast.config import Workload
from jobcast.functions.copies import COPIES, copies_of
from jobcast.operators import encoding
from jobcast.operators.dataset import queue_segment
from jobcast.workspace import Workspace

CATEGORICAL = (
    "user_name",
    "user_group",
    "queue_name",
    "tool_extracted",
    "cluster_name",
    "project_name",
    "user_skills",
    "ifrs_type",
    "technology",
    "pf_level_6",
    "project_life_cycle",
    "project_mag_code",
    "milestone_code_mapping",
)
NUMERIC = ("mem_req", "num_slots", "STDEV_runtime", "moving_average")
LABEL = "target_runtime"
FRAME_COLUMNS = (*CATEGORICAL, *NUMERIC, LABEL, "split", "segment")
ROW_IDS = ("row_sha2", "job_description")


def model_frame(sets: DataFrame, cfg: Workload, keep: tuple[str, ...] = ROW_IDS) -> DataFrame:
    """The 17 features, label, split and queue segment of each train/test row."""
    return sets.select(
        *CATEGORICAL,
        *NUMERIC,
        F.col(LABEL).cast("double").alias(LABEL),
        "split",
        queue_segment(F.col("queue_name"), cfg).alias("segment"),
        *[F.col(k).alias(f"_{k}") for k in keep],
        *[c for c in (COPIES,) if c in sets.columns],
    )


def log_label(label: Column) -> Column:
    """ln(label + 1)."""
    return F.log1p(label)


def restore_label(prediction: Column, exact: bool = False) -> Column:
    """Seconds from a log-scale prediction: exp(p), or exp(p) - 1 when exact."""
    return F.expm1(prediction) if exact else F.exp(prediction)


@dataclass(frozen=True)
class ModelSpec:
    """One runtime model: which rows, how to encode, which learner."""

    name: str
    segment: str | None  # None: all rows
    log_target: bool
    encoder: str  # "binary" or "target"
    learner: str  # "tree" or "gbt"
    params: dict = field(default_factory=dict)
    relative: bool = False  # weight rows by 1 / (1 + label), so that long runs don't outweigh the rest
    numeric: tuple[str, ...] = NUMERIC


def model_specs(cfg: Workload) -> dict[str, ModelSpec]:
    """The four models: one tree over all queues and a boosted model per segment.

    MLlib's boosting weights each tree by ``stepSize`` times a gradient of
    2 x residual under squared loss, so step sizes are half the nominal
    learning rates (0.1 for the short and medium models, 0.05 for batch).
    """
    return {
        "unified": ModelSpec("unified", None, True, "binary", "tree",
                             {"maxDepth": 10, "minInstancesPerNode": 50, "maxBins": 64}),
        "batchq": ModelSpec("batchq", "batchq", True, "target", "gbt",
                            {"maxIter": 100, "stepSize": 0.025, "maxDepth": 6, "maxBins": 64}),
        "mediumq": ModelSpec("mediumq", cfg.medium_queue, True, "binary", "gbt",
                             {"maxIter": 50, "stepSize": 0.05, "maxDepth": 5, "minInstancesPerNode": 20,
                              "maxBins": 64}),
        "shortq": ModelSpec("shortq", cfg.short_queue, False, "binary", "gbt",
                            {"maxIter": 50, "stepSize": 0.05, "maxDepth": 5, "minInstancesPerNode": 20,
                             "maxBins": 64}, relative=True),
    }


def numeric_means(train: DataFrame, columns: tuple[str, ...] = NUMERIC) -> dict[str, float]:
    """Training mean of each numeric feature (0 when a column is all NULL)."""
    n = copies_of(train)
    row = train.agg(*[F.try_divide(F.sum(F.col(c).cast("double") * n), F.sum(F.when(F.col(c).isNotNull(), n))).alias(c) for c in columns]).first()
    return {c: (row[c] if row[c] is not None else 0.0) for c in columns}


def _numeric_values(means: dict[str, float]) -> list[Column]:
    return [F.coalesce(F.col(c).cast("double"), F.lit(mean)) for c, mean in means.items()]


@dataclass
class FittedModel:
    """A fitted runtime model with the encoders it needs to score new rows."""

    spec: ModelSpec
    means: dict[str, float]
    regressor: object
    code_table: DataFrame | None = None
    widths: dict[str, int] | None = None
    target_table: DataFrame | None = None
    prior: float | None = None

    def features(self, df: DataFrame) -> DataFrame:
        if self.spec.encoder == "binary":
            joined, cats = encoding.apply_binary_codes(df, self.code_table, CATEGORICAL, self.widths)
            values = F.concat(*[c.cast("array<double>") for c in cats], F.array(*_numeric_values(self.means)))
        else:
            joined, cats = encoding.apply_target_encoding(df, self.target_table, CATEGORICAL, self.prior)
            values = F.array(*cats, *_numeric_values(self.means))
        return joined.withColumn("features", array_to_vector(values))

    def predict(self, df: DataFrame, exact: bool = False) -> DataFrame:
        """``df`` with a ``prediction`` column in seconds."""
        scored = self.regressor.transform(self.features(df))
        if self.spec.log_target:
            scored = scored.withColumn("prediction", restore_label(F.col("prediction"), exact))
        return scored

    def save(self, path: str) -> None:
        """Write all that ``load`` needs to score new rows."""
        settings = {"spec": asdict(self.spec), "means": self.means, "widths": self.widths, "prior": self.prior}
        spark = SparkSession.active()
        spark.createDataFrame([(json.dumps(settings),)], "value string").coalesce(1).write.mode("overwrite").text(f"{path}/settings")
        self.regressor.write().overwrite().save(f"{path}/regressor")
        if self.code_table is not None:
            self.code_table.write.mode("overwrite").parquet(f"{path}/binary_codes")
        if self.target_table is not None:
            self.target_table.write.mode("overwrite").parquet(f"{path}/target_encoding")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FittedModel:
        """A model written by ``save``."""
        settings = json.loads(spark.read.text(f"{path}/settings").first()["value"])
        spec = ModelSpec(**settings.pop("spec"))
        kind = DecisionTreeRegressionModel if spec.learner == "tree" else GBTRegressionModel
        encoder = ({"code_table": spark.read.parquet(f"{path}/binary_codes")} if spec.encoder == "binary"
                   else {"target_table": spark.read.parquet(f"{path}/target_encoding")})
        return cls(spec, regressor=kind.load(f"{path}/regressor"), **encoder, **settings)


def _learner(spec: ModelSpec):
    common = {"featuresCol": "features", "labelCol": "_y", "weightCol": "_weight", "seed": 7}
    if spec.learner == "tree":
        return DecisionTreeRegressor(**common, **spec.params)
    return GBTRegressor(**common, **spec.params)


def segment_rows(frame: DataFrame, spec: ModelSpec) -> DataFrame:
    return frame if spec.segment is None else frame.where(F.col("segment") == spec.segment)


ROWS_PER_PARTITION = 100_000


def fit_model(train: DataFrame, spec: ModelSpec, folds: int = 5, prior_weight: float = 20.0) -> FittedModel:
    """Fit one model on its segment's training rows (``train`` should read a written table).

    The encoded training frame is cached with about ``ROWS_PER_PARTITION``
    rows per partition: boosting makes several passes per tree level, and on
    small frames the fixed cost per task dominates, while large frames keep
    one partition per 100k rows of parallelism.  The least number of rows in a
    leaf counts different rows, not their copies.
    """
    y = log_label(F.col(LABEL)) if spec.log_target else F.col(LABEL)
    rows, copies = train.withColumn("_y", y), copies_of(train)
    means = numeric_means(rows, spec.numeric)
    space = Workspace(train.sparkSession)
    if spec.encoder == "binary":
        codes = encoding.binary_code_table(rows, F.array(F.lit(spec.name)), CATEGORICAL)
        table = space.write(codes.drop("scope"), "binary_codes")
        widths = encoding.code_widths(table)
        fitted = FittedModel(spec, means, None, code_table=table, widths=widths)
        data = fitted.features(rows)
    else:
        rows = rows.withColumn("_fold", encoding.fold_of(F.col("_row_sha2"), folds))
        stats = space.write(encoding.target_statistics(rows, CATEGORICAL, "_y", "_fold"), "target_statistics")
        per_fold = {r["_fold"]: (r["s"], r["n"]) for r in rows.groupBy("_fold").agg(
            F.sum(F.col("_y") * copies).alias("s"), F.sum(copies).alias("n")).collect()}
        total_s = sum(s for s, _ in per_fold.values())
        total_n = sum(n for _, n in per_fold.values())
        prior = total_s / total_n
        fold_priors = {
            k: ((total_s - s) / (total_n - n) if total_n > n else 0.0) for k, (s, n) in per_fold.items()
        }
        table = space.write(encoding.target_encoding_table(stats, prior, prior_weight), "target_encoding")
        joined, cats = encoding.apply_out_of_fold(rows, stats, CATEGORICAL, "_fold", fold_priors, prior_weight)
        data = joined.withColumn("features", array_to_vector(F.array(*cats, *_numeric_values(means))))
        fitted = FittedModel(spec, means, None, target_table=table, prior=prior)
    n_rows = rows.count()
    weight = 1 / (1 + F.greatest(F.col(LABEL).cast("double"), F.lit(0.0))) if spec.relative else F.lit(1.0)
    data = data.select("features", "_y", (weight * copies).alias("_weight")).repartition(max(1, -(-n_rows // ROWS_PER_PARTITION))).persist()
    try:
        fitted.regressor = _learner(spec).fit(data)
    finally:
        data.unpersist()
    return fitted


def error_sums(y: Column, e: Column, n: Column) -> list[Column]:
    """Aggregates over rows of labels ``y``, errors ``e`` and ``n`` copies: rows, SSE, SAE and SST."""
    known = F.when(y.isNotNull(), n)
    spread = F.sum(y * y * n) - F.sum(y * n) * F.sum(y * n) / F.sum(known)
    return [
        F.coalesce(F.sum(n), F.lit(0)).cast("bigint").alias("test_rows"),
        F.sum(e * e * n).alias("_sse"),
        F.sum(F.abs(e) * n).alias("_sae"),
        F.when(F.min(y) < F.max(y), spread).otherwise(0.0).alias("_sst"),
    ]


def regression_metrics(scored: DataFrame, label: str = LABEL, prediction: str = "prediction") -> DataFrame:
    """One row: test_rows, r2, rmse, mae; NULL where undefined.

    r2 is 1 - SSE / SST with SST the spread of the labels around their own
    mean (NULL when all labels are equal).
    """
    agg = scored.agg(*error_sums(F.col(label), F.col(label) - F.col(prediction), copies_of(scored)))
    n = F.col("test_rows")
    return agg.select(
        "test_rows",
        F.when((n > 0) & (F.col("_sst") > 0), 1 - F.col("_sse") / F.col("_sst")).alias("r2"),
        F.when(n > 0, F.sqrt(F.col("_sse") / n)).alias("rmse"),
        F.when(n > 0, F.col("_sae") / n).alias("mae"),
    )
