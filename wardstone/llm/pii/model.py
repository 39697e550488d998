"""Gradient-boosted tree classifier for PII spans, with calibrated probabilities and thresholds."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    inline,
    lead,
    lit,
    map_from_arrays,
    pmod,
    struct,
)

from wardstone.llm.frames import KEY, nest_with_key, materialize
from wardstone.llm.pii.candidates import generate_candidates
from wardstone.llm.pii.patterns import KINDS
from wardstone.sources.tables import create_literal_df

# Fallback for PII kinds with no positive examples in the calibration set.
DEFAULT_THRESHOLD = 0.5


@dataclass(frozen=True)
class SpanModel:
    """A GBT span classifier with probability calibration and per-kind decision thresholds."""

    trees: GBTClassificationModel
    calibration: IsotonicRegressionModel
    thresholds: Mapping[str, float]

    def judge(self, candidates: DataFrame) -> DataFrame:
        """Score candidates, adding a calibrated ``probability`` and an ``accepted`` flag."""
        kind_thresholds = [
            self.thresholds.get(kind, DEFAULT_THRESHOLD) for kind in KINDS
        ]
        threshold = map_from_arrays(lit(list(KINDS)), lit(kind_thresholds))[col("kind")]
        calibrated = self.calibration.transform(
            _score_candidates(self.trees, candidates)
        ).drop("score")
        return calibrated.withColumn("accepted", col("probability") >= threshold)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new directory."""
        self.trees.save(f"{path}/trees")
        self.calibration.save(f"{path}/calibration")
        rows = (
            {"kind": kind, "threshold": threshold}
            for kind, threshold in self.thresholds.items()
        )
        create_literal_df(spark, rows, "kind string, threshold double").write.save(
            f"{path}/thresholds"
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> SpanModel:
        """Load a model written by ``save``."""
        return cls(
            GBTClassificationModel.load(f"{path}/trees"),
            IsotonicRegressionModel.load(f"{path}/calibration"),
            dict(spark.read.load(f"{path}/thresholds").collect()),
        )


def fit_span_model(
    labelled_docs: DataFrame,
    *,
    n_trees: int = 12,
    max_depth: int = 7,
    recall_weight: float = 2.0,
) -> SpanModel:
    """Train a model on documents whose ``spans`` (kind, start, end) label all of their PII.

    A candidate is positive if it exactly matches a labelled span. Two thirds of the documents train
    the classifier. The rest are held out to calibrate it with isotonic regression and to select the
    per-kind threshold that maximizes the F-beta score, with ``recall_weight`` as beta.
    """
    documents = nest_with_key(materialize(labelled_docs))
    ground_truth = documents.select(
        *KEY, inline("row.spans"), lit(1.0).alias("label")
    ).distinct()
    examples = generate_candidates(documents).join(
        ground_truth, [*KEY, "kind", "start", "end"], "left"
    )
    examples = materialize(examples.fillna({"label": 0.0}).hint("rebalance"))
    is_holdout = pmod("doc_hash", lit(3)) == 0

    classifier = GBTClassifier(
        maxIter=n_trees, maxDepth=max_depth, stepSize=0.3, maxBins=64, seed=0
    )
    vectorized = examples.withColumn("features", array_to_vector("features"))
    gbt_model = classifier.fit(vectorized.filter(~is_holdout))

    scored = materialize(_score_candidates(gbt_model, examples.filter(is_holdout)))
    calibration = IsotonicRegression(
        featuresCol="score", predictionCol="probability"
    ).fit(scored)
    return SpanModel(
        gbt_model,
        calibration,
        _select_thresholds(calibration.transform(scored), recall_weight),
    )


def _score_candidates(
    gbt_model: GBTClassificationModel, candidates: DataFrame
) -> DataFrame:
    scored = gbt_model.transform(
        candidates.withColumn("features", array_to_vector("features"))
    )
    score = vector_to_array(col("rawPrediction"))[1].alias("score")
    return scored.select(*candidates.drop("features").columns, score)


def _select_thresholds(calibrated: DataFrame, recall_weight: float) -> dict[str, float]:
    """Return, per kind, the midpoint of the best F-beta cutoff and the next lower probability."""
    counts = calibrated.groupBy("kind", "probability").agg(
        F.sum("label").alias("true"), count("*").alias("proposed")
    )
    kind_window = Window.partitionBy("kind")
    ranked_window = kind_window.orderBy(desc("probability"))
    scaled_f_beta = F.sum("true").over(ranked_window) / (
        recall_weight**2 * F.sum("true").over(kind_window)
        + F.sum("proposed").over(ranked_window)
    )
    midpoint = (
        col("probability") + lead("probability", 1, 0.0).over(ranked_window)
    ) / 2
    best_thresholds = (
        counts.select(
            "kind", scaled_f_beta.alias("measure"), midpoint.alias("threshold")
        )
        .filter("measure > 0")
        .groupBy("kind")
        .agg(F.max(struct("measure", "threshold"))["threshold"])
    )
    return dict(best_thresholds.collect())
