"""Predict the compensation package (CTC) for a student, college, company and role."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, ln

from hirelake.entities import OFFERS
from hirelake.learning.features import (
    CATEGORICAL_FEATURES,
    GRADE_FEATURE,
    CONVERGENCE_PARAMS,
    build_feature_stages,
)
from hirelake.operators.joins import lookup_join
from hirelake.plans.layers import Layers

_CATEGORICAL_FEATURES = (*CATEGORICAL_FEATURES, "college_id")

# The L2 penalty is divided by the row count, so it shrinks rare categories' weights but barely affects common ones.
REGULARIZATION_STRENGTH = 1.0
# Smoothing pseudo-count: each company's effect is shrunk as if it had this many extra offers with zero residual.
PRIOR_OFFERS = 2.0


class PackageModel(NamedTuple):
    """A regression model for log CTC and a table of smoothed mean residuals per company."""

    regression: PipelineModel
    company_effects: DataFrame

    def save(self, folder: str) -> None:
        self.regression.save(f"{folder}/regression")
        self.company_effects.write.parquet(f"{folder}/company_effects")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> PackageModel:
        return cls(
            PipelineModel.load(f"{folder}/regression"),
            spark.read.parquet(f"{folder}/company_effects"),
        )


def get_offers_with_package(layers: Layers) -> DataFrame:
    """Return all dated offers with their CTC and feature columns."""
    return layers.dated_offers(
        *OFFERS.keys,
        "offer_date",
        *_CATEGORICAL_FEATURES,
        "company_id",
        "cgpa",
        "ctc_lpa",
    )


def train(training_df: DataFrame) -> PackageModel:
    """Fit a model on log CTC, since effects on pay are multiplicative. With no training rows, it predicts null."""
    labelled_df = training_df.withColumn("label", ln("ctc_lpa"))
    if row_count := training_df.count():
        estimator = LinearRegression(
            solver="l-bfgs",
            regParam=REGULARIZATION_STRENGTH / row_count,
            standardization=False,
            **CONVERGENCE_PARAMS,
        )
        regression = Pipeline(
            stages=[
                *build_feature_stages(_CATEGORICAL_FEATURES, GRADE_FEATURE),
                estimator,
            ]
        ).fit(labelled_df)
    else:
        regression = PipelineModel(
            [
                SQLTransformer(
                    statement="SELECT *, double(NULL) AS prediction FROM __THIS__"
                )
            ]
        )
    company_effect = expr(
        f"sum(label - prediction) / (count(*) + {PRIOR_OFFERS}D) AS company_effect"
    )
    return PackageModel(
        regression,
        regression.transform(labelled_df).groupBy("company_id").agg(company_effect),
    )


def score(model: PackageModel, offers_df: DataFrame) -> DataFrame:
    """Add `predicted_ctc` and `residual` (actual minus predicted CTC) to each offer."""
    prediction_expr = "exp(prediction + coalesce(company_effect, 0))"
    return model.regression.transform(
        lookup_join(offers_df, model.company_effects, ["company_id"])
    ).selectExpr(
        *offers_df.columns,
        f"{prediction_expr} AS predicted_ctc",
        f"double(ctc_lpa) - {prediction_expr} AS residual",
    )
