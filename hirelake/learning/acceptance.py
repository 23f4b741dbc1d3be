"""Predict the probability that a student accepts an offer."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, coalesce, col, count, lit

from hirelake.entities import OFFERS
from hirelake.learning.features import (
    CATEGORICAL_FEATURES,
    GRADE_FEATURE,
    CONVERGENCE_PARAMS,
    build_feature_stages,
)
from hirelake.plans.layers import Layers

_NUMERIC_FEATURES = {**GRADE_FEATURE, "package": "log2(double(ctc_lpa) / 10)"}

# The L2 penalty is divided by the row count, so it shrinks rare categories' weights but barely affects common ones.
REGULARIZATION_STRENGTH = 5.0


def get_decided_offers(layers: Layers) -> DataFrame:
    """Return offers the student has responded to, with `label` 1 for accepted and 0 for rejected."""
    columns = (
        *OFFERS.keys,
        "offer_date",
        "offer_status",
        "is_accepted",
        *CATEGORICAL_FEATURES,
        "cgpa",
        "ctc_lpa",
    )
    decided_df = layers.dated_offers(*columns).filter(
        "is_accepted = 1 OR offer_status = 'REJECTED'"
    )
    return decided_df.withColumnRenamed("is_accepted", "label").drop("offer_status")


def train(training_df: DataFrame) -> PipelineModel:
    """Fit a logistic regression. Fall back to the constant acceptance rate for one class, or 0.5 for empty input."""
    row_count, acceptance_rate = training_df.agg(
        count("*"), coalesce(avg("label"), lit(0.5))
    ).first()
    if row_count == 0 or acceptance_rate in (0, 1):
        constant_predictor = SQLTransformer(
            statement=f"SELECT *, {1 - acceptance_rate}D AS declines, {acceptance_rate}D AS accepts FROM __THIS__"
        )
        return PipelineModel(
            [
                constant_predictor,
                VectorAssembler(inputCols=["declines", "accepts"], outputCol="chances"),
            ]
        )
    regression = LogisticRegression(
        probabilityCol="chances",
        regParam=REGULARIZATION_STRENGTH / row_count,
        standardization=False,
        **CONVERGENCE_PARAMS,
    )
    return Pipeline(
        stages=[
            *build_feature_stages(CATEGORICAL_FEATURES, _NUMERIC_FEATURES),
            regression,
        ]
    ).fit(training_df)


def score(model: PipelineModel, offers_df: DataFrame) -> DataFrame:
    """Add each offer's predicted acceptance `probability`."""
    return model.transform(offers_df).select(
        *offers_df.columns, vector_to_array(col("chances"))[1].alias("probability")
    )
