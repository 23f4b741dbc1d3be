"""Queries that train models on earlier offers, save them and score later offers."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hirelake.entities import OFFERS
from hirelake.learning import acceptance, package
from hirelake.queries.workspace import load_input_layers
from hirelake.sources.scratch import ScratchFolder

# Offers made before this date are used for training; those made on or after it are scored.
SCORING_START_DATE = date(2026, 1, 1)


def _split_by_date(
    offers_df: DataFrame, scratch: ScratchFolder
) -> tuple[DataFrame, DataFrame]:
    """Split offers into training and scoring sets, materializing them first because training makes several passes."""
    materialized_df = scratch.keep(offers_df)
    is_training = col("offer_date") < SCORING_START_DATE
    return materialized_df.filter(is_training), materialized_df.filter(~is_training)


def offer_acceptance_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted acceptance probability and actual label for each decided offer in the scoring set."""
    scratch = ScratchFolder(spark)
    training_df, scoring_df = _split_by_date(
        acceptance.get_decided_offers(load_input_layers(spark, data_dir)), scratch
    )
    model = acceptance.train(training_df)
    model.save(scratch.path("acceptance_model"))
    return acceptance.score(model, scoring_df).select(
        *OFFERS.keys, "label", "probability"
    )


def package_estimate_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the actual CTC, predicted CTC and residual for each offer in the scoring set."""
    scratch = ScratchFolder(spark)
    training_df, scoring_df = _split_by_date(
        package.get_offers_with_package(load_input_layers(spark, data_dir)), scratch
    )
    package.train(training_df).save(scratch.path("package_model"))
    model = package.PackageModel.load(spark, scratch.path("package_model"))
    return package.score(model, scoring_df).select(
        *OFFERS.keys, "ctc_lpa", "predicted_ctc", "residual"
    )
