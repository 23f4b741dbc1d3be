"""Train the offer models and use the saved models to score later offers."""

from __future__ import annotations

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from hirelake.entities import OFFERS
from hirelake.learning import acceptance, package
from hirelake.plans.layers import Layers
from hirelake.plans.marts import offer_explorer
from hirelake.sources.scratch import ScratchFolder
from hirelake.sources.warehouse import Warehouse

OFFER_SCORES = "offer_scores"


def train_models(layers: Layers, folder: str, cutoff_date: date) -> None:
    """Train the acceptance and package models on offers made before `cutoff_date` and save them to a new directory."""
    is_before_cutoff = col("offer_date") < cutoff_date
    with ScratchFolder(layers.spark) as scratch:
        acceptance.train(
            scratch.keep(acceptance.get_decided_offers(layers).filter(is_before_cutoff))
        ).save(f"{folder}/acceptance")
        package.train(
            scratch.keep(
                package.get_offers_with_package(layers).filter(is_before_cutoff)
            )
        ).save(f"{folder}/package")


def score_offers(warehouse: Warehouse, folder: str, since: date) -> DataFrame:
    """Write and return the acceptance probability and predicted CTC for each offer made on or after `since`."""
    with warehouse.update() as update:
        offers_df = offer_explorer(Layers.of(update)).filter(col("offer_date") >= since)
        offers_df = acceptance.score(
            PipelineModel.load(f"{folder}/acceptance"), offers_df
        )
        offers_df = package.score(
            package.PackageModel.load(warehouse.spark, f"{folder}/package"), offers_df
        )
        return update.replace(
            OFFER_SCORES,
            offers_df.select(*OFFERS.keys, "probability", "predicted_ctc", "residual"),
        )
