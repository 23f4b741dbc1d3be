"""Tests that the models beat a constant baseline on held-out offers and handle insufficient training data."""

from datetime import date, datetime
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import expr

from hirelake.entities import OFFERS, PARENT_ENTITIES
from hirelake.learning import acceptance, package
from hirelake.learning.features import CATEGORICAL_FEATURES
from hirelake.queries import models
from tests.brute_force import SqlOracle
from tests.samples import loaded, make_tables, read_tables, make_record, write_tables
from tests.support import make_df, collect_sorted_tuples

OFFER_LINE_KEY = ["offer_id", "offer_line_id"]


@pytest.fixture(scope="module")
def folder(data_root):
    return data_root / "sf0.01"


@pytest.fixture(scope="module")
def earlier_and_later(folder):
    offers_pdf = (
        pd.DataFrame(SqlOracle(read_tables(folder))["offer_explorer"])
        .set_index(OFFER_LINE_KEY)
        .sort_index()
    )
    train_mask = offers_pdf["offer_date"] < models.SCORING_START_DATE
    return offers_pdf[train_mask], offers_pdf[~train_mask]


def create_offers_df(spark, *examples):
    """Create offers from (category, CTC, label) tuples. The category fills every string column and cgpa is null."""
    string_columns = (*CATEGORICAL_FEATURES, "college_id", "company_id")
    schema = ", ".join(f"{name} string" for name in string_columns)
    rows = [
        (*[category] * len(string_columns), date(2025, 1, 1), None, Decimal(ctc), label)
        for category, ctc, label in examples
    ]
    return make_df(
        spark,
        f"{schema}, offer_date date, cgpa decimal(4,2), ctc_lpa decimal(6,2), label int",
        rows,
    )


def test_acceptance_model_meets_auc_and_brier_thresholds_on_holdout(
    spark, folder, earlier_and_later
):
    decided_statuses = ["ACCEPTED", "JOINED", "REJECTED"]
    train_labels, holdout_labels = (
        offers_pdf[offers_pdf["offer_status"].isin(decided_statuses)]["is_accepted"]
        for offers_pdf in earlier_and_later
    )
    scored_pdf = (
        models.offer_acceptance_model(spark, str(folder))
        .toPandas()
        .set_index(OFFER_LINE_KEY)
        .sort_index()
    )
    label = scored_pdf["label"]
    probability = scored_pdf["probability"]
    assert list(label.items()) == list(holdout_labels.items())
    assert probability.between(0, 1).all()

    roc_auc = (probability.rank()[label == 1].mean() - (label.sum() + 1) / 2) / (
        label == 0
    ).sum()
    assert roc_auc >= 0.68
    assert ((probability - label) ** 2).mean() <= 0.92 * (
        (train_labels.mean() - label) ** 2
    ).mean()


def test_package_model_beats_median_baseline(spark, folder, earlier_and_later):
    train_ctc, holdout_ctc = (
        offers_pdf["ctc_lpa"].astype(float) for offers_pdf in earlier_and_later
    )
    scored_pdf = (
        models.package_estimate_model(spark, str(folder))
        .toPandas()
        .set_index(OFFER_LINE_KEY)
        .sort_index()
    )
    assert list(scored_pdf.index) == list(holdout_ctc.index)
    assert (scored_pdf["predicted_ctc"] > 0).all()
    assert np.allclose(
        scored_pdf["predicted_ctc"] + scored_pdf["residual"], holdout_ctc
    )
    assert (
        scored_pdf["residual"].abs().mean()
        <= 0.8 * (holdout_ctc - train_ctc.median()).abs().mean()
    )


@pytest.mark.parametrize(
    ("query", "estimate", "outcome", "low", "high"),
    [
        (
            models.offer_acceptance_model,
            "probability",
            "offer_status",
            "REJECTED",
            "ACCEPTED",
        ),
        (models.package_estimate_model, "predicted_ctc", "ctc_lpa", 4.0, 20.0),
    ],
)
def test_holdout_outcomes_do_not_leak_into_predictions(
    spark, tmp_path, query, estimate, outcome, low, high
):
    def make_offer(offer_id, offer_date, level, outcome_value):
        return make_record(
            OFFERS,
            offer_id=offer_id,
            offer_date=offer_date,
            offer_level=level,
            **{outcome: outcome_value},
        )

    def get_predictions(holdout_outcome):
        offers = [make_offer(f"H{i}", "2025-12-31", "FTE", high) for i in range(6)]
        offers += [make_offer(f"L{i}", "2025-12-31", "INTERN", low) for i in range(6)]
        offers += [
            make_offer(level, "2026-01-01", level, holdout_outcome)
            for level in ("FTE", "INTERN")
        ]
        load_ts = datetime(2026, 2, 1)
        parent_tables = {
            parent.raw_table: loaded(parent, load_ts, make_record(parent))
            for parent in PARENT_ENTITIES
        }
        tables = make_tables(
            raw_offers=loaded(OFFERS, load_ts, *offers), **parent_tables
        )
        scored_df = query(spark, write_tables(tmp_path / str(holdout_outcome), tables))
        return dict(collect_sorted_tuples(scored_df.select("offer_id", estimate)))

    low_outcome_predictions = get_predictions(low)
    assert low_outcome_predictions["FTE"] > low_outcome_predictions["INTERN"]
    assert get_predictions(high) == pytest.approx(low_outcome_predictions, abs=1e-9)


@pytest.mark.parametrize(("labels", "expected"), [([], 0.5), ([0, 0], 0.0), ([1], 1.0)])
def test_acceptance_model_falls_back_to_base_rate_when_a_class_is_missing(
    spark, tmp_path, labels, expected
):
    acceptance.train(
        create_offers_df(spark, *(("a", 10, label) for label in labels))
    ).save(str(tmp_path / "model"))
    scored_df = acceptance.score(
        PipelineModel.load(str(tmp_path / "model")),
        create_offers_df(spark, ("a", 10, 1)),
    )
    assert collect_sorted_tuples(scored_df.select("probability")) == [(expected,)]


def test_null_and_unseen_values_are_scored(spark):
    model = acceptance.train(create_offers_df(spark, ("a", 10, 0), (None, 20, 1)))
    scored_df = acceptance.score(
        model, create_offers_df(spark, (None, 9999, 0), ("unseen", 1, 1))
    )
    assert [
        0 < probability < 1
        for (probability,) in collect_sorted_tuples(scored_df.select("probability"))
    ] == [True, True]


@pytest.mark.parametrize(
    ("packages", "expected"), [([], (None, None)), ([8], (8.0, 2.0))]
)
def test_package_model_handles_empty_or_single_row_training_set(
    spark, packages, expected
):
    model = package.train(create_offers_df(spark, *(("a", ctc, 0) for ctc in packages)))
    [prediction] = collect_sorted_tuples(
        package.score(model, create_offers_df(spark, (None, 10, 0))).select(
            "predicted_ctc", "residual"
        )
    )
    assert prediction == pytest.approx(expected)


@pytest.mark.parametrize(
    "train", [acceptance.train, lambda offers_df: package.train(offers_df).regression]
)
def test_training_converges_before_max_iterations(spark, train):
    examples = [(f"kind {i**2 % 41}", 3 + i % 17, int(i % 7 < 3)) for i in range(300)]
    model = train(create_offers_df(spark, *examples).coalesce(1)).stages[-1]
    *_, previous_loss, final_loss = model.summary.objectiveHistory
    assert model.summary.totalIterations < model.getMaxIter()
    assert previous_loss - final_loss < model.getTol()


def test_package_model_learns_per_company_effects(spark):
    train_df = create_offers_df(spark, *[("a", 5, 0), ("a", 20, 0)] * 50).withColumn(
        "company_id", expr("string(ctc_lpa)")
    )
    model = package.train(train_df.coalesce(1))
    assert [
        company_id for company_id, _ in collect_sorted_tuples(model.company_effects)
    ] == ["20.00", "5.00"]
    scoring_df = train_df.distinct().union(create_offers_df(spark, ("a", 1, 0)))
    predictions = [
        prediction
        for (prediction,) in collect_sorted_tuples(
            package.score(model, scoring_df).select("predicted_ctc")
        )
    ]
    assert predictions == pytest.approx([5, 10, 20], rel=0.03)
