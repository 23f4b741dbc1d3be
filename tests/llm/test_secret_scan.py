"""Tests that rule matches are exact and the model detects secrets the rules miss. All credentials are fake."""

import hashlib

import numpy as np
import pytest

from hirelake.llm import queries, secret_network
from hirelake.llm.secret_labels import FINDINGS_SCHEMA, generate_synthetic_findings
from hirelake.llm.secret_rules import find_rule_matches, search
from hirelake.llm.secret_scan import (
    bootstrap_secret_model,
    fit_secret_model,
    redact_secrets,
    scan_secrets,
)
from hirelake.llm.training import sigmoid
from hirelake.sources.scratch import ScratchFolder
from tests.llm.samples import EDGE_CASE_TEXTS, make_documents, with_conflicting_columns
from tests.support import make_df, collect_sorted_tuples

HEX_TOKEN = "0123456789abcdef" * 2
AWS_ACCESS_KEY = "AKIA" + "MADEUP00" * 2
HIGH_ENTROPY_TOKEN = "Zq7vK2mXw9TbR4nLp8YcD3hGs6JfA1eU"


@pytest.fixture(scope="module")
def model(spark):
    with ScratchFolder(spark) as scratch:
        return bootstrap_secret_model(
            with_conflicting_columns(
                make_documents(spark, [*EDGE_CASE_TEXTS, f"token: {HEX_TOKEN}"])
            ),
            scratch,
        )


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (f'🙂 Api_Key" : "{HEX_TOKEN}"', [("assign", 2, 46), ("hex", 14, 46)]),
        ("passwd=12345 secret=123456", [("assign", 13, 26)]),
        ("token=token: abcdefg", []),
        ("toKen=abcdefg token\t=abcdefg", []),
        (f"x{AWS_ACCESS_KEY}y {AWS_ACCESS_KEY[:-1]}", [("access", 1, 21)]),
        (f"{'f' * 23} g{'f' * 24}G {HEX_TOKEN.upper()}", [("hex", 25, 49)]),
    ],
)
def test_rule_findings(text, expected):
    assert find_rule_matches(text) == expected
    assert next(search([text.encode()]))[0] == expected


def test_corpus_findings_equal_rule_matches(spark, corpus, corpus_dir):
    findings_by_doc = {
        row.doc_id: row for row in queries.secret_findings(spark, corpus_dir).collect()
    }
    assert len(findings_by_doc) == len(corpus["documents"]) and any(
        row.n_hex for row in findings_by_doc.values()
    )
    for doc in corpus["documents"]:
        row, spans = findings_by_doc[doc["doc_id"]], sorted(
            find_rule_matches(doc["text"] or ""), key=lambda span: span.start
        )
        serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        counts = [
            sum(span.kind == kind for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        assert tuple(row)[1:] == (
            *counts,
            hashlib.sha256(serialized.encode()).hexdigest(),
            serialized,
        )


def test_assignment_span_starts_at_keyword(spark, tmp_path):
    make_documents(
        spark, [f"é token = '{AWS_ACCESS_KEY}' password=short"]
    ).write.parquet(f"{tmp_path}/documents.parquet")
    row = queries.secret_findings(spark, str(tmp_path)).first()
    assert row[1:5] == (
        1,
        1,
        0,
        hashlib.sha256(b"assign:2:31,access:11:31").hexdigest(),
    )


def test_recall_false_positive_rate_and_calibration_on_unseen_findings(spark, model):
    rows = generate_synthetic_findings(spark, 2000, seed=99).collect()
    logits = secret_network.predict_logits(model.weights, [row[:3] for row in rows])
    labels = np.array([row[3] for row in rows])
    flagged = logits >= model.threshold
    assert flagged[labels].mean() >= 0.98 and flagged[~labels].mean() < 0.03
    assert (
        np.mean((sigmoid(model.slope * logits + model.intercept) - labels) ** 2) < 0.02
    )


def test_model_detects_additional_secrets_and_ignores_benign_tokens(spark, model):
    benign_text = "Mail jane.doe42@mail7.example.com from 192.168.10.25 on 2024-05-17, "
    benign_text += "or call getElementById in v1.22.3-rc1."
    texts = [
        f"é Authorization: Bearer {HIGH_ENTROPY_TOKEN}\n",
        benign_text,
        "padding " * 50_000 + HIGH_ENTROPY_TOKEN * 40,
        None,
    ]
    actual = collect_sorted_tuples(
        scan_secrets(
            with_conflicting_columns(make_documents(spark, texts)), model
        ).select("doc_id", "secrets")
    )
    expected = [[("learned", 24, 56)], [], [("learned", 400_000, 401_280)], []]
    assert [[span[:3] for span in spans] for _, spans in actual] == expected
    assert actual[0][1][0].probability > 0.9


def test_redacts_url_password_and_preserves_code_identifiers(spark, model):
    code = """class StackSummary(TypedDict):
        mask = 0xFFFFFFFF & VERIFY_X509_PARTIAL_CHAIN
        decoder = BufferedIncrementalDecoder(SymbolTableType.FUNCTION)
        source = connect("postgres://reader:{}@db.example.com/shop")"""
    redacted_df = redact_secrets(
        make_documents(spark, [code.format(HIGH_ENTROPY_TOKEN[:14])]), model
    )
    assert redacted_df.first().text == code.format("[SECRET]")


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark, model):
    texts = [f"🙂 token={HEX_TOKEN} and {HIGH_ENTROPY_TOKEN}!", None, "", "", "plain"]
    docs = with_conflicting_columns(make_documents(spark, texts, keys=[None] * 5))
    redacted_df = redact_secrets(docs, model)
    assert redacted_df.columns == docs.columns
    assert collect_sorted_tuples(redacted_df.select("text")) == list(
        zip([None, "", "", "plain", "🙂 token=[SECRET] and [SECRET]!"])
    )


def test_redaction_preserves_bytes_and_length_column_of_rows_without_secrets(
    spark, model
):
    rows = [(b"caf\xe9", 99), (None, 7), (b"plain", None), (b"token=made-up-123", 99)]
    docs = make_df(spark, "text binary, size int", rows).selectExpr(
        "string(text) AS text", "size"
    )
    redacted_df = redact_secrets(docs, model, length="size")
    assert redacted_df.dtypes == docs.dtypes
    assert set(
        collect_sorted_tuples(redacted_df.selectExpr("binary(text)", "size"))
    ) == {*rows[:3], (b"token=[SECRET]", 14)}


def test_rejects_too_few_positives_to_guarantee_recall(spark, scratch):
    rows = [(None, f"{HIGH_ENTROPY_TOKEN}{i}", None, True) for i in range(30)]
    findings = make_df(spark, FINDINGS_SCHEMA, [*rows, ("", "", "", None)])
    with pytest.raises(ValueError, match="too few"):
        fit_secret_model([findings], scratch)


def test_gradients_match_finite_differences_and_logits_are_batch_invariant():
    rng = np.random.default_rng(0)
    examples = [
        ("key: ", HIGH_ENTROPY_TOKEN, ""),
        ("", "1.2.3.4.5", " é"),
        ("", "", ""),
    ]
    initial_weights = secret_network.init_weights()
    weights = {
        name: values + rng.normal(0, 0.01, values.shape)
        for name, values in initial_weights.items()
    }
    batch = secret_network.encode(examples), np.array([1, 0, 0])
    loss, gradients = secret_network.loss_and_gradients(weights, batch)
    for name, values in weights.items():
        step = rng.normal(0, 1e-7, values.shape)
        perturbed_loss, _ = secret_network.loss_and_gradients(
            weights | {name: values + step}, batch
        )
        assert perturbed_loss - loss == pytest.approx(
            (gradients[name] * step).sum(), rel=1e-3
        )
    unbatched_logits = [
        secret_network.predict_logits(weights, [example])[0] for example in examples
    ]
    assert np.allclose(
        secret_network.predict_logits(weights, examples), unbatched_logits
    )
