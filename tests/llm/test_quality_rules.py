"""Tests that quality signals match a reference implementation and calibrated cutoffs bound false rejections."""

import re
from collections import Counter

from pyspark.sql.functions import array_contains, avg, col

from hirelake.llm import queries
from hirelake.llm.quality_rules import (
    apply_cutoffs,
    calibrate_cutoffs,
    with_quality_signals,
)
from hirelake.llm.training import allowed_failures
from tests.llm.samples import with_conflicting_columns
from tests.support import make_df, collect_sorted_tuples


def reference_base_signals(text):
    word_pattern = re.compile(r"[^\x20\x09-\x0d]+")
    words = word_pattern.findall(text)
    lines = list(filter(word_pattern.search, text.split("\n")))
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    failed = len(words) < 50 or 2 * len(repeated_positions) > len(words)
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def test_corpus_signals_match_reference_implementation(spark, corpus, corpus_dir):
    actual = collect_sorted_tuples(queries.quality_verdicts(spark, corpus_dir))
    expected = sorted(
        (row["doc_id"], *reference_base_signals(row["text"] or ""))
        for row in corpus["documents"]
    )
    assert [row[:7] for row in actual] == expected
    assert not any(failed and kept for *_, failed, kept, _ in actual)


def test_cutoffs_drop_low_quality_and_keep_high_quality_documents(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    verdicts = queries.quality_verdicts(spark, data_dir).filter("NOT base_failed")
    labelled_df = verdicts.join(queries.read_table(spark, data_dir, "labels"), "doc_id")
    retention_rates = dict(
        collect_sorted_tuples(
            labelled_df.groupBy("quality").agg(avg(col("kept").cast("int")))
        )
    )
    assert retention_rates[1] > 0.97 and retention_rates[0] < 0.15


def test_relaxes_cutoffs_per_stratum_until_false_rejection_bound_holds(spark, scratch):
    def make_text(n_symbols):
        return " ".join(f"w{i:03}{'#' if i < n_symbols else 'x'}" for i in range(100))

    train = [("plain", make_text(0), True, False)] * 20 + [
        ("plain", make_text(60), False, False)
    ] * 20
    holdout = [("plain", make_text(0), True, True)] * 200 + [
        (None, make_text(1 + i % 40), True, True) for i in range(200)
    ]
    holdout += [("rare", make_text(0), True, True)] * 20
    unlabelled = [
        (stratum, make_text(70), None, None)
        for stratum in ("plain", None, "rare", "unseen")
    ]
    unlabelled += [("rare", None, None, None)]
    docs = make_df(
        spark,
        "kind string, text string, good boolean, holdout boolean",
        train + holdout + unlabelled,
    )
    signals = scratch.keep(with_quality_signals(with_conflicting_columns(docs)))
    cutoffs = calibrate_cutoffs(signals, col("good"), col("holdout"), "kind", scratch)

    max_failures = allowed_failures(200, 0.05, 0.05 / 3)
    [symbol_heavy, plain, rare] = collect_sorted_tuples(cutoffs.strata)
    assert (plain, rare) == (("plain", 200, max_failures, 0), ("rare", 20, -1, None))
    assert symbol_heavy[:3] == ("", 200, max_failures) and symbol_heavy[3] > 0
    verdicts = apply_cutoffs(signals, cutoffs, "kind")
    assert verdicts.filter("good AND NOT kept").count() <= max_failures
    assert collect_sorted_tuples(
        verdicts.filter("good IS NULL").select(
            "kind", "kept", array_contains("failed_rules", "symbols")
        )
    ) == [
        (None, False, True),
        ("plain", False, True),
        ("rare", False, False),
        ("rare", True, False),
        ("unseen", True, False),
    ]
