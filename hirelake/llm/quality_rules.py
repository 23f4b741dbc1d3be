"""Quality rules with statistically calibrated cutoffs, using Learn then Test (Angelopoulos et al., 2021).

The labelled documents are split in two. The training split selects a candidate cutoff for each rule. On the holdout
split, all cutoffs are relaxed together per stratum until an exact binomial test certifies the false rejection rate.
Fixed-sequence testing from loose to strict needs no correction; a Bonferroni correction is applied across strata.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    ceil,
    coalesce,
    col,
    desc,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    log2,
    struct,
    try_divide,
    when,
)

from hirelake.functions.columns import stack
from hirelake.llm.tasks import utf8, with_computed_columns
from hirelake.llm.training import allowed_failures
from hirelake.llm.words import TokenizedBatch, build_byte_class_table
from hirelake.operators.joins import lookup_join
from hirelake.sources.scratch import ScratchFolder

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MAX_FALSE_REJECTION = 0.05
SIGNIFICANCE = 0.05

# Each rule is a (numerator, denominator) pair of signals, and rejects documents whose ratio exceeds its cutoff.
RULES = {
    "symbols": ("n_symbols", "n_words"),
    "punctuation": ("n_punctuation", "n_words"),
    "capitals": ("n_capitals", "word_chars"),
    "duplicate_lines": ("n_dup_lines", "n_lines"),
    "repeated_words": ("n_repeat_words", "n_words"),
    "long_words": ("word_chars", "n_words"),
    "short_words": ("n_words", "word_chars"),
}

_SIGNAL_COLUMNS = "n_words n_repeat_words n_lines n_dup_lines word_chars n_symbols n_punctuation n_capitals".split()
_NOT_SPACE = build_byte_class_table(rb"[^\x20\x09-\x0d]")
_REPEAT_WORDS = 3
# Byte masks for the last four signals. A multi-byte code point is counted once, at its leading byte.
_COUNTED_BYTES = np.array(
    [
        list(build_byte_class_table(pattern))
        for pattern in (
            rb"[^\x20\x09-\x0d\x80-\xbf]",
            rb"[#*$%&|<>]",
            rb"[!-/:-@\[-`{-~]",
            rb"[A-Z]",
        )
    ]
)
# Cutoffs are quantized to log-scale levels: level n corresponds to the ratio 2 ** (n / 8).
_LEVELS_PER_DOUBLING = 8
_TOP_LEVEL = 80


class Cutoffs(NamedTuple):
    """The candidate level of each selected rule, and one (stratum, n_good, allowed, slack) row per stratum.

    At most `allowed` of the `n_good` holdout documents may be rejected, and `slack` is the number of levels to relax
    the cutoffs by to meet that limit. It is null when the holdout is too small to certify any cutoff.
    """

    levels: dict[str, int]
    strata: DataFrame


def with_quality_signals(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the signal columns used by the rules (all 0 for empty text) and the `base_failed` flag.

    Words are split on ASCII whitespace. `n_lines` counts non-blank lines and `n_dup_lines` those that duplicate an
    earlier line. `n_repeat_words` counts the words covered by a repeated trigram. `base_failed` is true when a text has
    fewer than MIN_WORDS words, or when more than MAX_REPEAT_PERCENT of them are repeated.
    """
    signals = with_computed_columns(
        docs,
        ", ".join(f"{name} long" for name in _SIGNAL_COLUMNS),
        _count_signals,
        utf8(text_col),
    )
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    return signals.withColumn(
        "base_failed", (col("n_words") < MIN_WORDS) | is_repetitive
    )


def calibrate_cutoffs(
    labelled_df: DataFrame,
    is_good: Column,
    is_holdout: Column,
    stratum_col: str,
    scratch: ScratchFolder,
    max_false_rejection: float = MAX_FALSE_REJECTION,
    significance: float = SIGNIFICANCE,
) -> Cutoffs:
    """Calibrate cutoffs on all rows that have quality signals, pass the base rules and have a non-null `is_good`.

    With probability 1 - `significance`, the false rejection rate on such documents is at most `max_false_rejection` in
    all strata simultaneously. A null stratum is treated as an empty string. Only histograms reach the driver.
    """
    columns = {
        "stratum": _stratum_key(stratum_col),
        "good": is_good,
        "holdout": coalesce(is_holdout, lit(False)),
    }
    eligible_df = labelled_df.where(
        ~col("base_failed") & isnotnull(is_good)
    ).withColumns(columns)
    eligible_df = scratch.keep(eligible_df.select(*columns, *_SIGNAL_COLUMNS))
    levels = _propose_levels(eligible_df.where("NOT holdout"))

    required_slack = greatest(
        lit(0), lit(0), *(_cutoff_level(rule) - level for rule, level in levels.items())
    )
    histogram = scratch.keep(
        eligible_df.where("holdout AND good")
        .groupBy("stratum", required_slack.alias("slack"))
        .count()
    )
    stratum_significance = significance / max(
        histogram.select("stratum").distinct().count(), 1
    )
    # Window partitions stay small: each stratum has at most one row per level.
    stratum_window = Window.partitionBy("stratum")
    higher_slack_window = stratum_window.orderBy(desc("slack")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    binomial_tests = with_computed_columns(
        histogram.withColumns(
            {
                "n_good": F.sum("count").over(stratum_window),
                "rejected": F.sum("count").over(higher_slack_window),
            }
        ),
        "allowed long",
        lambda sizes: [
            (allowed_failures(size, max_false_rejection, stratum_significance),)
            for size in sizes
        ],
        col("n_good"),
    )
    certified_slack = when(coalesce("rejected", lit(0)) <= col("allowed"), col("slack"))
    strata = binomial_tests.groupBy("stratum", "n_good", "allowed").agg(
        F.min(certified_slack).alias("slack")
    )
    return Cutoffs(levels, scratch.keep(strata))


def apply_cutoffs(signals: DataFrame, cutoffs: Cutoffs, stratum_col: str) -> DataFrame:
    """Add `failed_rules` and `kept`, which is true when a document passes both the calibrated and the base rules.

    A ratio equal to its cutoff passes. In a stratum without a certified cutoff, only the base rules apply.
    """
    keyed_df = signals.select(
        _stratum_key(stratum_col).alias("stratum"),
        "base_failed",
        *_SIGNAL_COLUMNS,
        struct("*").alias("row"),
    )
    violations = [
        when(_cutoff_level(rule) > level + col("slack"), rule)
        for rule, level in cutoffs.levels.items()
    ]
    failed_rules = array_compact(array(*violations).cast("array<string>"))
    passes_rules = ~col("base_failed") & (F.size(failed_rules) == 0)
    updated_row = (
        col("row")
        .withField("failed_rules", failed_rules)
        .withField("kept", passes_rules)
    )
    return (
        lookup_join(keyed_df, cutoffs.strata, ["stratum"])
        .select(updated_row.alias("row"))
        .select("row.*")
    )


def _stratum_key(column: str) -> Column:
    return utf8(column).cast("string")


def _cutoff_level(rule: str) -> Column:
    """Return the lowest level at which a document passes the rule. Zero has no logarithm and gets the minimum level."""
    level = ceil(_LEVELS_PER_DOUBLING * log2(try_divide(*RULES[rule])))
    return least(greatest(level, lit(-_TOP_LEVEL)), lit(_TOP_LEVEL))


def _propose_levels(train_df: DataFrame) -> dict[str, int]:
    """Pick each rule's median level among those maximizing bad minus good rejections. Omit rules with no net gain."""
    levels_df = train_df.select(
        "good",
        stack([(lit(rule), _cutoff_level(rule)) for rule in RULES], "rule", "level"),
    )
    net_bad_counts = {rule: np.zeros(2 * _TOP_LEVEL + 1, np.int64) for rule in RULES}
    # Safe to collect: at most one row per rule and level.
    for rule, level, net_bad in (
        levels_df.groupBy("rule", "level").agg(expr("sum(if(good, -1, 1))")).collect()
    ):
        net_bad_counts[rule][level + _TOP_LEVEL] = net_bad
    gains = {
        rule: counts.sum() - np.cumsum(counts)
        for rule, counts in net_bad_counts.items()
    }
    best_indices = {
        rule: np.flatnonzero(gain == gain.max())
        for rule, gain in gains.items()
        if gain.max() > 0
    }
    return {
        rule: int(indices[len(indices) // 2]) - _TOP_LEVEL
        for rule, indices in best_indices.items()
    }


def _count_signals(texts: Sequence[bytes]) -> Iterator[tuple]:
    words = TokenizedBatch(texts, _NOT_SPACE)
    for text, n_words, n_repeated in zip(
        texts, words.counts.tolist(), _count_repeated_words(words).tolist()
    ):
        lines = list(filter(bytes.strip, text.split(b"\n")))
        char_counts = _COUNTED_BYTES @ np.bincount(
            np.frombuffer(text, np.uint8), minlength=256
        )
        yield n_words, n_repeated, len(lines), len(lines) - len(
            set(lines)
        ), *char_counts.tolist()


def _count_repeated_words(words: TokenizedBatch) -> np.ndarray:
    """Count the words covered by repeated n-grams within each text. N-grams are compared by 64-bit hash."""
    starts = words.runs(_REPEAT_WORDS)
    ngram_hashes = words.grams(_REPEAT_WORDS)[starts] + words.owner[starts].astype(
        np.uint64
    )
    repeated_starts = starts[pd.Index(ngram_hashes).duplicated(keep=False)]
    is_repeated = np.zeros(len(words.owner), bool)
    is_repeated[repeated_starts[:, None] + np.arange(_REPEAT_WORDS)] = True
    return np.bincount(words.owner[is_repeated], minlength=len(words.counts))
