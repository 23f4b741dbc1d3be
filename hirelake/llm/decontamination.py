"""Detect benchmark passages in training texts by winnowing (Schleimer, Wilkerson and Aiken, 2003).

Both datasets are fingerprinted by selecting the minimum-hash n-gram in each sliding window of words. A window shared
by two texts selects the same n-gram in both, so joining on fingerprints finds every shared window. Each candidate is
then expanded to the windows that selected it and verified against the benchmark's words to rule out hash collisions.
Verification is also a join, so texts and items that only share a common phrase are never paired.

The benchmark is never broadcast. The corpus scan uses a fixed-size Bloom filter instead, so only candidate
fingerprints and their few surrounding words are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    expr,
    flatten,
    inline,
    lit,
    pmod,
    sequence,
    sha1,
    size,
    sort_array,
    struct,
    unhex,
)

from hirelake.llm.tasks import utf8, with_computed_columns
from hirelake.llm.words import TokenizedBatch, build_byte_class_table
from hirelake.operators.joins import lookup_join, drop_orphans
from hirelake.sources.scratch import ScratchFolder

WINDOW_WORDS = 10
NGRAM_WORDS = 7
# 16 MB, giving a false positive rate of about 1% at ten million benchmark fingerprints.
BLOOM_FILTER_BLOCKS = 1 << 21

_WORD_BYTES = build_byte_class_table(rb"[0-9a-z\x80-\xff]")
# Each fingerprint sets three bits in one 64-bit block. Their positions are read from the fingerprint at these offsets.
_BLOOM_FILTER_SHIFTS = (46, 52, 58)
# `words` covers all windows that select the fingerprint. Each is `window` words long; the first starts at offset `at`.
_FINGERPRINTS_SCHEMA = (
    "array<struct<fingerprint long, window int, words array<binary>, at long>>"
)


def benchmark_overlap(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    scratch: ScratchFolder,
    key: str = "doc_id",
    text_col: str = "text",
    window_words: int = WINDOW_WORDS,
    gram_words: int = NGRAM_WORDS,
    filter_blocks: int = BLOOM_FILTER_BLOCKS,
) -> DataFrame:
    """Return one row (key, n_words, n_hit, spans, item_ids) per document, matched against a benchmark (item_id, text).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. A word matches if it is
    part of `window_words` consecutive words from an item, or of an entire shorter item. `spans` holds the maximal runs
    of matched words as (start, end) word offsets, and `item_ids` holds the sorted, distinct IDs of matched items.

    Texts and items without words match nothing. An item with a null ID can match but isn't listed. Matching depends
    only on the text, so keys may be null or duplicated. `gram_words` and `filter_blocks` only affect performance.
    """
    texts_df = docs_df.select(
        col(key).alias("key"),
        _digest(text_col).alias("digest"),
        utf8(text_col).alias("text"),
    )
    scanned_df, hits_df = _find_matching_windows(
        texts_df, benchmark_df, scratch, window_words, gram_words, filter_blocks
    )
    overlap_df = lookup_join(
        scanned_df.drop("marks"), scratch.keep(_merge_hits(hits_df)), ["digest"]
    )
    return overlap_df.select(
        col("key").alias(key),
        "n_words",
        coalesce("n_hit", lit(0)).alias("n_hit"),
        coalesce("spans", array()).alias("spans"),
        coalesce("item_ids", array()).alias("item_ids"),
    )


def drop_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    scratch: ScratchFolder,
    text_col: str = "text",
    window_words: int = WINDOW_WORDS,
) -> DataFrame:
    """Drop rows for which `benchmark_overlap` finds a match and return the rest unchanged."""
    rows_df = docs_df.select(
        _digest(text_col).alias("digest"),
        utf8(text_col).alias("text"),
        struct("*").alias("row"),
    )
    overlap_df = benchmark_overlap(
        rows_df, benchmark_df, scratch, key="digest", window_words=window_words
    )
    contaminated_df = scratch.keep(
        overlap_df.filter("n_hit > 0").select("digest").distinct()
    )
    return lookup_join(rows_df, contaminated_df, ["digest"], "left_anti").select(
        "row.*"
    )


def _digest(text_col: str) -> Column:
    return unhex(sha1(utf8(text_col)))


def _find_matching_windows(
    texts_df: DataFrame,
    benchmark_df: DataFrame,
    scratch: ScratchFolder,
    window_words: int,
    gram_words: int,
    filter_blocks: int,
) -> tuple[DataFrame, DataFrame]:
    """Return per-text word counts and fingerprints, and (digest, item_id, start, end) for each matching window."""
    winnowed_df = with_computed_columns(
        benchmark_df,
        f"marks {_FINGERPRINTS_SCHEMA}",
        partial(_fingerprint_benchmark_items, window_words, gram_words),
        utf8("text"),
    )
    item_fingerprints_df = scratch.keep(
        winnowed_df.select("item_id", inline("marks")).drop("at").distinct()
    )
    # Safe to collect: there are at most `window_words` distinct window sizes.
    window_sizes = [
        window_size
        for (window_size,) in item_fingerprints_df.select("window").distinct().collect()
    ]
    bloom_broadcast = texts_df.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(item_fingerprints_df, filter_blocks)
    )

    def fingerprint_batch(batch: list[bytes]) -> Iterator[tuple]:
        return _fingerprint_documents(
            batch, window_sizes, gram_words, bloom_broadcast.value
        )

    scanned_df = scratch.keep(
        with_computed_columns(
            texts_df,
            f"n_words long, marks {_FINGERPRINTS_SCHEMA}",
            fingerprint_batch,
            col("text"),
        ).drop("text")
    )
    doc_fingerprints_df = scanned_df.select("digest", inline("marks"))
    # Deduplicate so that identical texts are expanded only once.
    candidates_df = drop_orphans(
        doc_fingerprints_df, item_fingerprints_df.select("fingerprint").distinct()
    ).distinct()
    item_windows_df = (
        _expand_windows(item_fingerprints_df)
        .select("fingerprint", "passage", "item_id")
        .distinct()
    )
    hits_df = lookup_join(
        _expand_windows(candidates_df),
        item_windows_df,
        ["fingerprint", "passage"],
        "inner",
    )
    start = col("at") + col("step")
    return scanned_df, hits_df.select(
        "digest", "item_id", start.alias("start"), (start + col("window")).alias("end")
    )


def _expand_windows(fingerprints_df: DataFrame) -> DataFrame:
    """Explode each fingerprint into one row per window, where `passage` is the slice of `words` at offset `step`."""
    exploded_df = fingerprints_df.withColumn(
        "step", explode(sequence(lit(0), size("words") - col("window")))
    )
    return exploded_df.withColumn(
        "passage", F.slice("words", col("step") + 1, col("window"))
    ).drop("words")


def _merge_hits(hits_df: DataFrame) -> DataFrame:
    """Merge each text's overlapping hits. A window partition holds one text's hits and doesn't grow with duplicates."""
    window_spec = Window.partitionBy("digest").orderBy("start", "end")
    previous_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = hits_df.withColumn(
        "opens", coalesce(col("start") > previous_max_end, lit(True))
    )
    spans_df = (
        flagged_df.withColumn("span", count_if("opens").over(window_spec))
        .groupBy("digest", "span")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            collect_set("item_id").alias("item_ids"),
        )
    )
    return spans_df.groupBy("digest").agg(
        F.sum(col("end") - col("start")).alias("n_hit"),
        sort_array(collect_list(struct("start", "end"))).alias("spans"),
        sort_array(array_distinct(flatten(collect_list("item_ids")))).alias("item_ids"),
    )


def _build_bloom_filter(fingerprints_df: DataFrame, n_blocks: int) -> np.ndarray:
    mask_expr = " | ".join(
        f"shiftleft(1L, int(shiftrightunsigned(fingerprint, {shift}) & 63))"
        for shift in _BLOOM_FILTER_SHIFTS
    )
    # Safe to collect: there are at most `n_blocks` rows, regardless of benchmark size.
    block_masks = (
        fingerprints_df.groupBy(pmod("fingerprint", lit(n_blocks)))
        .agg(bit_or(expr(mask_expr)))
        .toArrow()
    )
    blocks = np.zeros(n_blocks, np.int64)
    blocks[block_masks[0].to_numpy()] = block_masks[1].to_numpy()
    return blocks


def _might_contain(fingerprints: np.ndarray, bloom_filter: np.ndarray) -> np.ndarray:
    masks = np.bitwise_or.reduce(
        [np.int64(1) << (fingerprints >> shift & 63) for shift in _BLOOM_FILTER_SHIFTS]
    )
    return bloom_filter[fingerprints % len(bloom_filter)] & masks == masks


def _fingerprint_benchmark_items(
    window_words: int, gram_words: int, texts: Sequence[bytes]
) -> Iterator[tuple]:
    for text in texts:
        words = TokenizedBatch([text.lower()], _WORD_BYTES)
        window_size = min(window_words, int(words.counts[0]))
        selected = (
            _winnow(words, window_size, gram_words).tolist() if window_size else ()
        )
        yield (
            [
                _build_fingerprint_record(words, window_size, *selection)
                for selection in selected
            ],
        )


def _fingerprint_documents(
    texts: Sequence[bytes],
    window_sizes: list[int],
    gram_words: int,
    bloom_filter: np.ndarray,
) -> Iterator[tuple]:
    words = TokenizedBatch([text.lower() for text in texts], _WORD_BYTES)
    fingerprints_by_doc = [[] for _ in texts]
    for window_size in window_sizes:
        selected = _winnow(words, window_size, gram_words)
        for fingerprint, first_start, last_start in selected[
            _might_contain(selected[:, 0], bloom_filter)
        ].tolist():
            fingerprints_by_doc[words.owner[first_start]].append(
                _build_fingerprint_record(
                    words, window_size, fingerprint, first_start, last_start
                )
            )
    return zip(words.counts.tolist(), fingerprints_by_doc)


def _winnow(
    words: TokenizedBatch, window_size: int, gram_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return (hash, first window start, last window start) for each n-gram with the minimum hash in some window.

    Ties within a window are broken by selecting the rightmost n-gram.
    """
    ngram_size = min(gram_words, window_size)
    hashes = words.grams(ngram_size, seed=window_size).view(np.int64)
    n_windows = max(len(hashes) - (window_size - ngram_size), 0)
    min_hashes = hashes[:n_windows]
    min_offsets = np.zeros(n_windows, np.int32)
    for offset in range(1, window_size - ngram_size + 1):
        candidates = hashes[offset : offset + n_windows]
        min_offsets = np.maximum(
            min_offsets, (candidates <= min_hashes) * np.int32(offset)
        )
        min_hashes = np.minimum(candidates, min_hashes)
    starts = words.runs(window_size)
    positions = starts + min_offsets[starts]
    bounds = np.flatnonzero(np.diff(positions, prepend=-1, append=len(hashes)))
    return np.column_stack(
        [hashes[positions[bounds[:-1]]], starts[bounds[:-1]], starts[bounds[1:] - 1]]
    )


def _build_fingerprint_record(
    words: TokenizedBatch,
    window_size: int,
    fingerprint: int,
    first_start: int,
    last_start: int,
) -> tuple:
    return (
        fingerprint,
        window_size,
        words.spell(first_start, last_start + window_size),
        first_start - words.first[words.owner[first_start]],
    )
