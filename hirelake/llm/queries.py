"""Entry points that run each corpus operator on a data directory with its production parameters.

The directory contains `documents` (doc_id, text, lang, ...), `labels` (doc_id, quality), `benchmark` (item_id, text)
and `pages` (page_id, url, html), each at NAME.parquet. Intermediate tables are left in a new directory under
spark.checkpoint.dir, because the results are read from them. Two of the results are specified in `definitions`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lower,
    lpad,
    map_filter,
    posexplode,
    sha2,
    size,
    sort_array,
    transform,
)

from hirelake.llm.decontamination import benchmark_overlap
from hirelake.llm.html_extraction import bootstrap_page_model, extract_main_text
from hirelake.llm.language import fit_language_model, identify_language
from hirelake.llm.packing import pack_documents, explode_pieces, with_model_inputs
from hirelake.llm.quality_classifier import fit_quality_classifier, score_quality
from hirelake.llm.quality_rules import (
    apply_cutoffs,
    calibrate_cutoffs,
    with_quality_signals,
)
from hirelake.llm.secret_rules import RULES
from hirelake.llm.secret_scan import bootstrap_secret_model, scan_secrets
from hirelake.llm.simhash import near_duplicate_groups
from hirelake.llm.token_counts import count_section_tokens
from hirelake.llm.training import assign_fold
from hirelake.llm.vocabularies import IdEncoder, SpanEncoder, vocabulary_path
from hirelake.llm.warc import (
    PAGE_FIELD,
    read_archives,
    resolve_revisits,
    write_archives,
)
from hirelake.operators.joins import lookup_join
from hirelake.session import apply_skew_defaults, utc_now
from hirelake.sources.scratch import ScratchFolder

COUNTING_VOCABULARY = "byte_bpe_50k.tiktoken"
PACKING_VOCABULARY = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1
PAD_TOKEN_ID = 0
MIN_QUALITY_SCORE = 0.3


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Configure the session to handle skewed join keys and read a table from `data_dir`."""
    apply_skew_defaults(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's match count per rule, a digest of the rule spans, and all spans including the model's."""
    docs = read_table(spark, data_dir, "documents")

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        span_strings = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(span_strings, ",")

    return scan_secrets(
        docs, bootstrap_secret_model(docs, ScratchFolder(spark))
    ).select(
        "doc_id",
        *(size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}") for kind in RULES),
        sha2(serialize_spans(filter_by_kind(*RULES)), 256).alias("base_sha256"),
        serialize_spans(col("secrets")).alias("spans"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hexadecimal and the minimum doc_id of its near-duplicate group."""
    groups = near_duplicate_groups(
        read_table(spark, data_dir, "documents"), ScratchFolder(spark)
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words that overlap the benchmark and a digest of the matching item IDs."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return benchmark_overlap(docs, benchmark, ScratchFolder(spark)).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(
            array_join(sort_array(col("item_ids").cast("array<string>")), ","), 256
        ).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality signals and whether it passes the cutoffs calibrated for its language."""
    docs = read_table(spark, data_dir, "documents")
    scratch = ScratchFolder(spark)
    signals = scratch.keep(
        with_quality_signals(docs.select("doc_id", "lang", "text")).drop("text")
    )
    labels = (
        read_table(spark, data_dir, "labels")
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
    )
    labelled_df = lookup_join(signals, labels, ["doc_id"], "inner")
    cutoffs = calibrate_cutoffs(
        labelled_df, col("quality") == 1, assign_fold("doc_id", 3) != 0, "lang", scratch
    )
    signal_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return apply_cutoffs(signals, cutoffs, "lang").select(
        "doc_id",
        *signal_cols,
        "base_failed",
        "kept",
        array_join("failed_rules", ",").alias("failed_rules"),
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A third of the documents are marked `held_out` and excluded from training."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", assign_fold("doc_id", 3).eqNullSafe(1)
    )
    model = fit_language_model(docs.filter("NOT held_out"), ScratchFolder(spark))
    return identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def paragraph_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each paragraph's span and token count. The counts for a document sum to its `doc_tokens`."""
    encoder = SpanEncoder(vocabulary_path(COUNTING_VOCABULARY))
    token_counts = count_section_tokens(
        read_table(spark, data_dir, "documents"), encoder
    )
    paragraphs = token_counts.select(
        "doc_id", "n_tokens", posexplode("parts").alias("section", "part")
    )
    return paragraphs.select(
        "doc_id", "section", "part.*", col("n_tokens").alias("doc_tokens")
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = read_table(spark, data_dir, "pages")
    extracted_df = extract_main_text(
        pages, bootstrap_page_model(pages, ScratchFolder(spark))
    )
    return extracted_df.select(
        "page_id",
        "url",
        "text",
        length("text").cast("long").alias("n_chars"),
        "confidence",
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip all pages through WARC and summarize each record. Revisits report the original response's payload."""
    scratch = ScratchFolder(spark)
    write_archives(
        read_table(spark, data_dir, "pages"),
        scratch.path("archives"),
        utc_now(),
        scratch,
    )
    records = read_archives(spark, scratch.path("archives"), scratch).select(
        col("fields")[PAGE_FIELD.lower()].cast("long").alias("page_id"),
        length("payload").cast("long").alias("payload_bytes"),
        sha2("payload", 256).alias("payload_digest"),
        "record_type",
        map_filter(
            "fields", lambda name, _: name.isin("warc-record-id", "warc-refers-to")
        ).alias("fields"),
    )
    payload_cols = ("payload_bytes", "payload_digest")
    return resolve_revisits(scratch.keep(records), "page_id", *payload_cols).select(
        "page_id",
        *(coalesce(f"original.{name}", name).alias(name) for name in payload_cols),
        "record_type",
        col("original.page_id").alias("refers_to"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality. A fifth are marked `held_out` and their labels are excluded from training."""
    docs = read_table(spark, data_dir, "documents")
    is_holdout = assign_fold("doc_id", 5).eqNullSafe(0)
    weights = fit_quality_classifier(
        docs, read_table(spark, data_dir, "labels").filter(~is_holdout)
    )
    prediction = (col("score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted")
    return score_quality(docs, weights).select(
        "doc_id", is_holdout.alias("held_out"), "score", prediction
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the packed sequences and a checksum of its token IDs."""
    return build_training_pieces(read_table(spark, data_dir, "documents")).drop(
        "token_ids"
    )


def training_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each packed sequence's padded token IDs, segment IDs, position IDs and document pieces."""
    return with_model_inputs(
        _pack_with_default_vocabulary(read_table(spark, data_dir, "documents")),
        PAD_TOKEN_ID,
    ).drop("token_ids")


def build_training_pieces(docs: DataFrame) -> DataFrame:
    """Pack documents with the production vocabulary and return one row per piece, including its `token_ids`."""
    pieces = explode_pieces(_pack_with_default_vocabulary(docs))
    checksum = crc32("token_ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "token_ids",
    )


def _pack_with_default_vocabulary(docs: DataFrame) -> DataFrame:
    return pack_documents(
        docs, IdEncoder(vocabulary_path(PACKING_VOCABULARY)), END_OF_DOCUMENT_ID
    )
