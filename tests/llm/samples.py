"""Synthetic test data: edge-case texts and conflicting column names."""

from pyspark.sql.functions import lit

from tests.support import make_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "12 + 34 = ?",
    "One",
    "two  Words",
    "nul\0byte\x1fand\xa0other spaces\x85too",
    "ÉCOLE İstanbul Straße 東京 🙂🙂 é ΟΔΟΣ <|endoftext|> it's",
    f"🙂 TOKEN: '{'0a' * 16}' AKIA{'X' * 16}",
    "x" * 30_000,
    "again and again\n" * 400,
    " ".join(f"w{i}" for i in range(12_000)),
]

# Column names that collide with the operators' intermediate or output columns.
CONFLICTING_COLUMNS = (
    "fingerprint component_id rank identity row position digest marks key n_words score lang_pred secrets findings "
    "content missing redacted stratum slack kept failed_rules parts n_tokens pieces start payload original count size "
    "confidence main_text label"
).split()


def make_documents(spark, texts, keys=None):
    return make_df(
        spark,
        "doc_id long, text string",
        list(zip(range(len(texts)) if keys is None else keys, texts)),
    )


def with_conflicting_columns(df):
    return df.select(
        "*", *(lit("theirs").alias(name) for name in [*CONFLICTING_COLUMNS, "odd.name"])
    )
