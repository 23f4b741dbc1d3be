"""Token counts per field or section, computed by tokenizing the whole document once.

Tokenizing each part separately produces different tokens from those a model will see. Instead, the full text's tokens
are joined to parts by character span, and a token that crosses a boundary is allocated by an explicit rule.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from hirelake.llm.tasks import utf8, with_computed_columns
from hirelake.llm.vocabularies import SpanEncoder

# Each rule picks an anchor character, and the token is allocated to the part containing it. For a token that crosses
# one boundary, "middle" picks the part with the larger overlap, or the earlier part on a tie.
ALLOCATION_RULES = {
    "first": lambda starts, ends: starts,
    "middle": lambda starts, ends: (starts + ends - 1) // 2,
    "last": lambda starts, ends: ends - 1,
}

_COUNTS_SCHEMA = "n_tokens long, parts array<struct<name string, start long, end long, n_tokens long, n_crossing long>>"

type Part = tuple[str | None, int, int]


def count_span_tokens(
    docs: DataFrame,
    encoder: SpanEncoder,
    spans_col: str = "spans",
    text_col: str = "text",
    rule: str = "middle",
) -> DataFrame:
    """Add `n_tokens` for the whole text, and `parts` with token counts for each (name, start, end) in `spans_col`.

    Spans are end-exclusive code point ranges, may be in any order, and are clipped to the text. A null bound defaults
    to the start or end of the text, and null spans are skipped. Each part has `n_tokens`, the tokens allocated to it by
    `rule`, and `n_crossing`, the tokens that cross its boundaries. If the parts partition the text, their counts sum to
    the total. Tokens in gaps count only toward the total, and tokens in overlaps count toward each part.
    """

    def normalize_spans(content: bytes, spans: list | None) -> tuple[str, list[Part]]:
        text, parts = content.decode(errors="replace"), []
        for span in filter(None, spans or ()):
            start = min(max(span["start"] or 0, 0), len(text))
            end = (
                len(text)
                if span["end"] is None
                else min(max(span["end"], start), len(text))
            )
            parts.append((span["name"], start, end))
        return text, parts

    return _with_token_counts(
        docs, encoder, rule, normalize_spans, utf8(text_col), col(spans_col)
    )


def count_section_tokens(
    docs: DataFrame,
    encoder: SpanEncoder,
    separator: str = r"\n\s*",
    text_col: str = "text",
    rule: str = "middle",
) -> DataFrame:
    """Count tokens like `count_span_tokens`, splitting the text into sections after each match of `separator`, a regex.

    By default, sections are paragraphs. The first is named "lead" and the rest "body". Sections cover the text with no
    gaps or overlaps, and an empty text has one empty section.
    """
    pattern = re.compile(separator)

    def split_sections(content: bytes) -> tuple[str, list[Part]]:
        text = content.decode(errors="replace")
        bounds = sorted(
            {match.end() for match in pattern.finditer(text)} - {0, len(text)}
        )
        return text, [
            ("body" if start else "lead", start, end)
            for start, end in zip([0, *bounds], [*bounds, len(text)])
        ]

    return _with_token_counts(docs, encoder, rule, split_sections, utf8(text_col))


def count_field_tokens(
    df: DataFrame,
    encoder: SpanEncoder,
    fields: Sequence[str],
    separator: str = "\n",
    rule: str = "middle",
) -> DataFrame:
    """Count tokens like `count_span_tokens` over the concatenated `fields`. Separators belong to the previous field."""

    def concat_fields(*contents: bytes) -> tuple[str, list[Part]]:
        *leading, last = (content.decode(errors="replace") for content in contents)
        values = [*(value + separator for value in leading), last]
        bounds = list(accumulate(map(len, values), initial=0))
        return "".join(values), list(zip(fields, bounds, bounds[1:]))

    return _with_token_counts(df, encoder, rule, concat_fields, *map(utf8, fields))


def _with_token_counts(
    df: DataFrame,
    encoder: SpanEncoder,
    rule: str,
    segment: Callable[..., tuple[str, list[Part]]],
    *inputs: Column,
) -> DataFrame:
    if rule not in ALLOCATION_RULES:
        raise ValueError(f"the rule must be one of {', '.join(ALLOCATION_RULES)}")
    broadcast_encoder = df.sparkSession.sparkContext.broadcast(encoder)

    def count_tokens(*columns: list) -> Iterator[tuple]:
        for text, parts in map(segment, *columns):
            starts, ends = broadcast_encoder.value.spans(text)
            yield len(starts), _assign_tokens_to_parts(starts, ends, parts, rule)

    return with_computed_columns(df, _COUNTS_SCHEMA, count_tokens, *inputs)


def _assign_tokens_to_parts(
    starts: np.ndarray, ends: np.ndarray, parts: list[Part], rule: str
) -> list[tuple]:
    """Count allocated and crossing tokens per part. Token spans are sorted, so binary search finds each range."""
    bounds = np.array([part[1:] for part in parts], np.int64).reshape(-1, 2).T
    ranges = ALLOCATION_RULES[rule](starts, ends).searchsorted(bounds)
    n_started = starts.searchsorted(bounds)
    n_ended = ends.searchsorted(bounds, side="right")
    n_overlapping = (n_started[1] - n_ended[0]) * (bounds[0] < bounds[1])
    n_crossing = n_overlapping - np.maximum(n_ended[1] - n_started[0], 0)
    return [
        (*part, *counts)
        for part, *counts in zip(
            parts, (ranges[1] - ranges[0]).tolist(), n_crossing.tolist()
        )
    ]
