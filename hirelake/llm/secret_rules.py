"""Regex rules for secret detection, and extraction of candidate secrets for a model to score."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc

# Rule order breaks ties between findings with the same start offset. The "value" group captures the secret.
RULES = {
    "assign": re.compile(
        r"""(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?(?P<value>[A-Za-z0-9+/_.=-]+)""",
        re.IGNORECASE | re.ASCII,
    ),
    "access": re.compile(r"(?P<value>AKIA[A-Z0-9]+)"),
    "hex": re.compile(r"(?P<value>[0-9a-f]{24,})"),
}
MIN_LENGTHS = {"assign": 6, "access": 20, "hex": 24}
CONTEXT_CHARS = 24

# Matches runs of eight or more characters from the credential alphabet, excluding plain words.
_CANDIDATE = re.compile(
    r"(?<![\w+/.-])(?=[\w+/.-]{8})[\w+/.-]*?(?:\d|[a-z][A-Z])(?:[\w+/.-]*[\w+/])?",
    re.ASCII,
)
# Every finding and candidate contains a match of this pattern, so a single automaton pass can prefilter texts.
_PREFILTER_PATTERN = r"[0-9:=]|[a-z][A-Z]|AKIA|[a-f]{24}"
_CHUNK_CHARS = 256


class Span(NamedTuple):
    """A text range in code point offsets, with an exclusive end."""

    kind: str
    start: int
    end: int


class Candidate(NamedTuple):
    """A possible secret. `stretches` holds (before, value, after) per chunk; `ruled` means rules fully cover it."""

    start: int
    end: int
    ruled: bool
    stretches: list[tuple[str, str, str]]


def search(
    texts: Sequence[bytes], values_only: bool = False
) -> Iterator[tuple[list[Span], list[Candidate]]]:
    """Yield the rule matches (see `find_rule_matches`) and the candidates for each text."""
    prefilter_mask = pc.match_substring_regex(
        pa.array(texts, pa.binary()), _PREFILTER_PATTERN
    ).to_pylist()
    for content, needs_scan in zip(texts, prefilter_mask):
        text = content.decode(errors="replace") if needs_scan else ""
        value_spans = find_rule_matches(text, values_only=True)
        findings = (
            value_spans if values_only or not value_spans else find_rule_matches(text)
        )
        yield findings, list(_find_candidates(text, value_spans))


def find_rule_matches(text: str, values_only: bool = False) -> list[Span]:
    """Return each rule's leftmost non-overlapping matches, excluding those whose value is too short.

    The span of an assignment starts at its keyword, or at the assigned value if `values_only` is set.
    """
    return [
        Span(kind, *match.span("value" if values_only else 0))
        for kind, rule in RULES.items()
        for match in rule.finditer(text)
        if len(match["value"]) >= MIN_LENGTHS[kind]
    ]


def extract_with_context(text: str, start: int, end: int) -> tuple[str, str, str]:
    return (
        text[max(0, start - CONTEXT_CHARS) : start],
        text[start:end],
        text[end : end + CONTEXT_CHARS],
    )


def _find_candidates(text: str, findings: list[Span]) -> Iterator[Candidate]:
    match_mask = bytearray(len(text))
    for _, start, end in findings:
        match_mask[start:end] = b"\1" * (end - start)
    for match in _CANDIDATE.finditer(text):
        start, end = match.span()
        n_chunks = -(-(end - start) // _CHUNK_CHARS)
        boundaries = [
            start + (end - start) * i // n_chunks for i in range(n_chunks + 1)
        ]
        yield Candidate(
            start,
            end,
            match_mask.find(0, start, end) < 0,
            [extract_with_context(text, *span) for span in pairwise(boundaries)],
        )
