"""Extract the main text of web pages using content marginals from a graphical model over each page's DOM tree."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from itertools import batched, islice

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull, octet_length

from hirelake.llm import html_model
from hirelake.llm.html_labels import generate_synthetic_pages, label_by_markup
from hirelake.llm.html_tree import Node, parse_page
from hirelake.llm.tasks import utf8, with_computed_columns
from hirelake.llm.training import bounded_sample
from hirelake.sources.scratch import ScratchFolder

MAX_PAGES = 1000
MAX_PAGE_BYTES = 200_000
MAX_CORPUS_PAGES = 300


def fit_page_model(
    labelled_df: DataFrame,
    max_pages: int = MAX_PAGES,
    max_page_bytes: int = MAX_PAGE_BYTES,
) -> np.ndarray:
    """Fit and return model weights from labelled pages (html, main_text), where `main_text` has one line per block.

    Training uses a hash-based sample of up to `max_pages` pages, each at most `max_page_bytes` long. Rows with a null
    in either column are ignored. Raises ValueError if no usable rows remain.
    """
    valid_df = labelled_df.filter(
        isnotnull("main_text") & (octet_length("html") <= max_page_bytes)
    )
    pages = bounded_sample(
        valid_df.select("html", "main_text"), max_pages, "html"
    ).collect()
    if not pages:
        raise ValueError("there is no labelled page to learn from")
    batches = []
    for page_batch in batched(pages, 20):
        trees = [parse_page(page.html) for page in page_batch]
        is_main = np.concatenate(
            [
                _align_labels(nodes, page.main_text)
                for nodes, page in zip(trees, page_batch)
            ]
        )
        forest = html_model.build_forest(trees)
        batches.append((forest, html_model.propagate_to_ancestors(forest, is_main)))
    return html_model.train(batches)


def bootstrap_page_model(
    pages_df: DataFrame,
    scratch: ScratchFolder,
    html: str = "html",
    max_corpus_pages: int = MAX_CORPUS_PAGES,
) -> np.ndarray:
    """Fit a model on synthetic pages and up to `max_corpus_pages` automatically labelled ones. See `html_labels`."""
    small_pages_df = pages_df.select(utf8(html).cast("string").alias("html")).filter(
        octet_length("html") <= MAX_PAGE_BYTES
    )
    labelled_df = label_by_markup(
        bounded_sample(small_pages_df, max_corpus_pages, "html")
    )
    return fit_page_model(
        scratch.keep(
            labelled_df.unionByName(generate_synthetic_pages(pages_df.sparkSession))
        )
    )


def extract_main_text(
    pages_df: DataFrame, weights: np.ndarray, html: str = "html"
) -> DataFrame:
    """Add a `text` column of blocks with a content probability above 0.5, one per line in document order.

    `confidence` is the mean probability of each block's predicted class. Pages with no visible text, including null
    pages, get empty text and a confidence of 1.
    """

    def extract_batch(batch: Sequence[bytes]) -> Iterator[tuple[str, float]]:
        trees = [parse_page(page.decode(errors="replace")) for page in batch]
        marginals = iter(
            html_model.content_marginals(
                weights, html_model.build_forest(trees)
            ).tolist()
        )
        for nodes in trees:
            blocks = [
                (node.text, prob)
                for node, prob in zip(nodes, islice(marginals, len(nodes)))
                if node.text
            ]
            uncertainty = sum(min(prob, 1 - prob) for _, prob in blocks) / max(
                len(blocks), 1
            )
            yield "\n".join(
                text for text, prob in blocks if prob > 0.5
            ), 1 - uncertainty

    return with_computed_columns(
        pages_df, "text string, confidence double", extract_batch, utf8(html)
    )


def _align_labels(nodes: Sequence[Node], main_text: str) -> np.ndarray:
    """Flag the nodes in the longest common subsequence of node texts and `main_text` lines.

    Order matters because boilerplate can duplicate content, such as a menu repeating the title.
    """
    line_numbers_by_text: dict[str, list[int]] = {}
    for line_number, line in enumerate(main_text.split("\n")):
        line_numbers_by_text.setdefault(" ".join(line.split()), []).append(line_number)
    # Entry n holds the earliest-ending subsequence of length n + 1: its last line number and a linked list of nodes.
    last_lines, subsequences = [], []
    for index, node in enumerate(nodes):
        for line_number in (
            reversed(line_numbers_by_text.get(node.text, ())) if node.text else ()
        ):
            length = bisect_left(last_lines, line_number)
            last_lines[length : length + 1] = [line_number]
            subsequences[length : length + 1] = [
                (index, subsequences[length - 1] if length else None)
            ]
    is_main = np.zeros(len(nodes), bool)
    subsequence = subsequences[-1] if subsequences else None
    while subsequence:
        index, subsequence = subsequence
        is_main[index] = True
    return is_main
