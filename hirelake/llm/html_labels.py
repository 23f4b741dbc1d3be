"""Generate labelled training pages without manual annotation.

Pages that use <article> or <main> are labelled from their markup. These generalize poorly to pages without such tags,
so synthetic pages with known labels are also generated, in layouts ranging from semantic markup to plain <div>s.
"""

from __future__ import annotations

from collections.abc import Iterator
from random import Random

from pyspark.sql import DataFrame, SparkSession

from hirelake.llm.html_tree import BLOCK_TAGS, CUE_WORDS, CUES, parse_page
from hirelake.llm.tasks import utf8, with_computed_columns
from hirelake.operators.combine import create_local_dataframe

_ARTICLE_TAGS = ("article", "main")
_ARTICLE_CUES = CUES["content"] | CUES["header"]


def label_by_markup(pages_df: DataFrame, html: str = "html") -> DataFrame:
    """Add `main_text`: the blocks in <article> or <main> not marked as boilerplate, or null if there are none."""
    return with_computed_columns(
        pages_df,
        "main_text string",
        lambda batch: zip(map(_extract_text_by_markup, batch)),
        utf8(html),
    )


def generate_synthetic_pages(
    spark: SparkSession, n_pages: int = 600, seed: int = 0
) -> DataFrame:
    """Generate pages (html, main_text) with random layouts. The text is filler, since the model only uses structure."""
    rng = Random(seed)
    return create_local_dataframe(
        spark,
        [_SyntheticPageBuilder(rng).page() for _ in range(n_pages)],
        "html string, main_text string",
    )


def _extract_text_by_markup(html: bytes) -> str | None:
    nodes = parse_page(html.decode(errors="replace"))
    in_article = [False] * len(nodes)
    is_boilerplate = [False] * len(nodes)
    for index, node in enumerate(nodes):
        in_article[index] = in_article[node.parent] or node.tag in _ARTICLE_TAGS
        is_boilerplate[index] = is_boilerplate[node.parent] or bool(
            node.cues & ~_ARTICLE_CUES
        )
    blocks = (
        node.text
        for index, node in enumerate(nodes)
        if node.text and in_article[index] and not is_boilerplate[index]
    )
    return "\n".join(blocks) or None


class _SyntheticPageBuilder:
    """Build one random page. Its style determines whether sections use semantic tags, class names or neither."""

    def __init__(self, rng: Random):
        self._random = rng
        self._style = rng.choices(["tags", "classes", "bare"], [3, 3, 2])[0]
        self._is_table = self._style == "bare" and self._maybe(0.35)
        self._main_text: list[str] = []

    def page(self) -> tuple[str, str]:
        middle = self._article() + self._some(
            "comments", "links", "advert", "form", "sidebar", chance=0.35
        )
        if self._maybe(0.2):
            middle += self._box(
                None,
                self._clutter(self._random.choice(["comments", "teasers", "links"])),
            )
        if self._maybe(0.5):
            middle = self._box("content" if self._maybe(0.4) else None, middle)
        top = self._some("notice", "header", "menu", "advert", "sidebar", chance=0.5)
        bottom = self._some("footer", chance=0.9) + self._some("notice", chance=0.2)
        if not self._is_table and self._maybe(0.08):
            top = f"{self._links(1, 2)}<hr>"
            bottom = f"<hr><address>{self._words(1, 8)}</address>"
        body = top + middle + bottom
        if self._is_table:
            body = f"<table><tr>{body}</table>"
        if self._maybe(0.3):
            body = f'<div class="{self._random.choice(["page", "wrap", "sidebar-left"])}">{body}</div>'
        return f"<html><body>{body}</body></html>", "\n".join(self._main_text)

    def _article(self) -> str:
        heading_tag = "h1" if self._maybe(0.9) else "h2"
        title = (
            f"<{heading_tag}>{self._kept(2, 12)}</{heading_tag}>"
            if self._maybe(0.9)
            else ""
        )
        if title and self._style != "bare" and self._maybe(0.25):
            title = self._box("header", title)
        elif not self._is_table and self._maybe(0.2):
            return self._scattered_article(title)
        tag = "p" if self._maybe(0.85) else "div"
        body = "".join(
            self._article_blocks(tag, self._random.choice([1, 1, 2, 3, 5, 8, 14]))
        )
        if not self._is_table and self._maybe(0.3):
            body = self._box(self._random.choice(["content", None]), body)
        if self._style != "bare":
            body += self._some("links", "comments", "footer", chance=0.15)
        return (
            title + body
            if self._style != "bare" and self._maybe(0.1)
            else self._box("content", title + body)
        )

    def _scattered_article(self, title: str) -> str:
        """Wrap the title and each group of paragraphs in separate containers, as page builders do."""
        parts = self._box(None, title)
        for _ in range(self._random.randint(1, 4)):
            parts += self._box(
                None, "".join(self._article_blocks("p", self._random.randint(1, 3)))
            )
            parts += self._some("advert", chance=0 if self._style == "bare" else 0.4)
        return (
            self._box("content", parts)
            if self._style == "bare" or self._maybe(0.4)
            else parts
        )

    def _article_blocks(self, tag: str, count: int) -> Iterator[str]:
        for _ in range(count):
            first, *rest = self._kept(1, self._random.choice([6, 60, 120])).split(" ")
            yield f"<{tag}>{' '.join([f'<a>{first}</a>' if rest and self._maybe(0.2) else first, *rest])}</{tag}>"
            if self._maybe(0.35):
                outer_tag, inner_tag = self._random.choice(
                    [
                        ("div", "h2"),
                        ("section", "h3"),
                        ("ul", "li"),
                        ("ol", "li"),
                        ("blockquote", "p"),
                        ("div", "pre"),
                    ]
                    + [
                        ("table", "td"),
                        ("dl", "dd"),
                        ("figure", "figcaption"),
                        ("section", "p"),
                    ]
                )
                items = "".join(
                    f"<{inner_tag}>{self._kept(1, 14)}</{inner_tag}>"
                    for _ in range(self._random.randint(1, 3))
                )
                yield (
                    items
                    if outer_tag == "div"
                    else f"<{outer_tag}>{items}</{outer_tag}>"
                )
            if self._style != "bare":
                yield self._some(
                    "advert", "sidebar", "form", "links", "notice", chance=0.03
                )

    def _some(self, *kinds: str, chance: float) -> str:
        return "".join(
            self._box(kind, self._clutter(kind))
            for kind in kinds
            if self._maybe(chance)
        )

    def _clutter(self, kind: str) -> str:
        heading = f"<h3>{self._words(1, 4)}</h3>" if self._maybe(0.5) else ""
        filler = (
            self._words(2, 35) if self._maybe(0.5) else f"<p>{self._words(2, 45)}</p>"
        )
        match kind:
            case "menu":
                return self._links(1, 2)
            case "links":
                return heading + self._links(1, 9)
            case "teasers":
                cards = [
                    f"<h3><a>{self._words(2, 9)}</a></h3><p>{self._words(8, 30)}</p>"
                    for _ in range(3)
                ]
                return heading + "".join(self._box("content", card) for card in cards)
            case "header":
                tag = self._random.choice(["h1", "h2", "div", "p"])
                return f"<{tag}>{self._words(1, 6)}</{tag}>" + self._some(
                    "menu", chance=0.6
                )
            case "comments":
                template = self._random.choice(
                    [
                        "<div><a>{}</a></div><p>{}</p>",
                        "<div>{}</div><p>{}</p><a>reply</a>",
                    ]
                )
                bodies = (
                    template.format(self._words(1, 3), self._words(2, 70))
                    for _ in range(8)
                )
                comments = list(bodies)[: self._random.randint(1, 8)]
                container_kind = self._random.choice([kind, "content", None])
                return heading + "".join(
                    self._box(container_kind, body) for body in comments
                )
            case "sidebar" | "footer":
                return (
                    heading + filler + (self._links(1, 5) if self._maybe(0.6) else "")
                )
        return filler + (f"<a>{self._words(1, 3)}</a>" if self._maybe(0.4) else "")

    def _links(self, min_words: int, max_words: int) -> str:
        links = [
            f"<a>{self._words(min_words, max_words)}</a>"
            for _ in range(self._random.randint(1, 6))
        ]
        return (
            " | ".join(links)
            if self._maybe(0.3)
            else "<ul><li>" + "<li>".join(links) + "</ul>"
        )

    def _box(self, kind: str | None, inner_html: str) -> str:
        if self._is_table:
            return f"{'<tr>' if self._maybe(0.6) else ''}<td>{inner_html}"
        if kind is None or self._style == "bare":
            return f"<div>{inner_html}</div>"
        if self._style == "tags" and (
            tags := [word for word in CUE_WORDS[kind] if word in BLOCK_TAGS]
        ):
            tag = self._random.choice(tags)
            return f"<{tag}>{inner_html}</{tag}>"
        tag = self._random.choice(
            ["div", "div", "section"] if "<" in inner_html else ["div", "p", "span"]
        )
        return f'<{tag} class="{self._random.choice(CUE_WORDS[kind])}">{inner_html}</{tag}><hr>'

    def _kept(self, min_words: int, max_words: int) -> str:
        self._main_text.append(self._words(min_words, max_words))
        return self._main_text[-1]

    def _words(self, min_words: int, max_words: int) -> str:
        return self._random.randbytes(
            3 * self._random.randint(min_words, max_words)
        ).hex(" ", 3)

    def _maybe(self, chance: float) -> bool:
        return self._random.random() < chance
