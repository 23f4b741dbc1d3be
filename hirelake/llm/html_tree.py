"""Parse HTML into a tree of block elements with visible text blocks as leaves. Any input produces a tree."""

from __future__ import annotations

import re
from collections import Counter
from functools import lru_cache
from html.parser import HTMLParser
from typing import NamedTuple

TEXT, ROOT = "#text", "#root"
BLOCK_TAGS = tuple(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hgroup html legend li main menu nav ol p pre section summary table tbody td
    tfoot th thead tr ul""".split()
)
# Keywords in an element's tag, class, id, role or aria-label that indicate its purpose.
CUE_WORDS = {
    "content": "article main content post entry story prose".split(),
    "menu": "nav navigation navbar menu breadcrumb breadcrumbs pagination pager toolbar".split(),
    "header": "header masthead topbar logo branding".split(),
    "footer": "footer foot contentinfo copyright colophon legal".split(),
    "sidebar": "aside sidebar side widget complementary rail".split(),
    "notice": "dialog notice cookie cookies consent gdpr alert popup modal banner disclaimer".split(),
    "advert": "ad ads adsbygoogle advert adverts advertisement advertising sponsor sponsored promo promotion".split(),
    "form": "form newsletter subscribe signup login search".split(),
    "comments": "comments comment replies reply respond responses discussion".split(),
    "links": "related share sharing social recommended popular trending tags".split(),
}
CUES = {name: 1 << index for index, name in enumerate(CUE_WORDS)}

# Inside an opaque element, such as a button or a template, text is ignored and tags don't open or close blocks.
# Inside code, a class such as "comment" is only syntax highlighting.
_LINK, _UNSEEN, _OPAQUE, _CODE = (bit << len(CUES) for bit in (1, 2, 4, 8))
_CUE_BY_WORD = {word: CUES[name] for name, words in CUE_WORDS.items() for word in words}
_BLOCKS = frozenset(BLOCK_TAGS)
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = frozenset(
    """audio button canvas datalist iframe noembed noframes noscript object script select style svg template textarea
    title video""".split()
)
# The open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS["tr"] = {"td", "th", "tr"}
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Names such as "has-comments" and "tag-social" describe an element's contents or topic, not its role.
_QUALIFIER = re.compile(
    r"(?<![A-Za-z])(?:has|with|without|no)(?=[-_A-Z])\S+|(?<!\S)(?:tag|category)-\S+"
)
_OVERSIZED_CHAR_REF = re.compile(r"&#[0-9]{100,};?")
_MARKUP_START = re.compile(r"<[A-Za-z/!?]")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


class Node(NamedTuple):
    """An element or a text block. `cues` is a bitmask of CUES; `link_share` is the fraction of `text` inside links."""

    parent: int
    depth: int
    tag: str
    cues: int
    text: str = ""
    link_share: float = 0.0


def parse_page(html: str) -> list[Node]:
    """Parse a page into nodes in document order, starting with a root that is its own parent.

    Character references are decoded, and whitespace and line breaks collapse to single spaces. Text in scripts, styles,
    controls and hidden elements is dropped. Unclosed and unmatched tags are tolerated, much as in a browser.
    """
    builder = _TreeBuilder()
    # HTMLParser raises on "<![" and on oversized character references. Browsers skip the former as they do "<?",
    # and replace the latter with U+FFFD.
    builder.feed(_OVERSIZED_CHAR_REF.sub("\ufffd", html.replace("<![", "<?[")))
    # Browsers drop an unterminated tag or comment. HTMLParser would retry from each "<" within it.
    if not _MARKUP_START.match(builder.rawdata):
        builder.close()
    builder.end_text_block()
    return builder.nodes


@lru_cache(maxsize=4096)
def _extract_cues(names: str) -> int:
    return sum(
        {
            _CUE_BY_WORD.get(word.lower(), 0)
            for word in _NAME_WORD.findall(_QUALIFIER.sub("", names))
        }
    )


def _is_semantic_attribute(tag: str, attribute: str, value: str) -> bool:
    """Return whether cues should be extracted from this attribute.

    An aria-label or heading id of more than two words is treated as a title, which can contain arbitrary words.
    """
    if attribute == "aria-label" or attribute == "id" and tag in _HEADINGS:
        return len(_NAME_WORD.findall(value)) <= 2
    return attribute in ("class", "id", "role")


class _OpenElement(NamedTuple):
    """An open element's tag, the index of its own or enclosing block, and the cues that its direct text inherits."""

    tag: str
    block: int
    cues: int


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.nodes = [Node(0, 0, ROOT, 0)]
        self._open = [_OpenElement(ROOT, 0, 0)]
        self._open_blocks: Counter[str] = Counter()
        self._open_inlines: Counter[tuple[str, int]] = Counter()
        self._pending: list[tuple[str, int]] = []

    def updatepos(self, _: int, position: int) -> int:
        """Skip line number tracking, which isn't needed and takes a significant share of parse time."""
        return position

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _VOID_TAGS:
            if tag == "hr":
                self.end_text_block()
            elif tag == "br":
                self.handle_data(" ")
            return
        cues = _UNSEEN | _OPAQUE if tag in _SKIPPED_TAGS else _extract_cues(tag)
        if tag == "a":
            self._end_link()
            attr_names = {name for name, _ in attrs}
            cues = (
                _LINK
                if "href" in attr_names or attr_names.isdisjoint(("name", "id"))
                else 0
            )
        elif tag in ("pre", "code"):
            cues = _CODE
        use_attr_cues = tag not in ("html", "body") and not self._open[-1].cues & _CODE
        for name, value in attrs:
            if use_attr_cues and value and _is_semantic_attribute(tag, name, value):
                cues |= _extract_cues(value)
            elif (
                name == "hidden"
                or name == "style"
                and _HIDDEN_STYLE.search(value or "")
            ):
                cues |= _UNSEEN
        if tag in _BLOCKS and not self._open[-1].cues & _OPAQUE:
            self._open_block(tag, cues)
        else:
            _, block, inherited = self._open[-1]
            self._open.append(_OpenElement(tag, block, inherited | cues))
            self._open_inlines[tag, block] += 1

    def handle_endtag(self, tag: str) -> None:
        is_inline = self._open_inlines[tag, self._open[-1].block]
        if tag in _BLOCKS and not is_inline:
            self.end_text_block()
        if is_inline or self._open_blocks[tag]:
            self._close(tag)
        elif tag == "a":
            self._end_link()

    def handle_data(self, data: str) -> None:
        if not (cues := self._open[-1].cues) & _UNSEEN:
            self._pending.append((data, cues))

    def end_text_block(self) -> None:
        if not self._pending:
            return
        fragments, self._pending = self._pending, []
        if text := " ".join("".join([data for data, _ in fragments]).split()):
            common_cues, link_chars, n_chars = _LINK - 1, 0, 0
            for data, cues in fragments:
                if size := len(data.strip()):
                    common_cues = common_cues & cues
                    link_chars = link_chars + size * bool(cues & _LINK)
                    n_chars = n_chars + size
            parent = self._open[-1].block
            self.nodes.append(
                Node(
                    parent,
                    self.nodes[parent].depth + 1,
                    TEXT,
                    common_cues,
                    text,
                    link_chars / n_chars,
                )
            )

    def _open_block(self, tag: str, cues: int) -> None:
        self.end_text_block()
        while (
            open_tag := self.nodes[self._open[-1].block].tag
        ) == "p" or open_tag in _IMPLIED_END_TAGS.get(tag, ()):
            self._close(open_tag)
        _, parent, inherited = self._open[-1]
        self._open.append(
            _OpenElement(
                tag, len(self.nodes), (inherited | cues) & (_LINK | _UNSEEN | _CODE)
            )
        )
        self._open_blocks[tag] += 1
        self.nodes.append(
            Node(
                parent,
                self.nodes[parent].depth + 1,
                tag,
                (inherited | cues) & (_LINK - 1),
            )
        )

    def _end_link(self) -> None:
        """End the current link at the next <a> or at an </a> inside a nested block. Nested blocks stay open."""
        index = -1
        while (element := self._open[index]).cues & _LINK:
            self._open[index] = element._replace(cues=element.cues & ~_LINK)
            index -= 1

    def _close(self, tag: str) -> None:
        """Close the innermost open element with this tag and all of its open descendants."""
        while True:
            closed_tag, block, cues = self._open.pop()
            if closed_tag in _BLOCKS and not cues & _OPAQUE:
                self._open_blocks[closed_tag] -= 1
            else:
                self._open_inlines[closed_tag, block] -= 1
            if closed_tag == tag:
                return
