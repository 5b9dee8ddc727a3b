"""Lenient HTML parser that builds a flattened DOM tree and flags boilerplate based on its markup."""

import re
from collections import defaultdict
from collections.abc import Collection
from dataclasses import dataclass
from html.parser import HTMLParser


def _word_set(text: str) -> frozenset[str]:
    return frozenset(text.split())


# HTML tag categories: void (no content), block-level, excluded from text extraction, and boilerplate.
VOID_TAGS = _word_set(
    "area base br col embed hr img input link meta param source track wbr"
)
BLOCK_TAGS = _word_set(
    """address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p pre search section summary table
    tbody td tfoot th thead tr ul"""
)
IGNORED_TAGS = _word_set(
    "audio button canvas datalist iframe noframes noscript object script select style svg template textarea title video"
)
BOILERPLATE_TAGS = _word_set("aside dialog footer form header menu nav search")
HEADING_TAGS = _word_set("h1 h2 h3 h4 h5 h6")
STRUCTURAL_TAGS = BLOCK_TAGS | IGNORED_TAGS

# Keywords in a class, id or ARIA role that indicate boilerplate.
BOILERPLATE_WORDS = _word_set(
    """ad ads adsense advert advertisement advertising adverts alert alertdialog banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies dialog footer gdpr header masthead menu menubar modal
    nav navbar navigation newsletter notice pager pagination popup promo related replies reply share sharing sidebar
    signup social sponsor sponsored subscribe toolbar widget"""
)
COMMENT_WORDS = _word_set("comment comments replies reply")
# Position prefixes and layout suffixes attached to those keywords, as in "leftsidebar" or "commentlist".
AFFIX_PATTERN = re.compile(
    r"^(?:bottom|left|main|right|site|top)|(?:area|bar|block|box|form|list|slot)$"
)
# Modifier classes that only describe an element's state or topic.
MODIFIER_PATTERN = re.compile(
    r"(?<![a-z])(?:category|has|is|no|tag|with|without)[-_]\S*"
)
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# An unterminated tag or comment at the end of a truncated page.
UNCLOSED_MARKUP_PATTERN = re.compile(
    r"<[A-Za-z/!?][^>]*|<!--(?!-?>|.*--!>).*", re.DOTALL
)

# Maps a start tag to the open tags it implicitly closes and the scope boundaries that stop the search for them.
IMPLIED_END_TAGS = {
    "a": (_word_set("a"), BLOCK_TAGS),
    "li": (_word_set("li"), _word_set("menu ol ul")),
    **dict.fromkeys(("dd", "dt"), (_word_set("dd dt"), _word_set("dl"))),
    **dict.fromkeys(("td", "th"), (_word_set("td th"), _word_set("table tr"))),
    "tr": (_word_set("tr"), _word_set("table")),
    **dict.fromkeys((*HEADING_TAGS, "p"), (HEADING_TAGS, BLOCK_TAGS)),
}


@dataclass
class Element:
    """A DOM element, indexed in document order so that its subtree spans from its own index to ``end`` (exclusive)."""

    tag: str
    classes: str = ""
    parent: int = -1
    in_link: bool = False
    unread: bool = False
    # The tags and keywords that flag this element as boilerplate, if any.
    furniture: frozenset[str] = frozenset()
    end: int = 0


def parse(html: str) -> tuple[list[Element], list[tuple[int, str | None]]]:
    """Parse HTML into elements (index 0 is the body) and ``(element index, text)`` pairs. None marks a block boundary."""
    parser = _DomParser()
    # HTMLParser may raise on marked sections or overlong numeric character references, so rewrite both as browsers read them.
    parser.feed(re.sub(r"&#[0-9]{100,};?", "\ufffd", html.replace("<![", "<!-[")))
    if not UNCLOSED_MARKUP_PATTERN.fullmatch(parser.rawdata):
        parser.close()
    parser.close_down_to(0)
    return parser.elements, parser.texts


class _DomParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.elements = [Element("body")]
        self.texts: list[tuple[int, str | None]] = []
        # Track the depths at which each tag is open, so end tags don't have to scan the stack of open elements.
        self._open = [0]
        self._depths = defaultdict(list, body=[0])
        self._articles_with_text = set()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "head", "body"):
            return
        if tag in IMPLIED_END_TAGS:
            self._close_nearest(*IMPLIED_END_TAGS[tag])
        if tag in BLOCK_TAGS and tag != "br":
            self._close_nearest(("p",), STRUCTURAL_TAGS)
        parent = self.elements[self._open[-1]]
        if tag in BLOCK_TAGS and not parent.unread:
            self.texts.append((self._open[-1], None))
        if tag in VOID_TAGS:
            return
        attributes = {name: value or "" for name, value in attrs}
        boilerplate_reasons = (
            frozenset()
            if self._depths["pre"] or self._depths["code"]
            else _get_boilerplate_reasons(tag, attributes)
        )
        if tag in ("article", "p") and (depth := self._innermost(("article",))):
            # HTML represents a user comment as an article nested inside the article it replies to.
            if tag == "p":
                self._articles_with_text.add(self._open[depth])
            elif self._open[depth] in self._articles_with_text:
                boilerplate_reasons |= {"comment"}
        element = Element(
            tag=tag,
            classes=attributes.get("class", ""),
            parent=self._open[-1],
            in_link=parent.in_link or (tag == "a" and "href" in attributes),
            unread=parent.unread or tag in IGNORED_TAGS or _is_hidden(attributes),
            furniture=boilerplate_reasons,
        )
        self._depths[tag].append(len(self._open))
        self._open.append(len(self.elements))
        self.elements.append(element)

    def handle_endtag(self, tag: str) -> None:
        closed = self._close_nearest(
            HEADING_TAGS if tag in HEADING_TAGS else (tag,),
            () if tag in STRUCTURAL_TAGS else BLOCK_TAGS,
        )
        if not closed and tag in ("br", "p"):
            self.texts.append((self._open[-1], None))

    def handle_data(self, data: str) -> None:
        if not self.elements[self._open[-1]].unread:
            self.texts.append((self._open[-1], data))

    def close_down_to(self, depth: int) -> None:
        while len(self._open) > depth:
            index = self._open.pop()
            element = self.elements[index]
            element.end = len(self.elements)
            self._depths[element.tag].pop()
            if element.tag in BLOCK_TAGS and not element.unread:
                self.texts.append((index, None))

    def _close_nearest(
        self, tags: Collection[str], boundary_tags: Collection[str]
    ) -> bool:
        depth = self._innermost(tags)
        if not depth or (
            depth < len(self._open) - 1 and self._innermost(boundary_tags) > depth
        ):
            return False
        self.close_down_to(depth)
        return True

    def _innermost(self, tags: Collection[str]) -> int:
        """Return the depth of the innermost open element matching any of ``tags``, or 0 if there is none."""
        return max(
            [depths[-1] for depths in map(self._depths.get, tags) if depths], default=0
        )


def _is_hidden(attributes: dict[str, str]) -> bool:
    hidden = "hidden" in attributes or attributes.get("aria-hidden") == "true"
    return hidden or bool(HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")))


def _get_boilerplate_reasons(tag: str, attributes: dict[str, str]) -> frozenset[str]:
    reasons = BOILERPLATE_TAGS & {tag}
    if attributes:
        # Ignore a heading's id, which is usually generated from its text.
        attribute_names = (
            ("class", "role") if tag in HEADING_TAGS else ("class", "role", "id")
        )
        attribute_text = MODIFIER_PATTERN.sub(
            "", " ".join(attributes.get(name, "") for name in attribute_names)
        )
        words = re.findall(r"[A-Z]?[a-z]+|[A-Z]+", attribute_text)
        reasons |= BOILERPLATE_WORDS.intersection(
            variant
            for word in map(str.lower, words)
            for variant in (word, AFFIX_PATTERN.sub("", word, count=1))
        )
    return reasons
