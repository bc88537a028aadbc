"""Parse HTML into an element tree, inferring omitted tags as a browser would."""

import re
from dataclasses import dataclass, field
from html.parser import HTMLParser

# Element categories from the HTML standard.
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HEAD_TAGS = set("base link meta noscript script style template title".split())
FORMATTING_TAGS = set("a b big code em font i nobr s small strike strong tt u".split())
HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
LIST_TAGS = {"dir", "menu", "ol", "ul"}
CELL_TAGS = {"td", "th"}
ROW_GROUP_TAGS = {"thead", "tbody", "tfoot"}
TABLE_PART_TAGS = CELL_TAGS | ROW_GROUP_TAGS | {"caption", "colgroup", "tr"}
BLOCK_TAGS = (
    HEADING_TAGS
    | LIST_TAGS
    | set(
        """address article aside blockquote center dd details dialog div dl dt fieldset figcaption
    figure footer form header hgroup hr legend li main nav p pre section summary table""".split()
    )
)
SCOPE_TAGS = CELL_TAGS | {"button", "caption", "object", "table", "template"}
TABLE_SCOPE_TAGS = {"table", "template"}
# ``media`` values for which a stylesheet applies to every screen.
SCREEN_MEDIA = {"", "all", "screen", "only screen"}

# Start tag -> (open tags it implicitly closes, scope boundary tags that stop the search).
IMPLIED_END_TAGS = {
    "li": ({"li"}, SCOPE_TAGS | LIST_TAGS),
    "a": ({"a"}, SCOPE_TAGS | BLOCK_TAGS),
    "option": ({"option"}, {"select"}),
    "optgroup": ({"option", "optgroup"}, {"select"}),
    "tr": (TABLE_PART_TAGS - ROW_GROUP_TAGS, TABLE_SCOPE_TAGS),
    **dict.fromkeys(["dd", "dt"], ({"dd", "dt"}, SCOPE_TAGS | {"dl"})),
    **dict.fromkeys(HEADING_TAGS, (HEADING_TAGS, SCOPE_TAGS | BLOCK_TAGS)),
    **dict.fromkeys(CELL_TAGS, (CELL_TAGS | {"caption", "colgroup"}, TABLE_SCOPE_TAGS)),
    **dict.fromkeys(ROW_GROUP_TAGS, (TABLE_PART_TAGS, TABLE_SCOPE_TAGS)),
}
# As in browsers, elements nested deeper than this become siblings. Their text is preserved.
MAX_DEPTH = 120
INCOMPLETE_MARKUP_PATTERN = re.compile(r"<[a-zA-Z/!?]")
OVERLONG_CHARREF_PATTERN = re.compile(r"&#[0-9]{100,};?")


@dataclass(slots=True, eq=False)
class Element:
    tag: str
    attrs: dict[str, str] = field(default_factory=dict)
    children: list["Element | str"] = field(default_factory=list)


class HTMLTreeParser(HTMLParser):
    """A lenient parser that accepts any text and exposes its ``root``, ``title`` and ``styles``."""

    def __init__(self, html: str):
        super().__init__()
        self.root = Element("body")
        self.open = [self.root]
        self.title: str | None = None
        self.styles: list[str] = []
        cleaned = OVERLONG_CHARREF_PATTERN.sub(
            "\ufffd", html.removeprefix("\ufeff").replace("\0", "")
        )
        self.feed(cleaned.replace("\r\n", "\n").replace("\r", "\n"))
        # An unterminated tag or comment renders nothing, and close() would rescan it at every "<".
        if not INCOMPLETE_MARKUP_PATTERN.match(self.rawdata):
            self.close()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.open[-1].tag == "head" and tag not in HEAD_TAGS:
            self.open.pop()
        if tag in ("html", "body"):
            return
        if tag in BLOCK_TAGS:
            self._end_all({"p"}, SCOPE_TAGS)
        if tag in IMPLIED_END_TAGS:
            self._end_all(*IMPLIED_END_TAGS[tag])
        if tag in CELL_TAGS and self.open[-1].tag in ROW_GROUP_TAGS | {"table"}:
            self.handle_starttag("tr", [])
        element = Element(tag, {name: value or "" for name, value in reversed(attrs)})
        self.open[-1].children.append(element)
        if tag not in VOID_TAGS and (
            len(self.open) < MAX_DEPTH or tag in ("script", "style")
        ):
            self.open.append(element)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID_TAGS:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        scope = (
            TABLE_SCOPE_TAGS if tag in TABLE_PART_TAGS or tag == "table" else SCOPE_TAGS
        )
        matching_tags = HEADING_TAGS if tag in HEADING_TAGS else (tag,)
        end_depth = len(self.open)
        for depth in range(len(self.open) - 1, 0, -1):
            open_tag = self.open[depth].tag
            if open_tag in matching_tags:
                del self.open[depth:end_depth]
                return
            if open_tag in scope:
                break
            if open_tag in BLOCK_TAGS and tag in FORMATTING_TAGS:
                # A block inside a formatting element such as <b> stays open after it closes.
                end_depth = depth
        if tag in ("p", "br"):
            self.open[-1].children.append(Element(tag))

    def handle_data(self, data: str) -> None:
        parent_tag = self.open[-1].tag
        if parent_tag == "style":
            media = map(
                str.strip, self.open[-1].attrs.get("media", "").lower().split(",")
            )
            if SCREEN_MEDIA.intersection(media) and not self._within(
                "noscript", "template"
            ):
                self.styles.append(data)
        elif (
            parent_tag == "title"
            and self.title is None
            and not self._within("svg", "template")
        ):
            self.title = " ".join(data.split())
        elif parent_tag == "head" and not data.isspace():
            self.open.pop()
        self.open[-1].children.append(data)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do; the base class may raise on it."""
        return self.parse_bogus_comment(i, report)

    def _within(self, *tags: str) -> bool:
        return any(element.tag in tags for element in self.open)

    def _end_all(self, tags: set[str], scope: set[str]) -> None:
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].tag in tags:
                del self.open[depth:]
            elif self.open[depth].tag in scope:
                return
