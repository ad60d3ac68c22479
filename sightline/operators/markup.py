"""A lenient HTML parser that builds element trees on executors.

It implements the parsing rules that determine a text node's parent element: case-insensitive names,
void tags, implied end tags, and ignoring markup inside comments or scripts.
"""

import re
from html import unescape
from html.entities import html5
from xml.etree.ElementTree import Element, TreeBuilder

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+"""
_RAW_TEXT = "|".join(
    rf"{tag}(?=[\s/>]){_ATTRIBUTES}.*?(?:</{tag}(?=[\s/>])[^>]*>?|\Z)"
    for tag in ("script", "style", "title", "textarea")
)
# Fast path for most tags: at most one quoted attribute, and a name that no raw-text element has.
_SIMPLE_TAG = r"""(?:[/a-r]|sp|t[dr])[^>=]*+(?:>|="[^"]*+">)"""
_COMMENT = r"!--(?:-?>|.*?(?:--!?>|\Z))"
_MARKUP = re.compile(
    rf"(<(?:{_SIMPLE_TAG}|(?i:{_RAW_TEXT})|/?[A-Za-z]{_ATTRIBUTES}>?|{_COMMENT}|[/!?][^>]*>?))",
    re.ASCII | re.DOTALL,
)
_TAG = re.compile(rf"<(/?)([A-Za-z][^\s/>]*+)({_ATTRIBUTES})>", re.ASCII)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
_ATTRIBUTE_ENTITY = re.compile(r"&(#\w+;?|[A-Za-z0-9]++(?:;|(?!=)))")
# These are not valid code points, and the longest exceed Python's integer conversion limit.
_OVERLONG_ENTITY = re.compile(r"&#[0-9]{100,};?")

# Element categories from the HTML standard.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_BLOCK_TAGS = set(
    """address article aside blockquote center dd details dir div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hr li main menu nav ol p pre section table ul""".split()
)
_TABLE_PARTS = {"caption", "thead", "tbody", "tfoot", "tr", "td", "th"}

# The open elements that each start tag implicitly closes.
_IMPLIED_END_TAGS = {tag: ("p",) for tag in _BLOCK_TAGS} | {
    "a": ("a",),
    "li": ("li", "p"),
    **dict.fromkeys(("dd", "dt"), ("dd", "dt", "p")),
    **dict.fromkeys(("td", "th"), ("td", "th")),
    "tr": ("td", "th", "tr"),
}
# The open elements that stop the search for a matching start tag. Inline tags stop at any block.
_SCOPE_BOUNDARIES = {
    **dict.fromkeys(_BLOCK_TAGS, {"table", "td", "th"}),
    **dict.fromkeys((*_TABLE_PARTS, "table"), {"table"}),
    "li": {"table", "ul", "ol"},
    "a": {"table"},
}


def _decode_entity(match: re.Match) -> str:
    return unescape(match[0]) if match[1][0] == "#" else html5.get(match[1], match[0])


def _parse_attributes(source: str) -> dict[str, str]:
    attributes = {}
    for name, double_quoted, single_quoted, unquoted in _ATTRIBUTE.findall(source):
        value = double_quoted or single_quoted or unquoted
        if "&" in value:
            value = _ATTRIBUTE_ENTITY.sub(_decode_entity, value)
        attributes.setdefault(name.lower(), value)
    return attributes


class _TagCache(dict):
    """Memoize markup as ``(start_tag, attributes, end_tags)``, since sites repeat the same tags."""

    def __missing__(self, markup: str) -> tuple[str | None, dict, tuple]:
        match = _TAG.fullmatch(markup)
        if not match:
            return "br", {}, ()
        if len(self) > 10_000:
            self.clear()
        tag = match[2].lower()
        if match[1] and tag != "br":
            self[markup] = None, {}, (tag,)
        else:
            self[markup] = (
                tag,
                _parse_attributes(match[3]),
                _IMPLIED_END_TAGS.get(tag, ()),
            )
        return self[markup]


_TAG_CACHE = _TagCache()


def parse_html(html: str) -> Element:
    """Parse HTML into a tree. Comments and scripts become ``br``, as they only split text nodes."""
    builder, open_tags = TreeBuilder(), ["#page"]
    root = builder.start("#page", {})
    tokens = _MARKUP.split(_OVERLONG_ENTITY.sub("\ufffd", html))
    for markup, text in zip(tokens[1::2], tokens[2::2]):
        start_tag, attributes, end_tags = _TAG_CACHE[markup]
        for tag in end_tags:
            if tag == open_tags[-1]:
                builder.end(open_tags.pop())
            elif tag in open_tags:
                depth = open_tags[::-1].index(tag)
                if _SCOPE_BOUNDARIES.get(tag, _BLOCK_TAGS).isdisjoint(
                    open_tags[-depth:]
                ):
                    for _ in range(depth + 1):
                        builder.end(open_tags.pop())
        if start_tag:
            builder.start(start_tag, attributes)
            if start_tag in _VOID_TAGS:
                builder.end(start_tag)
            else:
                open_tags.append(start_tag)
        if text:
            builder.data(unescape(text) if "&" in text else text)
    while open_tags:
        builder.end(open_tags.pop())
    return root


def select(root: Element, selector: str) -> list[Element]:
    """Return the elements matching a CSS descendant selector such as ``table.countytbl td.cs a``."""
    matches = [root]
    for step in selector.split():
        tag, _, class_name = step.partition(".")
        matches = {
            element: None
            for ancestor in matches
            for element in ancestor.iter(tag)
            if element is not ancestor
            and (not class_name or class_name in element.get("class", "").split())
        }
    return list(matches)


def get_text_nodes(elements: list[Element]) -> list[str]:
    """Return the direct text nodes of the elements, excluding text inside their children."""
    texts = []
    for element in elements:
        if element.text:
            texts.append(element.text)
        texts += [child.tail for child in element[:] if child.tail]
    return texts
