"""Extract the visible text, title and links from an HTML page, tolerating malformed markup."""

import html
import re
from typing import NamedTuple

# Elements that start a new line of text.
_BLOCK_TAGS = """address article aside blockquote body br dd div dl dt figcaption figure footer form
    h1 h2 h3 h4 h5 h6 header hr li main nav ol option p pre section table td th title tr ul"""
# Matches the rest of a tag in linear time: it never backtracks and may run to the end of the input.
_TAG_REMAINDER = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?+)*+(?:>|\Z)"""
_FLAGS = re.IGNORECASE | re.DOTALL | re.ASCII

_HIDDEN = re.compile(
    r"<(?:!--.*?(?:-->|\Z)|(script|style|template)(?=[\s/>]).*?(?:</\1\s*>|\Z))", _FLAGS
)
_TAG = re.compile(rf"<(/?[a-z][^\s/>]*+|[!?])({_TAG_REMAINDER})", _FLAGS)
_URL_ATTRIBUTE = re.compile(
    r"""\s(?:href|src)\s*=\s*(?:"([^"]*)|'([^']*)|([^\s>]+))""", _FLAGS
)
_LINE_BREAKS = {slash + tag: "\n" for tag in _BLOCK_TAGS.split() for slash in ("", "/")}
_LINK_TAGS = {"a", "area", "iframe", "img", "link"}


class Page(NamedTuple):
    """A parsed page: visible text (one block per line), title, and links as (tag, URL) pairs."""

    text: str
    title: str | None
    links: list[tuple[str, str]]


def parse_html(markup: str) -> Page:
    """Strip comments, scripts, styles and tags, decode entities, and collapse whitespace."""
    parts = _TAG.split(_HIDDEN.sub("", markup).replace("\n", " "))
    text_parts, title, links = [parts[0]], None, []
    for tag, attributes, text in zip(
        map(str.lower, parts[1::3]), parts[2::3], parts[3::3]
    ):
        text_parts += [_LINE_BREAKS.get(tag, ""), text]
        if tag in _LINK_TAGS and (url_match := _URL_ATTRIBUTE.search(attributes)):
            links.append((tag, html.unescape(url_match[url_match.lastindex]).strip()))
        elif tag == "title" and title is None:
            title = _normalise_text(text)
    lines = map(_normalise_text, filter(None, "".join(text_parts).split("\n")))
    return Page("\n".join(filter(None, lines)), title, links)


def _normalise_text(text: str) -> str:
    return " ".join(html.unescape(text).split())
