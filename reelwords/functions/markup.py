"""Text extraction from possibly malformed HTML pages. ``operators.pages`` runs this on executors.

Spark's XML functions reject pages with unclosed tags, and a regular expression alone cannot tell where
a nested element ends, so this is one of the few steps implemented in Python.
"""

import re
from collections import Counter
from collections.abc import Collection, Iterator
from html import unescape

CODE_ELEMENTS = ("script", "style")

# HTML elements that have no content and no end tag.
_VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# HTML elements whose start tag implicitly closes an open paragraph.
_BLOCK_ELEMENTS = frozenset(
    """address article aside blockquote caption center dd details dialog dir div dl dt fieldset figcaption
    figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr li main menu nav ol p pre search section summary
    table tbody td tfoot th thead tr ul""".split()
)
_ASCII_WHITESPACE = " \t\n\r\f"

_ATTRIBUTES_PATTERN = r"""(?:[^>=]+|=\s*"[^"]*"?|=\s*'[^']*'?|=)*"""
_MARKUP_RE = re.compile(
    rf"""
      <!--(?:-?>|.*?(?:-->|\Z))                                                    # comment
    | <(script|style)(?=[\s/>]){_ATTRIBUTES_PATTERN}>?(.*?)(?:</\1(?=[\s/>])[^>]*>?|\Z)    # code and its content
    | <(/?)([a-z][^\s/>]*)({_ATTRIBUTES_PATTERN})>?                                        # start or end tag
    | <[!?/][^>]*>?                                                                # doctype and the like
    """,
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_RE = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
# Matches a decimal entity with more digits than any valid code point.
_LONG_NUMERIC_ENTITY_RE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")

_TEXT, _START, _END = "text", "start", "end"


def _decode_entities(text: str) -> str:
    """Decode HTML entities, first truncating long numeric ones that could exceed Python's int conversion limit."""
    return unescape(_LONG_NUMERIC_ENTITY_RE.sub(r"&#\1", text)) if "&" in text else text


def _tokenize_html(html: str) -> Iterator[tuple[str, str, str]]:
    """Yield ``(token type, tag name, content)``. Text tokens have a tag name only inside a script or style."""
    position = 0
    for match in _MARKUP_RE.finditer(html):
        if match.start() > position:
            yield _TEXT, "", _decode_entities(html[position : match.start()])
        position = match.end()
        code_tag, code, slash, tag, attributes = match.groups()
        if tag:
            yield (_END if slash else _START), tag.lower(), attributes
        elif code_tag:
            yield _TEXT, code_tag.lower(), code
    yield _TEXT, "", _decode_entities(html[position:])


def _tokenize_balanced(html: str) -> Iterator[tuple[str, str, str]]:
    """Yield the tokens from ``_tokenize_html``, inserting implied end tags and dropping unmatched ones."""
    stack: list[str] = []
    open_counts: Counter[str] = Counter()
    for token in _tokenize_html(html):
        token_type, tag, _ = token
        if token_type == _TEXT:
            yield token
            continue
        tag_to_close = (
            tag if token_type == _END else "p" if tag in _BLOCK_ELEMENTS else None
        )
        closed_tag = ""
        while open_counts.get(tag_to_close) and closed_tag != tag_to_close:
            closed_tag = stack.pop()
            open_counts[closed_tag] -= 1
            yield _END, closed_tag, ""
        if token_type == _START and tag not in _VOID_ELEMENTS:
            stack.append(tag)
            open_counts[tag] += 1
            yield token


def _matches_selector(selector: str, tag: str, attributes: str) -> bool:
    if not selector.startswith("#"):
        return tag == selector.lower()
    ids = (
        "".join(value)
        for key, *value in _ATTRIBUTE_RE.findall(attributes)
        if key.lower() == "id"
    )
    return _decode_entities(next(ids, "")) == selector[1:]


def _select_tokens(html: str, selector: str) -> Iterator[tuple[str, str, str]]:
    """Yield the balanced tokens inside the first element that matches ``selector``."""
    tokens = _tokenize_balanced(html)
    if any(
        token_type == _START and _matches_selector(selector, tag, content)
        for token_type, tag, content in tokens
    ):
        depth = 0
        for token in tokens:
            depth += (token[0] == _START) - (token[0] == _END)
            if depth < 0:
                return
            yield token


def page_text(html: str, exclude_tags: Collection[str] = ()) -> str:
    """Concatenate a page's text without separators, skipping the elements named in ``exclude_tags``."""
    # Scripts and styles are single tokens, so nesting only needs tracking when other elements are excluded.
    tokens = (
        _tokenize_html(html)
        if set(exclude_tags) <= set(CODE_ELEMENTS)
        else _tokenize_balanced(html)
    )
    fragments, excluded_depth = [], 0
    for token_type, tag, content in tokens:
        if tag in exclude_tags:
            excluded_depth += (token_type == _START) - (token_type == _END)
        elif token_type == _TEXT and not excluded_depth:
            fragments.append(content)
    return "".join(fragments)


def extract_paragraphs(
    html: str, container: str | None = None
) -> list[tuple[int, str | None, str]]:
    """Return ``(section number, section heading, text)`` for each ``p`` element, in document order.

    ``container`` is a tag name or ``#id`` that restricts extraction to the first matching element. Each ``h2``
    starts a section; paragraphs before the first one are in section 0, which has no heading.
    """
    paragraphs: list[tuple[int, list[str]]] = []
    headings: list[list[str]] = []
    open_buffers: dict[str, list[str]] = {}
    for token_type, tag, content in (
        _tokenize_balanced(html)
        if container is None
        else _select_tokens(html, container)
    ):
        if token_type == _TEXT:
            for fragments in open_buffers.values():
                fragments.append(content)
        elif token_type == _END:
            open_buffers.pop(tag, None)
        elif tag == "p":
            open_buffers[tag] = []
            paragraphs.append((len(headings), open_buffers[tag]))
        elif tag == "h2":
            open_buffers[tag] = []
            headings.append(open_buffers[tag])
    titles = [
        None,
        *("".join(fragments).strip(_ASCII_WHITESPACE) for fragments in headings),
    ]
    return [
        (section, titles[section], "".join(fragments))
        for section, fragments in paragraphs
    ]
