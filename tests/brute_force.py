"""Brute-force reference implementations for results that cannot be expressed in SQL."""

import math
import operator
from collections import Counter, defaultdict
from fractions import Fraction
from functools import cache
from html.parser import HTMLParser

SMALL_WORDS = {"and", "or", "the", "a", "an", "at", "on", "in"}


def words(text, lower=True):
    tokens = (text.lower() if lower else text).split(" ")
    return [
        word
        for word in ("".join(filter(str.isalpha, token)) for token in tokens)
        if word
    ]


def small_word_stats(*texts):
    """Return the word count, stop word count and stop word ratio across ``texts``."""
    all_words = [word for text in texts for word in words(text)]
    n_stop_words = sum(word in SMALL_WORDS for word in all_words)
    return (
        len(all_words),
        n_stop_words,
        n_stop_words / len(all_words) if all_words else None,
    )


def hamming(a, b):
    return sum(map(operator.ne, a, b))


@cache
def distance(a, b, method="mean"):
    shorter, longer = sorted((a, b), key=len)
    length_diff = len(longer) - len(shorter)
    offset_distances = [
        hamming(shorter, longer[offset:]) for offset in range(length_diff + 1)
    ]
    if method == "mean" or length_diff == 0:
        return Fraction(sum(offset_distances), length_diff + 1)
    if method == "best_padded":
        return min(offset_distances) + length_diff
    # Halving and rounding down at every step equals rounding down once at the end.
    return (
        sum(dist << offset for offset, dist in enumerate(offset_distances[:-1]))
        >> length_diff
    )


def nearest_center(word, centers, method="mean"):
    return min(
        centers,
        key=lambda cluster_id: (
            distance(word, centers[cluster_id], method),
            cluster_id,
        ),
    )


def centroid(occurrences, kind="mode"):
    if kind == "stride":
        return "".join(sorted(occurrences))[:: len(occurrences)]
    letters = []
    for position in range(
        math.ceil(Fraction(sum(map(len, occurrences)), len(occurrences)))
    ):
        letter_counts = Counter(
            word[position] for word in occurrences if len(word) > position
        )
        letters.append(max(sorted(letter_counts), key=letter_counts.get))
    return "".join(letters)


def kmeans(
    frequencies,
    centers,
    epsilon,
    max_iterations=40,
    method="mean",
    kind="mode",
    keep_empty=True,
):
    """Run k-means and return each iteration's input centres, cluster assignments and mean centre shift."""
    history = []
    while True:
        assignments = {
            word: nearest_center(word, centers, method) for word in frequencies
        }
        members = defaultdict(list)
        for word, cluster_id in assignments.items():
            members[cluster_id] += [word] * frequencies[word]
        new_centers = {
            cluster_id: centroid(occurrences, kind)
            for cluster_id, occurrences in members.items()
        }
        shift = Fraction(
            sum(distance(centers[c], new, method) for c, new in new_centers.items()),
            len(centers),
        )
        history.append((centers, assignments, shift))
        if shift <= epsilon or len(history) == max_iterations:
            return history
        centers = {**centers, **new_centers} if keep_empty else new_centers


def components(nodes, has_edge):
    """Return the connected components of the graph as sets of nodes."""
    unvisited, result = set(nodes), []
    while unvisited:
        component = [unvisited.pop()]
        for node in component:
            neighbours = {other for other in unvisited if has_edge(node, other)}
            unvisited -= neighbours
            component.extend(neighbours)
        result.append(set(component))
    return result


class _Element:
    def __init__(self, tag, attributes=()):
        self.tag = tag
        self.attributes = dict(attributes)
        self.children = []

    def descendants(self):
        for child in self.children:
            if isinstance(child, _Element):
                yield child
                yield from child.descendants()

    def text(self, excluded_tags=()):
        if self.tag in excluded_tags:
            return ""
        return "".join(
            child if isinstance(child, str) else child.text(excluded_tags)
            for child in self.children
        )


class _TreeBuilder(HTMLParser):
    """Build a full element tree with the standard library's tokenizer. Supports the elements in the test pages."""

    VOID = {"br", "hr", "img", "meta"}
    INLINE = {"a", "b", "br", "i", "img", "picture", "script", "span", "sup"}

    def __init__(self):
        super().__init__()
        self.path = [_Element("")]

    def handle_starttag(self, tag, attrs):
        if tag not in self.INLINE:
            self.handle_endtag("p")
        element = _Element(tag, attrs)
        self.path[-1].children.append(element)
        if tag not in self.VOID:
            self.path.append(element)

    def handle_endtag(self, tag):
        depths = [
            depth for depth, element in enumerate(self.path) if element.tag == tag
        ]
        if depths:
            del self.path[depths[-1] :]

    def handle_data(self, data):
        self.path[-1].children.append(data)


def parse_html_tree(html):
    builder = _TreeBuilder()
    builder.feed(html or "")
    builder.close()
    return builder.path[0]


def paragraphs(html, is_container):
    """Return ``(section, heading, text)`` for each paragraph in the first element matching ``is_container``."""
    container = next(
        filter(is_container, parse_html_tree(html).descendants()), _Element("")
    )
    result, section, heading = [], 0, None
    for element in container.descendants():
        if element.tag == "h2":
            section = section + 1
            heading = element.text().strip(" \t\r\n\f")
        elif element.tag == "p":
            result.append((section, heading, element.text()))
    return result


def article_paragraphs(html):
    return paragraphs(
        html, lambda element: element.attributes.get("id") == "mw-content-text"
    )[1:]
