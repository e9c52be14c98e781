"""Brute-force Python reference implementations of the corpus operators, for small inputs."""

import math
import re
import string
from collections import Counter

import xxhash

_LOWER_A_TO_Z = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_lowercase_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER_A_TO_Z))


def tokenize_casefolded(text):
    return re.findall(r"[^\W_]+", (text or "").casefold())


def simhash(text, length=3):
    words = split_lowercase_words(text)
    shingles = (
        [
            words[start : start + length]
            for start in range(max(1, len(words) - length + 1))
        ]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def hamming_connected_components(fingerprints, radius):
    """Return the connected components of unsigned fingerprints, linking pairs within the Hamming radius."""
    components = []
    for value in set(fingerprints):
        adjacent = [
            group
            for group in components
            if any((value ^ other).bit_count() <= radius for other in group)
        ]
        components = [group for group in components if group not in adjacent] + [
            {value}.union(*adjacent)
        ]
    return components


def remove_duplicate_substrings(texts, length):
    """Yield the remaining bytes and the removed byte ranges for each text."""
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        data[start : start + length]
        for data in encoded
        for start in range(len(data) - length + 1)
    )
    for data in encoded:
        removal_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if counts[data[start : start + length]] > 1:
                removal_mask[start : start + length] = b"\1" * length
        remaining = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        yield remaining, [match.span() for match in re.finditer(b"\1+", removal_mask)]


def longest_previous_match_lengths(sequences):
    """For each sequence, yield the length of the longest earlier match in the corpus at every position."""
    trie = {}
    for sequence in sequences:
        match_lengths = []
        for start in range(len(sequence)):
            node, match_length = trie, 0
            for symbol in sequence[start:]:
                match_length += symbol in node
                node = node.setdefault(symbol, {})
            match_lengths.append(match_length)
        yield match_lengths


def remove_duplicate_lines(texts):
    """Yield each text after line deduplication. ``texts`` must be in corpus order."""
    split_texts = [(text or "").split("\n") for text in texts]
    for text, lines, match_lengths in zip(
        texts, split_texts, longest_previous_match_lengths(split_texts)
    ):
        duplicate_indices = set()
        for start, match_length in enumerate(match_lengths):
            if any(
                char.isalnum()
                for line in lines[start : start + match_length]
                for char in line
            ):
                duplicate_indices.update(range(start, start + match_length))
        yield text and "\n".join(
            line for index, line in enumerate(lines) if index not in duplicate_indices
        )


def unigram_scores(training_texts, texts):
    """Yield (token count, known token count, training token count, add-half unigram log10 probability) per text."""
    counts = Counter(
        token
        for text in training_texts
        for token in [*split_lowercase_words(text), None]
    )
    total = counts.total()
    for text in texts:
        frequencies = [counts[token] for token in [*split_lowercase_words(text), None]]
        score = math.fsum(
            math.log10((n + 0.5) / (total + 0.5 * (len(counts) + 1)))
            for n in frequencies
        )
        yield len(frequencies), sum(n > 0 for n in frequencies), total, score


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def top_k_by_inner_product(vectors, query_ids, k):
    """Return the top ``k`` ranked ``(vec_id, score)`` pairs for each query, given a dict of valid vectors."""
    neighbors = {}
    for query_id in query_ids:
        query = vectors[query_id]
        scores = {
            key: math.fsum(a * b for a, b in zip(query, vec))
            for key, vec in vectors.items()
            if key != query_id
        }
        neighbors[query_id] = sorted(
            scores.items(), key=lambda entry: (-entry[1], entry[0])
        )[:k]
    return neighbors
