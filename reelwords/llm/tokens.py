"""Batch tokenization for the class-based language model."""

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import octet_length

# End-of-text token. It cannot collide with a word, since words are never empty. Class 0 is reserved for it.
END_TOKEN = ""
N_SUFFIX_BUCKETS = 1_024
TOKEN_CHUNK_BYTES = 8 << 20

_SUFFIX_CHARS = 3
_MAX_BROADCAST_WORD_BYTES = 64


def tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the vocabulary, each token's index into it, and the token count per text.

    Texts are ASCII-lowercased, split on ASCII whitespace and terminated with ``END_TOKEN``.
    """
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts)).cast(pa.string())
    tokens = pc.ascii_split_whitespace(
        pc.ascii_ltrim_whitespace(pc.binary_join_element_wise(trimmed, END_TOKEN, " "))
    )
    encoded = tokens.flatten().dictionary_encode()
    return (
        encoded.dictionary,
        encoded.indices.to_numpy(),
        tokens.value_lengths().to_numpy(),
    )


def hash_suffixes(words: pa.Array) -> np.ndarray:
    """Return each word's suffix bucket (its pool) by hashing its last characters."""
    suffixes = pc.utf8_slice_codeunits(words, -_SUFFIX_CHARS).dictionary_encode()
    buckets = np.array(
        [
            zlib.crc32(suffix.encode()) % N_SUFFIX_BUCKETS
            for suffix in suffixes.dictionary.to_pylist()
        ],
        np.int64,
    )
    return buckets[suffixes.indices.to_numpy()]


def lookup_indices(words: pa.Array, vocabulary: pa.Array) -> np.ndarray:
    """Return each word's index in ``vocabulary``, or -1 if it is missing."""
    return pc.index_in(words, vocabulary).fill_null(-1).to_numpy()


def is_broadcastable_word() -> Column:
    """Check whether ``word`` is short enough to broadcast. Together with a row limit, this bounds the broadcast size."""
    return octet_length("word") <= _MAX_BROADCAST_WORD_BYTES
