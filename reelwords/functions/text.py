"""Column expressions for tokenizing text and transforming words."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    greatest,
    length,
    lit,
    pmod,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    substr,
)

from reelwords.codes import STOP_WORDS
from reelwords.functions.binding import let


def split_words(text: Column | str, lower: bool = True) -> Column:
    """Tokenize text on spaces, removing non-letter characters and dropping empty tokens.

    U+0020 is the only delimiter, so ``sci-fi`` becomes ``scifi`` and words separated only by a line break are
    concatenated. Null text returns an empty array.
    """
    text = coalesce(text, lit(""))
    cleaned_text = regexp_replace(F.lower(text) if lower else text, r"[^\p{L} ]+", "")
    return array_remove(split(cleaned_text, " "), "")


def word_counts(text: Column | str, stop_words: Sequence[str] = STOP_WORDS) -> Column:
    """Return a struct of the total word count (``n_words``) and the stop word count (``n_small``)."""
    return let(
        split_words(text),
        lambda words: struct(
            size(words).cast("bigint").alias("n_words"),
            size(F.filter(words, lambda word: word.isin(*stop_words)))
            .cast("bigint")
            .alias("n_small"),
        ),
    )


def split_chars(word: Column | str) -> Column:
    """Split a non-empty word into an array with one string per code point."""
    return split(word, "")


def replace_letter(word: Column, random_index: Column, replacement: Column) -> Column:
    """Replace every occurrence of one character in ``word`` with ``replacement``. Empty words are unchanged.

    The replaced character is the one at ``random_index`` modulo the word length.
    """
    position = pmod(random_index, greatest(length(word), lit(1))).cast("int")
    return replace(word, substr(word, position + 1, lit(1)), replacement)
