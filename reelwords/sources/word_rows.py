"""Read delimited text files with a variable number of words per line."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, lit, regexp_like, regexp_replace, split, when


def split_words(line: Column | str, separator: str = ";") -> Column:
    """Split a line on a single-character ``separator``, dropping only trailing empty fields.

    ``a;;b;;`` gives ``['a', '', 'b']``, and a line containing only separators gives an empty array.
    """
    if len(separator) != 1:
        raise ValueError(f"the separator must be one character, not {separator!r}")
    sep_pattern = f"\\x{{{ord(separator):x}}}"
    # The lookbehind ensures each run of separators is tried once, so matching stays linear on long inner runs.
    trimmed = regexp_replace(line, rf"(?<!{sep_pattern}){sep_pattern}++\z", "")
    is_blank = regexp_like(line, lit(rf"\A{sep_pattern}*+\z"))
    return when(is_blank, array().cast("array<string>")).otherwise(
        split(trimmed, sep_pattern)
    )


def read_word_rows(spark: SparkSession, path: str, separator: str = ";") -> DataFrame:
    """Read each line of the text files at ``path`` as a ``words`` array."""
    return spark.read.text(path).select(split_words("value", separator).alias("words"))
