"""Predefined queries that run each corpus operator on a directory of Parquet tables.

Models are trained on a subset of folds and applied to all documents, so the held-out fold can be used for evaluation.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    crc32,
    length,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
)

from reelwords.llm.class_model import fit_class_model, score_documents
from reelwords.llm.decontamination import find_benchmark_leaks
from reelwords.llm.frames import text_or_empty
from reelwords.llm.language_id import fit_language_filters, identify_languages
from reelwords.llm.licenses import scan_licenses
from reelwords.llm.line_dedup import remove_repeated_lines
from reelwords.llm.mixing import mix_sources
from reelwords.llm.simhash import find_near_duplicate_components
from reelwords.llm.substring_dedup import remove_repeated_substrings
from reelwords.llm.toxicity import fit_toxicity_model, score_toxicity
from reelwords.llm.vector_search import build_index, find_nearest_neighbours
from reelwords.sources.tables import table_path

TOXICITY_THRESHOLD = 0.7
QUERY_SAMPLE_INTERVAL = 20


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of the Parquet table ``name`` from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, equals ``fold``. False for null ids."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents that contain a benchmark item, with the item and the position and similarity of the match."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_benchmark_leaks(docs, benchmark)


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for each vector whose id is divisible by 20."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        build_index(embeddings),
        embeddings.filter(col("vec_id") % QUERY_SAMPLE_INTERVAL == 0),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability with a model trained on the labels of two out of three folds."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = in_fold(1, 3)
    scored = score_toxicity(docs, fit_toxicity_model(docs, labels.filter(~held_out)))
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove runs of lines that occur earlier in the corpus, returning each document's text and the removed runs."""
    return remove_repeated_lines(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interleave all documents into a training sequence that maintains each source's target weight."""
    return mix_sources(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "source")
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect license notices and headers in each document."""
    return scan_licenses(read_corpus_table(spark, data_dir, "documents"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a class bigram model trained on four out of five folds."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = in_fold(1, 5)
    scored = score_documents(docs, fit_class_model(docs.filter(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), *scored.columns[1:])


def substring_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics for 200-byte substring deduplication, with a checksum of the remaining bytes."""
    deduplicated = remove_repeated_substrings(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    n_bytes = octet_length(text_or_empty()).cast("bigint")
    return deduplicated.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept_bytes")).alias("n_removed"),
        size("removed_spans").cast("bigint").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on the ``lang`` labels of three out of four folds."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = in_fold(2, 4)
    predictions = identify_languages(
        docs.select("doc_id", "text"), fit_language_filters(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest id in its connected component (Hamming distance <= 2)."""
    components = find_near_duplicate_components(
        read_corpus_table(spark, data_dir, "documents")
    )
    return components.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )
