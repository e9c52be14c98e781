"""Five-stage pipeline that turns raw documents into a training sequence.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and ``sf_dir`` is the table
directory. All stages but the last preserve their input columns. See each operator for how it handles edge cases.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py --data <tables> --output <folder>
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, struct

from reelwords.llm.decontamination import drop_contaminated
from reelwords.llm.frames import unpack_rows
from reelwords.llm.language_id import (
    UNDETERMINED,
    fit_language_filters,
    identify_languages,
)
from reelwords.llm.line_dedup import remove_repeated_lines
from reelwords.llm.mixing import mix_sources
from reelwords.llm.queries import read_corpus_table
from reelwords.llm.simhash import drop_near_duplicates
from reelwords.session import build_session
from reelwords.sources.folders import ScratchSpace, materialize, publishing

MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Filter to documents in one of the corpus languages, which are learned from all rows with a ``lang`` label.

    A document is dropped if its text is null or has no letters, or if no language matches at least
    ``MIN_LANGUAGE_SCORE`` of its n-grams. The threshold allows for long foreign-language quotations. If no row has a
    ``lang``, the result is empty.
    """
    predictions_df = identify_languages(
        docs.select(struct("*").alias("row"), "text"), fit_language_filters(docs)
    )
    return unpack_rows(
        predictions_df.filter(
            (col("lang_pred") != UNDETERMINED) & (col("score") >= MIN_LANGUAGE_SCORE)
        )
    )


def delete_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate runs of lines, keeping the first occurrence, and update ``n_chars``. Emptied documents are kept."""
    passthrough_struct = struct("*").withField("text", lit("")).alias("row")
    deduplicated_df = remove_repeated_lines(
        docs.select(passthrough_struct, "doc_id", "text")
    )
    length_columns = (
        {"n_chars": length("text").cast("bigint")} if "n_chars" in docs.columns else {}
    )
    return unpack_rows(deduplicated_df, text=col("text"), **length_columns)


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each SimHash near-duplicate group. All texts without words form one group."""
    return drop_near_duplicates(docs, shingle_words=3, radius=2)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents contaminated by an item of the ``benchmark`` table in ``sf_dir``."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def interleave_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document a ``position`` in the training sequence, upsampling small sources to their weight."""
    return mix_sources(docs)


PIPELINE_STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", delete_repeated_lines),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("source_mixing", interleave_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    previous_outputs = []
    *intermediate_stages, (_, final_stage) = PIPELINE_STAGES
    with ScratchSpace() as scratch:
        for _, stage in intermediate_stages:
            docs = scratch.store(stage(spark, docs, sf_dir))
            scratch.release(*previous_outputs)
            previous_outputs = [docs]
        return materialize(final_stage(spark, docs, sf_dir))


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training sequence."
    )
    parser.add_argument(
        "--data",
        required=True,
        help="folder with documents.parquet and benchmark.parquet",
    )
    parser.add_argument("--output", required=True, help="new folder for the sequence")
    args = parser.parse_args()
    spark = build_session("corpus-pipeline")
    with publishing(spark, args.output) as staging_path:
        run(spark, args.data).write.parquet(staging_path)


if __name__ == "__main__":
    main()
