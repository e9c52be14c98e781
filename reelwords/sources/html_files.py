"""Read and write folders containing one HTML file per page."""

import uuid
from collections.abc import Iterator
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, regexp_extract, xxhash64

from reelwords.sources.folders import get_default_scheme, make_folder, publishing

_WRITABLE_SCHEMES = ("file", "hdfs", "viewfs")


def read_html_pages(spark: SparkSession, path: str) -> DataFrame:
    """Read each file in a folder as one row of ``page_id, url, html``.

    ``url`` is the file path. ``page_id`` is parsed from a numeric file name such as
    ``17.html``, and falls back to a hash of the path.
    """
    parsed_id = regexp_extract(
        "_metadata.file_name", r"\A(-?[0-9]+)\.html?\z", 1
    ).try_cast("bigint")
    return spark.read.text(path, wholetext=True).select(
        coalesce(parsed_id, xxhash64("_metadata.file_path")).alias("page_id"),
        col("_metadata.file_path").alias("url"),
        col("value").alias("html"),
    )


def write_html_pages(pages: DataFrame, path: str) -> None:
    """Write each page with non-empty ``html`` to ``<page_id>.html``, byte for byte in UTF-8.

    Spark's built-in writers cannot set file names or omit the trailing newline, so tasks write the files
    through Arrow. Each file is renamed into place once complete, which makes task retries idempotent.
    This requires a shared mount or HDFS; any other file system fails fast with ``ValueError``.
    """
    spark = pages.sparkSession
    scheme = urlsplit(path).scheme or get_default_scheme(spark)
    if scheme not in _WRITABLE_SCHEMES:
        raise ValueError(
            f"HTML files cannot be written to {scheme}://, only to {', '.join(_WRITABLE_SCHEMES)}"
        )
    with publishing(spark, path) as staging_path:
        uri = make_folder(spark, staging_path)

        def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            fs, folder = FileSystem.from_uri(uri)
            temp_path = f"{folder}/_{uuid.uuid4().hex}"
            for batch in batches:
                for page_id, html in zip(batch["page_id"].to_pylist(), batch["html"]):
                    with fs.open_output_stream(temp_path) as file:
                        file.write(html.as_buffer())
                    fs.move(temp_path, f"{folder}/{page_id}.html")
                yield batch.select(["page_id"])

        written = (
            pages.filter(col("html") != "")
            .select("page_id", "html")
            .mapInArrow(write_files, "page_id bigint")
        )
        written.write.format("noop").mode("append").save()
