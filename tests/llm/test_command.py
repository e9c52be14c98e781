"""Tests for the corpus operators' command-line interface."""

import pytest

from reelwords.llm import queries
from reelwords.llm.__main__ import main
from tests.helpers import assert_same_rows


def test_writes_query_result_and_fails_if_output_exists(spark, data_dir, tmp_path):
    argv = ["license_findings", f"--data={data_dir}", f"--output={tmp_path}/out"]
    main(argv)
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/out"), queries.license_findings(spark, data_dir)
    )
    with pytest.raises(FileExistsError):
        main(argv)
