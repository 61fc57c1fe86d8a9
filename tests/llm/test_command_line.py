"""Tests for running a corpus operator from the command line."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from pricewright.llm.__main__ import main
from tests.llm.support import data_dir, table


def test_writes_full_report_and_fails_if_output_exists(spark, tmp_path):
    argv = [
        "document_licenses",
        "--data",
        data_dir(),
        "--output",
        f"{tmp_path}/licenses",
    ]
    main(argv, spark)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        main(argv, spark)
    assert pq.read_table(tmp_path / "licenses").num_rows == len(table("documents"))
