import pytest
from pyspark.errors import AnalysisException

from claimtally.llm.__main__ import main
from claimtally.llm.queries import benchmark_contamination
from tests.support import rows


def test_writes_full_result_and_fails_if_output_exists(spark, samples, tmp_path):
    data_dir = str(samples / "sf0.001")
    output_dir = str(tmp_path / "leaks")
    main(["decontamination", data_dir, output_dir])
    with pytest.raises(AnalysisException, match="already exists"):
        main(["decontamination", data_dir, output_dir])
    expected = rows(benchmark_contamination(spark, data_dir), "doc_id", "item_ids")
    assert rows(spark.read.parquet(output_dir), "doc_id", "item_ids") == expected


def test_rejects_unknown_operator():
    with pytest.raises(SystemExit):
        main(["spelling", "data", "output"])
