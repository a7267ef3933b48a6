import gzip

from reelwise.llm import warc
from reelwise.llm.__main__ import main
from reelwise.llm.warc_format import format_record
from tests.llm.support import read_fixture_rows
from tests.support import data_folder


def test_writes_query_result_as_parquet(spark, output):
    main(["benchmark_overlap", "--input", data_folder("sf0.001"), "--output", output])
    assert spark.read.parquet(output).count() == len(read_fixture_rows("documents"))


def test_normalises_warc_archives(spark, tmp_path, output):
    record = format_record({"WARC-Type": "resource"}, b"made up for the test")
    (tmp_path / "crawl.warc.gz").write_bytes(gzip.compress(record * 3))
    main(["normalise_archives", "--input", str(tmp_path), "--output", output])
    assert spark.read.parquet(f"{output}/report").first().n_records == 3
    assert warc.read_index(spark, f"{output}/archives").count() == 3
