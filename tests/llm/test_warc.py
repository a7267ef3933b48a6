"""Lossless round-trip tests for WARC archives, using synthetic pages and records."""

import base64
import gzip
import hashlib
import random
from pathlib import Path

import pytest

from reelwise.llm import warc
from reelwise.sources.sinks import literal_frame
from tests.llm.support import generate_text, with_conflicting_columns
from tests.support import assert_same_rows

EDGE_CASE_PAYLOAD = "é\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\x00"


def make_pages(spark, rows):
    return literal_frame(spark, rows, "page_id long, url string, html string")


def digest(html: str) -> tuple[int, str]:
    return (
        len(html.encode()),
        base64.b32encode(hashlib.sha1(html.encode()).digest()).decode(),
    )


def foreign_record(number: int) -> bytes:
    block = random.Random(number).randbytes(3000)
    header = (
        b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Target-URI:\r\n\turn:n:%d\r\n"
        % number
    )
    return header + b"content-length: 3000\r\n\r\n" + block + b"\r\n\r\n"


def round_trip(pages_df, output_dir: Path, **options):
    archives_df = warc.write_archives(pages_df, f"{output_dir}/whole", **options)
    assert (
        warc.normalise_archives(archives_df, f"{output_dir}/indexed").dropna().isEmpty()
    )
    return warc.read_records(
        warc.read_index(pages_df.sparkSession, f"{output_dir}/indexed")
    )


def test_payloads_round_trip_and_duplicates_become_revisits(spark, tmp_path):
    long_text = generate_text(random.Random(1), 400_000)
    rows = [(i, f"http://a.example/{i}", "same") for i in range(20)]
    rows += [
        (20, None, None),
        (21, "", ""),
        (22, "http://a.example/\r\nx: y", EDGE_CASE_PAYLOAD),
    ]
    rows += [(23, "u", long_text), (None, "u", "same"), rows[19], (None, None, "alone")]
    pages_df = with_conflicting_columns(
        make_pages(spark, rows), "payload", "digest", "largest"
    )
    records_df = round_trip(pages_df, tmp_path / "a folder", archive_bytes=2000)
    assert len(list((tmp_path / "a folder" / "whole").glob("*.warc.gz"))) > 4

    responses_df = records_df.filter("record_type = 'response'").select(
        "page_id", "payload"
    )
    expected_responses = [
        (19, "same"),
        (19, "same"),
        (21, ""),
        (22, EDGE_CASE_PAYLOAD),
        (23, long_text),
        (None, "alone"),
    ]
    assert_same_rows(
        responses_df, [(page_id, html.encode()) for page_id, html in expected_responses]
    )
    expected = [
        (page_id, *digest(html), "response", None)
        for page_id, html in expected_responses
    ]
    expected += [
        (page_id, *digest("same"), "revisit", 19) for page_id in [*range(19), None]
    ]
    expected.append((20, *digest(""), "revisit", 21))
    assert_same_rows(warc.resolve_revisits(records_df).drop("url"), expected)


def test_small_payloads_can_be_exempt_from_revisits(spark, tmp_path):
    rows = [(0, "u", "ab"), (1, "u", "ab"), (2, "u", "aé"), (3, "u", "aé")]
    records_df = round_trip(make_pages(spark, rows), tmp_path, min_revisit_bytes=3)
    assert_same_rows(
        records_df.filter("record_type = 'revisit'").select("page_id"), [(2,)]
    )
    with pytest.raises(FileExistsError):
        warc.write_archives(make_pages(spark, rows), f"{tmp_path}/whole")


def test_writes_one_gzip_member_per_record_at_indexed_offset(spark, tmp_path, output):
    records = list(map(foreign_record, range(30)))
    single_member_gzip = gzip.compress(b"".join(records))
    # The last two archives are deliberately corrupted.
    sources = {
        "a/same.warc.gz": (single_member_gzip, 30, False),
        "b/same.warc.gz": (b"".join(map(gzip.compress, records)), 30, False),
        "a/not packed.warc": (b"".join(records), 30, False),
        "a/nothing.warc.gz": (gzip.compress(b""), 0, False),
        "a/cut.warc.gz": (single_member_gzip[:-1000], 29, True),
        "a/noise.warc": (records[0] + b"noise", 1, True),
    }
    for name, (content, _, _) in sources.items():
        (tmp_path / "in" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in" / name).write_bytes(content)
    archives_df = warc.list_archives(spark, str(tmp_path / "in"))
    paths_df = archives_df.union(archives_df).union(
        literal_frame(spark, [(None,)], "path string")
    )
    warc.normalise_archives(archives_df, output)
    report = warc.normalise_archives(
        with_conflicting_columns(paths_df, "source"), output
    ).collect()
    index_df = warc.read_index(spark, output)
    entries = sorted(index_df.collect())

    assert len(report) == len(sources)
    for source, path, n_records, error in report:
        assert (n_records, bool(error)) == sources[source.rpartition("/in/")[2]][1:]
        content = Path(path).read_bytes()
        members = [
            content[e.offset : e.offset + e.length] for e in entries if e.path == path
        ]
        assert b"".join(members) == content
        assert list(map(gzip.decompress, members)) == records[:n_records]
    payloads_df = warc.read_records(index_df.filter("url = 'urn:n:29'")).select(
        "payload"
    )
    assert_same_rows(payloads_df, [(random.Random(29).randbytes(3000),)] * 3)


def test_empty_input_returns_empty_output(spark, tmp_path):
    assert warc.resolve_revisits(round_trip(make_pages(spark, []), tmp_path)).isEmpty()
