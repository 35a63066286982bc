"""Test WARC round trips, and that records embedded in payloads are not parsed as records."""

import gzip
import hashlib
from base64 import b32encode

import pytest

from gaugewatch.llm.queries import archive_round_trip
from gaugewatch.llm.warc import list_archives, read_archives, write_archives
from gaugewatch.llm.warc_records import serialize_page_record
from tests.llm.corpora import (
    documents,
    normalize_rows,
    generate_text,
    collect_sorted_tuples,
    build_rows_with_edge_cases,
)

WARC_DATE = "2025-01-01T00:00:00Z"
# Complete synthetic WARC records to embed in a page payload.
EMBEDDED_WARC_TEXT = (
    serialize_page_record(
        999, "http://example.com/", b"forged", None, WARC_DATE, False
    ).decode()
    * 9
)
ROWS = build_rows_with_edge_cases(
    [
        "same",
        EMBEDDED_WARC_TEXT,
        "same",
        f"x\r\n\r\n{EMBEDDED_WARC_TEXT[:-4]}",
        generate_text(0, 20_000),
        "same",
    ]
)


def create_pages_df(spark, rows):
    pages_df = documents(spark, rows).withColumnsRenamed(
        {"doc_id": "page_id", "text": "html"}
    )
    return pages_df.selectExpr(
        "*", "if(page_id % 2 = 0, null, 'http://é/\\r\\nWARC-Type: x') as url"
    )


def test_round_trip_preserves_pages_and_links_revisits_to_responses(spark, tmp_path):
    create_pages_df(spark, ROWS).write.parquet(str(tmp_path / "pages.parquet"))
    response_id_by_html = {
        html: page_id for page_id, html in sorted(normalize_rows(ROWS))
    }
    expected = [
        (
            page_id,
            len(html.encode()),
            b32encode(hashlib.sha1(html.encode()).digest()).decode(),
        )
        + (
            ("response", None)
            if response_id_by_html[html] == page_id
            else ("revisit", response_id_by_html[html])
        )
        for page_id, html in sorted(normalize_rows(ROWS))
    ]
    assert collect_sorted_tuples(archive_round_trip(spark, str(tmp_path))) == expected


@pytest.mark.parametrize("compress", [False, True])
def test_small_byte_ranges_ignore_embedded_records(spark, folder, compress):
    files_df = write_archives(
        create_pages_df(spark, ROWS),
        folder,
        10**9,
        file_bytes=50_000,
        compress=compress,
    )
    records_df = read_archives(files_df, range_bytes=700).selectExpr(
        "int(fields['page-id'])", "payload"
    )
    assert collect_sorted_tuples(records_df) == sorted(
        (n, html.encode()) for n, html in normalize_rows(ROWS)
    )
    assert list_archives(spark, folder).count() == files_df.count()


def test_nested_gzip_member_is_treated_as_payload(spark, tmp_path):
    inner = (
        gzip.compress(EMBEDDED_WARC_TEXT[: len(EMBEDDED_WARC_TEXT) // 9].encode()) * 5
    )
    outer = gzip.compress(
        serialize_page_record(1, "", inner, None, WARC_DATE, False), compresslevel=0
    )
    (tmp_path / "nested.warc.gz").write_bytes(outer * 2)
    records_df = read_archives(list_archives(spark, str(tmp_path)), range_bytes=500)
    assert collect_sorted_tuples(records_df.select("offset", "payload")) == [
        (0, inner),
        (len(outer), inner),
    ]


def test_truncated_record_raises_if_strict_and_stops_reading_otherwise(spark, tmp_path):
    record = serialize_page_record(1, "", b"page", None, WARC_DATE, False)
    # Deliberately corrupt the file by truncating the second record.
    (tmp_path / "cut.warc").write_bytes(record + record[:-20] + record)
    files_df = list_archives(spark, str(tmp_path))
    assert collect_sorted_tuples(
        read_archives(files_df, strict=False).select("offset")
    ) == [(0,)]
    with pytest.raises(Exception, match=f"no whole record at byte {len(record)}"):
        read_archives(files_df).collect()


def test_empty_input_writes_no_files(spark, folder):
    files_df = write_archives(create_pages_df(spark, []), folder)
    assert files_df.count() == read_archives(files_df).count() == 0
