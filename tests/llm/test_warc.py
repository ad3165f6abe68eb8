import gzip
import zlib

import pytest

from tests.llm.corpora import sha256, fetch_sql_rows, with_conflicting_columns
from tests.support import create_df, sort_rows, collect_rows
from tillflow.llm import crosscheck, queries, rows, warc, warc_format

PAGE = "<p>Zürich 😀</p>\r\n\r\nWARC/1.1\r\n\x00" * 10


def pages(spark, page_rows):
    return with_conflicting_columns(
        create_df(spark, page_rows, "page_id long, url string, html string")
    )


def record(record_type, record_id, *concurrent_to, block=b"block"):
    headers = [
        f"warc-type: {record_type}",
        f"WARC-Record-ID:\r\n {record_id}",
        f"Content-Length: {len(block)}",
    ]
    headers += [f"WARC-Concurrent-To: {related_id}" for related_id in concurrent_to]
    return "\r\n".join(["WARC/1.0", *headers, "", ""]).encode() + block + b"\r\n\r\n"


@pytest.mark.parametrize("broadcast_rows", [1000, 0])
def test_duplicate_payloads_of_at_least_100_bytes_become_revisits(
    spark, tmp_path, many_tasks, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(rows, "MAX_BROADCAST_ROWS", broadcast_rows)
    payloads = {
        5: PAGE,
        3: PAGE,
        None: PAGE,
        6: "é" * 50,
        7: "é" * 50,
        8: "x" * 99,
        9: "x" * 99,
        10: None,
        11: "",
    }
    urls = {5: "http://a.example/x y\r\nWARC-Type: evil", 6: None}
    page_rows = [
        (page_id, urls.get(page_id, "http://a.example/"), html)
        for page_id, html in payloads.items()
    ]
    pages(spark, page_rows + page_rows[:2]).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    actual = collect_rows(queries.warc_round_trip(spark, str(tmp_path)))
    original_ids = {5: 3, None: 3, 7: 6}
    expected = [
        (
            page_id,
            len((html or "").encode()),
            sha256(html or ""),
            "revisit" if page_id in original_ids else "response",
        )
        for page_id, html in payloads.items()
    ]
    assert [row[:5] for row in actual] == sort_rows(
        (*row, original_ids.get(row[0])) for row in expected
    )
    assert [row[5] for row in actual[1:3]] == [
        "http://a.example/x%20y%0D%0AWARC-Type:%20evil",
        "about:blank",
    ]


def test_archives_have_one_gzip_member_per_record_even_for_large_pages(spark, tmp_path):
    payloads = [PAGE, "long " * 3_500_000]
    page_rows = [
        (page_id, "http://a.example/p?q#f", html)
        for page_id, html in enumerate(payloads)
    ]
    warc.write_archives(pages(spark, page_rows), f"{tmp_path}/w")
    members = []
    for file in (tmp_path / "w").glob("*.warc.gz"):
        remaining = file.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(31)
            members.append(decompressor.decompress(remaining))
            assert decompressor.eof
            remaining = decompressor.unused_data
    assert [(member[:10], member[-4:]) for member in members if member] == [
        (b"WARC/1.1\r\n", b"\r\n\r\n")
    ] * 6
    captures_df = warc.assemble_captures(warc.read_records(spark, f"{tmp_path}/w"))
    actual = collect_rows(
        captures_df,
        "sha2(response.payload, 256)",
        "requests.http_head",
        "size(metadata)",
    )
    assert actual == sorted(
        (sha256(html), ["GET /p?q HTTP/1.1\r\nHost: a.example"], 1) for html in payloads
    )


def test_captures_are_assembled_across_files_regardless_of_reference_direction(
    spark, tmp_path
):
    plain_records = [
        record("warcinfo", "i"),
        record("request", "q1", "r1"),
        record("request", "q2"),
        record("response", "r3"),
    ]
    gzip_records = [
        record("response", "r1"),
        record("revisit", "r2", "q2"),
        record("metadata", "m1", "q1", "r1"),
    ]
    gzip_records += [
        record("metadata", "m2", "q2"),
        record("metadata", "m3", "r2"),
        record("request", "q4", "lost"),
    ]
    gzip_records.append(plain_records[1])
    (tmp_path / "first.warc").write_bytes(b"".join(plain_records))
    (tmp_path / "second.warc.gz").write_bytes(gzip.compress(b"".join(gzip_records)))
    captures_df = warc.assemble_captures(warc.read_records(spark, str(tmp_path)))
    assert collect_rows(
        captures_df,
        "capture_id",
        "response.record_type",
        "requests.record_id",
        "metadata.record_id",
    ) == [
        ("q4", None, ["q4"], []),
        ("r1", "response", ["q1"], ["m1"]),
        ("r2", "revisit", ["q2"], ["m2", "m3"]),
        ("r3", "response", [], []),
    ]


# These archives are corrupted on purpose.
@pytest.mark.parametrize(
    "content",
    [
        record("response", "r1") + record("response", "r2")[:-8],
        record("response", "r1") + b"noise",
        gzip.compress(record("response", "r1"))
        + gzip.compress(record("response", "r2"))[:-30],
        gzip.compress(record("response", "r1")) + b"noise",
    ],
    ids=["cut", "noise", "cut gzip", "noise in gzip"],
)
def test_parser_returns_valid_records_before_reporting_corruption(content):
    assert [
        parsed.record_type for parsed in warc_format.parse_records(memoryview(content))
    ] == ["response", "damaged"]


def test_empty_table(spark, tmp_path):
    pages(spark, []).write.parquet(str(tmp_path / "pages.parquet"))
    assert collect_rows(queries.warc_round_trip(spark, str(tmp_path))) == []


def test_query_matches_reference_sql(spark, corpus_dir):
    assert collect_rows(queries.warc_round_trip(spark, corpus_dir)) == fetch_sql_rows(
        corpus_dir, crosscheck.WARC_ROUND_TRIP
    )
