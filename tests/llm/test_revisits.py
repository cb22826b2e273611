"""Tests for WARC parsing and resolving revisit records to their original responses. All records are synthetic."""

import gzip
import random
import re
from datetime import UTC, datetime, timedelta

from pyspark.sql.functions import col, lit, spark_partition_id

from emberfit import cli
from emberfit.llm import jobs, warc
from emberfit.llm.revisits import canonical_url, resolve_revisits
from emberfit.llm.warc import parse_records, read_records
from emberfit.sources.tables import literal_table
from tests.comparing import assert_same_rows, collect_rows

START = datetime(2025, 3, 9, 6, 59, tzinfo=UTC)
NOT_MODIFIED = (
    "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/server-not-modified\r\n"
)
MONDAY = "Last-Modified: Mon, 03 Mar 2025 00:00:00 GMT"
TUESDAY = "Last-Modified: Tue, 04 Mar 2025 00:00:00 GMT"


def record(
    warc_type: str,
    record_id: str,
    url: str,
    seconds: int | None,
    block: bytes,
    fields: str = "",
) -> bytes:
    date = (
        "someday"
        if seconds is None
        else f"{START + timedelta(seconds=seconds):%Y-%m-%dT%H:%M:%SZ}"
    )
    header = f"WARC/1.1\r\nWARC-Type: {warc_type}\r\nWARC-Record-ID: {record_id}\r\nWARC-Target-URI: {url}\r\nWARC-Date: {date}\r\n"
    return (
        f"{header}{fields}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + b"\r\n\r\n"
    )


def make_response_record(
    record_id: str,
    url: str,
    seconds: int,
    *headers: str,
    status: int = 200,
    fields: str = "",
) -> bytes:
    block = "\r\n".join(
        [f"HTTP/1.1 {status} Any", *headers, "", f"body of {record_id}"]
    )
    return record("response", record_id, url, seconds, block.encode(), fields)


def make_revisit_record(
    record_id: str,
    url: str,
    seconds: int | None,
    *headers: str,
    fields: str = NOT_MODIFIED,
) -> bytes:
    block = (
        "\r\n".join(["HTTP/1.1 304 Not Modified", *headers, "", ""]) if headers else ""
    )
    return record("revisit", record_id, url, seconds, block.encode(), fields)


def parse_warc_contents(spark, *contents: bytes | None):
    rows = [(f"{n}.warc", content) for n, content in enumerate(contents)]
    return parse_records(
        literal_table(spark, rows, "path string, content binary").withColumn(
            "url", lit(0)
        )
    )


def test_reads_plain_and_gzipped_records_by_content_length(spark, tmp_path):
    payload = b"\x00\xff\r\n\r\nWARC/1.1\r\n"
    records = [
        record("warcinfo", "info", "", 0, b"software: none"),
        record(
            "response",
            "page",
            "http://a.example/",
            1,
            b"HTTP/1.1 200 OK\r\nX-Long: one\r\n  two\r\n\r\n" + payload,
        ),
    ]
    (tmp_path / "a.warc").write_bytes(b"".join(records))
    (tmp_path / "b.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    (tmp_path / "notes.txt").write_text("no archive")
    parsed_df = read_records(spark, str(tmp_path)).select(
        "offset", "record_id", "date", "status", "headers", "payload"
    )
    headers = [{"name": "x-long", "value": "one two"}]
    page_row = (
        len(records[0]),
        "page",
        START + timedelta(seconds=1),
        200,
        headers,
        payload,
    )
    assert_same_rows(
        parsed_df, [(0, "info", START, None, None, b"software: none"), page_row] * 2
    )


def test_reports_corrupt_records_and_continues_parsing(spark):
    valid = make_response_record("good", "http://a.example/", 0)
    negative_length = valid.replace(b"Length: ", b"Length: -")
    corrupt_archives = [
        b"junk\nmore\n" + valid,
        negative_length + valid,
        valid[:-9],
        gzip.compress(valid)[:-30],
    ]
    errors_df = parse_warc_contents(spark, None, b"", *corrupt_archives).select(
        "path", "error"
    )
    expected = [
        (2, None),
        (3, None),
        *enumerate(["not a record", "no usable length", "cut short", "broken gzip"], 2),
    ]
    assert_same_rows(errors_df, [(f"{n}.warc", error) for n, error in expected])


def test_canonical_urls(spark):
    expected = {
        "HTTP://User@WWW.Example.COM:80": "http://www.example.com/",
        " <https://example.com:443/A/b?z=1&utm_source=x&a=2#top> ": "https://example.com/A/b?a=2&z=1",
        "https://example.com:80/%7euser/%2f%zz?gclid=1": "https://example.com:80/~user/%2F%ZZ",
        "http://example.com?q=a@b": "http://example.com/?q=a@b",
        "example.com/path": None,
        "": None,
        None: None,
    }
    urls_df = literal_table(spark, [(url,) for url in expected], "url string")
    assert (
        dict(collect_rows(urls_df.select("url", canonical_url(col("url"))))) == expected
    )


def test_revisit_resolution_outcomes(spark):
    url_a = "http://a.example/"
    url_b = "http://b.example/"
    stored_records = [
        make_response_record("old", url_a, 10, 'ETag: "1"', MONDAY),
        make_response_record("new", url_a, 20, 'ETag: "2"'),
        make_response_record("missing", url_a, 21, status=404),
        make_response_record(
            "partial", url_a, 22, 'ETag: "2"', fields="WARC-Truncated: length\r\n"
        ),
        *[
            make_response_record(record_id, url_b, 10)
            for record_id in ("tie 1", "tie 2", "tie 2")
        ],
        make_revisit_record(
            "other profile",
            url_a,
            30,
            fields="WARC-Profile: urn:x/revisit/identical-payload-digest\r\n",
        ),
    ]
    cases = [
        (
            make_revisit_record("too early", url_a, 10, 'ETag: "1"'),
            "no_earlier_response",
            None,
        ),
        (
            make_revisit_record(
                "weak tag", "HTTP://A.example:80#x", 15, 'ETag: W/"1"', TUESDAY
            ),
            "resolved",
            "old",
        ),
        (make_revisit_record("same time", url_a, 20, MONDAY), "resolved", "old"),
        (
            make_revisit_record("other time", url_a, 16, TUESDAY),
            "validators_differ",
            "old",
        ),
        (
            make_revisit_record("stale tag", url_a, 30, 'ETag: "1"'),
            "validators_differ",
            "new",
        ),
        (
            make_revisit_record("unknown time", url_a, 30, MONDAY),
            "validators_differ",
            "new",
        ),
        (
            make_revisit_record(
                "named", url_a, 30, fields=f"{NOT_MODIFIED}WARC-Refers-To: old\r\n"
            ),
            "refers_to_another",
            "new",
        ),
        (
            make_response_record("plain 304", url_a, 30, 'ETag: "2"', status=304),
            "resolved",
            "new",
        ),
        *[(make_revisit_record("bare", url_b, 11), "resolved", "tie 2")] * 2,
        (make_revisit_record("undated", url_a, None), "no_url_or_date", None),
        (make_revisit_record("nowhere", "", 30), "no_url_or_date", None),
    ]
    records_df = parse_warc_contents(
        spark, *stored_records, *[case[0] for case in cases], b"junk"
    )
    records_df = records_df.selectExpr("*", "1 AS number", "1 AS outcome")
    expected = [
        (
            record_id,
            outcome,
            response_id,
            f"body of {response_id}".encode() if outcome == "resolved" else None,
        )
        for data, outcome, response_id in cases
        for record_id in re.findall("Record-ID: (.*)\r", data.decode())
    ]
    assert_same_rows(
        resolve_revisits(records_df).select(
            "record_id", "outcome", "response_id", "payload"
        ),
        expected,
    )


def test_only_permitted_headers_are_replaced(spark):
    url = "http://a.example/"
    response = make_response_record(
        "page",
        url,
        0,
        "Content-Type: text/html",
        "Vary: a",
        "Vary: b",
        "Link: x",
        "Link: y",
    )
    revisit = make_revisit_record(
        "again",
        url,
        1,
        "Content-Type: text/plain",
        "Content-Length: 0",
        "VARY: c",
        "Age: 5",
    )
    ((headers,),) = collect_rows(
        resolve_revisits(parse_warc_contents(spark, response + revisit)).select(
            "headers"
        )
    )
    expected = [
        ("content-type", "text/html"),
        ("link", "x"),
        ("link", "y"),
        ("vary", "c"),
        ("age", "5"),
    ]
    assert [tuple(field.values()) for field in headers] == expected


def test_skewed_url_resolution_matches_brute_force(spark):
    rng = random.Random(0)
    captures = [
        (f"{n:04}", f"http://{rng.choice('aaabc')}.example/", rng.randrange(900))
        for n in range(1500)
    ]
    responses, revisits = captures[:40], captures[40:]
    archives = b"".join(make_response_record(*args) for args in responses), b"".join(
        make_revisit_record(*args) for args in revisits
    )
    records_df = parse_warc_contents(spark, *archives)
    expected = [
        (
            revisit_id,
            max(
                (
                    (ts, response_id)
                    for response_id, response_url, ts in responses
                    if response_url == url and ts < revisit_ts
                ),
                default=(0, None),
            )[1],
        )
        for revisit_id, url, revisit_ts in revisits
    ]
    assert_same_rows(
        resolve_revisits(records_df).select("record_id", "response_id"), expected
    )


def test_skewed_revisits_are_distributed_across_partitions(spark, session_settings):
    session_settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    session_settings({"spark.sql.shuffle.partitions": "8"})
    url = "http://a.example/"
    resolved_df = resolve_revisits(
        parse_warc_contents(
            spark,
            make_response_record("page", url, 0),
            make_revisit_record("again", url, 1) * 900,
        )
    )
    counts = collect_rows(
        resolved_df.groupBy(spark_partition_id(), "payload")
        .count()
        .select("payload", "count")
    )
    assert {payload for payload, _ in counts} == {b"body of page"}
    assert (
        sum(count for _, count in counts) == 900
        and max(count for _, count in counts) < 300
    )


def test_cli_restores_revisits_from_archive_directory(spark, tmp_path, output_dir):
    (tmp_path / "march").mkdir()
    (tmp_path / "february.warc.gz").write_bytes(
        gzip.compress(make_response_record("page", "http://a.example/", 0))
    )
    (tmp_path / "march" / "0.warc").write_bytes(
        make_revisit_record("again", "http://a.example/", 9)
    )
    cli.main(
        ["restore_revisits", str(tmp_path), "--result", output_dir], modules=[jobs]
    )
    assert_same_rows(
        spark.read.parquet(output_dir).select("record_id", "payload"),
        [("again", b"body of page")],
    )


def test_restores_empty_and_large_payloads_from_hidden_files(spark, tmp_path):
    payloads = {"empty": b"", "long": random.Random(0).randbytes(9 << 20)}
    http_header = b"HTTP/1.1 200 OK\r\n\r\n"
    urls = {name: f"http://{name}.example/" for name in payloads}
    responses = [
        record("response", name, url, 0, http_header + payloads[name])
        for name, url in urls.items()
    ]
    (tmp_path / "_a.warc").write_bytes(b"".join(responses))
    (tmp_path / ".b.warc.gz").write_bytes(
        b"".join(gzip.compress(make_revisit_record(*page, 1)) for page in urls.items())
    )
    (tmp_path / "nothing.warc").write_bytes(b"")
    restored_df = jobs.restore_revisits(spark, str(tmp_path)).filter(
        "outcome = 'resolved'"
    )
    assert dict(collect_rows(restored_df.select("record_id", "payload"))) == payloads


def test_oversized_record_is_reported_and_skipped(spark, monkeypatch):
    monkeypatch.setattr(warc, "_LARGEST_RECORD_BYTES", 100)
    archive = record(
        "resource", "huge", "", 0, b"WARC/1.1\r\n" * 20
    ) + make_response_record("next", "http://a.example/", 0)
    errors_df = parse_warc_contents(spark, archive).select("record_id", "error")
    assert_same_rows(errors_df, [("huge", "too large for a row"), ("next", None)])


def test_empty_input_returns_no_rows(spark):
    assert resolve_revisits(parse_warc_contents(spark)).isEmpty()
