"""Tests for WARC round trips, including payloads that embed records. Nested and corrupt records are synthetic."""

import gzip
import zlib
from datetime import datetime

import pytest
from pyspark.sql.functions import coalesce, col

from hirelake.llm import queries
from hirelake.llm.definitions import ARCHIVED_PAGES_SQL
from hirelake.llm.warc import (
    extract_html_pages,
    read_archives,
    resolve_revisits,
    write_archives,
)
from hirelake.llm.warc_records import format_record
from tests.llm.samples import with_conflicting_columns
from tests.support import (
    assert_same_rows,
    make_df,
    collect_dicts,
    collect_sorted_tuples,
)

CAPTURED_AT = datetime(2026, 7, 1)


def resource(payload):
    return format_record({"WARC-Type": "resource"}, payload, compress=False)


def test_corpus_round_trip(spark, corpus_dir, answer):
    actual = collect_dicts(queries.archived_pages(spark, corpus_dir))
    assert {row["record_type"] for row in actual} == {"response", "revisit"}
    assert_same_rows(actual, answer(ARCHIVED_PAGES_SQL))


@pytest.mark.parametrize("split_bytes", [97, 1 << 20])
def test_reads_only_records_reachable_from_file_start(
    spark, scratch, tmp_path, split_bytes
):
    # Payload 2 embeds complete records. Payload 3 ends with its enclosing record, so it points to a real record boundary.
    payloads = [
        b"first",
        resource(b"quoted") * 6,
        resource(b"joins")[:-4],
        gzip.compress(resource(b"packed")),
        b"",
    ]
    raw_records = list(map(resource, payloads))
    (tmp_path / "é 100%.warc").write_bytes(b"".join(raw_records))
    (tmp_path / "stored.warc.gz").write_bytes(
        b"".join(gzip.compress(record, compresslevel=0) for record in raw_records)
    )
    (tmp_path / "cut.warc").write_bytes(raw_records[0] + raw_records[1][:-9])
    (tmp_path / "junk.warc").write_bytes(b"junk" + raw_records[0])
    (tmp_path / "empty.warc").touch()

    records_by_file = {}
    for path, *record in collect_sorted_tuples(
        read_archives(spark, str(tmp_path), scratch, split_bytes).drop("fields")
    ):
        records_by_file.setdefault(path.rpartition("/")[2], []).append(tuple(record))
    assert [payload for *_, payload in records_by_file.pop("é 100%.warc")] == payloads
    assert [
        payload for *_, payload in records_by_file.pop("stored.warc.gz")
    ] == payloads
    assert records_by_file.pop("cut.warc") == [
        (0, "resource", b"first"),
        (len(raw_records[0]), "damaged", None),
    ]
    assert records_by_file == {"junk.warc": [(0, "damaged", None)]}


@pytest.mark.parametrize("compress", [True, False])
def test_resolves_revisit_payloads_with_null_and_duplicate_keys(
    spark, scratch, compress
):
    large_html = resource(b"x" * 100).decode()
    small_html = "é" * 49
    rows = [
        (3, "http://a/é\r\nWARC-Type: x", large_html),
        (2, None, large_html),
        (2, None, large_html),
        (None, "u", large_html),
    ]
    rows += [(4, "u", small_html), (5, "u", small_html), (6, "u", None)]
    pages = with_conflicting_columns(
        make_df(spark, "page_id long, url string, html string", rows)
    ).coalesce(2)
    files = write_archives(pages, scratch.path("out"), CAPTURED_AT, scratch, compress)
    assert sum(row.n_records for row in files.collect()) == len(rows)

    resolved_df = resolve_revisits(
        read_archives(spark, scratch.path("out"), scratch), "payload"
    )
    fields = [col("fields")[name] for name in ("page-id", "warc-target-uri")]
    payload = coalesce("original.payload", "payload").cast("string")
    assert collect_sorted_tuples(
        resolved_df.select(*fields, "record_type", payload)
    ) == [
        (None, "u", "revisit", large_html),
        *[("2", "about:blank", "response", large_html)] * 2,
        ("3", "http://a/%C3%A9%0D%0AWARC-Type:%20x", "revisit", large_html),
        ("4", "u", "response", small_html),
        ("5", "u", "response", small_html),
        ("6", "u", "response", ""),
    ]
    with pytest.raises(FileExistsError):
        write_archives(pages, scratch.path("out"), CAPTURED_AT, scratch)


def test_decodes_http_responses_like_a_browser(spark, scratch, tmp_path):
    page = "<p>café €"
    meta_charset_page = "<meta charset='koi8-r'>мир"
    gzipped = gzip.compress(page.encode())
    chunked = b"5;note\r\n%b\r\n%x\r\n%b\r\n0\r\n\r\n" % (
        gzipped[:5],
        len(gzipped) - 5,
        gzipped[5:],
    )
    page_cases = [
        (
            "200 OK\r\nTransfer-Encoding: chunked\r\nContent-Encoding: GZIP",
            chunked,
            page,
        ),
        ("200 OK\r\nTransfer-Encoding: chunked", page.encode(), page),
        (
            "200 OK\nContent-Encoding: deflate",
            zlib.compress(page.encode(), wbits=-15),
            page,
        ),
        (
            "200 OK\r\nContent-Type: TEXT/HTML; charset=ISO-8859-1",
            page.encode("cp1252"),
            page,
        ),
        (
            "200 OK\r\nContent-Type: text/html; charset=latin1",
            page.encode("utf-16"),
            page,
        ),
        (
            "200 OK\r\nContent-Type: text/html; charset=hex",
            meta_charset_page.encode("koi8-r"),
            meta_charset_page,
        ),
        ("200 OK\r\nContent-Type: text/html; charset=utf-7", b"+2AA-", "?"),
        ("204 No Content", b"", ""),
        ("200 OK\r\nContent-Encoding: gzip", gzipped[:-9], None),
        ("200 OK\r\nContent-Encoding: gzip", gzip.compress(b" " * 1001), None),
        ("200 OK\r\nContent-Encoding: unheard-of", gzipped, None),
    ]
    non_page_cases = [
        ("404 Not Found", b"gone", None),
        ("200 OK\r\nContent-Type: image/png", b"\x89PNG", None),
    ]
    fields = {
        "WARC-Type": "response",
        "WARC-Target-URI": "u",
        "Content-Type": "application/http",
    }
    responses = (
        f"HTTP/1.1 {head}\r\n\r\n".encode() + body
        for head, body, _ in page_cases + non_page_cases
    )
    archive_bytes = b"".join(
        format_record(fields, response, compress=False) for response in responses
    )
    (tmp_path / "crawl.warc").write_bytes(
        archive_bytes + resource(b"no page") + b"junk"
    )

    pages = extract_html_pages(
        read_archives(spark, str(tmp_path), scratch), max_inflated=1000
    )
    assert [row[2:] for row in collect_sorted_tuples(pages)] == [
        ("u", html) for *_, html in page_cases
    ]
