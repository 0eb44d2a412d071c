"""Tests for WARC archives: lossless round trips and byte-range splits that read each record once."""

import gzip
import io
import shutil
from pathlib import Path
from random import Random

import pytest

from dugout.llm.jobs import archive_pages
from dugout.llm.tables import PAGES
from dugout.llm.warc import read_archives, resolve_revisits, write_archives
from dugout.llm.warc_format import (
    GZIP_MAGIC,
    Archive,
    CorruptArchiveError,
    encode_record,
)
from tests.llm.texts import random_text, with_clashing_columns
from tests.support import (
    assert_rows_equal,
    dicts,
    limited_session,
    records,
    run_statement,
    write_test_table,
    collect_sorted_tuples,
)


def make_warc_member(record_id, block, level=6):
    return encode_record(
        {"WARC-Type": "resource", "WARC-Record-ID": record_id}, block, level
    )


def read_in_ranges(content, split_bytes, **options):
    archive = Archive(io.BytesIO(content), len(content))
    splits = (
        archive.records(start, start + split_bytes, **options)
        for start in range(0, len(content), split_bytes)
    )
    return [
        (record.fields["warc-record-id"], record.block)
        for split in splits
        for record in split
    ]


@pytest.mark.parametrize("step", [7, 100, 5000, 10**7])
def test_any_split_size_reads_each_record_once_despite_embedded_gzip_headers(step):
    nested_archive = b"".join(
        make_warc_member(f"inner{n}", b"phantom") for n in range(5)
    )
    blocks = [
        b"",
        GZIP_MAGIC * 9,
        nested_archive,
        gzip.compress(b"no record"),
        Random(1).randbytes(9000),
    ]
    # Without compression, the blocks appear verbatim in the file.
    content = b"".join(
        make_warc_member(f"r{n}", block, level=0) for n, block in enumerate(blocks)
    )
    assert nested_archive in content
    assert read_in_ranges(content, step) == [
        (f"r{n}", block) for n, block in enumerate(blocks)
    ]


def test_large_nested_archive_is_not_parsed_as_records():
    nested_archive = b"".join(
        make_warc_member(f"inner{n}", Random(n).randbytes(3000)) for n in range(100)
    )
    content = make_warc_member("outer", nested_archive, level=0) + make_warc_member(
        "last", b"x"
    )
    assert [record_id for record_id, _ in read_in_ranges(content, 40_000)] == [
        "outer",
        "last",
    ]


@pytest.mark.parametrize("step", [50_000, 10**7])
@pytest.mark.parametrize("broken", [0, 5, 29])
def test_corrupt_record_raises_or_is_skipped_at_any_position(step, broken):
    members = [
        make_warc_member(f"r{n}", Random(n).randbytes(10_000)) for n in range(30)
    ]
    members[broken] = members[broken][
        :-500
    ]  # Truncate the member to simulate corruption.
    content = b"".join(members)
    with pytest.raises(CorruptArchiveError):
        read_in_ranges(content, step)
    record_ids = [
        record_id for record_id, _ in read_in_ranges(content, step, skip_damage=True)
    ]
    unaffected_ids = {f"r{n}" for n in range(30) if not broken - 7 <= n <= broken}
    assert (
        unaffected_ids <= set(record_ids)
        and len(record_ids) == len(set(record_ids)) < 30
    )


def test_edge_case_pages_round_trip_with_small_splits(spark, tmp_path):
    session = limited_session(spark, group_rows=2)
    duplicate_html = random_text(40, seed=1)
    pages = [
        *(
            (page_id, "https://a.example/", duplicate_html)
            for page_id in (9, 3, 3, 5, 7, None)
        ),
        (10, "https://a.example/x y\r\nWARC-Type: forged", "tiny"),
        (11, None, "tiny"),
        (12, "", None),
        (
            -13,
            "https://ü.example/",
            "\r\n\r\nWARC/1.1\r\n\0" + random_text(100_000, seed=2),
        ),
    ]
    archive_dir = f"{tmp_path}/with space"
    write_archives(
        with_clashing_columns(session.createDataFrame(pages, PAGES.schema)), archive_dir
    )
    records_df = read_archives(session, archive_dir, split_bytes=20_000)
    resolved_df = resolve_revisits(records_df, "page_id", "payload").selectExpr(
        "*",
        "string(coalesce(original.payload, payload)) AS html",
        "original.page_id AS refers_to",
    )
    assert sorted(
        collect_sorted_tuples(resolved_df, "page_id html"), key=str
    ) == sorted(((page_id, html or "") for page_id, _, html in pages), key=str)
    revisits_df = resolved_df.filter("record_type = 'revisit' AND length(payload) = 0")
    assert collect_sorted_tuples(revisits_df, "page_id refers_to") == [
        (5, 3),
        (7, 3),
        (9, 3),
    ]
    assert collect_sorted_tuples(
        resolved_df.filter("page_id IN (10, 11)"), "url record_type"
    ) == [
        (None, "response"),
        ("https://a.example/x%20y%0D%0AWARC-Type:%20forged", "response"),
    ]
    with pytest.raises(FileExistsError):
        write_archives(session.createDataFrame(pages, PAGES.schema), archive_dir)


def test_failed_write_is_rejected_on_read_and_can_be_retried(spark, tmp_path):
    def make_pages_df(url_expr):
        return spark.range(0, 40, 1, 4).selectExpr(
            "id AS page_id", f"{url_expr} AS url", "'x' AS html"
        )

    write_archives(make_pages_df("'u'"), f"{tmp_path}/whole")
    archive_dir = tmp_path / "crawl"
    with pytest.raises(Exception, match="stopped"):
        write_archives(
            make_pages_df("if(id < 39, 'u', raise_error('stopped'))"), str(archive_dir)
        )
    # The other tasks may or may not finish before the failure, so add a leftover file explicitly.
    (failed_attempt_dir := archive_dir / f"attempt-{'0' * 32}").mkdir(parents=True)
    shutil.copy(next(tmp_path.glob("whole/*/*.warc.gz")), failed_attempt_dir)
    with pytest.raises(CorruptArchiveError, match="never finished"):
        read_archives(spark, str(archive_dir))

    written_files_df = write_archives(make_pages_df("'u'"), str(archive_dir))
    assert collect_sorted_tuples(read_archives(spark, str(archive_dir)), "page_id") == [
        (n,) for n in range(40)
    ]
    Path(written_files_df.first().path.removeprefix("file:")).unlink()
    with pytest.raises(CorruptArchiveError, match="does not hold"):
        read_archives(spark, str(archive_dir))


def test_extracts_http_bodies_from_third_party_archives(spark, tmp_path):
    chunked_headers = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: Chunked\r\n\r\n"
    # Synthetic responses; the second is deliberately truncated.
    expected_bodies = {
        chunked_headers
        + b"3\r\na\r\n\r\nA;x=y\r\n0123456789\r\n0\r\nEnd: 1\r\n\r\n": b"a\r\n0123456789",
        chunked_headers + b"2\r\nab\r\nffffffffffffffff\r\ncd": b"abcd",
        chunked_headers + b"0\r\n\r\n": b"",
        chunked_headers + b"<p>joined already": b"<p>joined already",
        b"HTTP/1.0 200 OK\nServer: old\n\n2\r\n\r\nab": b"2\r\n\r\nab",
        b"HTTP/1.1 204 No Content": b"",
    }
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": "r",
        "Content-Type": "application/http",
    }
    members = (
        encode_record({**fields, "Page-ID": "9" * 19}, block)
        for block in expected_bodies
    )
    (tmp_path / "crawl.warc.gz").write_bytes(b"".join(members))
    rows = collect_sorted_tuples(
        read_archives(spark, str(tmp_path)), "offset page_id payload"
    )
    assert [row[1:] for row in rows] == [
        (None, body) for body in expected_bodies.values()
    ]


def test_archives_are_plain_concatenated_gzip(spark, tmp_path):
    write_archives(
        spark.createDataFrame([(1, "u", "<p>é")], PAGES.schema), str(tmp_path)
    )
    (archive_path,) = tmp_path.glob("*/*.warc.gz")
    text = gzip.decompress(archive_path.read_bytes()).decode()
    assert text.startswith("WARC/1.1\r\nWARC-Type: response\r\n") and text.endswith(
        "<p>é\r\n\r\n"
    )


@pytest.mark.parametrize("sizes", [[], [99, 99, 100, 100, 100, 0]])
def test_job_matches_reference_sql(spark, tmp_path, sizes):
    pages = ((-n, "x" * size or None) for n, size in enumerate(sizes))
    write_test_table(tmp_path, PAGES, records("page_id html", *pages))
    assert_rows_equal(
        dicts(archive_pages(spark, str(tmp_path))),
        run_statement(tmp_path, "archive_pages"),
    )
