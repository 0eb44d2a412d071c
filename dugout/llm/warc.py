"""Write pages to WARC archives, and read archives of any size in parallel byte-range splits.

Tasks access files through PyArrow, so the directory can be on any file system it supports: a
shared mount, HDFS, S3, GCS or Azure.
"""

import re
import uuid
from collections.abc import Iterable
from datetime import UTC, datetime
from itertools import chain
from posixpath import dirname
from urllib.parse import quote

from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dugout.llm.batches import map_to_rows, slice_batches, iter_rows
from dugout.llm.columns import null_to_empty
from dugout.llm.warc_format import Archive, CorruptArchiveError, Record, encode_record
from dugout.operators.lookups import with_join_hint
from dugout.operators.skew import GroupSizes, num_shuffle_partitions, spread
from dugout.storage import glob_paths, materialize, qualify_path, write_table
from dugout.task_files import create_file, open_random_access

MIN_REVISIT_BYTES = 100
RECORD_SCHEMA = """path string, offset long, record_type string, record_id string, page_id long,
    url string, date string, payload_digest string, refers_to_record string, payload binary"""

_ATTEMPT_PATH_PATTERN = r"^(.*/attempt-[0-9a-f]{32})/[^/]*$"
_LIST, _FINISHED = "files", "files/_SUCCESS"
_RANGES_PER_TASK = 4
_MIN_SPLIT_BYTES = 1 << 18
_PAGE_ID_FIELD = "Page-ID"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_UNSAFE_IN_URL = re.compile(r"[\x00-\x20\x7f]")
_PAGE_ID = re.compile(r"-?[0-9]{1,19}")


def write_archives(
    pages: DataFrame,
    directory: str,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one record per (page_id, url, html) row and return each file's path and record count.

    The payload is the UTF-8 html, or empty for null. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the smallest ``page_id`` gets a response record and the
    rest get revisit records. Duplicates of that id and rows with a null id are also responses.
    Null URLs are omitted from the record, and whitespace in URLs is percent-encoded. Extra columns
    are ignored, pages are never split across records, and empty input yields no archives. The
    directory must not already contain committed archives.

    Each call writes to its own attempt directory, which is committed by writing a file manifest.
    A failed write is therefore never read as complete and is safe to retry.
    """
    spark = pages.sparkSession
    directory = qualify_path(spark, directory)
    if any(
        glob_paths(spark, f"{directory}/{glob}")
        for glob in ("*.warc.gz", f"*/{_FINISHED}")
    ):
        raise FileExistsError(f"{directory} already holds archives")
    directory = f"{directory}/attempt-{uuid.uuid4().hex}"
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches):
        members = (
            _encode_page_record(*row, date)
            for row in iter_rows(slice_batches(batches, "payload"))
        )
        if first := next(members, None):
            path = f"{directory}/part-{TaskContext.get().partitionId():05d}.warc.gz"
            yield path, _write_file(path, chain([first], members))

    df = pages.select(
        F.col("page_id").cast("long"),
        "url",
        null_to_empty("html").cast("binary").alias("payload"),
    ).withColumn("digest", F.sha2("payload", 256))
    df = df.join(_find_revisits(df, min_revisit_bytes), ["page_id", "digest"], "left")
    df = df.select("page_id", "url", "payload", "digest", "original")
    return write_table(
        map_to_rows(df, write_partition, "path string, records long"),
        f"{directory}/{_LIST}",
    )


def read_archives(
    spark: SparkSession,
    directory: str,
    split_bytes: int | None = None,
    skip_corrupt: bool = False,
) -> DataFrame:
    """Read all records from the ``.warc.gz`` files under ``directory`` as ``RECORD_SCHEMA``.

    Each task scans its split for the gzip magic bytes, validates candidates by decoding them, and
    reads the records that start within the split. By default there are a few splits per task,
    capped at ``spark.sql.files.maxPartitionBytes``. Missing fields are null. Corrupt data,
    uncommitted writes and missing files fail the job unless ``skip_corrupt`` is set.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    files = reader.load(directory, pathGlobFilter="*.warc.gz").filter("length > 0")
    files = _filter_committed_files(files, skip_corrupt)
    step = split_bytes or _compute_split_bytes(files)

    def read_splits(batches):
        for path, size, start in iter_rows(batches):
            with open_random_access(path) as file:
                try:
                    for record in Archive(file, size).records(
                        start, start + step, skip_corrupt
                    ):
                        yield path, *_record_to_row(record)
                except CorruptArchiveError as error:
                    raise CorruptArchiveError(f"{path}: {error}") from error

    starts = F.explode(F.sequence(F.lit(0), F.col("length") - 1, F.lit(step)))
    splits = files.select("path", "length", starts.alias("start"))
    return map_to_rows(spread(splits, "path", "start"), read_splits, RECORD_SCHEMA)


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Add an ``original`` struct with ``columns`` from the response that each revisit refers to.

    The struct is null for non-revisit records and when the response is missing from ``records``.
    """
    records = materialize(records)
    revisits = records.filter("refers_to_record IS NOT NULL")
    responses = records.filter("record_type = 'response'")
    originals = responses.groupBy(F.col("record_id").alias("refers_to_record"))
    originals = originals.agg(F.min(F.struct(*columns)).alias("original"))
    resolved = GroupSizes(revisits, ["refers_to_record"]).join(
        revisits, originals, "left"
    )
    return records.filter("refers_to_record IS NULL").unionByName(
        resolved, allowMissingColumns=True
    )


def _filter_committed_files(files: DataFrame, skip_corrupt: bool) -> DataFrame:
    """Exclude files from uncommitted writes. Archives outside any attempt directory are kept."""
    spark = files.sparkSession
    attempt_dir = F.regexp_extract("path", _ATTEMPT_PATH_PATTERN, 1)
    file_counts = dict(
        files.filter(attempt_dir != "").groupBy(attempt_dir).count().collect()
    )
    committed = [
        path for path in file_counts if glob_paths(spark, f"{path}/{_FINISHED}")
    ]
    for path in () if skip_corrupt else file_counts:
        if (
            path in committed
            and spark.read.parquet(f"{path}/{_LIST}").count() != file_counts[path]
        ):
            raise CorruptArchiveError(
                f"{path} does not hold the files that were written"
            )
        if dirname(path) not in map(dirname, committed):
            raise CorruptArchiveError(f"{path} was never finished")
    return files.filter(attempt_dir.isin("", *committed))


def _compute_split_bytes(files: DataFrame) -> int:
    spark = files.sparkSession
    max_bytes = spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    total_bytes = files.agg(F.sum("length")).first()[0] or 0
    return min(
        max(
            total_bytes // (_RANGES_PER_TASK * num_shuffle_partitions(spark)),
            _MIN_SPLIT_BYTES,
        ),
        max_bytes,
    )


def _find_revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Return pages whose payload duplicates that of an ``original`` page with a smaller id."""
    eligible = pages.filter(
        F.col("page_id").isNotNull() & (F.length("payload") >= min_bytes)
    )
    digests = materialize(eligible.select("page_id", "digest").distinct())
    originals = digests.groupBy("digest").agg(F.min("page_id").alias("original"))
    matched = GroupSizes(digests, ["digest"]).join(digests, originals)
    return with_join_hint(materialize(matched.filter("page_id != original")))


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id} {digest}')}>"


def _encode_page_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    digest: str,
    original_id: int | None,
    date: str,
) -> bytes:
    is_revisit = original_id is not None
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": url
        and _UNSAFE_IN_URL.sub(lambda match: quote(match[0]), url),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": _record_id(original_id, digest) if is_revisit else None,
        _PAGE_ID_FIELD: page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    return encode_record(
        fields, _HTTP_HEADER % len(payload) + (b"" if is_revisit else payload)
    )


def _write_file(path: str, members: Iterable[bytes]) -> int:
    count = 0
    with create_file(path) as file:
        for member in members:
            file.write(member)
            count += 1
    return count


def _parse_page_id(record: Record) -> int | None:
    """Parse Page-ID as an int64, or return None; other writers may store anything in this field."""
    text = record.fields.get(_PAGE_ID_FIELD.lower(), "")
    return (
        int(text)
        if _PAGE_ID.fullmatch(text) and -(1 << 63) <= int(text) < 1 << 63
        else None
    )


def _record_to_row(record: Record) -> tuple:
    get_field = record.fields.get
    return (
        record.offset,
        get_field("warc-type"),
        get_field("warc-record-id"),
        _parse_page_id(record),
        get_field("warc-target-uri"),
        get_field("warc-date"),
        get_field("warc-payload-digest"),
        get_field("warc-refers-to") if get_field("warc-type") == "revisit" else None,
        record.payload,
    )
