"""Write web pages as WARC archives, and read archives of any size in parallel with multiple tasks per file.

A task that starts mid-file can't distinguish a real record from one embedded in a payload. Each task therefore only
emits candidate records, each with the offset of its successor. The real records are those on the successor chain from
offset 0, which is resolved by pointer jumping: first within each split, then across splits.

Tasks open files through `pyarrow.fs`, so the files must be on a shared file system that it supports.
"""

from __future__ import annotations

import io
import math
import re
import string
import uuid
from collections.abc import Iterable, Iterator
from datetime import datetime
from functools import partial
from itertools import chain
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    arrays_zip,
    col,
    count,
    expr,
    inline,
    isnull,
    length,
    lit,
    lower,
    sha2,
    struct,
    when,
)

from hirelake.llm.components import find_roots
from hirelake.llm.tasks import map_batches, iter_rows, utf8, with_computed_columns
from hirelake.llm.warc_http import HTTP_PREFIX, decode_page
from hirelake.llm.warc_records import (
    MAGIC,
    format_record,
    parse_records,
    find_record_end,
)
from hirelake.operators.joins import lookup_join
from hirelake.sources.filesystem import Folder
from hirelake.sources.scratch import ScratchFolder

MIN_REVISIT_BYTES = 100
SPLIT_BYTES = 4 << 20
MAX_INFLATED_BYTES = 64 << 20
DAMAGED = "damaged"
# WARC extension field that stores the page id.
PAGE_FIELD = "Page-ID"

_SPLITS_PER_TASK = 16
# Hadoop's s3a and s3n URI schemes, which correspond to s3 in Arrow.
_HADOOP_S3_SCHEME = re.compile(r"^s3[an]:")
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_RECORDS_SCHEMA = "path string, offset long, record_type string, fields map<string, string>, payload binary"


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    scratch: ScratchFolder,
    compress: bool = True,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> DataFrame:
    """Write one record per row (page_id, url, html) into a new folder, and return (path, n_records) per file.

    The payload is the UTF-8 encoded html. Identical payloads of at least `min_revisit_bytes` are deduplicated: rows
    with the minimum page_id (nulls last) become response records and the rest become revisit records. A null url is
    written as about:blank, and a null page_id field is omitted. Each partition is written to one file, which becomes
    visible only once it is complete.
    """
    target = Folder(pages.sparkSession, folder)
    if target.exists():
        raise FileExistsError(target.location)
    target.make()
    payloads = pages.select(
        "page_id", col("url").cast("string"), utf8("html").alias("payload")
    )
    payloads = payloads.withColumn("digest", sha2("payload", 256))
    originals = scratch.keep(
        payloads.filter(length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("original"), count("*").alias("copies"))
        .filter("copies > 1")
    )
    original_id = when(~col("original").eqNullSafe(col("page_id")), col("original"))
    records = lookup_join(payloads, originals, ["digest"]).select(
        *payloads.columns, original_id.alias("revisited")
    )
    write = partial(
        _write_file,
        folder=target.location,
        date=f"{captured_at:%Y-%m-%dT%H:%M:%SZ}",
        compress=compress,
    )
    return scratch.keep(map_batches(records, "path string, n_records long", write))


def read_archives(
    spark: SparkSession,
    folder: str,
    scratch: ScratchFolder,
    split_bytes: int = SPLIT_BYTES,
) -> DataFrame:
    """Read the .warc and .warc.gz files under a folder as (path, offset, record_type, fields, payload) per record.

    `fields` has lowercase keys and includes HTTP fields as "http:status", "http:content-type" and so on. If a file's
    record chain is broken, for example by truncation, a row of type "damaged" marks the offset where reading stopped.
    `split_bytes` doesn't affect the result.
    """
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    files = (
        reader.load(folder)
        .select("path", col("length").alias("size"))
        .filter("size > 0")
    )
    splits = files.withColumn(
        "split", expr(f"explode(sequence(0L, (size - 1) div {split_bytes}))")
    )
    n_splits, last_split = splits.agg(count("*"), F.max("split")).first()
    n_tasks = max(
        math.ceil(n_splits / _SPLITS_PER_TASK), spark.sparkContext.defaultParallelism
    )

    # Split metadata rows are small, so Spark would otherwise assign all of them to one task.
    def repartition_splits(df: DataFrame) -> DataFrame:
        return df.repartitionByRange(n_tasks, "path", "split")

    scan_schema = "path string, size long, split long, offsets array<long>, successors array<long>, exits array<long>"
    candidates = scratch.keep(
        map_batches(
            repartition_splits(splits),
            scan_schema,
            partial(_scan_split_candidates, split_bytes=split_bytes),
        )
    )
    reachable = _find_split_entry_offsets(
        candidates, int(last_split or 0).bit_length(), scratch
    )
    entries = reachable.groupBy("path", expr(f"offset div {split_bytes} AS split")).agg(
        F.min("offset").alias("entry")
    )
    reachable_splits = candidates.join(entries, ["path", "split"])
    read_plan = scratch.keep(
        reachable_splits.select(
            "path", "size", "split", "entry", "offsets", "successors"
        )
    )
    return map_batches(
        repartition_splits(read_plan),
        _RECORDS_SCHEMA,
        partial(_read_chain, split_bytes=split_bytes),
    )


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Add `original`, a struct of `columns` from the response that a revisit refers to, or null if there is none."""
    responses = records.filter(col("record_type") == "response")
    originals = responses.groupBy(
        col("fields")["warc-record-id"].alias("refers_to")
    ).agg(any_value(struct(*columns)).alias("original"))
    records = records.drop("original")
    is_revisit = col("record_type").eqNullSafe("revisit")
    refers_to = col("fields")["warc-refers-to"].alias("refers_to")
    revisits = records.filter(is_revisit).select(refers_to, struct("*").alias("row"))
    resolved_df = lookup_join(revisits, originals, ["refers_to"]).select(
        "row.*", "original"
    )
    return resolved_df.unionByName(
        records.filter(~is_revisit), allowMissingColumns=True
    )


def extract_html_pages(
    records: DataFrame, max_inflated: int = MAX_INFLATED_BYTES
) -> DataFrame:
    """Return (path, offset, url, html) for each 2xx response with an HTML or missing content type, skipping revisits.

    `html` is null if the payload can't be decompressed, or would decompress to more than `max_inflated` bytes.
    """
    field_names = ("status", "content-type", "content-encoding")
    status, content_type, encoding = (
        col("fields")[HTTP_PREFIX + name] for name in field_names
    )
    is_html_page = status.startswith("2") & (
        isnull(content_type) | lower(content_type).contains("html")
    )
    responses = records.filter((col("record_type") == "response") & is_html_page)

    def decode_batch(*columns: list) -> Iterator[tuple[str | None]]:
        return ((decode_page(*message, max_inflated),) for message in zip(*columns))

    pages = with_computed_columns(
        responses, "html string", decode_batch, col("payload"), content_type, encoding
    )
    return pages.select(
        "path", "offset", col("fields")["warc-target-uri"].alias("url"), "html"
    )


def _write_file(
    batches: Iterable[pa.RecordBatch], folder: str, date: str, compress: bool
) -> Iterator[tuple]:
    rows = iter_rows(batches)
    if (first_row := next(rows, None)) is None:
        return
    (fs, base_dir), name = (
        _resolve_filesystem(folder),
        f"part-{TaskContext.get().partitionId():06}.warc{'.gz' * compress}",
    )
    # Each task attempt for a partition writes its own temporary file, then renames it to the same final path.
    temp_path = f"{base_dir}/_draft_{uuid.uuid4().hex}"
    n_records = 0
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as file:
        for row in chain([first_row], rows):
            file.write(_format_page_record(*row, date, compress))
            n_records += 1
    fs.move(temp_path, f"{base_dir}/{name}")
    yield [f"{folder}/{name}"], [n_records]


def _format_page_record(
    page_id: object,
    url: str | None,
    payload: bytes,
    digest: str,
    original_id: object,
    date: str,
    compress: bool,
) -> bytes:
    def make_record_id(source_page_id: object) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{source_page_id} {digest}').urn}>"

    fields = {
        "WARC-Type": "response" if original_id is None else "revisit",
        "WARC-Record-ID": make_record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", safe=string.punctuation),
        "WARC-Payload-Digest": f"sha256:{digest}",
        PAGE_FIELD: None if page_id is None else quote(str(page_id)),
        "Content-Type": "application/http; msgtype=response",
    }
    headers = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    if original_id is None:
        return format_record(fields, headers + payload, compress)
    fields |= {
        "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": make_record_id(original_id),
    }
    return format_record(fields, headers, compress)


def _scan_split_candidates(
    batches: Iterable[pa.RecordBatch], split_bytes: int
) -> Iterator[Iterable]:
    """Yield each split's candidate offsets, their successors, and the offset where each chain ends or exits it."""
    for path, size, split in iter_rows(batches):
        with _open(path) as file:
            start = file.seek(split * split_bytes)
            content = file.read(split_bytes + max(map(len, MAGIC)))
            hits = (
                match.start()
                for magic in MAGIC
                for match in re.finditer(re.escape(magic), content)
            )
            ends = {
                start + pos: find_record_end(file, start + pos, size)
                for pos in sorted(hits)
                if pos < split_bytes
            }
        offsets, successors = (
            np.array([pair for pair in ends.items() if pair[1]], np.int64)
            .reshape(-1, 2)
            .T
        )
        yield zip(
            (
                path,
                size,
                split,
                offsets,
                successors,
                successors[find_roots(_successor_indexes(offsets, successors))],
            )
        )


def _find_split_entry_offsets(
    candidates: DataFrame, n_rounds: int, scratch: ScratchFolder
) -> DataFrame:
    """Return (path, offset) wherever the record chain enters a split or ends. Each round doubles the jump distance."""
    pointers = candidates.select(
        "path", inline(arrays_zip("offsets", "exits")).alias("offset", "target")
    )
    reachable = candidates.filter("split = 0").select(
        "path", lit(0).cast("long").alias("offset")
    )
    entry_candidates = reachable.union(pointers.select("path", "target")).distinct()
    pointers = pointers.join(entry_candidates, ["path", "offset"], "left_semi")
    for _ in range(n_rounds):
        pointers = scratch.keep(pointers)
        reachable = scratch.keep(
            reachable.union(
                reachable.join(pointers, ["path", "offset"]).select("path", "target")
            )
        )
        next_hop = pointers.toDF("path", "target", "beyond")
        pointers = pointers.join(next_hop, ["path", "target"]).select(
            "path", "offset", col("beyond").alias("target")
        )
    return reachable


def _read_chain(
    batches: Iterable[pa.RecordBatch], split_bytes: int
) -> Iterator[Iterable]:
    for path, size, split, entry_offset, offsets, successors in iter_rows(batches):
        records, position = [], entry_offset
        with _open(path) as file:
            for index in _reachable_indexes(
                np.array(offsets, np.int64),
                np.array(successors, np.int64),
                entry_offset,
            ):
                offset, position = file.seek(offsets[index]), successors[index]
                for record in parse_records(file.read(position - offset)):
                    content = (
                        (record[0].get("warc-type"), *record)
                        if record
                        else (DAMAGED, {}, None)
                    )
                    records.append((path, offset, *content))
        if position < min(size, (split + 1) * split_bytes):
            records.append((path, position, DAMAGED, {}, None))
        if records:
            yield zip(*records)


def _successor_indexes(offsets: np.ndarray, successors: np.ndarray) -> np.ndarray:
    """Return the index of each candidate's successor, or its own index if the successor is not in `offsets`."""
    indexes = np.searchsorted(offsets, successors).clip(max=len(offsets) - 1)
    return np.where(offsets[indexes] == successors, indexes, np.arange(len(offsets)))


def _reachable_indexes(
    offsets: np.ndarray, successors: np.ndarray, entry_offset: int
) -> list[int]:
    """Return the indexes of the candidates reachable from `entry_offset`."""
    pointers = _successor_indexes(offsets, successors)
    is_reachable = offsets == entry_offset
    for _ in range(len(offsets).bit_length()):
        is_reachable[pointers[is_reachable]] = True
        pointers = pointers[pointers]
    return np.flatnonzero(is_reachable).tolist()


def _resolve_filesystem(location: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(
        quote(_HADOOP_S3_SCHEME.sub("s3:", location), safe="/:@")
    )


def _open(location: str) -> io.BufferedReader:
    fs, path = _resolve_filesystem(location)
    return io.BufferedReader(fs.open_input_file(path), 1 << 18)
