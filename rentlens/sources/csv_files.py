"""Listing CSV files: the scrapers' two dialects, read and written by Spark.

Card files are UTF-8 with a BOM, header ``addr,area,price`` and LF line ends,
written as a snapshot.  List files have no BOM, header
``address,area,price``, CRLF line ends, and a header before every appended
run.  Both quote a field only when it holds a comma, quote or line break,
doubling inner quotes; an empty field means NULL; text is never trimmed.

Quoted fields may span lines, so files are read with ``multiLine``: each
file is parsed whole by one task (files are the unit of parallelism), and
writers bound file size with ``maxRecordsPerFile`` to keep that unit small.
"""

from __future__ import annotations

import codecs
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlens._shipping import ship_by_value

ship_by_value(__name__)

# Every column is text; the price rules parse it later.
LISTING_CSV_SCHEMA = "addr string, area string, price string"
# One field, quoted (inner quotes doubled) or plain, and what ends it.
_FIELD = re.compile(rb'(?:"((?:[^"]++|"")*+)"|([^,\r\n]*+(?:\r(?!\n)[^,\r\n]*+)*+))(,|\r?\n|\Z)')
# A row of parsed records ends after this many records, or bytes of the file.
SLICE_RECORDS = 10_000
SLICE_BYTES = 4_000_000
# Rows per written part file; each part is parsed by one task when read back.
MAX_RECORDS_PER_FILE = 1_000_000

_READ_OPTIONS = dict(multiLine=True, quote='"', escape='"', encoding="UTF-8", mode="PERMISSIVE")
_WRITE_OPTIONS = dict(
    header=True,
    quote='"',
    escape='"',
    nullValue="",
    emptyValue="",
    ignoreLeadingWhiteSpace=False,
    ignoreTrailingWhiteSpace=False,
    encoding="UTF-8",
    maxRecordsPerFile=MAX_RECORDS_PER_FILE,
)
_BOM = "﻿"


def _relative_path(root: str | None):
    full = F.col("_metadata.file_path")
    if not root:
        return full
    root = root.rstrip("/")
    # file_path is a URI (file:/..., hdfs://host/...); cut after the root path.
    return F.expr(
        f"substr(_metadata.file_path, instr(_metadata.file_path, '{root}') + {len(root)})"
    )


def read_listing_csv(spark: SparkSession, paths, root: str | None = None) -> DataFrame:
    """(path, addr, area, price) of every record after each file's header.

    Columns are taken by position under an explicit all-string schema, so a
    header ``address`` lands in ``addr``.  Headers repeated inside a file come
    back as data rows; the price rules drop them later.  ``path`` is the file
    path relative to ``root`` when given."""
    df = spark.read.schema(LISTING_CSV_SCHEMA).options(header=True, **_READ_OPTIONS).csv(paths)
    return df.select(_relative_path(root).alias("path"), "addr", "area", "price")


def _records(content: pa.Buffer | bytes) -> Iterator[tuple[list[str | None], int]]:
    """Each record of a UTF-8 CSV file and where it ends, an empty field as None. Blank lines are no records."""
    record, at, size = [], 0, len(content)
    if bytes(content[:3]) == codecs.BOM_UTF8:
        at = 3
    while at < size or record:
        field = _FIELD.match(content, at)
        quoted, plain, end = field.groups()
        text = plain if quoted is None else quoted.replace(b'""', b'"')
        record.append(text.decode("utf-8", "replace") or None)
        at = field.end()
        if end != b",":
            if record != [None] or quoted is not None:
                yield record, at
            record = []


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def row(path: pa.Array, bom: bool, header: list | None, records: list) -> pa.RecordBatch:
        values = [pa.array([bom]), pa.array([header], pa.list_(pa.string())), pa.array([records], pa.list_(pa.list_(pa.string())))]
        return pa.RecordBatch.from_arrays([path, *values], ["path", "bom", "header", "records"])

    for batch in batches:
        for n in range(batch.num_rows):
            path, content = batch.column(0).slice(n, 1), batch.column(1)[n].as_buffer() or b""
            bom, found = bytes(content[:3]) == codecs.BOM_UTF8, _records(content)
            header, start = next(found, (None, 0))
            records = []
            for record, end in found:
                records.append(record)
                if len(records) == SLICE_RECORDS or end - start > SLICE_BYTES:
                    yield row(path, bom, header, records)
                    records, start = [], end
            yield row(path, bom, header, records)


def parse_files(files: DataFrame) -> DataFrame:
    """(path, bom, header, records) of CSV files given as (path, content) rows, the
    shape of Spark's ``binaryFile`` source. A long file gives several rows, each with some
    of the records and the header, so that memory does not grow with the file."""
    schema = "path string, bom boolean, header array<string>, records array<array<string>>"
    return files.select("path", "content").mapInArrow(_parse, schema)


def listings_of_files(files: DataFrame) -> DataFrame:
    """(path, addr, area, price): every record after the header of files given
    as (path, content) rows. The header's names tell which field is which."""
    parsed = parse_files(files).select("path", "header", F.explode("records").alias("record"))

    def field(*names: str):
        places = [F.array_position("header", name) for name in names]
        place = F.greatest(*places) if len(places) > 1 else places[0]
        return F.when(place > 0, F.get("record", (place - 1).cast("int")))

    return parsed.select(
        "path", field("addr", "address").alias("addr"), field("area").alias("area"), field("price").alias("price")
    )


def _three(df: DataFrame) -> DataFrame:
    addr = "address" if "address" in df.columns and "addr" not in df.columns else "addr"
    return df.select(F.col(addr).alias("addr"), "area", "price")


def write_snapshot(listings: DataFrame, path: str) -> None:
    """Card dialect: replace the target with addr, area, price as UTF-8 CSV
    with a BOM and header.  The BOM is written as the first character of the
    first header name; readers drop it."""
    out = _three(listings).withColumnRenamed("addr", _BOM + "addr")
    out.write.mode("overwrite").options(**_WRITE_OPTIONS).csv(path)


def append_csv(listings: DataFrame, path: str) -> None:
    """List dialect: append addr, area, price under the header
    ``address,area,price`` with CRLF line ends; earlier files stay as they are."""
    out = _three(listings).withColumnRenamed("addr", "address")
    out.write.mode("append").options(lineSep="\r\n", **_WRITE_OPTIONS).csv(path)
