"""A playlist export delivered as CSV texts, one whole file per row.

Records follow RFC 4180: quoted fields may hold commas, line breaks and doubled
quotes, and a backslash is an ordinary character. Blank lines are skipped. A field
that is empty or one of NULL_TOKENS is null, quoted or not; all other text stays as
written. Lines are numbered from 0 over the files in the order of file_no.
"""

from __future__ import annotations

import csv
import io
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadenza.schema import EXPORT_SCHEMA

# Fields read as missing, besides the empty field.
NULL_TOKENS = frozenset(
    ["", "NA", "N/A", "n/a", "NULL", "null", "None", "NaN", "nan", "-NaN", "-nan", "<NA>", "#N/A", "#N/A N/A", "#NA", "1.#IND", "1.#QNAN", "-1.#IND", "-1.#QNAN"]
)
FIELDS = [f for f in EXPORT_SCHEMA.fields if f.name not in ("line_no", "ingested_at")]
RECORDS = 5_000  # records in one output batch


NUMBER = re.compile(r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?")
LONE_CR = re.compile(r"\r(?!\n)")


def number(text: str | None) -> float | None:
    """The decimal number written; text that is none is null."""
    return float(text) if text is not None and NUMBER.fullmatch(text) else None


def records(content: str) -> Iterator[list[str | None]]:
    """The fields of each record, in the order of FIELDS."""
    csv.field_size_limit(max(csv.field_size_limit(), len(content)))
    # The reader would end a record at a CR without LF, which is text here, so another
    # character that the file does not have stands in for it.
    stand_in = next(c for c in map(chr, range(0xE000, 0xF900)) if c not in content)
    rows = (row for row in csv.reader(io.StringIO(LONE_CR.sub(stand_in, content), newline="")) if row)
    header = next(rows, None)
    if header is None:
        return
    missing = [f.name for f in FIELDS if f.name not in header]
    if missing:
        raise ValueError(f"the file lacks declared columns: {', '.join(missing)}")
    places = [header.index(f.name) for f in FIELDS]
    for k, row in enumerate(rows, start=1):
        if len(row) != len(header):
            raise ValueError(f"record {k} has {len(row)} fields where the header has {len(header)}")
        fields = [row[p].replace(stand_in, "\r") for p in places]
        yield [None if field in NULL_TOKENS else field for field in fields]


def parse_files(files: DataFrame) -> DataFrame:
    """(file_no, position, and the export's fields) for `files` (file_no, content)."""
    is_number = [isinstance(f.dataType, T.DoubleType) for f in FIELDS]

    def batch_of(file_no: int, first: int, rows: list[list[str | None]]) -> pa.RecordBatch:
        columns = [pa.array([file_no] * len(rows), pa.int64()), pa.array(range(first, first + len(rows)), pa.int64())]
        for k, numeric in enumerate(is_number):
            values = [r[k] for r in rows]
            columns.append(pa.array(map(number, values), pa.float64()) if numeric else pa.array(values, pa.string()))
        return pa.RecordBatch.from_arrays(columns, ["file_no", "position", *(f.name for f in FIELDS)])

    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_no, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                held, first = [], 0
                for row in records(content.as_py() or ""):
                    held.append(row)
                    if len(held) == RECORDS:
                        yield batch_of(file_no, first, held)
                        held, first = [], first + RECORDS
                if held:
                    yield batch_of(file_no, first, held)

    schema = T.StructType([T.StructField("file_no", T.LongType()), T.StructField("position", T.LongType()), *FIELDS])
    return files.select("file_no", "content").mapInArrow(parsed, schema)


def numbered_lines(parsed: DataFrame) -> DataFrame:
    """The parsed records with line_no in place of file and position. Only one count
    per file passes through a single task."""
    counts = parsed.groupBy("file_no").agg(F.count(F.lit(1)).alias("n"))
    before = Window.orderBy("file_no").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("file_no", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    return parsed.join(starts, "file_no").select((F.col("start") + F.col("position")).alias("line_no"), *[f.name for f in FIELDS])
