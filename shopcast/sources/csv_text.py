"""Records of CSV files that a table holds as text, one whole file per row."""

from __future__ import annotations

import csv
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Field contents that stand for a missing value.
NULL_MARKERS = ("", "NA")
#: Records handed to Spark at once.
_BATCH = 10_000


def csv_records(files: DataFrame, text_col: str) -> DataFrame:
    """The other columns of ``files``, header, record_no and fields: one row per record.

    Fields may be quoted; then commas and line breaks belong to them and two
    quotes mean one.  A leading byte-order mark and empty lines are skipped.
    Record 0 repeats the header, so that a file without records has a row too;
    a null or empty file has an empty header.
    """
    keys = [c for c in files.columns if c != text_col]
    key_schema = files.select(*keys).schema
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in key_schema) + ", header array<string>, record_no long, fields array<string>"

    def rows(text: str | None) -> Iterator[tuple[list[str], int, list[str]]]:
        found = (r for r in csv.reader(io.StringIO((text or "").removeprefix("\ufeff"), newline="")) if r)
        header = next(found, [])
        yield header, 0, header
        yield from ((header, n, r) for n, r in enumerate(found, 1))

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        csv.field_size_limit(2**31 - 1)
        text_type = pa.list_(pa.string())
        for b in batches:
            for i in range(len(b)):
                held = []
                for row in rows(b[text_col][i].as_py()):
                    held.append(row)
                    if len(held) == _BATCH:
                        yield _batch(b, i, held, text_type)
                        held = []
                if held:
                    yield _batch(b, i, held, text_type)

    def _batch(b: pa.RecordBatch, i: int, held: list[tuple], text_type: pa.DataType) -> pa.RecordBatch:
        own = b.select(keys).take(pa.array([i] * len(held)))
        header, number, fields = zip(*held, strict=True)
        return pa.RecordBatch.from_arrays([*own.columns, pa.array(header, text_type), pa.array(number, pa.int64()), pa.array(fields, text_type)], names=[*keys, "header", "record_no", "fields"])

    return files.select(*keys, text_col).mapInArrow(parse, schema)


def field(name: str) -> Column:
    """The record's field under the header's ``name``; null if it is missing or a null marker."""
    at = F.array_position("header", F.lit(name)).cast("int")
    value = F.when(at > 0, F.get("fields", at - 1))
    return F.when(~value.isin(*NULL_MARKERS), value)
