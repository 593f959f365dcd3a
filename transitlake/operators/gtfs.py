"""Static GTFS feed files stored as whole text, cleaned of merge-conflict debris.

Each file body is split into CSV records with one regular expression (a
record is a run of quoted fields or non-newline characters, so line breaks
inside quotes stay in their field) after conflict-marker lines and a leading
byte-order mark are removed.  The first record is the header and binds the
rest by name.  All of it runs as built-in expressions within the file's row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Lines a version-control merge leaves behind.
MARKER_LINE = r"(?m)^(?:<<<<<<<|=======|>>>>>>>)[^\n]*(?:\n|$)"
# One CSV record: quoted fields (doubled quotes inside) or other text, no bare newline.
RECORD = r'(?:"(?:[^"]++|"")*+"|[^"\r\n]++)++'
# One field of a record that has a comma in front, captured with its quotes.
FIELD = r',("(?:[^"]++|"")*+"|[^,]*)'

CALENDAR_DAYS = ("monday", "tuesday", "wednesday", "thursday", "friday", "saturday", "sunday")


def _unquote(field: Column) -> Column:
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    stripped = F.substring(field, F.lit(2), F.length(field) - 2)
    return F.when(quoted, F.replace(stripped, F.lit('""'), F.lit('"'))).otherwise(field)


def _fields(record: Column) -> Column:
    return F.transform(F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(FIELD), 1), _unquote)


def feed_records(files: DataFrame) -> DataFrame:
    """Distinct data records of every feed file, as field arrays with their header.

    Markers, a byte-order mark and repeated header records are dropped; exact
    repeats are kept once (text compared as parsed, no trimming).
    """
    text = F.regexp_replace(F.regexp_replace("body", "^﻿", ""), MARKER_LINE, "")
    records = F.regexp_extract_all(text, F.lit(RECORD), 0)
    with_header = files.select("file_name", records.alias("records")).select(
        "file_name",
        _fields(F.element_at("records", 1)).alias("header"),
        F.explode(F.slice("records", 2, F.greatest(F.size("records") - 1, F.lit(0))))
        .alias("record"))
    fields = with_header.withColumn("fields", _fields(F.col("record")))
    return (fields.where(F.col("fields") != F.col("header"))
            .select("file_name", "header", "fields").distinct())


def field(name: str) -> Column:
    """Value of the column named ``name`` in the record's header (null if absent)."""
    pos = F.array_position("header", name).cast("int")
    return F.when(pos > 0, F.try_element_at("fields", pos))


def agency(records: DataFrame) -> DataFrame:
    """Agency rows, all text as parsed."""
    cols = ("agency_id", "agency_name", "agency_url", "agency_timezone", "agency_lang")
    return records.select(*[field(c).alias(c) for c in cols])


def calendar(records: DataFrame) -> DataFrame:
    """Service calendar rows with integer day flags and real dates."""
    return records.select(
        field("service_id").alias("service_id"),
        *[field(d).try_cast("int").alias(d) for d in CALENDAR_DAYS],
        F.try_to_date(field("start_date"), "yyyyMMdd").alias("start_date"),
        F.try_to_date(field("end_date"), "yyyyMMdd").alias("end_date"))


def fares(records: DataFrame) -> DataFrame:
    """Fare rows with a six-decimal price and integer codes (empty gives null)."""
    return records.select(
        field("fare_id").alias("fare_id"),
        field("price").try_cast("decimal(12,6)").alias("price"),
        field("currency_type").alias("currency_type"),
        field("payment_method").try_cast("int").alias("payment_method"),
        field("transfers").try_cast("int").alias("transfers"),
        field("transfer_duration").try_cast("int").alias("transfer_duration"))


def key_conflicts(records: DataFrame) -> DataFrame:
    """Keys (first field, exact text) that still have two or more distinct records."""
    return (records.groupBy("file_name", F.element_at("fields", 1).alias("key_value"))
            .agg(F.count(F.lit(1)).cast("int").alias("versions"))
            .where(F.col("versions") >= 2))
