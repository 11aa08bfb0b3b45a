"""Landing CSV files: split each delivered file into records, type them, accept or reject.

A landing row holds one whole CSV file (`file_name`, `arrived_at`, `body`). A record may
span lines and Spark's CSV reader cannot be pointed at a string column, so records and
fields are cut out by Spark's regular expressions, in the tasks that read the files: no
shuffle, and no Python workers whose memory would grow with the files. A file stays one
row, its records an array: typing and validation are higher-order functions over that
array, and a file is accepted (every record has all fields and every value parses) or
rejected with its first bad record without any grouping. The same plan works on a stream.

`split_records` is the same splitter for text that is in a Python worker already.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.functions.scalar import parse_date_text, parse_decimal_text, parse_int_text
from starmart.schema import LANDING_FIELD_COUNT, STAGED_FIELDS

# One field and what ends it: a quoted field ("" is a quote inside it) or an unquoted
# run without commas, quotes or line ends (a CR not followed by LF stays in the field),
# then a comma, LF, CRLF, or the end of the text.
_FIELD = re.compile(
    r'(?:"((?:[^"]|"")*)"|((?:[^,"\r\n]|\r(?!\n))*))(,|\r\n|\n|\Z)',
    re.DOTALL,
)
# A quoted field with text between its closing quote and the next separator. The quoted
# part is matched without giving back, so a quote that is never closed does not match.
_QUOTED_WITH_REST = re.compile(r'"((?:[^"]|"")*+)"((?:[^,\r\n]|\r(?!\n))*)(?=,|\r\n|\n|\Z)')

_SEPARATOR = re.compile(r",|\r\n|\n|\Z")

# The same rules for Spark, one field at a time: a quoted field with any text up to the next
# separator; a quote that is never closed, with all text after it; or a run without a quote
# in front. Nothing matched is given back, so long fields need no stack.
_PLAIN = r"(?:[^,\r\n]++|\r(?!\n))*+"
_INSIDE = r'(?:[^"]++|"")*+'
_ANY_FIELD = rf'(?>"{_INSIDE}"{_PLAIN}|"[\s\S]*+|{_PLAIN})'
_RECORD = rf"(?!\z)((?:{_ANY_FIELD},)*+{_ANY_FIELD})(?:\r\n|\n|\z)"
# What stands inside the quotes of a field, and behind them.
_QUOTED_PARTS = rf'\A"({_INSIDE})"?([\s\S]*+)'

# Characters of file text that a task splits before it passes the records on.
TEXT_AT_ONCE = 2_000_000
RECORDS = pa.list_(pa.list_(pa.string()))


def split_records(body: str) -> list[list[str | None]]:
    """The records of CSV text as lists of fields; the header line is included.

    A record ends before the LF or CRLF behind it. An unquoted empty field is None and a
    quoted empty field is ''. A quote that is never closed makes the rest of the text one
    last field of the current record. Text after a closing quote belongs to the field, up
    to the next separator. A stray quote inside an unquoted field is kept as text up to
    the next separator.
    """
    records: list[list[str | None]] = []
    fields: list[str | None] = []
    pos, n = 0, len(body)
    while pos < n:
        m = _FIELD.match(body, pos)
        if m is not None:
            quoted, plain, term = m.groups()
            fields.append(quoted.replace('""', '"') if quoted is not None else plain or None)
            stop = m.end() - len(term)
        else:
            closed = _QUOTED_WITH_REST.match(body, pos)
            if closed is not None:
                stop = closed.end()
                fields.append(closed[1].replace('""', '"') + closed[2])
            elif body[pos] == '"':
                stop = n
                fields.append(body[pos + 1:].replace('""', '"'))
            else:
                stop = _SEPARATOR.search(body, pos).start()
                fields.append(body[pos:stop])
            term = _SEPARATOR.match(body, stop)[0]
        pos = stop + len(term)
        if term != ",":
            records.append(fields)
            fields = []
        elif pos == n:
            records.append([*fields, None])
    return records


def record_texts(body: Column) -> Column:
    """The records of CSV text as they stand there, header included; no text has none."""
    return F.regexp_extract_all(F.coalesce(body, F.lit("")), F.lit(_RECORD), F.lit(1))


def _field_value(raw: Column) -> Column:
    """A field without its quotes; null if nothing stands there."""
    inside, rest = (F.regexp_extract(raw, _QUOTED_PARTS, i) for i in (1, 2))
    return F.when(raw == "", None).when(~raw.startswith('"'), raw).otherwise(
        F.concat(F.replace(inside, F.lit('""'), F.lit('"')), rest)
    )


def record_fields(text: Column) -> Column:
    """The fields of one record's text, by the rules of `split_records`."""
    # With a comma before every field, none is an empty match.
    raw = F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(f",({_ANY_FIELD})"), F.lit(1))
    return F.transform(raw, _field_value)


_REASON = {"int": "bad_integer", "decimal": "bad_decimal", "date": "bad_date"}


def _typed(raw: Column, dtype: T.DataType) -> tuple[Column, str | None]:
    if isinstance(dtype, T.IntegerType):
        return parse_int_text(raw), _REASON["int"]
    if isinstance(dtype, T.DecimalType):
        return parse_decimal_text(raw, dtype), _REASON["decimal"]
    if isinstance(dtype, T.DateType):
        return parse_date_text(raw), _REASON["date"]
    return raw, None


FILE_SPLIT_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("records", T.ArrayType(T.ArrayType(T.StringType()))),
    ]
)


def _portions(bodies: pa.Array) -> Iterator[tuple[int, list[list[list[str | None]]]]]:
    """The files' records (header skipped) in runs of bounded text, each with its first file's place.

    As Python strings, fields take many times the memory of their text.
    """
    start, size, held = 0, 0, []
    for i, value in enumerate(bodies):
        body = value.as_py() or ""
        if held and size + len(body) > TEXT_AT_ONCE:
            yield start, held
            start, size, held = i, 0, []
        held.append(split_records(body)[1:])
        size += len(body)
    if held:
        yield start, held


def _split_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches of files with their records in place of their bodies."""
    for batch in batches:
        for start, records in _portions(batch["body"]):
            names, times = (batch[c].slice(start, len(records)) for c in ("file_name", "arrived_at"))
            yield pa.RecordBatch.from_arrays([names, times, pa.array(records, RECORDS)], names=FILE_SPLIT_SCHEMA.names)


def split_files(landing: DataFrame) -> DataFrame:
    """One row per file with its records (header skipped) as arrays of field text.

    Keeping a file in one row lets the acceptance of the whole file be decided inside
    that row, with no grouping, which also works on a stream.
    """
    records = F.filter(record_texts(F.col("body")), lambda _, i: i > 0)
    return landing.select("file_name", "arrived_at", F.transform(records, record_fields).alias("records"))


def _typed_record(fields: Column, index: Column) -> Column:
    """One record's typed fields, its record number and its reason (null when valid)."""
    spec = [("id_csv", T.IntegerType())] + STAGED_FIELDS
    ok = F.size(fields) == LANDING_FIELD_COUNT
    values, failures = [], []
    for i, (name, dtype) in enumerate(spec):
        raw = F.when(ok, fields[i])
        value, reason = _typed(raw, dtype)
        values.append(value.cast(dtype).alias(name))
        if reason:
            failures.append(F.when(raw.isNotNull() & value.isNull(), F.lit(reason)))
    reason = F.when(~ok, F.lit("field_count")).otherwise(F.coalesce(*failures))
    return F.struct((index + 1).cast("int").alias("record_no"), *values, reason.alias("reason"))


def type_files(files: DataFrame) -> DataFrame:
    """Per file: typed records, whether all parse, and the first bad record and reason."""
    # Out of a generator, the records are made once; else filters on them would make them again.
    typed = files.select(
        "file_name", "arrived_at",
        F.explode(F.array(F.transform("records", lambda r, i: _typed_record(r, i)))).alias("typed"),
    )
    bad = F.filter("typed", lambda r: r["reason"].isNotNull())
    return typed.select(
        "file_name", "arrived_at", "typed",
        (F.size(bad) == 0).alias("accepted"),
        F.get(bad, 0).alias("first_bad"),
    )


def accepted_file_records(typed_files: DataFrame) -> DataFrame:
    """Records of accepted files, one row each, with arrived_at (no reason column)."""
    rows = typed_files.where("accepted").select(
        "file_name", "arrived_at", F.explode("typed").alias("r")
    )
    fields = ["record_no", "id_csv"] + [n for n, _ in STAGED_FIELDS]
    return rows.select("file_name", "arrived_at", *[F.col(f"r.{n}").alias(n) for n in fields])


def file_and_record_rows(typed_files: DataFrame) -> DataFrame:
    """One row per record of accepted files; a file without any, or rejected, has one row too.

    `bad_record_no` and `reason` tell the first bad record of a rejected file.
    """
    rows = typed_files.select(
        "file_name", "arrived_at", "accepted", F.col("first_bad.record_no").alias("bad_record_no"),
        F.col("first_bad.reason").alias("reason"), F.explode_outer(F.when(F.col("accepted"), F.col("typed"))).alias("r"),
    )
    fields = ["record_no", "id_csv"] + [n for n, _ in STAGED_FIELDS]
    return rows.select(*rows.columns[:-1], *[F.col(f"r.{n}").alias(n) for n in fields])


def rejected_file_rows(typed_files: DataFrame) -> DataFrame:
    """Rejected files with their first bad record and its reason."""
    return typed_files.where(~F.col("accepted")).select(
        "file_name", "arrived_at", F.col("first_bad.record_no").alias("record_no"),
        F.col("first_bad.reason").alias("reason"),
    )


def record_text(body: Column, record_no: Column) -> Column:
    """The text of a record, numbered from 1 after the header, exactly as it stands in the body."""
    return F.get(record_texts(body), record_no)


# The resend filter splits in Python workers; ship it by value so executors need no install.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LANDING_OUTPUT_COLUMNS = ["file_name", "record_no", "id_csv"] + [n for n, _ in STAGED_FIELDS]
