"""Landing CSV parsing against Python's csv module and plain-Python typing."""

from __future__ import annotations

import csv
import datetime as dt
import decimal
import io
import itertools
import re

import pyarrow as pa
import pytest

from starmart import queries as Q
from starmart.plans.landing_jobs import parse_landing
from starmart.schema import STAGED_FIELDS
from pyspark.sql import functions as F
from starmart.sources.landing import _split_files, record_text, split_files, split_records
from pyspark.sql import types as T

INT = re.compile(r"^[+-]?[0-9]+$")
DEC = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$")
MDY = re.compile(r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$")
ISO = re.compile(r"^([0-9]{4})-([0-9]{2})-([0-9]{2})$")


def _date(s):
    m = MDY.match(s)
    try:
        if m:
            return dt.date(int(m[3]), int(m[1]), int(m[2]))
        m = ISO.match(s)
        if m:
            return dt.date(int(m[1]), int(m[2]), int(m[3]))
    except ValueError:
        return None
    return None


def _typed(raw, dtype):
    """(value, failure reason) of one field, by plain Python."""
    if raw is None or isinstance(dtype, T.StringType):
        return raw, None
    if isinstance(dtype, T.IntegerType):
        ok = INT.match(raw) and -2**31 <= int(raw) < 2**31
        return (int(raw), None) if ok else (None, "bad_integer")
    if isinstance(dtype, T.DecimalType):
        if not DEC.match(raw):
            return None, "bad_decimal"
        v = decimal.Decimal(raw).quantize(decimal.Decimal(1).scaleb(-dtype.scale), decimal.ROUND_HALF_UP)
        return v, None
    d = _date(raw)
    return (d, None) if d else (None, "bad_date")


def parse_file(body):
    """(records, reject) of one landing body: csv module split, Python typing."""
    rows = list(csv.reader(io.StringIO(body, newline=""), quoting=csv.QUOTE_NOTNULL, strict=False))[1:]
    spec = [("id_csv", T.IntegerType())] + STAGED_FIELDS
    out = []
    for no, fields in enumerate(rows, start=1):
        if len(fields) != 50:
            return [], (no, "field_count")
        values = []
        for raw, (_, dtype) in zip(fields, spec):
            v, why = _typed(raw, dtype)
            if why:
                return [], (no, why)
            values.append(v)
        out.append((no, *values))
    return out, None


def test_split_matches_csv_module_on_made_up_text():
    # Made-up CSV text: quotes, doubled quotes, commas and both line ends inside quotes.
    body = 'h1,h2,h3\r\n1,"a,b",""\n2,,"say ""hi""\r\nnext"\n3,x,\n'
    want = list(csv.reader(io.StringIO(body, newline=""), quoting=csv.QUOTE_NOTNULL))
    assert split_records(body) == want


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_ingest_and_rejects_match_python(spark, request, folder):
    data = request.getfixturevalue(folder)
    files = Q.landing(spark, data).collect()
    want_rows, want_rejects = set(), set()
    for f in files:
        records, reject = parse_file(f.body)
        if reject:
            want_rejects.add((f.file_name, *reject))
        else:
            want_rows.update((f.file_name, *r) for r in records)
    got_rows = {tuple(r) for r in Q.landing_ingest(spark, data).collect()}
    got_rejects = {(r.file_name, r.record_no, r.reason) for r in Q.landing_rejects(spark, data).collect()}
    assert got_rejects == want_rejects
    assert len(got_rows) == len(want_rows)
    assert got_rows == want_rows


def _utc_day(ts):
    if ts.tzinfo is not None:
        ts = ts.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return ts.date()


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_late_sales_and_file_summary_match_python(spark, request, folder):
    data = request.getfixturevalue(folder)
    files = Q.landing(spark, data).collect()
    late, summary = set(), {}
    sale_date_at = 1 + [n for n, _ in STAGED_FIELDS].index("sale_date") + 1
    total_at = 1 + [n for n, _ in STAGED_FIELDS].index("sale_total_price") + 1
    for f in files:
        records, reject = parse_file(f.body)
        if reject:
            summary[f.file_name] = (False, None, None, None, None)
            continue
        dates = [r[sale_date_at] for r in records if r[sale_date_at] is not None]
        totals = [r[total_at].quantize(decimal.Decimal("0.01"), decimal.ROUND_HALF_UP)
                  for r in records if r[total_at] is not None]
        summary[f.file_name] = (True, len(records), min(dates, default=None), max(dates, default=None),
                                sum(totals) if totals else None)
        for r in records:
            d = r[sale_date_at]
            if d is not None and (_utc_day(f.arrived_at) - d).days > 7:
                late.add((f.file_name, r[0], d, (_utc_day(f.arrived_at) - d).days))
    got_late = {(r.file_name, r.record_no, r.sale_date, r.days_late)
                for r in Q.late_sales(spark, data).collect()}
    assert got_late == late
    got = {r.file_name: (r.accepted, r.records, r.first_sale_date, r.last_sale_date, r.revenue)
           for r in Q.landing_file_summary(spark, data).collect()}
    assert got == summary


def test_text_after_a_closing_quote_ends_at_the_next_separator():
    assert split_records('h\n1,"abc"x\n2,"d""e" y,z\r\n3,"a,b"\n') == [["h"], ["1", "abcx"], ["2", 'd"e y', "z"], ["3", "a,b"]]
    assert split_records('h\n1,"never ""closed, x\n2') == [["h"], ["1", 'never "closed, x\n2']]


def test_numbers_and_dates_do_not_take_a_line_end(spark):
    from starmart.functions.scalar import parse_date_text, parse_decimal_text, parse_int_text

    # Made-up field texts.
    row = spark.createDataFrame([("12\n", "2024-01-02\n", "12")], "n string, d string, ok string").select(
        parse_int_text("n"), parse_decimal_text("n", T.DecimalType(5, 2)), parse_date_text("d"), parse_int_text("ok")
    ).first()
    assert tuple(row) == (None, None, None, 12)


def test_large_batches_of_files_leave_in_portions():
    """Memory follows the text split at once, not the number of files that arrive together."""
    body = "h\n" + "1,a\n" * 200_000
    batch = pa.RecordBatch.from_pydict({"file_name": list("abcd"), "arrived_at": [1, 2, 3, 4], "body": [body, None, body, body]})
    parts = list(_split_files(iter([batch])))
    assert [p["file_name"].to_pylist() for p in parts] == [["a", "b", "c"], ["d"]]
    assert [len(r) for p in parts for r in p["records"]] == [200_000, 0, 200_000, 200_000]


def test_files_are_split_without_python_workers_by_the_same_rules(spark):
    # Made-up CSV text: all short runs of quotes, separators and letters, and some very long fields.
    signs = ['"', ",", "\n", "\r", "a", '""', "\r\n", "\u00e9 "]
    bodies = ["".join(p) for n in range(5) for p in itertools.product(signs, repeat=n)]
    bodies += [None, "h\n" + "," * 100_000, 'h\n"' + 'a""' * 100_000, 'h\n"' + "x,\n" * 100_000, "h\n" + "\r" * 100_000]
    landing = spark.createDataFrame(enumerate(bodies), "file_name string, body string").withColumn("arrived_at", F.current_timestamp())
    files = split_files(landing)
    plan = files._jdf.queryExecution().optimizedPlan().toString()
    assert "Python" not in plan and "InArrow" not in plan
    got = {int(r.file_name): r.records for r in files.collect()}
    assert got == {i: split_records(body or "")[1:] for i, body in enumerate(bodies)}


def test_the_text_of_a_record_is_cut_out_as_it_stands(spark):
    # Made-up CSV text.
    body = 'h\r\n1,"a ""b"",\r\nc" \r\n\n2,"open\n'
    texts = spark.createDataFrame([(body, n) for n in (1, 2, 3, 4, None)], "body string, n int").select(record_text(F.col("body"), F.col("n")))
    assert [r[0] for r in texts.collect()] == ['1,"a ""b"",\r\nc" ', "", '2,"open\n', None, None]


def test_parsed_files_keep_one_row_each_beside_their_records(spark):
    # Made-up files: two without any record, one of them listed twice, and one rejected.
    bodies = {"none.csv": None, "head.csv": "h\n", "bad.csv": "h\n" + "," * 49 + "\n1,2\n", "good.csv": "h\n" + ("," * 49 + "\n") * 3}
    names = [*bodies, "head.csv"]
    landing = spark.createDataFrame([(n, dt.datetime(2024, 1, 2), bodies[n]) for n in names], "file_name string, arrived_at timestamp, body string")
    for checkpoint in (True, False):
        parsed = parse_landing(landing, checkpoint)
        assert sorted((r.file_name, r.accepted) for r in parsed.files.collect()) == [
            ("bad.csv", False), ("good.csv", True), ("head.csv", True), ("head.csv", True), ("none.csv", True)]
        assert sorted((r.file_name, r.record_no) for r in parsed.accepted.collect()) == [("good.csv", n) for n in (1, 2, 3)]
        assert [(r.file_name, r.record_no, r.reason) for r in parsed.rejected.collect()] == [("bad.csv", 2, "field_count")]


def test_files_that_lie_in_one_row_group_are_split_by_all_tasks(spark):
    # Made-up files in a table that is read as many partitions, all but one of them empty.
    landing = spark.range(100).select(F.col("id").cast("string").alias("file_name"), F.current_timestamp().alias("arrived_at"), F.lit("h\n").alias("body"))
    rows = parse_landing(landing.repartition(16, F.lit(1)), checkpoint=False).rows
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert rows.select(F.spark_partition_id()).distinct().count() > 4
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
