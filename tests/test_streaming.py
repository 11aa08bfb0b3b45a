"""Streaming jobs over landing drops that the tests write themselves."""

from __future__ import annotations

import datetime as dt
import os

from starmart.plans.landing_jobs import parse_landing
from starmart.queries import landing
from starmart.streaming import landing as S

HEADER = ",".join(["id_csv"] + [f"c{i}" for i in range(49)])


def _record(n: int, day: str, total: str) -> str:
    fields = [""] * 50
    fields[0] = str(n)
    fields[19] = day          # sale_date
    fields[23] = "2"          # sale_quantity
    fields[24] = total        # sale_total_price
    return ",".join(fields)


def _drop(spark, folder, name, rows):
    spark.createDataFrame(rows, S.LANDING_SCHEMA).coalesce(1).write.parquet(os.path.join(folder, name))
    # The stream reads drops as flat files of the inbox.
    src = os.path.join(folder, name)
    for f in os.listdir(src):
        if f.endswith(".parquet"):
            os.rename(os.path.join(src, f), os.path.join(folder, f"{name}-{f}"))


def test_ingest_restart_loads_each_file_once(spark, tiny, workdir):
    inbox = os.path.join(workdir, "inbox")
    os.makedirs(inbox)
    files = landing(spark, tiny).orderBy("arrived_at", "file_name").collect()
    half = len(files) // 2
    _drop(spark, workdir, "a", [(r.file_name, r.arrived_at, r.body) for r in files[:half]])
    os.rename(os.path.join(workdir, [f for f in os.listdir(workdir) if f.startswith("a-")][0]),
              os.path.join(inbox, "a.parquet"))
    out, rej, ck = (os.path.join(workdir, n) for n in ("out", "rej", "ck"))
    for q in S.start_ingest(S.landing_stream(spark, inbox), out, rej, ck):
        q.awaitTermination()
    _drop(spark, workdir, "b", [(r.file_name, r.arrived_at, r.body) for r in files[half:]])
    os.rename(os.path.join(workdir, [f for f in os.listdir(workdir) if f.startswith("b-")][0]),
              os.path.join(inbox, "b.parquet"))
    for _ in range(2):
        for q in S.start_ingest(S.landing_stream(spark, inbox), out, rej, ck):
            q.awaitTermination()
    got = S.read_sink(spark, out)
    want = parse_landing(landing(spark, tiny)).accepted.select(*got.columns)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0
    assert S.read_sink(spark, rej).count() == parse_landing(landing(spark, tiny)).rejected.count()


def test_resend_window_and_lateness(spark, workdir):
    # Made-up deliveries: one body sent four times, at day 0, 3, 12 and 19 (exactly seven
    # days after the previous copy), plus another body with one record 31 days late.
    t0 = dt.datetime(2024, 3, 1, 12, 0, 0)
    body = f"{HEADER}\n{_record(1, '2/28/2024', '10.005')}\n"
    late = f"{HEADER}\n{_record(1, '2024-01-30', '1.00')}\n{_record(2, '2024-01-31', '2.50')}\n"
    rows = [
        ("f0.csv", t0, body),
        ("f1.csv", t0 + dt.timedelta(days=3), body),
        ("f2.csv", t0 + dt.timedelta(days=12), body),
        ("f3.csv", t0 + dt.timedelta(days=19), body),
        ("g0.csv", t0, late),
    ]
    inbox = os.path.join(workdir, "inbox")
    os.makedirs(inbox)
    spark.createDataFrame(rows, S.LANDING_SCHEMA).coalesce(1).write.parquet(os.path.join(inbox, "x"))
    stream = S.landing_stream(spark, os.path.join(inbox, "x"))
    out, ck = os.path.join(workdir, "out"), os.path.join(workdir, "ck")
    S.start_resend_filtered_ingest(stream, out, ck).awaitTermination()
    assert sorted({r.file_name for r in S.read_sink(spark, out).collect()}) == ["f0.csv", "f2.csv", "g0.csv"]

    upd, ck2 = os.path.join(workdir, "upd"), os.path.join(workdir, "ck2")
    S.start_daily_revenue(S.landing_stream(spark, os.path.join(inbox, "x")), upd, ck2).awaitTermination()
    got = {r.sale_date.isoformat(): (r.sales, r.units, str(r.revenue))
           for r in S.read_daily_revenue(spark, upd).collect()}
    # 2024-01-30 is 31 days before the arrival day and is dropped; 10.005 rounds to 10.01.
    assert got == {"2024-02-28": (4, 8, "40.04"), "2024-01-31": (1, 2, "2.50")}


def test_bounds_hold_across_micro_batches(spark, workdir):
    # Made-up deliveries, one a micro-batch, each with a record exactly 30 days old.
    inbox = os.path.join(workdir, "inbox")
    for i in range(4):
        arrived = dt.datetime(2024, 3, 1 + (i > 1), 10 + i)
        day = (arrived - dt.timedelta(days=30)).date().isoformat()
        rows = [(f"f{i}.csv", arrived, f"{HEADER}\n{_record(1, day, '1.00')}\n")]
        spark.createDataFrame(rows, S.LANDING_SCHEMA).coalesce(1).write.mode("append").parquet(inbox)
        S.start_daily_revenue(S.landing_stream(spark, inbox, 1), f"{workdir}/out", f"{workdir}/ck").awaitTermination()
    got = {r.sale_date.isoformat(): r.sales for r in S.read_daily_revenue(spark, f"{workdir}/out").collect()}
    assert got == {"2024-01-31": 2, "2024-02-01": 2}


def test_resends_are_judged_in_order_of_arrival(spark, workdir):
    # Made-up deliveries of one body, the later copy read first and in another Arrow batch.
    t0 = dt.datetime(2024, 3, 10)
    body = f"{HEADER}\n{_record(1, '2024-03-01', '1.00')}\n"
    rows = [("late.csv", t0 + dt.timedelta(days=9), body), ("early.csv", t0, body), ("soon.csv", t0 + dt.timedelta(days=2), body)]
    spark.createDataFrame(rows, S.LANDING_SCHEMA).coalesce(1).write.parquet(f"{workdir}/inbox")
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1")
    try:
        S.start_resend_filtered_ingest(S.landing_stream(spark, f"{workdir}/inbox"), f"{workdir}/out", f"{workdir}/ck").awaitTermination()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert {r.file_name for r in S.read_sink(spark, f"{workdir}/out").collect()} == {"early.csv"}


def test_long_bodies_reach_the_resend_filter_in_pieces(spark, workdir, monkeypatch):
    # Made-up deliveries: long bodies with line ends and letters outside the basic plane, an empty one, and a copy.
    t0 = dt.datetime(2024, 3, 10)
    rows = [(f"{i}.csv", t0 + dt.timedelta(hours=i), f"{i},\U0001f408\r\n" * 3000 * i) for i in range(3)]
    rows.append(("copy.csv", t0 + dt.timedelta(hours=5), rows[2][2]))
    spark.createDataFrame(rows, S.LANDING_SCHEMA).coalesce(1).write.parquet(f"{workdir}/inbox")
    build, most = S._resend_filter, S.PIECE

    def watched(window_us):
        step = build(window_us)

        def short(frames):
            for pdf in frames:
                assert pdf["piece"].str.len().max() <= most
                yield pdf

        return lambda key, frames, state: step(key, short(frames), state)

    monkeypatch.setattr(S, "_resend_filter", watched)
    kept = S.resend_filtered(S.landing_stream(spark, f"{workdir}/inbox"))
    kept.writeStream.format("parquet").option("path", f"{workdir}/out").option("checkpointLocation", f"{workdir}/ck") \
        .trigger(availableNow=True).start().awaitTermination()
    assert sorted(map(tuple, S.read_sink(spark, f"{workdir}/out").collect())) == sorted(rows[:3])
