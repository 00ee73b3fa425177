"""Streaming jobs: after all deliveries are consumed the tables equal the
batch reports, whatever the batch boundaries, and a failure or a restart
neither loses nor repeats a delivery."""

import os

import pytest
from pyspark.sql import functions as F

from shoplens.operators.completeness import completeness_long
from shoplens.plans import queries as q
from shoplens.schemas import SALES_COLUMNS
from shoplens.sources.tables import Tables
from shoplens.streaming import deliveries as sd
from shoplens.streaming import files as sfiles
from tests.oracle import diff


def _land(spark, data_dir, landing, days):
    """Write the deliveries received on ``days`` as landed Parquet files."""
    sales = Tables(spark, data_dir).sales.where(F.to_date("received_at").isin(*days))
    for day in days:
        (sales.where(F.to_date("received_at") == F.lit(day)).coalesce(1)
         .write.mode("append").parquet(os.path.join(landing, f"day={day}")))


@pytest.fixture(scope="module")
def arrival_days(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    rows = Tables(spark, d).sales.select(F.to_date("received_at").alias("d")).distinct().orderBy("d").collect()
    return d, [r.d for r in rows]


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_daily_turnover_stream_with_failure_and_restart(spark, arrival_days, scratch):
    data_dir, days = arrival_days
    landing, table, ckpt = (os.path.join(scratch, x) for x in ("landing", "daily", "ckpt"))
    half = len(days) // 2
    _land(spark, data_dir, landing, days[:half])
    registry = Tables(spark, data_dir).registry
    stream = sd.delivery_stream(spark, f"{landing}/*/", max_files_per_trigger=3)

    # first run: the second micro-batch fails after writing part of its output
    calls = {"n": 0}
    original = sd.write_batch

    def flaky(df, path, batch_id):
        original(df, path, batch_id)
        calls["n"] += 1
        if calls["n"] == 2:
            raise RuntimeError("simulated executor loss")  # made up for the test

    sd.write_batch = flaky
    try:
        query = sd.start_daily_turnover(stream, registry, table, ckpt, available_now=True)
        with pytest.raises(Exception):
            query.awaitTermination()
    finally:
        sd.write_batch = original
    # restart with the same checkpoint, then more deliveries arrive
    sd.start_daily_turnover(stream, registry, table, ckpt, available_now=True).awaitTermination()
    _land(spark, data_dir, landing, days[half:])
    sd.start_daily_turnover(sd.delivery_stream(spark, f"{landing}/*/", 2), registry, table, ckpt,
                            available_now=True).awaitTermination()
    got = sd.current_daily_turnover(spark, table)
    assert not diff(_rows(got), _rows(q.management_reports(spark, data_dir)))
    assert not diff(_rows(completeness_long(got)), _rows(q.completeness_long(spark, data_dir)))


def test_alerts_load_and_cutoff(spark, arrival_days, scratch):
    data_dir, days = arrival_days
    landing = os.path.join(scratch, "landing")
    _land(spark, data_dir, landing, days)
    registry = Tables(spark, data_dir).registry
    src = f"{landing}/*/"
    for run in range(2):  # the second run finds nothing new and adds nothing
        sd.start_anomaly_alerts(sd.delivery_stream(spark, src, 5), registry, f"{scratch}/alerts",
                                f"{scratch}/ck-alerts", available_now=True).awaitTermination()
        sd.start_sales_load(sd.delivery_stream(spark, src, 5), f"{scratch}/sales", f"{scratch}/ck-sales",
                            available_now=True).awaitTermination()
    priced = q.franchisee_sales_reports(spark, data_dir)
    alerts = spark.read.parquet(f"{scratch}/alerts")
    assert alerts.count() == priced.where("status = 'anomalous'").count()
    loaded = spark.read.parquet(f"{scratch}/sales").select(*SALES_COLUMNS)
    assert not diff(_rows(loaded), _rows(Tables(spark, data_dir).sales))

    sd.start_late_line_cutoff(sd.delivery_stream(spark, src, 4), registry, f"{scratch}/daily",
                              f"{scratch}/late", f"{scratch}/ck-late", allowed_lateness_days=7,
                              available_now=True).awaitTermination()
    sales = Tables(spark, data_dir).sales
    on_time = sales.where(sd.is_on_time(7))
    from shoplens.operators.sales import daily_turnover, price_lines
    want = daily_turnover(price_lines(on_time, registry))
    assert not diff(_rows(sd.current_daily_turnover(spark, f"{scratch}/daily")), _rows(want))
    assert spark.read.parquet(f"{scratch}/late").count() == sales.count() - on_time.count()


def test_delivery_split_over_two_files_keeps_all_lines(spark, arrival_days):
    """The parts of one delivery arrive apart; merging either part again changes nothing."""
    sales = Tables(spark, arrival_days[0]).sales
    name = sales.groupBy("file_name").count().orderBy(F.desc("count"), "file_name").first()["file_name"]
    whole = sales.where(F.col("file_name") == name).distinct().checkpoint()
    cut = F.xxhash64(*SALES_COLUMNS) % 2 == 0
    first, second = whole.where(cut), whole.where(~cut)
    merged = sd.merge_deliveries(sd.merge_deliveries(first.limit(0), first), second).checkpoint()
    assert first.count() and second.count()
    assert not diff(_rows(merged), _rows(whole))
    assert not diff(_rows(sd.merge_deliveries(merged, first)), _rows(whole))


def test_file_ingest_stream(spark, data_root, scratch):
    data_dir = os.path.join(data_root, "sf0.001")
    lines = Tables(spark, data_dir).file_lines.collect()
    landing = os.path.join(scratch, "files")
    os.makedirs(landing)
    by_file = {}
    for r in lines:
        by_file.setdefault(r.file_name, []).append(r)
    names = sorted(by_file)
    for i, name in enumerate(names):
        if i == len(names) // 2:
            sfiles.start_sales_file_ingest(sfiles.sales_file_stream(spark, landing, 3), f"{scratch}/out",
                                           f"{scratch}/ck", available_now=True).awaitTermination()
        with open(os.path.join(landing, name), "w", encoding="utf-8", newline="") as fh:
            fh.write("\n".join(r.line for r in sorted(by_file[name], key=lambda r: r.line_no)) + "\n")
    sfiles.start_sales_file_ingest(sfiles.sales_file_stream(spark, landing, 3), f"{scratch}/out",
                                   f"{scratch}/ck", available_now=True).awaitTermination()
    got = sfiles.ingested_lines(spark, f"{scratch}/out")
    assert not diff(_rows(got), _rows(q.ingest_sales_files(spark, data_dir)))


def test_equal_lines_in_several_files_of_a_delivery_are_all_kept(spark, arrival_days, scratch):
    """The files are read in different batches; landing them again for another job adds nothing."""
    sales = Tables(spark, arrival_days[0]).sales
    name = sales.groupBy("file_name").count().orderBy(F.desc("count"), "file_name").first()["file_name"]
    one, two = sales.where(F.col("file_name") == name).distinct().orderBy(*SALES_COLUMNS).limit(2).collect()
    parts = [[one], [one, two], [one]]
    table = f"{scratch}/current"
    for landing in ("landing", "again"):
        for i, part in enumerate(parts):
            (spark.createDataFrame(part, sales.schema).coalesce(1)
             .write.parquet(os.path.join(scratch, landing, f"part={i}")))
        sd.start_delivery_upsert(sd.delivery_stream(spark, f"{scratch}/{landing}/*/", 1), table,
                                 f"{scratch}/ckpt-{landing}", available_now=True).awaitTermination()
        assert not diff(_rows(sd.current_sales(spark, table)), [tuple(r) for part in parts for r in part])
