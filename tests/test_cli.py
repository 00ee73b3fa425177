"""The command line runs a report and the monthly job."""

import os

from shoplens.__main__ import main
from shoplens.plans.ingest import current_sales
from shoplens.schemas import SALES_FILE_HEADER
from shoplens.sources.tables import Tables


def test_cli_daily_and_stream(spark, data_root, scratch):
    data, landed = os.path.join(data_root, "sf0.001"), os.path.join(scratch, "landed")
    os.makedirs(landed)
    with open(os.path.join(landed, "a.csv"), "w", encoding="utf-8") as out:
        out.write(",".join(SALES_FILE_HEADER) + "\n1,111,1,23,1,2,1.5,2024-01-02\n")
    root = os.path.join(scratch, "sales")
    assert main(["--master", "local[2]", "daily", "--sales", landed, "--data", data, "--out", root, "--run", "1"]) == 0
    assert current_sales(spark, root).count() == 1
    sales = Tables(spark, data).sales
    deliveries = os.path.join(scratch, "deliveries")
    sales.write.parquet(deliveries)
    for job in ("turnover", "alerts", "sales"):
        table = os.path.join(scratch, f"{job}-table")
        assert main(["--master", "local[2]", "stream", job, "--landing", deliveries, "--data", data, "--out", table,
                     "--checkpoint", os.path.join(scratch, f"{job}-state"), "--once"]) == 0
        assert spark.read.parquet(table).count() > 0
