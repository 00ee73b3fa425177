"""Sales deliveries as a stream.

Shops' deliveries land as Parquet files in a landing folder; the file stream
source picks them up oldest first and its checkpoint log records which files
each micro-batch took, so after a stop the job resumes exactly after the last
committed batch.

Jobs that keep a table current write, per micro-batch, only what that batch
contributes, under ``batch_id=<n>``, with an overwrite of that one folder.  A
batch replayed after a failure therefore replaces its own earlier output
instead of adding to it, so no delivery is ever counted twice.  Because daily
sums are additive, the current table is the sum of the batch contributions per
key; late deliveries simply add to the days they hold.  No state store is
needed, whatever the number of shop-days.

The current sales table (latest delivery per shop and day) is kept the same way:
``start_delivery_upsert`` stores each batch's lines with the file they landed in,
and ``current_sales`` chooses the winning deliveries when it is read.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import Future

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from shoplens.functions.money import from_cents, sum_cents
from shoplens.operators.deliveries import DELIVERY, sales_delivery_upsert
from shoplens.operators.sales import ANOMALY_THRESHOLD, anomalous_lines, price_lines, valid_lines
from shoplens.schemas import DAILY_TURNOVER_COLUMNS, SALES_COLUMNS, SALES_SCHEMA

BATCH_COLUMN = "batch_id"
ALERT_COLUMNS = ["company", "shop_id", "ean", "quantity", "unit_gross", "gross_total", "sale_date",
                 "file_name", "received_at"]


def delivery_stream(spark: SparkSession, landing: str, max_files_per_trigger: int = 64) -> DataFrame:
    """Sales lines from delivery files (Parquet, sales schema) as they land.
    ``landing`` may be a folder or a glob such as ``<folder>/*/``."""
    return (spark.readStream.schema(SALES_SCHEMA)
            .option("maxFilesPerTrigger", max_files_per_trigger)
            .parquet(landing))


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Idempotent per-batch write: replaces this batch's folder only."""
    (df.withColumn(BATCH_COLUMN, F.lit(batch_id))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(BATCH_COLUMN).parquet(path))


def with_trigger(writer, available_now: bool, name: str | None, processing_time: str | None = None):
    """Apply the run mode: everything available now and stop (batch-like
    catch-up runs), a fixed interval such as ``"1 minute"``, or Spark's default
    of starting the next micro-batch as soon as the previous one ends."""
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer


def _start(stream: DataFrame, checkpoint: str, handler: Callable[[DataFrame, int], None],
           available_now: bool, name: str | None, processing_time: str | None = None) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    return with_trigger(writer, available_now, name, processing_time).start()


def _daily_partials(priced: DataFrame) -> DataFrame:
    """Daily turnover contribution of some lines, in exact cents."""
    return (valid_lines(priced)
            .where(F.col("company").isNotNull() & F.col("sale_date").isNotNull())
            .groupBy("company", "shop_id", "sale_date")
            .agg(sum_cents("cost_total").alias("cost_cents"), sum_cents("gross_total").alias("gross_cents"),
                 sum_cents("net_total").alias("net_cents")))


def start_daily_turnover(stream: DataFrame, registry: DataFrame, table: str, checkpoint: str,
                         threshold: float = ANOMALY_THRESHOLD, available_now: bool = False,
                         name: str | None = None, processing_time: str | None = None) -> StreamingQuery:
    """Keep daily turnover per company, shop and day current in ``table``."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(_daily_partials(price_lines(batch, registry, threshold)), table, batch_id)
    return _start(stream, checkpoint, handle, available_now, name, processing_time)


def current_daily_turnover(spark: SparkSession, table: str) -> DataFrame:
    """The daily turnover table as of the last committed batch."""
    parts = spark.read.parquet(table)
    return (parts.groupBy("company", F.col("shop_id").cast("long").alias("shop_id"), "sale_date")
            .agg(from_cents(F.sum("cost_cents")).alias("cost_total"),
                 from_cents(F.sum("gross_cents")).alias("gross_total"),
                 from_cents(F.sum("net_cents")).alias("net_total"))
            .select(*DAILY_TURNOVER_COLUMNS))


def is_on_time(allowed_lateness_days: int) -> F.Column:
    """A line is on time when it arrived at most ``allowed_lateness_days``
    calendar days after its sale date; an undated line is never on time.  The
    rule looks only at the line itself, so the result does not depend on how
    deliveries are cut into micro-batches."""
    delay = F.datediff(F.to_date("received_at"), F.col("sale_date"))
    return F.coalesce(delay <= allowed_lateness_days, F.lit(False))


def start_late_line_cutoff(stream: DataFrame, registry: DataFrame, table: str, late_table: str,
                           checkpoint: str, allowed_lateness_days: int = 7,
                           threshold: float = ANOMALY_THRESHOLD, available_now: bool = False,
                           name: str | None = None, processing_time: str | None = None) -> StreamingQuery:
    """Daily turnover from on-time lines only; later lines go to ``late_table``."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        flagged = batch.withColumn("_on_time", is_on_time(allowed_lateness_days))
        flagged.persist()
        try:
            on_time = flagged.where("_on_time").drop("_on_time")
            write_batch(_daily_partials(price_lines(on_time, registry, threshold)), table, batch_id)
            write_batch(flagged.where(~F.col("_on_time")).drop("_on_time"), late_table, batch_id)
        finally:
            flagged.unpersist()
    return _start(stream, checkpoint, handle, available_now, name, processing_time)


def start_anomaly_alerts(stream: DataFrame, registry: DataFrame, alerts: str, checkpoint: str,
                         threshold: float = ANOMALY_THRESHOLD, available_now: bool = False,
                         name: str | None = None, processing_time: str | None = None) -> StreamingQuery:
    """Emit each anomalous line once, with the delivery it came in.  The file
    sink commits each batch in its own log, so a restart emits nothing twice."""
    priced = price_lines(stream, registry, threshold, keep=("file_name", "received_at"))
    writer = (anomalous_lines(priced).select(*ALERT_COLUMNS)
              .writeStream.format("parquet").option("path", alerts)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    return with_trigger(writer, available_now, name, processing_time).start()


def start_sales_load(stream: DataFrame, table: str, checkpoint: str, available_now: bool = False,
                     name: str | None = None, processing_time: str | None = None) -> StreamingQuery:
    """Append each delivery, unchanged, to the sales table.  Progress is the
    checkpoint: a restart resumes after the last committed delivery files."""
    writer = (stream.writeStream.format("parquet").option("path", table)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    return with_trigger(writer, available_now, name, processing_time).start()


def merge_deliveries(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge new deliveries into the current sales table: for every shop and
    sale day, only the lines of the latest delivery remain.

    Merging the same delivery twice changes nothing, and since the winner of a
    shop-day is decided by (received_at, file_name) alone, merging deliveries one
    at a time in any order gives the same table as merging them all at once.

    The lines do not tell which file they came in, so a line equal to one that the
    table holds counts as merged before.  Pass all files of a delivery together, or
    use ``start_delivery_upsert``, which knows the files, where they arrive apart.
    """
    held = current.select(*incoming.columns)
    return sales_delivery_upsert(held.unionByName(incoming.exceptAll(held)))


RUN_COLUMN, FILE_COLUMN, CONTENT_COLUMN = "run", "landed_file", "content"
_LANDED_SCHEMA = T.StructType([
    *SALES_SCHEMA.fields, *[T.StructField(c, T.StringType()) for c in (FILE_COLUMN, CONTENT_COLUMN, RUN_COLUMN)],
    T.StructField(BATCH_COLUMN, T.LongType())])


def _with_content(lines: DataFrame) -> DataFrame:
    """Add a digest of all the lines that the line's delivery has in the same landed file."""
    missing = F.array(*[F.col(c).isNull() for c in SALES_COLUMNS])  # hashes pass over nulls
    sums = [F.sum(F.xxhash64(F.lit(seed), missing, *SALES_COLUMNS).cast("decimal(20,0)")).cast("string")
            for seed in (0, 1)]
    key = [FILE_COLUMN, *DELIVERY]
    contents = (lines.groupBy(*[F.col(c).alias(f"_{c}") for c in key])
                .agg(F.concat_ws("/", F.count(F.lit(1)).cast("string"), *sums).alias(CONTENT_COLUMN)))
    same = F.lit(True)
    for c in key:
        same = same & F.col(c).eqNullSafe(F.col(f"_{c}"))
    return lines.join(contents, same).drop(*[f"_{c}" for c in key])


def start_delivery_upsert(stream: DataFrame, table: str, checkpoint: str, available_now: bool = False,
                          name: str | None = None, processing_time: str | None = None) -> StreamingQuery:
    """Keep the current sales table (latest delivery per shop and sale day)
    up to date as deliveries arrive; read it with ``current_sales``.

    ``stream`` reads files (``delivery_stream``).  Each micro-batch adds its lines
    under ``run=<query id>/batch_id=<n>`` and touches nothing written before.  The
    query id belongs to the checkpoint, so a batch replayed after a failure replaces
    its own lines, and a job with another checkpoint never replaces them.
    """
    started: Future[str] = Future()

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(_with_content(batch), f"{table}/{RUN_COLUMN}={started.result()}", batch_id)

    landed = stream.select(*SALES_COLUMNS, F.col("_metadata.file_path").alias(FILE_COLUMN))
    query = _start(landed, checkpoint, handle, available_now, name, processing_time)
    started.set_result(query.id)
    return query


def current_sales(spark: SparkSession, table: str) -> DataFrame:
    """The current sales table written by ``start_delivery_upsert``.

    A delivery may lie in several files, and equal lines in different files are
    different sales.  One checkpoint takes every file once, so all its files count.
    Files with the same lines of a delivery under several checkpoints are the same
    files landed or read again: those of the checkpoint that has most of them count.
    """
    lines = spark.read.schema(_LANDED_SCHEMA).parquet(table)
    files = F.struct("files", RUN_COLUMN)
    repeated = (lines.groupBy(CONTENT_COLUMN, RUN_COLUMN).agg(F.count_distinct(FILE_COLUMN).alias("files"))
                .withColumn("_repeated", files != F.max(files).over(Window.partitionBy(CONTENT_COLUMN)))
                .where("_repeated").select(CONTENT_COLUMN, RUN_COLUMN))
    return sales_delivery_upsert(lines.join(repeated, [CONTENT_COLUMN, RUN_COLUMN], "left_anti"))
