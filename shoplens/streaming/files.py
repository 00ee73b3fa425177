"""Delivered sales CSV files as a stream.

Each landed file is read whole (one row per file), so a file is always handled
in one micro-batch with all its lines.  The batch is parsed with the same rules
as the batch ingest (``shoplens.sources.sales_files``) and its accepted lines,
rejected lines and rejected files are written under the batch id; the stream's
checkpoint records which files were processed, so a restart repeats none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoplens.sources.sales_files import ACCEPTED_COLUMNS, parse_sales_files
from shoplens.streaming.deliveries import with_trigger, write_batch


def sales_file_stream(spark: SparkSession, landing: str, max_files_per_trigger: int = 500) -> DataFrame:
    """One row per landed file: its name and whole text."""
    return (spark.readStream.format("text").option("wholetext", True)
            .option("maxFilesPerTrigger", max_files_per_trigger).load(landing)
            .select(F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("text")))


def split_lines(files: DataFrame) -> DataFrame:
    """Whole files into numbered lines (file_name, line_no from 1, line)."""
    return (files.select("file_name", F.posexplode(F.split("text", "\n", -1)).alias("pos", "line"))
            .select("file_name", (F.col("pos") + 1).cast("int").alias("line_no"), "line"))


def start_sales_file_ingest(stream: DataFrame, out: str, checkpoint: str, available_now: bool = False,
                            name: str | None = None, processing_time: str | None = None) -> StreamingQuery:
    """Parse each landed file once; write accepted lines to ``<out>/lines``,
    rejected lines to ``<out>/rejected_lines`` and rejected files to
    ``<out>/rejected_files``."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        lines = split_lines(batch)
        lines.persist()
        try:
            parsed = parse_sales_files(lines)
            write_batch(parsed.lines, f"{out}/lines", batch_id)
            write_batch(parsed.rejected_lines, f"{out}/rejected_lines", batch_id)
            write_batch(parsed.rejected_files, f"{out}/rejected_files", batch_id)
        finally:
            lines.unpersist()
    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    return with_trigger(writer, available_now, name, processing_time).start()


def ingested_lines(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(f"{out}/lines").select(*ACCEPTED_COLUMNS)
