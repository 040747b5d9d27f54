"""Continuous cleaning and daily totals of order lines arriving as files.

Both jobs read a folder of raw order-line files as a Structured Streaming file
source with the fixed raw schema. Progress (which files were read) and
aggregation state live in the checkpoint location, so a stop and restart
neither loses nor repeats a file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starwright import schemas
from starwright.plans.silver import silver_sales

#: Bytes of arrived files that one batch takes. A backlog of small files so costs a few batches, not one per file.
BATCH_BYTES = 1 << 30


def read_sales_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None,
                      file_format: str = "parquet") -> DataFrame:
    """Raw order lines from files landing in ``source_dir``, oldest file first.

    A batch takes ``max_files_per_trigger`` files, or else as many as fit in ``BATCH_BYTES``.
    """
    limit = ("maxBytesPerTrigger", BATCH_BYTES) if max_files_per_trigger is None else ("maxFilesPerTrigger", max_files_per_trigger)
    return spark.readStream.schema(schemas.CRM_SALES_DETAILS).option(*limit).format(file_format).load(source_dir)


def start_silver_sales_stream(spark: SparkSession, source_dir: str, target_dir: str, checkpoint_location: str,
                              max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Cleans each arriving line with the silver rules and appends it to Parquet files at ``target_dir``.

    The cleaning is row-level (no state); the file sink's commit log makes the
    appends exactly-once across restarts. With ``available_now`` the query
    processes what has arrived, in batches as in ``read_sales_stream``, then stops.
    """
    cleaned = silver_sales(read_sales_stream(spark, source_dir, max_files_per_trigger))
    writer = (cleaned.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint_location))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start(target_dir)


def daily_revenue(lines: DataFrame) -> DataFrame:
    """Revenue and line count per non-null cleaned order date (works on batch or stream input)."""
    cleaned = silver_sales(lines).filter(F.col("sls_order_dt").isNotNull())
    return cleaned.groupBy(F.col("sls_order_dt").alias("order_date")).agg(
        F.sum("sls_sales").cast("bigint").alias("revenue"),
        F.count(F.lit(1)).alias("line_count"),
    )


def start_daily_revenue_stream(spark: SparkSession, source_dir: str, target_dir: str, checkpoint_location: str,
                               max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Keeps per-date revenue and line counts current as files arrive, late lines included.

    A stateful aggregation with no watermark: a line for any past date updates
    that date's totals. State holds one row per order date (bounded by the
    calendar), so it needs no expiry. Each micro-batch rewrites the complete
    totals table at ``target_dir``; replaying a batch after a failure writes
    the same rows again.
    """
    totals = daily_revenue(read_sales_stream(spark, source_dir, max_files_per_trigger))

    def write_totals(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(target_dir)

    writer = (totals.writeStream.outputMode("complete").foreachBatch(write_totals)
              .option("checkpointLocation", checkpoint_location))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()
