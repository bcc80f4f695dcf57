"""The append-only status log read as a stream, keeping each unit's latest status.

The stream drops header lines, de-duplicates verbatim repeats (state bounded by
distinct log rows) and keeps per unit the row that wins the same total order as
`runs.latest_status` (end time, start time, numeric job id, status rank). The
order makes the result independent of arrival order: a late, older row never
replaces a later status. After each micro-batch the whole latest-status table
(one row per unit) is rewritten; the checkpoint keeps the state across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from genoframe.operators.runs import STATUS_COLS, TIME_FORMAT, _status_order

STATUS_SCHEMA = StructType([StructField(c, StringType()) for c in STATUS_COLS])


def latest_status_stream(stream: DataFrame) -> DataFrame:
    """Streaming aggregate: latest status, its end time and job id, and distinct attempts per unit."""
    x = stream.filter(F.col("sample_uid") != "sample_uid").dropDuplicates(STATUS_COLS)
    x = x.withColumn("start_ts", F.to_timestamp_ntz("start_time", F.lit(TIME_FORMAT))) \
        .withColumn("end_ts", F.to_timestamp_ntz("end_time", F.lit(TIME_FORMAT)))
    g = x.groupBy("sample_uid").agg(
        F.max_by(F.struct("status", "end_ts", "slurm_job_id"), _status_order()).alias("last"),
        F.count("*").alias("n_attempts"))
    return g.select("sample_uid", "last.status", F.col("last.end_ts").alias("end_time"), "last.slurm_job_id",
                    "n_attempts")


def run_status_stream(spark: SparkSession, source: str, out: str, checkpoint: str,
                      files_per_trigger: int | None = None, available_now: bool = True,
                      file_glob: str = "*.parquet"):
    """Start the stream over the parquet status files in folder `source` (those matching `file_glob`),
    rewriting the table at `out` after each batch."""
    reader = spark.readStream.schema(STATUS_SCHEMA).option("pathGlobFilter", file_glob)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    latest = latest_status_stream(reader.parquet(source))

    def write_latest(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out)

    w = latest.writeStream.outputMode("complete").foreachBatch(write_latest) \
        .option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    return w.start()


def status_stream_latest(spark: SparkSession, source: str, work_dir: str,
                         file_glob: str = "*.parquet") -> DataFrame:
    """Run the stream to the end of what `source` holds and return the latest-status table."""
    out, ckpt = f"{work_dir}/latest", f"{work_dir}/checkpoint"
    q = run_status_stream(spark, source, out, ckpt, file_glob=file_glob)
    q.awaitTermination()
    return spark.read.parquet(out)
