"""Live log search: follow log files as they arrive and keep entries whose fields match."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from auditlens.operators import logs
from auditlens.sources.tables import LOG_SCHEMA


def start_log_search(spark: SparkSession, source_dir: str, out_path: str, checkpoint_path: str,
                     available_now: bool = False, max_files_per_trigger: int | None = None,
                     **equals) -> StreamingQuery:
    """Append matching entries (default: failed logins) to a Parquet sink; every occurrence is kept."""
    reader = spark.readStream.schema(LOG_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    matched = logs.where_fields(reader.parquet(source_dir), **equals).select(*logs.LOG_COLUMNS)
    w = (matched.writeStream.format("parquet").option("path", out_path).outputMode("append")
         .option("checkpointLocation", checkpoint_path))
    if available_now:
        w = w.trigger(availableNow=True)
    return w.start()
