"""Streams of newly arrived line files, and an exactly-once micro-batch writer.

A landing folder receives one Parquet file per delivery (the line-table schema). The file stream
source lists it, remembers the files it has taken in its checkpoint, and hands new files to each
micro-batch in arrival order; a bounded run (``available_now``) drains what has arrived and stops.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from courtstats.session import limit_line_parts
from courtstats.sources.lines import SCHEMAS, current_lines, read_if_stored


def line_stream(spark: SparkSession, path: str, table: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the line rows of every file landing under ``path``, with the fixed table schema.

    ``max_files_per_trigger`` bounds a micro-batch.
    """
    limit_line_parts(spark)
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def table_stream(spark: SparkSession, tables_dir: str, table: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream over the stored table ``<table>.parquet``, be it one file or a folder of part files.

    A file stream takes a folder or a pattern, so the last letter is written as one.
    """
    return line_stream(spark, f"{tables_dir.rstrip('/')}/{table}.parque[t]", table, max_files_per_trigger)


def start_batches(stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str,
                  name: str | None = None, available_now: bool = True,
                  processing_time: str | None = None, output_mode: str = "append") -> StreamingQuery:
    """Run ``handle(batch, batch_id)`` for each micro-batch, with progress in ``checkpoint``.

    Handlers write each batch to a folder named by its id with overwrite, so a batch replayed
    after a failure replaces its own earlier output: exactly-once results from a replayable
    source and an idempotent sink.
    """
    writer = stream.writeStream.outputMode(output_mode).foreachBatch(handle).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one micro-batch's rows to ``<root>/batch_id=<id>``, replacing a replayed batch."""
    df.write.mode("overwrite").parquet(f"{root.rstrip('/')}/batch_id={batch_id}")


def read_batches(spark: SparkSession, root: str, schema: StructType | str | None = None) -> DataFrame:
    """Every micro-batch written under ``root``, with its ``batch_id``."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(root)


FILES_PER_DAY = 8


def merge_lines(batch: DataFrame, table: str) -> list[str]:
    """Merge a micro-batch of lines into ``table``, which holds the lines of each file's latest delivery, once each.

    The table is partitioned by game day, so that a batch rewrites only the days it has files of. However
    deliveries are spread over landed files and batches, repeated or replayed, the table ends up the same. Returns those
    days, values of ``_day``.

    Lines are shuffled and written once. Spark stages the new partitions beside the old ones, which it reads meanwhile,
    and swaps them when all are complete.
    """
    path = F.split("source_file", "/")
    day = F.try_element_at(path, F.lit(-2))
    arrived = batch.withColumn("_day", F.when(F.length(day) > 0, day).otherwise("none"))
    days = [r["_day"] for r in arrived.select("_day").distinct().collect()]  # one short text for each game day
    stored = read_if_stored(batch.sparkSession, table, arrived.schema)
    if stored is not None:
        arrived = stored.where(F.col("_day").isin(days)).unionByName(arrived)
    place = ["_day", "_part"]
    placed = arrived.withColumn("_part", F.pmod(F.xxhash64("source_file"), F.lit(FILES_PER_DAY))).repartition(*place)
    current_lines(placed, place).drop("_part").write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic").partitionBy("_day").parquet(table)
    return days


def merged_lines(spark: SparkSession, path: str, table: str, days: list[str] | None = None) -> DataFrame:
    """The lines that :func:`merge_lines` keeps at ``path``, of the kind ``table``; none before the first batch.

    With ``days``, only those, with their ``_day``.
    """
    schema = StructType([*SCHEMAS[table].fields, StructField("_day", StringType())])
    stored = read_if_stored(spark, path, schema)
    stored = spark.createDataFrame([], schema) if stored is None else stored
    return stored.drop("_day") if days is None else stored.where(F.col("_day").isin(days))
