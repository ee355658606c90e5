"""Line tables: one row per line of a delivered game file, with its path, line number and arrival time.

The three tables are ``box_lines``, ``play_lines`` and ``score_lines``. A file may be delivered more
than once (an early truncated delivery, then the complete one), and a delivery may have been read
twice. :func:`current_lines` applies the delivery rule every cleaned table starts from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

from courtstats.schemas import BOX_LINES_SCHEMA, PLAY_LINES_SCHEMA, SCORE_LINES_SCHEMA
from courtstats.session import limit_line_parts

SCHEMAS = {"box_lines": BOX_LINES_SCHEMA, "play_lines": PLAY_LINES_SCHEMA, "score_lines": SCORE_LINES_SCHEMA}
LINE_TABLES = tuple(SCHEMAS)


def read_line_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one line table stored as Parquet at ``<tables_dir>/<name>.parquet``, with its fixed schema."""
    limit_line_parts(spark)
    return spark.read.schema(SCHEMAS[name]).parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def read_if_stored(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame | None:
    """A stored table, or None before its first run. A given schema keeps partition values as text."""
    try:
        reader = spark.read.schema(schema) if schema is not None else spark.read
        return reader.parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def current_lines(lines: DataFrame, spread_by: list[str] | None = None) -> DataFrame:
    """Keep each file's latest delivery, with every (source_file, arrived_at, line_no) once.

    One hash shuffle on ``source_file`` and one sort inside it: a single window over each file,
    ordered by delivery and line, yields both the file's latest arrival and the previous row's
    (arrival, line), so copies are dropped as repeats of the row before. Later per-file windows
    (line order within a file) reuse the partitioning. A file is one game's file, so no partition
    key can grow with the data. ``spread_by`` names columns that are equal in all lines of a file, by which
    the lines are shuffled already; they aren't shuffled again.
    """
    ordered = Window.partitionBy(*(spread_by or []), "source_file").orderBy("arrived_at", "line_no")
    whole = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    marked = lines.select(
        "*",
        F.max("arrived_at").over(whole).alias("_latest"),
        F.lag(F.struct("arrived_at", "line_no")).over(ordered).alias("_prev"),
    )
    is_copy = (F.col("_prev.arrived_at") == F.col("arrived_at")) & F.col("_prev.line_no").eqNullSafe(F.col("line_no"))
    return (
        marked.where((F.col("arrived_at") == F.col("_latest")) & ~F.coalesce(is_copy, F.lit(False)))
        .drop("_latest", "_prev")
    )


def lines_until(lines: DataFrame, cutoff) -> DataFrame:
    """Rows that had arrived by ``cutoff`` (a timestamp or a timestamp string)."""
    return lines.where(F.col("arrived_at") <= F.lit(cutoff).cast("timestamp"))
