"""Writers for cleaned tables and reports."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

#: Quotes are doubled, and white space around text is part of it.
EXACT_CSV = {"quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def append_parquet(df: DataFrame, path: str, mode: str = "append", partition_by: list[str] | None = None) -> None:
    """Write a cleaned table as gzip Parquet; appends by default, as ingest jobs do."""
    writer = df.write.mode(mode).option("compression", "gzip")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_report_csv(df: DataFrame, path: str, gzip: bool = True, single_file: bool = True) -> None:
    """Overwrite a report as a folder of CSV with a header, from which every text reads back as it was.

    Reports are small aggregates (a row per action, shot-clock second or team), so one file is
    written when ``single_file`` is set; ``coalesce(1)`` keeps a sorted input's order. Large outputs
    pass ``single_file=False`` and keep their parallelism.
    """
    out = df.coalesce(1) if single_file else df
    writer = out.write.mode("overwrite").options(header=True, **EXACT_CSV)
    if gzip:
        writer = writer.option("compression", "gzip")
    writer.csv(path)


def publish_csv(df: DataFrame, file: str, gzip: bool) -> None:
    """Publish a report as the one CSV file ``file``, which replaces the last run's in one step.

    It is written beside its place first, so readers find either the old report or the whole new one.
    """
    folder, _, name = file.rpartition("/")
    staged = f"{folder}/_staged-{name}-{uuid.uuid4().hex}"
    write_report_csv(df, staged, gzip=gzip)
    jvm, conf = df.sparkSession._jvm, df.sparkSession._jsparkSession.sessionState().newHadoopConf()
    at = jvm.org.apache.hadoop.fs.Path
    parts = at(staged).getFileSystem(conf).globStatus(at(f"{staged}/part-*"))
    files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(at(staged).toUri(), conf)
    rename = df.sparkSession.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    rename[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    files.rename(parts[0].getPath(), at(file), rename)
    files.delete(at(staged), True)


def read_csv(df: DataFrame, path: str) -> DataFrame:
    """A published report with the column types of ``df``."""
    return df.sparkSession.read.schema(df.schema).options(header=True, multiLine=True, **EXACT_CSV).csv(path)
