"""Game-tree path fields.

Files sit at ``<root>/<Gender>/<Year>/<Division>/<File_Team>/<MM.DD.YYYY>/<file>``. The root can be
any depth, so segments are counted from the end of the path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _segment(path: Column, from_end: int) -> Column:
    return F.try_element_at(F.split(path, "/"), F.lit(-from_end))


def decode_segment(segment: Column) -> Column:
    """Fully percent-decode a folder name; a literal '+' stays a '+'."""
    return F.try_url_decode(F.replace(segment, F.lit("+"), F.lit("%2B")))


def path_columns(path: Column) -> dict[str, Column]:
    """Gender, Year, Division, File_Team (decoded) and the raw date folder of a file path."""
    return {
        "Gender": _segment(path, 6),
        "Year": _segment(path, 5),
        "Division": _segment(path, 4),
        "File_Team": decode_segment(_segment(path, 3)),
        "date_folder": _segment(path, 2),
    }


def folder_date(date_folder: Column) -> Column:
    """The date folder ``MM.DD.YYYY`` written as ``MM/DD/YYYY``."""
    return F.translate(date_folder, ".", "/")


def folder_of(path: Column) -> Column:
    """The game folder of a file: the path without its last segment."""
    return F.regexp_extract(path, r"^(.*)/[^/]*$", 1)


def with_path_fields(df: DataFrame, path_col: str = "source_file", folder_date_as: str | None = None,
                     keep_date_folder: bool = False) -> DataFrame:
    """Add Gender, Year, Division, File_Team (and optionally the folder date) from a path column."""
    cols = path_columns(F.col(path_col))
    out = df.withColumns({k: v for k, v in cols.items() if k != "date_folder"})
    if folder_date_as:
        out = out.withColumn(folder_date_as, folder_date(cols["date_folder"]))
    if keep_date_folder:
        out = out.withColumn("date_folder", cols["date_folder"])
    return out
