"""Helpers for building and parsing object keys, which are paths relative to the lake root."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

SUCCESS_MARKER = "_SUCCESS"
PARQUET_SUFFIX = ".parquet"


def run_folder(prefix: str, day: date, run_id: str) -> str:
    """Return the folder of an extract run: ``<prefix>/YYYY/MM/DD/run_<id>``."""
    return "/".join([prefix, *day.isoformat().split("-"), f"run_{run_id}"])


def file_name(key: Column) -> Column:
    """Return the part of the key after the last slash."""
    return F.substring_index(key, "/", -1)


def parent_folder(key: Column) -> Column:
    """Return the part of the key before the last slash, or an empty string for a root-level key."""
    return F.left(key, F.length(key) - F.length(file_name(key)) - 1)


def top_level_prefix(key: Column) -> Column:
    """Return the part of the key before the first slash."""
    return F.substring_index(key, "/", 1)
