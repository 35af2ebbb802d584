"""Column expressions for selecting metric samples by name and labels."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ringledger.functions.text import is_full_match

COMPACT_LABEL_COLUMNS = ("label_json", "broken_labels")


def metric_in(*names: str) -> Column:
    return F.col("metric").isin(*names)


def label(name: str) -> Column:
    """Return a label's value, or null if the label is missing."""
    return F.col("labels")[name]


def label_columns(*names: str) -> list[Column]:
    """Return one column per label, aliased to the label name."""
    return [label(name).alias(name) for name in names]


def label_matches(name: str, pattern: str) -> Column:
    """Check whether a label fully matches the regex, treating a missing label as empty."""
    return is_full_match(F.coalesce(label(name), F.lit("")), pattern)


def value_for_series(condition: Column) -> Column:
    """Return ``value`` for matching series and null otherwise, for conditional aggregation."""
    return F.when(condition, F.col("value"))


def label_set() -> Column:
    """Return the non-null labels sorted by name. Unlike a map, this can be a grouping key."""
    non_null_labels = F.map_filter("labels", lambda _, value: value.isNotNull())
    return F.sort_array(F.map_entries(non_null_labels))


def serialize_label_set() -> list[Column]:
    """Serialize the ``label_set`` column to ``COMPACT_LABEL_COLUMNS`` to reduce shuffle size.

    JSON cannot represent invalid UTF-8, so label sets containing it are also kept unserialized.
    """
    label_json = F.to_json(F.array("label_set.key", "label_set.value"))
    raw_fallback = F.when(
        label_json.contains("\N{REPLACEMENT CHARACTER}"), F.col("label_set")
    )
    return [label_json.alias("label_json"), raw_fallback.alias("broken_labels")]


def deserialize_label_set() -> Column:
    """Rebuild ``label_set`` from the columns produced by :func:`serialize_label_set`."""
    arrays = F.from_json("label_json", "array<array<string>>")
    return F.coalesce(
        "broken_labels", F.arrays_zip(arrays[0].alias("key"), arrays[1].alias("value"))
    )


def label_map_and_text_columns() -> list[Column]:
    """Convert the ``label_set`` column to a ``labels`` map and a ``label_text`` display string.

    The string is a comma-separated list of ``name=value`` pairs, sorted by name.
    """
    pairs = F.transform(
        "label_set", lambda entry: F.concat_ws("=", entry["key"], entry["value"])
    )
    return [
        F.map_from_entries("label_set").alias("labels"),
        F.array_join(pairs, ",").alias("label_text"),
    ]
