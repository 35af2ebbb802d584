"""Read plain text files, such as job logs."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def count_lines_containing(
    spark: SparkSession, path: str, substrings: Mapping[str, str]
) -> DataFrame:
    """Count the lines under ``path`` containing each substring, as one row with a column per name.

    All counts are computed in a single pass. Lines end at LF, CR or CRLF.
    """
    line = F.col("value")
    return spark.read.text(path).agg(
        *(
            F.count_if(line.contains(substring)).alias(name)
            for name, substring in substrings.items()
        )
    )
