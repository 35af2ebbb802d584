"""Validation job: separate invalid calls from valid ones and quarantine them for inspection."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringledger.analytics.quality import with_rule_violations
from ringledger.functions.object_keys import run_folder
from ringledger.settings import LakeLayout, Run


@dataclass(frozen=True)
class ValidationResult:
    """The accepted and quarantined outputs. Each input call appears in exactly one of them."""

    accepted: DataFrame
    quarantined: DataFrame


def run_validation(
    calls: DataFrame, customers: DataFrame, lake: LakeLayout, run: Run
) -> ValidationResult:
    """Write the ``verdict=accepted`` and ``verdict=quarantined`` partitions to a dated run folder.

    Calls are unchanged, except that quarantined ones gain a ``reasons`` column. Both partitions are
    written in a single pass and commit, so they are always consistent.
    """
    path = lake.path(run_folder(lake.validation_prefix, run.clock.date(), run.id))
    verdict = F.when(F.size("reasons") == 0, "accepted").otherwise("quarantined")
    validated_calls = with_rule_violations(calls, customers).withColumn(
        "verdict", verdict
    )
    validated_calls.write.parquet(path, "overwrite", partitionBy="verdict")
    stored_calls = calls.sparkSession.read.schema(validated_calls.schema).parquet(path)
    return ValidationResult(
        accepted=stored_calls.filter(F.col("verdict") == "accepted").drop(
            "verdict", "reasons"
        ),
        quarantined=stored_calls.filter(F.col("verdict") == "quarantined").drop(
            "verdict"
        ),
    )
