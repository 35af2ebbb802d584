"""Heuristic for classifying customer churn risk."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exclusive upper bounds on call count for high and medium churn risk.
HIGH_RISK_BELOW = 5
MEDIUM_RISK_BELOW = 10


def risk_level(
    call_count: Column,
    high_threshold: int = HIGH_RISK_BELOW,
    medium_threshold: int = MEDIUM_RISK_BELOW,
) -> Column:
    """Classify churn risk as ``High``, ``Medium`` or ``Low`` based on call count."""
    return (
        F.when(call_count < high_threshold, "High")
        .when(call_count < medium_threshold, "Medium")
        .otherwise("Low")
    )
