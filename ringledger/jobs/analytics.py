"""Analytics job: publish the standard reports for the latest run of calls in the lake."""

from dataclasses import dataclass
from functools import cached_property, partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from ringledger.analytics.reports import REPORTS, SUMMARY, CallReports
from ringledger.operators.conform import empty_dataframe
from ringledger.schemas import CANONICAL_CALLS
from ringledger.session import run_concurrently
from ringledger.settings import AnalyticsSettings
from ringledger.sinks.files import read_csv, write_csv, write_json
from ringledger.sources.lake import FileLake, Lake, get_latest_run
from ringledger.workspace import set_fallback_shared_root

SUMMARY_SCHEMA = """
    generated_at string, source_object string, total_records bigint, unique_customers bigint,
    total_revenue double, avg_call_duration_seconds double, high_churn_risk_customers bigint
"""


@dataclass(frozen=True)
class AnalyticsResult:
    """Result of an analytics run."""

    run_id: str
    source: dict[str, str]
    metrics: dict[str, float]
    outputs: dict[str, str]

    def open(self, spark: SparkSession) -> "PublishedReports":
        return PublishedReports(spark, self.outputs["report_root"])


def run_analytics(
    spark: SparkSession, settings: AnalyticsSettings, lake: Lake | None = None
) -> AnalyticsResult:
    """Write five CSV reports and a JSON summary for the latest run, each to its own folder.

    The run is looked up in ``lake``, which defaults to a ``FileLake``. If there are no runs, this
    raises ``NoInputError`` and writes nothing. All six outputs share a single scan of the calls
    and overwrite any earlier outputs with the same run ID.
    """
    layout = settings.lake
    set_fallback_shared_root(spark, layout.path(layout.workspace_prefix))
    latest_run = get_latest_run(lake or FileLake(spark, layout.root), layout.cdr_prefix)
    reports = CallReports(latest_run.calls).share_scan()
    report_root = layout.path(f"{layout.report_prefix}/{settings.run.id}")
    metadata = {
        "generated_at": str(settings.run.clock),
        "source_object": latest_run.object_key,
    }

    def write_report(name: str) -> None:
        write_csv(reports.by_name(name), f"{report_root}/{name}", settings.single_file)

    def write_summary() -> dict[str, float]:
        metadata_columns = (
            F.lit(value).alias(name) for name, value in metadata.items()
        )
        write_json(
            reports.summary().select(*metadata_columns, "*"), f"{report_root}/{SUMMARY}"
        )
        return (
            PublishedReports(spark, report_root)
            .summary()
            .drop(*metadata)
            .first()
            .asDict()
        )

    metrics, *_ = run_concurrently(
        spark, [write_summary, *(partial(write_report, n) for n in REPORTS)]
    )
    return AnalyticsResult(
        run_id=settings.run.id,
        source={
            "latest_object": latest_run.object_key,
            "folder": latest_run.folder,
            "path": layout.path(latest_run.folder),
        },
        metrics=metrics,
        outputs={"report_root": report_root},
    )


@dataclass
class PublishedReports:
    """Reader that loads the outputs of an analytics run with their original schemas."""

    spark: SparkSession
    root: str

    def report(self, name: str) -> DataFrame:
        return read_csv(
            self.spark, f"{self.root}/{name}", self._blank.by_name(name).schema
        )

    def summary(self) -> DataFrame:
        return self.spark.read.json(f"{self.root}/{SUMMARY}", SUMMARY_SCHEMA)

    def measures(self) -> DataFrame:
        """Unpivot all numeric report columns into ``(report, group_key, measure, value)`` rows."""
        return reduce(DataFrame.unionByName, map(self._in_long_form, REPORTS))

    @cached_property
    def _blank(self) -> CallReports:
        return CallReports(empty_dataframe(self.spark, CANONICAL_CALLS))

    def _in_long_form(self, name: str) -> DataFrame:
        report = self.report(name)
        numeric_columns = [
            field.name
            for field in report.schema
            if isinstance(field.dataType, NumericType)
        ]
        return report.select(
            F.lit(name).alias("report"),
            F.col(report.columns[0]).alias("group_key"),
            *(F.col(column).cast("double") for column in numeric_columns),
        ).unpivot(["report", "group_key"], numeric_columns, "measure", "value")
