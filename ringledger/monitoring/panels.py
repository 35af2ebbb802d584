"""Evaluate multiple dashboard panel queries in a single pass over the samples."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringledger.functions.labels import metric_in
from ringledger.functions.times import TimeRange, floor_time
from ringledger.monitoring.job_operator import DASHBOARD_RANGE
from ringledger.operators.series import current_values

GRAPH, STAT, GAUGE = "graph", "stat", "gauge"


@dataclass(frozen=True)
class PanelQuery:
    """A query for the current values of ``metric``, filtered by ``where`` and optionally summed.

    A summed query can subtract the metric ``minus``, in which case both metrics must have a value.
    A sum with no matching series is zero whenever a series matching ``zero_beside`` has a value.
    """

    legend: str
    metric: str
    where: Column | bool = True
    summed: bool = False
    minus: str | None = None
    zero_beside: Column | None = None

    def terms(self) -> list[tuple[Column, int]]:
        """Return ``(selector, factor)`` pairs for the series that contribute to the result."""
        terms = [(metric_in(self.metric) & self.where, 1)]
        if self.minus:
            terms.append((metric_in(self.minus) & self.where, -1))
        if self.zero_beside is not None:
            terms.append((self.zero_beside, 0))
        return terms


@dataclass(frozen=True)
class Panel:
    """A dashboard panel. Graphs show one point per minute, stats the last point per dashboard range."""

    section: str
    title: str
    kind: str
    lines: list[PanelQuery]


def draw(
    samples: DataFrame,
    panels: list[Panel],
    during: TimeRange | None = None,
    **group_by: Column
) -> DataFrame:
    """Compute the data points of all ``panels``, grouped by the label expressions in ``group_by``.

    When ``group_by`` is given, summed queries also get a total across all groups, flagged by
    ``overall``. Each series is evaluated once, regardless of how many queries use it. Only the
    query index is shuffled; the panel metadata is added at the end.
    """
    panel_queries = [(panel, query) for panel in panels for query in panel.lines]
    metadata_cols = {
        "section": _lookup_by_query([panel.section for panel, _ in panel_queries]),
        "panel": _lookup_by_query([panel.title for panel, _ in panel_queries]),
        "kind": _lookup_by_query([panel.kind for panel, _ in panel_queries]),
        "legend": _lookup_by_query([query.legend for _, query in panel_queries]),
    }
    group_keys = [*group_by, "overall"] if group_by else []
    eval_time = F.col("eval_time")
    time_bucket = F.when(metadata_cols["kind"] == GRAPH, eval_time).otherwise(
        floor_time(eval_time, DASHBOARD_RANGE)
    )
    return (
        _evaluate_queries(samples, [query for _, query in panel_queries], group_by)
        .filter(during.holds("eval_time") if during else "true")
        .groupBy("line", *group_keys, "label_text", time_bucket.alias("shown_at"))
        .agg(
            F.max(eval_time).alias("eval_time"),
            F.max_by("value", eval_time).alias("value"),
        )
        .withColumns(metadata_cols)
        .select(*metadata_cols, *group_keys, "label_text", "eval_time", "value")
    )


def _evaluate_queries(
    samples: DataFrame, queries: list[PanelQuery], group_by: dict[str, Column]
) -> DataFrame:
    """Compute each query's ``value`` per minute."""

    def build_literal_struct(**fields: int | bool) -> Column:
        return F.struct(*(F.lit(value).alias(name) for name, value in fields.items()))

    query_terms = [
        F.when(
            selector, build_literal_struct(line=index, factor=factor, overall=overall)
        )
        for index, query in enumerate(queries)
        for selector, factor in query.terms()
        for overall in ((False, True) if query.summed and group_by else (False,))
    ]
    metrics = sorted(
        {
            metric
            for query in queries
            for metric in (query.metric, query.minus)
            if metric
        }
    )
    series_key = F.when(
        ~_lookup_by_query([query.summed for query in queries]), F.col("label_text")
    )
    group_cols = {
        name: F.when(~F.col("overall"), value) for name, value in group_by.items()
    }
    return (
        current_values(samples.filter(metric_in(*metrics)))
        .select("*", F.inline(F.array_compact(F.array(*query_terms))))
        .withColumns({**group_cols, "label_text": series_key})
        .groupBy("line", *group_by, "overall", "label_text", "eval_time")
        .agg(
            F.sum(F.col("factor") * F.col("value")).alias("value"),
            (F.min("factor") * F.max("factor") < 0).alias("has_both_sides"),
        )
        .filter(
            F.col("has_both_sides")
            | _lookup_by_query([query.minus is None for query in queries])
        )
    )


def _lookup_by_query(values: list[str] | list[bool]) -> Column:
    return F.lit(values)[F.col("line")]
