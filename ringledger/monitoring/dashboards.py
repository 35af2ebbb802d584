"""Whole dashboards as one table each, ready for a charting tool to draw.

A row is a point of one line: ``section``, ``panel``, ``kind`` and ``legend`` say which line,
``label_text`` names the series (null where a line sums several), and ``eval_time`` and ``value``
place the point. A graph has a point per minute. A stat or a gauge has one per 15-minute range,
the range's last. Without a time range ``during`` which to draw, a dashboard covers all samples.
"""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringledger.functions.labels import label, metric_in
from ringledger.functions.text import matches_whole
from ringledger.functions.times import TimeRange
from ringledger.monitoring import applications as app
from ringledger.monitoring import job_operator as op
from ringledger.monitoring.panels import GAUGE, GRAPH, STAT, Line, Panel, draw
from ringledger.operators.series import LOOKBACK, RATE_WINDOW, last_in_range
from ringledger.workspace import materialize

# The title, kind and unit of the panel that shows each figure of a work queue.
QUEUE_PANELS = {
    op.QUEUE_ADDS: ["adds", STAT, "items"],
    op.QUEUE_RETRIES: ["retries", STAT, "items"],
    op.QUEUE_DEPTH: ["depth", GAUGE, "items"],
    op.QUEUE_UNFINISHED: ["unfinished work", STAT, "seconds"],
    op.QUEUE_LONGEST_RUNNING: ["longest running processor", STAT, "seconds"],
}


def application_dashboard(
    samples: DataFrame, namespaces: str | None = None, during: TimeRange | None = None
) -> DataFrame:
    """Running pods, requested resources, memory and scheduler activity.

    Each row also has its ``namespace``; the pattern ``namespaces`` picks some of them. Pods and
    resources are also summed over all picked namespaces, in rows where ``overall`` is true.
    """
    namespace = F.coalesce(label("app_namespace"), label("namespace"))
    if namespaces is not None:
        samples = samples.filter(
            matches_whole(F.coalesce(namespace, F.lit("")), namespaces)
        )
    panels = [*_cluster_panels(), *_memory_panels(), *_scheduler_panels()]
    return draw(_samples_for(samples, during), panels, during, namespace=namespace)


def operator_dashboard(
    samples: DataFrame, during: TimeRange | None = None
) -> DataFrame:
    """Job counts, run times and the health of both work queues; each queue is a section.

    A gauge also has its colour in ``band``. The samples are scanned once, for the operator's own.
    """
    own = materialize(_samples_for(samples, during).filter(op.scraped()))
    parts = [
        draw(own, _job_panels(), during),
        _queue_figures(own.filter(during.holds("ts") if during else "true")),
        _duration_graphs(own).filter(during.holds("eval_time") if during else "true"),
    ]
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), parts)


def menu_values(samples: DataFrame) -> DataFrame:
    """The distinct ``label_value`` of each ``label`` that the dashboards offer as a menu."""
    menus = {
        "namespace": metric_in(app.POD_INFO),
        "pod": op.scraped(op.JOBS_SUBMITTED),
        "endpoint": metric_in(op.JOBS_SUBMITTED),
    }
    return (
        samples.filter(metric_in(app.POD_INFO, op.JOBS_SUBMITTED))
        .select(
            *(F.when(series, label(name)).alias(name) for name, series in menus.items())
        )
        .unpivot([], list(menus), "label", "label_value")
        .filter(F.col("label_value") != "")
        .distinct()
    )


def _samples_for(samples: DataFrame, during: TimeRange | None) -> DataFrame:
    """The samples that the points of a time range depend on."""
    if during is None:
        return samples
    start = during.start and during.start - max(LOOKBACK, RATE_WINDOW)
    return samples.filter(TimeRange(start, during.end).holds("ts"))


def _cluster_panels() -> list[Panel]:
    def running(role: str) -> Panel:
        any_pod = app.pods(*app.ROLES)
        line = Line(
            "pods", app.POD_LABELS, app.pods(role), summed=True, zero_beside=any_pod
        )
        return Panel("cluster", f"{role}s running", STAT, [line])

    def requested(resource: str) -> Panel:
        groups = {
            "drivers": ("driver",),
            "executors": ("executor",),
            "total": app.ROLES,
        }
        lines = [
            Line(
                legend,
                app.RESOURCE_REQUESTS,
                app.requests((resource,), roles),
                summed=True,
            )
            for legend, roles in groups.items()
        ]
        return Panel("cluster", f"{resource} requested", GRAPH, lines)

    return [*map(running, app.ROLES), *map(requested, app.RESOURCES)]


def _memory_panels() -> list[Panel]:
    of = app.memory_selectors()
    lines = {
        "driver heap": [
            Line("max", app.JVM_MAX, of["heap"]),
            Line("used", app.JVM_USED, of["heap"]),
        ],
        "driver heap pools": [Line("used", app.JVM_POOL_USED, of["pool"])],
        "driver non-heap": [
            Line("used", app.JVM_USED, of["nonheap"]),
            Line("committed", app.JVM_COMMITTED, of["nonheap"]),
        ],
        "driver resident memory": [
            Line("resident", app.RESIDENT_MEMORY, of["resident"])
        ],
        "executor heap": [
            Line("max", app.EXECUTOR_HEAP_MAX),
            Line("used", app.EXECUTOR_HEAP_USED),
        ],
    }
    return [Panel("memory", title, GRAPH, shown) for title, shown in lines.items()]


def _scheduler_panels() -> list[Panel]:
    lines = {
        "scheduler messages": [Line("processed", app.SCHEDULER_MESSAGES)],
        "listener bus": [
            Line("events posted", app.EVENTS_POSTED),
            Line("status queue size", app.STATUS_QUEUE_SIZE),
        ],
    }
    return [Panel("scheduler", title, GRAPH, shown) for title, shown in lines.items()]


def _job_panels() -> list[Panel]:
    def total(title: str, metric: str, minus: str | None = None) -> Panel:
        line = Line("total", metric, op.scraped(), summed=True, minus=minus)
        return Panel("jobs", title, STAT, [line])

    time_lost = Line("seconds", op.FAILURE_SECONDS, op.scraped())
    return [
        total("jobs submitted", op.JOBS_SUBMITTED),
        total("jobs running", op.JOBS_RUNNING),
        total("jobs succeeded", op.JOBS_SUCCEEDED),
        total("jobs failed", op.JOBS_SUBMITTED, minus=op.JOBS_SUCCEEDED),
        total("executors running", op.EXECUTORS_RUNNING),
        total("executors succeeded", op.EXECUTORS_SUCCEEDED),
        total("executors failed", op.EXECUTORS_FAILED),
        Panel("jobs", "time in failed jobs", GRAPH, [time_lost]),
    ]


def _queue_figures(samples: DataFrame) -> DataFrame:
    """Each queue's figures per range, drawn at the time of the sample that they show.

    A stat shows its last known value, or zero at the start of a range that has none. The depth
    gauge shows its very last sample, even if that has no value.
    """
    is_gauge = metric_in(op.QUEUE_DEPTH)
    shown = F.coalesce(
        *(F.when(metric_in(m), F.lit(names)) for m, names in QUEUE_PANELS.items())
    )
    selected = samples.filter(op.of_work_queues(*QUEUE_PANELS))
    return last_in_range(selected, op.DASHBOARD_RANGE, skip_nulls=~is_gauge).select(
        label("controller").alias("section"),
        *(
            shown[place].alias(name)
            for place, name in enumerate(("panel", "kind", "legend"))
        ),
        "label_text",
        F.coalesce("sample_ts", "range_start").alias("eval_time"),
        F.when(is_gauge, F.col("value"))
        .otherwise(F.zeroifnull("value"))
        .alias("value"),
        F.when(is_gauge, op.band(F.col("value"))).alias("band"),
    )


def _duration_graphs(samples: DataFrame) -> DataFrame:
    """The graphs that come from counter rates. A window's figure is drawn at the window's end."""
    rates = materialize(
        op.summed_rates(samples, op.timed_successes() | op.queue_buckets())
    )
    job_times = op.mean_duration_from(rates).select(
        F.lit("jobs").alias("section"),
        F.lit("time per successful job").alias("panel"),
        "window_start",
        F.lit("mean seconds").alias("legend"),
        F.col("mean_seconds").alias("value"),
    )
    title = F.when(metric_in(op.QUEUE_WAIT_BUCKETS), "waiting time").otherwise(
        "processing time"
    )
    queue_times = (
        op.quantiles_from(rates)
        .withColumns({"section": F.col("controller"), "panel": title})
        .unpivot(
            ["section", "panel", "window_start"], list(op.QUANTILES), "legend", "value"
        )
    )
    window_end = F.col("window_start") + F.lit(RATE_WINDOW)
    return (
        job_times.unionByName(queue_times)
        .dropna(subset="value")
        .withColumns({"kind": F.lit(GRAPH), "eval_time": window_end})
        .drop("window_start")
    )
