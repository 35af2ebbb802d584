"""Small edge-case tables for query tests. All data, including malformed values, is synthetic.

Rows are sampled from small value pools so that nulls, ties, duplicates, near-identical keys and
window-boundary timestamps occur in combination. One skewed customer has a third of the calls.
"""

import math
from datetime import datetime, timedelta
from itertools import product
from random import Random

from ringledger.monitoring import applications as app
from ringledger.monitoring import job_operator as op
from tests.support import at, with_call_ids

TICK = timedelta.resolution
SKEWED_CUSTOMER_ID = "c7"
# The last two IDs sort differently by code point than by UTF-16 code unit.
EDGE_CASE_CUSTOMER_IDS = [
    "C1",
    "c1 ",
    "",
    "\N{FULLWIDTH TILDE}",
    "\N{TELEPHONE RECEIVER}",
]
CUSTOMER_IDS = [*(f"c{n}" for n in range(24)), *EDGE_CASE_CUSTOMER_IDS]
UNMATCHED_CUSTOMER_IDS = [None, "gone", "c2 "]
UNICODE_VARIANTS = [
    "\N{LATIN SMALL LETTER E WITH ACUTE}",
    "e\N{COMBINING ACUTE ACCENT}",
]
SERVICES = [
    None,
    "",
    " ",
    "local",
    "local",
    "Local",
    'a,"b"',
    *UNICODE_VARIANTS,
    "x\r\ny",
]
CALL_TYPES = [None, "", "voice", "voice", "SMS", "back\\slash", "#1"]
PLANS = [None, "", "prepaid", "prepaid", "family"]
STATUSES = [None, "active", "active", " ACTIVE ", "actİve", "active\t", "Cancelled "]
PHONE_NUMBERS = [
    None,
    "",
    "unknown",
    *(f"+999{n:02}" for n in range(20)),
    "(999) 01",
    "999-02",
]
COSTS = [None, "0.00", "0.10", "0.10", "1.07", "-3.50", "167772.17"]
DURATIONS = [None, 0, 1, 59, 60, 61, -5, 2**31 - 1]
# Extract window and month boundaries, plus New York's ambiguous and nonexistent DST times.
BOUNDARY_TIMES = """
    2024-11-03T01:30 2024-12-31T23:30 2025-01-01T00:00 2025-01-01T00:30 2025-01-31T12:00
    2025-02-01T00:00 2025-02-22T00:00 2025-03-01T00:00 2025-03-09T02:30 2025-05-31T23:30
""".split()
HALF_HOUR = timedelta(minutes=30)
OFFSETS = [
    timedelta(),
    TICK,
    -TICK,
    HALF_HOUR,
    HALF_HOUR + TICK,
    2 * HALF_HOUR,
    -9 * HALF_HOUR,
]
CALL_INTERVALS = [
    timedelta(seconds=s) for s in (0, -1, 1, 60, 61.000001, 1800, 86_400, 200_000)
]

LEGACY_TIMES = [
    None,
    "2024-10-05 01:02:03",
    " 2024-10-05T23:59:59.9999999 ",
    "2024-03-10 02:30:00",
    "2024-02-29",
    "2023-02-29",
    "2024-10-05 24:00:00",
    "2024-10-05 01:02:03Z",
    "2024-10-05 01:02",
    "2024",
    "yesterday",
]
LEGACY_NUMBERS = [
    None,
    "",
    "7",
    " +7 ",
    "-0.9",
    "12.",
    ".5",
    "1e3",
    "2147483648",
    "7s",
    "NaN",
    "٧",
]
SNAPSHOT_TIMES = [
    "2024-11-03T01:30",
    "2024-12-31T23:30",
    "2025-01-01",
    "2025-02-01",
    "2025-03-09T02:30",
]


def generate_edge_case_tables(seed=1):
    """Return the generated rows for each table, keyed by table name."""
    rng = Random(seed)
    objects = _generate_lake_objects(rng)
    return {
        "customers": [
            _generate_customer(rng, customer_id) for customer_id in CUSTOMER_IDS
        ],
        "cdr_records": _calls(rng),
        "cdr_legacy": _generate_legacy_calls(rng),
        "lake_objects": objects,
        "lake_cdr": _generate_lake_calls(rng, [key for key, _, _ in objects]),
        "lake_customers": _generate_snapshots(rng),
        "metric_samples": _generate_samples(rng),
    }


def _random_time(rng):
    return (
        None
        if rng.random() < 0.08
        else at(rng.choice(BOUNDARY_TIMES)) + rng.choice(OFFSETS)
    )


def _format_timestamps(row):
    timestamps = {
        name: value for name, value in row.items() if isinstance(value, datetime)
    }
    return row | {name: f"{ts:%Y-%m-%d %H:%M:%S}" for name, ts in timestamps.items()}


def _generate_customer(rng, customer_id):
    return {
        "customer_id": customer_id,
        "name": rng.choice([None, "", ' Ann, "A" ']),
        "phone_number": rng.choice(PHONE_NUMBERS),
        "plan_type": rng.choice(PLANS),
        "registration_date": _random_time(rng),
        "status": rng.choice(STATUSES),
    }


def _generate_call(rng):
    start = _random_time(rng)
    random_customer_id = rng.choice(CUSTOMER_IDS[2:] + UNMATCHED_CUSTOMER_IDS)

    def offset_time():
        return (
            start + rng.choice(CALL_INTERVALS)
            if start and rng.random() < 0.9
            else _random_time(rng)
        )

    return {
        "customer_id": rng.choice(
            [SKEWED_CUSTOMER_ID, random_customer_id, random_customer_id]
        ),
        "call_start_time": start,
        "call_end_time": offset_time(),
        "duration_seconds": rng.choice(DURATIONS),
        "call_type": rng.choice(CALL_TYPES),
        "service_type": rng.choice(SERVICES),
        "cost": rng.choice(COSTS),
        "destination_number": rng.choice(PHONE_NUMBERS),
        "created_at": rng.choice([None, offset_time(), offset_time(), offset_time()]),
    }


def _calls(rng):
    calls = [_generate_call(rng) for _ in range(450)]
    duplicates = [
        call | {"created_at": _random_time(rng)}
        for call in rng.choices(calls[:20], k=50)
    ]
    return with_call_ids(rng.sample(calls + duplicates, 500))


def _generate_legacy_calls(rng):
    value_pools = {
        "cdr_id": [None, "1", " 2", "n/a"],
        "customer_id": UNMATCHED_CUSTOMER_IDS,
        "call_start_time": LEGACY_TIMES,
        "call_end_time": LEGACY_TIMES,
        "duration_seconds": LEGACY_NUMBERS,
        "call_type": CALL_TYPES,
        "service_type": SERVICES,
        "cost": LEGACY_NUMBERS,
        "created_at": LEGACY_TIMES,
        "remark": [None, "two\nlines"],
    }
    rows = [
        {name: rng.choice(pool) for name, pool in value_pools.items()}
        for _ in range(90)
    ]
    return rows + rows[:10]


def _generate_lake_objects(rng):
    runs = [
        f"cdr-data/2024/11/0{day}/run_{n}" for day, n in product((1, 2, 3), (1, 10, 2))
    ]
    runs += [
        "customer-data/2024/11/01/run_1",
        "cdr-data-copy/2024/11/09/run_9",
        "cdr-data/loose",
    ]
    files = [
        "a.parquet",
        "b.parquet",
        "_SUCCESS",
        "c.PARQUET",
        "_temporary/0/a.parquet",
    ]
    outputs = ["churn_risk", "summary", "customer_usage", "customer_usage/old", "notes"]
    reports = [
        f"cdr-report-csv/{run}/{output}" for run, output in product("123", outputs)
    ]
    keys = [*product(runs, files), *product(reports, ["p.csv", "p.json", "_SUCCESS"])]
    keys = ["/".join(key) for key in keys if rng.random() < 0.8]
    keys += ["top.parquet", "cdr-report-csv/readme", "cdr-report-csv/4/"]
    return [
        (key, at(rng.choice(BOUNDARY_TIMES[:4])), rng.choice([0, 10, 2**40]))
        for key in keys
    ]


def _generate_lake_calls(rng, object_keys):
    files = [
        key
        for key in object_keys
        if key.startswith("cdr-data/") and key.endswith(".parquet")
    ]
    rows = []
    for file in [*files, "cdr-data/2024/11/01/run_1/unlisted.parquet"]:
        for cdr_id in ["again", *rng.sample(range(480, 560), 20)]:
            cost = rng.choice([None, 0.25, 0.25, -1.1])
            row = _format_timestamps(_generate_call(rng)) | {
                "cdr_id": str(cdr_id),
                "cost": cost,
            }
            if rng.random() < 0.1:
                row["call_start_time"] = rng.choice(
                    ["2025-02-30 00:00:00", "2025-02-02", "?"]
                )
            rows.append(row | {"object_key": file})
    return rows


def _generate_snapshots(rng):
    rows = []
    for customer_id in [*CUSTOMER_IDS[3:], "gone"]:
        base_row = _format_timestamps(_generate_customer(rng, customer_id))
        for snapshot_at in rng.sample(SNAPSHOT_TIMES, rng.choice([3, 4, 5])):
            overrides = rng.choice([{}, {}, {"plan_type": rng.choice(PLANS)}])
            rows.append(base_row | overrides | {"snapshot_at": snapshot_at})
    return rows


def _generate_series():
    """Yield (metric, labels) for each series, including near misses for each selector."""
    pods = [{"namespace": "a", "pod": "x-driver"}, {"namespace": "a", "pod": "Driver"}]
    pods += [{"pod": "driver-2"}, {"namespace": "", "pod": "y-driver"}]
    containers = [f"spark-kubernetes-{role}" for role in (*app.ROLES, "driver-proxy")]
    requests = [
        {"container": c, "resource": r} for c, r in product(containers, app.RESOURCES)
    ]
    apps = [
        {"app_namespace": "a", "app_id": "1"},
        {"app_id": "2"},
        {"app_id": "2", "node": "n"},
    ]
    operators = [{"endpoint": "metrics", "pod": pod} for pod in ("p", "q")] + [
        {"endpoint": "web"}
    ]
    queues = [{"controller": name, "name": name} for name in op.QUEUES]
    queues.append({"controller": op.QUEUES[0], "name": op.QUEUES[1]})
    bucket_bounds = ["0.1", "1", "1.0", "+Inf", "junk"]

    def label_variants(name, *values):
        return [{name: value} for value in values]

    families = [
        ([app.POD_INFO, app.RESIDENT_MEMORY, "other_total"], pods),
        (
            [app.POD_LABELS],
            pods,
            label_variants("label_spark_role", *app.ROLES, "sidecar"),
        ),
        ([app.RESOURCE_REQUESTS], pods, requests),
        (
            [app.JVM_MAX, app.JVM_USED, app.JVM_COMMITTED],
            pods,
            label_variants("area", "heap", "nonheap"),
        ),
        ([app.JVM_POOL_USED], pods, label_variants("pool", "PS Eden", "G1 PS")),
        (
            [app.EXECUTOR_HEAP_MAX, app.EXECUTOR_HEAP_USED],
            apps,
            [{}, {"executor_id": "1"}],
        ),
        (
            [app.SCHEDULER_MESSAGES, app.EVENTS_POSTED, app.STATUS_QUEUE_SIZE],
            [*apps, {}],
        ),
        ([op.JOBS_SUBMITTED, op.JOBS_RUNNING, op.JOBS_SUCCEEDED], operators),
        (
            [op.EXECUTORS_FAILED, op.EXECUTORS_RUNNING, op.EXECUTORS_SUCCEEDED],
            operators,
        ),
        (
            [op.SUCCESS_SECONDS, op.SUCCESS_DURATION_COUNT, op.FAILURE_SECONDS],
            operators,
        ),
        ([op.QUEUE_ADDS, op.QUEUE_RETRIES, op.QUEUE_DEPTH], operators, [*queues, {}]),
        ([op.QUEUE_UNFINISHED, op.QUEUE_LONGEST_RUNNING], operators, queues),
        (
            [op.QUEUE_WAIT_BUCKETS, op.QUEUE_WORK_BUCKETS],
            operators,
            queues,
            label_variants("le", *bucket_bounds),
        ),
    ]
    for family in families:
        for metric, *label_sets in product(*family):
            yield metric, [
                label for label_set in label_sets for label in label_set.items()
            ]


def _generate_samples(rng):
    base_times = [
        at("2025-03-09T03:00") + timedelta(minutes=m) for m in (-20, -6, -1, 0, 4, 9)
    ]
    offsets = [timedelta(), timedelta(), TICK, -TICK, timedelta(seconds=30)]
    values = [
        None,
        math.nan,
        math.inf,
        -math.inf,
        0.0,
        0.0,
        3.5,
        79.0,
        80.0,
        80.0,
        81.0,
        95.0,
    ]
    rows = []
    for metric, labels in _generate_series():
        for _ in range(rng.choice([1, 8, 20])):
            raw_labels = labels + rng.choice([[], [("zone", None)]])
            ts = rng.choice(base_times) + rng.choice(offsets)
            rows.append(
                (
                    ts,
                    metric,
                    rng.sample(raw_labels, len(raw_labels)),
                    rng.choice(values),
                )
            )
    return rng.sample(rows, len(rows))
