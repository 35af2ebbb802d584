"""Charts and dashboards computed from the metrics that Spark jobs and their operator expose."""
