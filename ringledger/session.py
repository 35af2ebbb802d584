"""Spark session setup for the library's jobs."""

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager

from pyspark import inheritable_thread_target
from pyspark.errors import PySparkRuntimeError
from pyspark.sql import SparkSession

from ringledger.settings import Env, ObjectStore, get_env_bool

# These defaults do not affect results; a caller-provided session produces the same output.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.ui.enabled": "false",
    # Recording the Python call site of each column expression costs more than building it.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Jobs that write many reports exceed the default codegen cache size of 100 classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def session_builder(app_name: str) -> SparkSession.Builder:
    """Return a session builder with the library defaults; the caller sets master and resources."""
    return SparkSession.builder.appName(app_name).config(map=SESSION_DEFAULTS)


@contextmanager
def job_session(
    job_name: str, spark: SparkSession | None, env: Env
) -> Iterator[SparkSession]:
    """Yield a session configured to access the bucket specified in ``env``.

    A provided or already active session is left running. Otherwise one is created and then
    stopped on exit.
    """
    with ExitStack() as stack:
        session = spark or _get_active_session()
        if session is None:
            builder = session_builder(f"ringledger-{job_name}").config(
                "spark.ui.enabled", get_env_bool(env, "SHOW_UI")
            )
            session = stack.enter_context(builder.getOrCreate())
        configure_object_store(session, ObjectStore.from_env(env))
        yield session


def configure_object_store(spark: SparkSession, store: ObjectStore) -> None:
    """Set a bucket's S3A options. Call this before the session first accesses that bucket."""
    for name, value in store.hadoop_options().items():
        spark.conf.set(name, value)


def run_concurrently[T](
    spark: SparkSession, actions: Iterable[Callable[[], T]], max_workers: int = 8
) -> list[T]:
    """Run independent actions in a thread pool so that small stages share the cluster."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def _get_active_session() -> SparkSession | None:
    try:
        return SparkSession.active()
    except PySparkRuntimeError:
        return None
