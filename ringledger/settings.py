"""Job settings, built in code or read from environment variables.

Unset and empty variables both fall back to the default.
"""

import re
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import UTC, datetime, timedelta
from typing import Self

from ringledger.functions.times import TimeRange

Env = Mapping[str, str]

EXTRACT_MODES = ("incremental", "full")
RUN_ID_FORMAT = "%Y%m%d_%H%M%S"
DEFAULT_BUCKET = "telecom-cdr-data"
# Values that enable a boolean flag (case-insensitive); any other value disables it.
TRUTHY_VALUES = ("1", "true", "yes", "y", "on")


class SettingsError(ValueError):
    """Raised when a setting has an invalid value."""


def get_env_bool(env: Env, name: str) -> bool:
    return env.get(name, "").strip().lower() in TRUTHY_VALUES


def get_env_int(env: Env, name: str, default: int) -> int:
    try:
        return int(env.get(name) or default)
    except ValueError:
        raise SettingsError(
            f"{name} must be a whole number, not {env[name]!r}"
        ) from None


def kwargs_from_env(env: Env, **env_vars: str) -> dict[str, str]:
    """Build kwargs from ``argument=ENV_VAR`` pairs, skipping unset or empty variables."""
    return {argument: env[name] for argument, name in env_vars.items() if env.get(name)}


@dataclass(frozen=True)
class ObjectStore:
    """Connection settings for an S3-compatible bucket. Unset values use the cluster's config."""

    bucket: str = DEFAULT_BUCKET
    endpoint: str | None = None
    access_key: str | None = field(default=None, repr=False)
    secret_key: str | None = field(default=None, repr=False)
    ssl: bool = False

    @classmethod
    def from_env(cls, env: Env) -> Self:
        kwargs = kwargs_from_env(
            env, access_key="AWS_ACCESS_KEY_ID", secret_key="AWS_SECRET_ACCESS_KEY"
        )
        kwargs |= kwargs_from_env(
            env, access_key="S3_ACCESS_KEY", secret_key="S3_SECRET_KEY"
        )
        kwargs |= kwargs_from_env(env, bucket="S3_BUCKET", endpoint="S3_ENDPOINT")
        return cls(**kwargs, ssl=get_env_bool(env, "S3_SSL_ENABLED"))

    def hadoop_options(self) -> dict[str, str]:
        """Return S3A options scoped to this bucket, so other buckets are unaffected."""
        options = {}
        if self.endpoint:
            scheme, _, host = self.endpoint.rpartition("://")
            options["endpoint"] = host
            options["connection.ssl.enabled"] = str(
                self.ssl or scheme == "https"
            ).lower()
            options["path.style.access"] = "true"
        if self.access_key and self.secret_key:
            options["access.key"] = self.access_key
            options["secret.key"] = self.secret_key
        return {
            f"fs.s3a.bucket.{self.bucket}.{name}": value
            for name, value in options.items()
        }


@dataclass(frozen=True)
class LakeLayout:
    """The data lake's root path and the dataset prefixes under it."""

    root: str
    cdr_prefix: str = "cdr-data"
    customer_prefix: str = "customer-data"
    report_prefix: str = "cdr-report-csv"
    manifest_prefix: str = "run-manifests"
    window_prefix: str = "run-windows"
    workspace_prefix: str = "workspace"
    mark_prefix: str = "extract-marks"
    merged_prefix: str = "merged-calls"
    validation_prefix: str = "validated-calls"

    @classmethod
    def from_env(cls, env: Env) -> Self:
        prefixes = kwargs_from_env(
            env,
            cdr_prefix="CDR_PREFIX",
            customer_prefix="CUSTOMER_PREFIX",
            report_prefix="CDR_REPORT_PREFIX",
            manifest_prefix="MANIFEST_PREFIX",
        )
        root = env.get("LAKE_ROOT") or f"s3a://{ObjectStore.from_env(env).bucket}"
        return cls(
            root, **{name: prefix.strip("/") for name, prefix in prefixes.items()}
        )

    def path(self, key: str) -> str:
        return f"{self.root.rstrip('/')}/{key}"


@dataclass(frozen=True)
class Run:
    """A single job run: its logical time in UTC and the ID that names its output."""

    clock: datetime
    id: str

    def __post_init__(self) -> None:
        # The ID names a directory that gets overwritten, so guard against path traversal.
        if not re.fullmatch(r"[^\W_][\w.+-]*", self.id):
            raise SettingsError(
                f"A run id must be a plain folder name, not {self.id!r}"
            )

    @classmethod
    def at(cls, clock: datetime | None = None, run_id: str | None = None) -> Self:
        """Create a run at ``clock`` (default: now). The ID defaults to the formatted timestamp."""
        clock = clock or datetime.now(UTC)
        if clock.tzinfo:
            clock = clock.astimezone(UTC)
        clock = clock.replace(microsecond=0, tzinfo=None)
        return cls(clock, run_id or clock.strftime(RUN_ID_FORMAT))

    @classmethod
    def from_env(cls, env: Env) -> Self:
        raw_clock = env.get("RUN_CLOCK")
        try:
            clock = datetime.fromisoformat(raw_clock) if raw_clock else None
        except ValueError:
            raise SettingsError(
                f"RUN_CLOCK must be an ISO 8601 time, not {raw_clock!r}"
            ) from None
        return cls.at(clock, env.get("RUN_ID"))


@dataclass(frozen=True)
class ExtractSettings:
    lake: LakeLayout
    run: Run = field(default_factory=Run.at)
    mode: str = "incremental"
    hours: int = 1
    single_file: bool = False

    def __post_init__(self) -> None:
        if self.mode not in EXTRACT_MODES:
            raise SettingsError(
                f"The extract mode is one of {EXTRACT_MODES}, not {self.mode!r}"
            )
        if self.mode == "incremental" and self.hours < 1:
            raise SettingsError(
                f"An incremental extract covers at least 1 hour, not {self.hours}"
            )

    @classmethod
    def from_env(cls, env: Env) -> Self:
        return cls(
            lake=LakeLayout.from_env(env),
            run=Run.from_env(env),
            mode=(env.get("EXTRACT_MODE") or cls.mode).strip().lower(),
            hours=get_env_int(env, "INCREMENTAL_HOURS", cls.hours),
            single_file=get_env_bool(env, "SINGLE_FILE_OUTPUT"),
        )

    @property
    def window(self) -> TimeRange:
        """The range of call start times to extract; a full run records an empty one at run time."""
        lookback = timedelta(hours=self.hours if self.mode == "incremental" else 0)
        return TimeRange(self.run.clock - lookback, self.run.clock)


@dataclass(frozen=True)
class AnalyticsSettings:
    lake: LakeLayout
    run: Run = field(default_factory=Run.at)
    single_file: bool = False

    @classmethod
    def from_env(cls, env: Env) -> Self:
        return cls(
            LakeLayout.from_env(env),
            Run.from_env(env),
            get_env_bool(env, "SINGLE_FILE_OUTPUT"),
        )
