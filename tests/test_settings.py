from datetime import UTC, datetime, timedelta

import pytest

from ringledger.settings import (
    ExtractSettings,
    LakeLayout,
    ObjectStore,
    Run,
    SettingsError,
)
from tests.support import at

# All keys, passwords and hosts in this file are dummy test values.
KEYS = {"S3_ACCESS_KEY": "made-up-id", "S3_SECRET_KEY": "made-up-secret"}


def test_empty_env_vars_fall_back_to_defaults():
    env_vars = [
        "EXTRACT_MODE",
        "INCREMENTAL_HOURS",
        "RUN_ID",
        "CDR_PREFIX",
        "SINGLE_FILE_OUTPUT",
    ]
    settings = ExtractSettings.from_env(dict.fromkeys(env_vars, ""))
    assert (settings.mode, settings.hours, settings.single_file) == (
        "incremental",
        1,
        False,
    )
    assert (
        settings.lake.path(settings.lake.cdr_prefix)
        == "s3a://telecom-cdr-data/cdr-data"
    )
    run_id_timestamp = datetime.strptime(settings.run.id, "%Y%m%d_%H%M%S").replace(
        tzinfo=UTC
    )
    assert abs(datetime.now(UTC) - run_id_timestamp) < timedelta(minutes=1)


def test_extract_mode_ignores_case_and_surrounding_whitespace():
    assert ExtractSettings.from_env({"EXTRACT_MODE": " Full\n"}).mode == "full"


@pytest.mark.parametrize(
    ("word", "on"), [("1", True), (" YES ", True), ("y", True), ("no", False)]
)
def test_parses_boolean_flags(word, on):
    assert ExtractSettings.from_env({"SINGLE_FILE_OUTPUT": word}).single_file is on


@pytest.mark.parametrize(
    ("name", "value"),
    [
        ("EXTRACT_MODE", "daily"),
        ("INCREMENTAL_HOURS", "0"),
        ("INCREMENTAL_HOURS", "two"),
        ("RUN_CLOCK", "noon"),
        ("RUN_ID", ".."),
        ("RUN_ID", "a/../.."),
        ("RUN_ID", "*"),
    ],
)
def test_invalid_values_are_rejected(name, value):
    with pytest.raises(SettingsError):
        ExtractSettings.from_env({name: value})


def test_run_clock_is_converted_to_utc_and_truncated_to_seconds():
    run = Run.from_env({"RUN_CLOCK": "2025-01-01T01:30:07.9+02:00"})
    assert run == Run(at("2024-12-31 23:30:07"), "20241231_233007")


def test_lake_root_and_prefixes_are_configurable():
    lake = LakeLayout.from_env(
        {"LAKE_ROOT": "hdfs:///lake/", "CDR_PREFIX": "/raw/calls/"}
    )
    assert lake.path(lake.cdr_prefix) == "hdfs:///lake/raw/calls"


def test_object_store_options_are_scoped_to_bucket():
    env = {"S3_BUCKET": "b", "S3_ENDPOINT": "https://store.invalid:9000", **KEYS}
    assert ObjectStore.from_env(
        env | {"AWS_ACCESS_KEY_ID": "overruled"}
    ).hadoop_options() == {
        "fs.s3a.bucket.b.endpoint": "store.invalid:9000",
        "fs.s3a.bucket.b.connection.ssl.enabled": "true",
        "fs.s3a.bucket.b.path.style.access": "true",
        "fs.s3a.bucket.b.access.key": "made-up-id",
        "fs.s3a.bucket.b.secret.key": "made-up-secret",
    }


def test_unconfigured_object_store_uses_cluster_defaults():
    assert ObjectStore.from_env({}).hadoop_options() == {}
