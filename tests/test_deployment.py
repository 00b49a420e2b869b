"""Tests for settings, Spark session configuration, scratch storage and the CLI."""

from pathlib import Path

import pytest

from orderlake import AllowedValues, Lakehouse, Paths, Settings
from orderlake.cli import main
from orderlake.session import tuned
from orderlake.settings import read_settings
from orderlake.sources import scratch
from tests.support import values

PATHS_TOML_TEMPLATE = '[paths]\nlanding = "{0}/landing"\ntables = "{0}/tables"\ncheckpoints = "{0}/checkpoints"\n'


def write_settings_file(directory, extra_toml=""):
    settings_path = directory / "orderlake.toml"
    settings_path.write_text(extra_toml + PATHS_TOML_TEMPLATE.format(directory))
    return settings_path


@pytest.fixture
def restored_options(spark):
    original_conf = spark.conf.getAll
    yield
    for option in spark.conf.getAll.keys() - original_conf.keys():
        spark.conf.unset(option)


def test_example_settings_file_matches_defaults():
    paths, settings = read_settings(
        Path(__file__).parents[1] / "orderlake.example.toml"
    )
    assert (paths, settings) == (Paths.under("data"), Settings())


def test_settings_override_only_specified_keys(tmp_path):
    _, settings = read_settings(
        write_settings_file(
            tmp_path, 'time_zone = "Europe/Berlin"\n[allowed]\ncurrency = ["GBP"]\n'
        )
    )
    assert settings == Settings(AllowedValues(currency=("GBP",)), "Europe/Berlin")


@pytest.mark.parametrize(
    "mistake",
    [
        'timezone = "UTC"',
        'time_zone = "Mars/Olympus"',
        '[allowed]\nstatus = "paid"',
        "[streaming]\nwindow_minutes = 0",
    ],
)
def test_invalid_settings_raise_value_error(tmp_path, mistake):
    with pytest.raises(ValueError):
        read_settings(write_settings_file(tmp_path, f"{mistake}\n"))


def test_tuning_preserves_explicit_options_and_restores_session_conf(
    spark, restored_options
):
    spark.conf.set("spark.sql.parquet.outputTimestampType", "INT96")
    original_conf = spark.conf.getAll
    with tuned(spark):
        assert spark.conf.getAll.items() > original_conf.items()
    assert spark.conf.getAll == original_conf


def test_scratch_tables_are_stored_under_scratch_root(spark):
    assert Lakehouse.scratch(spark).paths.tables.startswith(
        scratch.get_scratch_root(spark)
    )


def test_scratch_root_requires_shared_directory_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(scratch, "runs_on_one_machine", lambda _: False)
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_root(spark)


def test_cli_runs_batch_and_streaming_pipelines(
    spark, tmp_path, capsys, restored_options
):
    settings_path = write_settings_file(
        tmp_path, "[streaming]\ntrigger_seconds = 0.2\n"
    )
    for command in (
        "seed",
        "refresh",
        "compact silver/orders",
        "seed --live --events 40",
        "stream --until-idle",
    ):
        main(["--settings", str(settings_path), *command.split()])
    main(["--settings", str(settings_path), "show", "gold/daily_sales"])

    lake = Lakehouse(spark, *read_settings(settings_path))
    assert (lake.silver.read().count(), lake.stream_bronze.read().count()) == (108, 40)
    stdout = capsys.readouterr().out
    assert "stopped: caught_up" in stdout and "avg_order_value" in stdout


def test_cli_verify_fails_when_layers_are_inconsistent(
    spark, tmp_path, capsys, restored_options
):
    def run_cli(*commands):
        for command in commands:
            main(["--settings", str(write_settings_file(tmp_path)), *command.split()])

    run_cli(
        "seed --events 40",
        "refresh",
        "verify",
        "seed --events 40 --first-event 41",
        "refresh --layers bronze",
    )
    with pytest.raises(SystemExit, match="disagree"):
        run_cli("verify")
    assert "silver_events: 36 of 72 wrong" in capsys.readouterr().out


def test_cli_erases_customers_and_rolls_back_load(spark, tmp_path, restored_options):
    settings_path = str(write_settings_file(tmp_path))
    requests_path = str(tmp_path / "requests")
    lake = Lakehouse(spark, *read_settings(settings_path))
    for command in ("seed", "refresh"):
        main(["--settings", settings_path, command])
    lake.bronze.read().select("customer_id").write.parquet(requests_path)
    main(["--settings", settings_path, "erase", requests_path])
    assert set(values(lake.customer_ltv.read(), "customer_id")) == {"CU-ERASED"}

    main(
        [
            "--settings",
            settings_path,
            "rollback",
            str(values(lake.bronze.read(), "ingest_ts")[0].date()),
        ]
    )
    assert lake.bronze.read().isEmpty() and lake.daily_sales.read().isEmpty()


def test_cli_runs_query_against_archive(
    spark, tmp_path, sample_archive, restored_options
):
    main(
        [
            "query",
            "audits.bronze_column_profile",
            sample_archive,
            "--output",
            str(tmp_path / "profile"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "profile")).count() == 8
