"""Tests for configuration files, resumable runs and the CLI."""

import json
import shutil
from dataclasses import replace
from pathlib import Path

import pytest

from doorstep.cli import main
from doorstep.jobs import extraction
from doorstep.jobs.config import DIR_FIELDS, RERUN, JobConfig, load_config, save_config
from doorstep.jobs.staged import StagedRun
from doorstep.rules import FeatureRules
from doorstep.sources import layouts
from doorstep.sources.inputs import read_tables
from doorstep.sources.tables import read_table, save_table, save_tables
from tests.builders import make_job_config

EXAMPLE_CONFIG_PATHS = sorted((Path(__file__).parents[1] / "examples").glob("*.yaml"))


@pytest.fixture
def config(spark, small_dir, tmp_path) -> JobConfig:
    """Return a config with two fast tasks, where the second reads the output of the first."""
    return make_job_config(
        spark, small_dir, tmp_path, job="forest_training", tasks=["extract", "export"]
    )


def finished_in(spark, config: JobConfig, **start_options) -> list[int | None]:
    return [
        row.finished_in
        for row in StagedRun(spark, config).start(**start_options).collect()
    ]


@pytest.mark.parametrize(
    "fault, message",
    [
        ({"output_dir": ""}, "lacks output_dir"),
        ({"mode": "append"}, "unknown mode"),
        ({"metric": "recall"}, "unknown selection metric"),
        ({"candidates": ["svm"]}, "unknown classifier"),
        ({"candidates": []}, "at least one"),
        ({"grids": {"gbt": {"num_trees": [5]}}}, "no setting num_trees"),
        ({"grids": {"gbt": {"max_depth": 5}}}, "list of values"),
        ({"settings": {"gbt": {"depth": 5}}}, "no setting depth"),
        ({"settings": {"gbt": {"max_depth": 5}}, "tune": True}, "from the grids"),
        ({"folds": 1}, "at least 2 folds"),
        ({"rates": {"indoor": 2}}, "share from 0 to 1"),
        ({"tuning": True}, "unknown settings: tuning"),
        ({"rules": {"timezone": "UTC"}}, "unknown settings: timezone"),
    ],
)
def test_invalid_config_is_rejected(fault, message):
    with pytest.raises(ValueError, match=message):
        JobConfig.from_mapping({name: name for name in DIR_FIELDS} | fault)


@pytest.mark.parametrize(
    "name, text",
    [("empty.yaml", ""), ("broken.yaml", "job: [scoring"), ("broken.json", "{")],
)
def test_malformed_config_error_includes_file_name(spark, tmp_path, name, text):
    (tmp_path / name).write_text(text)
    with pytest.raises(ValueError, match=name):
        load_config(spark, str(tmp_path / name))


def test_config_round_trips(spark, config, tmp_path):
    custom_config = replace(
        config,
        candidates=["gbt"],
        grids={"gbt": {"max_depth": [2]}},
        rules=FeatureRules(zone="UTC"),
    )
    save_config(spark, custom_config, str(tmp_path / "job.json"))
    assert load_config(spark, str(tmp_path / "job.json")) == custom_config


@pytest.mark.parametrize("path", EXAMPLE_CONFIG_PATHS, ids=lambda path: path.stem)
def test_example_configs_are_valid(spark, path):
    assert StagedRun(spark, load_config(spark, str(path))).names


@pytest.mark.parametrize(
    "fault, error, message",
    [
        ({"job": "cleaning"}, ValueError, "unknown job"),
        ({"tasks": ["extract", "polish"]}, ValueError, "unknown tasks: polish"),
        ({"tasks": ["export", "extract"]}, ValueError, "in the order"),
        ({"tasks": ["export"]}, FileNotFoundError, "training_set"),
        ({"job": "scoring", "tasks": []}, FileNotFoundError, "published"),
    ],
)
def test_validation_fails_before_any_task_runs(spark, config, fault, error, message):
    with pytest.raises(error, match=message):
        StagedRun(spark, replace(config, **fault)).start()
    assert not Path(config.output_dir).exists()


def test_restart_reruns_only_interrupted_task_and_overwrites_its_output(
    spark, config, monkeypatch
):
    def fail_after_partial_write(spark, config):
        save_table(spark.range(3), config.output_dir, extraction.TRAINING_EXPORT)
        raise InterruptedError

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(extraction, "export_training_table", fail_after_partial_write)
        StagedRun(spark, config).start()
    with pytest.raises(ValueError, match="stopped before it finished"):
        StagedRun(spark, replace(config, tasks=["train"])).start()

    assert (
        finished_in(spark.newSession(), config) == finished_in(spark, config) == [1, 2]
    )
    table_names = (extraction.TRAINING_SET, extraction.TRAINING_EXPORT)
    counts = (
        read_table(spark, config.output_dir, name).count() for name in table_names
    )
    assert len(set(counts)) == 1


def test_tasks_rerun_on_request_or_when_config_or_inputs_change(
    spark, config, tmp_path
):
    tables = read_tables(spark, config.input_dir, layouts.LABELLED_TABLES)
    config = replace(config, input_dir=str(tmp_path / "inputs"))
    save_tables(tables, config.input_dir)
    assert finished_in(spark, config) == [1, 1]
    assert finished_in(spark, replace(config, mode=RERUN), only="extract") == [2, None]
    save_table(tables["env_outdoor"], config.input_dir, "env_outdoor", mode="append")
    assert finished_in(spark, config) == [3, 3]
    assert finished_in(spark, replace(config, seed=1), stop_after="extract") == [
        4,
        None,
    ]


def test_modified_or_missing_output_is_recomputed(spark, config, tmp_path):
    assert finished_in(spark, config) == [1, 1]
    save_table(spark.range(0), config.output_dir, extraction.TRAINING_EXPORT)
    assert finished_in(spark, config) == [1, 2]
    assert not read_table(
        spark, config.output_dir, extraction.TRAINING_EXPORT
    ).isEmpty()
    shutil.rmtree(tmp_path / "output" / f"{extraction.NULL_REPORT}.parquet")
    assert finished_in(spark, config) == [1, 3]


def test_cli_schemas_run_and_status_commands(spark, small_dir, tmp_path, capsys):
    path = tmp_path / "job.json"
    folders = {name: str(tmp_path / name) for name in DIR_FIELDS}
    path.write_text(json.dumps(folders | {"input_dir": small_dir, "job": "training"}))
    with pytest.raises(SystemExit, match="1"):
        main(["run", str(path)])
    assert "missing inputs" in capsys.readouterr().err

    main(["schemas", str(path)])
    main(["run", str(path), "--only", "extract"])
    run_output = capsys.readouterr().out
    main(["status", str(path)])
    assert capsys.readouterr().out == run_output
    assert (
        "|extract  |1    |1  " in run_output and "|transform|2    |NULL" in run_output
    )
