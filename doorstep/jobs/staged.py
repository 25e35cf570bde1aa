"""Run a job as resumable tasks that exchange data through saved tables and models.

Tasks share no in-memory state, so an external scheduler can submit each as a separate application.
Each task writes a checkpoint to ``<output_dir>/progress`` once its output is complete.
"""

import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict
from functools import partial
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession

from doorstep.jobs import comparison, extraction, features, scoring, training, vectors
from doorstep.jobs.config import RESUME, JobConfig, load_config
from doorstep.ml.classifiers import GBT, RANDOM_FOREST
from doorstep.ml.forests import FOREST_TABLE
from doorstep.ml.networks import NETWORK_TABLE
from doorstep.sources import files, layouts
from doorstep.sources.schemas import schema_path
from doorstep.sources.tables import create_small_dataframe, table_path

log = logging.getLogger(__name__)

TaskMetrics = dict[str, Any]

# Settings that do not affect a task's output.
_RUN_SETTINGS = ("tasks", "mode", "parallelism")


class Task(NamedTuple):
    """A step of a job, with its input and output paths."""

    run: Callable[[SparkSession, JobConfig], TaskMetrics]
    reads: Sequence[str]
    writes: Sequence[str]
    by_default: bool = True


def _wrap_table_job(
    job: Callable[[SparkSession, JobConfig], DataFrame],
) -> Callable[[SparkSession, JobConfig], TaskMetrics]:
    return lambda spark, config: {"n_rows": job(spark, config).count()}


def _wrap_fit_job(
    job: Callable[[SparkSession, JobConfig], int],
) -> Callable[[SparkSession, JobConfig], TaskMetrics]:
    return lambda spark, config: {"n_rows": job(spark, config)}


def _evaluate(spark: SparkSession, config: JobConfig) -> TaskMetrics:
    published = training.evaluate_and_publish(spark, config).filter("published").first()
    return {"n_rows": published.n_test, "auc_hard": published.auc_hard}


def get_available_jobs(config: JobConfig) -> dict[str, dict[str, Task]]:
    """Return the tasks of every job, in dependency order."""
    input_path = partial(table_path, config.input_dir)
    output_path = partial(table_path, config.output_dir)
    telemetry_paths = list(map(input_path, layouts.TELEMETRY))
    labelled_paths = list(map(input_path, layouts.LABELLED_TABLES))
    measurements_path = output_path(extraction.MEASUREMENTS)
    features_path = output_path(features.MEASUREMENT_FEATURES)
    training_set_path = output_path(extraction.TRAINING_SET)
    encoded_path = output_path(features.TRAINING_FEATURES)
    export_path = output_path(extraction.TRAINING_EXPORT)
    forest_dir = training.distinct_forest_folder(config)
    candidate_dirs = list(map(config.candidate_model, config.candidates))
    encoder_dir = features.get_encoder_dir(config, features.TRAINING_FEATURES)

    def make_table_task(job: Callable, inputs: list[str], *tables: str) -> Task:
        return Task(_wrap_table_job(job), inputs, list(map(output_path, tables)))

    def make_extract_task(job: Callable, inputs: list[str], table: str) -> Task:
        return make_table_task(
            job, [*inputs, schema_path(config.schema_dir, table)], table
        )

    def make_train_task(name: str) -> Task:
        fit = _wrap_fit_job(partial(training.train_candidate, name=name))
        return Task(
            fit,
            [encoded_path, encoder_dir],
            [config.candidate_model(name)],
            by_default=False,
        )

    telemetry_tasks = {
        "extract": make_extract_task(
            extraction.save_measurements, telemetry_paths, extraction.MEASUREMENTS
        ),
        "transform": Task(
            _wrap_table_job(features.save_measurement_features),
            [measurements_path],
            [features_path],
        ),
    }
    labelled_tasks = {
        "extract": make_extract_task(
            extraction.save_training_set, labelled_paths, extraction.TRAINING_SET
        )
    }
    labelled_vectors_path = output_path(features.LABELLED_FEATURES)
    telemetry_vectors_path = output_path(features.SCORING_FEATURES)
    classifier_dir = vectors.get_classifier_dir(config)
    forest_table_path = input_path(FOREST_TABLE)
    return {
        "scoring": {
            **telemetry_tasks,
            "predict": make_table_task(
                scoring.save_predictions,
                [features_path, config.published_model],
                scoring.PREDICTIONS,
            ),
        },
        "training": {
            **labelled_tasks,
            "transform": Task(
                _wrap_table_job(features.save_training_features),
                [training_set_path],
                [encoded_path, encoder_dir],
            ),
            "train": Task(
                _wrap_fit_job(training.train_candidates),
                [encoded_path, encoder_dir],
                candidate_dirs,
            ),
            "train_gbt": make_train_task(GBT),
            "train_random_forest": make_train_task(RANDOM_FOREST),
            "evaluate": Task(
                _evaluate,
                [encoded_path, *candidate_dirs],
                [config.published_model, output_path(training.EVALUATION)],
            ),
        },
        "vector_scoring": {
            "encode_labelled": Task(
                _wrap_table_job(vectors.encode_labelled),
                labelled_paths,
                [labelled_vectors_path],
            ),
            "encode_telemetry": Task(
                _wrap_table_job(vectors.encode_telemetry),
                [*telemetry_paths, labelled_vectors_path],
                [telemetry_vectors_path],
            ),
            "train": Task(
                _wrap_fit_job(vectors.train_on_vectors),
                [labelled_vectors_path],
                [classifier_dir],
            ),
            "predict": make_table_task(
                vectors.score_vectors,
                [telemetry_vectors_path, classifier_dir],
                vectors.VECTOR_PREDICTIONS,
            ),
        },
        "forest_training": {
            **labelled_tasks,
            "export": make_table_task(
                extraction.export_training_table,
                [training_set_path],
                *extraction.EXPORT_TABLES,
            ),
            "train": Task(
                _wrap_table_job(training.train_distinct_forest),
                [export_path],
                [forest_dir, *map(output_path, training.FOREST_REPORTS)],
            ),
        },
        "forest_scoring": {
            **telemetry_tasks,
            "count": make_table_task(
                scoring.classify_combinations,
                [features_path, forest_dir],
                scoring.COMBINATION_CLASSES,
            ),
        },
        "legacy_scoring": {
            "predict": make_table_task(
                scoring.run_legacy_scoring,
                [*telemetry_paths, forest_table_path],
                scoring.LEGACY_PREDICTIONS,
            )
        },
        "network_scoring": {
            "predict": make_table_task(
                scoring.run_network_scoring,
                [*telemetry_paths, input_path(NETWORK_TABLE)],
                scoring.NETWORK_PREDICTIONS,
            )
        },
        "stays": {
            "summarise": make_table_task(
                scoring.save_stays, [*telemetry_paths, forest_table_path], scoring.STAYS
            )
        },
        "comparison": {
            "compare": make_table_task(
                comparison.compare_candidates,
                [*labelled_paths, *candidate_dirs],
                *comparison.REPORTS,
            )
        },
        "forest_selection": {
            "select": Task(
                _wrap_table_job(comparison.publish_best_forest),
                [*labelled_paths, forest_table_path],
                [
                    output_path(comparison.FOREST_RANKING),
                    comparison.get_best_forest_dir(config),
                ],
            )
        },
    }


class StagedRun:
    """Runs the configured tasks and tracks their completion with checkpoints."""

    def __init__(self, spark: SparkSession, config: JobConfig):
        jobs = get_available_jobs(config)
        if config.job not in jobs:
            raise ValueError(
                f"unknown job {config.job!r}; choose from {', '.join(jobs)}"
            )
        self._spark = spark
        self._config = config
        self._tasks = jobs[config.job]
        self.names = list(config.tasks) or [
            name for name, task in self._tasks.items() if task.by_default
        ]
        self._require_known(self.names, list(self._tasks))
        if self.names != [name for name in self._tasks if name in self.names]:
            raise ValueError(
                f"list each task once, in the order {', '.join(self._tasks)}"
            )
        settings = {
            name: value
            for name, value in asdict(config).items()
            if name not in _RUN_SETTINGS
        }
        self._settings = json.loads(json.dumps(settings))

    def start(
        self, only: str | None = None, stop_after: str | None = None
    ) -> DataFrame:
        """Run the pending tasks in order, optionally ``only`` one or up to ``stop_after``, and return the progress.

        All inputs are validated before the first task starts. A task overwrites any output of an interrupted attempt.
        """
        self._require_known([name for name in (only, stop_after) if name], self.names)
        selected = (
            [only]
            if only
            else self.names[: self.names.index(stop_after) + 1 if stop_after else None]
        )
        pending = self._due(selected)
        self._require_inputs(pending)
        run_number = (self._read("starts") or 0) + 1
        self._write("starts", run_number)
        for name in pending:
            log.info("start %d: running %s", run_number, name)
            self._write(name, None)
            dependencies = self._basis(name)
            metrics = self._tasks[name].run(self._spark, self._config)
            self._write(
                name,
                {
                    "finished_in": run_number,
                    **metrics,
                    "basis": dependencies,
                    "outputs": self._outputs(name),
                },
            )
        return self.progress()

    def progress(self) -> DataFrame:
        """Return one row per task. ``finished_in`` is the number of the run that completed it, or null if unfinished."""
        metric_names = ("finished_in", "n_rows", "auc_hard")
        rows = (
            (name, position, *map((self._finished(name) or {}).get, metric_names))
            for position, name in enumerate(self.names, start=1)
        )
        return create_small_dataframe(
            self._spark,
            rows,
            "task string, place int, finished_in int, n_rows bigint, auc_hard double",
        )

    def _suppliers(self, name: str) -> list[str]:
        return [
            upstream
            for upstream, task in self._tasks.items()
            if set(task.writes) & set(self._tasks[name].reads)
        ]

    def _basis(self, name: str) -> TaskMetrics:
        """Return the settings and input fingerprints that a task's output depends on."""
        inputs = {
            path: files.get_path_fingerprint(self._spark, path)
            for path in self._tasks[name].reads
        }
        return {"settings": self._settings, "inputs": inputs}

    def _outputs(self, name: str) -> TaskMetrics:
        return {
            path: files.get_path_fingerprint(self._spark, path)
            for path in self._tasks[name].writes
        }

    def _finished(self, name: str) -> TaskMetrics | None:
        """Return the task's checkpoint, or None if it is missing or the settings, inputs or outputs have changed."""
        checkpoint = self._read(name)
        is_valid = (
            checkpoint
            and checkpoint["basis"] == self._basis(name)
            and checkpoint.get("outputs") == self._outputs(name)
        )
        return checkpoint if is_valid else None

    def _due(self, selected: list[str]) -> list[str]:
        pending = []
        for name in selected:
            if (
                self._config.mode != RESUME
                or set(self._suppliers(name)) & set(pending)
                or not self._finished(name)
            ):
                pending.append(name)
        return pending

    def _require_inputs(self, pending: list[str]) -> None:
        pending_outputs = {
            path for name in pending for path in self._tasks[name].writes
        }
        required_inputs = dict.fromkeys(
            path
            for name in pending
            for path in self._tasks[name].reads
            if path not in pending_outputs
        )
        missing = [
            path for path in required_inputs if not files.exists(self._spark, path)
        ]
        if missing:
            raise FileNotFoundError(f"missing inputs: {', '.join(missing)}")
        for name in pending:
            for upstream in self._suppliers(name):
                interrupted = files.exists(
                    self._spark, self._path(upstream)
                ) and not self._read(upstream)
                if interrupted and upstream not in pending:
                    raise ValueError(
                        f"{name} reads the output of {upstream}, which was stopped before it finished"
                    )

    @staticmethod
    def _require_known(names: list[str], known: list[str]) -> None:
        unknown = [name for name in names if name not in known]
        if unknown:
            raise ValueError(
                f"unknown tasks: {', '.join(unknown)}; choose from {', '.join(known)}"
            )

    def _path(self, name: str) -> str:
        return files.join_path(
            self._config.output_dir, "progress", self._config.job, f"{name}.json"
        )

    def _read(self, name: str) -> Any:
        return files.read_marker(self._spark, self._path(name))

    def _write(self, name: str, content: Any) -> None:
        files.write_json(self._spark, self._path(name), content)


def run_config_file(
    spark: SparkSession,
    path: str,
    only: str | None = None,
    stop_after: str | None = None,
) -> DataFrame:
    """Run or resume the tasks of a configuration file."""
    return StagedRun(spark, load_config(spark, path)).start(only, stop_after)
