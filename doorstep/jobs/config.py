"""Job configuration, loaded from a JSON or YAML file."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field, fields
from typing import Any

from pyspark.sql import SparkSession

from doorstep.concurrency import DEFAULT_PARALLELISM
from doorstep.functions.draws import SEED
from doorstep.ml.classifiers import GBT, validate_classifier_settings
from doorstep.ml.encoder import FEATURES
from doorstep.ml.tuning import DEFAULT_NUM_FOLDS, ParamGrid, validate_grid_search
from doorstep.operators.labelled import STRATUM_RATES
from doorstep.operators.metrics import validate_selection_metric
from doorstep.rules import DEFAULT_RULES, FeatureRules
from doorstep.sources import files

try:
    import yaml
except ImportError:
    yaml = None

DIR_FIELDS = ("input_dir", "schema_dir", "model_dir", "output_dir")
RESUME, RERUN = "resume", "rerun"


@dataclass(frozen=True)
class JobConfig:
    """Immutable job configuration, validated on construction.

    Attributes:
        input_dir: Directory of the raw or labelled tables.
        schema_dir: Directory of the stored schemas that extracted tables are validated against.
        model_dir: Directory containing ``candidates/<name>`` and the ``published`` model.
        output_dir: Directory for this run's tables, reports and progress.
        job: Name of the job that ``tasks`` belong to.
        tasks: Tasks to run, in order. If empty, all of the job's tasks are run.
        mode: RESUME skips tasks that a previous run completed on the same inputs; RERUN repeats them.
        candidates: Classifiers to train.
        settings: Hyperparameter overrides per classifier, for training without grid search.
        tune: Whether to tune each candidate with grid search.
        grids: Parameter grid overrides per classifier.
        folds: Number of cross-validation folds for grid search.
        parallelism: Maximum number of concurrent fits during grid search.
        metric: Metric used to select the candidate to publish.
        rates: Sampling rate overrides per stratum.
        copies: Number of extra copies of the training set, for load testing.
        seed: Random seed for rebalancing, the train/test split, fold assignment and the classifiers.
        rules: Feature engineering rules.
        score_with_medians: Whether scoring imputes missing values with the training medians instead of -1.
        label_column: Name of the label column in encoded training tables.
        vector_column: Name of the feature vector column in encoded training and scoring tables.
    """

    input_dir: str = ""
    schema_dir: str = ""
    model_dir: str = ""
    output_dir: str = ""
    job: str = ""
    tasks: Sequence[str] = ()
    mode: str = RESUME
    candidates: Sequence[str] = (GBT,)
    settings: Mapping[str, Mapping[str, Any]] = field(default_factory=dict)
    tune: bool = False
    grids: Mapping[str, ParamGrid] = field(default_factory=dict)
    folds: int = DEFAULT_NUM_FOLDS
    parallelism: int = DEFAULT_PARALLELISM
    metric: str = "auc_hard"
    rates: Mapping[str, float] = field(default_factory=dict)
    copies: int = 0
    seed: int = SEED
    rules: FeatureRules = DEFAULT_RULES
    score_with_medians: bool = True
    label_column: str = "y"
    vector_column: str = FEATURES

    def __post_init__(self) -> None:
        missing = [name for name in DIR_FIELDS if not getattr(self, name)]
        if missing:
            raise ValueError(f"the configuration lacks {', '.join(missing)}")
        if self.mode not in (RESUME, RERUN):
            raise ValueError(f"unknown mode {self.mode!r}; choose {RESUME} or {RERUN}")
        if not self.candidates or len(set(self.candidates)) < len(self.candidates):
            raise ValueError(
                "candidates must name at least one classifier, and none twice"
            )
        for name in (*self.candidates, *self.grids):
            validate_grid_search(name, self.grids.get(name, {}), self.folds)
        for name, settings in self.settings.items():
            validate_classifier_settings(name, settings)
        if self.tune and self.settings:
            raise ValueError(
                "a search takes its settings from the grids; list a single value there to fix one"
            )
        validate_selection_metric(self.metric)
        for stratum, rate in self.rates.items():
            if stratum not in STRATUM_RATES or not 0 <= rate <= 1:
                raise ValueError(
                    f"rates need a stratum out of {', '.join(STRATUM_RATES)} and a share from 0 to 1"
                )

    @property
    def published_model(self) -> str:
        """Directory of the published model used for scoring."""
        return files.join_path(self.model_dir, "published")

    def candidate_model(self, name: str) -> str:
        """Return the directory of the named candidate model."""
        return files.join_path(self.model_dir, "candidates", name)

    @classmethod
    def from_mapping(cls, settings: Mapping[str, Any]) -> "JobConfig":
        """Build a configuration from a parsed mapping, rejecting unknown keys."""
        _validate_field_names(settings, cls)
        rules = settings.get("rules", {})
        _validate_field_names(rules, FeatureRules)
        return cls(**{**settings, "rules": FeatureRules(**rules)})


def _validate_field_names(settings: Any, dataclass_type: type) -> None:
    if not isinstance(settings, Mapping):
        raise ValueError(f"expected settings by name, but found {settings!r}")
    unknown_keys = sorted(
        map(str, set(settings) - {f.name for f in fields(dataclass_type)})
    )
    if unknown_keys:
        raise ValueError(f"unknown settings: {', '.join(unknown_keys)}")


def _parse_yaml(text: str) -> Any:
    if yaml is None:
        raise ValueError("YAML configurations need PyYAML; install it or use JSON")
    try:
        return yaml.safe_load(text)
    except yaml.YAMLError as exc:
        raise ValueError(str(exc)) from exc


def load_config(spark: SparkSession, path: str) -> JobConfig:
    """Load a ``.json``, ``.yaml`` or ``.yml`` configuration from any file system that Spark can access."""
    parse = _parse_yaml if str(path).endswith((".yaml", ".yml")) else json.loads
    try:
        return JobConfig.from_mapping(parse(files.read_text(spark, path)))
    except ValueError as exc:
        raise ValueError(f"{path}: {exc}") from exc


def save_config(spark: SparkSession, config: JobConfig, path: str) -> None:
    """Write a configuration as JSON."""
    files.write_json(spark, path, asdict(config))
