"""Model table readers and a model store with one immutable file per version."""

from __future__ import annotations

import json
import math
import time
from collections.abc import Iterator, Mapping
from datetime import UTC, datetime, timedelta
from itertools import count
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.model.detector import Detector
from tillwatch.model.network import LATENT_DIM, parameter_shapes
from tillwatch.schema import MODEL_SCHEMA
from tillwatch.sources.files import SharedPath
from tillwatch.workspace import collect_at_most

# At about 3 KB each, this many models still fit in task memory when a job applies all of them to every row.
MAX_COLLECTED_MODELS = 50_000


class NoModelError(LookupError):
    """Raised when a required model is missing or incomplete."""


def _filter_complete_models(models_df: DataFrame) -> DataFrame:
    """Return the complete models, sorted by save time and then version name, both descending.

    A model is complete if it has at least one feature and every array has the expected length and no nulls.
    """
    base_sizes, unit_sizes = (
        {name: math.prod(shape) for name, shape in parameter_shapes(n_features).items()}
        for n_features in (0, 1)
    )
    lengths = dict.fromkeys(("feature_names", "means", "scales"), "size(feature_names)")
    lengths |= {
        name: f"{base_sizes[name]} + {unit_sizes[name] - base_sizes[name]} * size(feature_names)"
        for name in base_sizes
    }
    length_checks = [
        f"size({name}) = {length} AND size(array_compact({name})) = {length}"
        for name, length in lengths.items()
    ]
    complete_df = models_df.where(
        " AND ".join(["size(feature_names) > 0", *length_checks])
    )
    timestamped_df = complete_df.selectExpr(
        "* EXCEPT (saved_at)", "unix_micros(saved_at) AS saved_at_micros"
    )
    return timestamped_df.orderBy(F.desc("saved_at_micros"), F.desc("model_version"))


def iter_models(models_df: DataFrame) -> Iterator[Detector]:
    """Iterate over the complete models, newest first, without collecting the whole table at once."""
    return (
        Detector.from_record(row.asDict())
        for row in _filter_complete_models(models_df).toLocalIterator()
    )


def load_complete_models(models_df: DataFrame) -> list[Detector]:
    """Collect all complete models to the driver, newest first."""
    rows = collect_at_most(
        _filter_complete_models(models_df), MAX_COLLECTED_MODELS, "model versions"
    )
    return [Detector.from_record(row.asDict()) for row in rows]


def get_latest_models(models_df: DataFrame, limit: int) -> list[Detector]:
    """Return the latest ``limit`` complete models, collecting only those rows to the driver."""
    return [
        Detector.from_record(row.asDict())
        for row in _filter_complete_models(models_df).take(limit)
    ]


def get_latest_model(models_df: DataFrame) -> Detector | None:
    """Return the latest complete model, or None if there is none."""
    return next(iter(get_latest_models(models_df, 1)), None)


def get_active_model(models_df: DataFrame) -> Detector:
    """Return the latest complete model, or raise ``NoModelError`` so that scoring cannot start without one."""
    model = get_latest_model(models_df)
    if model is None:
        raise NoModelError("There is no complete model.")
    return model


class ModelStore:
    """A directory with one JSON file per model version, containing its feature list, scaler and network.

    Each file is committed by renaming it once fully written, and is immutable afterwards.
    """

    def __init__(self, spark: SparkSession, path: object):
        self._spark = spark
        self._root = SharedPath(spark, path)
        self._root.make_folder()

    def _file(self, version: str) -> SharedPath:
        return self._root / f"model-{quote(version, safe='')}.json"

    def _scan(self, path: SharedPath) -> DataFrame:
        return self._spark.read.schema(MODEL_SCHEMA).json(str(path))

    def table(self) -> DataFrame:
        """Read the current contents of the store as a model table."""
        return self._scan(self._root)

    def holds(self, version: str) -> bool:
        """Return whether ``version`` exists in the store."""
        return self._file(version).exists()

    def add(self, model: Detector, details: Mapping[str, object] | None = None) -> None:
        """Store a model with its existing version and save time, such as one imported from another store."""
        if model.network.code_width != LATENT_DIM:
            raise ValueError(
                f"The store holds networks with a code of {LATENT_DIM} values."
            )
        saved_at = datetime.fromtimestamp(0, UTC) + timedelta(
            microseconds=model.saved_at_micros
        )
        record = {
            "model_version": model.version,
            "saved_at": saved_at.isoformat(),
            **model.to_record(),
        }
        with self._root.draft() as temp_path:
            temp_path.write_text(json.dumps({**record, "details": details or {}}))
            temp_path.publish_as(self._file(model.version))

    def save(
        self, model: Detector, version: str, details: Mapping[str, object] | None = None
    ) -> None:
        """Store a new version and make it the active one."""
        self.save_all({version: model}, details)

    def save_all(
        self,
        models: Mapping[str, Detector],
        details: Mapping[str, object] | None = None,
    ) -> None:
        """Store new versions with a save time later than all existing ones, even with clock skew between writers."""
        latest_model = (
            get_latest_model(self.table()) if self._root.last_name("model-*") else None
        )
        saved_at = max(
            time.time_ns() // 1000,
            latest_model.saved_at_micros + 1 if latest_model else 0,
        )
        for version, model in models.items():
            self.add(model._replace(version=version, saved_at_micros=saved_at), details)

    def unused_name(self, prefix: str) -> str:
        """Return the first unused version name among ``prefix-1``, ``prefix-2`` and so on."""
        return next(
            name for suffix in count(1) if not self.holds(name := f"{prefix}-{suffix}")
        )

    def load(self, version: str) -> Detector:
        """Load a model by version name."""
        model = (
            get_latest_model(self._scan(self._file(version)))
            if self.holds(version)
            else None
        )
        if model is None:
            raise NoModelError(
                f"Model version {version!r} is missing or incomplete in {self._root}."
            )
        return model

    def details(self, version: str) -> dict[str, object]:
        """Return the metadata saved with a version, or an empty dict if its JSON is truncated or invalid."""
        try:
            return json.loads(self._file(version).read_text()).get("details", {})
        except json.JSONDecodeError:
            return {}
