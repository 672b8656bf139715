"""Fit, score, save and load models together with their fitted features."""

import json
import logging
import math
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from dataclasses import asdict, dataclass
from functools import partial
from itertools import combinations, groupby
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, struct, xxhash64

from ringplan.filesystem import Location
from ringplan.models.features import FeatureSet
from ringplan.models.group_encoding import BUSY_FACTORS, GROUP_PREDICTORS
from ringplan.models.learners import LEARNERS, Learner
from ringplan.operators.series import Series
from ringplan.workspace import checkpoint, drop_unused_files, compute_fingerprint

_LOG = logging.getLogger(__name__)
_Result = TypeVar("_Result")

# Directory name prefix for each saved model in a set.
_ID = "model_id="

# Tree training makes one pass per level and tree, and each task adds overhead to a pass. Partitions therefore grow in
# both size and number, from this minimum row count up to what fits in memory.
_MIN_TASK_ROWS, _MAX_TASK_ROWS = 4_000, 2_000_000
# Above this row count, a single fit saturates the cores, and its caches and temporary files become significant.
_MANY_ROWS = 4_000_000
# Above this row count, a calendar lookup table saves more than it costs to materialize.
_LOOKUP_ROWS = 1_000_000


def run_concurrently(
    spark: SparkSession, fits: Iterable[Callable[[], _Result]]
) -> list[_Result]:
    """Run independent fits concurrently to keep executors busy between each fit's passes."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(fit))
            for fit in fits
        ]
        return [future.result() for future in futures]


def run_fits(
    history: DataFrame, fits: Iterable[Callable[[], _Result]]
) -> list[_Result]:
    """Run fits that each prepare a subset of a materialized history: concurrently, or sequentially if it is large.

    Sequential fits don't evict each other's cached data, and temporary files are cleaned up before each one starts.
    """
    if history.count() <= _MANY_ROWS:
        return run_concurrently(history.sparkSession, fits)
    results = []
    for fit in fits:
        drop_unused_files(history.sparkSession)
        results.append(fit())
    return results


@dataclass(frozen=True)
class Forecaster:
    """A global model for all groups. If the training data was empty or all zeros, `model` is None and it predicts 0."""

    learner: Learner
    features: FeatureSet
    model: PipelineModel | None

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add the learner's forecast components and `prediction`, in the target's units, for any groups and dates."""
        outputs = (*self.learner.parts, "prediction")
        return self._score(
            self._featured(rows), {name: name for name in outputs}
        ).select("_row.*", *outputs)

    def _featured(self, rows: DataFrame) -> DataFrame:
        """Compute the features, nesting the input columns in a `_row` struct to avoid name collisions."""
        inputs = rows.select(
            *self.features.series.row_key,
            *self.features.calendar.extras,
            struct("*").alias("_row"),
        )
        return self.features.transform(inputs)

    def _score(self, features_df: DataFrame, names: Mapping[str, str]) -> DataFrame:
        """Add the selected learner outputs, aliased according to `names`."""
        if self.model is None:
            return features_df.withColumns(dict.fromkeys(names.values(), lit(0.0)))
        rescaled = (
            (col(output) * col("group_scale")).alias(name)
            for output, name in names.items()
        )
        return self.learner.predict(self.model, features_df, self.features).select(
            *features_df.columns, *rescaled
        )

    def save(self, folder: Location) -> None:
        """Save to a new folder, or overwrite an incomplete save."""
        if self.saved_learner(folder):
            raise FileExistsError(f"{folder.path} already holds a model.")
        self.features.save(folder)
        if self.model is not None:
            self.model.write().overwrite().save((folder / "model").path)
        (folder / "learner.json").write_text(
            json.dumps({"name": self.learner.name, **asdict(self.learner)})
        )
        (folder / "_complete").write_text()

    @staticmethod
    def saved_learner(folder: Location) -> Learner | None:
        """Return the saved model's learner, or None if the folder has no completion marker."""
        if not (folder / "_complete").exists():
            return None
        settings = json.loads((folder / "learner.json").read_text())
        return LEARNERS[settings.pop("name")](**settings)

    @classmethod
    def load(cls, spark: SparkSession, folder: Location) -> "Forecaster":
        learner = cls.saved_learner(folder)
        if learner is None:
            raise FileNotFoundError(f"{folder.path} holds no completely saved model.")
        features = FeatureSet.load(spark, folder)
        model = (
            PipelineModel.load((folder / "model").path)
            if features.encoding.has_calls
            else None
        )
        return cls(learner, features, model)


def prepare_training_data(
    history: DataFrame, series: Series, extras: Sequence[str] = ()
) -> tuple[FeatureSet, DataFrame]:
    """Fit features on rows with a non-null target, and return the feature set and the checkpointed training data.

    `history` has one row per group and day and is scanned several times. `extras` names additional numeric predictors.
    """
    train_df = history.filter(col(series.value).isNotNull()).select(
        *series.row_key, series.value, *extras
    )
    features = FeatureSet.fit(train_df, series, extras)
    n_rows = features.encoding.overall["n_rows"] or 1
    n_partitions = math.ceil(
        max(math.sqrt(n_rows / _MIN_TASK_ROWS), n_rows / _MAX_TASK_ROWS)
    )
    # MLlib's sampling depends on partitioning and row order, so make both independent of the input layout and cluster.
    partitioned_df = features.encoding.transform(train_df).repartition(
        n_partitions, *series.row_key
    )
    labeled_df = partitioned_df.sortWithinPartitions(*series.row_key).withColumns(
        {
            "row_id": xxhash64(*series.row_key),
            "label": col(series.value) / col("group_scale"),
        }
    )
    if n_rows > _MANY_ROWS:
        drop_unused_files(history.sparkSession)
    # Checkpoint without the calendar features: they would dominate the row size and can be derived from the date.
    checkpointed_df = checkpoint(
        labeled_df.select(
            series.date,
            "row_id",
            *GROUP_PREDICTORS,
            *extras,
            *BUSY_FACTORS,
            "group_scale",
            "label",
        )
    )
    if n_rows > _MANY_ROWS:
        drop_unused_files(history.sparkSession)
    output_columns = [
        series.date,
        "row_id",
        *features.predictors,
        *BUSY_FACTORS,
        "group_scale",
        "label",
    ]
    if n_rows > _LOOKUP_ROWS:
        return features, features.calendar.transform_by_day(
            checkpointed_df, train_df
        ).select(output_columns)
    return features, features.calendar.transform(checkpointed_df).select(output_columns)


def fit_forecasters(
    history: DataFrame,
    series: Series,
    learners: Sequence[Learner],
    extras: Sequence[str] = (),
) -> list[Forecaster]:
    """Fit the features once, then fit every learner on the same output of `prepare_training_data`."""
    features, train_df = prepare_training_data(history, series, extras)
    if not features.encoding.has_calls:
        _LOG.warning("There is no volume to learn from, so all predictions will be 0.")
        return [Forecaster(learner, features, None) for learner in learners]
    models = run_concurrently(
        history.sparkSession,
        (partial(learner.fit, train_df, features) for learner in learners),
    )
    return [
        Forecaster(learner, features, model) for learner, model in zip(learners, models)
    ]


@dataclass(frozen=True)
class ModelSet:
    """Forecasters, keyed by model ID, that score the same rows in a single pass."""

    members: dict[int, Forecaster]

    def __post_init__(self) -> None:
        if not self.members:
            raise ValueError("A model set needs at least one model.")

    @classmethod
    def fit(
        cls, history: DataFrame, series: Series, learners: Sequence[Learner]
    ) -> "ModelSet":
        """Fit the learners, assigning model IDs from 1."""
        return cls(dict(enumerate(fit_forecasters(history, series, learners), start=1)))

    @classmethod
    def fit_and_save(
        cls, history: DataFrame, series: Series, learners: Sequence[Learner], path: str
    ) -> None:
        """Fit and save the learners with model IDs from 1, skipping any already saved to `path`.

        Raises ValueError if an existing model was trained on different data or with different settings.
        """
        spark, missing = history.sparkSession, {}
        fingerprint_file = Location(spark, path) / "trained-on"
        fingerprint = compute_fingerprint(history.select(*series.row_key, series.value))
        for model_id, learner in enumerate(learners, start=1):
            saved = Forecaster.saved_learner(Location(spark, path) / f"{_ID}{model_id}")
            if saved is None:
                missing[model_id] = learner
            elif saved != learner:
                raise ValueError(
                    f"Model {model_id} in {path} is {saved}, not {learner}."
                )
            elif not fingerprint_file.holds(fingerprint):
                raise ValueError(
                    f"Model {model_id} in {path} was fitted on other rows."
                )
        if missing:
            fingerprint_file.write_text(fingerprint)
            fitted = fit_forecasters(history, series, list(missing.values()))
            cls(dict(zip(missing, fitted))).save(spark, path)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save each member and its fitted features to its own folder under `path`."""
        root = Location(spark, path)
        run_concurrently(
            spark,
            (
                partial(member.save, root / f"{_ID}{model_id}")
                for model_id, member in self.members.items()
            ),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ModelSet":
        root = Location(spark, path)
        ids = sorted(
            int(name.removeprefix(_ID)) for name in root.names() if name.startswith(_ID)
        )
        loaders = (
            partial(Forecaster.load, spark, root / f"{_ID}{model_id}")
            for model_id in ids
        )
        return cls(dict(zip(ids, run_concurrently(spark, loaders))))

    def without(self, ids: Collection[int]) -> "ModelSet":
        """Return a copy excluding the given models. The remaining models keep their IDs."""
        if unknown := set(ids) - set(self.members):
            raise ValueError(f"The set has no model with id {sorted(unknown)}.")
        return ModelSet(
            {
                model_id: member
                for model_id, member in self.members.items()
                if model_id not in ids
            }
        )

    def predict_mean(self, rows: DataFrame) -> DataFrame:
        """Add `prediction`: the unweighted mean of all members."""
        return self._predict_all(rows).select(
            *rows.columns, self._mean().alias("prediction")
        )

    def predict_each(
        self, rows: DataFrame, ensemble_id: int | None = None
    ) -> DataFrame:
        """Explode each row by member, adding model_id, model_desc and prediction. `ensemble_id` adds their mean."""
        models = [
            (model_id, member.learner.name, col(f"_model_{model_id}"))
            for model_id, member in self.members.items()
        ]
        if ensemble_id is not None:
            models.append((ensemble_id, "ensemble", self._mean()))
        structs = (
            struct(
                lit(model_id).alias("model_id"),
                lit(name).alias("model_desc"),
                value.alias("prediction"),
            )
            for model_id, name, value in models
        )
        return self._predict_all(rows).select(*rows.columns, inline(array(*structs)))

    def predict_every_mean(self, rows: DataFrame) -> DataFrame:
        """Explode each row by non-empty subset of members, adding their concatenated names, count and mean prediction."""
        sizes = range(1, len(self.members) + 1)
        structs = (
            struct(
                lit(
                    "+".join(self.members[model_id].learner.name for model_id in subset)
                ).alias("members"),
                lit(len(subset)).alias("n_members"),
                self._mean(subset).alias("prediction"),
            )
            for size in sizes
            for subset in combinations(self.members, size)
        )
        return self._predict_all(rows).select(*rows.columns, inline(array(*structs)))

    def _predict_all(self, rows: DataFrame) -> DataFrame:
        """Add a prediction column per member. Features are computed once for members that were fitted together."""
        for _, model_ids in groupby(
            self.members, key=lambda model_id: id(self.members[model_id].features)
        ):
            members_by_column = {
                f"_model_{model_id}": self.members[model_id] for model_id in model_ids
            }
            scored_df = next(iter(members_by_column.values()))._featured(rows)
            for name, member in members_by_column.items():
                scored_df = member._score(scored_df, {"prediction": name})
            rows = scored_df.select("_row.*", *members_by_column)
        return rows

    def _mean(self, model_ids: Collection[int] = ()) -> Column:
        model_ids = model_ids or self.members
        return sum(col(f"_model_{model_id}") for model_id in model_ids) / len(model_ids)
