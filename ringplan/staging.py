"""Run long jobs as a sequence of checkpointed stages, so that an interrupted run can be resumed."""

import logging
import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame

from ringplan.filesystem import Location
from ringplan.workspace import scratch_scope

_LOG = logging.getLogger(__name__)

# Marker file written to a stage's output on completion. Parquet readers skip names that start with an underscore.
_LINEAGE_MARKER = "_computed_from"


def run_stages(
    df: DataFrame,
    stages: Mapping[str, Callable[[DataFrame], DataFrame]],
    checkpoint_dir: str,
    fingerprint: str,
) -> DataFrame:
    """Apply the named stages to `df`, writing each output to `checkpoint_dir` as Parquet for the next stage to read.

    `fingerprint` is any string that changes with the job's inputs and settings. The run resumes from the latest
    completed output with the same fingerprint and stages, if any. A stage's scratch tables are deleted when it ends,
    and its output is deleted once the next stage completes. Outputs from earlier runs are never deleted.
    """
    spark, names = df.sparkSession, list(stages)
    root = Location(spark, checkpoint_dir)
    lineages = {
        name: repr((fingerprint, names[: i + 1])) for i, name in enumerate(names)
    }
    for name in reversed(names):
        if output := _find_completed_output(root, name, lineages[name]):
            _LOG.info("Continuing from %s.", output.path)
            df, names = spark.read.parquet(output.path), names[names.index(name) + 1 :]
            break

    previous_output = None
    for name in names:
        output = root / f"{name}-{uuid.uuid4().hex}"
        with scratch_scope():
            stages[name](df).write.parquet(output.path)
        (output / _LINEAGE_MARKER).write_text(lineages[name])
        _LOG.info("Stage %s is complete in %s.", name, checkpoint_dir)
        if previous_output:
            previous_output.remove()
        df = spark.read.parquet(output.path)
        previous_output = output
    return df


def _find_completed_output(root: Location, stage: str, lineage: str) -> Location | None:
    attempts = (root / name for name in root.names() if name.startswith(f"{stage}-"))
    return next(
        (attempt for attempt in attempts if (attempt / _LINEAGE_MARKER).holds(lineage)),
        None,
    )
