import threading

import pytest
from pyspark.sql.functions import spark_partition_id

from ringplan.models import forecaster
from ringplan.models.features import CYCLE_PREDICTORS
from ringplan.models.forecaster import ModelSet, prepare_training_data
from ringplan.plans.volume_forecast import ForecastExperiment
from ringplan.workspace import checkpoint
from tests.support import physical_plan, make_seasonal_rows, make_volumes_df


@pytest.fixture(scope="module")
def study():
    return ForecastExperiment(
        make_volumes_df(
            make_seasonal_rows({"small": 100, "large": 600}, first="2024-06-01")
        )
    )


def test_training_checkpoint_excludes_calendar_features(study, monkeypatch):
    checkpointed_cols = []
    monkeypatch.setattr(
        forecaster,
        "checkpoint",
        lambda df: checkpointed_cols.extend(df.columns) or checkpoint(df),
    )
    features, train_df = prepare_training_data(study.train, study.target)
    assert "label" in checkpointed_cols and not set(checkpointed_cols) & set(
        CYCLE_PREDICTORS
    )
    assert train_df.select(features.predictors).dropna().count() == study.train.count()


def test_large_input_fits_and_refits_sequentially_with_cleanup_before_each(
    study, monkeypatch
):
    calls = []
    monkeypatch.setattr(forecaster, "_MANY_ROWS", 100)
    monkeypatch.setattr(
        forecaster, "drop_unused_files", lambda _: calls.append("clean up")
    )
    monkeypatch.setattr(
        ModelSet, "fit", lambda df, *_: calls.append((df, threading.get_ident()))
    )
    study.fit_and_refit([])
    thread_id = threading.get_ident()
    assert calls == [
        "clean up",
        (study.train, thread_id),
        "clean up",
        (study.history, thread_id),
    ]


def test_large_input_uses_calendar_lookup_and_preserves_row_order_and_partitioning(
    study, monkeypatch
):
    def collect_plan_and_rows():
        _, train_df = prepare_training_data(study.train, study.target)
        return (
            physical_plan(train_df).lower(),
            train_df.withColumn("task", spark_partition_id()).collect(),
        )

    inline_plan, expected = collect_plan_and_rows()
    monkeypatch.setattr(forecaster, "_LOOKUP_ROWS", 100)
    lookup_plan, actual = collect_plan_and_rows()
    assert (
        actual == expected
        and "dayofyear(" in inline_plan
        and "dayofyear(" not in lookup_plan
    )
