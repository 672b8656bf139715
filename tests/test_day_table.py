import numpy as np
import pytest

from ringplan.models.boosting import GradientBoosting
from ringplan.models.day_table import DayTable
from ringplan.models.forest import BaggedForest

FEATURE_COLUMNS = ["weekday", "x", "week"]
CALENDAR_OPTIONS = {"date_column": "date", "daily_inputs": ["weekday", "week"]}


@pytest.fixture(scope="module")
def rows(spark):
    return spark.range(0, 600, 1, 2).selectExpr(
        "id",
        "date_from_unix_date(int(nullif(id % 20, 3) - 5)) AS date",
        "id % 20 % 7 AS weekday",
        "id % 20 div 7 AS week",
        "cos(id) AS x",
        "weekday + week * x AS label",
    )


@pytest.mark.parametrize(("date_column", "n_days"), [("date", 20), (None, 1)])
def test_reconstructs_all_features_from_day_and_row_level_features(
    rows, date_column, n_days
):
    day_table = DayTable.of(
        rows, FEATURE_COLUMNS, date_column, CALENDAR_OPTIONS["daily_inputs"]
    )
    pdf = rows.toPandas()
    assert np.array_equal(
        day_table.points(rows.select(day_table.columns()).toArrow()).T,
        pdf[FEATURE_COLUMNS],
    )
    assert day_table.counts.tolist() == [
        600 / n_days
    ] * n_days and day_table.mean_label == pytest.approx(pdf.label.mean())


@pytest.mark.parametrize(
    ("learner", "others"),
    [
        (
            BaggedForest(
                FEATURE_COLUMNS, "id", n_trees=1, max_depth=1, **CALENDAR_OPTIONS
            ),
            ["id", "label", "unit"],
        ),
        (
            GradientBoosting(FEATURE_COLUMNS, 1, 1, 0.5, 8, 1, **CALENDAR_OPTIONS),
            ["label"],
        ),
    ],
)
def test_tree_training_excludes_daily_features_from_task_input(
    rows, monkeypatch, learner, others
):
    input_columns = []
    map_in_arrow = type(rows).mapInArrow

    def spy_map_in_arrow(df, *args):
        input_columns.append(df.columns)
        return map_in_arrow(df, *args)

    monkeypatch.setattr(type(rows), "mapInArrow", spy_map_in_arrow)
    learner.fit(rows)
    assert input_columns[0] == ["day", "own_0", *others]
