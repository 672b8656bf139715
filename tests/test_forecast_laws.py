"""Invariants of the built-in forecast queries, on sample volumes plus seasonal, paused, newly opened and closed groups."""

import math
from collections import defaultdict
from itertools import combinations
from statistics import correlation, fmean, median

import pyarrow.parquet as pq
import pytest

from ringplan.queries import models, reports, series
from tests.support import (
    data_dir,
    day,
    collect_rows,
    run_for_selected_params,
    run_sql,
    make_seasonal_rows,
    make_volumes_df,
)

CUTOFF = day("2024-12-14")
IS_OPEN = {
    "rests in winter": lambda call_date: 3 <= call_date.month <= 11,
    "paused": lambda call_date: not day("2024-10-20") <= call_date <= day("2024-12-31"),
    "opened late": lambda call_date: call_date >= day("2024-07-01"),
    "closed": lambda call_date: call_date < day("2023-07-01"),
}
INTERMITTENT_ROWS = [
    (name, call_date, calls * IS_OPEN[name](call_date))
    for name, call_date, calls in make_seasonal_rows(dict.fromkeys(IS_OPEN, 280))
]


@pytest.fixture(scope="module")
def warehouse(tmp_path_factory):
    warehouse_dir = tmp_path_factory.mktemp("warehouse")
    sample_dir = data_dir("sf0.01")
    for name in (
        "uplift_rules",
        "holiday_factors",
        "queue_export",
        "column_mapping",
        "queue_list",
        "model_forecasts",
    ):
        (warehouse_dir / f"{name}.parquet").symlink_to(f"{sample_dir}/{name}.parquet")
    volumes_df = make_volumes_df(
        collect_rows(
            run_sql(
                sample_dir, "SELECT staff_group, call_date, volume FROM voice_daily"
            )
        )
        + INTERMITTENT_ROWS
    )
    pq.write_table(volumes_df.toArrow(), warehouse_dir / "voice_daily.parquet")
    return str(warehouse_dir)


@pytest.fixture(scope="module")
def results(request, spark, warehouse):
    return run_for_selected_params(
        request, "query", lambda query: query(spark, warehouse).collect()
    )


@pytest.fixture
def rows(results, query):
    return results[query].result()


def of(query):
    return pytest.mark.parametrize("query", [query])


def group_rows(rows, key) -> dict[object, list]:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


@of(models.volume_forecast)
def test_summer_forecast_is_near_zero_only_for_closed_group(rows):
    summer_rows = group_rows(
        (row for row in rows if row.call_date.month in (6, 7, 8)),
        lambda row: (row.brand, row.call_date.year),
    )
    baseline = fmean(row.volume for row in summer_rows["rests in winter", 2024])
    ratios = {
        name: fmean(row.forecast for row in summer_rows[name, 2025]) / baseline
        for name in IS_OPEN
    }
    assert ratios.pop("closed") < 0.15 and all(
        0.7 < ratio < 1.5 for ratio in ratios.values()
    ), ratios
    assert all(row.forecast == 0 or row.forecast >= 5 for row in rows)


@of(models.holdout_forecast_table)
def test_group_paused_at_cutoff_is_not_treated_as_closed(rows):
    paused_by_model = group_rows(
        (row for row in rows if row.staff_group == "paused"), lambda row: row.model_name
    )
    for name in ("boosted_trees", "random_forest", "ensemble"):
        assert (
            len(paused_by_model[name]) == 62
            and fmean(row.amount for row in paused_by_model[name]) > 150
        )


@of(models.model_trend_seasonal)
def test_trend_tracks_mean_volume_of_regular_groups(rows, warehouse):
    last_year_sql = "FROM voice_daily WHERE year(call_date) = 2024 GROUP BY ALL HAVING count(volume) > 300"
    means = dict(
        collect_rows(
            run_sql(warehouse, f"SELECT staff_group, avg(volume) {last_year_sql}")
        )
    )
    groups = group_rows(
        (row for row in rows if row.staff_group in means.keys() - IS_OPEN.keys()),
        lambda row: row.staff_group,
    )
    ratios = [
        fmean(row.trend for row in series_rows) / means[name]
        for name, series_rows in groups.items()
    ]
    assert (
        len(ratios) > 5
        and 0.85 < median(ratios) < 1.15
        and 0.5 < min(ratios) <= max(ratios) < 2
    )


@of(models.indicator_model_forecast)
def test_indicator_effects_are_consistent_per_level_and_beat_group_mean_baseline(
    rows, warehouse
):
    train_sql = f"FROM ({series.TIME_SPLIT_SQL}) WHERE split_name = 'train' AND volume IS NOT NULL GROUP BY ALL"
    aggregates_sql = "count(*), avg(volume), avg(ln(1 + abs(volume)))"
    train_stats = collect_rows(
        run_sql(warehouse, f"SELECT staff_group, {aggregates_sql} {train_sql}")
    )
    effects = {(row.staff_group, row.group_effect) for row in rows}
    by_group = dict(effects)
    means = {name: mean for name, _, mean, _ in train_stats}
    assert len(effects) == len(by_group) and all(
        by_group[name] == 0 for name in by_group.keys() - means.keys()
    )
    assert (
        len({(row.intercept, row.call_date.month, row.month_effect) for row in rows})
        == 3
    )
    assert len({(row.call_date.weekday(), row.weekday_effect) for row in rows}) == 7
    effect_level_pairs = [
        (by_group[name], level)
        for name, n_days, _, level in train_stats
        if n_days >= 365 and name in by_group
    ]
    assert (
        len(effect_level_pairs) >= 10 and correlation(*zip(*effect_level_pairs)) > 0.9
    )
    scored = [
        row
        for row in rows
        if row.volume is not None and row.staff_group in means.keys() - IS_OPEN.keys()
    ]
    assert (
        sum(
            abs(row.volume - row.prediction) - abs(row.volume - means[row.staff_group])
            for row in scored
        )
        < 0
    )


@of(models.future_forecast_table)
def test_every_day_has_an_actual_or_three_predictions(rows, warehouse):
    by_day = group_rows(rows, lambda row: (row.staff_group, row.call_date, row.volume))
    expected_df = run_sql(
        warehouse, f"SELECT staff_group, call_date FROM ({series.FUTURE_FRAME_SQL})"
    )
    assert sorted(key[:2] for key in by_day) == sorted(collect_rows(expected_df))
    for (_, _, volume), day_rows in by_day.items():
        amounts = {row.model_name: row.amount for row in day_rows}
        if set(amounts) != {"ACTUAL"}:
            assert volume is None and len(day_rows) == 3
            assert 2 * amounts["ensemble"] == pytest.approx(
                amounts["boosted_trees"] + amounts["random_forest"]
            )

    by_series = group_rows(rows, lambda row: (row.staff_group, row.model_name))
    long_history_groups = {
        name
        for name, model in by_series
        if model == "ACTUAL" and len(by_series[name, model]) >= 365
    }
    for model in ("boosted_trees", "random_forest", "ensemble"):
        means = (
            [
                fmean(row.amount for row in by_series[name, source])
                for source in (model, "ACTUAL")
            ]
            for name in long_history_groups
        )
        assert 0.7 < median(predicted / actual for predicted, actual in means) < 1.5
        by_weekday = group_rows(
            by_series["opened late", model], lambda row: row.call_date.weekday()
        )
        assert fmean(row.amount for row in by_weekday[0]) > 2 * fmean(
            row.amount for row in by_weekday[6]
        )


@of(models.planning_cycle_forecast)
def test_planning_cycle_forecast_applies_rule_and_holiday_factors(rows):
    assert len({(row.brand, row.call_date) for row in rows}) == len(rows)
    assert (
        len({row.rule_factor for row in rows}) > 2
        and len({row.holiday_factor for row in rows}) > 2
    )
    for row in rows:
        base = row.base_forecast if (row.base_forecast or 0) >= 5 else 0
        assert math.isclose(row.forecast, base * row.rule_factor * row.holiday_factor)
        assert (row.base_forecast is None) == (
            row.call_date.year < 2025
        ) and row.volume is not None
        assert (row.open_seconds is None) == (row.call_date.isoweekday() == 7)


@of(models.rank_model_ensembles)
def test_all_model_combinations_are_ranked_on_same_rows(rows):
    ranked = sorted(rows, key=lambda row: row.rmse)
    assert [row.rank_no for row in ranked] == list(range(1, 32)) and len(
        {row.n_rows for row in rows}
    ) == 1
    mse_by_members = {tuple(row.members.split("+")): row.rmse**2 for row in rows}
    assert (
        "trend_seasonal",
        "boosted_trees",
        "random_forest",
        "rbf_kernel",
        "trend_seasonal_boost",
    ) in mse_by_members
    for members, mse in mse_by_members.items():
        pair_mse_sum, single_mse_sum = (
            sum(mse_by_members[subset] for subset in combinations(members, size))
            for size in (2, 1)
        )
        assert len(members) ** 2 * mse == pytest.approx(
            4 * pair_mse_sum - (len(members) - 2) * single_mse_sum
        )


@of(models.compare_models)
def test_ensemble_mae_does_not_exceed_mean_member_mae(rows):
    ensemble, *members = sorted(rows)
    assert ensemble.mae <= fmean(row.mae for row in members) and all(
        0 < row.mae <= row.rmse for row in rows
    )


@of(models.rolling_backtest)
def test_every_fold_beats_the_overall_mean(rows):
    folds = group_rows(
        (row for row in rows if row.volume is not None), lambda row: row.cutoff_date
    )
    assert len(folds) == 3 and max(folds) == CUTOFF
    for fold_rows in folds.values():
        mean = fmean(row.volume for row in fold_rows)
        assert (
            sum(abs(row.volume - row.prediction) for row in fold_rows)
            < sum(abs(row.volume - mean) for row in fold_rows) / 2
        )


@of(models.queue_hierarchy_forecast)
def test_hierarchies_with_recurring_calls_have_nonzero_forecasts(rows, warehouse):
    recurring_df = run_sql(
        warehouse,
        """SELECT continent, country, brand, category FROM queue_export JOIN queue_list ON queue = queue_name
        WHERE channel = 'Voice' AND continent IS NOT NULL AND try_cast(contacts_incoming AS DOUBLE) > 0 GROUP BY ALL
        HAVING least(count_if(start_interval LIKE '2023%'), count_if(start_interval LIKE '2024%')) >= 90""",
    )
    future_by_hierarchy = group_rows(
        (row for row in rows if row.phase == "future"), lambda row: row[:4]
    )
    assert len(recurring_df) > 20 and all(
        0 <= row.prediction < math.inf for row in rows
    )
    for hierarchy in collect_rows(recurring_df):
        by_weekday = group_rows(
            future_by_hierarchy[hierarchy], lambda row: row.interaction_date.weekday()
        )
        assert (
            len(
                {
                    round(fmean(row.prediction for row in weekday_rows), 6)
                    for weekday_rows in by_weekday.values()
                }
            )
            > 1
        ), hierarchy


@of(series.seasonal_decomposition)
def test_decomposition_components_sum_to_volume(rows):
    observed_rows = [row for row in rows if row.volume is not None]
    assert observed_rows and all(
        abs(row.trend + row.seasonal + row.remainder - row.volume) < 1e-6
        for row in observed_rows
    )


@of(reports.monthly_totals)
def test_monthly_totals_are_sorted_chronologically(rows):
    months = [(row.year_no, row.month_no) for row in rows]
    assert len(months) > 40 and months == sorted(months)
