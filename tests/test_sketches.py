import random
from bisect import bisect_left, bisect_right

from ringplan.plans import queue_audits
from ringplan.queries import queues, review
from ringplan.queries import shared_sql as sql
from tests.support import (
    data_dir,
    make_export_row,
    make_exports_df,
    queue_list,
    collect_rows,
    run_sql,
)


def assert_close_in_rank(values, estimates, probabilities, tolerance):
    sorted_values = sorted(values)
    assert list(estimates) == sorted(estimates)
    for estimate, probability in zip(estimates, probabilities, strict=True):
        assert estimate in sorted_values
        max_rank_error = tolerance * len(sorted_values) + 1
        target_rank = probability * len(sorted_values)
        assert (
            bisect_left(sorted_values, estimate) + 1 - max_rank_error
            <= target_rank
            <= bisect_right(sorted_values, estimate) + max_rank_error
        )


def test_load_quantiles_are_within_tolerance_across_many_partitions():
    rng = random.Random(2)
    loads_by_queue = {
        "hot": [rng.lognormvariate(3, 1) for _ in range(30_000)],
        None: [4.0],
        "pair": [1.0, 9.0],
    }
    exports_df = make_exports_df(
        make_export_row(queue, None, repr(calls))
        for queue, values in loads_by_queue.items()
        for calls in values
    )
    estimates = collect_rows(
        queue_audits.estimate_load_quantiles(exports_df.repartition(20))
    )
    assert len(estimates) == len(loads_by_queue)
    for queue, n_rows, *quantiles in estimates:
        assert n_rows == len(loads_by_queue[queue])
        assert_close_in_rank(
            loads_by_queue[queue], quantiles, [0.25, 0.5, 0.75, 0.95], tolerance=0.005
        )


def test_load_quantiles_are_within_tolerance_on_sample_data(spark):
    sample_dir = data_dir("sf0.01")
    reference_sql = f"WITH {sql.TYPED} SELECT queue, list(calls_offered_adjusted) FROM typed GROUP BY ALL"
    loads_by_queue = dict(collect_rows(run_sql(sample_dir, reference_sql)))
    estimates = collect_rows(queues.approx_queue_load_quantiles(spark, sample_dir))
    assert len(estimates) == len(loads_by_queue)
    for queue, n_rows, *quantiles in estimates:
        assert n_rows == len(loads_by_queue[queue])
        assert_close_in_rank(
            loads_by_queue[queue], quantiles, [0.25, 0.5, 0.75, 0.95], tolerance=0.005
        )


def test_residual_bands_are_within_tolerance_on_sample_data(spark):
    reference_sql = f"""
        WITH {sql.PANEL}, {sql.PREDICTIONS}
        SELECT model_name, dayofweek(call_date) + 1, list(volume - prediction)
        FROM runs JOIN panel USING (staff_group, call_date) WHERE volume - prediction IS NOT NULL GROUP BY ALL"""
    expected = sorted(collect_rows(run_sql(data_dir("sf0.01"), reference_sql)))
    estimates = sorted(
        collect_rows(review.approx_residual_bands(spark, data_dir("sf0.01")))
    )
    for (*key, residuals), estimate in zip(expected, estimates, strict=True):
        assert estimate[:3] == (*key, len(residuals))
        assert_close_in_rank(
            residuals, estimate[3:], [0.025, 0.5, 0.975], tolerance=0.002
        )


def test_active_queue_count_is_within_tolerance_at_high_cardinality():
    queue_names = [f"queue {i}" for i in range(40_000)]
    queue_list_rows = [(name, "Voice", "Europe", "Alpha", None) for name in queue_names]
    queue_list_rows += [
        (name, "Voice", "Asia", "Alpha", None) for name in ["", "", None]
    ]
    exports_df = make_exports_df(
        make_export_row(name, "2025-01-05")
        for name in [*queue_names, "", None, "unlisted"]
    )
    counts_by_continent = {
        row.continent: row
        for row in queue_audits.active_queues(
            exports_df, queue_list(queue_list_rows)
        ).collect()
    }
    assert set(counts_by_continent) == {"Europe", "Asia"}
    assert counts_by_continent["Europe"].n_rows == len(queue_names)
    assert abs(
        counts_by_continent["Europe"].active_queues - len(queue_names)
    ) < 0.03 * len(queue_names)
    assert (
        counts_by_continent["Asia"].n_rows,
        counts_by_continent["Asia"].active_queues,
    ) == (3, 1)


def test_active_queue_count_is_exact_at_low_cardinality(spark):
    reference_sql = f"""
        WITH {sql.TYPED}, {sql.PLACED}
        SELECT continent, country, date_trunc('month', interaction_date)::DATE, count(*), count(DISTINCT queue)
        FROM placed WHERE continent IS NOT NULL AND interaction_date IS NOT NULL GROUP BY ALL"""
    sample_dir = data_dir("sf0.01")
    assert set(collect_rows(queues.approx_active_queues(spark, sample_dir))) == set(
        collect_rows(run_sql(sample_dir, reference_sql))
    )
