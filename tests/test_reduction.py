import numpy as np
from pyspark.sql.functions import expr

from ringplan.operators import reduction
from ringplan.operators.reduction import reduce_batches, sample_points


def test_reduce_batches_merges_partial_aggregates_across_tree_levels(
    spark, monkeypatch
):
    monkeypatch.setattr(reduction, "_FAN_IN", 2)

    def count_and_sum(df):
        return reduce_batches(
            df, lambda batch: np.array([len(batch), batch["id"].to_numpy().sum()])
        )

    assert count_and_sum(
        spark.range(0, 100, numPartitions=7).filter("id >= 30")
    ).tolist() == [70, sum(range(30, 100))]
    assert count_and_sum(spark.range(0)) is None


def test_sample_is_distinct_complete_and_independent_of_partitioning(spark):
    def draw_sample(n_partitions, size):
        df = spark.range(0, 3000, numPartitions=n_partitions).selectExpr(
            "id % 40 AS x", "1 AS y"
        )
        return sample_points(df, ["x", "y"], size, 3000, seed=1).tolist()

    all_points = draw_sample(2, 2000)
    assert (
        sorted(all_points) == [[x, 1] for x in range(40)]
        and draw_sample(5, 20) == all_points[:20]
    )


def test_sampling_with_many_duplicates_takes_two_passes_and_keeps_lowest_hashes(
    spark, monkeypatch
):
    df = spark.range(0, 400_000, numPartitions=2).selectExpr(
        "id % 4000 / 7 AS x", "1 AS y"
    )
    points_df = df.distinct().selectExpr("array(x, y) AS point")
    expected = [
        row.point
        for row in points_df.orderBy(
            expr("xxhash64(1, CAST(point AS array<float>))")
        ).take(1000)
    ]
    to_arrow_calls = []
    original_to_arrow = type(df).toArrow
    monkeypatch.setattr(
        type(df),
        "toArrow",
        lambda sampled_df: to_arrow_calls.append(sampled_df)
        or original_to_arrow(sampled_df),
    )
    assert (
        sample_points(df, ["x", "y"], 1000, 400_000, seed=1).tolist() == expected
        and len(to_arrow_calls) == 2
    )
