"""Tune the number of trees by finding the smallest random forest whose error is close to the full forest's."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, inline, lit, struct

from ringplan.filesystem import Location
from ringplan.models.forecaster import Forecaster, prepare_training_data
from ringplan.models.learners import RandomForest
from ringplan.operators.joins import null_safe_join
from ringplan.plans.volume_forecast import ForecastExperiment

FULL_FOREST = RandomForest(n_trees=500, batch_trees=250)

# The smallest sizes only show the start of the error curve. Candidates for selection are multiples of the step.
_FIRST_SIZES, _SIZE_STEP = (1, 2, 5, 10), 25


def tune_forest_size(
    experiment: ForecastExperiment, path: str, learner: RandomForest = FULL_FOREST
) -> DataFrame:
    """Fit the forest, return metrics for its first n_trees at each size, and save the selected model to folder `path`.

    n_oob of the n_train rows have an out-of-bag prediction, and oob_rmse is the error of those predictions against the
    target. holdout_mae is measured on the holdout volumes of groups with a non-null training volume. is_chosen
    marks the smallest candidate size whose oob_rmse is within the learner's tolerance of the full forest's.
    """
    features, train_df = prepare_training_data(experiment.train, experiment.target)
    (forest,) = learner.fit(train_df, features).stages
    candidate_sizes = [*range(_SIZE_STEP, forest.n_trees, _SIZE_STEP), forest.n_trees]
    sizes = [
        *(size for size in _FIRST_SIZES if size < candidate_sizes[0]),
        *candidate_sizes,
    ]
    oob_counts, oob_errors = (
        dict(zip(sizes, values)) for values in zip(*map(forest.out_of_bag_error, sizes))
    )
    scored_sizes = [size for size in candidate_sizes if oob_errors[size] is not None]
    selected_size = next(
        (
            size
            for size in scored_sizes
            if oob_errors[size] <= (1 + learner.tolerance) * oob_errors[sizes[-1]]
        ),
        None,
    )
    selected_model = PipelineModel([forest.first(selected_size or forest.n_trees)])
    Forecaster(learner, features, selected_model).save(
        Location(train_df.sparkSession, path)
    )

    trained_groups = (
        experiment.train.filter("volume IS NOT NULL")
        .select(*experiment.target.keys)
        .distinct()
    )
    test_df = features.transform(
        null_safe_join(
            experiment.test, trained_groups, experiment.target.keys, "left_semi"
        )
    )
    predictions = test_df.withColumn("staged", forest.staged_predictions(sizes))
    curve_points = (
        struct(
            lit(size).alias("n_trees"),
            lit(forest.n_training_rows).cast("bigint").alias("n_train"),
            lit(oob_counts[size]).cast("bigint").alias("n_oob"),
            lit(oob_errors[size]).cast("double").alias("oob_rmse"),
            avg(F.abs(col("volume") - col("group_scale") * col("staged")[stage])).alias(
                "holdout_mae"
            ),
            lit(size == selected_size).alias("is_chosen"),
        )
        for stage, size in enumerate(sizes)
    )
    return predictions.agg(array(*curve_points).alias("points")).select(
        inline("points")
    )
