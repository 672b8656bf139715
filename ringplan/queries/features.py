"""Queries for inspecting model input features."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, rint

from ringplan.functions import calendar
from ringplan.functions.dates import iso_instant
from ringplan.models.features import CYCLE_PREDICTORS, TIME_PREDICTORS, CalendarRecipe
from ringplan.models.recipes import (
    calendar_recipe,
    describe_columns,
    indicator_recipe,
    with_roles,
)
from ringplan.models.roles import ID
from ringplan.operators.adjustments import join_by_date, country_units
from ringplan.operators.columns import filter_parsed
from ringplan.operators.panel import extend_to_horizon
from ringplan.plans.voice_volumes import VOICE_SERIES
from ringplan.queries import inputs
from ringplan.queries import shared_sql as sql
from ringplan.settings import DEFAULT_PLAN
from ringplan.sources.tables import read_table
from ringplan.workspace import materialize


def calendar_signature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive 27 date and time features from start_interval for each export row where it is a valid timestamp."""
    exports_df = read_table(spark, data_dir, "queue_export").select(
        "source_file", "line_no", iso_instant(col("start_interval")).alias("start")
    )
    return (
        filter_parsed(exports_df, "start")
        .withColumns(calendar.timestamp_signature("start"))
        .drop("start")
    )


CALENDAR_SIGNATURE_SQL = f"""
SELECT source_file, line_no, epoch(t)::BIGINT AS date_index_num, year(t)::INT AS date_year, {sql.calendar_features_sql("t")},
    isoyear(t)::INT AS date_year_iso, week(t)::INT AS date_week_iso, date_month - 1 AS date_month_xts,
    date_wday - 1 AS date_wday_xts, hour(t)::INT AS date_hour, date_hour % 12 AS date_hour12,
    minute(t)::INT AS date_minute, second(t)::INT AS date_second, if(date_hour < 12, 1, 2) AS date_am_pm
FROM (SELECT *, {sql.utc_timestamp_sql("start_interval")} AS t FROM queue_export)
WHERE t IS NOT NULL"""


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the calendar recipe on the training set and apply it to the full panel."""
    panel, train_df = inputs.load_split_panel(spark, data_dir)
    features = CalendarRecipe.fit(train_df, VOICE_SERIES.date).transform(panel)
    return features.select(
        *panel.columns,
        *TIME_PREDICTORS,
        *CYCLE_PREDICTORS,
        "date_month_lbl",
        "date_wday_lbl",
    )


FEATURE_MATRIX_SQL = f"""
WITH {sql.PANEL}, {sql.SPLIT}, {sql.STANDARDIZED}
SELECT *, date_index_num * date_year AS index_x_year, {sql.calendar_features_sql("call_date")} FROM standardized"""


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one-hot indices for month, weekday and staff group. Groups unseen in training get a null index."""
    panel, train_df = inputs.load_split_panel(spark, data_dir)
    recipe = indicator_recipe(VOICE_SERIES).fit(train_df)
    return recipe.transform(panel).select(
        *VOICE_SERIES.row_key,
        col("date_month_lbl_slot").alias("month_slot"),
        col("date_wday_lbl_slot").alias("weekday_slot"),
        col("staff_group_slot").alias("group_slot"),
        lit(recipe.stages[-1].n_slots).alias("n_slots"),
    )


ONE_HOT_ENCODE_SQL = f"""
WITH {sql.PANEL}, {sql.SPLIT},
slots AS (
    SELECT staff_group, (18 + row_number() OVER (ORDER BY staff_group))::INT AS group_slot
    FROM split WHERE split_name = 'train' AND volume IS NOT NULL GROUP BY staff_group)
SELECT staff_group, call_date, (month(call_date) - 1)::INT AS month_slot,
    (12 + dayofweek(call_date))::INT AS weekday_slot, group_slot, (SELECT 19 + count(*) FROM slots)::INT AS n_slots
FROM panel LEFT JOIN slots USING (staff_group)"""


def recipe_column_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the kind, role, origin and training range of each fitted recipe column. Recipe 2 treats the date as an ID."""
    _, train_panel = inputs.load_split_panel(spark, data_dir)
    train_df = materialize(
        train_panel.select(*VOICE_SERIES.row_key, col("volume").alias("target")),
        "training",
    )
    recipe = calendar_recipe(replace(VOICE_SERIES, value="target")).fit(train_df)
    default_summary, date_id_summary = (
        describe_columns(variant, train_df).select(
            lit(recipe_no).alias("recipe_no"), "*"
        )
        for recipe_no, variant in enumerate(
            [recipe, with_roles(recipe, {VOICE_SERIES.date: ID})], start=1
        )
    )
    return default_summary.unionByName(date_id_summary)


RECIPE_COLUMN_ROLES_SQL = f"""
WITH training AS (FROM ({FEATURE_MATRIX_SQL}) WHERE split_name = 'train' AND volume IS NOT NULL),
year AS (SELECT unnest(generate_series(DATE '2001-01-01', DATE '2001-12-31', INTERVAL 1 DAY)) AS day),
ones AS (
    SELECT unnest(['date_month_lbl_' || date_month_lbl, 'date_wday_lbl_' || date_wday_lbl,
        'staff_group_' || staff_group]) AS name, 1 AS one FROM training
    UNION ALL SELECT unnest(['date_month_lbl_' || monthname(day), 'date_wday_lbl_' || dayname(day)]), 0 FROM year),
numbers AS (
    UNPIVOT (SELECT {", ".join(f"{name}::DOUBLE AS {name}" for name in (*TIME_PREDICTORS, *CYCLE_PREDICTORS))}
        FROM training) ON COLUMNS(*)),
described AS (
    SELECT name, 'numeric' AS kind, 'derived' AS origin, min(value) AS min_value, max(value) AS max_value,
        NULL::BIGINT AS n_ones
    FROM numbers GROUP BY name
    UNION ALL SELECT name, 'indicator', 'derived', (sum(one) = (SELECT count(*) FROM training))::INT, max(one),
        sum(one)::BIGINT
    FROM ones GROUP BY name
    UNION ALL VALUES
        ('call_date', 'date', 'original', NULL, NULL, NULL), ('target', 'numeric', 'original', NULL, NULL, NULL))
SELECT recipe_no, name AS column_name, kind,
    CASE WHEN name = 'target' THEN 'outcome' WHEN kind = 'date' AND recipe_no = 2 THEN 'ID' ELSE 'predictor' END
        AS role,
    origin, min_value, max_value, n_ones
FROM described, (VALUES (1), (2)) AS recipes(recipe_no)"""


def fourier_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add Fourier terms for weekly, fortnightly, monthly, quarterly and yearly seasonality to the panel."""
    terms = calendar.fourier_terms(VOICE_SERIES.date)
    # Round to nine decimals with rint() to avoid round()'s BigDecimal conversion. Adding 0.0 normalizes -0.0 to 0.0.
    rounded_terms = {name: rint(term * 1e9) / 1e9 + 0.0 for name, term in terms.items()}
    return inputs.load_panel(spark, data_dir).withColumns(rounded_terms)


_WAVES = ", ".join(
    f"round({wave}(2 * pi() * {order} * (call_date - DATE '1970-01-01') / {period}), 9) AS {wave}{period}_k{order}"
    for period in (7, 14, 30, 90, 365)
    for order in (1, 2)
    for wave in ("sin", "cos")
)
FOURIER_TERMS_SQL = f"WITH {sql.PANEL} SELECT *, {_WAVES} FROM panel"


def attach_daily_driver(
    spark: SparkSession, data_dir: str, country: str = "united_states"
) -> DataFrame:
    """Join a country's business volume to each group's past and future dates. Duplicate dates fan out the join."""
    units = country_units(
        read_table(spark, data_dir, "daily_units"), country, VOICE_SERIES.date
    )
    extended_panel = extend_to_horizon(
        inputs.load_panel(spark, data_dir), VOICE_SERIES, DEFAULT_PLAN.plan_end
    )
    return join_by_date(extended_panel.drop("is_future"), VOICE_SERIES, units)


ATTACH_DAILY_DRIVER_SQL = f"""
WITH {sql.PANEL}, {sql.EXTENDED}
SELECT staff_group, call_date, volume, nullif(united_states, 'NaN') AS units
FROM extended LEFT JOIN daily_units ON unit_date = call_date"""
