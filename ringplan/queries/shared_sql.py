"""Common table expressions (CTEs) shared by the SQL queries."""

# Maps raw headers to column names for the metrics marked active in the standard mapping sheet.
METRIC_NAMES = {
    "contacts_incoming": "calls_incoming",
    "contacts_handled": "calls_handled_inbound",
    "contacts_abandoned": "calls_abandoned",
    "contacts_abandoned_30s": "calls_abandoned_30s",
    "service_level_pct": "service_level",
    "handle_seconds": "handle_time",
}


def parse_number_sql(text_expr: str) -> str:
    """Return SQL that parses a report cell as a decimal number, or null if it is invalid."""
    stripped = f"trim(replace({text_expr}, '%', ''), ' ')"
    return rf"CASE WHEN regexp_full_match({stripped}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN {stripped}::DOUBLE END"


def utc_timestamp_sql(text_expr: str) -> str:
    """Return SQL that parses an ISO 8601 string as a UTC timestamp, or null if it is invalid."""
    iso_pattern = r"\d{4}-\d\d-\d\d([T ]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?)?"
    local_ts = f"try_cast(left({text_expr}, 19) AS TIMESTAMP)"
    offset = rf"coalesce(try_cast(ltrim(regexp_extract({text_expr}, '[+-]\d\d:\d\d$'), '+') || ':00' AS INTERVAL), '0s')"
    return f"CASE WHEN regexp_full_match({text_expr}, '{iso_pattern}') THEN {local_ts} - {offset} END"


def typed_cte(source: str) -> str:
    """Build the `typed` CTE, which adds the parsed date, metrics and adjusted calls to the raw export `source`."""
    return f"""
typed AS (
    SELECT *, queue_name AS queue, ({utc_timestamp_sql("start_interval")})::DATE AS interaction_date,
        {", ".join(f"coalesce({parse_number_sql(header)}, 0) AS {name}" for header, name in METRIC_NAMES.items())},
        greatest(calls_handled_inbound, calls_incoming - calls_abandoned_30s) AS calls_offered_adjusted
    FROM {source})"""


def aligned_date_sql(date_expr: str, years_back: int) -> str:
    """Return SQL that shifts a date back `years_back` years, then forward to match its original weekday."""
    prior_date = f"try_cast((year({date_expr}) - {years_back}) || strftime({date_expr}, '-%m-%d') AS DATE)"
    return f"({prior_date} + ((dayofweek({date_expr}) - dayofweek({prior_date}) + 7) % 7)::INT)"


def lagged_cte(source: str, keys: list[str], date_column: str, years_back: int) -> str:
    """Build the `lagged` CTE, which adds prior-year volume columns to `source`, named by year relative to 2025."""
    year_offsets = range(1, years_back + 1)
    joins = (
        f"LEFT JOIN {source} y{i} ON y{i}.{date_column} = {aligned_date_sql(f't.{date_column}', i)}"
        + "".join(f" AND y{i}.{key} IS NOT DISTINCT FROM t.{key}" for key in keys)
        for i in year_offsets
    )
    lags = (
        f"coalesce(y{i}.volume, lag(y{i}.volume) OVER w) AS lag_volume_{2025 - i}"
        for i in year_offsets
    )
    return f"""
lagged AS (
    SELECT t.*, {", ".join(lags)}
    FROM {source} t {" ".join(joins)}
    WINDOW w AS (PARTITION BY {", ".join(f"t.{key}" for key in keys)} ORDER BY t.{date_column}))"""


def adjusted_forecast_sql(forecast_expr: str) -> str:
    """Return SQL that applies the minimum threshold and the standing uplifts for call_date to a forecast."""
    return f"""
        if({forecast_expr} < 5, 0, {forecast_expr})
        * CASE WHEN call_date BETWEEN '2025-02-18' AND '2025-05-25' THEN 1.15
               WHEN call_date BETWEEN '2025-05-27' AND '2025-11-30' THEN 1.05 ELSE 1 END
        * if(call_date BETWEEN '2025-04-06' AND '2025-05-18', 1.05, 1)"""


def calendar_features_sql(date_expr: str) -> str:
    """Return SQL for calendar features describing a date's position in its week, month, quarter and year."""
    return f"""
    if(month({date_expr}) <= 6, 1, 2) AS date_half, quarter({date_expr})::INT AS date_quarter, month({date_expr})::INT AS date_month,
    day({date_expr})::INT AS date_day, (dayofweek({date_expr}) + 1)::INT AS date_wday, date_day AS date_mday,
    (date_diff('day', date_trunc('quarter', {date_expr}), {date_expr}) + 1)::INT AS date_qday, dayofyear({date_expr})::INT AS date_yday,
    ((date_day + dayofweek(date_trunc('month', {date_expr})) - 1) // 7 + 1)::INT AS date_mweek,
    (date_yday - 1) // 7 + 1 AS date_week, date_week % 2 AS date_week2, date_week % 3 AS date_week3,
    date_week % 4 AS date_week4, date_day // 7 + 1 AS date_mday7,
    monthname({date_expr}) AS date_month_lbl, dayname({date_expr}) AS date_wday_lbl"""


def _z_score_sql(expr: str) -> str:
    train_window = "FILTER (split_name = 'train' AND volume IS NOT NULL) OVER ()"
    return f"coalesce(({expr} - avg({expr}) {train_window}) / nullif(stddev_samp({expr}) {train_window}, 0), 0)"


HIERARCHY = "continent, country, brand, category"
METRICS = ", ".join(METRIC_NAMES.values())
_MEASURES = ["calls_offered_adjusted", *METRIC_NAMES.values()]

TYPED = typed_cte("queue_export")

PLACED = f"""
placed AS (
    SELECT typed.*, {HIERARCHY}
    FROM typed LEFT JOIN (FROM queue_list WHERE channel = 'Voice') l ON l.queue IS NOT DISTINCT FROM typed.queue)"""

DAILY = f"""
span AS (
    SELECT unnest(generate_series(min(interaction_date), max(interaction_date), INTERVAL 1 DAY))::DATE
        AS interaction_date
    FROM typed),
daily AS (
    SELECT interaction_date, {HIERARCHY},
        {", ".join(f"coalesce(sum({name}), 0) AS {name}" for name in _MEASURES)}, 'Voice' AS channel
    FROM (FROM placed UNION ALL BY NAME FROM (SELECT DISTINCT {HIERARCHY} FROM placed), span)
    WHERE continent IS NOT NULL
    GROUP BY interaction_date, {HIERARCHY})"""

PANEL = """
panel AS (
    SELECT staff_group, call_date, sum(volume) FILTER (NOT isnan(volume)) AS volume
    FROM voice_daily
    WHERE staff_group IS NOT NULL AND call_date >= '2022-01-01'
    GROUP BY staff_group, call_date)"""

SPLIT = """
split AS (
    SELECT *, if(call_date > cutoff_date, 'test', 'train') AS split_name
    FROM panel, (SELECT (max(call_date) - INTERVAL 2 MONTH)::DATE AS cutoff_date FROM panel))"""

STANDARDIZED = f"""
standardized AS (
    SELECT staff_group, call_date, volume, split_name,
        {_z_score_sql("epoch(call_date)")} AS date_index_num, {_z_score_sql("year(call_date)")} AS date_year
    FROM split)"""

EXTENDED = """
horizon AS (SELECT greatest(DATE '2025-12-31' - max(call_date), 0)::INT AS horizon_days FROM panel),
extended AS (
    SELECT *, false AS is_future FROM panel
    UNION ALL
    SELECT staff_group, last_date + unnest(range(1, horizon_days + 1))::INT, NULL, true
    FROM (SELECT staff_group, max(call_date) AS last_date FROM panel GROUP BY staff_group), horizon)"""

PREDICTIONS = """
runs AS (
    SELECT DISTINCT run_date, model_name, staff_group, call_date, nullif(prediction, 'NaN') AS prediction
    FROM model_forecasts),
latest AS (SELECT * EXCLUDE (run_date) FROM runs WHERE run_date = (SELECT max(run_date) FROM runs)),
ensemble AS (SELECT staff_group, call_date, avg(prediction) AS forecast FROM latest GROUP BY ALL)"""

ATTACHED = """
attached AS (
    SELECT staff_group, call_date, volume, forecast
    FROM extended LEFT JOIN (FROM ensemble WHERE call_date >= '2025-01-01') USING (staff_group, call_date))"""

REPORT_TOTALS = f"""{PANEL}, {EXTENDED}, {PREDICTIONS}, {ATTACHED},
totals AS (
    SELECT 'North America' AS continent, 'United States' AS country, staff_group AS brand, 'voice' AS channel,
        call_date, coalesce(volume, 0) AS volume, coalesce({adjusted_forecast_sql("forecast")}, 0) AS forecast
    FROM attached)"""

HOLIDAYS = """
holidays AS (
    SELECT holiday_date, holiday_name, nullif(factor, 'NaN') AS factor
    FROM holiday_factors WHERE continent = 'North America' AND country = 'United States')"""

STAFF = """
staff AS (
    SELECT *, string_split(channel, ',')[1] AS main_channel, string_split(channel, ',')[2] AS second_channel
    FROM roster
    WHERE employment_status = 'Active' AND channel <> 'Back Office' AND start_date <= '2025-03-01'
        AND NOT regexp_matches(lower(coalesce(job_role, '')), 'vp|manager|director|sales'))"""
