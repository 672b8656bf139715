"""Target encoding that represents any number of groups with a small, fixed set of predictors.

One-hot encoding would widen every row, and the model, with each new group.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    dayofweek,
    expr,
    floor,
    lit,
    month,
    struct,
    try_divide,
    unix_date,
    when,
)

from ringplan.operators.joins import null_safe_join
from ringplan.operators.series import Series
from ringplan.workspace import materialize

GROUP_PREDICTORS = (
    "group_level",
    "group_drift",
    "group_weekday",
    "group_month",
    "group_profile",
)
# Tree models see these only as factors of group_profile. As separate predictors they would let a tree overfit to one
# inactive period and extrapolate it.
BUSY_FACTORS = ("group_mean", "group_activity")

# A group counts as reactivated if it had its usual activity rate over this many trailing days.
_RECENT_DAYS = 28
# Ridge penalty that shrinks growth towards 0, in days squared. Equivalent to ten observations a year from the mean date.
_GROWTH_PRIOR = 10 * 365**2


def _ratio_array_sql(date_part: str, numerator: str, denominator: str) -> str:
    """Build SQL for an array of sum(numerator) / sum(denominator) per month or per weekday."""
    ratios = (
        f"try_divide(sum({numerator}) FILTER (WHERE {date_part} = {i}), sum({denominator}) FILTER (WHERE {date_part} = {i}))"
        for i in range(1, 13 if date_part == "month" else 8)
    )
    return f"array({', '.join(ratios)})"


def _mean_array_sql(column: str, size: int) -> str:
    return f"array({', '.join(f'avg({column}[{i}])' for i in range(size))}) AS {column}"


# A cell is one (group, month of year, weekday) combination. An active day (busy_day) is a day with calls.
_CELL_AGGREGATES = (
    "count(*) AS n_rows",
    "count(open_day) AS n_days",
    "count(busy_day) AS n_busy",
    "sum(calls) AS calls",
    "sum(busy_day) AS day_sum",
    "regr_sxy(calls, busy_day) AS co_spread",
    "regr_sxx(calls, busy_day) AS day_spread",
    "max(day) AS last_day",
    "min(busy_day) AS first_busy",
    "max(busy_day) AS last_busy",
    "collect_set(year) AS years",
    f"count_if(days_back < {_RECENT_DAYS}) AS n_recent",
    f"count_if(days_back < {_RECENT_DAYS} AND calls > 0) AS n_recent_busy",
)
_GROUP_AGGREGATES = (
    "sum(n_rows) AS n_rows",
    "coalesce(try_divide(sum(calls), sum(n_busy)), 0) AS level",
    "coalesce(try_divide(sum(n_busy), sum(n_days)), 0) AS busy_share",
    # Estimate growth within cells so that seasonality isn't mistaken for trend.
    f"try_divide(sum(co_spread) * sum(n_busy), (sum(day_spread) + {_GROWTH_PRIOR}) * sum(calls)) AS growth",
    "try_divide(sum(day_sum), sum(n_busy)) AS middle",
    f"{_ratio_array_sql('month', 'calls', 'n_days')} AS month_means",
    f"{_ratio_array_sql('month', 'day_sum', 'n_busy')} AS month_middles",
    f"{_ratio_array_sql('weekday', 'calls', 'n_days')} AS weekday_means",
    "map_from_entries(array_distinct(flatten(collect_list(years)))) AS years",
    "sum(n_recent_busy) / sum(n_recent) AS recent_share",
    "max(last_day) AS last_day",
    "min(first_busy) AS first_busy",
    "max(last_busy) AS last_busy",
)
_MONTH_SHARE_SQL = (
    "mean / level / busy_share / coalesce(exp(growth * (at - middle)), 1)"
)
# Cast to single precision to mask differences from summation order, which could otherwise change a tree's split.
_ENCODING_EXPRESSIONS = (
    "float(level) AS level",
    "float(growth) AS growth",
    f"zip_with(month_means, month_middles, (mean, at) -> float({_MONTH_SHARE_SQL})) AS months",
    "transform(weekday_means, mean -> float(mean / level / busy_share)) AS weekdays",
    "years",
    "busy_share",
    "recent_share",
    "n_rows",
    "middle",
    "last_day",
    "first_busy",
    "last_busy",
)


def _flag_active_days(train_df: DataFrame, series: Series) -> DataFrame:
    """Add busy_day for days with calls, open_day from the first call onwards, and each year's share of active days.

    Years are counted back from the group's last day.
    """
    group_window = Window.partitionBy(*series.keys)
    day = col("day")
    year_window = Window.partitionBy(*series.keys, "years_back")
    activity_rate = try_divide(
        count("busy_day").over(year_window), count("open_day").over(year_window)
    )
    return (
        train_df.select(
            *series.keys,
            F.abs(series.value).alias("calls"),
            unix_date(series.date).alias("day"),
            month(series.date).alias("month"),
            dayofweek(series.date).alias("weekday"),
        )
        .withColumn("busy_day", when(col("calls") > 0, day))
        .withColumn("open_day", when(day >= F.min("busy_day").over(group_window), day))
        .withColumn("days_back", F.max(day).over(group_window) - day)
        .withColumn("years_back", floor(col("days_back") / 365))
        .withColumn("year", struct("years_back", activity_rate.alias("busy_share")))
    )


@dataclass(frozen=True)
class GroupEncoding:
    """Target statistics from the training data: a table with one row per group, and their `overall` average.

    group_level is the mean target on days with calls. group_mean is the activity rate: the share of days with calls
    since the group's first call. Three factors are relative to the product of these two: group_weekday and group_month
    are the mean target for the row's weekday and month, including inactive days, and group_drift is the linear trend,
    held constant outside the training period. group_activity is the activity rate in the row's year relative to the
    group's usual rate. Dates after training use the latest year's rate, or that of the last few weeks if the group has
    reactivated. This distinguishes a closed group from a seasonally inactive one. group_profile is the product of all
    five factors. Statistics missing from a group's history fall back to the average across groups.

    group_scale converts a normalized prediction to calls. It equals the level, or 1 for a group that never had calls.
    """

    series: Series
    groups: DataFrame
    overall: Mapping[str, float | Sequence[float | None] | None]

    @classmethod
    def fit(cls, train_df: DataFrame, series: Series) -> "GroupEncoding":
        cell_stats = (
            _flag_active_days(train_df, series)
            .groupBy(*series.keys, "month", "weekday")
            .agg(*map(expr, _CELL_AGGREGATES))
        )
        group_stats = cell_stats.groupBy(*series.keys).agg(
            *map(expr, _GROUP_AGGREGATES)
        )
        groups = materialize(
            group_stats.selectExpr(*series.keys, *_ENCODING_EXPRESSIONS),
            "group-encoding",
        )
        overall = groups.selectExpr(
            "sum(n_rows) AS n_rows",
            "avg(level) AS level",
            "min(first_busy) AS first_busy",
            "max(last_busy) AS last_busy",
            _mean_array_sql("months", 12),
            _mean_array_sql("weekdays", 7),
        )
        return cls(series, groups, overall.first().asDict())

    @property
    def has_calls(self) -> bool:
        """Whether the training data contains any nonzero value."""
        return bool(self.overall["level"])

    def transform(self, rows: DataFrame) -> DataFrame:
        """Add the group's predictors and group_scale."""
        keys = self.series.keys
        date = f"`{self.series.date}`"
        day = f"unix_date({date})"
        clamped_day = f"least(greatest({day}, _g.first_busy), _g.last_busy)"
        yearly_rate = (
            f"try_element_at(_g.years, greatest(_g.last_day - {day}, 0) div 365)"
        )
        activity_rate = f"greatest({yearly_rate}, if({day} > _g.last_day, least(_g.recent_share, _g.busy_share), NULL))"
        relative_activity = f"if({day} >= _g.first_busy, coalesce({activity_rate} / _g.busy_share, 1), int(_g IS NULL))"
        factors = {
            "group_level": coalesce("_g.level", lit(self.overall["level"] or 0.0)),
            "group_mean": coalesce("_g.busy_share", lit(1.0)),
            "group_drift": expr(
                f"greatest(coalesce(1 + _g.growth * ({clamped_day} - _g.middle), 1), 0)"
            ),
            "group_activity": expr(relative_activity),
            "group_weekday": self._share("weekdays", f"dayofweek({date})"),
            "group_month": self._share("months", f"month({date})"),
        }
        derived_columns = {
            "group_profile": expr(
                "group_mean * group_drift * group_activity * group_weekday * group_month"
            ),
            "group_scale": expr("if(group_level > 0, group_level, 1)"),
        }
        lookup_df = self.groups.select(
            *keys, struct(*self.groups.drop(*keys).columns).alias("_g")
        )
        return (
            null_safe_join(rows, lookup_df, keys)
            .withColumns(factors)
            .withColumns(derived_columns)
            .drop("_g")
        )

    def _share(self, column: str, index_sql: str) -> Column:
        defaults = ", ".join(
            f"{1.0 if factor is None else factor!r}D" for factor in self.overall[column]
        )
        return expr(
            f"coalesce(element_at(_g.{column}, {index_sql}), element_at(array({defaults}), {index_sql}))"
        )
