"""Helpers shared by the tests."""

import math
import os
import random
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ringplan.filesystem import Location
from ringplan.sources.tables import (
    COLUMN_MAPPING_SCHEMA,
    QUEUE_EXPORT_SCHEMA,
    QUEUE_LIST_SCHEMA,
    VOICE_DAILY_SCHEMA,
)
from ringplan.workspace import new_scratch_path

day = date.fromisoformat


def data_dir(name: str) -> str:
    """Return the path of a sample warehouse under TEST_DATA_DIR."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample warehouses.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def run_sql(warehouse_dir: str, statement: str) -> pa.Table:
    """Run DuckDB SQL over a warehouse's tables."""
    with duckdb.connect() as connection:
        for table_path in Path(warehouse_dir).glob("*.parquet"):
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.read_parquet(str(files)).create_view(table_path.stem)
        return pa.table(connection.sql(statement))


def make_df(schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a small DataFrame from a DDL schema and row tuples."""
    struct = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(struct.names, row, strict=True)) for row in rows],
        to_arrow_schema(struct),
    )
    return SparkSession.active().createDataFrame(table, struct)


def drop(directory: Path, files: dict[str, str]) -> str:
    """Write text files to a directory and return its path."""
    for name, content in files.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_bytes(content.encode())
    return str(directory)


def days(first: str, last: str) -> list[date]:
    return [
        day(first) + timedelta(offset)
        for offset in range((day(last) - day(first)).days + 1)
    ]


def make_volumes_df(rows: Iterable[Sequence]) -> DataFrame:
    return make_df(VOICE_DAILY_SCHEMA, rows)


def make_weekly_rows(
    group: str, values: Iterable[float | None], first: str = "2022-01-03"
) -> list[tuple]:
    """Build volume rows for one group at weekly intervals."""
    return [
        (group, day(first) + timedelta(weeks=week), value)
        for week, value in enumerate(values)
    ]


def make_seasonal_rows(
    levels: dict[str, float], first: str = "2022-01-01", last: str = "2025-02-14"
) -> list[tuple]:
    """Generate daily volume rows with weekly and yearly seasonality, a mild upward trend and seeded noise."""
    rows = []
    for group, level in levels.items():
        rng = random.Random(group)
        for i, call_date in enumerate(days(first, last)):
            weekly = (1.3, 1.2, 1.1, 1.1, 1.0, 0.6, 0.3)[call_date.weekday()]
            yearly = 1 + 0.2 * math.sin(math.tau * call_date.timetuple().tm_yday / 365)
            rows.append(
                (
                    group,
                    call_date,
                    level * weekly * yearly * (1 + i / 5000) * rng.gauss(1, 0.04),
                )
            )
    return rows


def make_export_row(
    queue, start, incoming="1", handled="0", abandoned_30s=None, **overrides
) -> dict:
    """Build a raw export row. Unless set here, `make_exports_df` adds a default file and a distinct line number."""
    return {
        "queue_name": queue,
        "start_interval": start,
        "contacts_incoming": incoming,
        "contacts_handled": handled,
        "contacts_abandoned_30s": abandoned_30s,
        **overrides,
    }


def make_exports_df(rows: Iterable[dict]) -> DataFrame:
    column_names = StructType.fromDDL(QUEUE_EXPORT_SCHEMA).names
    default_metadata = {
        "site_id": 1,
        "source_file": "a.csv",
        "delivered_at": datetime(2025, 1, 10),
    }
    records = (
        default_metadata | {"line_no": line_no} | row
        for line_no, row in enumerate(rows, start=2)
    )
    return make_df(
        QUEUE_EXPORT_SCHEMA,
        ([row.get(name) for name in column_names] for row in records),
    )


def queue_list(rows: Iterable[Sequence]) -> DataFrame:
    """Create a single-country queue list from (queue, channel, continent, brand, category) tuples."""
    return make_df(
        QUEUE_LIST_SCHEMA, ((*row[:3], "Portugal", *row[3:], None) for row in rows)
    )


MAPPING_ROWS = (
    ("start_interval", "startinterval", "No"),
    ("service_level_pct", "service_level", "Yes"),
    ("contacts_incoming", "calls_incoming", "Yes"),
    ("queue_name", "queue", "Yes"),
    ("contacts_handled", "calls_handled_inbound", "Yes"),
    ("contacts_abandoned_30s", "calls_abandoned_30s", "Yes"),
    ("occupancy_pct", "occupancy", "yes"),
    ("interaction_date", "interaction_date", "Yes"),
)


def make_mapping_df(rows: Iterable[Sequence] = MAPPING_ROWS) -> DataFrame:
    return make_df(
        COLUMN_MAPPING_SCHEMA,
        [(*row, sheet_row) for sheet_row, row in enumerate(rows, start=2)][::-1],
    )


def _to_arrow(table: DataFrame | pa.Table) -> pa.Table:
    return table.toArrow() if isinstance(table, DataFrame) else table


def collect_rows(table: DataFrame | pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in _to_arrow(table).columns)))


def _is_number(value: object) -> bool:
    return isinstance(value, float) and not math.isnan(value)


def _sort_key(row: Sequence) -> tuple:
    return [repr(cell) for cell in row if not _is_number(cell)], [
        round(cell, 5) for cell in row if _is_number(cell)
    ]


def _cells_equal(left: object, right: object) -> bool:
    if _is_number(left) and _is_number(right):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=2e-9)
    return repr(left) == repr(right)


def assert_rows_equal(
    actual: DataFrame | pa.Table, expected: Iterable[Sequence]
) -> None:
    """Assert that rows match in any order, including duplicates. Doubles are compared with a tolerance."""
    actual_rows = sorted(collect_rows(actual), key=_sort_key)
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_cells_equal, left, right)
        ), f"{left} instead of {right}"


def assert_tables_equal(actual: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that two tables have the same column names, types and rows."""
    actual_table = _to_arrow(actual)
    assert [(f.name, f.type) for f in actual_table.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert_rows_equal(actual_table, collect_rows(expected))


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def list_scratch_tables() -> set[str]:
    """Return the names of this application's entries in the shared scratch directory."""
    spark = SparkSession.active()
    return set(
        Location(spark, new_scratch_path(spark, "any").rpartition("/")[0]).names()
    )


@contextmanager
def settings(overrides: dict[str, str]) -> Iterator[None]:
    """Temporarily override session config. On exit, keys revert to their defaults, not their previous values."""
    conf = SparkSession.active().conf
    for name, value in overrides.items():
        conf.set(name, value)
    try:
        yield
    finally:
        for name in overrides:
            conf.unset(name)


class SimulatedCrash(Exception):
    """Raised to simulate the process being killed."""


def stop(*_args, **_kwargs):
    raise SimulatedCrash


def run_for_selected_params(
    request: pytest.FixtureRequest, param_name: str, func: Callable
) -> dict[object, Future]:
    """Call `func` for each value of `param_name` among the selected tests that use the requesting fixture.

    Calls run concurrently because one small query leaves most cores idle. Results are returned as futures,
    so an exception is raised only in the corresponding test.
    """
    dependent_tests = (
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    )
    values = [
        item.callspec.params[param_name]
        for item in dependent_tests
        if item.module is request.module
    ]
    with ThreadPoolExecutor(4) as pool:
        return {value: pool.submit(func, value) for value in values}
