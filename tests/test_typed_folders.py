from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from ringplan.functions.cell_types import CELL_TYPES, infer_cell_type, read_as
from ringplan.operators.columns import named
from ringplan.queries import folders
from ringplan.sources.typed_folders import TypedFolder
from tests.support import assert_rows_equal, data_dir, day, drop, make_df, collect_rows
from tests.workbook_writer import make_workbook

VALUES_BY_TYPE = {
    "boolean": ["true", "FALSE", "True"],
    "double": [
        "0",
        "-0",
        "12",
        "+4",
        "0.5",
        ".5",
        "6.",
        "1.2e1",
        "0e0",
        "1E-400",
        "1e999",
    ],
    "date": ["2024-02-29", "0001-01-01"],
    "timestamp": [
        "2024-03-05T00:00:00-06:00",
        "2024-03-05 06:00:00.25Z",
        "2024-03-05T06:00",
        "2024-03-05 06:00+0530",
    ],
    "string": [
        *(
            "007",
            "-01",
            "00.5",
            "85%",
            "1,204",
            "7f",
            "NaN",
            "Infinity",
            ".",
            "1e",
            "٣",
            "1\n",
            "T",
            "yes",
            "true\n",
        ),
        *(
            "2023-02-29",
            "2024-3-5",
            "2024-03-05T",
            "2024-03-05T25:00:00",
            "2024-03-05 noon",
            "01:02:03",
        ),
    ],
    None: [None],
}

FILES = {
    "a.csv": "queue,calls,day,open,unused\n12,1,2024-01-01,true,\n13,2.5,2024-01-02,FALSE,NA\n",
    "b.csv": "day;calls;queue;calls\n2024-01-03T01:00:00+01:00;3;007;ignored\n",
    "c.csv": "calls,open\n4,\nn/a,\nn/a,\n",
    "header only.csv": "calls,source_file\n",
    "empty.csv": "",
}


@pytest.fixture(scope="module")
def typed(spark, tmp_path_factory):
    return TypedFolder(spark, drop(tmp_path_factory.mktemp("drop"), FILES))


def test_cells_cast_only_to_types_compatible_with_inferred_type():
    cells = [
        (value, dtype) for dtype, values in VALUES_BY_TYPE.items() for value in values
    ]
    text_col = col("text")
    result_df = make_df("text string, kind string", cells).select(
        text_col,
        infer_cell_type(text_col),
        *(read_as(text_col, name).isNotNull().alias(name) for name in CELL_TYPES),
    )
    assert_rows_equal(
        result_df,
        [
            (value, dtype, *(dtype in accepted for accepted in CELL_TYPES.values()))
            for value, dtype in cells
        ],
    )


def test_infers_types_per_file_and_breaks_ties_with_narrower_type(typed):
    assert_rows_equal(
        typed.file_types(),
        [
            ("a.csv", "queue", 2, "double", "string", "double", False),
            ("b.csv", "queue", 1, "string", "string", "double", True),
            ("a.csv", "calls", 2, "double", "string", "double", False),
            ("b.csv", "calls", 1, "double", "string", "double", False),
            ("c.csv", "calls", 3, "string", "string", "double", True),
            ("header only.csv", "calls", 0, None, "string", "double", False),
            ("a.csv", "day", 2, "date", "timestamp", "date", False),
            ("b.csv", "day", 1, "timestamp", "timestamp", "date", True),
            ("a.csv", "open", 2, "boolean", "boolean", "boolean", False),
            ("c.csv", "open", 0, None, "boolean", "boolean", False),
            ("a.csv", "unused", 0, None, None, None, False),
            ("header only.csv", "source_file", 0, None, None, None, False),
        ],
    )


def test_columns_are_widened_to_common_type_across_files(typed):
    df = typed.rows()
    assert {name: dtype for name, dtype in df.dtypes if dtype != "string"} == {
        "day": "timestamp",
        "open": "boolean",
    }
    assert sorted(
        collect_rows(df.filter("queue IS NOT NULL").select("queue", "day", "open"))
    ) == [
        ("007", datetime(2024, 1, 3, tzinfo=UTC), None),
        ("12", datetime(2024, 1, 1, tzinfo=UTC), True),
        ("13", datetime(2024, 1, 2, tzinfo=UTC), False),
    ]


def test_type_override_nulls_only_mismatched_values(typed):
    assert_rows_equal(
        typed.misfits(),
        [
            ("b.csv", "day", "date", "2024-01-03T01:00:00+01:00", 1),
            ("b.csv", "queue", "double", "007", 1),
            ("c.csv", "calls", "double", "n/a", 2),
        ],
    )
    assert_rows_equal(
        typed.rows({"calls": "double"}).select("calls"),
        [(1.0,), (2.5,), (3.0,), (4.0,), (None,), (None,)],
    )
    with pytest.raises(ValueError, match="No file has"):
        typed.rows({"Calls": "double"})
    with pytest.raises(ValueError, match="no cell type"):
        typed.rows({"calls": "int"})


def test_schema_inference_scans_all_rows(spark, tmp_path):
    typed_folder = TypedFolder(
        spark,
        drop(
            tmp_path,
            {"long.csv": "a,b\n" + "1,2024-01-01\n" * 30_000 + "x,2024-01-01\n"},
        ),
    )
    assert typed_folder.rows().dtypes[1:] == [("a", "string"), ("b", "date")]


def test_schema_inference_applies_to_workbooks(spark, tmp_path):
    (tmp_path / "site.xlsx").write_bytes(
        make_workbook(("date", "group", "volume"), ("2025-03-01", "007", 12))
    )
    assert_rows_equal(
        TypedFolder(spark, str(tmp_path), "xlsx").rows(),
        [("site.xlsx", day("2025-03-01"), "007", 12.0)],
    )


def test_empty_folder_has_no_inferred_types(spark, tmp_path):
    typed_folder = TypedFolder(spark, str(tmp_path))
    assert (
        typed_folder.rows().columns == ["source_file"]
        and typed_folder.file_types().isEmpty()
        and typed_folder.misfits().isEmpty()
    )


def test_inferred_schema_preserves_all_sample_export_values(spark, tmp_path):
    types_df = folders.infer_export_schema(spark, data_dir("sf0.001"), str(tmp_path))
    output_df = spark.read.parquet(str(tmp_path)).drop("source_file")
    counts = output_df.agg(
        *(F.count(named(name)) for name in output_df.columns)
    ).first()
    expected_df = (
        types_df.fillna("string").groupBy("column_name", "folder_type").sum("n_values")
    )
    assert_rows_equal(
        expected_df,
        [(*column, count) for column, count in zip(output_df.dtypes, counts)],
    )
    assert "timestamp" in dict(output_df.dtypes).values()
