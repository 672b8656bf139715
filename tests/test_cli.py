import pytest

from ringplan.cli import main
from ringplan.queries import queues, review, roster, series, streams
from tests.support import (
    assert_rows_equal,
    assert_tables_equal,
    data_dir,
    day,
    collect_rows,
    run_sql,
    make_seasonal_rows,
    make_volumes_df,
)
from tests.workbook_writer import make_workbook

HOLIDAYS = [
    ("United States", "0.5"),
    ("United States", "0"),
    ("United States", ""),
    ("Canada", "9"),
]


def run(command, **options):
    main(
        [
            command,
            *(f"--{name.replace('_', '-')}={value}" for name, value in options.items()),
        ]
    )


def sample(table_name):
    return f"{data_dir('sf0.001')}/{table_name}.parquet"


def test_headcount_writes_expected_output(spark, tmp_path):
    run("headcount", roster=sample("roster"), as_of="2025-03-01", output=tmp_path)
    assert_tables_equal(
        spark.read.parquet(str(tmp_path)),
        run_sql(data_dir("sf0.001"), roster.ROSTER_HEADCOUNT_SQL),
    )


def test_accepts_catalog_table_as_input(spark, tmp_path):
    spark.read.parquet(sample("roster")).createOrReplaceTempView("staff")
    run("headcount", roster="table:staff", as_of="2025-03-01", output=tmp_path)
    assert_tables_equal(
        spark.read.parquet(str(tmp_path)),
        run_sql(data_dir("sf0.001"), roster.ROSTER_HEADCOUNT_SQL),
    )


def test_track_record_writes_expected_output(spark, tmp_path):
    input_paths = {
        "volumes": sample("voice_daily"),
        "predictions": sample("model_forecasts"),
    }
    run(
        "track-record",
        **input_paths,
        table=tmp_path / "tables",
        output=tmp_path / "out",
    )
    expected = run_sql(data_dir("sf0.001"), review.FORECAST_TRACK_RECORD_SQL)
    assert_tables_equal(spark.read.parquet(str(tmp_path / "out")), expected)


def test_query_without_output_path_prints_all_rows(capsys):
    run("query", name="time_split", data=data_dir("sf0.001"))
    stdout = capsys.readouterr().out
    assert "2022-01-01" in stdout and stdout.count("\n") == 1 + len(
        run_sql(data_dir("sf0.001"), series.TIME_SPLIT_SQL)
    )


def test_forecast_for_another_year_uses_custom_models_rules_and_holidays(
    spark, tmp_path, capsys
):
    make_volumes_df(
        make_seasonal_rows({"desk": 200}, "2025-01-01", "2026-02-14")
    ).write.parquet(str(tmp_path / "volumes"))
    csv_paths = {"rules": tmp_path / "rules.csv", "holidays": tmp_path / "holidays.csv"}
    csv_paths["rules"].write_text(
        "rule_id,layer_no,priority,start_date,end_date,weekday_no,factor\n1,1,1,2026-07-03,2026-07-04,,3\n"
    )
    holiday_lines = (
        f"North America,{country},2026-07-04,,{factor}" for country, factor in HOLIDAYS
    )
    csv_paths["holidays"].write_text(
        "\n".join(
            ["continent,country,holiday_date,holiday_name,factor", *holiday_lines]
        )
    )
    directories = {"volumes": tmp_path / "volumes", "output": tmp_path / "out"}
    run(
        "forecast",
        **directories,
        **csv_paths,
        as_of="2026-03-01",
        models="trend_seasonal:n_changepoints=2",
    )
    assert "trend_seasonal" in capsys.readouterr().out
    report_df = spark.read.parquet(
        str(
            tmp_path
            / "out"
            / "forecasts"
            / "channel=voice"
            / "snapshot_date=2026-03-15"
        )
    )
    adjusted_df = report_df.filter("forecast != base_forecast").selectExpr(
        "call_date", "forecast / base_forecast"
    )
    assert_rows_equal(
        adjusted_df, [(day("2026-07-03"), 3.0), (day("2026-07-04"), 0.75)]
    )


def test_queue_metrics_reads_and_writes_csv(tmp_path):
    inputs = {
        "drop/site.csv": "Line,From,In,Done,Lost\n007,2025-01-01,9,5,2\n",
        "queues.csv": "queue,channel,continent,country,brand,category,notes\n007,Voice,Europe,Portugal,Alpha,,\n",
        "mapping.csv": (
            "original_name,new_name,active,sheet_row\nLine,queue,Yes,2\nFrom,startinterval,No,3\n"
            "In,calls_incoming,Yes,4\nDone,calls_handled_inbound,Yes,5\nLost,calls_abandoned_30s,Yes,6\n"
            "interaction_date,interaction_date,Yes,7\n"
        ),
    }
    (tmp_path / "drop").mkdir()
    for name, text in inputs.items():
        (tmp_path / name).write_text(text)
    csv_paths = {"mapping": tmp_path / "mapping.csv", "queues": tmp_path / "queues.csv"}
    run(
        "queue-metrics",
        folder=tmp_path / "drop",
        **csv_paths,
        output=tmp_path / "out",
        file_format="csv",
    )
    (part_file,) = (tmp_path / "out").glob("part-*")
    assert part_file.read_text().splitlines()[1:] == [
        "2025-01-01,Europe,Portugal,Alpha,,Voice,7.0"
    ]


def test_type_folder_writes_typed_rows_and_type_mismatches(spark, tmp_path):
    (tmp_path / "site.csv").write_text("calls,Calls,\n1,2,true\n3,4,false\n5,n/a,\n")
    run("type-folder", folder=tmp_path, output=tmp_path / "out")
    typed_df, mismatches_df = (
        spark.read.parquet(str(tmp_path / "out" / name)) for name in ("rows", "misfits")
    )
    assert typed_df.dtypes == [
        ("source_file", "string"),
        ("calls", "double"),
        ("Calls_", "string"),
        ("_", "boolean"),
    ]
    assert_rows_equal(mismatches_df, [("site.csv", "Calls", "double", "n/a", 1)])


def test_refresh_publishes_daily_table(spark, tmp_path):
    run(
        "refresh-daily",
        exports=sample("queue_export"),
        queues=sample("queue_list"),
        table=tmp_path,
        batch="all",
    )
    expected = run_sql(data_dir("sf0.001"), queues.QUEUE_DAILY_INCREMENTAL_SQL)
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "daily")), collect_rows(expected)
    )


def test_merge_workbooks_writes_plain_parquet(spark, tmp_path):
    (tmp_path / "site.xlsx").write_bytes(
        make_workbook(("date", "Staff_group", "volume"), ("2025-03-01", "New desk", 12))
    )
    run(
        "merge-workbooks",
        volumes=sample("voice_daily"),
        folder=tmp_path,
        table=tmp_path / "table",
        batch="march",
    )
    merged_df = spark.read.parquet(str(tmp_path / "table" / "rows"))
    assert_rows_equal(
        merged_df.filter("outcome != 'kept'").select("staff_group", "volume"),
        [("New desk", 12.0)],
    )


def test_follow_spells_stops_after_processing_available_data(spark, tmp_path):
    run("follow-spells", source=sample("queue_export"), table=tmp_path)
    expected = run_sql(data_dir("sf0.001"), streams.STREAM_QUEUE_ACTIVE_SPELLS_SQL)
    assert_tables_equal(
        spark.read.parquet(str(tmp_path / "rows")).drop("part"), expected
    )


def test_reports_missing_required_option(capsys):
    with pytest.raises(SystemExit):
        run("forecast", volumes="volumes", output="out")
    assert "required: --as-of" in capsys.readouterr().err
