import pytest

from highseason import Output
from highseason.catalog import JOBS
from highseason.cli import main
from highseason.plans.reporting import evaluate_measures
from tests.support import assert_same_rows, collect_rows


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(JOBS) <= set(capsys.readouterr().out.split())


def test_analysis_result_is_published_under_job_name(spark, awkward_data, output):
    options = "--measures hotel_nights yoy --by territory year --filter year=2024 --filter year=2025"
    main(
        [
            "evaluate_measures",
            awkward_data,
            "--output",
            output,
            *options.split(),
            "--filter",
            "is_island=true",
        ]
    )
    filters = {"year": [2024, 2025], "is_island": True}
    expected = collect_rows(
        evaluate_measures(
            spark, awkward_data, ["hotel_nights", "yoy"], ["territory", "year"], filters
        )
    )
    assert expected
    assert_same_rows(
        collect_rows(Output(spark, output).current().read("evaluate_measures")),
        expected,
    )


def test_statements_run_in_order(spark, awkward_data, capsys):
    create_view_sql = "CREATE OR REPLACE TEMP VIEW foreign_guests AS SELECT market FROM dim_market WHERE market_key = 3"
    main(
        [
            "sql_over_star",
            awkward_data,
            "--sql",
            create_view_sql,
            "--sql",
            "SELECT * FROM foreign_guests",
        ]
    )
    assert "International" in capsys.readouterr().out


def test_focus_option_filters_output_or_fails_fast_if_unsupported(
    spark, awkward_data, output
):
    main(["overview_report", awkward_data, "--output", output, "--focus", "2"])
    for table in ("overview_cards", "overview_series"):
        assert {
            row.region_key
            for row in Output(spark, output).current().read(table).collect()
        } == {2}
    with pytest.raises(SystemExit):
        main(["island_vs_mainland", awkward_data, "--focus", "2"])


def test_sql_script_publishes_every_query_result(spark, awkward_data, tmp_path, output):
    script = """
        -- A comment; it's no statement.
        CREATE OR REPLACE TEMP VIEW markets AS SELECT * FROM dim_market;
        SELECT count(*) AS `n;` FROM markets; /* ; */
        SELECT 'a;b\\';' AS text;
        ;
        SELECT 1 AS n, 2 AS n WHERE false -- The end.
    """
    (tmp_path / "script.sql").write_text(script)
    main(
        [
            "run_sql_script",
            awkward_data,
            "--script",
            str(tmp_path / "script.sql"),
            "--output",
            output,
        ]
    )
    current = Output(spark, output).current()
    expected = {"answer_2": [(3,)], "answer_3": [("a;b';",)], "answer_4": []}
    assert {
        table: current.read(table).collect() for table in current.tables
    } == expected

    result_df = JOBS["run_sql_script"](
        spark, awkward_data, "SELECT 1e9 AS a, 2.00 AS a, 0.5 AS `b.c`", output
    )
    assert result_df.collect() == [(1, ["a", "a", "b.c"], ["1000000000", "2", "0.5"])]
    assert list(Output(spark, output).current().tables) == ["answer_1"]


def test_measure_jobs_agree_on_partial_year_yoy(spark, sample_data, output):
    main(
        [
            "measures_under_slicers",
            sample_data,
            "--output",
            output,
            "--filter",
            "year=2026",
        ]
    )
    actual_df = (
        Output(spark, output)
        .current()
        .read("measures_under_slicers")
        .select("region_key", "yoy")
    )
    expected_df = evaluate_measures(
        spark, sample_data, ["yoy"], ["region_key"], {"year": 2026}
    )
    assert_same_rows(collect_rows(actual_df), collect_rows(expected_df))
