from datetime import date
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pytest

from highseason import Output
from highseason.plans.handover import publish_current_outputs
from highseason.sources.csv_tables import read_csv, write_csv
from highseason.sources.outputs import publish
from highseason.sources.storage import new_work_folder_path, get_shared_folder
from tests.support import list_data_files, write_tables


def figures(spark, *rows):
    return spark.createDataFrame(rows, "date_key int, value int").coalesce(1)


def test_interrupted_run_does_not_publish_or_delete_data(spark, output):
    publish(spark, output, first=spark.range(1), second=spark.range(1))
    files_before = list_data_files(output)
    with pytest.raises(InterruptedError), Output(spark, output).publishing() as draft:
        draft.write("first", spark.range(2))
        raise InterruptedError
    assert Output(spark, output).current().read("first").count() == 1

    publish(spark, output, first=spark.range(3))
    current = Output(spark, output).current()
    assert (
        current.number,
        current.read("first").count(),
        current.read("second").count(),
    ) == (2, 3, 1)
    assert files_before < list_data_files(output)


def test_concurrent_runs_publish_only_the_first_commit(spark, output):
    with pytest.raises(FileExistsError), Output(
        spark, output
    ).publishing() as conflicting_draft:
        conflicting_draft.write("table", spark.range(1))
        publish(spark, output, table=spark.range(2))
    assert Output(spark, output).current().read("table").count() == 2


def test_write_parts_overwrites_only_specified_periods(spark, output):
    publish(spark, output, fact=figures(spark, (1, 0), (2, 0), (3, 0), (4, 0)))
    for periods, rows in [([2, 3], [(2, 1), (3, 1)]), ([3, 4, 5], [(5, 2)]), ([], [])]:
        with Output(spark, output).publishing() as draft:
            draft.write_parts("fact", figures(spark, *rows), periods)
    current = Output(spark, output).current()
    assert sorted(current.read("fact").collect()) == [(1, 0), (2, 1), (5, 2)]
    assert sorted(current.read("fact", [2, 3]).collect()) == [(2, 1)]

    with Output(spark, output).publishing() as draft:
        draft.write_parts("fact", figures(spark), [2])
    assert sorted(folder[:9] for folder in draft.folders_in_use()) == [
        "v00000001",
        "v00000003",
        "v00000005",
    ]


def test_reading_unpublished_table_raises_key_error(spark, output):
    with pytest.raises(KeyError, match="no published table"):
        Output(spark, output).current().read("fact")


def make_stub_session(master: str, conf: dict) -> SimpleNamespace:
    """Return a minimal SparkSession stub for resolving the shared folder."""
    context = SimpleNamespace(master=master, folder=None)
    context.getCheckpointDir = lambda: context.folder
    context.setCheckpointDir = lambda folder: setattr(context, "folder", folder)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_cluster_session_requires_checkpoint_dir():
    cluster_session = make_stub_session(
        "yarn", {"spark.checkpoint.dir": "hdfs:///work/"}
    )
    assert new_work_folder_path(cluster_session).startswith("hdfs:///work/highseason-")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_stub_session("yarn", {}))


def test_local_session_reuses_one_temporary_folder():
    local_session = make_stub_session("local[2]", {})
    assert (
        get_shared_folder(local_session)
        == get_shared_folder(local_session)
        == local_session.sparkContext.folder
    )


def test_csv_round_trip_preserves_values(spark, output):
    texts = [
        None,
        "",
        " ",
        ' a, "b" ',
        "Á\\",
        '\\"',
        "x\ny",
        "x\r\ny",
        "x\r",
        "#note",
        "null",
        "🏝",
    ]
    rows = [
        (text, index, Decimal("1e-8"), 0.1 + 0.2, date(1, 1, 1), True)
        for index, text in enumerate(texts)
    ]
    rows.append((None, len(rows), None, None, None, None))
    schema = (
        "text string, at int, amount decimal(20,8), mean double, day date, flag boolean"
    )
    df = spark.createDataFrame(rows, schema)
    write_csv(df.coalesce(1), output)
    assert read_csv(spark, output, df.schema).orderBy("at").collect() == rows


def test_current_outputs_contain_only_the_latest_run(spark, tmp_path, output):
    source = write_tables(
        tmp_path / "input",
        regions=[
            (1, "Norte", "Total", False, 1, None),
            (2, "Norte", "Alta", False, 1, None),
        ],
        region_labels=[("Norte", "Alta", 2)],
        stored_hotel=[
            (201001, 1, 1, 1, 30),
            (202501, 1, 1, 1, 70),
            (202501, 1, 2, 1, 9),
        ],
        stored_international=[(202501, 1, 4, None, None, None, None)],
        hotel_export=[("Norte", "Alta", None, "Pernoctaciones", None, "2025M02", "5")],
    )
    assert sorted(publish_current_outputs(spark, source, output).collect()) == [
        (1, 1, 3, 1, 100, 4, 1, 70, 4),
        (1, 2, 0, 0, None, None, 0, None, None),
        (2, 1, 0, 0, None, None, 0, None, None),
        (2, 2, 1, 0, 5, None, 1, 5, None),
    ]
    lines = {
        line
        for path in Path(output, "current/fact_hotel").glob("*.csv")
        for line in path.read_text().split()
    }
    assert lines == {
        "date_key,region_key,market_key,travellers,overnight_stays",
        "202502,2,1,,5",
    }
