"""Tests for keyed tables, the exported report and scratch storage."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from indexloom.schemas import (
    COMPOSITION_CHANGES,
    DAILY_COMPOSITION,
    INDEX_VALUES,
    MARKET_DATA,
    STOCKS,
    STORED_TABLES,
)
from indexloom.storage.files import Folder
from indexloom.storage.scratch import materialize, create_scratch_folder, staged
from indexloom.storage.warehouse import Warehouse
from tests.odd_market import write_tables
from tests.support import (
    day,
    create_dataframe,
    collect_sorted_rows,
    get_parquet_size_bytes,
)

PANEL_ROWS = [
    ("A", day(1), 1.0, 10.0),
    ("B", day(1), 2.0, 20.0),
    ("A", day(2), 3.0, 30.0),
    ("a", day(2), 4.0, 40.0),
]
UPDATE_ROWS = [("A", day(2), None, 31.0), ("C", day(3), 5.0, None)]
EXPECTED_MERGED_ROWS = [
    PANEL_ROWS[0],
    UPDATE_ROWS[0],
    PANEL_ROWS[1],
    UPDATE_ROWS[1],
    PANEL_ROWS[3],
]


def read_file_contents(folder) -> dict[Path, bytes]:
    return {
        path: path.read_bytes() for path in Path(folder).rglob("*") if path.is_file()
    }


@pytest.fixture(params=["written", "adopted"])
def panel(request, spark, warehouse, tmp_path):
    if request.param == "written":
        warehouse.market_data.upsert(create_dataframe(spark, MARKET_DATA, PANEL_ROWS))
    else:
        landing_dir = write_tables(tmp_path / "landed", market_data=PANEL_ROWS)
        warehouse.market_data.create(adopt=f"{landing_dir}/market_data.parquet")
    return warehouse.market_data


def test_create_tables_is_idempotent_and_preserves_rows(spark, warehouse, panel):
    warehouse.create_tables()
    warehouse.create_tables()
    for spec in STORED_TABLES:
        stored_df = Warehouse(spark, warehouse.location).table(spec).read()
        assert stored_df.dtypes == [
            (name, sql_type.lower()) for name, sql_type in spec.columns.items()
        ]
        assert stored_df.count() == (len(PANEL_ROWS) if spec is MARKET_DATA else 0)


def test_upsert_replaces_entire_row_and_is_idempotent(spark, panel):
    for _ in range(2):
        panel.upsert(create_dataframe(spark, MARKET_DATA, UPDATE_ROWS))
        assert collect_sorted_rows(panel.read()) == EXPECTED_MERGED_ROWS
    assert collect_sorted_rows(panel.read([day(1), day(3), day(9)])) == [
        PANEL_ROWS[0],
        PANEL_ROWS[1],
        UPDATE_ROWS[1],
    ]


def test_upsert_writes_only_affected_partitions_and_preserves_existing_files(
    spark, panel, tmp_path
):
    files_before = read_file_contents(tmp_path)
    snapshot_df = panel.read()
    panel.upsert(create_dataframe(spark, MARKET_DATA, UPDATE_ROWS))
    files_after = read_file_contents(tmp_path)
    assert files_before.items() <= files_after.items()
    assert {
        path.parent.name
        for path in files_after.keys() - files_before.keys()
        if path.suffix == ".parquet"
    } == {
        "trade_date=2024-01-02",
        "trade_date=2024-01-03",
    }
    assert collect_sorted_rows(snapshot_df) == sorted(PANEL_ROWS)


def test_amendments_act_as_upserts_and_are_merged_by_later_writes(
    spark, warehouse, panel
):
    start_position = panel.position()
    for rows in ([("A", day(2), 9.0, 9.0)], UPDATE_ROWS, UPDATE_ROWS):
        panel.amend(create_dataframe(spark, MARKET_DATA, rows))
    assert collect_sorted_rows(panel.read()) == EXPECTED_MERGED_ROWS
    assert collect_sorted_rows(panel.read([day(2)])) == [UPDATE_ROWS[0], PANEL_ROWS[3]]
    assert panel.dates_between(start_position, panel.position()) == [day(2), day(3)]
    panel.upsert(create_dataframe(spark, MARKET_DATA, [PANEL_ROWS[2]]))
    assert collect_sorted_rows(panel.read()) == sorted([*PANEL_ROWS, UPDATE_ROWS[1]])


def test_small_amendments_are_compacted_without_rewriting_large_table(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr("indexloom.storage.table._MAX_AMENDMENTS", 2)
    stocks_df = spark.range(20_000).selectExpr(
        "string(id) AS ticker", "md5(string(id)) AS company_name", "'' AS sector"
    )
    warehouse.stocks.amend(stocks_df)
    initial_size_bytes = get_parquet_size_bytes(warehouse.location)
    for version in range(4):
        warehouse.stocks.amend(
            create_dataframe(
                spark, STOCKS, [(str(version % 3), None, f"version {version}")]
            )
        )
    assert get_parquet_size_bytes(warehouse.location) < 1.05 * initial_size_bytes
    assert [
        len(folders) for folders in warehouse.stocks.current().amendments.values()
    ] == [2]
    updated_rows = collect_sorted_rows(
        warehouse.stocks.read().filter("sector <> '' OR ticker < '1'"),
        "ticker",
        "sector",
    )
    assert updated_rows == [("0", "version 3"), ("1", "version 1"), ("2", "version 2")]
    assert len(warehouse.stocks.superseded_folders()) == 3
    warehouse.stocks.amend(stocks_df)
    assert (
        not warehouse.stocks.current().amendments
        and warehouse.stocks.read().filter("sector = ''").count() == 20_000
    )


def test_failed_write_preserves_existing_rows(spark, panel):
    failing_df = create_dataframe(spark, MARKET_DATA, UPDATE_ROWS).repartition(2)
    failing_df = failing_df.withColumn(
        "price", F.expr("IF(ticker = 'C', raise_error('disk on fire'), price)")
    )
    with pytest.raises(Exception, match="disk on fire"):
        panel.upsert(failing_df, dates=[day(2), day(3)])
    assert collect_sorted_rows(panel.read()) == sorted(PANEL_ROWS)


def test_upsert_rejects_null_key(spark, panel):
    with pytest.raises(Exception, match="market_data.trade_date cannot be null"):
        panel.upsert(
            create_dataframe(spark, MARKET_DATA, [*UPDATE_ROWS, ("A", None, 1.0, 1.0)])
        )
    assert collect_sorted_rows(panel.read()) == sorted(PANEL_ROWS)


def test_task_retries_do_not_drop_or_duplicate_rows(spark, panel):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    panel.upsert(
        create_dataframe(spark, MARKET_DATA, UPDATE_ROWS).mapInArrow(
            fail_on_first_attempt, MARKET_DATA.ddl
        )
    )
    assert collect_sorted_rows(panel.read()) == EXPECTED_MERGED_ROWS


def test_replace_dates_clears_partition_with_no_incoming_rows(spark, panel):
    panel.replace_dates(
        create_dataframe(spark, MARKET_DATA, UPDATE_ROWS), [day(1), day(3)]
    )
    assert collect_sorted_rows(panel.read()) == [
        PANEL_ROWS[2],
        UPDATE_ROWS[1],
        PANEL_ROWS[3],
    ]


def test_merge_callback_receives_existing_rows_for_affected_dates(spark, panel):
    new_row = ("Z", day(2), 1.0, 1.0)
    panel.merge(
        create_dataframe(spark, MARKET_DATA, [new_row]),
        lambda stored, incoming: stored.unionByName(incoming),
    )
    assert collect_sorted_rows(panel.read()) == sorted([*PANEL_ROWS, new_row])


def test_backlog_lists_dates_written_since_last_checkpoint(spark, warehouse, panel):
    derived_table = warehouse.index_values
    dates, checkpoint = derived_table.backlog(panel, size=2)
    assert dates is None
    derived_table.overwrite(create_dataframe(spark, INDEX_VALUES, []), checkpoint)
    assert derived_table.backlog(panel, size=2).dates == []
    panel.upsert(create_dataframe(spark, MARKET_DATA, UPDATE_ROWS))
    assert derived_table.backlog(panel, size=2).dates == [day(2), day(3)]
    assert derived_table.backlog(panel, size=3).dates is None


def test_superseded_folders_lists_unreferenced_folders(spark, warehouse):
    table = warehouse.market_data
    table.upsert(create_dataframe(spark, MARKET_DATA, PANEL_ROWS))
    assert table.superseded_folders() == []
    table.upsert(create_dataframe(spark, MARKET_DATA, UPDATE_ROWS))
    (folder,) = table.superseded_folders()
    assert folder.endswith("trade_date=2024-01-02")
    assert not any(folder in file_uri for file_uri in table.read().inputFiles())


def test_upsert_batch_deduplicates_and_requires_order_by_for_conflicts(
    spark, warehouse
):
    batch_df = create_dataframe(
        spark,
        f"{STOCKS.ddl}, seq INT",
        [("A", "new", None, 2), ("A", "old", "x", 1), ("A", "new", None, 2)],
    )
    with pytest.raises(Exception, match="Conflicting rows for key"):
        warehouse.stocks.upsert_batch(batch_df)
    warehouse.stocks.upsert_batch(
        batch_df.filter("seq = 1").unionByName(batch_df.filter("seq = 1"))
    )
    assert collect_sorted_rows(warehouse.stocks.read()) == [("A", "old", "x")]
    warehouse.stocks.upsert_batch(batch_df, order_by=["seq"])
    assert collect_sorted_rows(warehouse.stocks.read()) == [("A", "new", None)]


def test_publish_text_does_not_overwrite_existing_file(spark, tmp_path):
    folder = Folder(spark, tmp_path)
    folder.publish_text("commits/1.json", "first")
    with pytest.raises(FileExistsError):
        folder.publish_text("commits/1.json", "second")
    assert folder.read_text("commits/1.json") == "first"


def test_scratch_tables_use_checkpoint_dir_and_staged_tables_are_deleted(spark):
    df = create_dataframe(spark, MARKET_DATA, PANEL_ROWS)
    materialized_df = materialize(df)
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    with staged(df) as staged_df:
        (staging_dir,) = {
            Path(urlparse(file_uri).path).parent for file_uri in staged_df.inputFiles()
        }
        assert staging_dir.parent == Path(urlparse(checkpoint_dir).path)
    assert not staging_dir.exists()
    assert collect_sorted_rows(materialized_df) == sorted(PANEL_ROWS)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_create_scratch_folder_requires_checkpoint_dir_on_cluster(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


def build_sheet_dataframes(spark, composition_rows, change_rows=()):
    index_value_rows = [
        (day(2), 0.1 + 0.2, None, -0.0, 1e22),
        (day(1), None, None, None, None),
    ]
    summary_rows = [(2, "b", None), (1, "# a", "x, y")]
    return {
        "index_performance": create_dataframe(spark, INDEX_VALUES, index_value_rows),
        "daily_composition": create_dataframe(
            spark, DAILY_COMPOSITION, composition_rows
        ),
        "composition_changes": create_dataframe(
            spark, COMPOSITION_CHANGES, change_rows
        ),
        "summary_metrics": create_dataframe(
            spark, "ordinal INT, metric STRING, value STRING", summary_rows
        ),
    }
