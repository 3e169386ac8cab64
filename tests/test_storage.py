import shutil
from pathlib import Path
from unittest.mock import MagicMock

import pytest

from stagetrace.functions.clock import from_epoch_millis
from stagetrace.operators.frames import create_literal_df
from stagetrace.plans.history import change_feed, list_versions
from stagetrace.plans.incremental import SUMMARY_TABLE
from stagetrace.plans.lakehouse import (
    ensure_summary_table,
    inspect_tables,
    remote_catalog_binding,
    report_snapshots,
    summarize_object_inventory,
)
from stagetrace.sources.object_store import list_objects, read_metadata_files
from stagetrace.sources.tables import SCHEMAS
from stagetrace.storage.catalog import TableNotFoundError, Warehouse, read_table
from stagetrace.storage.files import Files
from stagetrace.storage.iceberg import CatalogUnavailableError, RestCatalog, SqlCatalog
from stagetrace.storage.reading_history import ReadingHistory
from stagetrace.storage.scratch import shared_folder, staged
from stagetrace.storage.versioned import TableSpec, UnknownVersionError, VersionedTable
from tests.compare import assert_same_rows

SPEC = TableSpec("key string, value int", ["key"])
INITIAL_ROWS = [("a", 1), ("b", 1), ("b", 1), (None, 1), ("gone", 1)]
CURRENT_ROWS = [("a", 1), ("b", 2), (None, 2), ("", 2)]


@pytest.fixture
def frame(spark):
    return lambda *rows: create_literal_df(spark, rows, SPEC.schema)


@pytest.fixture
def table(spark, frame, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "table"), SPEC)
    table.commit(1, frame(*INITIAL_ROWS))
    table.commit(
        2,
        frame(("b", 2), (None, 2), ("", 2)),
        replaced=frame(("gone", 0), ("b", 0), (None, 0)),
    )
    return table


def test_commit_replaces_rows_by_key_and_is_idempotent(spark, table, frame):
    table.commit(2, frame(("a", 9)))
    reopened = VersionedTable(spark, table.location, SPEC)
    assert_same_rows(reopened.read(), CURRENT_ROWS)
    assert_same_rows(reopened.read(1), INITIAL_ROWS)
    assert_same_rows(
        list_versions(reopened).drop("made_current_at"),
        [(1, None, False), (2, 1, True)],
    )
    with pytest.raises(UnknownVersionError, match=r"no version 3, only \[1, 2\]"):
        reopened.read(3)
    reopened.commit(3, frame((None, 3), ("b", 3), ("b", 4)))
    assert_same_rows(
        reopened.read(), [("a", 1), ("", 2), (None, 3), ("b", 3), ("b", 4)]
    )


def test_packed_partitions_support_pruning_upserts_and_compaction(
    spark, frame, tmp_path
):
    spec = TableSpec(SPEC.schema, SPEC.keys, partition="left(key, 1)")
    table = VersionedTable(spark, str(tmp_path), spec)
    table.commit(1, frame(("a1", 1), ("a2", 1), ("b1", 1), ("c1", 1)), packed=True)
    table.commit(2, frame(("a1", 2), ("d1", 2)))
    table.commit(3, frame(("b1", 3), ("a3", 3)), packed=True)
    table.commit(4, frame(), packed=True)
    input_files = table.read(wanted="d".__eq__).inputFiles()
    assert sorted(Path(file).parent.name for file in input_files) == [
        "part=d",
        "part=d.deletes",
    ]
    for _ in range(2):
        table = VersionedTable(spark, str(tmp_path), spec)
        assert_same_rows(
            table.read(wanted="a".__eq__), [("a1", 2), ("a2", 1), ("a3", 3)]
        )
        assert_same_rows(
            table.read(),
            [("a1", 2), ("a2", 1), ("a3", 3), ("b1", 3), ("c1", 1), ("d1", 2)],
        )
        table.compact()
    assert len(table.read().inputFiles()) == 1


def test_conflicting_commit_from_second_writer_is_rejected(spark, table, frame):
    second_writer = VersionedTable(spark, table.location, SPEC)
    table.commit(3, frame())
    with pytest.raises(FileExistsError):
        second_writer.commit(3, frame(("a", 9)))
    assert_same_rows(VersionedTable(spark, table.location, SPEC).read(), CURRENT_ROWS)


def test_compaction_and_expiry_retain_only_current_rows(spark, table):
    for _ in range(2):
        table.compact()
        assert table.expire() == []
        files = [str(file) for file in Path(table.location).glob("data/**/*.parquet")]
        assert len(files) == 1
        assert_same_rows(
            spark.read.parquet(*files).select("key", "value"), CURRENT_ROWS
        )
        assert_same_rows(table.read(2), CURRENT_ROWS)
    with pytest.raises(UnknownVersionError):
        table.read(1)


def test_interrupted_compaction_leaves_table_readable(spark, table, monkeypatch):
    monkeypatch.setattr(Files, "create_json", MagicMock(side_effect=OSError))
    with pytest.raises(OSError):
        table.compact()
    assert_same_rows(VersionedTable(spark, table.location, SPEC).read(), CURRENT_ROWS)


def test_expiry_reports_unowned_files_without_deleting_them(spark, table, tmp_path):
    copied_table = VersionedTable(
        spark, str(shutil.copytree(table.location, tmp_path / "inherited")), SPEC
    )
    existing_paths = {str(path) for path in Path(copied_table.location).glob("*/[!.]*")}
    copied_table.compact()
    assert set(copied_table.expire()) == existing_paths
    assert all(Path(path).exists() for path in existing_paths)
    assert (
        copied_table.versions()
        == VersionedTable(spark, copied_table.location, SPEC).versions()
        == [2]
    )


def test_commits_retain_all_versions_without_rewriting_files(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), SUMMARY_TABLE)
    for version in range(1, 121):
        product = (f"SN{version % 2}", "m1", *[None] * 6, version)
        table.commit(version, create_literal_df(spark, [product], SUMMARY_TABLE.schema))
    assert len(list(tmp_path.glob("data/*/part=all/*.parquet"))) == 120
    assert_same_rows(table.read(1).select("serial_no", "cnt_sensor_a"), [("SN1", 1)])
    expected = [(1, "insert", 1), (2, "insert", 2)]
    for version in range(3, 121):
        expected += [
            (version, "update_before", version - 2),
            (version, "update_after", version),
        ]
    assert_same_rows(
        change_feed(table).select("version", "change_type", "cnt_sensor_a"), expected
    )


def test_catalog_table_retains_requested_versions_across_compaction(
    spark, frame, tmp_path
):
    table = Warehouse(spark, str(tmp_path)).create_table("upkeep", "t", SPEC)
    for version in range(1, 5):
        table.commit(
            version,
            frame(("last", version), (str(version), 0)),
            frame(("last", 0), (str(version - 2), 0)),
        )
        if version == 2:
            table.compact()
    assert table.expire(keep=2) == [] and table.versions() == [3, 4]
    assert len(list(tmp_path.glob("upkeep/t/*/data/segment*"))) == 3
    assert_same_rows(spark.table("upkeep.t"), [("last", 4), ("3", 0), ("4", 0)])
    assert_same_rows(table.read(3), [("last", 3), ("2", 0), ("3", 0)])
    assert_same_rows(table.written_by(4), [("last", 4), ("4", 0)])


def test_catalog_table_can_be_read_reopened_and_recreated(spark, frame, tmp_path):
    with pytest.raises(TableNotFoundError, match="named.t does not exist yet"):
        read_table(spark, "named", "t")
    Warehouse(spark, str(tmp_path)).create_table(
        "named", "t", SPEC, frame(("a", 1), ("b", 1))
    )
    Warehouse(spark, str(tmp_path)).open_table("named", "t").commit(2, frame(("b", 2)))
    assert_same_rows(read_table(spark, "named", "t"), [("a", 1), ("b", 2)])

    Warehouse(spark, str(tmp_path)).create_table("named", "t", SPEC)
    assert_same_rows(read_table(spark, "named", "t"), [])
    with pytest.raises(TableNotFoundError, match="Tables in named: t"):
        Warehouse(spark, str(tmp_path)).open_table("named", "other")
    with pytest.raises(ValueError, match="no valid name"):
        Warehouse(spark, str(tmp_path)).create_table("named", "../t", SPEC)


def test_name_collision_does_not_drop_managed_table(spark, frame, tmp_path):
    frame(("a", 1)).write.saveAsTable("default.theirs_segments")
    with pytest.raises(ValueError, match="is taken"):
        Warehouse(spark, str(tmp_path)).create_table("default", "theirs", SPEC)
    assert_same_rows(spark.table("default.theirs_segments"), [("a", 1)])


def test_reading_history_fetches_requested_times_with_predicate_pushdown(
    spark, tmp_path, capsys
):
    ten_minute_df = spark.range(-144, 288).selectExpr(
        "id",
        f"{from_epoch_millis('id * 600000')} AS sensor_time",
        "double(id) AS value_1",
        "value_1 AS value_2",
    )
    history = ReadingHistory(spark, str(tmp_path))
    machines_expr = "explode(array('m1', 'm2')) AS equipment_id"
    readings_df = ten_minute_df.selectExpr(
        "*", "'process_1' AS process", machines_expr, "'' AS status"
    )
    history.add(1, readings_df)
    requested_df = readings_df.where(
        "id % 12 = 0 AND id <= 144 AND equipment_id = 'm1'"
    )
    fetched_df = history.during(requested_df, "sensor_time", "sensor_time")

    assert requested_df.join(
        fetched_df, ["equipment_id", "sensor_time", "value_1"], "left_anti"
    ).isEmpty()
    assert (
        fetched_df.count() < ten_minute_df.count() / 3
        and fetched_df.where("equipment_id = 'm2'").isEmpty()
    )
    fetched_df.explain("formatted")
    pushed_filters = capsys.readouterr().out.partition("PushedFilters")[2]
    assert (
        "GreaterThanOrEqual(sensor_ms" in pushed_filters
        and "EqualTo(slot" in pushed_filters
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    session = MagicMock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(session)


def test_staged_files_are_removed_after_use(spark, frame):
    with staged(spark, frame(("a", 1))) as staged_df:
        files = [Path(file.removeprefix("file:")) for file in staged_df.inputFiles()]
        assert_same_rows(staged_df, [("a", 1)])
    assert files and not any(file.exists() for file in files)


def test_rest_catalog_uses_credentials_from_session_config(spark):
    session = spark.newSession()
    # These are dummy credentials.
    conf = {
        "uri": "https://catalog.example",
        "endpoint": "https://s3.example",
        "accessKey": "id",
        "secretKey": "hush",
    }
    for key, value in conf.items():
        session.conf.set(f"spark.stagetrace.catalog.{key}", value)
    catalog = RestCatalog.from_session(session)
    with pytest.raises(
        CatalogUnavailableError, match="The catalog lake cannot be reached"
    ):
        catalog.attach()
    assert session.conf.get("spark.sql.catalog.lake.uri") == "https://catalog.example"
    assert session.conf.get("spark.sql.catalog.lake.s3.secret-access-key") == "hush"
    assert session.conf.get("spark.sql.catalog.lake.s3.path-style-access") == "true"
    assert "hush" not in repr(catalog)
    assert RestCatalog.from_session(spark) is None


def test_remote_table_statements_are_valid_spark_sql(spark):
    session = MagicMock()
    session.sql().collect.return_value = [
        ("stagetrace.keys", "key"),
        ("stagetrace.version", "0"),
    ]
    session.sql.reset_mock()
    RestCatalog(session, "https://catalog.example").create_table(
        "plant", "t", SPEC, rows=MagicMock()
    )
    statements = [
        call.args[0].replace("{rows}", "new_rows")
        for call in session.sql.call_args_list
    ]
    for statement in statements:
        spark._jsparkSession.sessionState().sqlParser().parsePlan(statement)
    assert any("ON stored.key <=> new.key" in statement for statement in statements)


def test_ensure_summary_table_is_idempotent_and_lists_catalog_tables(spark):
    catalog = SqlCatalog(spark, name="spark_catalog", provider="parquet")
    spark.sql("CREATE NAMESPACE bound")
    spark.sql("CREATE TABLE bound.other (id int) USING parquet")
    entries = create_literal_df(
        spark,
        [("c", "bound", "other"), ("c", "bound", "absent")],
        SCHEMAS["catalog_entries"],
    )
    expected = [
        ("c", "other", True, False),
        ("c", "absent", False, False),
        (None, "product_summary", True, True),
    ]
    for expected_count in (0, 1):
        tables_df = ensure_summary_table(catalog, entries, "bound").where(
            "table_namespace = 'bound'"
        )
        assert_same_rows(
            tables_df.drop("table_namespace", "attached_catalog"), expected
        )
        assert read_table(spark, "bound", "product_summary").count() == expected_count
        spark.sql("INSERT INTO bound.product_summary (serial_no) VALUES ('SN1')")
    with pytest.raises(ValueError, match="no summary table"):
        ensure_summary_table(catalog, entries, "bound", "other")


def test_binding_defaults_to_session_catalog_and_rejects_invalid_uri(
    spark, awkward_dir
):
    summary = (
        remote_catalog_binding(spark, awkward_dir).where("is_summary_table").first()
    )
    assert (
        summary.attached_catalog == "spark_catalog"
        and read_table(spark, *summary[1:3]).isEmpty()
    )
    session = spark.newSession()
    session.conf.set("spark.stagetrace.catalog.uri", "not a uri")
    with pytest.raises(ValueError, match="must be an http or https address"):
        remote_catalog_binding(session, awkward_dir)


def test_inventory_and_snapshot_reports_support_live_warehouse(spark, tmp_path):
    contents = {
        "data/a.parquet": "12345",
        "metadata/v1.metadata.json": '{\n"format-version": 2\n}',
    }
    contents |= {
        "data/_temporary/deep/x y": "12",
        "data/.hidden": "1",
        "data/empty": "",
    }
    for name, text in contents.items():
        (tmp_path / "n/t" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "n/t" / name).write_text(text)
    objects_df = list_objects(spark, str(tmp_path))
    expected = [
        (f"file:{tmp_path}/n/t/{name}", len(text)) for name, text in contents.items()
    ]
    assert_same_rows(objects_df.drop("modified_at"), expected)
    totals_df = summarize_object_inventory(objects_df, root=f"file:{tmp_path}/")
    assert_same_rows(
        totals_df.select("table_name", "kind", "total_bytes"),
        [("t", "data", 8), ("t", "metadata", 23)],
    )
    snapshots_df = report_snapshots(read_metadata_files(spark, str(tmp_path)))
    assert_same_rows(
        snapshots_df.select("format_version", "file_format", "snapshot_count"),
        [(2, "unknown", 0)],
    )


def test_inspect_tables_logs_when_no_table_is_registered(spark, empty_dir, caplog):
    assert inspect_tables(spark, empty_dir).isEmpty()
    assert "no registered table" in caplog.text
