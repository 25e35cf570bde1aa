"""Tests for table I/O, stored schemas, upsert revisions and checkpoint directories."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.types import StructType

from doorstep.sources import files
from doorstep.sources.inputs import read_tables, union_labelled
from doorstep.sources.revisions import COMPACTION_FAN_IN, UpsertTable
from doorstep.sources.schemas import (
    SchemaValidationError,
    load_schema,
    validate_schema,
    save_schema,
)
from doorstep.sources.tables import read_table, save_table, create_small_dataframe
from doorstep.sources.workspace import (
    materialize,
    materialize_result,
    get_checkpoint_root,
)
from tests.builders import get_physical_plan
from tests.compare import assert_same_rows

NAME_AMOUNT_SCHEMA = "name string, amount int"


def test_write_modes(spark, tmp_path):
    def save_and_read(amount: int, **options) -> list[int]:
        df = save_table(
            create_small_dataframe(spark, [("a", amount)], NAME_AMOUNT_SCHEMA),
            str(tmp_path),
            "pairs",
            **options,
        )
        return sorted(row.amount for row in df.collect())

    assert [
        save_and_read(1),
        save_and_read(2),
        save_and_read(3, mode="append"),
        save_and_read(4, mode="ignore"),
    ] == [[1], [2], [2, 3], [2, 3]]
    with pytest.raises(ValueError, match="unknown write mode"):
        save_and_read(5, mode="merge")


@pytest.mark.parametrize("folder", ["", None])
def test_save_table_requires_folder(spark, folder):
    with pytest.raises(ValueError, match="no folder"):
        save_table(spark.range(1), folder, "numbers")


def test_partitioned_table_round_trips_and_supports_partition_pruning(
    spark, awkward_dir, tmp_path, set_conf
):
    set_conf("spark.sql.sources.partitionOverwriteMode", "dynamic")
    states_df = read_table(spark, awkward_dir, "states")
    save_table(
        states_df.fillna(1999, ["year"]),
        str(tmp_path),
        "states",
        partition_by=["year", "month"],
    )
    saved_df = save_table(
        states_df, str(tmp_path), "states", partition_by=["year", "month"]
    )
    assert saved_df.dtypes == states_df.dtypes
    assert_same_rows(saved_df, states_df)
    assert "PartitionFilters: [isnotnull(year" in get_physical_plan(
        saved_df.filter("year = 2024 AND month = 2")
    )


def test_schema_round_trips_and_validation_reports_all_violations(spark, tmp_path):
    expected = StructType.fromDDL("a int, b string, c double")
    save_schema(spark, expected, str(tmp_path), "letters")
    assert load_schema(spark.newSession(), str(tmp_path), "letters") == expected
    validate_schema(
        create_small_dataframe(
            spark, [], "c double not null, extra int, b string, a int"
        ),
        expected,
        "letters",
    )
    with pytest.raises(
        SchemaValidationError,
        match="a should be int but is bigint; b should be string but is missing",
    ):
        validate_schema(
            create_small_dataframe(spark, [], "a bigint, B string, c double"),
            expected,
            "letters",
        )


def test_union_labelled_matches_columns_by_name(spark, small_dir):
    indoor_df = read_tables(spark, small_dir, ("env_indoor",))["env_indoor"]
    union_df = union_labelled(
        {"as_is": indoor_df, "reversed": indoor_df.select(*reversed(indoor_df.columns))}
    )
    assert_same_rows(union_df.filter("origin = 'reversed'").drop("origin"), indoor_df)


def test_upsert_replaces_rows_by_key_only_after_commit(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), NAME_AMOUNT_SCHEMA, key=["name"])
    assert table.read().isEmpty()
    table.commit(
        create_small_dataframe(
            spark, [("a", 1), ("a", 1), ("b", 2), ("b", 3)], NAME_AMOUNT_SCHEMA
        ),
        9,
    )
    create_small_dataframe(spark, [("a", -1)], NAME_AMOUNT_SCHEMA).write.parquet(
        str(tmp_path / "revisions-10-10-stopped" / "bucket=0")
    )
    assert_same_rows(table.read(), [("a", 1), ("a", 1), ("b", 2), ("b", 3)])
    for amount in (4, 5):
        table.commit(
            create_small_dataframe(spark, [("b", amount)], NAME_AMOUNT_SCHEMA), 10
        )
        assert_same_rows(table.read(), [("a", 1), ("a", 1), ("b", 4)])


def test_compaction_limits_folders_read_despite_interruptions(
    spark, tmp_path, monkeypatch
):
    def interrupt(*_):
        raise InterruptedError

    table = UpsertTable(spark, str(tmp_path), NAME_AMOUNT_SCHEMA, key=["name"])
    latest_by_key = {}
    for revision in range(50):
        name = f"key {revision % 7 if revision % 5 else revision}"
        latest_by_key[name] = revision
        table.commit(
            create_small_dataframe(
                spark, [(name, revision)] * 2, NAME_AMOUNT_SCHEMA
            ).coalesce(1),
            revision,
        )
        if revision in (COMPACTION_FAN_IN - 1, 3 * COMPACTION_FAN_IN - 1):
            with monkeypatch.context() as patched, pytest.raises(InterruptedError):
                patched.setattr(files, "switch_pointer", interrupt)
                table.compact()
            assert_same_rows(table.read(), [*latest_by_key.items()] * 2)
    assert_same_rows(table.read(), [*latest_by_key.items()] * 2)
    assert (
        len({Path(path).parent for path in table.read().inputFiles()})
        == 50 // COMPACTION_FAN_IN + 50 % COMPACTION_FAN_IN
    )
    assert len(table.unused_folders()) == 50 - 50 % COMPACTION_FAN_IN + 2
    assert table.has(0) and table.latest() == 49


def test_partially_written_pointer_falls_back_to_previous_value(spark, tmp_path):
    for content in ("first", "second", "third"):
        files.switch_pointer(spark, str(tmp_path), content)
    files.write_json(spark, str(tmp_path / files.POINTER_FILES[0]), None)
    assert files.read_pointer(spark, str(tmp_path)) == "third"


def test_materialize_result_deletes_intermediate_tables(spark):
    intermediate_dfs = []

    def compute():
        intermediate_dfs.append(materialize(spark.range(3)))
        return intermediate_dfs[0].selectExpr("id + 1 AS id")

    assert_same_rows(materialize_result(spark, compute), [(1,), (2,), (3,)])
    assert not any(
        files.exists(spark, path) for path in intermediate_dfs[0].inputFiles()
    )


def test_partially_written_marker_is_treated_as_missing(spark, tmp_path):
    (tmp_path / "marker.json").write_text('{"finished')
    assert files.read_marker(spark, str(tmp_path / "marker.json")) is None
    assert files.read_marker(spark, str(tmp_path / "absent.json")) is None


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    paths = materialize(spark.range(10)).inputFiles()
    assert paths and all(path.startswith(checkpoint_uri) for path in paths)


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_root(SimpleNamespace(sparkContext=context, conf={}))


def test_make_session_folder_rejects_existing_folder(spark, tmp_path):
    with pytest.raises(FileExistsError):
        files.make_session_folder(spark, str(tmp_path))
