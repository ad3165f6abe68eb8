"""Tests for table storage: layouts, versioning, merges, releases and compaction."""

import threading
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from pathlib import Path
from urllib.parse import unquote, urlparse

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from tests.support import create_df, sort_rows, simulate_interruption, collect_rows
from tillflow.plans.compaction import compact
from tillflow.plans.merge import merge_into
from tillflow.plans.publish import release
from tillflow.plans.refresh import Rebuild
from tillflow.schemas import TableSpec
from tillflow.session import get_parallelism
from tillflow.sources.versioned import VersionedTable

SPEC = TableSpec(
    "things",
    {"id": "int", "part": "string", "value": "int"},
    key=("id",),
    partition_by=("part",),
)
SCHEMA = "id int, part string, value int"


def release_tables(table_df_pairs):
    return release([Rebuild(table, lambda df=df: df) for table, df in table_df_pairs])


@pytest.mark.parametrize("versioned", [False, True])
@pytest.mark.parametrize("file_format", ["parquet", "orc"])
def test_overwrite_round_trips_partition_values_and_drops_stale_partitions(
    spark, layer, versioned, file_format
):
    table = replace(layer, versioned=versioned, file_format=file_format).table(SPEC)
    table.overwrite(create_df(spark, [(0, "stale", 0)], SCHEMA))
    rows = [
        (n, part, n)
        for n, part in enumerate(
            ["01", "TOYS/GAMES", "DÉCOR", "A, B", "{a=1}%20*", " ", None]
        )
    ]
    assert table.overwrite(create_df(spark, [*rows, (9, "", 9)], SCHEMA)) == 8
    assert collect_rows(table.read()) == [*rows, (9, None, 9)]


@pytest.mark.parametrize("versioned", [False, True])
def test_append_evolves_schema_and_overwrite_replaces_it(spark, layer, versioned):
    table = replace(layer, versioned=versioned).table(SPEC)
    table.append(create_df(spark, [(1, "01", 1)], SCHEMA))
    table.append(create_df(spark, [(2, "01", 2, "new")], f"{SCHEMA}, extra string"))
    assert table.read().columns == list(SPEC.columns)
    assert collect_rows(table.read(added_columns=True)) == [
        (1, "01", 1, None),
        (2, "01", 2, "new"),
    ]

    assert table.overwrite(create_df(spark, [], SCHEMA)) == 0
    assert table.read(added_columns=True).columns == list(SPEC.columns)


def test_table_type_is_fixed_at_creation(spark, layer):
    df = create_df(spark, [(1, "a", 1)], SCHEMA)
    layer.table(SPEC).overwrite(df)
    assert not isinstance(replace(layer, versioned=True).table(SPEC), VersionedTable)
    with pytest.raises(ValueError, match="plain table"):
        layer.versioned_table(SPEC)

    other_spec = replace(SPEC, name="other")
    layer.versioned_table(other_spec).overwrite(df)
    assert isinstance(layer.table(other_spec), VersionedTable)


@pytest.mark.parametrize("versioned", [False, True])
def test_reading_missing_or_unpublished_table_raises(spark, layer, versioned):
    reader = replace(layer, versioned=versioned)
    with pytest.raises(FileNotFoundError):
        reader.read(SPEC)
    layer.versioned_table(SPEC).draft(create_df(spark, [(1, "a", 1)], SCHEMA))
    with pytest.raises(FileNotFoundError):
        reader.read(SPEC)


def test_clustering_sorts_files_and_splits_skewed_value(spark, layer):
    table = layer.table(replace(SPEC, cluster_by=("value",), min_files=8))
    table.overwrite(
        spark.range(4000).selectExpr(
            "id", "'only' AS part", "if(id % 2 = 0, 7, hash(id)) AS value"
        )
    )
    values_per_file = [
        pq.read_table(file)["value"].to_pylist()
        for file in Path(table.path).rglob("*.parquet")
    ]
    assert sum(sorted(values_per_file), []) == sorted(sum(values_per_file, []))
    assert max(map(len, values_per_file)) < 1000


def test_summary_table_writes_one_sorted_file_per_partition_in_parallel(spark, layer):
    table = layer.table(replace(SPEC, cluster_by=("value",), is_summary=True))
    table.overwrite(
        spark.range(200).selectExpr(
            "id", "string(id % 20) AS part", "hash(id) AS value"
        )
    )
    files = list(Path(table.path).rglob("*.parquet"))
    values_per_file = [pq.read_table(file)["value"].to_pylist() for file in files]
    assert len(files) == 20 and values_per_file == list(map(sorted, values_per_file))
    assert len({file.name.split("-")[1] for file in files}) >= min(
        2, get_parallelism(spark)
    )


def test_versions_are_immutable_and_appends_are_idempotent_by_batch_id(spark, layer):
    table = layer.versioned_table(SPEC)
    table.append(create_df(spark, [(1, "a", 1), (2, "b", 2)], SCHEMA), batch=0)
    snapshot_df = table.read()
    assert table.append(create_df(spark, [(1, "a", 1)], SCHEMA), batch=0) == 0
    table.replace_partitions(
        create_df(spark, [(3, None, 3)], SCHEMA), {("b",), (None,)}
    )

    assert table.latest_version() == 2
    assert (
        collect_rows(snapshot_df)
        == collect_rows(table.read(version=1))
        == [(1, "a", 1), (2, "b", 2)]
    )
    assert collect_rows(table.read()) == [(1, "a", 1), (3, None, 3)]
    assert collect_rows(table.read(partitions={(None,)})) == [(3, None, 3)]
    assert table.append(create_df(spark, [(1, "a", 1)], SCHEMA), batch=0) == 0


def test_expiring_old_version_preserves_latest_version(spark, layer):
    table = layer.versioned_table(SPEC)
    for value in (1, 2):
        table.overwrite(create_df(spark, [(1, "a", value)], SCHEMA))
    Path(table.path, "_versions", "1.json").unlink()
    table.append(create_df(spark, [(2, "a", 3)], SCHEMA))
    assert (table.latest_version(), collect_rows(table.read(), "value")) == (
        3,
        [(2,), (3,)],
    )
    assert table.obsolete_folders(keep_versions=1) == []


def test_concurrent_writer_cannot_overwrite_committed_version(spark, layer):
    table = layer.versioned_table(SPEC)
    stale_draft = table.draft(create_df(spark, [(1, "a", 1)], SCHEMA))
    table.overwrite(create_df(spark, [(2, "a", 2)], SCHEMA))
    with pytest.raises(FileExistsError):
        table.publish([stale_draft], based_on=0)
    assert collect_rows(table.read()) == [(2, "a", 2)]


def test_merge_moves_and_deletes_rows_without_rewriting_unaffected_partitions(
    spark, layer
):
    table = layer.versioned_table(SPEC)
    table.overwrite(
        create_df(
            spark,
            [(1, "a", 1), (2, "b", 2), (3, "b", 3), (4, "c", 4), (None, "b", 5)],
            SCHEMA,
        )
    )
    unaffected_files = table.read(partitions={("c",)}).inputFiles()
    updates = create_df(
        spark, [(1, "d", 10), (2, "b", None), (None, "b", 50), (6, None, 60)], SCHEMA
    )

    for _ in range(2):
        merge_result = merge_into(table, updates, batch=0, delete_where="value IS NULL")
        assert merge_result.partitions == {("a",), ("b",), ("d",), (None,)}
        assert collect_rows(merge_result.before, "value") == [(1,), (2,), (5,)]

    assert table.latest_version() == 2
    assert collect_rows(table.read()) == [
        (1, "d", 10),
        (3, "b", 3),
        (4, "c", 4),
        (6, None, 60),
        (None, "b", 50),
    ]
    assert table.read(partitions={("c",)}).inputFiles() == unaffected_files
    assert not any("part=a" in file for file in table.read().inputFiles())


def test_merge_preserves_added_columns_of_unmatched_rows(spark, layer):
    table = layer.versioned_table(SPEC)
    table.overwrite(create_df(spark, [(1, "a", 1, "kept")], f"{SCHEMA}, extra string"))
    merge_into(table, create_df(spark, [(2, "a", 2)], SCHEMA))
    assert collect_rows(table.read(added_columns=True)) == [
        (1, "a", 1, "kept"),
        (2, "a", 2, None),
    ]


def test_failed_write_or_audit_publishes_nothing(spark, layer):
    tables = [
        layer.versioned_table(replace(SPEC, name=name)) for name in ("first", "second")
    ]
    old_df, new_df = (create_df(spark, [(1, "a", value)], SCHEMA) for value in (1, 2))
    with release_tables([(table, old_df) for table in tables]):
        pass

    failing_df = spark.range(9).selectExpr(
        "id", "'a' AS part", "if(id = 8, raise_error('lost'), 1) AS value"
    )
    with pytest.raises((Py4JJavaError, PySparkException)), release_tables(
        zip(tables, (new_df, failing_df))
    ):
        pass
    with pytest.raises(AssertionError), release_tables(
        [(table, new_df) for table in tables]
    ) as pending_release:
        assert pending_release.rows["second"].filter("value > 1").isEmpty()

    assert [collect_rows(table.read()) for table in tables] == [[(1, "a", 1)]] * 2


def test_concurrent_reader_sees_consistent_snapshots(spark, layer):
    table = layer.versioned_table(SPEC)
    finished = threading.Event()

    def publish(value):
        with release_tables(
            [
                (
                    table,
                    spark.range(60).selectExpr(
                        "id", "string(id % 6) AS part", f"{value} AS value"
                    ),
                )
            ]
        ):
            pass

    def poll_snapshots():
        snapshots = set()
        while not finished.is_set():
            snapshots.add(tuple(collect_rows(table.read().groupBy("value").count())))
        return snapshots

    publish(0)
    with ThreadPoolExecutor() as pool:
        reader_future = pool.submit(poll_snapshots)
        try:
            for value in range(1, 5):
                publish(value)
        finally:
            finished.set()
    assert len(reader_future.result()) > 1
    assert reader_future.result() <= {((value, 60),) for value in range(5)}


@pytest.mark.parametrize("partition_by", [(), ("part",)])
def test_compaction_preserves_rows_and_approximates_target_file_size(
    spark, layer, partition_by
):
    table = layer.versioned_table(replace(SPEC, partition_by=partition_by))
    batch_df = spark.range(0, 3000, numPartitions=1).selectExpr(
        "if(id % 3 = 0, 0, id) AS id",
        "if(id % 2 = 0, 'a/b é', NULL) AS part",
        "NULL AS value",
    )
    for index in range(6):
        table.append(batch_df.selectExpr("*", f"md5(concat(id, '-{index}')) AS added"))
    before_df = table.read(added_columns=True)

    assert compact(table, target_file_bytes=200_000) == 18_000
    sizes = [
        Path(unquote(urlparse(file).path)).stat().st_size
        for file in table.read().inputFiles()
    ]
    assert len(sizes) < len(before_df.inputFiles())
    assert all(100_000 < size <= 220_000 for size in sizes)
    assert collect_rows(table.read(added_columns=True)) == collect_rows(before_df)
    assert compact(table, target_file_bytes=200_000) == 0


def test_compaction_write_plan_has_no_sort(spark, layer, monkeypatch):
    table, plans = layer.versioned_table(SPEC), []
    for index in range(2):
        table.append(create_df(spark, [(index, "a", 1)], SCHEMA))

    def capture_plan_and_draft(df, **options):
        spark.sql(
            f"CREATE TABLE same_layout ({SCHEMA}) USING parquet PARTITIONED BY (part)"
        )
        plans.append(
            spark.sql(
                "EXPLAIN INSERT INTO same_layout BY NAME SELECT * FROM {rows}", rows=df
            ).first()[0]
        )
        spark.sql("DROP TABLE same_layout")
        return VersionedTable.draft(table, df, **options)

    monkeypatch.setattr(table, "draft", capture_plan_and_draft)
    assert compact(table) == 2
    assert len(plans) == 1 and "WriteFiles" in plans[0] and "Sort" not in plans[0]


def test_compaction_interrupted_before_commit_preserves_rows(spark, layer, monkeypatch):
    table = layer.versioned_table(SPEC)
    rows = [(1, "a", 1), (2, "b", None)]
    for _ in range(2):
        table.append(create_df(spark, rows, SCHEMA))

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(table, "publish", simulate_interruption)
        compact(table)
    assert collect_rows(table.read()) == sort_rows(rows * 2)
    assert compact(table) == 4
    assert collect_rows(table.read()) == sort_rows(rows * 2)
