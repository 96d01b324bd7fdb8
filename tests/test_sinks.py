"""Test stored tables, file publishing and scratch storage."""

from collections import Counter
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyarrow import fs
from pyspark import TaskContext

from spatecast.runtime import scratch_path
from spatecast.sinks import storage
from spatecast.sinks.files import csv_documents, write_files
from spatecast.sinks.output import Output
from spatecast.sinks.tables import StoredTable
from tests.compare import list_active_files

SCHEMA = "value string, key int"


@pytest.fixture
def rows(spark):
    return lambda **key_by_value: spark.createDataFrame(
        list(key_by_value.items()), SCHEMA
    ).coalesce(1)


@pytest.fixture
def table(spark, tmp_path):
    """Return a factory that reopens the same table on each call, simulating a job restart."""
    return lambda **options: StoredTable(
        spark, str(tmp_path / "a table"), ["key"], **options
    )


def contents(table: StoredTable) -> list[tuple]:
    return sorted(map(tuple, table.read().collect()))


def get_input_dirs(df) -> set[Path]:
    return {Path(file).parent for file in df.inputFiles()}


def test_missing_table_reads_empty_with_schema_and_raises_without(table):
    assert contents(table(schema=SCHEMA)) == []
    with pytest.raises(FileNotFoundError):
        table().read()


@pytest.mark.parametrize("max_updates", [1, 2, 32])
def test_upsert_replaces_all_rows_for_matching_keys(table, rows, max_updates):
    for updates_df in (
        rows(a=1, b=1, c=2, d=3),
        rows(e=1, f=4),
        rows(),
        rows(g=4, h=4, i=2),
    ):
        table(max_updates=max_updates).upsert(updates_df)
    assert contents(table()) == [("d", 3), ("e", 1), ("g", 4), ("h", 4), ("i", 2)]
    assert (
        max(Counter(folder.name for folder in get_input_dirs(table().read())).values())
        <= max_updates
    )
    assert sorted(table().read(matching=rows(x=1, y=3).select("key")).collect()) == [
        ("d", 3),
        ("e", 1),
    ]
    table().replace(rows(z=9))
    assert contents(table()) == [("z", 9)]


def test_single_key_read_and_compaction_touch_only_one_bucket(
    spark, table, rows, tmp_path
):
    table().replace(spark.range(100).selectExpr("'first' AS value", "int(id) AS key"))
    (target_bucket,) = get_input_dirs(
        table().read(matching=spark.sql("SELECT 7L AS key"))
    )
    other_buckets = get_input_dirs(table().read()) - {target_bucket}
    active_table = table(max_updates=2, buckets=3)
    for i in range(9):
        active_table.upsert(rows(**{f"update {i}": 7}))
    assert len(other_buckets) == 7 and other_buckets < get_input_dirs(table().read())
    assert contents(table()) == [("first", key) for key in range(100) if key != 7] + [
        ("update 8", 7)
    ]

    update_dirs = [
        folder
        for folder in tmp_path.glob("a table/*/*=*")
        if "full" not in folder.parent.name
    ]
    assert {folder.name for folder in update_dirs} == {target_bucket.name} and len(
        update_dirs
    ) == 2
    # Another run wrote the first version, so it is listed as superseded but not deleted.
    (stale_dir,) = map(Path, table().superseded())
    assert stale_dir.exists() and stale_dir.parts[-2:] == target_bucket.parts[-2:]


def test_empty_or_unbucketed_table_can_be_updated(spark, table, rows):
    table().replace(rows())
    assert table().read(matching=rows(a=1).select("key")).columns == ["value", "key"]
    StoredTable(spark, table().path).replace(rows(a=1, b=2))
    table().upsert(rows(c=2))
    assert contents(table()) == [("a", 1), ("c", 2)]
    assert table().read(matching=rows().select("key")).collect() == []


def test_replayed_upsert_is_skipped(table, rows):
    for updates_df, label in (
        (rows(a=1), "first"),
        (rows(b=1), "second-try"),
        (rows(c=1), "second-try"),
    ):
        table(max_updates=1).upsert(updates_df, label)
    assert (contents(table()), table().label) == ([("b", 1)], "second-try")


def test_uncommitted_write_is_ignored(table, rows, tmp_path):
    table().replace(rows(a=1), "good")
    writer_without_marker = rows(b=1).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    writer_without_marker.parquet(str(tmp_path / "a table" / "0000000002-full-torn"))
    assert (contents(table()), table().label) == ([("a", 1)], "good")
    table().upsert(rows(c=2), "torn")
    assert contents(table()) == [("a", 1), ("c", 2)]


def test_published_files_are_named_by_slug_escaped_and_overwritten(spark, tmp_path):
    watersheds_df = spark.createDataFrame(
        [(1, "../é x")], "watershed_id long, slug string"
    )
    output = Output(spark, tmp_path / "out dir", watersheds_df)

    def publish(*records):
        df = spark.createDataFrame(
            records, "watershed_id long, n int, text string, amount double"
        )
        return output.publish("t.csv", csv_documents(df, "n"))

    publish((1, 1, "earlier", 1.0))
    manifest_df = publish(
        (1, 10, 'a "b", c', None), (1, 9, None, 2.675), (2, 1, "x", -0.001)
    )
    expected = {
        "..%2Fé x_t.csv": 'n,text,amount\n9,,2.68\n10,"a ""b"", c",\n',
        "watershed-2_t.csv": "n,text,amount\n1,x,0.00\n",
    }
    assert {
        file.name: file.read_text()
        for file in (tmp_path / "out dir" / "files").iterdir()
    } == expected
    assert (
        dict(output.read_back(manifest_df).select("stored_name", "content").collect())
        == expected
    )


def test_republish_retracts_files_from_interrupted_publish(
    spark, tmp_path, monkeypatch
):
    def publish(*names: str):
        documents_df = spark.createDataFrame(
            [(name, "news") for name in names], "file_name string, content string"
        )
        return Output(spark, tmp_path).publish_named("news", documents_df)

    def fail_on_manifest_write(self, df, label):
        if "/listings/" not in self.path:
            return original_replace(self, df, label)
        df.collect()
        raise RuntimeError("staged crash")

    publish("a.csv", "b.json")
    (tmp_path / "files" / "foreign.csv").write_text("by someone else")
    original_replace = StoredTable.replace
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="staged crash"
    ):
        patch.setattr(StoredTable, "replace", fail_on_manifest_write)
        publish("a.csv", "c.html")
    assert [row.file_name for row in publish("b.json").collect()] == ["b.json"]
    assert list_active_files(tmp_path) == {"b.json", "foreign.csv"}


def test_s3_filesystem_is_built_from_hadoop_config():
    # The endpoints and credentials are dummy values.
    hadoop_conf = {
        "fs.s3a.endpoint": "other.invalid",
        "fs.s3a.bucket.rivers.endpoint": "own.invalid",
    }
    hadoop_conf |= {
        "fs.s3a.access.key": "name",
        "fs.s3a.secret.key": "secret",
        "fs.s3a.endpoint.region": "nowhere-1",
    }
    folder = storage.folder_from_settings("s3a://rivers/out dir/files", hadoop_conf)
    expected = fs.S3FileSystem(
        access_key="name",
        secret_key="secret",
        endpoint_override="own.invalid",
        region="nowhere-1",
    )
    assert folder == storage.SharedFolder(expected, "rivers/out dir/files")


def test_mounted_folder_is_probed_from_executors_on_cluster(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(storage, "is_local", lambda _: False)
    assert storage.shared_folder(spark, str(tmp_path)).path == str(tmp_path)
    assert list(tmp_path.iterdir()) == []
    assert storage._storage_settings(spark)["fs.defaultFS"] == "file:///"


def test_task_retries_produce_complete_files_and_no_duplicate_rows(
    spark, table, tmp_path
):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("staged loss of a task")

    documents_df = spark.range(0, 6, numPartitions=2).selectExpr(
        "id || '.txt' AS file_name", "'text ' || id AS content"
    )
    written_df = write_files(documents_df, Output(spark, tmp_path).files)
    manifest_df = StoredTable(spark, table().path).replace(
        written_df.mapInArrow(fail_first_attempt, written_df.schema)
    )
    expected = {f"{i}.txt": f"text {i}" for i in range(6)}
    assert sorted(row.file_name for row in manifest_df.collect()) == list(expected)
    assert {
        file.name: file.read_text() for file in (tmp_path / "files").iterdir()
    } == expected


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    def make_cluster_session(**conf):
        context = SimpleNamespace(
            master="yarn", applicationId="app", getCheckpointDir=lambda: None
        )
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert scratch_path(
        make_cluster_session(**{"spark.checkpoint.dir": "hdfs:///shared/"}), "x"
    ).startswith("hdfs:///shared/")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(make_cluster_session(), "x")
