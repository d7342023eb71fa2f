from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import raise_error

from fieldtally import scratch
from fieldtally.plans import maintenance
from fieldtally.schemas import PARTIES, TEXT, TableSpec
from fieldtally.sinks import layout
from fieldtally.sinks import store as store_module
from fieldtally.sinks.store import Store, Table
from fieldtally.sources.tables import read_table
from tests.builders import make_dataframe, write_tables
from tests.compare import assert_same_rows, values


@pytest.fixture
def named(spark):
    return lambda **names: make_dataframe(
        spark, PARTIES, [{"duns": duns, "name": name} for duns, name in names.items()]
    )


def content(df) -> dict:
    pairs = values(df, "duns", "name")
    assert len(dict(pairs)) == len(pairs)
    return dict(pairs)


def test_new_store_is_empty_with_expected_schema(store):
    assert store.parties.read().schema == PARTIES.schema
    assert store.parties.read().isEmpty()
    assert not store.parties.exists()


def test_last_write_wins_and_reads_are_snapshot_isolated(store, named):
    store.parties.upsert(named(a="1", b="1"))
    snapshot_df = store.parties.read()
    store.parties.insert(named(c="2"))
    store.parties.upsert(named(a="3", c="3"))
    store.parties.upsert(named(a=None, d="4"))
    assert content(store.parties.read()) == {"a": None, "b": "1", "c": "3", "d": "4"}
    assert content(snapshot_df) == {"a": "1", "b": "1"}
    store.parties.replace(named(e="5"))
    assert content(store.parties.read()) == {"e": "5"}


def test_upsert_matches_null_keys(spark, store):
    spec = TableSpec("notes", {"key": TEXT, "note": TEXT}, ("key",))
    store.table(spec).upsert(
        make_dataframe(
            spark, spec, [{"key": None, "note": "old"}, {"key": "", "note": "other"}]
        )
    )
    store.table(spec).upsert(
        make_dataframe(spark, spec, [{"key": None, "note": "new"}])
    )
    assert values(store.table(spec).read()) == [(None, "new"), ("", "other")]


def test_failed_write_is_not_visible_to_readers(store, named):
    store.parties.upsert(named(a="1"))
    with pytest.raises(Exception, match="lost"):
        store.parties.upsert(
            named(a="2")
            .repartition(2)
            .withColumn("name", raise_error("lost").cast("string"))
        )
    named(a="half written").write.parquet(
        f"{store.parties.folder}/00000002-snapshot-unfinished/part"
    )
    assert (store.parties.version, content(store.parties.read())) == (1, {"a": "1"})
    store.parties.upsert(named(a="3"))
    assert (store.parties.version, content(store.parties.read())) == (2, {"a": "3"})


def test_compaction_preserves_content_version_and_superseded_files(
    spark, store, named, monkeypatch
):
    monkeypatch.setattr(store_module, "WRITES_PER_CHECK", 3)
    for name in "1234":
        store.parties.upsert(named(a=name, **{f"n{name}": name}))
    expected = {"a": "4", "n1": "1", "n2": "2", "n3": "3", "n4": "4"}
    assert (
        content(store.parties.read())
        == content(spark.read.parquet(store.parties.compact()))
        == expected
    )
    assert store.parties.version == 4
    assert [Path(folder).is_dir() for folder in store.parties.superseded()] == [
        True
    ] * 4


@pytest.mark.parametrize("write", [Table.insert, Table.upsert])
def test_small_writes_skip_compaction_and_empty_writes_are_noops(
    spark, store, named, monkeypatch, write
):
    monkeypatch.setattr(store_module, "WRITES_PER_CHECK", 3)
    table = store.parties
    assert write(table, named()).isEmpty() and not table.exists()
    table.replace(
        spark.range(20_000).selectExpr("string(id) AS duns", "md5(string(id)) AS name")
    )
    expected = content(table.read())
    for key in "abcdef":
        batch = {key: key} if write is Table.insert else {key: key, "7": key}
        write(table, named(**batch))
        expected |= batch
    write(table, named())
    assert (len(list(Path(table.folder).iterdir())), table.superseded()) == (7, [])
    assert (table.version, content(table.read())) == (7, expected)


def test_compaction_buckets_and_partitions_adopted_tables_by_size(
    spark, small_data_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(layout, "BYTES_PER_BUCKET", 20_000)
    store = Store.adopt(spark, str(tmp_path / "store"), small_data_dir)
    original_df = store.tickets.read()
    assert maintenance.compact_store(store) == []
    snapshot_dir = Path(store.tickets.compact())
    assert list(snapshot_dir.parent.iterdir()) == [snapshot_dir]
    assert (
        int((snapshot_dir / "_buckets").read_text()) > 1
        and len(list(snapshot_dir.glob("stored_month=*"))) > 12
    )
    assert_same_rows(store.tickets.read(), original_df)
    assert (
        store.tickets.replace(original_df.limit(0)).isEmpty()
        and store.tickets.read().isEmpty()
    )


def test_adopted_tables_are_read_in_place_and_not_modified(spark, tmp_path, named):
    data_dir = write_tables(
        tmp_path / "tables",
        parties=[{"duns": "a", "name": "1"}, {"duns": "b", "name": "1"}],
    )
    root = str(tmp_path / "store")
    Store.adopt(spark, root, data_dir).parties.upsert(named(a="2"))
    assert content(Store(spark, root).parties.read()) == {"a": "2", "b": "1"}
    assert content(read_table(spark, root, PARTIES)) == {"a": "2", "b": "1"}
    assert content(read_table(spark, data_dir, PARTIES)) == {"a": "1", "b": "1"}
    assert Store(spark, root).parties.superseded() == []
    with pytest.raises(FileExistsError):
        Store.adopt(spark, root, data_dir)
    with pytest.raises(FileNotFoundError):
        Store.adopt(spark, str(tmp_path / "other"), str(tmp_path / "nothing"))


def test_staged_files_use_checkpoint_dir_and_are_deleted_on_exit(spark):
    with scratch.staged(spark.range(3)) as staged_df:
        file = Path(staged_df.inputFiles()[0].removeprefix("file://"))
        assert (
            file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
            and file.exists()
        )
    assert not file.parent.exists() and file.parent.parent.exists()


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_scratch_root_requires_checkpoint_dir_on_cluster(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_root(SimpleNamespace(conf={}, sparkContext=spark_context))
