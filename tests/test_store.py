from datetime import date
from pathlib import Path

import pytest

from tests.compare import assert_same_rows, collect_rows
from tillworks.scratch import checkpoint, materialize, scratch_scope, get_checkpoint_dir
from tillworks.sources import store as store_module
from tillworks.sources.store import Store, Table
from tillworks.sources.tables import write_table
from tillworks.streaming.receipts import MESSAGE_ID_SPEC

APPEND_TABLE = Table("log", "id int, value bigint")
UPSERT_TABLE = Table("latest", "id int, value bigint", key=("id",))
SUM_TABLE = Table(
    "sums", "id int, value bigint", key=("id",), merge={"value": "sum(value)"}
)
PARTITIONED_TABLE = Table("dated", "day date, value bigint", partition_by=("day",))


def make_id_value_df(spark, *rows):
    return spark.sql(
        f"VALUES {', '.join(map(str, rows))} AS pairs(id, value)".replace(
            "None", "NULL"
        )
    )


def test_append_upsert_and_merge_results_survive_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(store_module, "COMPACT_AFTER", 4)
    store = Store(spark, str(tmp_path))
    batches = [[(1, 1), (2, 5)], [(1, 2)], [(2, None)], [(1, 4)], [(3, 8)]]
    for batch in batches:
        store.commit(
            dict.fromkeys(
                [APPEND_TABLE, UPSERT_TABLE, SUM_TABLE], make_id_value_df(spark, *batch)
            )
        )
    reopened = Store(spark, str(tmp_path))
    assert reopened.version == len(batches)
    assert_same_rows(collect_rows(reopened.read(APPEND_TABLE)), sum(batches, []))
    assert_same_rows(
        collect_rows(reopened.read(UPSERT_TABLE)), [(1, 4), (2, None), (3, 8)]
    )
    assert_same_rows(collect_rows(reopened.read(SUM_TABLE)), [(1, 7), (2, 5), (3, 8)])
    assert (
        len({Path(name).parent for name in reopened.read(APPEND_TABLE).inputFiles()})
        == 2
    )


def test_compacting_small_parts_does_not_rewrite_large_part(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(store_module, "COMPACT_AFTER", 3)
    store = Store(spark, str(tmp_path))
    store.commit(
        {UPSERT_TABLE: spark.range(50_000).selectExpr("int(id) AS id", "0L AS value")}
    )
    initial_files = set(store.read(UPSERT_TABLE).inputFiles())
    for value in (1, 2, 3):
        store.commit({UPSERT_TABLE: make_id_value_df(spark, (7, value))})
    assert (
        len(
            {
                Path(name).parent
                for name in set(store.read(UPSERT_TABLE).inputFiles()) ^ initial_files
            }
        )
        == 1
    )
    assert collect_rows(store.read(UPSERT_TABLE).filter("value > 0")) == [(7, 3)]


def test_failed_commit_is_not_visible_to_readers(spark, tmp_path):
    failing_df = make_id_value_df(spark, (1, 1)).selectExpr(
        "id", "bigint(raise_error('disk full')) AS value"
    )
    with pytest.raises(Exception, match="disk full"):
        Store(spark, str(tmp_path)).commit(
            {APPEND_TABLE: make_id_value_df(spark, (1, 1)), UPSERT_TABLE: failing_df},
            done=1,
        )
    reader = Store(spark, str(tmp_path))
    assert list(tmp_path.glob("log/*/*.parquet"))
    assert (reader.state, collect_rows(reader.read(APPEND_TABLE))) == ({}, [])


def test_stale_store_keeps_its_snapshot_and_cannot_commit(spark, tmp_path):
    writer = Store(spark, str(tmp_path))
    writer.commit({APPEND_TABLE: make_id_value_df(spark, (1, 1))})
    stale_store = Store(spark, str(tmp_path))
    writer.commit({APPEND_TABLE: make_id_value_df(spark, (2, 2))})
    assert collect_rows(stale_store.read(APPEND_TABLE)) == [(1, 1)]
    with pytest.raises(FileExistsError):
        stale_store.commit({APPEND_TABLE: make_id_value_df(spark, (3, 3))})
    assert_same_rows(
        collect_rows(Store(spark, str(tmp_path)).read(APPEND_TABLE)), [(1, 1), (2, 2)]
    )


def test_commit_partitions_by_day_and_accepts_empty_batch(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    df = spark.sql("SELECT DATE '2025-03-18' AS day, 1 AS value")
    store.commit({PARTITIONED_TABLE: df})
    store.commit({PARTITIONED_TABLE: df.filter("false")})
    assert list(tmp_path.glob("dated/*/day=2025-03-18"))
    assert collect_rows(store.read(PARTITIONED_TABLE)) == [(date(2025, 3, 18), 1)]


def test_compaction_bounds_part_count_and_write_amplification():
    num_batches = 28_800
    batch_bytes = 300 * 2**20
    part_sizes = []
    rewritten_bytes = 0
    for _ in range(num_batches):
        part_sizes.append(batch_bytes)
        if count := store_module.count_parts_to_compact(part_sizes):
            part_sizes[-count:] = [sum(part_sizes[-count:])]
            rewritten_bytes += part_sizes[-1]
        assert len(part_sizes) < 25
    assert rewritten_bytes < 15 * num_batches * batch_bytes


def test_reads_multiple_partitioned_commits_in_single_scan(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    for day in (18, 19, 19):
        store.commit(
            {
                PARTITIONED_TABLE: spark.sql(
                    f"SELECT DATE '2025-03-{day}' AS day, {day} AS value"
                )
            }
        )
    df = store.read(PARTITIONED_TABLE).filter("day = DATE '2025-03-19'")
    assert df._jdf.queryExecution().optimizedPlan().collectLeaves().size() == 1
    assert collect_rows(df) == [(date(2025, 3, 19), 19)] * 2


def test_receipts_deduplicate_by_exact_partition_and_offset(spark, tmp_path):
    offsets = [-(2**63), -65, -64, -1, 0, 1, 63, 64, 2**63 - 1]
    message_ids = [(partition, offset) for partition in (0, 1) for offset in offsets]
    store = Store(spark, str(tmp_path))
    schema = "msg_partition int, msg_offset bigint"
    store.commit(
        MESSAGE_ID_SPEC.receipts(spark.createDataFrame(message_ids[::2], schema))
    )
    unseen_df = MESSAGE_ID_SPEC.unseen(
        spark.createDataFrame(message_ids * 2, schema), store
    )
    assert_same_rows(collect_rows(unseen_df), message_ids[1::2])


def test_write_table_does_not_overwrite_existing_output(spark, tmp_path):
    written_df = write_table(make_id_value_df(spark, (1, 1)), str(tmp_path), "report")
    with pytest.raises(Exception, match="already exists"):
        write_table(make_id_value_df(spark, (2, 2)), str(tmp_path), "report")
    assert collect_rows(written_df) == [(1, 1)]


def test_scratch_scope_cleans_up_only_its_own_files(spark):
    def list_files():
        return set(Path(get_checkpoint_dir(spark)).rglob("*"))

    outer_dfs = materialize(spark.range(3)), checkpoint(spark.range(3))
    files_before = list_files()
    with scratch_scope(spark):
        assert materialize(checkpoint(spark.range(5))).count() == 5
        assert list_files() > files_before
    assert list_files() == files_before
    assert [df.count() for df in outer_dfs] == [3, 3]


@pytest.mark.parametrize("pushed_keys", [0, 10])
def test_large_table_lookup_returns_latest_row_per_key(
    spark, tmp_path, monkeypatch, pushed_keys
):
    monkeypatch.setattr(store_module, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(store_module, "PUSHED_KEYS", pushed_keys)
    store = Store(spark, str(tmp_path))
    store.commit({UPSERT_TABLE: make_id_value_df(spark, (1, 1), (2, 2), (3, 3))})
    store.commit({UPSERT_TABLE: make_id_value_df(spark, (2, 20))})
    keys_df = make_id_value_df(spark, (1, 0), (2, 0), (2, 0), (9, 0), (None, 0)).select(
        "id"
    )
    assert_same_rows(
        collect_rows(store.lookup(UPSERT_TABLE, keys_df)), [(1, 1), (2, 20)]
    )
    assert not collect_rows(store.lookup(UPSERT_TABLE, keys_df.filter("false")))


def test_large_table_lookup_reads_at_most_one_page_per_key(
    spark, tmp_path, monkeypatch
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    table = Table("named", "name string, id bigint", key=("name",))
    df = session.range(2_000_000).selectExpr("md5(string(id)) AS name", "id")
    store = Store(session, str(tmp_path))
    store.commit({table: table.clustered(df)})
    num_keys = store_module.PUSHED_KEYS
    monkeypatch.setattr(store_module, "materialize", lambda input_df: input_df)
    result_df = store.lookup(table, df.filter(f"id < {num_keys}").select("name"))
    assert sorted(row.id for row in result_df.collect()) == list(range(num_keys))
    scan = result_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert (
        num_keys
        < scan.metrics().apply("numOutputRows").value()
        <= num_keys * store_module.PAGE_ROWS
    )
