from tests.compare import assert_same_rows, collect_rows
from tillworks.operators.sequencing import deduplicate_messages, with_service_time
from tillworks.streaming.batches import (
    SMALL_BATCH_ROWS,
    SMALL_BATCH_SETTINGS,
    planned_for_its_size,
)


def messages(spark, count):
    return spark.range(0, count, 1, 4).selectExpr(
        "int(id % 3) AS msg_partition",
        "id AS msg_offset",
        "timestamp_seconds(id * 37 % 101) AS arrival_ts",
    )


def get_batch_settings(spark):
    return {name: spark.conf.get(name) for name in SMALL_BATCH_SETTINGS}


def test_small_batch_produces_same_rows_without_shuffle(spark):
    batch_df = messages(spark, 200)
    original_settings = get_batch_settings(spark)
    expected = collect_rows(with_service_time(deduplicate_messages(batch_df)))
    with planned_for_its_size(batch_df) as tuned_df:
        actual_df = with_service_time(deduplicate_messages(tuned_df))
        assert_same_rows(collect_rows(actual_df), expected)
        assert (
            "Exchange" not in actual_df._jdf.queryExecution().executedPlan().toString()
        )
    assert get_batch_settings(spark) == original_settings


def test_large_batch_preserves_parallelism(spark):
    original_settings = get_batch_settings(spark)
    with planned_for_its_size(messages(spark, SMALL_BATCH_ROWS + 1)) as tuned_df:
        assert tuned_df.selectExpr("spark_partition_id()").distinct().count() == 4
        assert get_batch_settings(spark) == original_settings
