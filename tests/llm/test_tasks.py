"""Test the size limit on Arrow batches of long texts sent to Python workers."""

from vialflow.llm.tasks import BATCH_BYTES_SETTING, limit_arrow_batch_size


def test_arrow_batch_size_is_limited_unless_already_configured(spark):
    def measure_rows_per_batch() -> int:
        limit_arrow_batch_size(spark)
        texts = spark.range(0, 20, 1, 1).selectExpr(
            "id", "repeat(string(id % 10), 1000000)"
        )
        first_rows = texts.mapInArrow(
            lambda batches: (batch.select(["id"]).slice(0, 1) for batch in batches),
            "id long",
        )
        return 20 // first_rows.count()

    spark.conf.set(BATCH_BYTES_SETTING, "64m")
    assert measure_rows_per_batch() == 20
    spark.conf.unset(BATCH_BYTES_SETTING)
    assert measure_rows_per_batch() <= 5
