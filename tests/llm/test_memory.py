"""Tests for limiting the size of Arrow batches sent to Python workers. All texts are synthetic."""

import pyarrow as pa

from tests.llm.support import documents
from tests.support import collect_values
from tillhouse.llm.memory import BATCH_BYTES_SETTING, limit_arrow_batch_size
from tillhouse.llm.words import BATCH_BYTES
from tillhouse.session import setting


def test_arrow_batch_size_stays_within_tolerance_of_limit(spark):
    def get_batch_sizes(batches):
        return (pa.record_batch({"bytes": [batch.nbytes]}) for batch in batches)

    spark.conf.unset(BATCH_BYTES_SETTING)
    limit_arrow_batch_size(spark)
    docs = documents(
        spark, [(n, "x" * 10_000) for n in range(1000)], partitions=1
    ).select("text")
    assert (
        max(collect_values(docs.mapInArrow(get_batch_sizes, "bytes bigint"), "bytes"))
        < 1.1 * BATCH_BYTES
    )


def test_existing_session_limit_is_not_overridden(spark):
    with setting(spark, BATCH_BYTES_SETTING, "5m"):
        limit_arrow_batch_size(spark)
        assert spark.conf.get(BATCH_BYTES_SETTING) == "5m"
