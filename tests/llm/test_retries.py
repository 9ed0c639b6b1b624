"""Check that operators that track running offsets or write files are idempotent under task retries."""

import pytest
from pyspark import TaskContext

from tablewake.llm import queries
from tests.support import to_multiset, get_sample_data_dir


@pytest.mark.parametrize(
    "query",
    [
        queries.sequence_packing,
        queries.token_shard_round_trip,
        queries.web_archive_round_trip,
    ],
)
def test_result_is_unchanged_when_tasks_fail_after_processing_and_retry(
    spark, monkeypatch, query
):
    data_dir = get_sample_data_dir("sf0.001")
    dataframe_cls = type(spark.range(0))
    expected = to_multiset(query(spark, data_dir))
    original_map_in_arrow = dataframe_cls.mapInArrow
    retries = spark.sparkContext.accumulator(0)

    def flaky_map_in_arrow(df, function, schema):
        def fail_first_attempt(batches):
            yield from function(batches)
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("lost on purpose")
            retries.add(1)

        return original_map_in_arrow(df, fail_first_attempt, schema)

    monkeypatch.setattr(dataframe_cls, "mapInArrow", flaky_map_in_arrow)
    assert to_multiset(query(spark, data_dir)) == expected
    assert retries.value > 0
