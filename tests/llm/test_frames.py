"""Test checkpointing with cleanup of upstream shuffle data."""

from pyspark.sql import functions as F

from schoolmark.llm.frames import checkpoint_and_clean_shuffles
from tests.helpers import rows_of


def test_upstream_dataframes_remain_usable_after_shuffle_cleanup(spark):
    parent_df = spark.range(1000).groupBy((F.col("id") % 4).alias("key")).count()
    child_df = parent_df.groupBy("count").agg(F.sum("key").alias("keys"))
    expected_parent_rows = rows_of(parent_df)

    checkpointed_df = checkpoint_and_clean_shuffles(child_df)

    assert (
        rows_of(checkpointed_df)
        == rows_of(child_df)
        == rows_of(checkpoint_and_clean_shuffles(child_df))
        == [(250, 6)]
    )
    assert rows_of(parent_df) == expected_parent_rows
    assert rows_of(parent_df.join(checkpointed_df, "count"), "key", "keys") == [
        (key, 6) for key in range(4)
    ]
