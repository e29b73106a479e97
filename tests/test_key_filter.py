"""Tests that compare KeyFilter with plain semi and anti joins."""

from collections import Counter

import pytest

from tillstar.operators import key_filter
from tillstar.sources.scratch import materialize


@pytest.mark.parametrize(
    ("threshold", "slots"), [("10m", 1000), ("-1", 1000), ("-1", 2)]
)
def test_results_are_exact_regardless_of_filter_saturation(
    spark, settings, monkeypatch, threshold, slots
):
    monkeypatch.setattr(key_filter, "_MAX_SLOTS", slots)
    df = spark.range(2000).selectExpr(
        "id % 900 AS a", "nullif(string(id % 3), '0') AS b", "id"
    )
    keys_df = materialize(df.filter("id % 17 = 0").selectExpr("int(a) AS a", "b"))
    with settings({"spark.sql.autoBroadcastJoinThreshold": threshold}):
        row_filter = key_filter.KeyFilter(keys_df, ["a", "b"], like=df)
        for result_df, how in (
            (row_filter.matching(df), "left_semi"),
            (row_filter.without(df), "left_anti"),
        ):
            assert Counter(result_df.collect()) == Counter(
                df.join(keys_df, ["a", "b"], how).collect()
            )
        assert (row_filter.candidates(df).count() < 400) == (slots == 1000)
