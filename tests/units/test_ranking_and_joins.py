import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, spark_partition_id

from tablesmith.execution import create_local_df
from tablesmith.operators import joins, key_ranges
from tablesmith.operators.ranking import (
    running_totals,
    top_per_group,
    top_rows,
    with_row_number,
)
from tests.data import assert_rows, get_query_plan, collect_tuples


@pytest.fixture(scope="module")
def rows():
    """Return skewed data with most rows in one group. Null is also a group key."""
    rng = np.random.default_rng(0)
    groups = rng.choice(["hot"] * 6 + ["a", "b", "z", None], 600).tolist()
    return pd.DataFrame(
        {"group": groups, "id": rng.permutation(600), "weight": rng.integers(0, 9, 600)}
    )


@pytest.fixture(scope="module")
def table(spark, rows):
    return create_local_df(
        spark, rows.itertuples(index=False), "group string, id long, weight long"
    )


def largest_partition_fraction(df) -> float:
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_running_totals_continue_across_range_partitions(table, rows):
    weights = rows.sort_values("id", ascending=False).groupby("group", dropna=False)[
        "weight"
    ]
    expected = rows.assign(upto=weights.cumsum(), total=weights.transform("sum"))
    assert_rows(running_totals(table, ["group"], [-col("id")], ["weight"]), expected)


def test_running_totals_match_window_ordering_for_edge_case_keys(spark, monkeypatch):
    monkeypatch.setattr(key_ranges, "KEYS_PER_RANGE", 2)
    values = [None, -np.inf, -1e-300, -0.0, 0.1, 1e300, np.inf, np.nan]
    records = [
        (group, value, 2**i)
        for group in (None, "", 'a"\\', "\U0001f600")
        for i, value in enumerate(values)
    ]
    df = create_local_df(spark, records, "group string, value double, weight long")
    totals_df = running_totals(df, ["group"], ["value"], ["weight"]).drop("value")
    assert_rows(
        totals_df,
        [(group, weight, 2 * weight - 1, 255) for group, _, weight in records],
    )
    assert running_totals(
        df.where("weight < 0"), ["group"], ["value"], ["weight"]
    ).isEmpty()


def test_row_numbers_are_globally_consecutive(table, rows):
    assert_rows(with_row_number(table, ["id"]), rows.assign(place=rows["id"] + 1))
    assert_rows(
        top_rows(table, ["id"], 3), rows.assign(place=rows["id"] + 1).query("id < 3")
    )
    assert with_row_number(table.where("id < 0"), ["id"]).isEmpty()


@pytest.mark.parametrize("limit", [2, 5000])
def test_top_rows_per_group(table, rows, limit):
    expected = rows.assign(
        place=rows.groupby("group", dropna=False)["id"].rank().astype(int)
    )
    assert_rows(
        top_per_group(table, ["group"], ["id"], limit),
        expected[expected["place"] <= limit],
    )


def test_lookup_join_broadcasts_only_when_measured_size_is_within_threshold(
    spark, table, rows, monkeypatch
):
    lookup_df = create_local_df(
        spark, [("hot", ["x" * 1000]), ("a", [])], "group string, names array<string>"
    )
    expected = [
        (*row, {"hot": ["x" * 1000], "a": []}.get(row.group))
        for row in rows.itertuples(index=False)
    ]
    for threshold, strategy in ((2000, "BroadcastHashJoin"), (1000, "SortMergeJoin")):
        monkeypatch.setattr(joins, "BROADCAST_BYTES", threshold)
        joined_df = joins.lookup_join(table, lookup_df, ["group"])
        assert strategy in get_query_plan(joined_df).split("Join")[0] + "Join"
        assert_rows(joined_df, expected)


def test_update_by_key_overwrites_even_with_null(spark):
    target_df = create_local_df(
        spark,
        [(1, 0.1, "x"), (2, 0.2, "y"), (3, 0.3, "z")],
        "id int, risk double, note string",
    )
    updates_df = create_local_df(
        spark, [(1, None), (2, 0.9), (4, 0.4)], "id int, risk double"
    )
    updated_rows = sorted(
        collect_tuples(joins.update_by_key(target_df, updates_df, "id", "changed"))
    )
    assert updated_rows == [
        (1, None, "x", True),
        (2, 0.9, "y", True),
        (3, 0.3, "z", False),
    ]
