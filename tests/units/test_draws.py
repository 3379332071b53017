from collections import Counter

import pytest

from tablesmith.execution import create_local_df
from tablesmith.operators.tables import small_group_report
from tablesmith.plans.prepare import split_by_hospital
from tablesmith.stays import HOSPITAL, KEY, TARGET
from tests.data import collect_tuples


@pytest.fixture(scope="module")
def hundred(spark):
    return spark.range(100).selectExpr(f"id AS {KEY}", f"int(id < 20) AS {TARGET}")


def test_hospitals_with_ten_or_fewer_stays_are_dropped_and_reported(spark):
    hospitals = [10] * 10 + [11] * 11 + [13] * 13 + [None] * 12
    rows = [
        (key, hospital, [0, 1, None][key % 3]) for key, hospital in enumerate(hospitals)
    ]
    stays_df = create_local_df(
        spark, rows, f"{KEY} long, {HOSPITAL} long, {TARGET} int"
    )
    split_sizes = Counter(
        collect_tuples(split_by_hospital(stays_df).select(HOSPITAL, "split"))
    )
    assert split_sizes == {
        (11, "train"): 8,
        (11, "val"): 1,
        (11, "test"): 2,
        (13, "train"): 9,
        (13, "val"): 2,
        (13, "test"): 2,
    }
    assert collect_tuples(small_group_report(stays_df, HOSPITAL, 11)) == [
        (2, 24, 1, 22, 12)
    ]
