import math
import random

import pytest

from tablesmith.execution import setting, create_local_df
from tablesmith.models.binned_rows import SQUARED
from tablesmith.models.recipe import FeatureRecipe
from tablesmith.models.risk_model import RiskModel
from tablesmith.models.settings import Boosting
from tablesmith.models.splits import BINS
from tablesmith.operators import target_statistics
from tablesmith.operators.target_statistics import with_ordered_statistics
from tablesmith.roles import Roles
from tests.data import assert_rows, collect_tuples

SCHEMA = "id long, day int, ward string, dose double, target double"
_draw = random.Random(0)
ROWS = [
    (
        key,
        _draw.randrange(9),
        _draw.choice(["hot"] * 6 + [None, "", "nan", "Hot"]),
        _draw.choice(
            [
                0.0,
                -0.0,
                None,
                math.nan,
                math.inf,
                *(float(_draw.randrange(150)) for _ in range(5)),
            ]
        ),
        _draw.choice([None, math.nan, *(_draw.uniform(-5, 90) for _ in range(6))]),
    )
    for key in _draw.sample(range(-300, 300), 400)
]


def is_finite(value) -> bool:
    return value is not None and math.isfinite(value)


def reference_statistics(row, is_train: bool, prior: float) -> list[float]:
    eligible_rows = [
        other
        for other in ROWS
        if is_finite(other[4]) and (not is_train or other[1::-1] < row[1::-1])
    ]
    ward_targets = [other[4] for other in eligible_rows if other[2] == row[2]]
    dose_targets = [
        other[4]
        for other in eligible_rows
        if (other[3] == row[3] if is_finite(row[3]) else not is_finite(other[3]))
    ]
    return [
        (sum(targets) + prior) / (len(targets) + 1)
        for targets in (ward_targets, dose_targets)
    ]


def test_regressor_fits_high_cardinality_feature_regardless_of_category_names(spark):
    df = spark.range(140_000).selectExpr(
        "id", "id % 35000 AS number", "double(xxhash64(id % 35000) > 0) AS risk"
    )
    options = {
        "settings": Boosting(rounds=2, learning_rate=1),
        "recipe": FeatureRecipe(unordered=("code",)),
        "loss": SQUARED,
    }
    results = []
    for code_expr in ("string(number)", "md5(string(number))"):
        train_df = df.selectExpr("*", f"{code_expr} AS code")
        model = RiskModel.train(
            train_df, Roles(categorical=("code",)), key="id", label="risk", **options
        )
        results.append(
            model.score(train_df)
            .selectExpr("max(abs(margin - risk))", "bit_xor(xxhash64(id, margin))")
            .first()
        )
    assert results[0] == results[1] and results[0][0] == pytest.approx(0, abs=0.01)
    assert len(model.trees.thresholds["code"]) < BINS


def test_small_range_partitions_preserve_statistics_and_passthrough_columns(
    spark, monkeypatch
):
    passthrough_exprs = [
        "timestamp_micros(id) AS `seen.at`",
        "map('day', array(day)) AS key",
        "null AS tokens",
    ]
    df = create_local_df(spark, ROWS, SCHEMA).selectExpr("*", *passthrough_exprs)
    args = df, ["ward", "dose"], {"means": "target"}, ["day", "id"]
    baseline_df = with_ordered_statistics(*args, keep=["id"])
    monkeypatch.setattr(target_statistics, "RANGE_CELLS", 300)
    with setting(spark, "spark.sql.session.timeZone", "Asia/Tokyo"):
        partitioned_df = with_ordered_statistics(*args)
        assert partitioned_df.rdd.getNumPartitions() > 1
        assert sorted(map(repr, partitioned_df.drop("means").collect())) == sorted(
            map(repr, df.collect())
        )
    assert_rows(
        baseline_df,
        [(row[0], reference_statistics(row, is_finite(row[4]), 0.5)) for row in ROWS],
        1e-12,
    )
    assert sorted(collect_tuples(partitioned_df.select("id", "means"))) == sorted(
        collect_tuples(baseline_df)
    )


def test_rows_with_tied_sort_keys_are_accumulated_sequentially(spark, monkeypatch):
    monkeypatch.setattr(target_statistics, "RANGE_CELLS", 300)
    tied_df = spark.range(300).selectExpr(
        "int(null) AS id", "'hot' AS ward", "tinyint(1) AS target"
    )
    encoded_df, empty_df = (
        with_ordered_statistics(df, ["ward"], {"means": "target"}, ["id"])
        for df in (tied_df, tied_df.limit(0))
    )
    assert sorted(row.means[0] for row in encoded_df.collect()) == [
        (n + 0.5) / (n + 1) for n in range(300)
    ]
    assert empty_df.collect() == []
