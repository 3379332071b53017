import math

from hypothesis import given, settings
from hypothesis import strategies as st

from tablesmith.execution import create_local_df
from tablesmith.functions import features, sql, values
from tablesmith.plans.features import WEIGHT_CLASSES
from tests.data import assert_rows, collect_tuples
from tests.odd_rows import EDGE_CASE_FIELDS, EDGE_CASE_TEXTS
from tests.plain import text


def evaluate(spark, expression: str, inputs: list, dtype: str) -> list:
    return [
        row[0]
        for row in collect_tuples(
            create_local_df(spark, zip(inputs), f"x {dtype}").selectExpr(expression)
        )
    ]


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.text(" +-.eE019nNAadf", max_size=6), min_size=30))
def test_text_field_parsing_matches_reference(spark, generated_fields):
    fields = [
        *generated_fields,
        *EDGE_CASE_FIELDS,
        *EDGE_CASE_TEXTS,
        str(2**63 - 1),
        str(2**63),
        str(-(2**63)),
    ]
    parsed_df = create_local_df(spark, zip(fields), "x string").selectExpr(
        "x", values.as_integer("x"), values.as_number("x"), values.as_flag("x")
    )
    assert_rows(
        parsed_df,
        [
            (x, text.parse_integer(x), text.number(x), text.parse_flag(x))
            for x in fields
        ],
        tolerance=0,
    )


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(st.text(), min_size=10), st.lists(st.floats(allow_nan=False), min_size=10)
)
def test_literals_round_trip_through_sql(spark, texts, numbers):
    texts = [*texts, *EDGE_CASE_TEXTS[:-1]]
    assert collect_tuples(
        spark.range(1).selectExpr(sql.literal_array(texts), sql.literal_array(numbers))
    ) == [(texts, numbers)]


def test_column_names_support_special_characters(spark):
    df = spark.range(1).toDF("a.b `c`")
    assert collect_tuples(sql.assign(df, {"d e": sql.column_array(df.columns)})) == [
        (0, [0])
    ]


def test_flags_are_normalized_consistently_across_dtypes(spark):
    assert evaluate(
        spark, values.as_flag("x", "double"), [1.0, -0.0, math.nan, 2.5], "double"
    ) == ["1", "0", "nan", "2.5"]
    assert evaluate(spark, values.as_flag("x", "int"), [1, 0, None, 2], "int") == [
        "1",
        "0",
        "nan",
        "2",
    ]


def test_buckets_include_lower_bound(spark):
    buckets = evaluate(
        spark,
        features.bucketize("x", WEIGHT_CLASSES),
        [14.99, 15, 16, 18.5, 25, 30, 35, 40, None],
        "double",
    )
    assert buckets == [*(label for _, label in WEIGHT_CLASSES), None]


def test_missing_values_are_not_flagged_as_negative(spark):
    flags = evaluate(
        spark, features.is_negative("x"), [-1, -0.0, None, -math.inf], "double"
    )
    assert flags == [True, False, False, False]


def test_feature_cross_appends_space_after_each_value(spark):
    df = create_local_df(spark, [("F", None)], "gender string, aids int")
    assert sql.select(df, features.crosses(["gender", "aids"], 2)).first().asDict() == {
        "paired_gender_aids": "F nan "
    }
