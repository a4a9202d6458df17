from headworks.functions import encoding
from tests.support import evaluate_expression, create_df


def test_bins_include_only_upper_bound(spark):
    binned = encoding.bin_right_closed("x", [0, 10, 25, 40, 100], "abcd")
    values = [0, 10, 10.5, 25, 100, 101, None]
    assert evaluate_expression(spark, binned, "x double", values) == [
        None,
        "a",
        "b",
        "b",
        "d",
        None,
        None,
    ]


def test_threshold_label_includes_lower_bound(spark):
    label = encoding.threshold_label("x", {"AMBER": 50, "GREEN": 70}, "RED")
    assert evaluate_expression(spark, label, "x double", [70, 50, 49.99, None]) == [
        "GREEN",
        "AMBER",
        "RED",
        "RED",
    ]


def test_ordinal_code_uses_default_without_exact_match(spark):
    code = encoding.ordinal_code("x", ["Low", "High"], default=-1)
    assert evaluate_expression(
        spark, code, "x string", ["High", "Low", "high", "Low ", None]
    ) == [1, 0, -1, -1, -1]


def test_one_hot_creates_non_null_columns_for_declared_categories(spark):
    indicators = encoding.one_hot("x", "wt", ["Slum/Informal", "Mixed"])
    encoded_df = (
        create_df(spark, "x string", [("Mixed",), ("mixed",), (None,)])
        .withColumns(indicators)
        .drop("x")
    )
    assert encoded_df.columns == ["wt_mixed", "wt_slum_informal"]
    assert [tuple(row) for row in encoded_df.collect()] == [(1, 0), (0, 0), (0, 0)]


def test_flags_to_int_casts_booleans_and_preserves_nulls(spark):
    converted_df = encoding.flags_to_int(
        create_df(spark, "x boolean", [(True,), (False,), (None,)])
    )
    assert converted_df.dtypes == [("x", "int")]
    assert [row.x for row in converted_df.collect()] == [1, 0, None]
