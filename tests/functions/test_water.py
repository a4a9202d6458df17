from datetime import date

from pyspark.sql.functions import col

from headworks.functions import calendar, water
from headworks.functions.numeric import flag
from tests.support import evaluate_expression, create_df


def test_deficit_severity_at_thresholds(spark):
    deficits = [0, -1, 0.49, 0.5, 1.99, 2, None]
    assert evaluate_expression(
        spark, water.deficit_severity(), "supply_deficit_mld double", deficits
    ) == [0, 1, 1, 2, 2, 3, None]


def test_tanker_counts_are_non_negative_integers(spark):
    deficits = [1.234, 0.025, -3, None]
    assert evaluate_expression(
        spark, water.recommended_tankers(), "supply_deficit_mld double", deficits
    ) == [123, 2, 0, None]


def test_tanker_rule_checks_each_condition(spark):
    measures = (
        "supply_deficit_mld",
        "hours_of_supply",
        "supply_efficiency_pct",
        "need",
    )
    schema = ", ".join([*(f"{name} double" for name in measures), "slum boolean"])
    positive_rows = [
        (1.6, 3.9, 90, 100, False),
        (0.1, 20, 49, 100, True),
        (1, 20, 59, 2, None),
    ]
    negative_rows = [
        (1.5, 3.9, 90, 100, False),
        (0.1, 20, 50, 100, True),
        (1, 20, 60, 2, False),
        (None,) * 5,
    ]
    flags_df = create_df(spark, schema, positive_rows + negative_rows).select(
        flag(water.meets_tanker_rule("need", col("slum")))
    )
    assert [row[0] for row in flags_df.collect()] == [1, 1, 1, 0, 0, 0, 0]


def test_affected_ward_items_are_deduplicated_but_not_normalized(spark):
    items = evaluate_expression(
        spark,
        water.affected_ward_items(),
        "affected_wards string",
        ["W1|W1|", " w2|W2", "", None],
    )
    assert items == [["W1", ""], [" w2", "W2"], [""], [""]]


def test_every_month_maps_to_a_season(spark):
    assert evaluate_expression(spark, calendar.season("m"), "m int", range(1, 13)) == [
        1,
        1,
        2,
        2,
        2,
        3,
        3,
        3,
        4,
        4,
        4,
        1,
    ]


def test_weeks_start_on_monday_across_year_boundary(spark):
    days = [date(2021, 1, 3), date(2021, 1, 4)]
    assert evaluate_expression(spark, calendar.week_start("d"), "d date", days) == [
        date(2020, 12, 28),
        date(2021, 1, 4),
    ]
