"""Test the pizza delivery business rules on cases small enough to verify by hand.

The malformed distances, times and ratings are synthetic test data.
"""

from decimal import Decimal

import pytest

from countinghouse.pizza import (
    audit,
    cleaning,
    delivery,
    ingredients,
    menu,
    ratings,
    scorecards,
    takings,
    tickets,
)
from countinghouse.sources import schemas
from countinghouse.sources.store import TableStore
from tests.support import (
    Stopped,
    parse_date,
    parse_datetime,
    rows,
    settings,
    fail_after_version_write,
)

NOON = parse_datetime("2021-01-01 12:00")


def make_order_line(order=1, pizza=1, exclusions=None, extras=None):
    return order, 101, pizza, exclusions, extras, NOON


def report(
    order=1, pickup="12:10:00", distance="10km", duration="20", cancellation=None
):
    return order, 7, f"2021-01-01 {pickup}", distance, duration, cancellation


@pytest.fixture
def lines(table):
    return lambda *records: cleaning.clean_lines(
        table(schemas.CUSTOMER_ORDERS, *records)
    )


@pytest.fixture
def dispatch(table):
    return lambda *records: cleaning.clean_dispatch(
        table(schemas.RUNNER_ORDERS, *records)
    )


@pytest.fixture
def recipes(table):
    return table(
        schemas.PIZZA_RECIPES, (1, "Meaty", "1, 3, 4, 11"), (2, "Green", "2, 4, 4, 77")
    )


@pytest.fixture
def toppings(table):
    names = {
        1: "Ham",
        2: "Basil",
        3: "Duck",
        4: "Curd",
        5: "Garlic",
        11: "Plum",
        12: "Anchovy",
    }
    return table(schemas.PIZZA_TOPPINGS, *names.items())


def test_explode_topping_changes_zips_lists_by_position(lines):
    exploded_df = cleaning.explode_topping_changes(
        lines(
            make_order_line(exclusions="2, 6", extras="1"),
            make_order_line(),
            make_order_line(),
        )
    )
    assert rows(exploded_df, "row_num", "exclusions", "extras") == [
        (1, None, None),
        (2, None, None),
        (3, 2, 1),
        (3, 6, None),
    ]


def test_weeks_start_on_sunday(table):
    runners_df = table(
        schemas.RUNNERS, *((n, parse_date(f"2021-01-0{n}")) for n in (1, 2, 3))
    )
    assert rows(delivery.count_signups_by_week(runners_df)) == [(0, 2), (1, 1)]


def test_per_pizza_and_per_order_averages_differ(table, lines, dispatch):
    lines_df = lines(
        make_order_line(),
        make_order_line(),
        make_order_line(),
        make_order_line(order=2),
    )
    dispatch_rows = report(pickup="12:10:59", distance="0.007"), report(
        2, "12:20:00", "not known"
    )
    assert rows(
        delivery.compute_avg_pickup_time(lines_df, dispatch(*dispatch_rows))
    ) == [(7, 12.5, 15.0)]
    raw_dispatch_df = table(schemas.RUNNER_ORDERS, *dispatch_rows)
    assert rows(delivery.compute_avg_distance(lines_df, raw_dispatch_df)) == [
        (101, 0.01, 0.0)
    ]


def test_speed_is_null_for_zero_duration(dispatch):
    speeds_df = delivery.compute_delivery_speed(
        dispatch(report(duration="0"), report(2, duration="32mins"))
    )
    assert rows(speeds_df) == [(1, 7, 10.0, 0.0, None), (2, 7, 10.0, 0.53, 18.75)]


def test_prep_time_regression_is_null_for_constant_order_size(spark, lines, dispatch):
    lines_df = lines(
        *(make_order_line(order) for order in range(400) for _ in range(7))
    )
    dispatch_df = dispatch(
        *(report(order, f"12:{order % 60:02}:00") for order in range(400))
    )
    # Merging partial moments across partitions can leave a tiny nonzero variance.
    for num_partitions in range(2, 12):
        conf = {
            "spark.sql.shuffle.partitions": num_partitions,
            "spark.sql.adaptive.enabled": "false",
        }
        with settings(spark, conf):
            assert rows(delivery.fit_prep_time_regression(lines_df, dispatch_df)) == [
                (400, None, None, None)
            ]


def test_order_labels_list_only_applied_changes(lines, recipes, toppings):
    lines_df = lines(
        make_order_line(1, extras="77"),
        make_order_line(2, 1, "1, 4", "5,2,5"),
        make_order_line(3, pizza=40),
    )
    assert [
        row[2:] for row in rows(tickets.build_order_labels(lines_df, recipes, toppings))
    ] == [
        ("Meaty", "Meaty"),
        (
            "Meaty - Include Basil,Garlic - Exclude Curd,Ham",
            "Meaty - Exclude Curd, Ham - Extra Basil, Garlic",
        ),
        (None, None),
    ]


def test_ingredient_summary_reads_list_ends_and_full_list_reads_all_ids(
    lines, recipes, toppings
):
    inputs = (
        lines(make_order_line(exclusions="4, 11", extras="3, 12")),
        recipes,
        toppings,
    )
    summary_df = tickets.build_ingredient_summaries(*inputs)
    full_list_df = tickets.build_ingredient_lists(*inputs)
    assert summary_df.first().ingredient_list == "Meaty : Basil,Duck 2X Duck,Ham,Plum"
    assert full_list_df.first().ingredient_list == "Meaty : Anchovy, 2xDuck, Ham"


def test_long_extras_list_is_not_truncated(lines, recipes, toppings):
    inputs = (
        lines(make_order_line(pizza=2, extras="5, " * 50_000 + "12")),
        recipes,
        toppings,
    )
    assert (
        tickets.build_order_labels(*inputs).first().order_item
        == "Green - Include Anchovy,Garlic"
    )
    ingredient_list = tickets.build_ingredient_lists(*inputs).first().ingredient_list
    assert ingredient_list == "Green : Anchovy, Basil, Curd, 50000xGarlic"


def test_compute_usage_by_list_uses_only_first_id(lines, dispatch, recipes, toppings):
    inputs = (
        lines(make_order_line(extras="1"), make_order_line(extras="1, 5")),
        dispatch(report()),
        recipes,
        toppings,
    )

    def get_ham_and_garlic_usage(usage_df):
        return rows(
            usage_df.filter("topping_id IN (1, 5)"), "topping_name", "actual_quantity"
        )

    assert get_ham_and_garlic_usage(ingredients.compute_usage_by_list(*inputs)) == [
        ("Ham", 3),
        ("Ham", 3),
    ]
    assert get_ham_and_garlic_usage(ingredients.count_portions_used(*inputs)) == [
        ("Garlic", 1),
        ("Ham", 4),
    ]


@pytest.mark.parametrize(
    ("tariff", "expected"),
    [
        (takings.DEFAULT_PRICING, ["$22", "$25", "$18.98"]),
        (takings.Pricing(2, 1, extra=0, pay_per_km=Decimal(1)), ["$3", "$3", "$-7.05"]),
    ],
)
def test_runners_are_paid_once_per_order(lines, dispatch, recipes, tariff, expected):
    lines_df = lines(
        make_order_line(),
        make_order_line(pizza=2, extras="1,,1"),
        make_order_line(pizza=40),
        make_order_line(order=2),
    )
    dispatch_df = dispatch(
        report(distance="10.05"), report(2, cancellation="Out of dough")
    )
    totals_df = takings.compute_grand_totals(
        takings.build_sold_orders(lines_df, dispatch_df, recipes, tariff)
    )
    queries = takings.revenue, takings.revenue_with_extras, takings.net_revenue
    assert [query(totals_df).first()[0] for query in queries] == expected


def test_scorecard_counts_each_order_once(table, lines, dispatch):
    lines_df = lines(make_order_line(), make_order_line(), make_order_line(order=2))
    dispatch_df = dispatch(
        report(), report(2, "12:20:00", "2", "10"), report(3, cancellation="Rain")
    )
    ratings_df = table("order_id bigint, rating int", (1, 5), (1, 2), (2, 5))
    scorecard_df = scorecards.build_runner_scorecards(lines_df, dispatch_df, ratings_df)
    assert rows(scorecard_df) == [(7, 3, 1, 2, 15.0, 24.0, 2, 3.5)]


def test_audit_emits_one_row_per_failed_check(table, lines, dispatch, recipes):
    lines_df = lines(make_order_line(), make_order_line(order=2, pizza=None))
    dispatch_df = dispatch(
        report(pickup="11:59:59", cancellation="Rain"), report(3, pickup="soon")
    )
    runners_df = table(schemas.RUNNERS, (7, None))
    columns = ("order_id", "check_name")
    assert rows(audit.find_invalid_lines(lines_df, dispatch_df, recipes), *columns) == [
        (2, "line_without_dispatch"),
        (2, "unknown_pizza"),
    ]
    assert rows(
        audit.find_invalid_dispatch(dispatch_df, lines_df, runners_df), *columns
    ) == [
        (1, "cancelled_with_pickup"),
        (1, "pickup_before_order"),
        (3, "dispatch_without_lines"),
        (3, "uncancelled_without_pickup"),
    ]


def test_rejected_ratings_are_stored_with_reason(spark, table, tmp_path):
    raw_ratings = [
        (1, " 5 ", None),
        (2, "five", ""),
        (3, "4", "a" * 100 + " "),
        (None, "9", None),
    ]
    store = TableStore(spark, tmp_path)
    assert rows(
        ratings.load_ratings(table(schemas.RUNNER_RATING, *raw_ratings), store)
    ) == [(1, 5, None)]
    assert rows(store.read(ratings.REJECTED_TABLE), "order_id", "reason") == [
        (None, "no order id"),
        (2, "rating is not 1 to 5"),
        (3, "review is too long"),
    ]


def test_store_standard_ingredients_also_writes_recipe_rows(
    spark, recipes, toppings, tmp_path
):
    store = TableStore(spark, tmp_path)
    ingredients_df = menu.store_standard_ingredients(recipes, toppings, store)
    assert rows(ingredients_df) == [
        (1, "Meaty", "Curd, Duck, Ham, Plum"),
        (2, "Green", "Basil, Curd"),
    ]
    assert store.read(menu.RECIPE_ROWS_TABLE).count() == 8


def test_extend_menu_is_idempotent(spark, recipes, toppings, tmp_path):
    store = TableStore(spark, tmp_path)
    extended_df = menu.extend_menu(
        menu.extend_menu(recipes, toppings, store), toppings, store
    )
    assert rows(extended_df) == [
        *rows(recipes),
        (3, "Supreme", "1, 2, 3, 4, 5, 11, 12"),
    ]


@pytest.mark.parametrize(
    ("distances", "mean"),
    [
        (["1000000000000 km"], 1e12),
        (["4" + "0" * 40, "0"], 2e40),
        (["0.0049999999999999"], 0.0),
        (["-0.0049999999999999", "-.0050000000000001"], -0.01),
        (["-0.0101", "0.0002"], 0.0),
    ],
)
def test_avg_distance_avoids_overflow_and_double_rounding(
    table, lines, distances, mean
):
    raw_dispatch_df = table(
        schemas.RUNNER_ORDERS, *(report(n, distance=d) for n, d in enumerate(distances))
    )
    assert rows(
        delivery.compute_avg_distance(
            lines(make_order_line(0), make_order_line(1)), raw_dispatch_df
        )
    ) == [(101, mean, mean)]


def test_append_ratings_retry_after_failure_is_idempotent(spark, table, tmp_path):
    store = TableStore(spark, tmp_path)
    raw_ratings = [(1, "5", None), (1, "5", None), (2, "six", None)]
    batch_df = table(schemas.RUNNER_RATING, *raw_ratings)
    first_load_files = ratings.append_ratings(batch_df, 1, store).inputFiles()
    with fail_after_version_write(
        f"{ratings.REJECTED_LOADS_TABLE}/loads", 2
    ), pytest.raises(Stopped):
        ratings.append_ratings(batch_df, 2, store)
    for _ in range(2):
        stored_df = ratings.append_ratings(batch_df, 2, store)
        assert rows(stored_df) == [(1, 5, None, 1)] * 2 + [(1, 5, None, 2)] * 2
    assert set(first_load_files) < set(stored_df.inputFiles())
    assert rows(store.read_loads(ratings.REJECTED_LOADS_TABLE), "load_no") == [
        (1,),
        (2,),
    ]
