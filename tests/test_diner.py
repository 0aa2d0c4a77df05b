"""Tests for the diner's business rules, using small cases that can be verified by hand."""

import datetime
from itertools import product

import pytest

from countinghouse.diner import loyalty, membership, profiles, spending
from countinghouse.diner.purchases import join_menu, build_purchase_history
from countinghouse.sources.schemas import DINER_SALES, MEMBERS, MENU
from tests.support import LARGE_DATA_SETTINGS, parse_date, rows, settings

JOIN_DATE = parse_date("2021-01-28")
SUSHI, RAMEN, UNPRICED, OFF_MENU = 1, 2, 3, 99


def date_from_join_offset(offset_days):
    return JOIN_DATE + datetime.timedelta(offset_days)


@pytest.fixture
def members(table):
    return table(MEMBERS, ("A", JOIN_DATE), ("idle", JOIN_DATE))


@pytest.fixture
def history(table, members):
    """Return a factory that turns sales rows into a purchase history usable by every analysis."""
    menu_df = table(
        MENU, (SUSHI, "sushi", 7), (RAMEN, "ramen", 10), (UNPRICED, "tea", None)
    )
    return lambda *sales: build_purchase_history(
        table(DINER_SALES, *sales), members, menu_df
    )


def test_same_day_items_tie_for_first_and_favourite(history):
    purchases_df = history(
        ("A", date_from_join_offset(0), SUSHI),
        ("A", date_from_join_offset(0), RAMEN),
        ("A", date_from_join_offset(-1), OFF_MENU),
    )
    assert rows(spending.first_item(purchases_df), "first_ordered_item") == [
        ("ramen",),
        ("sushi",),
    ]
    assert rows(spending.favourite_item(purchases_df), "product_name") == [
        ("ramen",),
        ("sushi",),
    ]
    assert rows(spending.top_item(purchases_df)) == [("ramen", 1)]


@pytest.mark.parametrize(
    ("also_listed", "favourites"),
    [
        ([], [(None, "ramen", 1), (None, "sushi", 1), ("A", "sushi", 3)]),
        ([(RAMEN, "ramen", 10)], [(None, "ramen", 2), ("A", "ramen", 4)]),
        ([(RAMEN, "sushi", 10)], [(None, "sushi", 2), ("A", "sushi", 5)]),
    ],
)
def test_favourite_item_groups_by_product_name_not_id(table, also_listed, favourites):
    edge_case_rows = [(4, "sushi", 9), (5, None, 1), (None, "ramen", 1), *also_listed]
    menu_df = table(MENU, (SUSHI, "sushi", 7), (RAMEN, "ramen", 10), *edge_case_rows)
    baskets = {
        "A": [SUSHI, 4, 4, RAMEN, RAMEN],
        None: [4, RAMEN],
        "B": [5, OFF_MENU, None],
    }
    sales = [
        (customer_id, None, product_id)
        for customer_id, basket in baskets.items()
        for product_id in basket
    ]
    items_df = join_menu(table(DINER_SALES, *sales), menu_df)
    assert rows(spending.favourite_item(items_df)) == favourites
    assert rows(spending.favourite_item(items_df, menu_df)) == favourites
    assert spending.favourite_item(items_df.limit(0), menu_df).isEmpty()


def test_total_spend_is_null_when_all_prices_are_null(history):
    purchases_df = history(
        ("A", date_from_join_offset(0), UNPRICED),
        (None, None, RAMEN),
        (None, None, RAMEN),
    )
    assert rows(spending.total_spend(purchases_df)) == [(None, 20), ("A", None)]


def test_welcome_bonus_lasts_seven_days(history):
    purchases_df = history(
        *(("A", date_from_join_offset(n), RAMEN) for n in (-1, 0, 6, 7)),
        ("A", None, SUSHI)
    )
    total_points = 100 + 200 + 200 + 100 + 70
    points_through_january = 100 + 200
    assert rows(loyalty.promo_points(purchases_df)) == [
        ("A", total_points, points_through_january)
    ]


def test_custom_points_scheme_overrides_default(history):
    purchases_df = history(
        ("A", date_from_join_offset(0), SUSHI), ("A", date_from_join_offset(0), RAMEN)
    )
    scheme = loyalty.PointsScheme(
        points_per_dollar=1, bonus_factor=3, bonus_product_id=RAMEN
    )
    assert rows(loyalty.points(purchases_df)) == [("A", 140 + 100)]
    assert rows(loyalty.points(purchases_df, scheme)) == [("A", 7 + 30)]


def test_membership_starts_on_join_date(history):
    purchases_df = history(
        *(("A", date_from_join_offset(n), RAMEN) for n in (-2, -1, 0, 0, 3)),
        ("B", date_from_join_offset(1), RAMEN)
    )
    ranked_rows = rows(membership.member_ranking(purchases_df))
    assert [row[4] for row in ranked_rows] == list("NNYYYN")
    assert [row[5] for row in ranked_rows] == [None, None, 1, 1, 3, None]
    assert rows(membership.first_member_item(purchases_df), "order_date") == [
        (date_from_join_offset(0),),
        (date_from_join_offset(0),),
    ]
    assert rows(membership.last_premember_item(purchases_df), "order_date") == [
        (date_from_join_offset(-1),)
    ]
    assert rows(membership.premember_spend(purchases_df)) == [("A", 2, 20)]


def test_purchase_history_hot_key_path_matches_default_path(spark, history):
    order_dates = [
        None,
        date_from_join_offset(-2),
        date_from_join_offset(-1),
        date_from_join_offset(0),
        date_from_join_offset(3),
    ]
    sales = [
        *product([None, "A", "B"], order_dates, [None, SUSHI, RAMEN, RAMEN, OFF_MENU])
    ]
    with settings(spark, LARGE_DATA_SETTINGS):
        rows_from_daily_counts = rows(history(*sales), *sorted(history().columns))
    assert rows_from_daily_counts == rows(history(*sales), *sorted(history().columns))


def test_membership_effect_compares_equal_length_windows(history, members):
    purchases_df = history(
        *(("A", date_from_join_offset(n), RAMEN) for n in (-3, -2, 0, 0, 1, 2))
    )
    effect_df = membership.membership_effect(purchases_df, members, days=2)
    assert rows(effect_df) == [(parse_date("2021-01-01"), 2, 1, 2, 10, 30)]
    assert rows(membership.membership_effect(purchases_df, members, days=4)) == []


def test_profiles_include_members_without_purchases(history, members):
    sales = [
        ("A", date_from_join_offset(-1), SUSHI),
        ("A", date_from_join_offset(0), RAMEN),
        ("A", date_from_join_offset(5), OFF_MENU),
        (None, date_from_join_offset(0), 1),
    ]
    assert rows(profiles.customer_profile(history(*sales), members)) == [
        (
            "A",
            JOIN_DATE,
            3,
            date_from_join_offset(-1),
            date_from_join_offset(5),
            17,
            10,
            240,
            "ramen",
        ),
        ("idle", JOIN_DATE, 0, None, None, 0, 0, 0, None),
    ]
