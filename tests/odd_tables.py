"""Small tables full of nulls, ties, repeats and broken text. All of it is made up for the tests."""

import datetime
import random

from countinghouse.functions.dates import OPEN_END_DATE
from countinghouse.sources import schemas
from countinghouse.sources.schemas import InputTable
from tests.support import parse_date, parse_datetime

Tables = dict[InputTable, list[tuple]]

PLANS = [
    (0, "trial", 0, None),
    (1, "basic monthly", 10, 1),
    (2, "pro monthly", 20, 1),
    (3, "pro annual", 200, 12),
    (4, "churn", None, None),
]
NULL_LIKE_VALUES = [None, "", "  ", "null", " NULL ", "Null"]
NUMBER_STRINGS = (
    "7|7.5km| 7.25 KM|7,5|about 5|0|0.0 km|-0|0.004|0.005|-0.005|.5|-.5|+3|3.|1e3|-2.675|12.345|"
    "999999.994|999999.995|2147483647|2147483648|-2147483648|00000000000021|\t4|４|- 4|21mins|0.9"
).split("|")
ID_LISTS = (
    "1|4|4, 12|3, 12|12,3| 4 , 4 |4,,6|6,|,|77|0|04, 1|4.0|4.5, 1|+4|-4, 2|see note|1, on half|"
    "7, 23|19, 15, 1|1\n|2,\t3|1 2|١|1234567890123456789, 2|2, 2, 2, 6|null, 3| "
).split("|")
MALFORMED_PICKUP_TIMES = (
    "2021-02-30 19:05:00|17/03/2021 18:40|0000-00-00 00:00:00|0000-01-01 00:00:00|2021-03-14|"
    "2021-3-4 1:2:3|2021-03-14T02:30:00|2021-03-14 24:00:00|2021-03-14 23:59:60|at the hatch|"
    "2021-03-14 02:30:00.5|2021-03-14 02:30:00\n|2021-03-14  02:30:00|2021-03-14 02:30:00Z"
).split("|")
# Year and month boundaries, and US daylight saving time transitions.
EDGE_CASE_TIMES = [
    "2020-02-29 23:30",
    "2020-11-01 00:50",
    "2020-12-31 23:30",
    "2021-03-14 01:30",
    "2021-03-31 23:30",
]


def generate_edge_case_tables(seed: int) -> Tables:
    """Generate all thirteen tables, enforcing only the key constraints that real inputs satisfy."""
    rng = random.Random(seed)
    tables = (
        _generate_diner_tables(rng)
        | _generate_pizza_tables(rng)
        | _generate_subscription_tables(rng)
        | _generate_bank_tables(rng)
    )
    return tables | {schemas.PLANS: PLANS}


def with_hot_keys(tables: Tables) -> Tables:
    """Skew each fact table so a third of its rows share a hot key and a third duplicate one row."""
    rng = random.Random(0)
    fact_tables = (
        schemas.DINER_SALES,
        schemas.CUSTOMER_ORDERS,
        schemas.RUNNER_RATING,
        schemas.SUBSCRIPTIONS,
        schemas.CUSTOMER_NODES,
        schemas.CUSTOMER_TRANSACTIONS,
    )
    skewed_tables = dict(tables)
    for table in fact_tables:
        records = tables[table]
        hot_key_row, duplicate_row = rng.sample(
            [row for row in records if None not in row], 2
        )
        skewed_records = (
            records
            + [(hot_key_row[0], *row[1:]) for row in records]
            + [duplicate_row] * len(records)
        )
        skewed_tables[table] = rng.sample(skewed_records, len(skewed_records))
    return skewed_tables


def _random_date(
    rng: random.Random, start_date: str, days: int
) -> datetime.date | None:
    """Return a random date, occasionally None, biased towards ties and exact week or month gaps."""
    offset = rng.choice([rng.randrange(days), rng.choice([0, 1, 6, 7, 29, 30, 31, 60])])
    return (
        None
        if rng.random() < 0.06
        else parse_date(start_date) + datetime.timedelta(offset)
    )


def _generate_diner_tables(rng: random.Random) -> Tables:
    customer_ids = ["g1", "G1 ", "", *(f"G{number}" for number in range(40))]
    product_names = [
        "sushi",
        "Sushi",
        "sushi ",
        "ramen",
        "ramen",
        "Éclair",
        "灯籠",
        "Zest",
        "unsold",
    ]
    prices = [10, 5, 7, None, 12, 0, 2**31 - 1, None, 3]
    product_ids = [None, 99, *range(1, 9)]
    return {
        schemas.MENU: list(zip(range(1, 10), product_names, prices)),
        schemas.MEMBERS: [
            (customer_id, _random_date(rng, "2021-01-01", 40))
            for customer_id in customer_ids[10:]
        ],
        schemas.DINER_SALES: [
            (customer_id, _random_date(rng, start_date, 50), rng.choice(product_ids))
            for customer_id in [None, *customer_ids[:-3]]
            for start_date in [rng.choice(["2020-12-01", "2020-12-25", "2020-12-25"])]
            for _ in range(rng.choice([1, 2, 8, 25]))
        ],
    }


def _generate_pizza_tables(rng: random.Random) -> Tables:
    order_lines, runner_orders = [], []
    for order_id in range(1, 301):
        order_time = parse_datetime(rng.choice(EDGE_CASE_TIMES)) + _seconds(
            rng.randrange(7200)
        )
        customer_id = rng.randrange(40)
        for _ in range(rng.choice([0, 1, 1, 2, 3, 7])):
            order_line = (
                order_id,
                rng.choice([customer_id] * 8 + [customer_id + 1, None]),
                rng.choice([1, 1, 2, 2, 3, 4, 5, 6, 7, 8, 40, None]),
                rng.choice(rng.choice([NULL_LIKE_VALUES, ID_LISTS])),
                rng.choice(rng.choice([NULL_LIKE_VALUES, ID_LISTS])),
                rng.choice([order_time] * 8 + [order_time + _seconds(1900), None]),
            )
            order_lines += [order_line] * rng.choice([1, 1, 1, 2])
        pickup_time = str(order_time + _seconds(rng.randrange(-200, 4000)))
        pickup_candidates = rng.choice(
            [
                [pickup_time],
                [pickup_time],
                [f" {pickup_time} "],
                NULL_LIKE_VALUES,
                MALFORMED_PICKUP_TIMES,
            ]
        )
        if rng.random() < 0.93:
            runner_orders.append(
                (
                    order_id,
                    rng.choice([None, *range(1, 25)]),
                    rng.choice(pickup_candidates),
                    rng.choice(NUMBER_STRINGS + NULL_LIKE_VALUES),
                    rng.choice(NUMBER_STRINGS + NULL_LIKE_VALUES),
                    rng.choice(
                        NULL_LIKE_VALUES * 3 + [" Out of dough ", "nullified", "\t"]
                    ),
                )
            )
    ratings = [
        "1",
        "2",
        "3",
        "4",
        "5",
        " 5 ",
        "0",
        "6",
        "04",
        "4.0",
        "4\n",
        "five",
        "",
        None,
    ]
    reviews = [
        None,
        "",
        'said "fine"\nand left',
        "🍕" * 100,
        "a" * 101,
        "a" * 100 + " ",
    ]
    return {
        schemas.CUSTOMER_ORDERS: rng.sample(order_lines, len(order_lines)),
        schemas.RUNNER_ORDERS: rng.sample(runner_orders, len(runner_orders)),
        schemas.RUNNERS: [
            (runner_id, _random_date(rng, "2020-12-26", 800))
            for runner_id in range(3, 80)
        ],
        schemas.RUNNER_RATING: [
            (rng.choice([None, *range(320)]), rng.choice(ratings), rng.choice(reviews))
            for _ in range(600)
        ],
        schemas.PIZZA_RECIPES: [
            (1, "Meaty", "1, 2, 4, 12"),
            (2, "Green", " 3,4 , 7, 23, 4,"),
            (3, "Old Special", "19, 15, 0"),
            (4, "Green", "4, 77"),
            (5, "Blank", None),
            (6, "Lost", "77, none"),
            (7, "", "6"),
            (8, "Plain", "4"),
        ],
        schemas.PIZZA_TOPPINGS: [
            (0, "Salt"),
            (1, "Brisket"),
            (2, "Sausage"),
            (3, "Onion"),
            (4, "Curd"),
            (6, ""),
            (7, "Capers"),
            (12, "Sardine"),
            (15, "Échalote"),
            (19, "za'atar"),
            (23, "Capers"),
            (24, "Unused"),
        ],
    }


def _generate_subscription_tables(rng: random.Random) -> Tables:
    plan_ids = [0, 0, 0, 1, 2, 2, 3, 3, 4, 4, 9, -1, None]
    events = [
        (customer_id, rng.choice(plan_ids), _random_date(rng, start_date, 200))
        for customer_id in [*range(1, 130), 290]
        for start_date in [rng.choice(["2019-12-01", "2020-06-01", "2020-12-01"])]
        for _ in range(rng.choice([1, 2, 4, 12]))
    ]
    return {schemas.SUBSCRIPTIONS: rng.sample(events, len(events)) + events[:30]}


def _generate_bank_tables(rng: random.Random) -> Tables:
    allocations = []
    for customer_id in range(3, 40):
        for _ in range(rng.choice([1, 3, 14])):
            start_date = _random_date(rng, "2020-12-01", 150)
            duration = datetime.timedelta(
                rng.choice([-3, 0, 0, 5, 6, 22, 28, 29, 30, 90])
            )
            end_date = rng.choice(
                [(start_date or parse_date("2021-01-01")) + duration] * 8
                + [OPEN_END_DATE, None]
            )
            node_key = rng.choice([0, 0, 0, 1, 1, 1, None]), rng.choice(
                [1, 1, 1, 2, 2, 3, None]
            )
            allocations.append((customer_id, *node_key, start_date, end_date))
    txn_types = ["deposit"] * 4 + [
        "DEPOSIT",
        " deposit",
        "Purchase",
        "withdrawal",
        "fee",
        "",
        None,
    ]
    transactions = [
        (
            customer_id,
            _random_date(
                rng, rng.choice(["2019-12-31", "2020-12-01", "2020-12-01"]), 180
            ),
            rng.choice(txn_types),
            rng.choice([None, 0, -40, 2**33, *range(1, 400, 13)]),
        )
        for customer_id in range(36)
        for _ in range(rng.choice([1, 2, 9, 60]))
    ]
    return {
        schemas.CUSTOMER_NODES: allocations + allocations[:20],
        schemas.CUSTOMER_TRANSACTIONS: rng.sample(transactions, len(transactions))
        + transactions[:20],
    }


def _seconds(count: int) -> datetime.timedelta:
    return datetime.timedelta(seconds=count)
