"""Analyses of pizza orders, deliveries, ingredients and revenue.

Input parameters follow these naming conventions:

* ``lines``: one row per pizza ordered, from :func:`cleaning.clean_lines`. Duplicate rows all count.
* ``dispatch``: one row per reported order, from :func:`cleaning.clean_dispatch`.
* ``dispatch_feed``: the raw dispatch records, with free-text fields.

The business definition of a delivered order varies by report (a pickup, a distance, a duration,
or no cancellation), and each analysis documents which one it uses.
"""

from countinghouse.sources import schemas

DOMAIN = "pizza"
INPUTS = (
    schemas.CUSTOMER_ORDERS,
    schemas.RUNNER_ORDERS,
    schemas.RUNNERS,
    schemas.RUNNER_RATING,
    schemas.PIZZA_RECIPES,
    schemas.PIZZA_TOPPINGS,
)
