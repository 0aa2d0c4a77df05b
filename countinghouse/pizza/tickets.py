"""Format order labels and ingredient lists for kitchen tickets.

The menu is embedded in the query plan as literals, so lookups need no join. Names are sorted by
code point, and unknown topping IDs are ignored.
"""

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_remove,
    bit_or,
    col,
    concat,
    concat_ws,
    from_json,
    getbit,
    instr,
    lit,
    map_from_entries,
    sequence,
    size,
    struct,
    substring,
    transform,
    try_element_at,
    when,
)

from countinghouse.functions.numbers import bit_mask
from countinghouse.functions.text import parse_id_list, parse_leading_id

# Sanity limit: a menu with more pizzas or toppings than this is rejected as invalid input.
MAX_MENU_ROWS = 10_000


def build_order_labels(
    lines: DataFrame, recipes: DataFrame, toppings: DataFrame
) -> DataFrame:
    """Build two labels for each order line. Both are null if the pizza is not on the menu.

    * ``order_item``: ``Quayside - Include Fig,Leek - Exclude Capers``
    * ``ticket_item``: ``Quayside - Exclude Capers - Extra Fig, Leek``
    """
    menu = _MenuLookup(recipes, toppings)
    change_cols = {
        "added": menu.names(parse_id_list("extras")),
        "removed": menu.names(parse_id_list("exclusions")),
    }
    order_item = concat(
        menu.pizza_name,
        _format_section("Include", "added", ","),
        _format_section("Exclude", "removed", ","),
    )
    ticket_item = concat(
        menu.pizza_name,
        _format_section("Exclude", "removed", ", "),
        _format_section("Extra", "added", ", "),
    )
    return lines.withColumns(change_cols).select(
        "order_id",
        "customer_id",
        order_item.alias("order_item"),
        ticket_item.alias("ticket_item"),
    )


def build_ingredient_lists(
    lines: DataFrame, recipes: DataFrame, toppings: DataFrame
) -> DataFrame:
    """List the final ingredients of each menu pizza ordered, e.g. ``Quayside : Fig, 2xLeek``.

    A topping gets one portion if it is in the recipe and not excluded, and one more each time it
    is listed as an extra.
    """
    menu = _MenuLookup(recipes, toppings)
    portions = concat(
        array_except(menu.recipe, parse_id_list("exclusions")), parse_id_list("extras")
    )

    def format_topping(topping_id: Column) -> Column:
        portion_count = size("portions") - size(array_remove("portions", topping_id))
        return concat_ws(
            "x", when(portion_count > 1, portion_count), menu.name(topping_id)
        )

    topping_labels = transform(menu.in_order(col("portions")), format_topping)
    ingredient_list = concat(
        menu.pizza_name, lit(" : "), array_join(topping_labels, ", ")
    )
    return (
        lines.filter(menu.pizza_name.isNotNull())
        .withColumn("portions", portions)
        .select(
            "order_id",
            "customer_id",
            "pizza_id",
            ingredient_list.alias("ingredient_list"),
        )
    )


def build_ingredient_summaries(
    lines: DataFrame, recipes: DataFrame, toppings: DataFrame
) -> DataFrame:
    """Build the report's ingredient summaries, e.g. ``Quayside : Fig 2X Capers,Leek``.

    Unlike :func:`build_ingredient_lists`, this groups lines by order, pizza and exclusions, and
    only partially parses each list. The extras before ``2X`` come from the first and last
    character of each extras list, read as single-digit topping IDs. The recipe after ``2X`` omits
    only the first exclusion. Rows with no remaining recipe toppings are dropped.
    """
    menu = _MenuLookup(recipes, toppings)
    grouped_lines = lines.groupBy("order_id", "pizza_id", "exclusions").agg(
        F.min("customer_id").alias("customer_id"),
        F.min("extras").alias("extras"),
        bit_or(_digit_bit("extras", 1).bitwiseOR(_digit_bit("extras", -1))).alias(
            "digits"
        ),
    )
    extra_ids = F.filter(
        sequence(lit(0), lit(9)), lambda digit: getbit("digits", digit) == 1
    )
    base_ids = array_except(menu.recipe, array(parse_leading_id("exclusions")))
    extra_names, base_names = (
        array_join(menu.names(ids), ",") for ids in (extra_ids, base_ids)
    )
    summary = concat(menu.pizza_name, lit(" : "), extra_names, lit(" 2X "), base_names)
    return grouped_lines.filter(size(menu.in_order(base_ids)) > 0).select(
        "order_id",
        "customer_id",
        "pizza_id",
        "extras",
        "exclusions",
        summary.alias("ingredient_list"),
    )


class _MenuLookup:
    """Lookup expressions for pizza names, recipes and topping names, backed by literals."""

    def __init__(self, recipes: DataFrame, toppings: DataFrame):
        details = struct("pizza_name", parse_id_list("toppings").alias("recipe")).alias(
            "details"
        )
        pizzas_by_id = map_from_entries(
            _to_array_literal(recipes.select("pizza_id", details))
        )
        pizza = try_element_at(pizzas_by_id, "pizza_id")
        self.pizza_name = pizza.pizza_name
        self.recipe = pizza.recipe
        topping_names = toppings.select("topping_id", "topping_name")
        self._toppings = _to_array_literal(
            topping_names.orderBy("topping_name", "topping_id")
        )

    def in_order(self, topping_ids: Column) -> Column:
        """Return the distinct known topping IDs, sorted by name and then by ID."""
        return array_intersect(self._toppings.topping_id, topping_ids)

    def name(self, topping_id: Column) -> Column:
        """Look up a topping name by ID."""
        return try_element_at(map_from_entries(self._toppings), topping_id)

    def names(self, topping_ids: Column) -> Column:
        """Return the sorted, distinct names for the known topping IDs."""
        return array_distinct(transform(self.in_order(topping_ids), self.name))


def _to_array_literal(df: DataFrame) -> Column:
    """Collect a small DataFrame into a literal array of structs."""
    rows = [row.asDict(recursive=True) for row in df.take(MAX_MENU_ROWS + 1)]
    if len(rows) > MAX_MENU_ROWS:
        raise ValueError(f"A menu has {MAX_MENU_ROWS} pizzas and toppings at most")
    return from_json(lit(json.dumps(rows)), f"array<{df.schema.simpleString()}>")


def _format_section(heading: str, names_col: str, separator: str) -> Column:
    section = concat(lit(f" - {heading} "), array_join(names_col, separator))
    return when(size(names_col) > 0, section).otherwise("")


def _digit_bit(col_name: str, position: int) -> Column:
    """Return the bit mask for the digit at ``position``, treating non-digits as 0."""
    return bit_mask(instr(lit("123456789"), substring(col_name, position, 1)))
