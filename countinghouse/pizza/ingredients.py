"""Topping demand and usage metrics.

Order lines are first aggregated by their raw topping lists, so each distinct list is parsed only
once. For pre-aggregated input, ``count_col`` names the column that holds the line counts.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    col,
    desc,
    explode,
    when,
)

from countinghouse.functions.numbers import weighted_count, sum_or_zero
from countinghouse.functions.text import parse_id_list, parse_leading_id
from countinghouse.operators.joins import fan_out_join, lookup_join
from countinghouse.pizza.cleaning import VARIANT_COLUMNS, filter_uncancelled
from countinghouse.pizza.menu import explode_recipe_toppings
from countinghouse.sources.scratch import materialize


def find_top_extra(
    lines: DataFrame, toppings: DataFrame, count_col: str | None = None
) -> DataFrame:
    """Return the most frequent extra, including cancelled orders. Ties are broken by name."""
    return _find_most_frequent_topping(lines, "extras", toppings, count_col)


def find_top_exclusion(
    lines: DataFrame, toppings: DataFrame, count_col: str | None = None
) -> DataFrame:
    """Return the most frequent exclusion, including cancelled orders. Ties are broken by name."""
    return _find_most_frequent_topping(lines, "exclusions", toppings, count_col)


def count_portions_used(
    lines: DataFrame, dispatch: DataFrame, recipes: DataFrame, toppings: DataFrame
) -> DataFrame:
    """Count the portions of each topping used on uncancelled menu pizzas, in descending order.

    A recipe contributes one portion per distinct topping. An exclusion subtracts that portion only
    if the topping is in the recipe, and each occurrence in the extras adds one.
    """
    variant_counts = (
        _filter_uncancelled_lines(lines, dispatch).groupBy(*VARIANT_COLUMNS).count()
    )
    menu = recipes.select(
        "pizza_id", array_distinct(parse_id_list("toppings")).alias("recipe")
    )
    topping_usage = (
        lookup_join(variant_counts, menu, ["pizza_id"])
        .select(
            "count",
            "recipe",
            parse_id_list("extras").alias("added"),
            array_intersect("recipe", parse_id_list("exclusions")).alias("removed"),
        )
        .unpivot("count", ["recipe", "added", "removed"], "use", "ids")
        .select("count", "use", explode("ids").alias("topping_id"))
    )
    recipe_count, added_count, removed_count = (
        sum_or_zero(when(col("use") == usage_type, col("count")))
        for usage_type in ("recipe", "added", "removed")
    )
    totals = topping_usage.groupBy("topping_id").agg(
        added_count.alias("count_extras"),
        removed_count.alias("count_exclusions"),
        (recipe_count + added_count - removed_count).alias("actual_quantity"),
    )
    return toppings.join(totals, "topping_id").orderBy(
        desc("actual_quantity"), "topping_id"
    )


def compute_usage_by_list(
    lines: DataFrame, dispatch: DataFrame, recipes: DataFrame, toppings: DataFrame
) -> DataFrame:
    """Compute topping usage, attributing each extras or exclusions list to its first id.

    This is the report's variant of :func:`count_portions_used`. A topping in the recipe of any
    uncancelled pizza gets one row per combination of extras string and exclusions string that
    start with its id. Each row holds the line count for each string, and the topping's recipe
    usage adjusted by those two counts.
    """
    grouping_sets = [[name] for name in VARIANT_COLUMNS]
    counts = (
        _filter_uncancelled_lines(lines, dispatch)
        .groupingSets(grouping_sets, *VARIANT_COLUMNS)
        .count()
    )
    counts = materialize(counts, "list-counts")
    recipe_usage = (
        counts.join(explode_recipe_toppings(recipes), "pizza_id")
        .groupBy("topping_id")
        .agg(F.sum("count").alias("in_recipes"))
    )
    with_extras = toppings.join(recipe_usage, "topping_id").join(
        _attribute_lists_to_first_id(counts, "extras"), "topping_id", "left"
    )
    quantity = col("in_recipes") + col("count_extras") - col("count_exclusions")
    return (
        fan_out_join(
            with_extras,
            _attribute_lists_to_first_id(counts, "exclusions"),
            "topping_id",
            "extras",
        )
        .fillna(0, ["count_extras", "count_exclusions"])
        .select(
            "topping_id",
            "topping_name",
            "count_extras",
            "count_exclusions",
            quantity.alias("actual_quantity"),
        )
    )


def _find_most_frequent_topping(
    lines: DataFrame, list_col: str, toppings: DataFrame, count_col: str | None
) -> DataFrame:
    return (
        lines.groupBy(list_col)
        .agg(weighted_count(count_col).alias("count"))
        .select(explode(parse_id_list(list_col)).alias("topping_id"), "count")
        .groupBy("topping_id")
        .agg(F.sum("count").alias("purchase_count"))
        .join(toppings, "topping_id")
        .select("topping_name", "purchase_count")
        .orderBy(desc("purchase_count"), "topping_name")
        .limit(1)
    )


def _filter_uncancelled_lines(lines: DataFrame, dispatch: DataFrame) -> DataFrame:
    return filter_uncancelled(lookup_join(lines, dispatch, ["order_id"]))


def _attribute_lists_to_first_id(counts: DataFrame, list_col: str) -> DataFrame:
    return counts.filter(col(list_col).isNotNull()).select(
        parse_leading_id(list_col).alias("topping_id"),
        list_col,
        col("count").alias(f"count_{list_col}"),
    )
