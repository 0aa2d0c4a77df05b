"""The pizzas on the menu and their standard recipes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    explode,
    lit,
    sort_array,
    when,
)

from countinghouse.functions.text import parse_id_list
from countinghouse.sources.store import TableStore

# Ids of the two pizzas that reporting and pricing handle explicitly.
MEAT_PIZZA = 1
VEGETARIAN_PIZZA = 2

RECIPE_ROWS_TABLE = "prep_recipe_toppings"
STANDARD_INGREDIENTS_TABLE = "pizza_standard_ingredients"
EXTENDED_MENU_TABLE = "pizza_add_menu_item"


def explode_recipe_toppings(recipes: DataFrame) -> DataFrame:
    """Explode recipes into ``pizza_id`` and ``topping_id`` rows, keeping duplicates."""
    return recipes.select(
        "pizza_id", explode(parse_id_list("toppings")).alias("topping_id")
    )


def list_standard_ingredients(
    recipes: DataFrame, recipe_toppings: DataFrame, toppings: DataFrame
) -> DataFrame:
    """Return each pizza with the sorted names of its known toppings, or null if it has none.

    ``recipe_toppings`` is the output of :func:`explode_recipe_toppings`. Repeated topping ids are
    deduplicated.
    """
    ingredient_names = (
        recipe_toppings.distinct()
        .join(toppings, "topping_id")
        .groupBy("pizza_id")
        .agg(
            array_join(sort_array(collect_list("topping_name")), ", ").alias(
                "ingredients"
            )
        )
    )
    return recipes.select("pizza_id", "pizza_name").join(
        ingredient_names, "pizza_id", "left"
    )


def store_standard_ingredients(
    recipes: DataFrame, toppings: DataFrame, store: TableStore
) -> DataFrame:
    """Write the exploded recipe toppings, then the standard ingredients derived from them."""
    recipe_toppings = store.replace(RECIPE_ROWS_TABLE, explode_recipe_toppings(recipes))
    standard_ingredients = list_standard_ingredients(recipes, recipe_toppings, toppings)
    return store.replace(STANDARD_INGREDIENTS_TABLE, standard_ingredients)


def extend_menu(
    recipes: DataFrame,
    toppings: DataFrame,
    store: TableStore,
    pizza_id: int = 3,
    pizza_name: str = "Supreme",
) -> DataFrame:
    """Write a copy of the menu, upsert a pizza with every topping, and read the table back.

    The new pizza replaces any existing row with the same id, so reruns are idempotent.
    """
    stored_menu = store.replace(EXTENDED_MENU_TABLE, recipes)
    all_topping_ids = sort_array(collect_list("topping_id")).cast("array<string>")
    new_pizza = toppings.agg(
        lit(pizza_id).alias("pizza_id"),
        lit(pizza_name).alias("pizza_name"),
        when(count("*") > 0, array_join(all_topping_ids, ", ")).alias("toppings"),
    )
    other_pizzas = stored_menu.filter(col("pizza_id") != pizza_id)
    return store.replace(EXTENDED_MENU_TABLE, other_pizzas.unionByName(new_pizza))
