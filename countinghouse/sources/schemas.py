"""Schema definitions for the thirteen input tables."""

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


@dataclass(frozen=True)
class InputTable:
    """A table expected at ``<data_dir>/<name>.parquet``, as a single file or a directory."""

    name: str
    schema: StructType

    def path(self, data_dir: str) -> str:
        """Return the table's path under ``data_dir``."""
        return f"{str(data_dir).rstrip('/')}/{self.name}.parquet"


def define_input_table(name: str, **columns: DataType) -> InputTable:
    """Define an input table from its name and column types."""
    return InputTable(
        name, StructType([StructField(*column) for column in columns.items()])
    )


DINER_SALES = define_input_table(
    "diner_sales",
    customer_id=StringType(),
    order_date=DateType(),
    product_id=LongType(),
)
MENU = define_input_table(
    "menu", product_id=LongType(), product_name=StringType(), price=IntegerType()
)
MEMBERS = define_input_table("members", customer_id=StringType(), join_date=DateType())

CUSTOMER_ORDERS = define_input_table(
    "customer_orders",
    order_id=LongType(),
    customer_id=LongType(),
    pizza_id=LongType(),
    exclusions=StringType(),
    extras=StringType(),
    order_time=TimestampNTZType(),
)
RUNNER_ORDERS = define_input_table(
    "runner_orders",
    order_id=LongType(),
    runner_id=LongType(),
    pickup_time=StringType(),
    distance=StringType(),
    duration=StringType(),
    cancellation=StringType(),
)
RUNNERS = define_input_table(
    "runners", runner_id=LongType(), registration_date=DateType()
)
RUNNER_RATING = define_input_table(
    "runner_rating", order_id=LongType(), rating=StringType(), review=StringType()
)
PIZZA_RECIPES = define_input_table(
    "pizza_recipes", pizza_id=LongType(), pizza_name=StringType(), toppings=StringType()
)
PIZZA_TOPPINGS = define_input_table(
    "pizza_toppings", topping_id=LongType(), topping_name=StringType()
)

SUBSCRIPTIONS = define_input_table(
    "subscriptions",
    customer_id=LongType(),
    plan_id=IntegerType(),
    start_date=DateType(),
)
PLANS = define_input_table(
    "plans",
    plan_id=LongType(),
    plan_name=StringType(),
    price=IntegerType(),
    billing_months=IntegerType(),
)

CUSTOMER_NODES = define_input_table(
    "customer_nodes",
    customer_id=LongType(),
    region_id=LongType(),
    node_id=LongType(),
    start_date=DateType(),
    end_date=DateType(),
)
CUSTOMER_TRANSACTIONS = define_input_table(
    "customer_transactions",
    customer_id=LongType(),
    txn_date=DateType(),
    txn_type=StringType(),
    txn_amount=LongType(),
)
