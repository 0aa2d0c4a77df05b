"""DuckDB reference queries that the tests compare with the streaming jobs' final results."""

from countinghouse.bank.sql import SIGNED_LEDGER
from countinghouse.pizza.sql import CLEAN_DISPATCH

BALANCES = f"""
SELECT customer_id, count(*) AS txn_count, sum(amount)::BIGINT AS balance,
       max(txn_date) AS last_txn_date
FROM ({SIGNED_LEDGER}) GROUP BY ALL
"""

HOURLY_ORDERS = """
SELECT date_trunc('hour', order_time) AS hour_start, count(*) AS pizza_count,
       count(DISTINCT order_id) AS order_count
FROM customer_orders WHERE order_time IS NOT NULL GROUP BY ALL
"""

PICKUP_WAITS = f"""
SELECT order_id, pizza_id, runner_id, order_time, pickup_time,
       date_sub('minute', order_time, pickup_time) AS wait_minutes
FROM customer_orders JOIN ({CLEAN_DISPATCH}) USING (order_id)
WHERE wait_minutes IS NOT NULL
"""
