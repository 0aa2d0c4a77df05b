"""What the bank's queries return, as plain DuckDB SQL. The tests compare the two."""

from countinghouse.functions.sql import rounded_ratio_sql

SIGNED_LEDGER = """
SELECT customer_id, txn_date, date_trunc('month', txn_date)::DATE AS month_start,
       coalesce(txn_amount, 0) * if(lower(txn_type) = 'deposit', 1, -1) AS amount
FROM customer_transactions
"""

_DATED_LEDGER_CTE = f"WITH ledger AS ({SIGNED_LEDGER} WHERE txn_date IS NOT NULL)"

TOTAL_NODES = """
SELECT sum((node_id IS NOT NULL)::INTEGER)::BIGINT AS total_nodes
FROM (SELECT DISTINCT region_id, node_id FROM customer_nodes)
"""

NODES_PER_REGION = """
SELECT region_id, count(node_id) AS node_count, count(DISTINCT node_id) AS distinct_nodes
FROM customer_nodes GROUP BY ALL ORDER BY 1 NULLS FIRST
"""

CUSTOMERS_PER_REGION = """
SELECT region_id, count(*) AS customer_count
FROM (SELECT DISTINCT region_id, customer_id FROM customer_nodes)
GROUP BY ALL ORDER BY 1 NULLS FIRST
"""

AVG_REALLOCATION_DAYS = f"""
SELECT {rounded_ratio_sql("sum(end_date - start_date)", "count(start_date)")} AS avg_reallocation_days
FROM (SELECT DISTINCT * EXCLUDE (region_id) FROM customer_nodes)
WHERE end_date <> DATE '9999-12-31'
"""

NODE_STAYS = """
WITH periods AS (
    SELECT DISTINCT *, (customer_id, region_id, node_id) AS place FROM customer_nodes
    WHERE region_id IS NOT NULL AND node_id IS NOT NULL AND start_date <= end_date
), starts AS (
    SELECT DISTINCT place, start_date AS stay_start FROM periods p
    WHERE NOT EXISTS (
        FROM periods o
        WHERE o.place = p.place AND p.start_date - 1 BETWEEN o.start_date AND o.end_date
    )
)
SELECT customer_id, region_id, node_id, stay_start, max(end_date) AS stay_end,
       nullif(stay_end, DATE '9999-12-31') - stay_start AS stay_days, count(*) AS period_count
FROM periods p ASOF JOIN starts s ON p.place = s.place AND p.start_date >= s.stay_start
GROUP BY customer_id, region_id, node_id, stay_start
"""

TXN_SUMMARY = """
SELECT lower(txn_type) AS txn_type, count(*) AS "count", sum(txn_amount)::BIGINT AS total_amount
FROM customer_transactions GROUP BY 1 ORDER BY 1 NULLS FIRST
"""

AVG_DEPOSITS = f"""
WITH depositors AS (
    SELECT count(*) AS deposits, sum(txn_amount) AS total, total / count(txn_amount) AS mean
    FROM customer_transactions WHERE lower(txn_type) = 'deposit' GROUP BY customer_id
)
SELECT {rounded_ratio_sql("sum(deposits)", "count(*)")} AS avg_deposit_count,
       round(round(favg(mean), 9))::BIGINT AS avg_deposit_amount,
       {rounded_ratio_sql("sum(total)", "count(total)")} AS avg_deposit_total
FROM depositors
"""

_IS_ACTIVE = """
count(*) FILTER (lower(txn_type) = 'deposit') >= 2
AND count(*) FILTER (lower(txn_type) IN ('purchase', 'withdrawal')) >= 1
"""

ACTIVE_BY_MONTH_OF_YEAR = f"""
SELECT strftime(min(some_day), '%B') AS current_month, count(*) AS customer_count
FROM (
    SELECT min(txn_date) AS some_day FROM customer_transactions
    GROUP BY customer_id, month(txn_date) HAVING {_IS_ACTIVE}
)
GROUP BY month(some_day) ORDER BY month(some_day) NULLS FIRST
"""

ACTIVE_BY_CALENDAR_MONTH = f"""
SELECT month_start, count(*) AS customer_count
FROM (
    SELECT date_trunc('month', txn_date)::DATE AS month_start FROM customer_transactions
    WHERE txn_date IS NOT NULL GROUP BY customer_id, month_start HAVING {_IS_ACTIVE}
)
GROUP BY ALL ORDER BY 1
"""

CUSTOMER_MONTH_RATIO = f"""
SELECT {rounded_ratio_sql("100 * count(*)", "(SELECT count(*) FROM customer_transactions)", 2)}
       AS percentage_of_customers
FROM (SELECT DISTINCT customer_id, month(txn_date) FROM customer_transactions)
SEMI JOIN customer_nodes USING (customer_id)
"""

CLOSING_BALANCE = f"""
{_DATED_LEDGER_CTE}
SELECT customer_id, month_start, strftime(month_start, '%B') AS month_name,
       max(txn_date) AS max_date, sum(amount)::BIGINT AS net_change,
       lag(net_change) OVER so_far AS prev_net_change,
       (sum(net_change) OVER so_far)::BIGINT AS closing_balance
FROM ledger GROUP BY customer_id, month_start
WINDOW so_far AS (PARTITION BY customer_id ORDER BY month_start)
"""

_DAILY_BALANCES_CTE = f"""
{_DATED_LEDGER_CTE}, calendar AS (
    SELECT customer_id, unnest(generate_series(
               min(month_start), (SELECT last_day(max(txn_date)) FROM ledger), INTERVAL 1 DAY
           ))::DATE AS txn_date
    FROM ledger GROUP BY customer_id
), days AS (
    SELECT customer_id, txn_date, coalesce(sum(amount), 0) AS change,
           sum(change) OVER (PARTITION BY customer_id ORDER BY txn_date) AS balance
    FROM calendar LEFT JOIN ledger USING (customer_id, txn_date)
    GROUP BY customer_id, txn_date
)
"""

MONTH_END_BALANCES = f"""
{_DAILY_BALANCES_CTE}
SELECT customer_id, last_day(txn_date) AS month_end,
       arg_min(balance - change, txn_date)::BIGINT AS opening_balance,
       arg_max(balance, txn_date)::BIGINT AS closing_balance,
       min(balance)::BIGINT AS lowest_balance
FROM days GROUP BY ALL
"""

BALANCE_GROWTH = f"""
SELECT month_end, count(*) AS accounts, count(*) FILTER (lowest_balance < 0) AS overdrawn,
       count(*) FILTER (opening_balance > 0) AS opened_in_credit,
       count(*) FILTER (opening_balance > 0 AND closing_balance > 1.05 * opening_balance) AS grew,
       {rounded_ratio_sql("100 * grew", "opened_in_credit", 2)} AS grew_percent
FROM ({MONTH_END_BALANCES}) GROUP BY 1 ORDER BY 1
"""

MONTHLY_INTEREST = f"""
{_DAILY_BALANCES_CTE}
SELECT customer_id, last_day(txn_date) AS month_end, sum(balance)::BIGINT AS dollar_days,
       ({rounded_ratio_sql("6 * dollar_days", "365")} * 0.01)::DECIMAL(18, 2) AS interest
FROM days WHERE balance > 0 GROUP BY 1, 2
"""

TXN_BY_NODE = f"""
{_DATED_LEDGER_CTE}, placed AS (
    SELECT *, (
        SELECT first(n ORDER BY n.start_date DESC, n.region_id, n.node_id) FROM customer_nodes n
        WHERE n.customer_id = t.customer_id AND t.txn_date BETWEEN n.start_date AND n.end_date
          AND n.region_id IS NOT NULL AND n.node_id IS NOT NULL
    ) AS allocation
    FROM ledger t
)
SELECT allocation.region_id AS region_id, allocation.node_id AS node_id, month_start,
       count(*) AS txn_count, count(DISTINCT customer_id) AS customer_count,
       sum(amount)::BIGINT AS net_amount
FROM placed GROUP BY ALL
"""

FEED_AUDIT = """
WITH ledger_checks AS (
    SELECT count(*) - count(txn_date) AS undated_transaction,
           count(*) - count(*) FILTER (lower(txn_type) IN ('deposit', 'purchase', 'withdrawal'))
               AS unknown_type,
           count(*) - count(txn_amount) AS no_amount,
           count(*) FILTER (txn_amount < 0) AS negative_amount,
           count(DISTINCT customer_id)
               FILTER (customer_id NOT IN (SELECT customer_id FROM customer_nodes))
               AS unallocated_customer
    FROM customer_transactions
), period_checks AS (
    SELECT count(*) FILTER (copies > 1) AS repeated_period,
           count(*) - count(region_id::TEXT || node_id || start_date || end_date)
               AS incomplete_period,
           count(*) FILTER (end_date < start_date) AS ends_before_start
    FROM (SELECT *, count(*) AS copies FROM customer_nodes GROUP BY ALL)
)
UNPIVOT (FROM ledger_checks POSITIONAL JOIN period_checks)
ON COLUMNS(*) INTO NAME check_name VALUE failed_rows
"""

NODE_HOLDINGS = f"""
{_DATED_LEDGER_CTE}, daily AS (
    SELECT customer_id, txn_date AS balance_date, sum(amount) AS amount FROM ledger GROUP BY ALL
), days AS (
    SELECT customer_id, unnest(generate_series(
        min(txn_date), (SELECT max(txn_date) FROM ledger), INTERVAL 1 DAY))::DATE AS balance_date
    FROM ledger GROUP BY customer_id
), balances AS (
    SELECT *, sum(amount) OVER (PARTITION BY customer_id ORDER BY balance_date) AS balance
    FROM days LEFT JOIN daily USING (customer_id, balance_date)
), placed AS (
    SELECT balance_date, balance, region_id, node_id
    FROM balances b LEFT JOIN (FROM customer_nodes WHERE COLUMNS(*) IS NOT NULL) n
        ON n.customer_id = b.customer_id AND balance_date BETWEEN start_date AND end_date
    QUALIFY row_number() OVER (
        PARTITION BY b.customer_id, balance_date ORDER BY start_date DESC, region_id, node_id) = 1
)
SELECT balance_date, region_id, node_id, count(*) AS customer_count,
       sum(greatest(balance, 0))::BIGINT AS funds_held,
       sum(greatest(-balance, 0))::BIGINT AS overdraft
FROM placed GROUP BY ALL
"""
