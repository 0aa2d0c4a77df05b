"""What the subscription queries return, as plain DuckDB SQL. The tests compare the two."""

from countinghouse.functions.sql import rounded_ratio_sql

_PLAN_NAME = (
    "['trial', 'basic monthly', 'pro monthly', 'pro annual', 'churn'][plan_id + 1]"
)

_HISTORY_CTE = """
WITH history AS (
    SELECT *, lag(plan_id) OVER in_order AS previous_plan_id, row_number() OVER in_order AS step
    FROM subscriptions WHERE plan_id IS NOT NULL AND start_date IS NOT NULL
    WINDOW in_order AS (PARTITION BY customer_id ORDER BY start_date, plan_id)
)
"""

TOTAL_CUSTOMERS = (
    "SELECT count(DISTINCT customer_id) AS total_customers FROM subscriptions"
)

JOURNEYS = f"""
SELECT customer_id, plan_id, {_PLAN_NAME} AS plan_name, start_date
FROM subscriptions WHERE customer_id IN (1, 87, 99, 290, 400) AND plan_id BETWEEN 0 AND 4
"""

PLAN_PERIODS = f"""
{_HISTORY_CTE}
SELECT customer_id, row_number() OVER periods AS period_no, plan_id, start_date AS valid_from,
       lead(start_date, 1, DATE '9999-12-31') OVER periods AS valid_to, previous_plan_id
FROM history WHERE plan_id IS DISTINCT FROM previous_plan_id
WINDOW periods AS (PARTITION BY customer_id ORDER BY step)
"""

PLAN_TRANSITIONS = f"""
{_HISTORY_CTE}
SELECT previous_plan_id AS from_plan_id, plan_id AS to_plan_id, count(*) AS move_count
FROM history WHERE plan_id <> previous_plan_id GROUP BY ALL
"""

TRIALS_BY_MONTH_OF_YEAR = """
SELECT month(start_date) AS start_month, count(DISTINCT customer_id) AS monthly_distribution
FROM subscriptions WHERE plan_id = 0 GROUP BY ALL
"""

TRIALS_BY_CALENDAR_MONTH = """
SELECT date_trunc('month', start_date)::DATE AS month_start,
       count(DISTINCT customer_id) AS monthly_distribution
FROM subscriptions WHERE plan_id = 0 GROUP BY ALL
"""

EVENTS_AFTER_YEAR = f"""
SELECT plan_id, {_PLAN_NAME} AS plan_name, min(start_date) AS start_date,
       count(*) AS count_of_events
FROM subscriptions s WHERE plan_id BETWEEN 0 AND 4 AND s.start_date >= DATE '2021-01-01'
GROUP BY 1 ORDER BY 1
"""

CHURN_RATE = f"""
SELECT count(DISTINCT customer_id) FILTER (plan_id = 4) AS customers_churned,
       {rounded_ratio_sql("100 * customers_churned", "count(DISTINCT customer_id)", 1)} AS churned_percent
FROM subscriptions
"""

CHURN_AFTER_TRIAL = f"""
{_HISTORY_CTE}
SELECT count(*) AS churned_customers,
       100 * count(*) // nullif(({TOTAL_CUSTOMERS}), 0) AS churn_perct,
       {rounded_ratio_sql("100 * count(*)", f"({TOTAL_CUSTOMERS})")} AS churn_perct_nearest
FROM history WHERE previous_plan_id = 0 AND plan_id = 4
"""

DOWNGRADES = f"""
{_HISTORY_CTE}
SELECT count(*) AS total_downgrades, count(*) FILTER (year(start_date) = 2020) AS downgrades_2020
FROM history WHERE previous_plan_id = 2 AND plan_id = 1
"""

PLAN_AFTER_TRIAL = f"""
{_HISTORY_CTE}, taken AS (
    SELECT arg_min(plan_id, step) AS plan_id FROM history h
    WHERE h.plan_id <> 0 GROUP BY customer_id
)
SELECT {_PLAN_NAME} AS plan_name, count(*) AS plans_after_trial,
       {rounded_ratio_sql("100 * count(*)", f"({TOTAL_CUSTOMERS})", 4)} AS percentage
FROM taken WHERE plan_id BETWEEN 0 AND 4 GROUP BY plan_id
"""

PLAN_SNAPSHOT = f"""
{_HISTORY_CTE}, held AS (
    SELECT arg_max(plan_id, step) AS plan_id FROM history h
    WHERE h.plan_id BETWEEN 0 AND 4 AND year(start_date) <= 2020 GROUP BY customer_id
)
SELECT plan_id, {_PLAN_NAME} AS plan_name, count(*) AS customer_count,
       {rounded_ratio_sql("100 * count(*)", f"({TOTAL_CUSTOMERS})", 2)} AS percentage_breakdown
FROM held GROUP BY 1 ORDER BY 1
"""

ANNUAL_UPGRADES = """
SELECT any_value(plan_id) AS plan_id, count(*) AS annual_plan_customers,
       count(DISTINCT customer_id) AS distinct_customers
FROM subscriptions s
WHERE s.plan_id = 3 AND start_date BETWEEN DATE '2020-01-01' AND DATE '2020-12-31'
"""

_GAPS_CTE = """
WITH gaps AS (
    SELECT annual.start_date - trial.start_date AS gap
    FROM subscriptions trial JOIN subscriptions annual USING (customer_id)
    WHERE trial.plan_id = 0 AND annual.plan_id = 3 AND gap IS NOT NULL
)
"""

DAYS_TO_ANNUAL = f"{_GAPS_CTE} SELECT {rounded_ratio_sql('sum(gap)', 'count(*)', 2)} AS average_days FROM gaps"

DAYS_TO_ANNUAL_BINS = f"""
{_GAPS_CTE}, banded AS (
    SELECT 'floor' AS scheme, floor(gap / 30)::BIGINT AS band, gap FROM gaps
    UNION ALL
    SELECT 'right_closed', greatest(floor((gap - 1) / 30), 0)::BIGINT, gap FROM gaps
)
SELECT scheme,
       printf('%d - %d days', if(scheme = 'right_closed' AND band = 0, 0, 30 * band + 1),
              30 * band + 30) AS days,
       count(*) AS total_customers, {rounded_ratio_sql("sum(gap)", "count(*)", 2)} AS average_days
FROM banded GROUP BY scheme, band ORDER BY scheme, band
"""

COHORT_RETENTION = """
WITH used AS (
    SELECT * FROM subscriptions WHERE plan_id BETWEEN 0 AND 4 AND start_date IS NOT NULL
), cohorts AS (
    SELECT customer_id, date_trunc('month', min(start_date))::DATE AS cohort_month
    FROM used WHERE plan_id = 0 GROUP BY ALL
), calendar AS (
    SELECT *, unnest(generate_series(
               0, date_diff('month', cohort_month, (SELECT max(start_date) FROM used))
           )) AS months_since
    FROM cohorts
), month_ends AS (
    SELECT customer_id, cohort_month, months_since, arg_max(plan_id, (start_date, plan_id)) AS plan
    FROM calendar JOIN used USING (customer_id)
    WHERE date_diff('month', cohort_month, start_date) <= months_since
    GROUP BY ALL
)
SELECT cohort_month, months_since, count(*) AS cohort_size,
       count(*) FILTER (plan IN (1, 2, 3)) AS paying, count(*) FILTER (plan = 4) AS churned
FROM month_ends GROUP BY ALL
"""

CURRENT_PLANS = f"""
{_HISTORY_CTE}
SELECT customer_id, arg_max(h.plan_id, step) AS plan_id, max(h.start_date) AS start_date,
       arg_max(h.plan_id, step) FILTER (year(h.start_date) <= 2020) AS snapshot_plan_id,
       CASE WHEN year(min(h.start_date)) > 2020 THEN 'inserted'
            WHEN year(max(h.start_date)) <= 2020 THEN 'kept'
            ELSE 'updated' END AS outcome
FROM history h GROUP BY customer_id
"""

_PRICES = """
SELECT plan_id, price * 100::BIGINT AS cents, billing_months AS months
FROM plans WHERE price > 0 AND billing_months > 0
"""

PAYMENTS = f"""
WITH held AS (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY period_no) AS held_no,
           (SELECT max(start_date) FROM subscriptions WHERE start_date < '9999-12-31') AS through
    FROM ({PLAN_PERIODS}) WHERE valid_from < valid_to
), cycles AS (
    SELECT held.*, cents, months,
           unnest(generate_series(0, date_diff('month', valid_from, through), months)) AS month_no
    FROM held JOIN ({_PRICES}) USING (plan_id)
), due AS (
    SELECT *, (valid_from + to_months(month_no))::DATE AS payment_date,
           (valid_from + to_months(month_no + months))::DATE AS paid_to,
           {rounded_ratio_sql("cents * (paid_to - valid_to)", "paid_to - payment_date")} AS unused
    FROM cycles WHERE payment_date < valid_to AND payment_date <= through
), credited AS (
    SELECT *, row_number() OVER in_order AS payment_no,
           if(lag(held_no) OVER in_order = held_no - 1, lag(unused) OVER in_order, 0) AS granted
    FROM due WINDOW in_order AS (PARTITION BY customer_id ORDER BY payment_date)
), settled AS (
    SELECT *, greatest(0, list_reduce(
        list(cents - granted) OVER (PARTITION BY customer_id ORDER BY payment_no),
        lambda owed, charge: least(owed, 0) + charge)) AS paid
    FROM credited
)
SELECT customer_id, payment_no, payment_date, plan_id,
       ((cents - paid) * 0.01)::DECIMAL(18, 2) AS credit, (paid * 0.01)::DECIMAL(18, 2) AS amount
FROM settled
"""

REVENUE_BRIDGE = f"""
WITH rates AS (
    SELECT date_trunc('month', valid_from)::DATE AS month_start,
           coalesce(cents * 12 // months, 0) * 0.01 AS rate,
           rate - lag(rate, 1, 0) OVER (PARTITION BY customer_id ORDER BY period_no) AS change
    FROM ({PLAN_PERIODS}) LEFT JOIN ({_PRICES}) USING (plan_id) WHERE valid_from < valid_to
)
SELECT month_start,
       sum(if(change = rate, change, 0))::DECIMAL(18, 2) AS gained,
       sum(if(change > 0 AND change < rate, change, 0))::DECIMAL(18, 2) AS upgraded,
       sum(if(change < 0 AND rate > 0, change, 0))::DECIMAL(18, 2) AS downgraded,
       sum(if(rate = 0, change, 0))::DECIMAL(18, 2) AS lost,
       (sum(sum(change)) OVER (ORDER BY month_start))::DECIMAL(18, 2) AS run_rate
FROM rates GROUP BY 1 ORDER BY 1
"""

LOG_AUDIT = """
WITH checks AS (
    SELECT count(*) FILTER (copies > 1) AS repeated,
           count(*) - count(start_date) AS undated,
           count(*) - count(*) FILTER (plan_id BETWEEN 0 AND 4) AS unknown_plan,
           count(*) FILTER (EXISTS (
               FROM subscriptions o WHERE o.customer_id = s.customer_id
               AND o.start_date = s.start_date AND o.plan_id > s.plan_id
           )) AS replaced_same_day,
           count(start_date) FILTER (plan_id IN (1, 2, 3) AND NOT EXISTS (
               FROM subscriptions o WHERE o.customer_id = s.customer_id
               AND o.start_date <= s.start_date AND o.plan_id = 0
           )) AS paid_without_trial
    FROM (SELECT *, count(*) AS copies FROM subscriptions GROUP BY ALL) s
)
UNPIVOT checks ON COLUMNS(*) INTO NAME check_name VALUE failed_rows
"""
