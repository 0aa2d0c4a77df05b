"""What the delivery business's queries return, as plain DuckDB SQL. The tests compare the two."""

from countinghouse.functions.sql import (
    parse_id_list_sql,
    leading_number_sql,
    blank_to_null_sql,
    rounded_ratio_sql,
    trim_spaces_sql,
)

CLEAN_LINES = f"""
SELECT * REPLACE ({blank_to_null_sql("exclusions")} AS exclusions, {blank_to_null_sql("extras")} AS extras)
FROM customer_orders
"""

CLEAN_DISPATCH = f"""
SELECT order_id, runner_id,
       if(year(parsed) > 0 AND strftime(parsed, '%Y-%m-%d %H:%M:%S') = {trim_spaces_sql("pickup_time")},
          parsed, NULL) AS pickup_time,
       if(abs(km) < 1000000, km, NULL)::DECIMAL(8, 2) AS distance,
       TRY_CAST(regexp_replace({leading_number_sql("duration")}, '[.].*', '.0') AS INTEGER) AS duration,
       {blank_to_null_sql("cancellation")} AS cancellation
FROM (
    SELECT *, try_strptime({trim_spaces_sql("pickup_time")}, '%Y-%m-%d %H:%M:%S') AS parsed,
           TRY_CAST({leading_number_sql("distance")} AS DECIMAL(18, 2)) AS km
    FROM runner_orders
)
"""

_CLEAN_CTE = f"WITH lines AS ({CLEAN_LINES}), dispatch AS ({CLEAN_DISPATCH})"
_WAIT_MINUTES = "date_sub('minute', order_time, pickup_time)"
_SPEED_KMH = rounded_ratio_sql(
    "distance::DECIMAL(18, 2) * 6000", "duration::BIGINT * 100", 2
)

ORDER_CHANGES = f"""
{_CLEAN_CTE}, numbered AS (
    SELECT order_id, customer_id, pizza_id,
           {parse_id_list_sql("exclusions")} AS removed, {parse_id_list_sql("extras")} AS added,
           row_number() OVER (
               PARTITION BY order_id
               ORDER BY pizza_id NULLS FIRST, exclusions NULLS FIRST,
                        extras NULLS FIRST, customer_id NULLS FIRST
           )::INTEGER AS row_num
    FROM lines
)
SELECT order_id, row_num, customer_id, pizza_id, removed[i] AS exclusions, added[i] AS extras
FROM (
    SELECT *, unnest(generate_series(1, greatest(len(removed), len(added), 1))) AS i FROM numbered
)
"""

ORDER_TOTALS = """
SELECT count(order_id) AS total_orders, count(DISTINCT order_id) AS unique_orders
FROM customer_orders
"""

DELIVERED_BY_TYPE = f"""
SELECT pizza_name, count(*) AS delivered_pizza_count
FROM customer_orders JOIN pizza_recipes USING (pizza_id) JOIN runner_orders USING (order_id)
WHERE regexp_matches({leading_number_sql("distance")}, '[1-9]')
GROUP BY ALL
"""

TYPES_BY_CUSTOMER = """
SELECT customer_id,
       count(*) FILTER (pizza_id = 1) AS meat_lover_pizza_count,
       count(*) FILTER (pizza_id = 2) AS vegetarian_pizza_count
FROM customer_orders GROUP BY ALL
"""

LARGEST_ORDER = f"""
{_CLEAN_CTE}, scoped AS (
    SELECT 'all' AS scope, * FROM lines
    UNION ALL
    SELECT 'uncancelled', * FROM lines
    WHERE order_id IN (SELECT order_id FROM dispatch WHERE cancellation IS NULL)
)
SELECT DISTINCT ON (scope) scope, min(customer_id) AS customer_id, order_id, count(*) AS pizza_count
FROM scoped GROUP BY scope, order_id ORDER BY scope, pizza_count DESC, order_id
"""

CHANGES_BY_CUSTOMER = f"""
{_CLEAN_CTE}
SELECT customer_id,
       count(coalesce(exclusions, extras)) AS atleast_one_change,
       count(*) - count(coalesce(exclusions, extras)) AS no_change
FROM lines JOIN dispatch USING (order_id) WHERE distance <> 0 GROUP BY ALL
"""

BOTH_CHANGES = f"""
{_CLEAN_CTE}
SELECT customer_id, count(exclusions || extras) AS pizza_count_w_exclusions_extras
FROM lines JOIN dispatch USING (order_id) WHERE distance <> 0 GROUP BY ALL
"""

_SHARE_OF_LINES = rounded_ratio_sql(
    "100 * count(*)", "(SELECT count(*) FROM customer_orders)", 2
)

HOURLY_VOLUME = f"""
SELECT hour(order_time) AS hour_of_day, count(*) AS pizza_count,
       {_SHARE_OF_LINES} AS volume_of_pizzas_ordered
FROM customer_orders GROUP BY 1 ORDER BY 1 NULLS FIRST
"""

WEEKDAY_VOLUME = f"""
SELECT strftime(order_time, '%A') AS day_of_week, count(*) AS pizza_count,
       {_SHARE_OF_LINES} AS volume_of_pizzas_ordered
FROM customer_orders GROUP BY 1 ORDER BY 1 DESC NULLS LAST
"""

SIGNUPS_BY_WEEK = """
SELECT strftime(registration_date, '%U')::BIGINT AS registration_week, count(*) AS no_runner
FROM runners GROUP BY ALL
"""

DELIVERIES_BY_RUNNER = f"""
SELECT runner_id, count(*) AS successful_orders
FROM runner_orders WHERE regexp_matches({leading_number_sql("pickup_time")}, '[1-9]') GROUP BY ALL
"""

SUCCESS_BY_RUNNER = f"""
{_CLEAN_CTE}
SELECT runner_id, count(*) FILTER (pickup_time IS NOT NULL) AS delivered_orders,
       count(*) AS total_orders,
       {rounded_ratio_sql("100 * delivered_orders", "total_orders")} AS delivery_success_percentage
FROM dispatch GROUP BY runner_id
"""

AVG_PICKUP_TIME = f"""
{_CLEAN_CTE}, by_line AS (
    SELECT runner_id, {_WAIT_MINUTES} AS wait FROM lines JOIN dispatch USING (order_id)
), by_order AS (
    SELECT runner_id, {_WAIT_MINUTES} AS order_wait
    FROM (SELECT order_id, min(order_time) AS order_time FROM lines GROUP BY ALL)
    JOIN dispatch USING (order_id)
)
SELECT runner_id, {rounded_ratio_sql("sum(wait)", "count(wait)", 2)} AS avg_runner_pick_time,
       {rounded_ratio_sql("sum(order_wait)", "count(order_wait)", 2)} AS avg_per_order
FROM (FROM by_line UNION ALL BY NAME FROM by_order) GROUP BY runner_id
"""

AVG_DISTANCE = f"""
WITH trips AS (
    SELECT customer_id, order_id, count(*) AS lines,
           if(distance IS NULL, NULL,
              coalesce(TRY_CAST({leading_number_sql("distance")} AS DECIMAL(25, 9)), 0)) AS km
    FROM customer_orders JOIN runner_orders USING (order_id)
    WHERE regexp_matches({leading_number_sql("duration")}, '[1-9]')
    GROUP BY ALL
), whole AS (
    SELECT *, (km * 1000000000)::HUGEINT AS nano, if(km IS NULL, 0, 1000000000) AS unit FROM trips
)
SELECT customer_id,
       {rounded_ratio_sql("sum(nano * lines)", "sum(unit * lines)", 2)} AS avg_distance_travelled,
       {rounded_ratio_sql("sum(nano)", "sum(unit)", 2)} AS avg_per_order
FROM whole GROUP BY customer_id
"""

DURATION_RANGE = f"""
{_CLEAN_CTE}
SELECT min(duration)::BIGINT AS minimum_duration, max(duration)::BIGINT AS maximum_duration,
       maximum_duration - minimum_duration AS maximum_difference
FROM dispatch WHERE duration <> 0
"""

DELIVERY_SPEED = f"""
{_CLEAN_CTE}
SELECT order_id, runner_id, distance::DOUBLE AS distance_km,
       {rounded_ratio_sql("duration", "60", 2)} AS duration_hr, {_SPEED_KMH} AS speed
FROM dispatch WHERE cancellation IS NULL
"""

_ORDER_WAITS_CTE = f"""
{_CLEAN_CTE}, waits AS (
    SELECT size, {_WAIT_MINUTES} AS wait
    FROM (SELECT order_id, count(*) AS size, min(order_time) AS order_time FROM lines GROUP BY ALL)
    JOIN dispatch USING (order_id)
)
"""

PREP_TIME_BY_SIZE = f"""
{_ORDER_WAITS_CTE}
SELECT size AS pizza_order_count, {rounded_ratio_sql("sum(wait)", "count(wait)", 2)} AS avg_prep_time
FROM waits GROUP BY size
"""

PREP_TIME_FIT = f"""
{_ORDER_WAITS_CTE}
SELECT count(*) AS order_count,
       if(min(size) < max(size), regr_slope(wait, size), NULL) AS slope,
       if(min(size) < max(size), regr_intercept(wait, size), NULL) AS intercept,
       if(min(size) < max(size) AND min(wait) < max(wait), corr(wait, size), NULL) AS correlation
FROM waits WHERE wait IS NOT NULL
"""

_SOLD_CTE = f"""
{_CLEAN_CTE}, sold AS (
    SELECT *, if(pizza_id = 1, 12, 10) AS price
    FROM lines JOIN dispatch USING (order_id) SEMI JOIN pizza_recipes USING (pizza_id)
    WHERE cancellation IS NULL
), bills AS (
    SELECT order_id, runner_id, round(distance * 0.30, 2) AS pay,
           count(*) AS pizzas, sum(price) AS bill, min(order_time) AS order_time
    FROM sold GROUP BY ALL
)
"""

REVENUE = f"{_SOLD_CTE} SELECT '$' || sum(price) AS total_revenue FROM sold"

REVENUE_WITH_EXTRAS = f"""
{_SOLD_CTE}
SELECT '$' || sum(price + coalesce(1 + len(regexp_extract_all(extras, ',')), 0)) AS total_revenue
FROM sold
"""

NET_REVENUE = f"{_SOLD_CTE} SELECT '$' || sum(bill - pay)::DECIMAL(38, 2) AS net_revenue FROM bills"

MONTHLY_PAYOUTS = f"""
{_SOLD_CTE}
SELECT runner_id, date_trunc('month', order_time)::DATE AS month_start,
       count(*) AS order_count, sum(pizzas)::BIGINT AS pizza_count, sum(bill)::BIGINT AS revenue,
       sum(coalesce(pay, 0))::DECIMAL(18, 2) AS runner_pay,
       count(*) - count(pay) AS unmeasured_orders
FROM bills GROUP BY ALL
"""

TOP_EXTRA = f"""
SELECT topping_name, count(*) AS purchase_count
FROM (SELECT unnest({parse_id_list_sql("extras")}) AS topping_id FROM customer_orders)
JOIN pizza_toppings USING (topping_id)
GROUP BY topping_id, topping_name ORDER BY 2 DESC, 1 LIMIT 1
"""

TOP_EXCLUSION = f"""
SELECT topping_name, count(*) AS purchase_count
FROM (SELECT unnest({parse_id_list_sql("exclusions")}) AS topping_id FROM customer_orders)
JOIN pizza_toppings USING (topping_id)
GROUP BY topping_id, topping_name ORDER BY 2 DESC, 1 LIMIT 1
"""

# Every line with a number of its own, and how often each known topping occurs in its three lists.
_TOPPING_MENTIONS_CTE = f"""
{_CLEAN_CTE}, numbered AS MATERIALIZED (
    SELECT row_number() OVER () AS line_no, * FROM lines LEFT JOIN pizza_recipes USING (pizza_id)
), mentions AS (
    SELECT line_no, topping_id, topping_name,
           bool_or(kind = 'recipe') AS in_recipe,
           bool_or(kind = 'exclusion') AS excluded,
           count(*) FILTER (kind = 'extra') AS added,
           (in_recipe AND NOT excluded)::INTEGER + added AS portions
    FROM (
        SELECT line_no, 'recipe' AS kind, unnest({parse_id_list_sql("toppings")}) AS topping_id
        FROM numbered
        UNION ALL SELECT line_no, 'exclusion', unnest({parse_id_list_sql("exclusions")}) FROM numbered
        UNION ALL SELECT line_no, 'extra', unnest({parse_id_list_sql("extras")}) FROM numbered
    ) JOIN pizza_toppings USING (topping_id)
    GROUP BY line_no, topping_id, topping_name
)
"""

ORDER_LABELS = f"""
{_TOPPING_MENTIONS_CTE}, names AS (
    SELECT line_no,
           list_sort(list(DISTINCT topping_name) FILTER (added > 0)) AS plus,
           list_sort(list(DISTINCT topping_name) FILTER (excluded)) AS minus
    FROM mentions GROUP BY ALL
)
SELECT order_id, customer_id,
       pizza_name || coalesce(' - Include ' || array_to_string(plus, ','), '')
                  || coalesce(' - Exclude ' || array_to_string(minus, ','), '') AS order_item,
       pizza_name || coalesce(' - Exclude ' || array_to_string(minus, ', '), '')
                  || coalesce(' - Extra ' || array_to_string(plus, ', '), '') AS ticket_item
FROM numbered LEFT JOIN names USING (line_no)
"""

INGREDIENT_LISTS = f"""
{_TOPPING_MENTIONS_CTE}, texts AS (
    SELECT line_no, string_agg(
               if(portions > 1, portions || 'x', '') || topping_name, ', '
               ORDER BY topping_name, topping_id
           ) AS names
    FROM mentions WHERE portions > 0 GROUP BY ALL
)
SELECT order_id, customer_id, pizza_id,
       pizza_name || ' : ' || coalesce(names, '') AS ingredient_list
FROM numbered LEFT JOIN texts USING (line_no) WHERE pizza_name IS NOT NULL
"""

PORTIONS_USED = f"""
{_TOPPING_MENTIONS_CTE}
SELECT topping_id, topping_name, sum(added)::BIGINT AS count_extras,
       count(*) FILTER (in_recipe AND excluded) AS count_exclusions,
       sum(portions)::BIGINT AS actual_quantity
FROM mentions JOIN numbered USING (line_no) JOIN dispatch USING (order_id)
WHERE cancellation IS NULL AND pizza_name IS NOT NULL AND (in_recipe OR added > 0)
GROUP BY ALL ORDER BY actual_quantity DESC, topping_id
"""

_RECIPE_ROWS = f"SELECT pizza_id, unnest({parse_id_list_sql('toppings')}) AS topping_id FROM pizza_recipes"


def _parse_leading_number(text: str) -> str:
    return f"TRY_CAST(coalesce(nullif({leading_number_sql(text)}, ''), '0') AS DECIMAL(38, 18))"


INGREDIENT_SUMMARIES = f"""
{_CLEAN_CTE}, merged AS (
    SELECT order_id, pizza_id, exclusions, min(customer_id) AS customer_id, min(extras) AS extras,
           flatten(list([
               coalesce(TRY_CAST(c AS BIGINT), 0) FOR c IN [lines.extras[1], lines.extras[-1]]
           ]) FILTER (lines.extras IS NOT NULL)) AS digits
    FROM lines GROUP BY order_id, pizza_id, exclusions
), named AS (
    SELECT *,
           (SELECT list_sort(list(DISTINCT topping_name)) FROM pizza_toppings
            WHERE list_contains(digits, topping_id)) AS plus,
           (SELECT list_sort(list(DISTINCT topping_name))
            FROM ({_RECIPE_ROWS}) r JOIN pizza_toppings USING (topping_id)
            WHERE r.pizza_id = merged.pizza_id AND topping_id IS DISTINCT FROM
                  if(exclusions IS NULL, NULL, {_parse_leading_number("exclusions")})) AS kept
    FROM merged
)
SELECT order_id, customer_id, pizza_id, extras, exclusions,
       pizza_name || ' : ' || coalesce(array_to_string(plus, ','), '')
                  || ' 2X ' || array_to_string(kept, ',') AS ingredient_list
FROM named JOIN pizza_recipes USING (pizza_id) WHERE kept IS NOT NULL
"""

USAGE_BY_LIST = f"""
{_CLEAN_CTE}, made AS (
    SELECT lines.* FROM lines JOIN dispatch USING (order_id) WHERE cancellation IS NULL
), base AS (
    SELECT topping_id, count(*) AS n FROM made JOIN ({_RECIPE_ROWS}) USING (pizza_id) GROUP BY ALL
), lists AS (
    SELECT side, {_parse_leading_number("written")} AS first_id, count(*) AS n
    FROM (UNPIVOT made ON extras, exclusions INTO NAME side VALUE written)
    GROUP BY side, written
)
SELECT topping_id, topping_name,
       coalesce(plus.n, 0) AS count_extras, coalesce(minus.n, 0) AS count_exclusions,
       base.n + count_extras - count_exclusions AS actual_quantity
FROM pizza_toppings JOIN base USING (topping_id)
LEFT JOIN lists plus ON plus.side = 'extras' AND plus.first_id = topping_id
LEFT JOIN lists minus ON minus.side = 'exclusions' AND minus.first_id = topping_id
"""

STANDARD_INGREDIENTS = f"""
SELECT pizza_id, pizza_name,
       (SELECT string_agg(topping_name, ', ' ORDER BY topping_name) FROM pizza_toppings
        WHERE list_contains(ids, topping_id)) AS ingredients
FROM (SELECT *, {parse_id_list_sql("toppings")} AS ids FROM pizza_recipes)
"""

EXTENDED_MENU = """
SELECT * FROM pizza_recipes WHERE pizza_id <> 3
UNION ALL
SELECT 3, 'Supreme', string_agg(topping_id, ', ' ORDER BY topping_id) FROM pizza_toppings
"""

RATINGS = """
SELECT order_id, TRY_CAST(rating AS INTEGER) AS rating, review
FROM runner_rating r
WHERE order_id IS NOT NULL AND regexp_full_match(r.rating, ' *[1-5] *')
  AND coalesce(length(review), 0) <= 100
"""

DELIVERY_REPORT = f"""
{_CLEAN_CTE}, orders AS (
    SELECT order_id, min(customer_id) AS customer_id, min(order_time) AS order_time,
           count(pizza_id) AS pizzas
    FROM lines GROUP BY ALL
), lowest AS (
    SELECT order_id, min(rating) AS rating FROM ({RATINGS}) GROUP BY ALL
)
SELECT o.customer_id, order_id, d.runner_id, lowest.rating, o.order_time, d.pickup_time,
       {_WAIT_MINUTES} AS pick_up_time, d.duration AS delivery_duration,
       {_SPEED_KMH} AS average_speed, o.pizzas AS total_pizza_count
FROM orders o JOIN dispatch d USING (order_id) JOIN lowest USING (order_id)
"""

SCORECARD_BY_RUNNER = f"""
{_CLEAN_CTE}, orders AS (
    SELECT *, (SELECT min(order_time) FROM lines l WHERE l.order_id = d.order_id) AS order_time,
           (SELECT min(rating) FROM ({RATINGS}) a WHERE a.order_id = d.order_id) AS rating,
           cancellation IS NULL AND pickup_time IS NOT NULL AND distance > 0 AND duration > 0 AS ok
    FROM dispatch d WHERE runner_id IS NOT NULL
)
SELECT runner_id, count(*) AS total_orders, count(cancellation) AS cancelled_orders,
       count(*) FILTER (ok) AS completed_trips,
       {rounded_ratio_sql(f"sum({_WAIT_MINUTES})", f"count({_WAIT_MINUTES})", 2)} AS avg_wait_minutes,
       {rounded_ratio_sql("6000 * sum(distance) FILTER (ok)", "100 * sum(duration) FILTER (ok)", 2)} AS speed,
       count(rating) AS rated_orders, {rounded_ratio_sql("sum(rating)", "count(rating)", 2)} AS avg_rating
FROM orders GROUP BY runner_id
"""

FEED_AUDIT = f"""
{_CLEAN_CTE}
SELECT 'line_without_dispatch' AS check_name, count(*) AS failed_rows
FROM lines ANTI JOIN dispatch USING (order_id)
UNION ALL SELECT 'unknown_pizza', count(*) FROM lines ANTI JOIN pizza_recipes USING (pizza_id)
UNION ALL SELECT 'rating_without_order', count(*) FROM runner_rating
          ANTI JOIN lines USING (order_id)
UNION ALL SELECT 'dispatch_without_lines', count(*) FROM dispatch ANTI JOIN lines USING (order_id)
UNION ALL SELECT 'unknown_runner', count(*) FROM dispatch ANTI JOIN runners USING (runner_id)
UNION ALL SELECT 'cancelled_with_pickup', count(*) FROM dispatch
          WHERE cancellation IS NOT NULL AND pickup_time IS NOT NULL
UNION ALL SELECT 'uncancelled_without_pickup', count(*) FROM dispatch
          WHERE cancellation IS NULL AND pickup_time IS NULL
UNION ALL SELECT 'pickup_before_order', count(*) FROM dispatch d
          WHERE pickup_time < (SELECT min(order_time) FROM lines l WHERE l.order_id = d.order_id)
"""

RATING_LOADS = f"""
SELECT r.*, if(placed >= '2021-06-01', 2, 1)::BIGINT AS load_no
FROM ({RATINGS}) r LEFT JOIN (
    SELECT order_id, min(order_time) AS placed FROM customer_orders GROUP BY ALL
) USING (order_id)
"""
