"""What the restaurant's queries return, as plain DuckDB SQL. The tests compare the two."""

TOTAL_SPEND = """
SELECT s.customer_id, sum(m.price)::BIGINT AS amt_spent
FROM diner_sales s JOIN menu m USING (product_id)
GROUP BY ALL
"""

VISIT_DAYS = """
SELECT customer_id, count(order_date) AS total_visits
FROM (SELECT DISTINCT customer_id, order_date FROM diner_sales)
GROUP BY ALL
"""

FIRST_ITEM = """
SELECT DISTINCT s.customer_id, s.order_date, m.product_name AS first_ordered_item
FROM diner_sales s JOIN menu m USING (product_id)
QUALIFY s.order_date = min(s.order_date) OVER (PARTITION BY s.customer_id)
"""

TOP_ITEM = """
SELECT m.product_name AS most_purchased_item, count(*) AS cnt_orders
FROM diner_sales JOIN menu m USING (product_id)
GROUP BY ALL ORDER BY 2 DESC, 1 LIMIT 1
"""

FAVOURITE_ITEM = """
WITH bought AS (
    SELECT s.customer_id, m.product_name, count(*) AS num_orders
    FROM diner_sales s JOIN menu m USING (product_id)
    GROUP BY ALL
)
SELECT * FROM bought QUALIFY num_orders = max(num_orders) OVER (PARTITION BY customer_id)
"""

_MEMBER_SALES_JOIN = (
    "diner_sales JOIN menu USING (product_id) JOIN members USING (customer_id)"
)

FIRST_MEMBER_ITEM = f"""
SELECT customer_id, product_name, order_date, join_date
FROM {_MEMBER_SALES_JOIN}
WHERE order_date >= join_date
QUALIFY order_date = min(order_date) OVER (PARTITION BY customer_id)
"""

LAST_PREMEMBER_ITEM = f"""
SELECT customer_id, product_name, order_date, join_date
FROM {_MEMBER_SALES_JOIN}
WHERE order_date < join_date
QUALIFY order_date = max(order_date) OVER (PARTITION BY customer_id)
"""

PREMEMBER_SPEND = f"""
SELECT customer_id, count(*) AS cnt, sum(price)::BIGINT AS total
FROM {_MEMBER_SALES_JOIN}
WHERE order_date < join_date
GROUP BY ALL
"""

POINTS = """
SELECT customer_id, sum(price::BIGINT * if(product_id = 1, 20, 10))::BIGINT AS points
FROM diner_sales JOIN menu USING (product_id)
GROUP BY ALL
"""

PROMO_POINTS = f"""
WITH rated AS (
    SELECT *, order_date - join_date AS day_no,
           day_no IS NOT NULL
               AND (day_no BETWEEN 0 AND 6 OR lower(product_name) = 'sushi') AS bonus,
           price::BIGINT * if(bonus, 20, 10) AS earned
    FROM {_MEMBER_SALES_JOIN}
)
SELECT customer_id, sum(earned)::BIGINT AS total_points,
       sum(earned) FILTER (order_date <= DATE '2021-01-31')::BIGINT AS january_points
FROM rated GROUP BY ALL
"""

MEMBER_FLAG = """
SELECT s.customer_id, s.order_date, m.product_name, m.price,
       CASE WHEN EXISTS (
           FROM members c WHERE c.customer_id = s.customer_id AND c.join_date <= s.order_date
       ) THEN 'Y' ELSE 'N' END AS member
FROM diner_sales s LEFT JOIN menu m USING (product_id)
"""

MEMBER_RANKING = f"""
SELECT *, if(member = 'Y', 1 + count(*) FILTER (member = 'Y') OVER earlier_days, NULL) AS ranking
FROM ({MEMBER_FLAG})
WINDOW earlier_days AS (
    PARTITION BY customer_id ORDER BY order_date
    RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW EXCLUDE GROUP
)
"""

CUSTOMER_PROFILE = f"""
WITH totals AS (
    SELECT customer_id, join_date,
           count(DISTINCT order_date) AS total_visits,
           min(order_date) AS first_visit,
           max(order_date) AS last_visit,
           coalesce(sum(price), 0)::BIGINT AS amt_spent,
           coalesce(sum(price) FILTER (order_date >= join_date), 0)::BIGINT AS member_spend,
           coalesce(sum(price::BIGINT * if(product_id = 1, 20, 10)), 0)::BIGINT AS points
    FROM diner_sales LEFT JOIN menu USING (product_id) FULL JOIN members USING (customer_id)
    WHERE customer_id IS NOT NULL
    GROUP BY ALL
), favourites AS (
    SELECT customer_id, min(product_name) AS favourite_item FROM ({FAVOURITE_ITEM}) GROUP BY ALL
)
SELECT * FROM totals LEFT JOIN favourites USING (customer_id)
"""

MEMBERSHIP_EFFECT = """
WITH spans AS (
    SELECT *, order_date BETWEEN join_date - 28 AND join_date - 1 AS is_before,
           order_date BETWEEN join_date AND join_date + 27 AS is_after
    FROM members LEFT JOIN diner_sales USING (customer_id) LEFT JOIN menu USING (product_id)
    WHERE join_date - 28 >= (SELECT min(order_date) FROM diner_sales)
      AND join_date + 27 <= (SELECT max(order_date) FROM diner_sales)
)
SELECT date_trunc('month', join_date)::DATE AS join_month, count(DISTINCT customer_id) AS members,
       count(DISTINCT (customer_id, order_date)) FILTER (is_before) AS visits_before,
       count(DISTINCT (customer_id, order_date)) FILTER (is_after) AS visits_after,
       coalesce(sum(price) FILTER (is_before), 0)::BIGINT AS spend_before,
       coalesce(sum(price) FILTER (is_after), 0)::BIGINT AS spend_after
FROM spans GROUP BY 1 ORDER BY 1
"""

SALES_AUDIT = """
WITH checks AS (
    SELECT count(*) - count(customer_id) AS no_card,
           count(*) - count(order_date) AS undated,
           count(*) - count(product_name) AS not_on_menu,
           count(product_name) - count(price) AS unpriced,
           count(members.customer_id) - count(join_date) AS member_without_join_date
    FROM diner_sales LEFT JOIN menu USING (product_id) LEFT JOIN members USING (customer_id)
)
UNPIVOT checks ON COLUMNS(*) INTO NAME check_name VALUE failed_rows
"""
