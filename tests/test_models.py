"""Test estimates and models for holdout accuracy, brute-force parity, determinism and leakage."""

import datetime
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql.functions import col, date_add, lit, when

from countinghouse.bank import queries as bank
from countinghouse.bank import segments, transactions
from countinghouse.bank.nodes import node_flow_rank
from countinghouse.diner import queries as diner
from countinghouse.diner import tastes
from countinghouse.functions.dates import OPEN_END_DATE
from countinghouse.pizza import cleaning, demand, duration_model
from countinghouse.pizza import queries as pizza
from countinghouse.pizza.sql import CLEAN_DISPATCH, DELIVERY_SPEED
from countinghouse.sources import schemas
from countinghouse.sources.inputs import read_table, read_tables
from countinghouse.subscriptions import churn_model
from countinghouse.subscriptions import queries as subs
from countinghouse.subscriptions.history import YEAR_END
from tests.support import parse_date, rows, settings, sql_rows

COMPLETED_TRIPS_SQL = f"""
SELECT order_id, duration, pickup_time >= '2021-04-01' FROM ({CLEAN_DISPATCH})
WHERE cancellation IS NULL AND distance > 0 AND duration > 0 AND pickup_time IS NOT NULL ORDER BY 1
"""


def get_train_test_purchases(data_dir):
    """Return each customer's purchase counts by product, split at the training cutoff date."""
    train = defaultdict(Counter)
    test = defaultdict(Counter)
    query = "FROM diner_sales SEMI JOIN menu USING (product_id) WHERE COLUMNS(*) IS NOT NULL"
    for customer, date, product in sql_rows(data_dir, query):
        (train if date <= tastes.TRAINING_CUTOFF_DATE else test)[customer][product] += 1
    return train, test


def get_recommendations_by_customer(spark, data_dir):
    """Return each customer's recommended products in rank order."""
    recommendations = defaultdict(list)
    for customer, rank, product in rows(diner.recommendations(spark, data_dir)):
        recommendations[customer].append(product)
        assert rank == len(recommendations[customer])
    return recommendations


def get_subscription_histories(data_dir, condition="true"):
    """Return each subscriber's (date, plan) pairs in chronological order."""
    histories = defaultdict(list)
    query = f"FROM subscriptions WHERE {condition} AND COLUMNS(*) IS NOT NULL ORDER BY 1, 3, 2"
    for customer, plan, date in sql_rows(data_dir, query):
        histories[customer].append((date, plan))
    return histories


def test_recommends_up_to_five_unpurchased_products(spark, data_dir):
    menu_ids = {
        product for (product,) in sql_rows(data_dir, "SELECT product_id FROM menu")
    }
    train, _ = get_train_test_purchases(data_dir)
    recommendations = get_recommendations_by_customer(spark, data_dir)
    assert recommendations.keys() <= train.keys()
    for customer, purchased in train.items():
        candidates = menu_ids - purchased.keys()
        assert len(candidates & set(recommendations[customer])) == len(
            recommendations[customer]
        )
        assert len(recommendations[customer]) == min(5, len(candidates))


def test_recommends_unsold_products_to_single_customer(table):
    menu_df = table(schemas.MENU, *((product, "dish", 1) for product in (3, 2, 1)))
    sales_df = table(
        schemas.DINER_SALES,
        ("A", parse_date("2021-01-01"), 2),
        ("A", parse_date("2021-04-01"), 3),
    )
    assert rows(tastes.recommend_products(sales_df, menu_df)) == [
        ("A", 1, 1),
        ("A", 2, 3),
    ]


def test_recommendations_beat_popularity_baseline_on_holdout(spark, sample_dir):
    train, test = get_train_test_purchases(sample_dir)
    sales_counts = sum(train.values(), Counter())
    popular = sorted(
        sales_counts, key=lambda product: (-sales_counts[product], product)
    )
    baseline = {
        customer: [p for p in popular if p not in purchased][:5]
        for customer, purchased in train.items()
    }

    def count_hits(recommendations):
        return sum(
            any(p in test[customer] for p in products)
            for customer, products in recommendations.items()
        )

    assert count_hits(get_recommendations_by_customer(spark, sample_dir)) > count_hits(
        baseline
    )


def test_recommendations_ignore_holdout_sales_and_row_order(spark, sample_dir):
    sales_df, menu_df = read_tables(
        spark, sample_dir, schemas.DINER_SALES, schemas.MENU
    )
    train_df = sales_df.filter(
        col("order_date") <= tastes.TRAINING_CUTOFF_DATE
    ).repartition(5)
    with settings(spark, {"spark.sql.adaptive.enabled": False}):
        repartitioned_result = rows(tastes.recommend_products(train_df, menu_df))
    assert rows(tastes.recommend_products(sales_df, menu_df)) == repartitioned_result


def test_every_holdout_trip_gets_positive_finite_prediction(spark, data_dir):
    predicted = rows(pizza.predicted_durations(spark, data_dir))
    assert [row[:2] for row in predicted] == [
        (order, minutes)
        for order, minutes, is_holdout in sql_rows(data_dir, COMPLETED_TRIPS_SQL)
        if is_holdout
    ]
    assert all(0 < minutes < np.inf for _, _, minutes in predicted)


def test_predicted_durations_beat_median_baseline(spark, sample_dir):
    trips = sql_rows(sample_dir, COMPLETED_TRIPS_SQL)
    median = np.median([minutes for _, minutes, is_holdout in trips if not is_holdout])
    _, actual, predicted = np.array(
        rows(pizza.predicted_durations(spark, sample_dir))
    ).T
    assert np.abs(predicted - actual).mean() <= 0.5 * np.abs(median - actual).mean()


def test_predicted_durations_have_no_target_leakage(spark, odd_dir):
    holdout_start = parse_date("2021-01-01")
    dispatch_df = cleaning.clean_dispatch(
        read_table(spark, odd_dir, schemas.RUNNER_ORDERS)
    )
    is_holdout = (col("pickup_time").cast("date") >= holdout_start) & (
        col("duration") > 0
    )
    altered_df = dispatch_df.withColumn(
        "duration", when(is_holdout, 1).otherwise(col("duration"))
    )
    before, after = (
        dict(
            duration_model.predict_durations(df, holdout_start)
            .drop("duration")
            .collect()
        )
        for df in (dispatch_df, altered_df)
    )
    assert before and all(0 < minutes < np.inf for minutes in before.values())
    assert after == pytest.approx(before)


def test_every_active_subscriber_gets_churn_label_and_probability(spark, data_dir):
    expected = []
    for customer, history in get_subscription_histories(data_dir).items():
        plans = [plan for date, plan in history if date <= YEAR_END]
        churned = any(
            plan == 4 and YEAR_END < date <= parse_date("2021-03-31")
            for date, plan in history
        )
        if plans and plans[-1] in range(4):
            expected.append((customer, plans[-1], churned))
    scores = rows(subs.churn_scores(spark, data_dir))
    assert [row[:3] for row in scores] == expected
    assert all(0 <= row[3] <= 1 for row in scores)


def test_churn_scores_meet_auc_threshold(spark, sample_dir):
    scores_df = subs.churn_scores(spark, sample_dir)
    churned, score = np.array(rows(scores_df, "churned", "churn_probability")).T
    concordance = np.sign(score[churned == 1, None] - score[churned == 0])
    assert (concordance.mean() + 1) / 2 >= 0.65


def test_churn_scores_ignore_duplicates_and_future_rows(spark, odd_dir):
    subscriptions_df = read_table(spark, odd_dir, schemas.SUBSCRIPTIONS)
    history_df = subscriptions_df.filter(col("start_date") <= YEAR_END).distinct()
    full_scores, history_scores = (
        rows(churn_model.predict_churn(df).drop("churned"))
        for df in (subscriptions_df, history_df)
    )
    assert full_scores == history_scores


def test_plan_mix_forecast_matches_reference_markov_chain(spark, data_dir):
    monthly_changes = {
        customer: {date.year * 12 + date.month: plan for date, plan in history}
        for customer, history in get_subscription_histories(
            data_dir, "plan_id BETWEEN 0 AND 4"
        ).items()
    }
    last_month = max((max(changes) for changes in monthly_changes.values()), default=0)
    transition_counts, plan_mix = np.zeros((5, 5)), np.zeros(5)
    for changes in monthly_changes.values():
        plan = changes[min(changes)]
        for month in range(min(changes) + 1, last_month + 1):
            transition_counts[plan, changes.get(month, plan)] += 1
            plan = changes.get(month, plan)
        plan_mix[plan] += 1
    transition_matrix = [
        row / row.sum() if row.any() else identity_row
        for row, identity_row in zip(transition_counts, np.eye(5))
    ]
    expected = {}
    for months_ahead in range(1, 13):
        plan_mix = plan_mix @ transition_matrix
        expected |= {
            (months_ahead, plan): customers for plan, customers in enumerate(plan_mix)
        }

    forecast = rows(subs.plan_mix_forecast(spark, data_dir))
    assert {row[:2]: row[2] for row in forecast} == pytest.approx(expected, rel=1e-12)


def test_node_flow_rank_matches_exact_pagerank(spark, data_dir):
    allocations = sql_rows(
        data_dir,
        "SELECT customer_id, (region_id, node_id) FROM customer_nodes "
        "WHERE COLUMNS(* EXCLUDE end_date) IS NOT NULL ORDER BY 1, start_date, 2",
    )
    nodes = sorted({node for _, node in allocations})
    transition_counts = np.zeros((len(nodes), len(nodes)))
    for (customer, source), (next_customer, target) in pairwise(allocations):
        if customer == next_customer and source != target:
            transition_counts[nodes.index(source), nodes.index(target)] += 1
    weights = np.where(
        transition_counts.any(axis=1, keepdims=True), transition_counts, 1
    )
    transition_matrix = weights / weights.sum(axis=1, keepdims=True)
    scores = np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * transition_matrix.T, np.ones(len(nodes))
    )

    actual = rows(bank.node_flow_rank(spark, data_dir))
    assert [row[:3] for row in actual] == [
        (*node, inflow) for node, inflow in zip(nodes, transition_counts.sum(axis=0))
    ]
    assert [row[3] for row in actual] == pytest.approx(scores / scores.sum(), rel=1e-10)


def test_node_flow_rank_ignores_duplicates_and_row_order(spark, sample_dir):
    allocations_df = read_table(spark, sample_dir, schemas.CUSTOMER_NODES)
    duplicated_df = allocations_df.union(allocations_df).repartition(7)
    with settings(spark, {"spark.sql.shuffle.partitions": 5}):
        duplicated_result = rows(node_flow_rank(duplicated_df))
    assert rows(node_flow_rank(allocations_df)) == duplicated_result


def test_approx_customer_counts_are_close_to_exact_counts(spark, data_dir):
    customers_by_month = sql_rows(
        data_dir,
        "SELECT date_trunc('month', txn_date)::DATE, list(customer_id) FROM customer_transactions "
        "WHERE txn_date IS NOT NULL GROUP BY 1 ORDER BY 1",
    )
    expected, cumulative_customers = [], set()
    for month, customers in customers_by_month:
        cumulative_customers |= set(customers)
        counts = (
            pytest.approx(len(set(ids)), rel=0.02)
            for ids in (customers, cumulative_customers)
        )
        expected.append((month, len(customers), *counts))
    assert rows(bank.monthly_customers(spark, data_dir)) == expected


def test_approx_customer_counts_ignore_duplicates_and_row_order(spark):
    transactions_df = spark.range(200_000).select(
        col("id").alias("customer_id"),
        date_add(lit(parse_date("2020-01-01")), (col("id") % 64).cast("int")).alias(
            "txn_date"
        ),
    )
    original_result, duplicated_result = (
        rows(transactions.monthly_customers(df).drop("txn_count"))
        for df in (
            transactions_df.coalesce(1),
            transactions_df.union(transactions_df).repartition(7),
        )
    )
    assert original_result == duplicated_result
    assert original_result[-1][-1] == pytest.approx(200_000, rel=0.02)


def test_percentiles_are_observed_durations_within_rank_tolerance(spark, data_dir):
    durations = defaultdict(list)
    for _, region, _, start, end in set(sql_rows(data_dir, "FROM customer_nodes")):
        if start and end and end != OPEN_END_DATE:
            durations[region].append((end - start).days)
    actual = rows(bank.reallocation_percentiles(spark, data_dir))
    assert {row[0]: row[1] for row in actual} == {
        key: len(days) for key, days in durations.items()
    }
    for region, _, *estimates in actual:
        days = np.array(durations[region])
        for quantile, estimate in zip([0.5, 0.8, 0.95], estimates, strict=True):
            assert estimate in days
            assert (
                (days < estimate).mean() - 0.001
                <= quantile
                <= (days <= estimate).mean() + 0.001
            )


def test_every_account_gets_usage_features_and_segment(spark, data_dir):
    expected_usage = sql_rows(
        data_dir,
        "SELECT customer_id, count(*) FILTER (lower(txn_type) = 'deposit'), "
        "count(*) FILTER (lower(txn_type) = 'purchase'), "
        "count(*) FILTER (lower(txn_type) = 'withdrawal'), coalesce(avg(abs(txn_amount)), 0) "
        "FROM customer_transactions GROUP BY 1 ORDER BY 1",
    )
    actual = rows(bank.customer_segments(spark, data_dir))
    assert [row[:5] for row in actual] == [
        pytest.approx(row, rel=1e-12) for row in expected_usage
    ]
    assert {row[5] for row in actual} == (set(range(5)) if expected_usage else set())


def test_segments_explain_most_of_the_variance(spark, sample_dir):
    result = np.array(rows(bank.customer_segments(spark, sample_dir)))
    log_features = np.log1p(result[:, 1:5])
    labels = result[:, 5]
    standardized = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
    inertia = sum(
        standardized[labels == n].var(axis=0).sum() * (labels == n).sum()
        for n in range(5)
    )
    assert inertia <= 0.4 * (standardized**2).sum()


@pytest.mark.parametrize("kinds", [1, 2])
def test_identical_accounts_share_a_segment(table, kinds):
    txn_rows = [
        (customer, None, "deposit", 7 + customer % kinds) for customer in range(9)
    ]
    segments_df = segments.customer_segments(
        table(schemas.CUSTOMER_TRANSACTIONS, *txn_rows)
    )
    assert len(set(rows(segments_df, "segment"))) == kinds
    assert len(set(rows(segments_df, "mean_amount", "segment"))) == kinds


def test_churn_score_uses_outcomes_from_earlier_years(table):
    active_row = (0, 1, parse_date("2020-12-01"))
    early_churn_history = (1, parse_date("2016-01-01")), (4, parse_date("2016-03-15"))
    churned_rows = [
        (customer, *change)
        for customer in range(1, 51)
        for change in early_churn_history
    ]
    input_dfs = table(schemas.SUBSCRIPTIONS, active_row), table(
        schemas.SUBSCRIPTIONS, active_row, *churned_rows
    )
    without_history, with_history = (
        churn_model.predict_churn(df).first().churn_probability for df in input_dfs
    )
    assert without_history == 0.5 and with_history > 0.99


def test_speed_trend_matches_per_runner_regression(spark, data_dir):
    trips_sql = f"""
        SELECT s.runner_id, epoch(pickup_time) / 86400 AS days, speed
        FROM ({DELIVERY_SPEED}) s JOIN ({CLEAN_DISPATCH}) USING (order_id)
        WHERE days IS NOT NULL AND speed IS NOT NULL"""
    regression_sql = f"""
        SELECT runner_id, count(*), avg(speed),
            if(count(DISTINCT days) > 1, regr_slope(speed, days), NULL),
            if(count(DISTINCT days) > 1 AND count(DISTINCT speed) > 1, corr(speed, days), NULL)
        FROM ({trips_sql}) GROUP BY 1 ORDER BY 1 NULLS FIRST"""
    assert rows(pizza.speed_trend(spark, data_dir)) == [
        tuple(
            None if value is None else pytest.approx(value, rel=1e-7, abs=1e-9)
            for value in fit
        )
        for fit in sql_rows(data_dir, regression_sql)
    ]


def test_association_rules_match_brute_force_itemset_counts(spark, data_dir):
    baskets_sql = """
        SELECT list_sort(list(DISTINCT product_id)) FROM diner_sales JOIN menu USING (product_id)
        WHERE customer_id IS NOT NULL AND order_date IS NOT NULL GROUP BY customer_id, order_date"""
    baskets = sql_rows(data_dir, baskets_sql)
    baskets_by_product = defaultdict(set)
    for basket_id, (basket,) in enumerate(baskets):
        for product in basket:
            baskets_by_product[product].add(basket_id)
    total, frequent_itemsets = len(baskets), {(): set(range(len(baskets)))}
    for product in sorted(baskets_by_product):
        candidates = {
            (*items, product): basket_ids & baskets_by_product[product]
            for items, basket_ids in frequent_itemsets.items()
        }
        frequent_itemsets |= {
            items: basket_ids
            for items, basket_ids in candidates.items()
            if len(basket_ids) >= max(5, total / 1000)
        }
    expected = []
    for items, basket_ids in frequent_itemsets.items():
        for product in items if len(items) > 1 else ():
            antecedent = tuple(item for item in items if item != product)
            confidence = len(basket_ids) / len(frequent_itemsets[antecedent])
            metrics = (
                len(basket_ids) / total,
                confidence,
                confidence * total / len(baskets_by_product[product]),
            )
            expected.append(
                (", ".join(map(str, antecedent)), product, len(basket_ids), *metrics)
            )
    assert rows(diner.basket_rules(spark, data_dir)) == list(
        map(pytest.approx, sorted(expected))
    )


def test_demand_forecast_beats_naive_baselines_without_leakage(spark, sample_dir):
    lines_df, recipes_df = read_tables(
        spark, sample_dir, schemas.CUSTOMER_ORDERS, schemas.PIZZA_RECIPES
    )
    hourly_sql = "SELECT (pizza_id, date_trunc('hour', order_time)), count(*) FROM customer_orders"
    counts = Counter(dict(sql_rows(sample_dir, f"{hourly_sql} GROUP BY 1")))
    forecast = rows(pizza.demand_forecast(spark, sample_dir))
    assert [row[2] for row in forecast] == [counts[row[:2]] for row in forecast]

    values = [
        (*row[2:], counts[row[0], row[1] - datetime.timedelta(7)]) for row in forecast
    ]
    actual, predicted, previous_week = np.array(values).T.reshape(
        3, recipes_df.count(), 4, 168
    )
    baselines = previous_week[:, :1], previous_week[:, :1].mean(axis=2, keepdims=True)
    mse, *baseline_mses = (
        ((actual - estimate) ** 2).mean() for estimate in (predicted, *baselines)
    )
    assert mse <= 0.9 * min(baseline_mses)

    train_df = lines_df.filter(col("order_time").cast("date") < pizza.LATEST_MONTH)
    train_only_forecast = rows(
        demand.forecast_hourly_demand(train_df, recipes_df, pizza.LATEST_MONTH)
    )
    assert [row[3] for row in train_only_forecast] == [row[3] for row in forecast]
    cold_start_df = demand.forecast_hourly_demand(
        lines_df.limit(0), recipes_df, pizza.LATEST_MONTH
    )
    assert {row[2:] for row in rows(cold_start_df)} == {(0, 0)}
