"""Compute the stationary distribution of a Markov chain from observed transitions (PageRank)."""

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    any_value,
    array,
    array_append,
    col,
    collect_list,
    concat,
    element_at,
    explode,
    flatten,
    floor,
    inline,
    lit,
    posexplode,
    struct,
    transform,
    when,
    zip_with,
)

from countinghouse.sources.scratch import materialize

# Number of iterations run as one job before the result is materialized.
STEPS_PER_CHECKPOINT = 10
# Probability mass is stored as an integer, so sums do not depend on summation order.
TOTAL_MASS = 2**61
# Regularization that keeps the extrapolation solvable when the iteration deltas are collinear.
RIDGE = 1e-14


def compute_stationary_distribution(
    transitions: DataFrame, damping: float = 0.85, tolerance: float = 1e-11
) -> DataFrame:
    """Return each ``state`` with its incoming count ``moves_in`` and its stationary ``share``.

    ``transitions`` has one row per ``source`` and ``target`` with a ``count``. A row with a null
    source declares a state without adding a transition. In each iteration, the fraction ``damping``
    of a state's mass follows its transitions in proportion to their counts. The remainder, and all
    mass of dangling states (no outgoing transitions), is distributed uniformly. The L1 error of the
    shares is at most about ``tolerance``.

    Each state's row holds its adjacency list, so an iteration takes one shuffle. Dropping dangling
    mass only rescales the result, so no iteration needs a global sum and the shares are normalised
    once. Loosely connected groups of states converge slowly, so each checkpoint is extrapolated.
    """
    if not 0 < damping < 1:
        raise ValueError(f"damping must lie between 0 and 1, not {damping}")
    states = materialize(_build_state_table(transitions), "states")
    uniform_mass = TOTAL_MASS // max(states.count(), 1)
    teleport_mass = lit(int(uniform_mass * (1 - damping))).cast("long")

    def build_message(state, mass, attributes):
        return struct(
            state.alias("state"), mass.alias("people"), attributes.alias("facts")
        )

    mass_per_transition = damping * col("people") / col("facts.moves_out")
    outgoing_messages = transform(
        "facts.exits",
        lambda edge: build_message(
            edge.target, floor(mass_per_transition * edge["count"]), lit(None)
        ),
    )
    mass_history = array_append("facts.past", col("people"))
    self_message = build_message(
        col("state"), teleport_mass, col("facts").withField("past", mass_history)
    )
    messages = inline(concat(array(self_message), outgoing_messages))
    aggregations = F.sum("people").alias("people"), any_value("facts", True).alias(
        "facts"
    )

    states = states.withColumn("people", lit(uniform_mass))
    reset_history = col("facts").withField("past", array().cast("array<long>"))
    deltas = zip_with(
        F.slice(mass_history, 2, STEPS_PER_CHECKPOINT), "facts.past", lambda a, b: a - b
    )
    # Each iteration shrinks the error by at least the damping factor, so a delta bounds the rest.
    convergence_threshold = tolerance * (1 - damping) / damping
    for _ in range(
        math.ceil(math.log(convergence_threshold, damping) / STEPS_PER_CHECKPOINT)
    ):
        states = states.withColumn("facts", reset_history)
        for _ in range(STEPS_PER_CHECKPOINT):
            states = states.select(messages).groupBy("state").agg(*aggregations)
        states = materialize(states.withColumn("changes", deltas), "states")
        residual, total_mass = states.agg(
            F.sum(F.abs(element_at("changes", -1))), F.sum("people")
        ).first()
        if not total_mass or residual < convergence_threshold * total_mass:
            break
        states = _extrapolate_distribution(states, residual)
    share = col("people") / states.agg(F.sum("people")).scalar()
    return states.select("state", "facts.moves_in", share.alias("share"))


def _extrapolate_distribution(states: DataFrame, last_residual: int) -> DataFrame:
    """Apply reduced rank extrapolation, combining recent iterates to minimise their ``changes``.

    Returns ``states`` unchanged if the combination does not improve on ``last_residual``.
    """
    deltas = col("changes").cast("array<decimal(19, 0)>")
    products = flatten(transform(deltas, lambda a: transform(deltas, lambda b: a * b)))
    # Collects one sum per pair of iterations, regardless of the number of states.
    sums = sorted(
        states.select(posexplode(products)).groupBy("pos").sum("col").collect()
    )
    gram = np.array([total for _, total in sums], float).reshape(
        STEPS_PER_CHECKPOINT, -1
    )
    scale = 1 / np.sqrt(gram.diagonal())
    cosines = gram * np.outer(scale, scale)
    weights = scale * np.linalg.solve(
        cosines + RIDGE * np.eye(STEPS_PER_CHECKPOINT), scale
    )
    weights /= weights.sum()

    def combine_deltas(coefficients: np.ndarray) -> Column:
        terms = zip_with(
            "changes", lit(coefficients.tolist()), lambda delta, weight: delta * weight
        )
        return aggregate(terms, lit(0.0), lambda acc, term: acc + term)

    if not states.agg(F.sum(F.abs(combine_deltas(weights)))).first()[0] < last_residual:
        return states
    correction = combine_deltas(np.cumsum(weights) - weights).cast("long")
    return states.withColumn("people", col("people") - correction)


def _build_state_table(transitions: DataFrame) -> DataFrame:
    """Return each ``state`` with its static ``facts``: weighted in/out degree and adjacency list."""
    is_transition = col("source").isNotNull()
    is_outgoing = col("end") == "source"
    attributes = struct(
        F.sum(when(is_transition & ~is_outgoing, col("count")).otherwise(0)).alias(
            "moves_in"
        ),
        F.sum(when(is_outgoing, col("count"))).alias("moves_out"),
        collect_list(when(is_outgoing, struct("target", "count"))).alias("exits"),
    )
    return (
        transitions.withColumn("end", explode(lit(["source", "target"])))
        .filter(is_transition | ~is_outgoing)
        .groupBy(
            when(is_outgoing, col("source")).otherwise(col("target")).alias("state")
        )
        .agg(attributes.alias("facts"))
    )
