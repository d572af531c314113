"""Fixed-point solver for ``value = update(value)`` with one value per row, using few passes over the data.

Plain iteration converges slowly, and on a graph every iteration scans all edges. Anderson
acceleration instead continues from the combination of recent iterates that minimizes the residual
(Walker and Ni, "Anderson acceleration for fixed-point iterations", 2011). The mixing weights need only
a few dot products, which are collected as metrics while each iteration is materialized.
"""

import logging
import math
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rookery.sources.scratch import delete_materialized, materialize_with_metrics

log = logging.getLogger(__name__)

HISTORY_SIZE = 7
MAX_ITERATIONS = 2000

# A mixed iterate has diverged if its squared residual norm exceeds the minimum so far by this factor.
_DIVERGENCE_FACTOR = 100


def solve_fixed_point(
    initial_df: DataFrame,
    update: Callable[[DataFrame], DataFrame],
    tolerance: float,
    bounds: tuple[float, float],
) -> DataFrame:
    """Iterate from the ``value`` column of ``initial_df`` until no row's ``misfit`` exceeds ``tolerance``.

    Args:
        initial_df: materialized rows with an initial ``value`` and any other columns ``update`` needs.
        update: keeps its input's columns and adds ``proposal``, the next value of plain iteration;
            ``misfit``, the remaining error in ``value``; and ``scale``, which normalizes residuals across rows.
        bounds: the known lower and upper bounds of the solution.
    """
    df = initial_df.withColumns(
        {
            name: F.array_repeat(F.lit(0.0), HISTORY_SIZE)
            for name in ("proposals", "steps")
        }
    )
    new_entries = {
        "proposals": F.col("proposal"),
        "steps": F.col("proposal") - F.col("value"),
    }
    history = {
        name: F.slice(F.array_prepend(name, entry), 1, HISTORY_SIZE)
        for name, entry in new_entries.items()
    }
    dot_products = [
        f"sum(steps[{i}] * steps[{j}] * scale * scale)"
        for i, j in zip(*np.triu_indices(HISTORY_SIZE))
    ]
    metric_exprs = {
        "misfit": F.max("misfit"),
        "products": F.expr(f"array({', '.join(dot_products)})"),
    }

    depth = 0
    min_squared_norm = math.inf
    fallback = None
    materialized = set()
    for iteration in range(1, MAX_ITERATIONS + 1):
        state, metrics = materialize_with_metrics(
            update(df).withColumns(history), "iterate", **metric_exprs
        )
        if (metrics["misfit"] or 0) <= tolerance:
            log.info("converged in %d passes", iteration)
            delete_materialized(*materialized)
            return state.select(*initial_df.columns)

        materialized.add(state)
        squared_norm = metrics["products"][0]
        if depth <= 1 or squared_norm < min_squared_norm:
            min_squared_norm, fallback = squared_norm, state
        if squared_norm <= _DIVERGENCE_FACTOR * min_squared_norm:
            depth = min(depth + 1, HISTORY_SIZE)
            weights = _solve_mixing_weights(metrics["products"], depth)
        else:
            state, depth, weights = fallback, 1, [1.0]
        delete_materialized(*(materialized - {state, fallback}))
        materialized = {state, fallback}
        df = state.withColumn("value", _mix_iterates(weights, bounds)).select(
            *initial_df.columns, *history
        )
    raise RuntimeError(
        f"no convergence in {MAX_ITERATIONS} passes; the largest misfit is {metrics['misfit']}"
    )


def _solve_mixing_weights(dot_products: list[float], depth: int) -> list[float]:
    """Return weights that sum to 1 and minimize the norm of the weighted sum of the last ``depth`` residuals."""
    upper = np.zeros((HISTORY_SIZE, HISTORY_SIZE))
    upper[np.triu_indices(HISTORY_SIZE)] = dot_products
    gram = (upper + np.triu(upper, 1).T)[:depth, :depth]
    norms = np.sqrt(np.diag(gram))
    cosines = gram / np.outer(norms, norms) + 1e-10 * np.eye(depth)
    weights = np.linalg.solve(cosines, 1 / norms) / norms
    return (weights / weights.sum()).tolist()


def _mix_iterates(weights: list[float], bounds: tuple[float, float]) -> Column:
    # Spark treats a single array literal as data, so every iteration reuses the compiled code.
    terms = f"zip_with(array({', '.join(f'{weight!r}D' for weight in weights)}), proposals, (w, p) -> nvl(w * p, 0D))"
    weighted_sum = F.expr(f"aggregate({terms}, 0D, (total, term) -> total + term)")
    return F.greatest(F.lit(bounds[0]), F.least(F.lit(bounds[1]), weighted_sum))
