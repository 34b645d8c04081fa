"""Estimate the probability that an existing customer buys again.

Purchase days are modelled as a Poisson process that runs until the customer churns, with purchase
and churn rates that vary by customer. See Schmittlein et al., "Counting Your Customers" (1987).
Because the model is rate-based, it can predict a full year ahead from a history of any length.
"""

from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    avg,
    bool_or,
    col,
    count,
    datediff,
    exp,
    expm1,
    floor,
    lit,
    log,
    log2,
    when,
)

from songmart.functions.calendar import is_before
from songmart.periods import CURRENT_YEAR_START
from songmart.plans.sales import sales_with_duplicates
from songmart.sources.shop import Shop
from songmart.storage.scratch import Scratch

# Grids of candidate annual rates.
PURCHASE_RATES = np.geomspace(0.05, 400, 24)
CHURN_RATES = np.geomspace(0.02, 10, 10)

# Broad prior: the typical customer buys twice a year and churns after five years. The prior is
# weighted as `PRIOR_CUSTOMERS` pseudo-observations.
TYPICAL_PURCHASE_RATE = 2
TYPICAL_CHURN_RATE = 0.2
PRIOR_CUSTOMERS = 50

_EM_ITERATIONS = 100
_DAYS_PER_YEAR = 365
_HISTORY_COLUMNS = ("repeats", "active_days", "idle_days")


def customer_return_score(
    spark: SparkSession, data_dir: str, year: int = CURRENT_YEAR_START.year
) -> DataFrame:
    """Return each earlier buyer's probability of buying in `year`, and whether they did.

    The rate distributions are fitted on all these buyers, using the same method for any sample
    size or history length. Sales from `year` onward never leak into the scores.
    """
    shop = Shop.open(spark, data_dir)
    shop = shop.with_invoices_where(is_before("invoice_date", date(year + 1, 1, 1)))
    cutoff = lit(date(year, 1, 1))
    past_day = when(col("day") < cutoff, col("day"))
    buyers = Scratch(spark).keep(
        sales_with_duplicates(shop, "customer_id", "day")
        .distinct()
        .groupBy("customer_id")
        .agg(
            (count(past_day) - 1).alias("repeats"),
            datediff(F.max(past_day), F.min(past_day)).alias("active_days"),
            datediff(cutoff, F.max(past_day)).alias("idle_days"),
            bool_or(col("day") >= cutoff).alias("returned"),
        )
        .filter("repeats >= 0")
    )
    score = _repurchase_probability(_fit_rate_distribution(buyers))
    return buyers.select("customer_id", F.round(score, 9).alias("score"), "returned")


def _fit_rate_distribution(buyers: DataFrame) -> np.ndarray:
    """Fit mixture weights over the purchase and churn rate grid by expectation maximisation.

    Histories are first aggregated into log-scale bins, whose number is bounded by the date range.
    """
    bins = (floor(4 * log2(col(name) + 1)) for name in _HISTORY_COLUMNS)
    summary = (
        buyers.groupBy(*bins).agg(*map(avg, _HISTORY_COLUMNS), count("*")).collect()
    )
    repeats, active, idle, counts = (
        np.array(sorted(summary), float).reshape(-1, 7).T[3:]
    )
    active = active[:, None] / _DAYS_PER_YEAR
    idle = idle[:, None] / _DAYS_PER_YEAR

    purchase_rate, churn_rate = (grid.ravel() for grid in _rate_grid())
    total_rate = purchase_rate + churn_rate
    active_log_likelihood = (
        repeats[:, None] * np.log(purchase_rate) - total_rate * active
    )
    idle_likelihood = (
        churn_rate + purchase_rate * np.exp(-total_rate * idle)
    ) / total_rate
    likelihood = (
        np.exp(active_log_likelihood - active_log_likelihood.max(axis=1, keepdims=True))
        * idle_likelihood
    )

    prior = weights = np.outer(
        _gaussian_weights(PURCHASE_RATES, TYPICAL_PURCHASE_RATE, 1.5),
        _gaussian_weights(CHURN_RATES, TYPICAL_CHURN_RATE, 1),
    )
    for _ in range(_EM_ITERATIONS):
        gradient = likelihood.T @ (counts / (likelihood @ weights.ravel()))
        expected_counts = (
            weights * gradient.reshape(weights.shape) + PRIOR_CUSTOMERS * prior
        )
        weights = (
            np.outer(expected_counts.sum(axis=1), expected_counts.sum(axis=0))
            / expected_counts.sum() ** 2
        )
    return weights


def _repurchase_probability(mixture_weights: np.ndarray) -> Column:
    """Return the posterior probability that a customer has not churned and buys within a year."""
    repeats = col("repeats")
    active = col("active_days") / _DAYS_PER_YEAR
    idle = col("idle_days") / _DAYS_PER_YEAR
    columns = dict(
        zip(("buying", "leaving", "share"), (*_rate_grid(), mixture_weights))
    )
    grid_points = arrays_zip(
        *(lit(values.ravel()).alias(name) for name, values in columns.items())
    )
    # Normalise by the likelihood at the customer's observed purchase rate to avoid overflow.
    observed_rate = (repeats + 1) / (active + 1 / _DAYS_PER_YEAR)

    def accumulate(acc: Column, point: Column) -> Column:
        purchase_rate = point["buying"]
        churn_rate = point["leaving"]
        total_rate = point["buying"] + point["leaving"]
        active_likelihood = exp(
            repeats * log(purchase_rate / observed_rate)
            - (total_rate - observed_rate) * active
        )
        weight = point["share"] * active_likelihood / total_rate
        survival_term = purchase_rate * exp(-total_rate * idle)
        return array(
            acc[0] - weight * survival_term * expm1(-total_rate),
            acc[1] + weight * (survival_term + churn_rate),
        )

    return aggregate(
        grid_points, lit([0.0, 0.0]), accumulate, lambda acc: acc[0] / acc[1]
    )


def _rate_grid() -> tuple[np.ndarray, np.ndarray]:
    return np.meshgrid(PURCHASE_RATES, CHURN_RATES, indexing="ij")


def _gaussian_weights(
    rates: np.ndarray, typical_rate: float, sigma: float
) -> np.ndarray:
    densities = np.exp(-((np.log(rates / typical_rate) / sigma) ** 2) / 2)
    return densities / densities.sum()
