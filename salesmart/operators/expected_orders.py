"""How many orders each customer will place next.

The purchase model: while customers stay, each orders at a rate of their own,
which varies between customers as a gamma distribution does and grows for all
of them alike; in every period a fixed share leaves for good.  Whoever has been
silent for much longer than their rate explains has probably left.

The four parameters are fitted by maximum likelihood.  Customers with equally
many orders and the same first and last period are alike to the model, so only
a count per group of them reaches Spark's driver: a few hundred steps of order
counts for each pair of periods, however many customers there are.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from datetime import datetime

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PERIODS_AHEAD = 4  # The forecast's span is this many periods long.
_EXACT_COUNTS = 32  # Larger order counts are grouped in steps of about 6%, for fitting only.
_MOST_TRIALS = 400


@dataclass(frozen=True)
class PurchaseModel:
    """Per period: rates follow gamma(``shape``, ``scale``), times exp(``growth``) a period; the share ``leaving`` leaves."""

    shape: float = 1.0
    scale: float = 1.0
    leaving: float = 0.05
    growth: float = 0.0

    def _spans(self, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For leaving k periods ago (rows; 0 is still there): its log probability, and the growth-weighted time before."""
        ago = np.arange(int(last.max(initial=0)) + 1)[:, None]
        weight = np.concatenate([[0.0], np.cumsum(np.exp(-self.growth * np.arange(int(first.max(initial=0)) + 1)))])
        stayed = (first - ago) * math.log1p(-self.leaving)
        chance = np.where(ago == 0, stayed, math.log(self.leaving) + stayed)
        return np.where(ago <= last, chance, -np.inf), weight[first] - weight[np.minimum(ago, first)]

    def _likelihoods(self, repeats: np.ndarray, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Log likelihood of each customer without the terms that only ``repeats`` enters; chance to be there; time so far."""
        chance, time = self._spans(first, last)
        terms = chance - (self.shape + repeats) * np.log(self.scale + time)
        highest = terms.max(axis=0)
        total = highest + np.log(np.exp(terms - highest).sum(axis=0))
        return total, np.exp(terms[0] - total), time[0]

    def log_likelihood(self, groups: pd.DataFrame) -> float:
        """Of customers in groups: ``repeats``, ``first``, ``last``, ``customers`` and ``ages``, the sum of their repeats' periods."""
        repeats = groups["repeats"].to_numpy()
        counts, place = np.unique(repeats, return_inverse=True)
        rates = np.array([math.lgamma(self.shape + n) - math.lgamma(self.shape) for n in counts])[place]
        total = self._likelihoods(repeats, groups["first"].to_numpy(), groups["last"].to_numpy())[0]
        each = rates + self.shape * math.log(self.scale) + total
        return float((groups["customers"] * each).sum() - self.growth * groups["ages"].sum())

    def expected(self, repeats: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Orders in the next ``PERIODS_AHEAD`` periods."""
        _, there, time = self._likelihoods(repeats, first, last)
        ahead = sum(math.exp((self.growth + math.log1p(-self.leaving)) * (k + 0.5)) for k in range(PERIODS_AHEAD))
        return there * (self.shape + repeats) / (self.scale + time) * ahead


def fit_purchase_model(groups: pd.DataFrame) -> PurchaseModel:
    """The most likely model: each parameter in turn moves while that helps, in ever smaller steps."""
    def model(point: list[float]) -> PurchaseModel:
        shape, scale, odds, growth = point
        return PurchaseModel(math.exp(shape), math.exp(scale), 1 / (1 + math.exp(-odds)), growth)

    point, steps = [0.0, 0.0, -3.0, 0.0], [0.5, 0.5, 0.5, 0.02]
    if groups.empty:
        return model(point)
    best, trials = model(point).log_likelihood(groups), 0
    while max(steps) > 0.002 and trials < _MOST_TRIALS:
        for i in range(len(point)):
            for step in (steps[i], -steps[i]):
                moved = [value + step * (i == j) for j, value in enumerate(point)]
                # Bounds keep the likelihood finite where customers give no hint of a parameter.
                found = model(moved).log_likelihood(groups) if abs(moved[i]) < (12, 12, 12, 0.5)[i] else -math.inf
                trials += 1
                if found > best:
                    best, point = found, moved
                    break
            else:
                steps[i] /= 2
    return model(point)


def _like_customers(histories: DataFrame) -> pd.DataFrame:
    step = F.round(F.exp(F.round(F.log("repeats") * 16) / 16)).cast("bigint")
    repeats = F.when(F.col("repeats") <= _EXACT_COUNTS, F.col("repeats")).otherwise(step)
    return histories.groupBy(repeats.alias("repeats"), "first", "last").agg(
        F.count("*").alias("customers"), F.sum("ages").alias("ages")).orderBy("repeats", "first", "last").toPandas()


def expected_orders(orders: DataFrame, customers: DataFrame, start: datetime, days: int) -> DataFrame:
    """Per customer with an order before ``start``: orders expected in the ``days`` from then on, and those placed.

    The forecast uses earlier orders only.  Orders of unknown customers are left out.
    """
    age = F.lit(int(start.timestamp() * 1_000_000)) - F.unix_micros("orderdate")
    span = days * 86_400_000_000
    period = F.floor(age / F.lit(span // PERIODS_AHEAD)).cast("int")
    known = orders.join(customers.select(F.col("code").alias("customer")), "customer", "left_semi").select(
        F.col("customer").alias("customer_code"), age.alias("age"), period.alias("period"))
    before: Column = F.col("age") > 0
    histories = known.groupBy("customer_code").agg(
        (F.count_if(before) - 1).alias("repeats"),
        F.max(F.when(before, F.col("period"))).alias("first"), F.min(F.when(before, F.col("period"))).alias("last"),
        F.sum(F.when(before, F.col("period"))).alias("periods"),
        F.count_if(~before & (F.col("age") > -span)).alias("actual_orders"),
    ).where("first is not null").withColumn("ages", F.col("periods") - F.col("first"))
    model = fit_purchase_model(_like_customers(histories))

    @F.pandas_udf("double")
    def forecast(repeats: pd.Series, first: pd.Series, last: pd.Series) -> pd.Series:
        return pd.Series(model.expected(repeats.to_numpy(), first.to_numpy(), last.to_numpy()))

    return histories.select("customer_code", forecast("repeats", "first", "last").alias("expected_orders"), "actual_orders")
