"""Recommend menu items a customer has not purchased, using a multinomial mixture model.

Each mixture component ("taste") is a distribution over all menu items, and each customer belongs to
one of a few components. The model is fitted by expectation maximisation (EM), with the item
probabilities stored in a table joined on the item.

Items are then scored one page at a time, highest probability first, keeping a running top-k per
customer. Scoring stops for a customer once no item on a later page can enter their top-k, so the
result is exact for any menu size.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import date
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    avg,
    col,
    collect_list,
    expr,
    least,
    lit,
    posexplode,
    when,
)

from tillhouse.functions.columns import all_not_null, row_count
from tillhouse.functions.dates import date_literal
from tillhouse.marts.menu import select_named_item_lines
from tillhouse.models import holdout
from tillhouse.operators.joins import lookup, union_all
from tillhouse.operators.ordering import with_rank
from tillhouse.sources.scratch import materialise

HOLDOUT_DAYS = 28

_SHORTLIST_SCHEMA = (
    "customer_id string, places array<long>, scores array<double>, done boolean"
)
_CUSTOMERS_PER_BATCH = 512

# Pickle this module's functions by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class PreferenceModel:
    """Hyperparameters of the mixture model.

    Each order line is weighted by ``line_weight``, since repeat purchases reflect habit as much as
    preference. All of an account's lines are used, but their total weight is capped at
    ``max_customer_weight`` so that shared accounts don't form their own components. Each component
    has a prior of ``prior_weight``, distributed by overall item popularity.
    """

    tastes: int = 12
    passes: int = 8
    line_weight: float = 0.5
    max_customer_weight: float = 20.0
    prior_weight: float = 25.0

    def each(self, template: str) -> list[str]:
        """Expand a column name or SQL template per component, replacing ``#`` with its index."""
        return [
            template.replace("#", str(component)) for component in range(self.tastes)
        ]


def _fit(model: PreferenceModel, purchases: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Run EM and return item probabilities (``chance_<n>``) and memberships (``member_<n>``)."""
    prior = (row_count() * model.prior_weight / purchases.count()).alias("prior")
    jittered_priors = model.each(
        "prior * (0.2 + pmod(xxhash64(item, #), 1600) / 1000) AS mass_#"
    )
    item_weights = materialise(
        purchases.groupBy("item").agg(prior).selectExpr("item", *jittered_priors)
    )
    component_sizes = [1.0] * model.tastes
    totals = item_weights.selectExpr(*model.each("sum(mass_#)")).first()
    for iteration in range(model.passes + 1):
        normalised = (
            col(f"mass_{component}") / total for component, total in enumerate(totals)
        )
        item_probs = item_weights.select("item", *normalised).toDF(
            "item", *model.each("chance_#")
        )
        memberships = _memberships(model, purchases, item_probs, component_sizes)
        if iteration < model.passes:
            agg_exprs = model.each("sum(weight * member_#) AS mass_#")
            agg_exprs += model.each("sum(share * member_#) AS followers_#")
            item_weights = materialise(
                lookup(purchases, memberships, ["customer_id"], "inner")
                .groupBy("item")
                .agg(prior, *map(expr, agg_exprs))
                .selectExpr(
                    "item",
                    *model.each("mass_# + prior AS mass_#"),
                    *model.each("followers_#"),
                )
            )
            sums = item_weights.selectExpr(
                *model.each("sum(mass_#)"), *model.each("sum(followers_#) + 1")
            )
            totals, component_sizes = np.reshape(sums.first(), (2, -1)).tolist()
    return item_probs, memberships


def _memberships(
    model: PreferenceModel,
    purchases: DataFrame,
    item_probs: DataFrame,
    component_sizes: list[float],
) -> DataFrame:
    """Compute each customer's posterior over components, using their estimated sizes as the prior."""
    log_joint_exprs = [
        f"sum(weight * ln(chance_{n})) + ln({size}D) AS fit_{n}"
        for n, size in enumerate(component_sizes)
    ]
    max_log_joint = f"array_max(array({', '.join(model.each('fit_#'))}))"
    total_odds = " + ".join(model.each("odds_#"))
    return (
        lookup(purchases, item_probs, ["item"], "inner")
        .groupBy("customer_id")
        .agg(*map(expr, log_joint_exprs))
        .withColumn("best", expr(max_log_joint))
        .selectExpr("customer_id", *model.each("exp(fit_# - best) AS odds_#"))
        .selectExpr("customer_id", *model.each(f"odds_# / ({total_odds}) AS member_#"))
    )


def _purchases(lines: DataFrame) -> DataFrame:
    return select_named_item_lines(lines, "customer_id", "order_date")


def _weighted_purchases(model: PreferenceModel, lines: DataFrame) -> DataFrame:
    """Compute each item's ``share`` of a customer's order lines and its training ``weight``."""
    line_counts = materialise(
        lines.groupBy("customer_id", "item").agg(row_count().alias("lines"))
    )
    customer_totals = line_counts.groupBy("customer_id").agg(
        F.sum("lines").alias("all_lines")
    )
    share = col("lines") / col("all_lines")
    weight = least(col("lines") * model.line_weight, share * model.max_customer_weight)
    joined_df = lookup(line_counts, customer_totals, ["customer_id"], "inner")
    return joined_df.select(
        "customer_id", "item", share.alias("share"), weight.alias("weight")
    )


def recommend_items(
    lines: DataFrame,
    cutoff: date | None,
    size: int = 5,
    model: PreferenceModel = PreferenceModel(),
    page_items: int = 2_048,
) -> DataFrame:
    """Return the top ``size`` unpurchased items per customer, from typed lines up to ``cutoff``.

    ``page_items`` limits how many menu items a task holds in memory and doesn't affect the result.
    """
    train_df = _purchases(lines).filter(col("order_date") <= date_literal(cutoff))
    purchases = materialise(_weighted_purchases(model, train_df))
    if purchases.isEmpty():
        return purchases.select("customer_id", lit(1).alias("item_rank"), "item")
    item_probs, memberships = _fit(model, purchases)
    menu = item_probs.select(
        "item", array(*model.each("chance_#")).alias("chances"), lit(0).alias("menu")
    )
    menu = materialise(
        with_rank(
            menu, ["menu"], [-_round_probability(array_max("chances")), "item"], "place"
        )
    )
    purchases = lookup(purchases, menu.select("item", "place"), ["item"], "inner")
    memberships = memberships.select(
        "customer_id", array(*model.each("member_#")).alias("membership")
    )

    pending = memberships.withColumns(
        {"places": array().cast("array<long>"), "scores": array().cast("array<double>")}
    )
    completed: list[DataFrame] = []
    while not completed or not pending.isEmpty():
        first = 1 + len(completed) * page_items
        shortlists = _score_item_page(
            pending, purchases, menu, first, first + page_items - 1, size
        )
        completed.append(shortlists.filter("done"))
        pending = shortlists.filter("NOT done").join(memberships, "customer_id")
    top_items = union_all(completed).select(
        "customer_id", posexplode("places").alias("at", "place")
    )
    return lookup(top_items, menu, ["place"], "inner").selectExpr(
        "customer_id", "at + 1 AS item_rank", "item"
    )


def _round_probability(probability: Column) -> Column:
    """Round a probability to remove floating-point noise that depends on summation order."""
    return F.round(probability, 12)


def _score_item_page(
    customers: DataFrame,
    purchases: DataFrame,
    menu: DataFrame,
    first: int,
    last: int,
    size: int,
) -> DataFrame:
    """Score the items ranked ``first`` through ``last`` and update each customer's top-k."""
    on_page = col("place").between(first, last)
    page = np.array(
        [row.chances for row in menu.filter(on_page).orderBy("place").collect()]
    )
    remaining_items = menu.filter(col("place") > last)
    max_prob_exprs = (
        f"coalesce(max(chances[{component}]), -1)" for component in range(page.shape[1])
    )
    ceilings = np.array(remaining_items.selectExpr(*max_prob_exprs).first())
    grouped_purchases = purchases.filter(on_page).groupBy("customer_id")
    scoring_df = customers.join(
        grouped_purchases.agg(collect_list("place").alias("tried")),
        "customer_id",
        "left",
    )
    return materialise(
        scoring_df.mapInArrow(
            partial(_merge_shortlists, page, first, ceilings, size), _SHORTLIST_SCHEMA
        )
    )


def _merge_shortlists(
    page: np.ndarray,
    first: int,
    ceilings: np.ndarray,
    size: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Merge a page of items into each customer's top-k.

    ``ceilings`` holds each component's maximum item probability over the remaining pages.
    """
    for input_batch in batches:
        for start in range(0, len(input_batch), _CUSTOMERS_PER_BATCH):
            batch = input_batch.slice(start, _CUSTOMERS_PER_BATCH)
            row_indices = np.arange(len(batch))
            membership = (
                batch["membership"].flatten().to_numpy().reshape(len(batch), -1)
            )
            # Put the current top-k in the leading columns so ties go to the earlier menu position.
            scores = np.hstack(
                [np.full((len(batch), size), -1.0), (membership @ page.T).round(12)]
            )
            positions = np.tile(
                np.arange(first - size, first + len(page)), (len(batch), 1)
            )
            filled_mask = (
                np.arange(size) < batch["places"].value_lengths().to_numpy()[:, None]
            )
            scores[:, :size][filled_mask] = batch["scores"].flatten()
            positions[:, :size][filled_mask] = batch["places"].flatten()
            purchase_rows = np.repeat(
                row_indices, batch["tried"].value_lengths().fill_null(0)
            )
            scores[
                purchase_rows, batch["tried"].flatten().to_numpy() - first + size
            ] = -1

            top_positions = positions[:, :size].copy()
            top_scores = scores[:, :size].copy()
            for rank in range(size):
                best_idx = row_indices, scores.argmax(axis=1)
                top_positions[:, rank], top_scores[:, rank] = (
                    positions[best_idx],
                    scores[best_idx],
                )
                scores[best_idx] = -1
            valid_mask = top_scores >= 0
            offsets = np.append(0, valid_mask.sum(axis=1).cumsum())
            yield pa.record_batch(
                {
                    "customer_id": batch["customer_id"],
                    "places": pa.ListArray.from_arrays(
                        offsets, top_positions[valid_mask]
                    ),
                    "scores": pa.ListArray.from_arrays(offsets, top_scores[valid_mask]),
                    "done": top_scores[:, -1] >= (membership @ ceilings).round(12),
                }
            )


def backtest_recommendations(lines: DataFrame, days: int = HOLDOUT_DAYS) -> DataFrame:
    """Recommend items as of ``days`` before the latest ingest date and add ``ordered_later``."""
    cutoff = holdout.cutoff_before(lines, "ingest_dt", days)
    holdout_purchases = (
        _purchases(lines)
        .filter(col("order_date") > date_literal(cutoff))
        .select("customer_id", "item", lit(True).alias("ordered_later"))
        .distinct()
    )
    return (
        recommend_items(lines, cutoff)
        .join(holdout_purchases, ["customer_id", "item"], "left")
        .select(
            "customer_id",
            "item_rank",
            "item",
            all_not_null("ordered_later").alias("ordered_later"),
        )
    )


def recommendation_quality(backtest: DataFrame) -> holdout.Metrics:
    """Compute the fraction of recommendations later ordered, overall and at rank 1."""
    hit = col("ordered_later").cast("double")
    metrics = backtest.agg(
        avg(hit).alias("hit_rate"),
        avg(when(col("item_rank") == 1, hit)).alias("first_choice_hit_rate"),
    )
    return metrics.first().asDict()
