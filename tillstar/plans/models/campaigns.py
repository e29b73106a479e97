"""Assign offers and weekdays to customers to maximize incremental spend under a fixed budget.

Past campaigns randomized their offers and kept a control group, so each offer's uplift can be
estimated from them: a ridge regression of spend on customer features and their interactions with the
offer, its type and its weekday. Regularization shrinks rare combinations toward the overall effect.
Choosing one offer per customer under a budget is a multiple-choice knapsack. It is solved greedily
along each customer's efficient frontier, which is optimal to within one customer's offer.
"""

from __future__ import annotations

from pyspark.ml.feature import CountVectorizer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.functions.measures import MONEY_TYPE, row_count
from tillstar.operators.joins import join_dimension
from tillstar.operators.ranking import running_totals
from tillstar.operators.rollups import latest_day
from tillstar.schema import CUSTOMER_CATEGORIES
from tillstar.sources.scratch import materialize

# Prior strengths, in mailings, that shrink feature effects and per-customer effects toward zero.
_EFFECT_PRIOR = 150
_CUSTOMER_PRIOR = 5

# Bucket boundaries for the numeric features.
_BUCKET_BOUNDS = {
    "age": [25, 35, 45, 55, 65],
    "away_days": [30, 90, 180, 365],
    "visits": [4, 12, 36],
}


def plan_campaign(
    sales: DataFrame,
    customers: DataFrame,
    mailings: DataFrame,
    offers: DataFrame,
    budget: float | None = None,
    budget_per_customer: float = 0.75,
) -> DataFrame:
    """Return each row of `customers` with its assigned offer and weekday, if any, expected uplift and cost.

    `sales` should predate the past campaigns, because it supplies their pre-treatment customer
    features. An offer is only assigned if its expected uplift exceeds its cost.
    """
    if budget is None:
        budget = budget_per_customer * customers.count()
    gains = expected_gains(
        materialize(_build_customer_features(sales, customers, mailings)),
        mailings,
        offers,
    )
    candidates = gains.join(customers, "client_id", "left_semi").selectExpr(
        "client_id",
        "offre_id",
        f"CAST(gain AS {MONEY_TYPE}) AS gain",
        f"CAST(greatest(cout, 0) AS {MONEY_TYPE}) AS cost",
    )
    allocated = join_dimension(
        materialize(_allocate_offers(candidates.filter("gain > cost"), budget)),
        offers,
        "offre_id",
    )
    return (
        customers.select("client_id")
        .join(allocated, "client_id", "left")
        .selectExpr(
            "client_id",
            "offre_id",
            "offre",
            "moment",
            f"CAST(zeroifnull(gain) AS {MONEY_TYPE}) AS expected_extra_spend",
            f"CAST(zeroifnull(cost) AS {MONEY_TYPE}) AS expected_cost",
        )
    )


def expected_gains(
    customer_features: DataFrame, mailings: DataFrame, offers: DataFrame
) -> DataFrame:
    """Estimate `gain`, the spend uplift over no offer, per customer and offer. It is 0 without past mailings."""
    all_offers = offers.select(F.collect_list(F.struct("*"))).scalar()
    candidates = customer_features.withColumn("menu", all_offers).select(
        "client_id", "traits", F.inline("menu")
    )
    train_df = materialize(
        join_dimension(
            materialize(_residual_spend(mailings)), offers, "offre_id", "left"
        )
        .join(customer_features, "client_id")
        .select("label", F.concat("traits", _offer_interaction_terms()).alias("terms"))
    )
    train_size, label_stddev = train_df.agg(F.count("*"), F.stddev_pop("label")).first()
    if not label_stddev:
        return candidates.withColumn("gain", F.lit(0.0))
    vectorizer = CountVectorizer(inputCol="terms", outputCol="features").fit(train_df)
    # Spark divides the penalty by the standard deviation of the label.
    penalty = _EFFECT_PRIOR / train_size * label_stddev
    ridge = LinearRegression(
        regParam=penalty,
        standardization=False,
        fitIntercept=False,
        predictionCol="gain",
    )
    return ridge.fit(vectorizer.transform(train_df)).transform(
        vectorizer.transform(candidates.withColumn("terms", _offer_interaction_terms()))
    )


def _build_customer_features(
    sales: DataFrame, customers: DataFrame, mailings: DataFrame
) -> DataFrame:
    """Build categorical `traits` such as 'age:2' for every known or mailed customer. Nulls get their own bucket."""
    purchase_days = sales.select("client_id", "date_id").distinct()
    visit_stats = purchase_days.groupBy("client_id").agg(
        row_count("visits"), F.max("date_id").alias("last_visit")
    )
    buckets = (
        F.concat_ws(
            ":",
            F.lit(name),
            sum((F.col(name) >= bound).cast("int") for bound in bounds),
        )
        for name, bounds in _BUCKET_BOUNDS.items()
    )
    raw_category = F.col("categorie_client")
    category = F.when(raw_category.isin(*CUSTOMER_CATEGORIES), raw_category).otherwise(
        "other"
    )
    return (
        customers.join(mailings.select("client_id").distinct(), "client_id", "full")
        .join(
            visit_stats.withColumn(
                "away_days", F.datediff(latest_day(sales), "last_visit")
            ),
            "client_id",
            "left",
        )
        .select(
            "client_id", F.array(F.lit("anyone"), category, *buckets).alias("traits")
        )
    )


def _offer_interaction_terms() -> Column:
    """Cross each customer feature with the offer ID, type and weekday. Empty for the control group."""
    offer_columns = ("offre_id", "offre", "moment")
    interactions = (
        f"transform(traits, t -> concat_ws('|', '{name}', {name}, t))"
        for name in offer_columns
    )
    return F.expr(f"if(offre_id IS NULL, array(), concat({', '.join(interactions)}))")


def _residual_spend(mailings: DataFrame) -> DataFrame:
    """Set `label` to spend minus the customer's shrunk leave-one-out mean, reducing noise without biasing uplift."""
    observed = mailings.filter("depense IS NOT NULL").withColumn(
        "spend", F.col("depense").cast("double")
    )
    window = Window.partitionBy("client_id")
    baseline = (F.sum("spend").over(window) - F.col("spend")) / (
        F.count("*").over(window) - 1 + _CUSTOMER_PRIOR
    )
    return observed.select(
        "client_id", "offre_id", (F.col("spend") - baseline).alias("label")
    )


def _allocate_offers(candidates: DataFrame, budget: float) -> DataFrame:
    """Select at most one offer per customer within the budget. Collected arrays are bounded by the offer count."""

    def slopes_to(predicate: str) -> Column:
        return F.expr(
            f"transform(filter(offers, o -> {predicate}), o -> double(gain - o.gain) / double(cost - o.cost))"
        )

    frontier = materialize(
        candidates.groupBy("client_id")
        .agg(F.expr("collect_list(struct(cost, gain, offre_id)) AS offers"))
        .selectExpr("client_id", "offers", "inline(offers)")
        .filter(
            "NOT exists(offers, other -> other.cost = cost AND other > struct(cost, gain, offre_id))"
        )
        .withColumn("from_cheaper", F.array_min(slopes_to("o.cost < cost")))
        .withColumn("to_dearer", F.array_max(slopes_to("o.cost > cost")))
        .withColumn(
            "payoff",
            F.expr("least(from_cheaper, double(gain) / greatest(double(cost), 1e-9))"),
        )
        .filter("payoff > greatest(to_dearer, 0)")
        .select("client_id", "offre_id", "gain", "cost", "payoff")
    )
    marginal_cost = F.col("cost") - F.lag("cost", default=0).over(
        Window.partitionBy("client_id").orderBy("cost")
    )
    ranked = running_totals(
        frontier.withColumn("upgrade", marginal_cost),
        [F.desc("payoff"), "client_id"],
        ["upgrade"],
    )
    return (
        ranked.filter(F.expr("upgrade_before + upgrade") <= budget)
        .groupBy("client_id")
        .agg(F.expr("max(struct(cost, gain, offre_id)) AS offer"))
        .select("client_id", "offer.*")
    )
