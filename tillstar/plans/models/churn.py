"""Customer churn prediction."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.operators.rollups import latest_day
from tillstar.sources.scratch import materialize

# The visit rate is a customer's purchase days divided by their active period. The denominator is
# smoothed so that a single purchase day gives a finite rate.
_VISIT_RATE = "days / (tenure - recency_days + 90)"
_FEATURES = {
    "absence": "log1p(recency_days)",
    "pace": f"ln({_VISIT_RATE})",
    "missed_visits": f"log1p(recency_days * {_VISIT_RATE})",
    "recent": "log1p(days_in_horizon)",
    "fairly_recent": "log1p(days_in_two_horizons)",
}


def churn_risk(
    sales: DataFrame, horizon_days: int = 180, holdout_days: int = 0
) -> DataFrame:
    """Estimate each customer's `risk` of making no purchase in the `horizon_days` after the cutoff.

    The cutoff is `holdout_days` before the latest sale date. A logistic regression is trained on
    features as of one horizon before the cutoff and outcomes up to it. Later sales only populate
    the evaluation label `churned`: whether the customer made no purchase in the following horizon.
    """
    purchase_days = sales.select("client_id", "date_id").distinct()
    purchase_days = purchase_days.select(
        "client_id",
        (F.datediff(latest_day(sales), "date_id") - holdout_days).alias("ago"),
    )
    snapshots = _with_features(
        materialize(_build_customer_snapshots(purchase_days, horizon_days))
    )
    train_df = snapshots.filter("in_the_past").withColumn(
        "label", F.expr("double(NOT returned)")
    )
    scoring_df = snapshots.filter("NOT in_the_past")

    if train_df.select("label").distinct().count() == 2:
        model = LogisticRegression(regParam=0.001, tol=1e-7).fit(train_df)
        scoring_df = model.transform(scoring_df).withColumn(
            "risk", vector_to_array(F.col("probability"))[1]
        )
    else:
        # Too little history to observe both classes: fall back to a score that rises with inactivity.
        scoring_df = scoring_df.withColumn(
            "risk", F.expr(f"recency_days / (recency_days + {horizon_days})")
        )
    return scoring_df.selectExpr(
        "client_id", "recency_days", "NOT returned AS churned", "round(risk, 6) AS risk"
    )


def _build_customer_snapshots(purchase_days: DataFrame, horizon_days: int) -> DataFrame:
    """Aggregate each customer's history as of the cutoff and as of one horizon before it."""
    return (
        purchase_days.selectExpr(
            "client_id", "ago", "explode(array(false, true)) AS in_the_past"
        )
        .withColumn("ago", F.expr(f"ago - if(in_the_past, {horizon_days}, 0)"))
        .groupBy("client_id", "in_the_past")
        .agg(
            F.expr("min(ago) FILTER (WHERE ago >= 0) AS recency_days"),
            F.expr("max(ago) AS tenure"),
            F.expr("count_if(ago >= 0) AS days"),
            F.expr(f"count_if(ago >= 0 AND ago < {horizon_days}) AS days_in_horizon"),
            F.expr(
                f"count_if(ago >= 0 AND ago < {2 * horizon_days}) AS days_in_two_horizons"
            ),
            F.expr(f"any(ago < 0 AND ago >= {-horizon_days}) AS returned"),
        )
        .filter("days > 0")
    )


def _with_features(snapshots: DataFrame) -> DataFrame:
    features_df = snapshots.withColumns(
        {name: F.expr(formula) for name, formula in _FEATURES.items()}
    )
    return VectorAssembler(inputCols=list(_FEATURES), outputCol="features").transform(
        features_df
    )
