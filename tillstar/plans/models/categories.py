"""Customer category classification from purchase behaviour."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.functions.measures import money_sum, row_count, unit_sum
from tillstar.schema import CUSTOMER_CATEGORIES, VISIT_KEY
from tillstar.sources.scratch import materialize

# Aggregates over a customer's visits. Each is finite even if all their measures are null.
_FEATURES = {
    "visits": "ln(count(*))",
    "pace": "ln(count(*) / (datediff(max(date_id), min(date_id)) + 90))",
    "basket_size": "ln(avg(sales_rows))",
    "units_per_row": "log1p(greatest(try_divide(sum(units), sum(counted_rows)), 0))",
    "unit_price": "log1p(greatest(try_divide(double(sum(revenue)), sum(units)), 0))",
    "weekend_share": "avg(int(weekday(date_id) >= 5))",
}


def predict_categories(
    sales: DataFrame, customers: DataFrame, holdout_modulus: int = 5
) -> DataFrame:
    """Return a `predicted_category` for every known customer with sales, whether labelled or not.

    Customers whose ID is a multiple of `holdout_modulus` are flagged `held_out` and reserved for
    evaluation. Class weights are balanced so that minority categories are also predicted.
    """
    features_df = _build_behaviour_features(sales).join(
        customers.select("client_id", "categorie_client"), "client_id"
    )
    features_df = materialize(features_df).withColumn(
        "held_out", F.col("client_id") % holdout_modulus == 0
    )
    scoring_df = VectorAssembler(
        inputCols=list(_FEATURES), outputCol="features"
    ).transform(features_df)
    train_df = scoring_df.filter(
        ~F.col("held_out") & F.col("categorie_client").isin(*CUSTOMER_CATEGORIES)
    )
    class_counts = dict(sorted(train_df.groupBy("categorie_client").count().collect()))

    if len(class_counts) > 1:
        class_names = F.lit(list(class_counts))
        label = (F.array_position(class_names, F.col("categorie_client")) - 1).cast(
            "int"
        )
        train_df = train_df.withColumns(
            {"label": label, "weight": 1 / F.lit(list(class_counts.values()))[label]}
        )
        scoring_df = (
            LogisticRegression(regParam=0.01, weightCol="weight")
            .fit(train_df)
            .transform(scoring_df)
        )
        predicted = class_names[F.col("prediction").cast("int")]
    else:
        predicted = F.lit(next(iter(class_counts), "Particulier"))
    return scoring_df.select(
        "client_id",
        "categorie_client",
        "held_out",
        predicted.alias("predicted_category"),
    )


def _build_behaviour_features(sales: DataFrame) -> DataFrame:
    return (
        sales.groupBy(*VISIT_KEY)
        .agg(
            row_count(),
            F.count("quantite").alias("counted_rows"),
            unit_sum(),
            money_sum(),
        )
        .groupBy("client_id")
        .agg(*[F.expr(f"{formula} AS {name}") for name, formula in _FEATURES.items()])
    )
