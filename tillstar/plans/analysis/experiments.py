"""A/B test analysis of past campaigns against their randomized control groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstar.functions.measures import MONEY_TYPE, row_count


def campaign_results(mailings: DataFrame, offers: DataFrame) -> DataFrame:
    """Compute the `lift` in mean spend over the control group, its standard error and cost per campaign and offer.

    Sums stay exact until the final division, to avoid catastrophic cancellation when amounts share a large offset.
    """
    group_stats = (
        mailings.filter("depense IS NOT NULL")
        .withColumn("cents", F.expr("CAST(depense * 100 AS decimal(12, 0))"))
        .groupBy("campagne_id", "offre_id")
        .agg(
            row_count("n"),
            F.expr("sum(cents) AS total"),
            F.expr("sum(cents * cents) AS squares"),
        )
        .withColumn(
            "doubt",
            F.expr(
                "try_divide(double(n * squares - total * total), 1e4 * n * n * (n - 1))"
            ),
        )
    )
    control = F.expr("max(if(offre_id IS NULL, struct(n, total, doubt), NULL))").over(
        Window.partitionBy("campagne_id")
    )
    return (
        group_stats.withColumn("control", control)
        .filter("offre_id IS NOT NULL")
        .join(offers.select("offre_id", "cout"), "offre_id", "left")
        .withColumn(
            "lift",
            F.expr(
                "double(total * control.n - control.total * n) / (100D * n * control.n)"
            ),
        )
        .selectExpr(
            "campagne_id",
            "offre_id",
            "n AS recipients",
            "zeroifnull(control.n) AS controls",
            "lift",
            "sqrt(doubt + control.doubt) AS std_error",
            "lift * n AS extra_revenue",
            f"CAST(n * cout AS {MONEY_TYPE}) AS cost",
        )
    )
