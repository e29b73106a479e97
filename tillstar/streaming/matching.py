"""Match sales to unknown customers with late-arriving customer records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillstar.operators.joins import join_dimension
from tillstar.operators.screening import valid_rows
from tillstar.schema import ARRIVAL_TIME_COLUMN, CUSTOMERS, SALES
from tillstar.sources.files import Location
from tillstar.sources.scratch import materialize
from tillstar.sources.star import StarSchema
from tillstar.sources.tables import Table, hash_partition_expr
from tillstar.streaming.live import StreamingTable


class SalesAwaitingCustomer(StreamingTable):
    """Sales whose customer is missing from the dimension, with the match status of each.

    A sale is 'ready' if the customer record arrived first, 'waited' if it arrived within `wait_hours`,
    and 'unmatched' otherwise. A stream-stream join would need a watermark and drop late rows, so
    first arrival times are stored in tables, hashed by customer into `buckets`, and each batch
    re-evaluates only the sales of the customers it contains. Matched and unmatched sales are
    separate partitions of one table, so a sale moves between them atomically.
    """

    def __init__(
        self,
        folder: Location,
        star: StarSchema,
        wait_hours: int = 720,
        buckets: int = 16,
    ):
        super().__init__(folder)
        self.star = star
        self.wait_hours = wait_hours
        records_schema = StructType.fromDDL("client_id bigint, first_record timestamp")
        bucket_expr = hash_partition_expr("client_id", buckets)
        self.records = Table(
            folder / "records", records_schema, ["client_id"], bucket_expr
        )
        status_schema = StructType.fromDDL(
            "sale_seen timestamp, customer_seen timestamp, status string"
        )
        self.sales = Table(
            folder / "sales",
            StructType([*SALES.schema[: len(SALES.key)], *status_schema]),
            SALES.key,
            f"concat(if(status = 'unmatched', 'unmatched-', 'matched-'), {bucket_expr})",
        )

    def prepare(self, sales_df: DataFrame, customers_df: DataFrame) -> DataFrame:
        sale_arrivals_df = valid_rows(sales_df, SALES, {}).select(
            *SALES.key, ARRIVAL_TIME_COLUMN
        )
        customer_arrivals_df = valid_rows(customers_df, CUSTOMERS, {}).select(
            "client_id", ARRIVAL_TIME_COLUMN
        )
        return sale_arrivals_df.unionByName(
            customer_arrivals_df, allowMissingColumns=True
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        first_seen_df = materialize(
            batch_df.groupBy(*SALES.key).agg(F.min(ARRIVAL_TIME_COLUMN).alias("seen"))
        )
        first_seen_df = materialize(
            join_dimension(
                first_seen_df,
                self.star.customers.select("client_id"),
                "client_id",
                "left_anti",
            )
        )
        sales_df = first_seen_df.filter("date_id IS NOT NULL").withColumnRenamed(
            "seen", "sale_seen"
        )
        customers_df = first_seen_df.filter("date_id IS NULL").selectExpr(
            "client_id", "seen AS first_record"
        )
        self.records.upsert_greatest(customers_df, ["-unix_micros(first_record)"])

        customer_ids_df = materialize(first_seen_df.select("client_id").distinct())
        candidate_partitions = self.sales.partitions_of(
            customer_ids_df.withColumn(
                "status", F.explode(F.lit(["ready", "unmatched"]))
            )
        )
        existing_df = join_dimension(
            self.sales.read(candidate_partitions),
            customer_ids_df,
            "client_id",
            "left_semi",
        )
        sale_arrivals_df = existing_df.select(sales_df.columns).unionByName(sales_df)
        customer_arrivals_df = self.records.read(
            self.records.partitions_of(customer_ids_df)
        )
        self.sales.upsert(
            self._settle(sale_arrivals_df, customer_arrivals_df),
            also_in=candidate_partitions,
        )

    def _settle(
        self, sale_arrivals_df: DataFrame, customer_arrivals_df: DataFrame
    ) -> DataFrame:
        first_seen_df = sale_arrivals_df.groupBy(*SALES.key).agg(
            F.min("sale_seen").alias("sale_seen")
        )
        is_on_time = (
            F.unix_micros("first_record") - F.unix_micros("sale_seen")
            <= self.wait_hours * 3600 * 10**6
        )
        status = F.expr("""
            CASE WHEN customer_seen IS NULL THEN 'unmatched'
                 WHEN customer_seen <= sale_seen THEN 'ready'
                 ELSE 'waited'
            END""")
        return (
            join_dimension(first_seen_df, customer_arrivals_df, "client_id", "left")
            .withColumn("customer_seen", F.when(is_on_time, F.col("first_record")))
            .withColumn("status", status)
        )

    def read(self) -> DataFrame:
        return self.sales.read()

    def unmatched(self) -> DataFrame:
        """Return only the sales that still have no matching customer."""
        return self.sales.read(
            [part for part in self.sales.partitions() if part.startswith("unmatched")]
        )
