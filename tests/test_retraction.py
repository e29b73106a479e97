"""Tests that retracting a lot scans only that lot's dates for other versions of its sales."""

from collections import Counter
from datetime import date
from decimal import Decimal

import pytest

from tests.odd_tables import FEB, JAN, MAR, MINIMAL_TABLES, create_df
from tests.test_shuffles import traffic
from tillstar import Warehouse
from tillstar.plans.loading.archive import retract_lot
from tillstar.schema import SALES
from tillstar.sources.scratch import materialize
from tillstar.sources.tables import BY_DAY, BY_MONTH


def store_and_archive_sales(
    warehouse: Warehouse, sales_by_lot: dict[int, list[tuple]]
) -> None:
    """Upsert and archive already validated sales."""
    rows = [(*sale, lot) for lot, sales in sales_by_lot.items() for sale in sales]
    accepted_df = create_df(warehouse.spark, rows, SALES.schema.add("lot", "integer"))
    warehouse.table(SALES).upsert(accepted_df, latest_by="lot")
    warehouse.audit(SALES).archive("run", accepted_df, sales_by_lot)


def test_retraction_does_not_scan_opening_sales_for_other_dates(spark, tiny, tmp_path):
    february_df = (
        tiny.sales.filter("client_id = 2")
        .drop("client_id")
        .crossJoin(spark.range(10_000).toDF("client_id"))
    )
    warehouse = Warehouse(spark, tmp_path / "warehouse")
    warehouse.table(SALES).create(
        tiny.sales.filter("client_id = 1").unionByName(february_df)
    )
    opening_df = warehouse.sales
    store_and_archive_sales(
        warehouse, {1: [(day, "007", 1, "S1", 9, Decimal(9)) for day in (JAN, MAR)]}
    )
    with traffic(spark) as metrics:
        actions_df = retract_lot(warehouse, SALES, opening_df, 1)
    assert dict(actions_df.select("date_id", "action").collect()) == {
        JAN: "restored",
        MAR: "deleted",
    }
    assert (
        Counter(warehouse.sales.collect()) == Counter(opening_df.collect())
        and 0 < metrics["read"] < 100
    )


@pytest.mark.parametrize("partitioning", [BY_DAY, BY_MONTH])
def test_retraction_handles_nulls_duplicates_ancient_dates_and_empty_lots(
    spark, tmp_path, partitioning
):
    ancient_date = date(21, 3, 4)
    unaffected_rows = [
        (None, "7", 1, "S1", 1, None),
        (FEB, None, 1, "S1", 1, None),
        *MINIMAL_TABLES["fact_ventes"][:1] * 2,
    ]
    stored_rows = [
        (FEB, "7", 2, "S2", None, None),
        (ancient_date, "7", 2, "S2", 3, Decimal(3)),
        *unaffected_rows,
    ]
    opening_df = materialize(create_df(spark, stored_rows, SALES.schema))
    warehouse = Warehouse(spark, tmp_path / "warehouse", partitioning)
    warehouse.table(SALES).create(opening_df)
    later_sale = (MAR, "7", 2, "S2", 5, Decimal(5))
    store_and_archive_sales(
        warehouse,
        {
            1: [],
            2: [(day, "7", 2, "S2", 9, Decimal(9)) for day in (ancient_date, FEB, MAR)],
            3: [later_sale],
        },
    )

    assert retract_lot(warehouse, SALES, opening_df, 1).isEmpty()
    actions_df = retract_lot(warehouse, SALES, opening_df, 2).select(
        "date_id", "action", "source_lot"
    )
    assert sorted(actions_df.collect()) == [
        (ancient_date, "restored", None),
        (FEB, "restored", None),
        (MAR, "kept", 3),
    ]
    assert Counter(map(tuple, warehouse.sales.collect())) == Counter(
        [*stored_rows, later_sale]
    )
