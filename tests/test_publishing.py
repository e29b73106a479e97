"""Tests for report ordering, exports, query plans and the CLI."""

import csv
import re
from datetime import date
from decimal import Decimal

import duckdb
import pytest

from tests.odd_tables import (
    FEB,
    SALES_CSV_HEADER,
    JAN,
    MINIMAL_TABLES,
    make_arrival_time,
    create_df,
)
from tillstar import cli
from tillstar.plans.analysis.customers import export_audience
from tillstar.plans.quality.tables import count_repeated_keys
from tillstar.plans.reporting import kpis, reports
from tillstar.plans.reporting.publishing import (
    create_report_views,
    export_wide_sales,
    publish_reports,
    build_standard_reports,
)
from tillstar.schema import SALES, TABLES
from tillstar.sources.dataset import open_star_schema
from tillstar.sources.files import Location
from tillstar.sources.published import PublishedStarSchema
from tillstar.sources.star import Snapshot
from tillstar.streaming.live import feed_schema


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_reports_are_sorted_by_row_position(odd):
    for report in build_standard_reports(odd).values():
        positions = [row.row_pos for row in report.collect()]
        assert positions == list(range(1, len(positions) + 1))


@pytest.mark.parametrize(("threshold", "copies"), [("-1", 2), ("10m", 1), ("10m", 0)])
def test_published_reports_match_reports_from_unaggregated_sales(
    spark, settings, tmp_path, threshold, copies
):
    # In the calendar, January 1 is duplicated, January 4-7 have wrong month or year attributes, and January 8 is missing.
    labels = [(day, "January", 2021, 1) for day in (1, 1, 2, 3, None)]
    labels += [
        (4, "March", 2021, 1),
        (5, "January", 2020, 1),
        (6, "January", 2021, 2),
        (7, None, None, None),
    ]
    calendar = [(day and date(2021, 1, day), day, 1, *month) for day, *month in labels]
    sales = [
        (
            day and date(2021, 1, day),
            product,
            1,
            store,
            day if has_measures else None,
            Decimal(day or 9) if has_measures else None,
        )
        for day in (*range(1, 9), None)
        for product, store, has_measures in [
            ("007", "S1", True),
            ("7", "S2", False),
            (None, "S1", True),
            ("8", None, True),
        ]
    ]
    tables = MINIMAL_TABLES | {
        "dim_temps": calendar,
        "dim_produits": MINIMAL_TABLES["dim_produits"] * 2,
        "fact_ventes": sales * copies,
    }
    star = Snapshot(
        {spec: create_df(spark, tables[spec.extract], spec.schema) for spec in TABLES}
    )
    with settings({"spark.sql.autoBroadcastJoinThreshold": threshold}):
        version_dir = publish_reports(star, Location(spark, tmp_path / "reports"))
    for name, report in build_standard_reports(star).items():
        published_df = spark.read.parquet((version_dir / name).uri)
        assert (published_df.dtypes, published_df.collect()) == (
            report.dtypes,
            report.collect(),
        )


def test_report_prunes_columns_and_shuffles_sales_once(odd):
    plan = get_executed_plan(
        reports.top_product_months(odd.sales, odd.products, odd.calendar)
    )
    assert re.search(
        r"FileScan parquet \[date_id#\d+,produit_id#\d+,montant#\d+\]", plan
    )
    assert (
        "TakeOrderedAndProject" in plan and plan.count("Exchange hashpartitioning") == 1
    )


def test_reports_respect_broadcast_threshold(odd, settings):
    with settings({"spark.sql.autoBroadcastJoinThreshold": "10"}):
        assert not any(
            "Broadcast" in get_executed_plan(report)
            for report in build_standard_reports(odd).values()
        )


def test_monthly_top_products_applies_group_limit_before_shuffle(odd):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        get_executed_plan(kpis.monthly_top_products(odd.sales, odd.products)),
    )


def test_export_is_idempotent_and_readable_by_month_in_spark_and_duckdb(
    spark, tiny, tmp_path
):
    export_dir = tmp_path / "export"
    for _ in range(2):
        export_wide_sales(tiny, Location(spark, export_dir))
    assert sorted(
        row.date_id for row in spark.read.parquet(str(export_dir)).collect()
    ) == [JAN, FEB]
    assert duckdb.sql(
        f"SELECT date_id FROM '{export_dir}/**/*.parquet' ORDER BY 1"
    ).fetchall() == [(JAN,), (FEB,)]
    january_dir = export_dir / "month_start=2021-01-01"
    assert (
        spark.read.parquet(str(january_dir)).count()
        == len(duckdb.sql(f"FROM '{january_dir}/*.parquet'").fetchall())
        == 1
    )


def test_export_does_not_overwrite_unrelated_files(spark, tiny, tmp_path):
    (tmp_path / "thesis.txt").write_text("years of work")
    with pytest.raises(FileExistsError):
        export_wide_sales(tiny, Location(spark, tmp_path))


def test_failed_publish_keeps_previous_version_and_empty_publish_keeps_schema(
    spark, tiny, tmp_path
):
    def with_filtered_sales(condition: str) -> Snapshot:
        return Snapshot(
            {spec: tiny.read(spec) for spec in TABLES}
            | {SALES: tiny.sales.filter(condition)}
        )

    published = PublishedStarSchema(Location(spark, tmp_path / "tables"))
    published.replace_with(tiny)
    with pytest.raises(Exception, match="broken"):
        published.replace_with(with_filtered_sales("raise_error('broken') IS NULL"))
    create_report_views(open_star_schema(spark, tmp_path / "tables"))
    assert spark.sql(
        "SELECT region, chiffre_affaires FROM revenue_by_region"
    ).collect() == [("Sud", 4), ("Nord", 1.5)]
    published.replace_with(with_filtered_sales("false"))
    assert published.sales.schema == SALES.schema and published.sales.isEmpty()


def test_export_audience_writes_csv_with_header(spark, tiny, tmp_path):
    export_audience(tiny.customers, Location(spark, tmp_path / "list"))
    files = (tmp_path / "list").glob("*.csv")
    rows = [
        row for file in files for row in csv.DictReader(file.read_text().splitlines())
    ]
    assert sorted(row["nom"] for row in rows) == ["Ann", "Ben"]


def test_audit_detects_duplicate_key(tiny):
    star_with_duplicate = Snapshot(
        {spec: tiny.read(spec) for spec in TABLES}
        | {SALES: tiny.sales.union(tiny.sales.limit(1))}
    )
    assert count_repeated_keys(star_with_duplicate) == {"fact_ventes": 1}


def test_cli_end_to_end_from_csv_to_reports(spark, tmp_path, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda cores: spark)
    feeds = {
        "temps": "date_id,jour,semaine,mois,annee\n2021-01-05,5,1,January,2021\n",
        "produits": "produit_id,designation,categorie,prix_ht,fournisseur\n7,Thé,Épicerie,2.5,Ada\n",
        "clients": "client_id,nom,age,ville,categorie_client\n1,Ann,24,Pau,vip\n",
        "magasins": "magasin_id,ville,region,surface_m2\nS1,Pau,Sud,100\n",
        "ventes": f"{SALES_CSV_HEADER}\n2021-01-05,7,1,S1,2,4.5\n2021-01-05,7,2,S1,1,9\n",
    }
    for feed, text in feeds.items():
        (tmp_path / f"{feed}.csv").write_text(text)
    warehouse = str(tmp_path / "warehouse")

    cli.main(["init", warehouse, "--by-month"])
    cli.main(
        ["load", warehouse, *[f"--{feed}={tmp_path / feed}.csv" for feed in feeds]]
    )
    cli.main(["publish", warehouse, str(tmp_path / "out"), "--tables"])
    cli.main(
        [
            "run",
            "revenue_by_region",
            str(tmp_path / "out" / "tables"),
            "--output",
            str(tmp_path / "regions"),
        ]
    )
    cli.main(
        [
            "sql",
            warehouse,
            "SELECT sum(quantite * prix_ht) FROM ventes JOIN produits USING (produit_id)",
        ]
    )

    assert "5.0000" in capsys.readouterr().out
    assert len(list((tmp_path / "out" / "reports").glob("*/*/_SUCCESS"))) == 7
    assert spark.read.parquet(str(tmp_path / "regions")).collect() == [
        (1, "Sud", Decimal("4.50"))
    ]
    with pytest.raises(SystemExit):
        cli.main(["run", "no_such_job", warehouse])


@pytest.mark.parametrize(
    "command", ["load-strict", "load-resumable", "load-files", "stream"]
)
def test_cli_alternative_load_commands(
    spark, warehouse, tmp_path, monkeypatch, command
):
    monkeypatch.setattr(cli, "build_session", lambda cores: spark)
    inbox = str(tmp_path / "inbox")
    sale_df = create_df(
        spark,
        [("2021-03-05", "7", "1", "S1", "1", "2", 1, make_arrival_time(0))],
        feed_schema(SALES),
    )
    sale_df.write.save(inbox, "parquet" if command == "stream" else "csv", header=True)
    cli.main([command, warehouse.root.uri, inbox])
    assert warehouse.sales.count() == 3


def test_cli_retract_and_reconcile(spark, warehouse, tiny_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda cores: spark)
    for customer_id in (1, 2):
        (tmp_path / "sales.csv").write_text(
            f"{SALES_CSV_HEADER}\n2021-03-05,7,{customer_id},S1,1,2\n"
        )
        cli.main(["load", warehouse.root.uri, f"--ventes={tmp_path / 'sales.csv'}"])
    cli.main(["retract", warehouse.root.uri, tiny_dir, "1"])
    cli.main(["reconcile", warehouse.root.uri, tiny_dir, str(tmp_path / "findings")])
    assert [
        row.client_id for row in warehouse.sales.filter("month(date_id) = 3").collect()
    ] == [2]
    assert spark.read.parquet(str(tmp_path / "findings" / "mismatches")).isEmpty()
