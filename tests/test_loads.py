"""Tests that loads write the expected output and leave other data unchanged. The invalid rows are synthetic."""

import csv
import json
import re
from collections import Counter
from decimal import Decimal
from itertools import cycle, product
from pathlib import Path

import pytest

from tests.odd_tables import (
    FEB,
    SALES_CSV_HEADER,
    JAN,
    MAR,
    MINIMAL_TABLES,
    make_arrival_time,
    create_df,
)
from tillstar import CUSTOMERS, PRODUCTS, SALES, Warehouse, cli
from tillstar.operators.screening import MissingColumnsError, validate_rows, valid_rows
from tillstar.plans.loading import orphans
from tillstar.plans.loading.archive import get_active_lots, reconcile_sales, retract_lot
from tillstar.plans.loading.backlog import load_files, read_files
from tillstar.plans.loading.history import update_history
from tillstar.plans.loading.load import load
from tillstar.plans.loading.resumable import ResumableLoad
from tillstar.plans.loading.strict import load_strict
from tillstar.plans.loading.summary import MonthlySummary
from tillstar.sources.audit import AuditTrail
from tillstar.sources.files import Location
from tillstar.streaming.live import feed_schema

FEED_ROWS = [
    ("2021-01-05", "007", "1", "S1", "5", "9", 1),
    ("2021-03-05", "7", "2", "S1", "1", "1", 1),
    ("2021-03-05", " 7", "2.0", "S1", "1", "1", 1),
    ("2021-03-05", "8", "3", "S1", "1", "1", 2),
    ("2021-01-05 10:00:00", "007", "1", "S1", "2.5", "1.005", 3),
    ("2021-03-05", "7", "1", "S2", "1", "0", 3),
]
EXPECTED_LOADED_ROWS = [
    (JAN, "007", 1, "S1", 3, Decimal("1.01")),
    (FEB, "7", 2, "S2", None, Decimal("1.50")),
    (MAR, "7", 1, "S2", 1, Decimal(0)),
]


def create_feed_df(spark, rows, spec=SALES):
    return create_df(
        spark, [(*row, make_arrival_time(0)) for row in rows], feed_schema(spec)
    )


def collect_sorted_rows(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()))


def read_csv_rows(folder: Location) -> list[dict]:
    """Read all CSV files under a folder recursively, using Python's standard CSV reader."""
    files = sorted(Path(folder.uri).rglob("*.csv"))
    return [
        row
        for file in files
        for row in csv.DictReader(file.read_text().splitlines(keepends=True))
    ]


def test_load_accounts_for_every_row_and_is_idempotent(spark, warehouse):
    audit = warehouse.audit(SALES)
    report = load(warehouse, SALES, create_feed_df(spark, FEED_ROWS))
    assert report.lots == [(1, 3, 2, 1), (2, 1, 1, 0), (3, 2, 0, 2)]
    assert collect_sorted_rows(warehouse.sales) == EXPECTED_LOADED_ROWS

    assert audit.rejected(report.run).names() == ["lot=1", "lot=2"]
    rejects = sorted(
        (row["produit_id"], row["reasons"])
        for row in read_csv_rows(audit.rejected(report.run))
    )
    assert rejects == [
        (" 7", "duplicate"),
        ("7", "duplicate"),
        ("8", "unknown:client_id,unknown:produit_id"),
    ]
    assert sorted(
        row["montant"] for row in read_csv_rows(audit.processed(report.run))
    ) == ["0.00", "1.01", "9.00"]
    assert (
        audit.processed(report.run) / "lot=2" / "part-empty.csv"
    ).read_text() == f"{SALES_CSV_HEADER},recu_le\n"

    rerun_report = load(warehouse, SALES, create_feed_df(spark, FEED_ROWS[::-1]))
    assert collect_sorted_rows(warehouse.sales) == EXPECTED_LOADED_ROWS
    assert (
        (audit.folder / "processed").names()
        == (audit.folder / "rejected").names()
        == [report.run, rerun_report.run]
    )


def test_rejected_and_archived_rows_round_trip(spark, tmp_path):
    tokens = [
        "",
        '"',
        ",",
        "\r",
        "\n",
        "\\",
        " ",
        "\t",
        "#",
        "\0",
        "\ufeff",
        "\uffff",
        "😀",
        "a",
    ]
    texts = ["".join(parts) for parts in product(tokens, repeat=3)]
    audit = AuditTrail(Location(spark, tmp_path), SALES)

    audit.quarantine(
        "run",
        validate_rows(
            create_feed_df(spark, [(*[text] * 6, 1) for text in texts]), SALES
        ),
    )
    rejects = audit.read_rejected().select(SALES.columns).collect()
    assert Counter(map(tuple, rejects)) == Counter(
        (text or None,) * 6 for text in texts
    )

    dates = cycle(["0001-01-01", "1582-10-10", "9999-12-31"])
    valid_df = valid_rows(
        create_feed_df(
            spark, [(next(dates), text, "1", "S", "1", "1e-2", 1) for text in texts]
        ),
        SALES,
        {},
    )
    audit.archive("run", valid_df)
    assert collect_sorted_rows(audit.read_processed()) == collect_sorted_rows(
        valid_df.select("lot", *SALES.columns)
    )


def test_bulk_load_matches_loading_lots_sequentially(spark, odd):
    bulk_warehouse, sequential_warehouse = (
        Warehouse.scratch_copy(spark, odd, (CUSTOMERS,)) for _ in range(2)
    )
    feed_df = odd.feed(CUSTOMERS)
    for lot_counts in load(bulk_warehouse, CUSTOMERS, feed_df).lots:
        assert load(
            sequential_warehouse,
            CUSTOMERS,
            feed_df.filter(feed_df.lot == lot_counts.lot),
        ).lots == [lot_counts]
    assert collect_sorted_rows(bulk_warehouse.customers) == collect_sorted_rows(
        sequential_warehouse.customers
    )


def test_load_accepts_csv_with_reordered_columns(warehouse, tmp_path):
    lines = [
        "\ufeffnom,client_id,age,ville,categorie_client,n° de.carte",
        '"Eve, ""la grande""",3,25.9,NA,entreprise,12',
        "Ann,1,30,,vip,",
        "Short,4,30,Pau,VIP",
        "Long,5,30,Pau,VIP,1,2",
    ]
    (tmp_path / "people.csv").write_bytes("\r\n".join(lines).encode())
    report = load(warehouse, CUSTOMERS, tmp_path / "people.csv")
    assert report.lots == [(1, 4, 2, 2)]
    assert collect_sorted_rows(warehouse.customers) == [
        (1, "Ann", 30, None, "VIP"),
        MINIMAL_TABLES["dim_clients"][1],
        (3, 'Eve, "la grande"', 25, None, "Entreprise"),
    ]
    audit = warehouse.audit(CUSTOMERS)
    rejects = {
        row["malformed_line"]: row["reasons"]
        for row in read_csv_rows(audit.rejected(report.run))
    }
    assert rejects == dict.fromkeys(lines[3:], "malformed")
    assert {
        row["n° de.carte"] for row in read_csv_rows(audit.processed(report.run))
    } == {"12", ""}


def test_quarantine_folder_can_be_reloaded_unmodified(spark, warehouse, tmp_path):
    (tmp_path / "sales.csv").write_text(
        f"{SALES_CSV_HEADER},lot\n2021-03-05,7,3,S1,1,1,4\n2021-03-05,7,3,S2,0,1,5\n"
    )
    quarantine_dir = warehouse.audit(SALES).rejected(
        load(warehouse, SALES, tmp_path / "sales.csv").run
    )
    load(
        warehouse,
        CUSTOMERS,
        create_feed_df(spark, [("3", "Eve", "30", "Pau", "VIP", 1)], CUSTOMERS),
    )
    assert load(warehouse, SALES, quarantine_dir.uri).lots == [
        (4, 1, 0, 1),
        (5, 1, 1, 0),
    ]


def test_load_fails_when_column_order_differs_between_files(warehouse, tmp_path):
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / "a.csv").write_text(
        f"{SALES_CSV_HEADER}\n2021-03-05,7,1,S1,1,20\n"
    )
    swapped_header = SALES_CSV_HEADER.replace("quantite,montant", "montant,quantite")
    (tmp_path / "inbox" / "b.csv").write_text(
        f"{swapped_header}\n2021-03-05,7,2,S1,20,1\n"
    )
    with pytest.raises(Exception, match="CSV header does not conform"):
        load(warehouse, SALES, tmp_path / "inbox")
    assert collect_sorted_rows(warehouse.sales) == MINIMAL_TABLES["fact_ventes"]


def test_load_writes_nothing_when_required_columns_are_missing(warehouse, tmp_path):
    (tmp_path / "sales.csv").write_text(
        "date_id,produit_id,client_id,magasin_id\n2021-01-05,7,1,S1\n"
    )
    with pytest.raises(MissingColumnsError, match="quantite, montant"):
        load(warehouse, SALES, tmp_path / "sales.csv")
    assert not warehouse.audit(SALES).folder.exists()


@pytest.mark.parametrize("way", ["resumable", "summary", "command line"])
def test_files_without_lot_column_are_loaded_exactly_once(
    spark, warehouse, tmp_path, monkeypatch, way
):
    monkeypatch.setattr(cli, "build_session", lambda cores: spark)
    run_load = {
        "resumable": ResumableLoad(warehouse, SALES).run,
        "summary": MonthlySummary(warehouse).apply,
        "command line": lambda path: cli.main(
            ["load-resumable", warehouse.root.uri, str(path)]
        ),
    }[way]
    (tmp_path / "a.csv").write_text(
        f"{SALES_CSV_HEADER}\n2021-01-05,007,1,S1,9,9\n2021-03-05,7,1,S2,1,0\n"
    )
    (tmp_path / "b.csv").write_text(f"{SALES_CSV_HEADER}\n2021-01-05,007,1,S1,3,1.01\n")
    for name in "aba":
        run_load(tmp_path / f"{name}.csv")
    assert collect_sorted_rows(warehouse.sales) == EXPECTED_LOADED_ROWS
    assert sorted(
        row.lot for row in warehouse.audit(SALES).read_processed().collect()
    ) == [1, 1, 2]


def test_strict_load_rejects_entire_lot_without_archiving_it(spark, warehouse):
    outcomes_df = load_strict(
        warehouse, SALES, create_feed_df(spark, FEED_ROWS[:4] + FEED_ROWS[5:])
    )
    assert collect_sorted_rows(outcomes_df.select("lot", "outcome")) == [
        (1, "repeated_key"),
        (2, "loaded"),
        (3, "loaded"),
    ]
    assert collect_sorted_rows(warehouse.sales) == [
        *MINIMAL_TABLES["fact_ventes"],
        EXPECTED_LOADED_ROWS[2],
    ]
    processed_dir = warehouse.audit(SALES).folder / "processed"
    assert [(processed_dir / run).names() for run in processed_dir.names()] == [
        ["lot=2", "lot=3"]
    ]


def test_strict_customer_load_skips_unknown_categories_but_fails_on_negative_age(
    spark, warehouse
):
    rows = [
        ("3", "Eve", "30", "Pau", "VIP", 1),
        ("4", "Max", "-1", "Pau", "Gold", 1),
        ("5", "Zoe", "-1", "", "VIP", 2),
    ]
    outcomes_df = load_strict(
        warehouse, CUSTOMERS, create_feed_df(spark, rows, CUSTOMERS)
    )
    assert collect_sorted_rows(outcomes_df) == [
        (1, "loaded", 2, 1),
        (2, "broken_limit", 1, 0),
    ]


def test_load_supports_custom_date_formats(spark, warehouse):
    feed_df = create_feed_df(
        spark,
        [
            (date_str, "7", "1", "S2", "1", "0", 1)
            for date_str in ("05/03/2021", "31/02/2021")
        ],
    )
    assert load(warehouse, SALES.with_date_formats("dd/MM/yyyy"), feed_df).lots == [
        (1, 2, 1, 1)
    ]
    assert collect_sorted_rows(warehouse.sales) == [
        *MINIMAL_TABLES["fact_ventes"],
        EXPECTED_LOADED_ROWS[2],
    ]


def test_load_resumed_after_every_stage_matches_uninterrupted_load(spark, warehouse):
    feed_df = create_feed_df(spark, FEED_ROWS)
    stages = []
    while progress := next(
        ResumableLoad(Warehouse(spark, warehouse.root.uri), SALES, 2).steps(feed_df),
        None,
    ):
        stages.append(progress)
        assert len(stages) <= 10
    assert [stage for lots, stage in stages if lots == [1, 2]] == [
        *["checked", "quarantined", "merged", "archived", "finished"]
    ]
    audit = warehouse.audit(SALES)
    assert collect_sorted_rows(warehouse.sales) == EXPECTED_LOADED_ROWS
    assert sorted(row.lot for row in audit.read_rejected().collect()) == [1, 1, 2]
    assert sorted(row.lot for row in audit.read_processed().collect()) == [1, 3, 3]
    assert ResumableLoad(warehouse, SALES).finished_lots() == [1, 2, 3]

    with pytest.raises(ValueError, match="lot 0 arrives after lot 3"):
        ResumableLoad(warehouse, SALES).run(
            create_feed_df(spark, [(*FEED_ROWS[0][:-1], 0)])
        )


def test_load_files_handles_differing_headers(spark, warehouse, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    (input_dir / "1.csv").write_text(
        f'{SALES_CSV_HEADER}\n2021-01-05,007,1,S1,7,7\n2021-03-05,7,1,S2,1,0\n"broken\n'
    )
    (input_dir / "2.csv").write_text(
        "montant,till,quantite,magasin_id,client_id,produit_id,date_id\n\n1.01,T9,3,S1,1,007,2021-01-05\n"
    )
    (input_dir / "3.csv").write_text(
        "date_id,produit_id,client_id,magasin_id\n2021-01-05,007,1,S1\n"
    )
    audit = warehouse.audit(SALES)
    report = load_files(warehouse, SALES, input_dir)

    assert collect_sorted_rows(warehouse.sales) == EXPECTED_LOADED_ROWS
    assert collect_sorted_rows(report.origins) == [
        (JAN, "007", 1, "S1", "2.csv", 3),
        (MAR, "7", 1, "S2", "1.csv", 3),
    ]
    assert collect_sorted_rows(report.files) == [
        ("1.csv", True, "", 3, 3, 1, 2),
        ("2.csv", True, "", 1, 1, 0, 1),
        ("3.csv", False, "quantite,montant", 1, 0, 0, 0),
    ]
    assert [
        (row["malformed_line"], row["reasons"])
        for row in read_csv_rows(audit.rejected(report.run))
    ] == [('"broken', "malformed")]
    extra_fields = [
        row["extra_fields"]
        for row in read_csv_rows(audit.processed(report.run))
        if row["fichier"] == "2.csv"
    ]
    assert list(map(json.loads, extra_fields)) == [[{"name": "till", "value": "T9"}]]

    read_files(spark, input_dir, audit)
    assert [
        row["fichier"] for row in read_csv_rows(audit.folder / "refused_files")
    ] == ["3.csv"]
    assert [
        row["malformed_line"] for row in read_csv_rows(audit.folder / "malformed_lines")
    ] == ['"broken']


def test_quarantined_orphans_load_once_their_references_exist(spark, warehouse):
    orphan_rows = [
        ("2021-03-05", "7", customer_id, "S1", "1", "1", 1)
        for customer_id in ("3", "4")
    ]
    orphans_df = orphans.read_quarantined_orphans(
        warehouse, load(warehouse, SALES, create_feed_df(spark, orphan_rows)).run
    )
    load(
        warehouse,
        CUSTOMERS,
        create_feed_df(spark, [("3", "Eve", "30", "Pau", "VIP", 9)], CUSTOMERS),
    )
    for _ in range(2):
        statuses_df = orphans.replay_orphans(warehouse, orphans_df)
        assert collect_sorted_rows(statuses_df.select("client_id", "status")) == [
            (3, "loaded"),
            (4, "orphan"),
        ]
        assert collect_sorted_rows(warehouse.sales) == [
            *MINIMAL_TABLES["fact_ventes"],
            (MAR, "7", 3, "S1", 1, 1),
        ]
        assert collect_sorted_rows(orphans.held_sales_table(warehouse).read()) == [
            (1, *orphan_rows[1][:-1], "unknown:client_id")
        ]


def test_replayed_orphan_does_not_overwrite_later_correction(spark, warehouse):
    first_report = load(
        warehouse,
        SALES,
        create_feed_df(spark, [("2021-03-05", "7", "3", "S1", "1", "100", 1)]),
    )
    load(
        warehouse,
        CUSTOMERS,
        create_feed_df(spark, [("3", "Eve", "30", "Pau", "VIP", 2)], CUSTOMERS),
    )
    load(
        warehouse,
        SALES,
        create_feed_df(spark, [("2021-03-05", "7", "3", "S1", "1", "10", 5)]),
    )
    statuses_df = orphans.replay_orphans(
        warehouse, orphans.read_quarantined_orphans(warehouse, first_report.run)
    )
    assert collect_sorted_rows(statuses_df.select("lot", "status")) == [
        (1, "superseded")
    ]
    assert collect_sorted_rows(warehouse.sales)[-1] == (MAR, "7", 3, "S1", 1, 10)


def test_retractions_are_durable_idempotent_and_atomic(
    spark, tiny, warehouse, tmp_path
):
    load(warehouse, SALES, create_feed_df(spark, FEED_ROWS))
    with pytest.raises(Exception, match="unreadable"):
        retract_lot(
            warehouse, SALES, tiny.sales.filter("raise_error('unreadable') IS NULL"), 3
        )
    assert collect_sorted_rows(warehouse.sales) == EXPECTED_LOADED_ROWS

    def retract(lot: int) -> list[tuple]:
        return collect_sorted_rows(
            retract_lot(warehouse, SALES, tiny.sales, lot).select(
                "action", "source_lot"
            )
        )

    assert (
        retract(1) == [("kept", 3)]
        and retract(1) == retract(99) == []
        and collect_sorted_rows(warehouse.sales) == EXPECTED_LOADED_ROWS
    )
    assert (
        retract(3) == [("deleted", None), ("restored", None)]
        and collect_sorted_rows(warehouse.sales) == MINIMAL_TABLES["fact_ventes"]
    )
    assert warehouse.audit(SALES).read_processed().count() == 3

    archived_df = warehouse.audit(SALES).read_archived(
        get_active_lots(warehouse, SALES)
    )
    tampered_df = create_df(
        spark, [EXPECTED_LOADED_ROWS[0], EXPECTED_LOADED_ROWS[2]], SALES.schema
    )
    reconciliation = reconcile_sales(
        tiny.sales, archived_df, tampered_df, Location(spark, tmp_path / "findings")
    )
    assert collect_sorted_rows(
        reconciliation.mismatches.select("date_id", "expected.montant", "found.montant")
    ) == [
        (JAN, 4, Decimal("1.01")),
        (FEB, Decimal("1.50"), None),
        (MAR, None, 0),
    ]


def test_summary_recomputes_only_affected_months_and_applies_each_lot_once(
    spark, warehouse
):
    summary = MonthlySummary(warehouse)
    summary.create()
    february_files = summary.table.read(["2021-02-01"]).inputFiles()
    assert summary.apply(create_feed_df(spark, FEED_ROWS[:3])) == [1]
    assert summary.apply(create_feed_df(spark, FEED_ROWS)) == [2, 3]
    assert summary.apply(create_feed_df(spark, FEED_ROWS[2::-1])) == []
    with pytest.raises(ValueError, match="applied with other rows"):
        summary.apply(create_feed_df(spark, FEED_ROWS[:1]))
    assert summary.table.read(["2021-02-01"]).inputFiles() == february_files
    assert collect_sorted_rows(
        summary.read().selectExpr("month(month_start)", "revenue", "revenue_change")
    ) == [
        (1, Decimal("1.01"), Decimal("-2.99")),
        (2, Decimal("1.50"), 0),
        (3, 0, 0),
    ]


def test_incremental_history_matches_full_build_and_is_idempotent(spark, odd, tmp_path):
    feed_df = odd.feed(PRODUCTS)
    folder = Location(spark, tmp_path)
    full_history = update_history(folder / "whole", PRODUCTS, odd.products, feed_df)
    for batch_df in (feed_df.filter("lot < 3"), feed_df, feed_df):
        incremental_history = update_history(
            folder / "parts", PRODUCTS, odd.products, batch_df
        )
    assert collect_sorted_rows(incremental_history.read()) == collect_sorted_rows(
        full_history.read()
    )
