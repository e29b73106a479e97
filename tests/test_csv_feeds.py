"""Tests for reading CSV files. The malformed lines are synthetic."""

import csv
import random

import pytest

from tests.odd_tables import SALES_CSV_HEADER, MINIMAL_TABLES
from tests.test_loads import read_csv_rows, collect_sorted_rows
from tillstar import CUSTOMERS, PRODUCTS, SALES, cli
from tillstar.plans.loading.backlog import load_files
from tillstar.plans.loading.load import load
from tillstar.sources.csv_feeds import CsvFiles, read_csv_files
from tillstar.sources.csv_lines import join_quoted_lines, read_lines

PRODUCT_HEADER = ",".join(PRODUCTS.feed_columns)
SMALL_SPLITS_CONF = {
    "spark.sql.files.maxPartitionBytes": "500",
    "spark.sql.files.openCostInBytes": "0",
}


def test_line_numbers_are_consecutive_across_file_splits(spark, settings, tmp_path):
    lines_by_file = {
        "a b+%.csv": [f"line {n}\r" if n % 7 else "" for n in range(1, 400)],
        "b.csv": ["only"],
    }
    for name, lines in lines_by_file.items():
        (tmp_path / name).write_bytes("".join(f"{line}\n" for line in lines).encode())
    with settings(SMALL_SPLITS_CONF):
        actual = collect_sorted_rows(read_lines(spark, tmp_path))
    assert actual == [
        (name, n, line)
        for name, lines in lines_by_file.items()
        for n, line in enumerate(lines, 1)
    ]


@pytest.mark.parametrize("loader", [load, load_files])
@pytest.mark.parametrize(
    ("spec", "lines"),
    [
        (SALES, [SALES_CSV_HEADER, '2021-03-05,7,1,S1,1,"12']),
        (
            PRODUCTS,
            [
                PRODUCT_HEADER,
                '1,Thé,A,1,"Ada',
                'SA"',
                '2,Caf"e,A,1,B',
                '3,"Riz"x,A,1,B',
            ],
        ),
    ],
    ids=["sales", "products"],
)
def test_loaders_quarantine_lines_with_invalid_quoting(
    warehouse, tmp_path, loader, spec, lines
):
    (tmp_path / "feed.csv").write_text("\n".join(lines))
    rejects = read_csv_rows(
        warehouse.audit(spec).rejected(
            loader(warehouse, spec, tmp_path / "feed.csv").run
        )
    )
    assert {row["malformed_line"]: row["reasons"] for row in rejects} == dict.fromkeys(
        lines[1:], "malformed"
    )
    assert collect_sorted_rows(warehouse.read(spec)) == MINIMAL_TABLES[spec.extract]


def test_malformed_line_does_not_fail_file_with_lot_column(warehouse, tmp_path):
    (tmp_path / "sales.csv").write_text(
        f"{SALES_CSV_HEADER},lot\n2021-03-05,7,1,S1,1,1,4\n2021-03-05,7\n"
    )
    assert load(warehouse, SALES, tmp_path / "sales.csv").lots == [(4, 2, 1, 1)]


def test_multi_line_option_reads_quoted_newlines(spark, tmp_path):
    (tmp_path / "people.csv").write_text(
        'client_id,nom,age,ville,categorie_client\n3,"Eve\nMax",30,Pau,VIP\n'
    )
    feed_df = read_csv_files(
        spark, CsvFiles(tmp_path / "people.csv", multi_line=True), CUSTOMERS
    )
    assert collect_sorted_rows(feed_df) == [("3", "Eve\nMax", "30", "Pau", "VIP", None)]


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_multi_line_records_are_reassembled_across_splits_and_blocks(
    spark, settings, tmp_path, ending
):
    rng = random.Random(1)
    tokens = ["a", '"', ",", "\n", "\n", "\r\n"]
    records = [
        ["".join(rng.choices(tokens, k=rng.randint(0, 3))) for _ in range(2)]
        for _ in range(400)
    ]
    with (tmp_path / "feed.csv").open("w", newline="") as file:
        csv.writer(file, lineterminator=ending).writerows(records)
    with settings(SMALL_SPLITS_CONF):
        actual = collect_sorted_rows(
            join_quoted_lines(read_lines(spark, tmp_path), block_lines=7)
        )
    assert list(csv.reader(text for *_, text in actual)) == records


def test_unclosed_quote_rejects_only_the_affected_line(
    spark, warehouse, tmp_path, monkeypatch
):
    monkeypatch.setattr(cli, "build_session", lambda cores: spark)
    malformed = ['1,Thé,A,1,"cut', '4,Caf"e,A,1,B', '6,"open to the end']
    lines = [
        PRODUCT_HEADER,
        malformed[0],
        "2,Riz,A,1,B",
        '3,Sel,A,1,"Ada\n\nSA"',
        malformed[1],
        '5,"a\nb",A,1,B',
        malformed[2],
    ]
    (tmp_path / "feed.csv").write_text("\n".join([*lines, "8,Eau,A,1,B"]))
    cli.main(
        [
            "load",
            warehouse.root.uri,
            "--multi-line",
            f"--produits={tmp_path / 'feed.csv'}",
        ]
    )
    audit = warehouse.audit(PRODUCTS)
    assert collect_sorted_rows(
        audit.read_processed().select("produit_id", "designation", "fournisseur")
    ) == [
        *[
            ("2", "Riz", "B"),
            ("3", "Sel", "Ada\n\nSA"),
            ("5", "a\nb", "B"),
            ("8", "Eau", "B"),
        ]
    ]
    assert (
        sorted(
            row["malformed_line"] for row in read_csv_rows(audit.folder / "rejected")
        )
        == malformed
    )


def test_load_accepts_extra_columns_with_empty_or_case_conflicting_names(
    warehouse, tmp_path
):
    (tmp_path / "sales.csv").write_text(
        f"Montant,{SALES_CSV_HEADER},,montant\n99,2021-03-05,7,1,S1,1,5,x,77\n"
    )
    load(warehouse, SALES, tmp_path / "sales.csv")
    assert collect_sorted_rows(warehouse.sales)[-1][-1] == 5
