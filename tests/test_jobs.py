"""End-to-end tests for the batch jobs, mostly run through the CLI. Data errors and failures are synthetic."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import pytest

from tests.awkward import (
    VALID_DELIVERY,
    delivery_records,
    with_extra_lines,
    write_csv_folder,
)
from tests.rows import (
    upsert_row,
    customer_row,
    line_item_row,
    product_row,
    receipt_row,
    refund_row,
)
from tests.support import crashing, make_df, collect_sorted, file_mtimes, write_extract
from tillhouse.cleaning.tables import clean_table
from tillhouse.cli import CHECK_FAILED, SUCCESS, main
from tillhouse.folders import Folder
from tillhouse.plans import etl
from tillhouse.plans.refresh import Target, reconcile, resumable_refresh
from tillhouse.plans.warehouses import audit_star
from tillhouse.quality.findings import QualityError
from tillhouse.schema import ITEMS, PRODUCTS, TABLES
from tillhouse.sources.database import Database, get_configured_database
from tillhouse.sources.extract import Extract
from tillhouse.sources.layer import Layer
from tillhouse.streaming.sales import MonthlyStoreSales
from tillhouse.warehouse.star import DIMENSIONS, FACTS

VALID_TABLES = {
    "categories": [(1, "Tea", None)],
    "products": [product_row(1)],
    "customers": [customer_row(1, phone="+0155")],
    "sales_transactions": [
        receipt_row(1, "2024-01-05", 1200),
        receipt_row(2, "2024-02-05", 1800),
    ],
    "sales_items": [line_item_row(1, 1, 1, quantity=4)],
    "product_returns": [refund_row(1, 1, "2024-01-09", status="Processed")],
}


def run(*args: object) -> int:
    return main([str(arg) for arg in args])


def write_ini_file(database: Database, folder: Path) -> Path:
    (folder / "database.ini").write_text(f"[jdbc]\nurl = {database.url}\n")
    return folder / "database.ini"


@pytest.fixture(scope="module")
def extract(tmp_path_factory) -> str:
    return write_extract(tmp_path_factory.mktemp("extract"), VALID_TABLES)


@pytest.fixture(scope="module")
def refreshed(spark, tmp_path_factory):
    """Run a refresh of the `north` delivery and return the target directory."""
    base_dir = tmp_path_factory.mktemp("refreshed")
    csv_dir = write_csv_folder(base_dir / "north", VALID_DELIVERY)
    assert run("refresh", "--csv", csv_dir, "--target", base_dir / "target") == SUCCESS
    return base_dir / "target"


def test_refresh_writes_every_layer(spark, refreshed):
    target = Target.at(spark, str(refreshed)).for_deliveries(["north"])
    assert set(target.raw) == set(TABLES)
    assert set(target.warehouse) == {*DIMENSIONS, *FACTS}
    assert collect_sorted(
        target.raw["products"],
        "product_id",
        "unit_price",
        "stock_quantity",
        "is_active",
    ) == [
        ("10", 2.5, 5, True),
        ("11", 30.0, 10, False),
        ("12", 1.0, None, None),
    ]
    assert collect_sorted(
        target.results["sales_metrics"], "month", "total_revenue", "mom_revenue_pct"
    ) == [
        (date(2024, 1, 1), 5.5, None),
        (date(2024, 2, 1), 33.0, 500.0),
    ]
    assert collect_sorted(
        target.results["returns_analysis"],
        "category_name",
        "return_rate_pct",
        "revenue_impact",
    ) == [
        ("Pots, pans", 100.0, 0.0),
        ("Tea", 50.0, 2.505),
        (None, None, 0.0),
    ]


@pytest.mark.parametrize(
    ("faults", "logged"),
    [
        (
            {"sales_items": ["4,999,10,1,1,2"]},
            ["orphan on sales_items.transaction_id", "line_total on sales_items"],
        ),
        ({"vouchers": ['2,TE"A']}, ["malformed in vouchers"]),
    ],
    ids=["rejected", "unreadable"],
)
def test_failed_delivery_logs_all_errors_and_writes_nothing(
    refreshed, tmp_path, caplog, faults, logged
):
    mtimes_before = file_mtimes(refreshed)
    csv_dir = write_csv_folder(tmp_path / "north", with_extra_lines(**faults))
    assert run("refresh", "--csv", csv_dir, "--target", refreshed) == CHECK_FAILED
    assert file_mtimes(refreshed) == mtimes_before
    assert all(message in caplog.text for message in logged)


def test_reloading_delivery_adds_no_rows(spark, refreshed):
    assert (
        run("load", "--csv", refreshed.parent / "north", "--target", refreshed)
        == SUCCESS
    )
    raw_layer = Target.at(spark, str(refreshed)).raw
    assert {name: raw_layer[name].count() for name in TABLES} == {
        name: len(rows) for name, rows in VALID_DELIVERY.items()
    }


def test_csv_files_and_records_load_identical_rows(spark, refreshed, tmp_path):
    records_df = make_df(spark, "csv_records", delivery_records(north=VALID_DELIVERY))
    from_records = etl.load_deliveries(records_df, Layer(spark, str(tmp_path))).loaded
    from_files = Target.at(spark, str(refreshed)).raw.for_deliveries(["north"])
    assert all(
        collect_sorted(from_files[name]) == collect_sorted(from_records[name])
        for name in TABLES
    )


def test_load_keeps_undeclared_columns_and_rejects_missing_foreign_key_column(
    spark, tmp_path
):
    csv_dir = write_csv_folder(tmp_path / "south", VALID_DELIVERY)
    raw_dir = str(tmp_path / "raw")
    header = 'category_id,"note, internal",supplier_id,shelf_id,net.kg,Delivery,,category_name'
    (tmp_path / "south" / "categories.csv").write_text(
        f"{header}\n1,a,7.0,1.5,1e1,x,y,Tea\n2,007,NA,02,,,,Pots\n"
    )
    etl.load_csv_folder(spark, csv_dir, raw_dir)
    (tmp_path / "south" / "sales_items.csv").write_text(
        "item_id,transaction_id\n1,100\n"
    )
    mtimes_before = file_mtimes(tmp_path / "raw")
    rejected_load = etl.load_csv_folder(spark, csv_dir, raw_dir)
    assert rejected_load.issues == [
        "delivery south: table sales_items lacks its reference product_id"
    ]
    assert file_mtimes(tmp_path / "raw") == mtimes_before

    categories_df = (
        Layer(spark, raw_dir)
        .for_deliveries(["south"])["categories"]
        .drop("delivery", "description")
    )
    assert categories_df.columns[2:] == [
        "_2",
        "Delivery_2",
        "net.kg",
        "note, internal",
        "shelf_id",
        "supplier_id",
    ]
    assert collect_sorted(categories_df) == [
        ("1", "Tea", "y", "x", 10.0, "a", "1.5", "7"),
        ("2", "Pots", None, None, None, "007", "02", None),
    ]


@pytest.mark.parametrize("command", ["build", "report", "build-keyed"])
def test_commands_require_explicit_delivery(refreshed, command):
    with pytest.raises(ValueError, match="across the deliveries"):
        run(command, "--target", refreshed)
    assert run(command, "--target", refreshed, "--delivery", "north") == SUCCESS


def test_database_to_report_end_to_end(spark, extract, tmp_path):
    database = get_configured_database(spark)
    database.append_all(Extract(spark, extract))
    target = Target.at(spark, str(tmp_path))
    target.warehouse.replace("budget", spark.range(3))

    assert (
        run(
            "load",
            "--database",
            write_ini_file(database, tmp_path),
            "--target",
            tmp_path,
        )
        == SUCCESS
    )
    assert run("build", "--target", tmp_path, "--by-date") == SUCCESS
    assert (tmp_path / "warehouse" / "fact_returns" / "return_date=2024-01-09").is_dir()
    assert (
        run(
            "report",
            "--target",
            tmp_path,
            "--start",
            "2023-01-01",
            "--end",
            "2023-12-31",
        )
        == SUCCESS
    )
    assert run("report", "--target", tmp_path) == SUCCESS

    assert target.warehouse["budget"].count() == 3
    assert [row.table_name for row in audit_star(target.warehouse).collect()] == sorted(
        [*DIMENSIONS, *FACTS]
    )
    assert collect_sorted(target.warehouse["dim_customer"], "customer_id", "phone") == [
        ("1", "155")
    ]
    assert collect_sorted(target.results["analytics_report"]) == [
        ("returns", 1, "1|Tea|4|1|25.00|2.00"),
        ("sales", 1, "2024-01-01|1,200.00|1,200.00|0.00|0.00|1|-|-|-|-"),
        ("sales", 2, "2024-02-01|1,800.00|1,800.00|0.00|0.00|1|1,200.00|50.00|-|-"),
    ]


def test_strict_load_rejects_totals_that_do_not_match_line_items(
    spark, extract, tmp_path, caplog
):
    assert (
        run("load", "--extract", extract, "--target", tmp_path, "--strict")
        == CHECK_FAILED
    )
    assert (
        "transaction_total on sales_transactions.total_amount in 2 row(s)"
        in caplog.text
    )
    assert not list(tmp_path.iterdir())


def test_missing_tables_and_key_columns_short_circuit_validation(
    spark, extract, tmp_path
):
    source = dict(Extract(spark, extract))
    source["products"] = source["products"].drop("product_id")
    source["sales_items"] = source["sales_items"].drop("product_id")
    del source["vouchers"]
    with pytest.raises(QualityError) as exc_info:
        etl.load_tables(source, Layer(spark, str(tmp_path)))
    assert exc_info.value.issues == [
        "table products lacks its key product_id",
        "table sales_items lacks its reference product_id",
        "table vouchers is missing",
    ]


def test_bulk_load_quarantines_rejected_records_with_reason(spark, tmp_path):
    invalid_delivery = with_extra_lines(
        categories=["4,TÉA,"], products=["13,Cup,4,1,1,1,1", "14,Lid,1,-1,1,1,1"]
    )
    csv_dir = write_csv_folder(tmp_path / "north", invalid_delivery)
    database = get_configured_database(spark)
    assert (
        run(
            "bulk-load",
            "--csv",
            csv_dir,
            "--target",
            tmp_path,
            "--database",
            write_ini_file(database, tmp_path),
        )
        == SUCCESS
    )
    layer = Layer(spark, str(tmp_path / "operational"))
    assert (
        collect_sorted(layer["products"], "product_id")
        == collect_sorted(database.read(PRODUCTS), "product_id")
        == [(10,), (11,)]
    )
    assert collect_sorted(database.read(ITEMS), "item_id") == [
        (1,),
        (2,),
        (9007199254740993,),
    ]
    assert collect_sorted(layer["rejected_records"], "line", "outcome", "reason") == [
        ("12,Stray,,1,1,2.5,t", "invalid", "missing_value"),
        ("13,Cup,4,1,1,1,1", "orphaned", "unknown category_id"),
        ("14,Lid,1,-1,1,1,1", "invalid", "broken_rule: unit_price"),
        ("4,TÉA,", "repeated", "category_name of record 2"),
    ]


def test_interrupted_refresh_resumes_with_unfinished_tables(spark, extract, tmp_path):
    source = Extract(spark, extract)
    target = Target.at(spark, str(tmp_path))
    target.warehouse.replace("fact_sales", spark.range(1))
    with crashing(Layer, "replace", lambda layer, name, df: name == "fact_sales"):
        run("resume", "--extract", extract, "--target", tmp_path, "--run-id", "monday")
    with pytest.raises(RuntimeError, match="did not finish"):
        run("report", "--target", tmp_path)
    assert resumable_refresh(source, target, "monday") == ["fact_sales"]
    target.warehouse.require_complete()
    monthly_totals = reconcile(source, target).collect()
    assert len(monthly_totals) == 4
    assert all(
        row.source_rows == row.raw_rows == row.warehouse_rows for row in monthly_totals
    )
    assert all(row.source_amount == row.warehouse_amount for row in monthly_totals)
    assert len(resumable_refresh(source, target, "tuesday")) == 15


def test_merge_applies_change_log_then_snapshot_diff(spark, tmp_path):
    def write_snapshot(name: str, **overrides: list[tuple]) -> str:
        return write_extract(tmp_path / name, VALID_TABLES | overrides)

    change_log = [
        upsert_row(1, receipt_row(3, "2024-03-01", 5)),
        upsert_row(500, receipt_row(2, "2024-02-05", 20)),
    ]
    first = write_snapshot("first", transaction_changes=change_log)
    second = write_snapshot(
        "second",
        sales_transactions=[receipt_row(2, "2024-01-09", 7)],
        customers=[customer_row(2)],
    )
    assert run("merge", "--extract", first, "--target", tmp_path) == SUCCESS
    with pytest.raises(ValueError, match="not above change 500"):
        run(
            "merge",
            "--extract",
            second,
            "--previous",
            first,
            "--version",
            2,
            "--target",
            tmp_path,
        )
    assert (
        run("merge", "--extract", second, "--previous", first, "--target", tmp_path)
        == SUCCESS
    )

    current = Layer(spark, str(tmp_path / "current"))
    assert collect_sorted(
        current["fact_sales"], "transaction_id", "net_amount", "last_change_id"
    ) == [(2, 7, 501), (3, 5, 1)]
    assert collect_sorted(current["fact_returns"], "return_id", "last_change_id") == [
        (1, None)
    ]
    assert collect_sorted(current["dim_customer"], "customer_key", "is_deleted") == [
        (1, True),
        (2, False),
    ]


def test_published_keyed_warehouse_is_queryable_by_table_name(spark, extract, tmp_path):
    assert run("build-keyed", "--extract", extract, "--target", tmp_path) == SUCCESS
    assert run("publish", "--layer", tmp_path / "keyed", "--schema", "keyed") == SUCCESS
    sql = "SELECT month_name, net_amount FROM keyed.fact_sales JOIN keyed.dim_date USING (date_key)"
    assert collect_sorted(spark.sql(sql)) == [("February", 1800), ("January", 1200)]


def test_keyed_warehouse_assigns_keys_in_numeric_id_order_and_blocks_incomplete_builds(
    spark, tmp_path
):
    source = write_extract(
        tmp_path / "source",
        VALID_TABLES | {"customers": [customer_row(key) for key in (10, 2, 1)]},
    )
    assert (
        run("load", "--extract", source, "--target", tmp_path)
        == run("build-keyed", "--target", tmp_path)
        == SUCCESS
    )
    target = Target.at(spark, str(tmp_path))
    assert collect_sorted(
        target.keyed["dim_customer"], "customer_id", "customer_key"
    ) == [(1, 1), (2, 2), (10, 3)]
    assert {
        str(Path(file).parent)
        for file in file_mtimes(tmp_path / "keyed")
        if file.startswith("fact")
    } == {
        "fact_sales/transaction_date=2024-01-05",
        "fact_sales/transaction_date=2024-02-05",
        "fact_sales_item/transaction_date=2024-01-05",
        "fact_returns/return_date=2024-01-09",
    }
    bigint_columns = "sales_item_key item_id transaction_id date_key store_key customer_key product_key quantity".split()
    other_dtypes = {
        "transaction_date": "date",
        "unit_price": "decimal(12,2)",
        "line_total": "decimal(14,2)",
    }
    assert (
        dict(target.keyed["fact_sales_item"].dtypes)
        == dict.fromkeys(bigint_columns, "bigint") | other_dtypes
    )

    with crashing(Layer, "replace", lambda layer, name, df: name == "fact_sales"):
        run("build-keyed", "--target", tmp_path)
    with pytest.raises(RuntimeError, match="did not finish"):
        run("publish", "--layer", tmp_path / "keyed", "--schema", "half_built")
    with pytest.raises(RuntimeError, match="did not finish"):
        target.keyed["fact_sales"]


def test_keyed_build_rejects_non_numeric_raw_ids(spark, extract, tmp_path, caplog):
    source = Extract(spark, extract)
    raw_tables = {
        name: clean_table(source[name], table) for name, table in TABLES.items()
    }
    raw_tables["sales_transactions"] = raw_tables["sales_transactions"].replace(
        "1", "A7", "store_id"
    )
    Target.at(spark, str(tmp_path)).raw.replace_all(raw_tables)
    assert run("build-keyed", "--target", tmp_path) == CHECK_FAILED
    assert (
        "sales_transactions.store_id in 2 row(s)" in caplog.text
        and not (tmp_path / "keyed").exists()
    )


def test_stream_processes_each_file_exactly_once(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    for transaction_id in (1, 2):
        sales_df = make_df(
            spark, "sales_transactions", [receipt_row(transaction_id, "2024-01-05")]
        )
        sales_df.write.parquet(str(landing_dir / "sales_transactions"), mode="append")
        assert (
            run(
                "stream",
                "monthly_sales",
                "--landing",
                landing_dir,
                "--target",
                tmp_path,
            )
            == SUCCESS
        )
    totals_df = MonthlyStoreSales(
        Folder(spark, str(tmp_path / "streams" / "monthly_sales"))
    ).result()
    assert collect_sorted(totals_df, "transaction_count", "total_revenue") == [(2, 20)]


def test_query_and_export_write_to_output_path(spark, extract, tmp_path):
    assert (
        run("query", "dim_store", "--extract", extract, "--output", tmp_path / "stores")
        == SUCCESS
    )
    assert run("export", "--extract", extract, "--output", tmp_path / "csv") == SUCCESS
    assert collect_sorted(spark.read.parquet(str(tmp_path / "stores"))) == [("1",)]
    assert {folder.name for folder in (tmp_path / "csv").iterdir()} == set(TABLES)


def test_query_filters_by_date_range(spark, extract, tmp_path):
    period_args = ("--start", "2024-02-01", "--end", "2024-02-29")
    assert (
        run(
            "query",
            "sales_metrics",
            *period_args,
            "--extract",
            extract,
            "--output",
            tmp_path / "out",
        )
        == SUCCESS
    )
    assert collect_sorted(
        spark.read.parquet(str(tmp_path / "out")), "total_revenue", "mom_revenue_pct"
    ) == [(1800, None)]


@pytest.mark.parametrize(
    ("call", "message"),
    [
        ("report --target t --start 2024-02-01 --end 2024-01-01", "before it starts"),
        (
            "query dim_store --extract e --start 2024-01-01 --end 2024-02-01",
            "takes no period",
        ),
        ("query dim_store --extract e --as-of 2024-01-01", "takes no as_of"),
        ("merge --extract e --target t --version 2", "needs --previous"),
        ("stream category_returns --landing l --target t", "needs --extract"),
    ],
)
def test_invalid_arguments_are_rejected_before_spark_starts(capsys, call, message):
    with pytest.raises(SystemExit):
        run(*call.split())
    assert message in capsys.readouterr().err
