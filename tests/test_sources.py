"""Tests for CSV, database and stored table I/O. The corrupt lines and the password are synthetic."""

from __future__ import annotations

import csv
import io
from dataclasses import replace
from decimal import Decimal
from random import Random

import pytest

from tests import awkward
from tests.support import (
    crashing,
    make_df,
    sort_rows,
    collect_sorted,
    settings,
    file_mtimes,
)
from tillhouse.operators.frames import union_all
from tillhouse.schema import CATEGORIES, ITEMS, PRODUCTS, TABLES
from tillhouse.scratch import (
    materialize,
    materialize_and_measure,
    create_scratch_folder,
)
from tillhouse.sources.batches import BatchTable, SnapshotTable
from tillhouse.sources.buckets import BucketTable, IdRangeBucketing
from tillhouse.sources.csv_export import export_tables, write_canonical_csv
from tillhouse.sources.csv_files import read_csv_folder
from tillhouse.sources.csv_inference import read_with_inferred_schemas
from tillhouse.sources.csv_records import (
    split_lines,
    select_text_columns,
    parse_typed_records,
    find_undeclared_columns,
)
from tillhouse.sources.database import Database, get_configured_database
from tillhouse.sources.extract import Extract
from tillhouse.sources.layer import Layer
from tillhouse.sources.stored import StoredTable


def as_csv(rows: list[tuple], terminator: str) -> bytes:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=terminator).writerows([CATEGORIES.columns, *rows])
    return buffer.getvalue().encode()


def parse_categories(records_df) -> list[tuple]:
    parsed_df = select_text_columns(
        records_df, ["categories"], CATEGORIES.columns, ["record_id"]
    )
    return [row[1:] for row in collect_sorted(parsed_df)]


@pytest.mark.parametrize("terminator", ["\n", "\r\n"])
def test_parses_multiline_records_across_file_splits(
    spark, tmp_path, many_slices, terminator
):
    rng = Random(1)
    texts = [
        "plain",
        "a,b",
        '"',
        '""\n""',
        "two\nlines",
        "x\r\ny",
        "\n\n",
        '",\n",',
        "é\\",
        "long\n" * 300,
    ]
    rows = [(str(key), rng.choice(texts[:-1]), rng.choice(texts)) for key in range(60)]
    (tmp_path / "categories.csv").write_bytes(
        b"\xef\xbb\xbf" + as_csv(rows, terminator)
    )
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": 1_000,
            "spark.sql.files.openCostInBytes": 0,
        },
    ):
        assert parse_categories(read_csv_folder(spark, str(tmp_path))) == rows


def test_part_files_have_their_own_headers(spark, tmp_path):
    (tmp_path / "categories").mkdir()
    (tmp_path / "categories" / "a.csv").write_text(
        "category_id,category_name\n1,Tea\n\n"
    )
    (tmp_path / "categories" / "b.csv").write_text(
        '"category_name","category_id"\nPots,2'
    )
    (tmp_path / "returns.csv").write_text("return_id\n5\n")
    records_df = read_csv_folder(spark, str(tmp_path), "north")
    assert parse_categories(records_df) == [("1", "Tea", None), ("2", "Pots", None)]
    assert set(collect_sorted(records_df, "delivery", "table_name")) == {
        ("north", "categories"),
        ("north", "product_returns"),
    }


def test_headers_follow_same_parsing_rules_as_records(spark, tmp_path):
    header = 'category_id,"note, internal","two\n""lines""",category_name,description'
    (tmp_path / "categories.csv").write_text(f"\n{header}\n1,secret,x,Tea,Leaves\n")
    (tmp_path / "products.csv").write_text('product_id,"a, b"c,product_name\n1,x,Tea\n')
    records_df = read_csv_folder(spark, str(tmp_path))
    assert parse_categories(records_df) == [("1", "Tea", "Leaves")]
    assert find_undeclared_columns(records_df)["categories"] == [
        "note, internal",
        'two\n"lines"',
    ]
    assert collect_sorted(parse_typed_records(records_df, PRODUCTS), "fault") == [
        ("malformed",)
    ]


def test_long_record_stays_intact_and_unclosed_quote_does_not_consume_later_lines(
    spark, tmp_path
):
    long_text = "\n".join(map(str, range(10_001)))
    (tmp_path / "categories.csv").write_bytes(
        as_csv([(1, "Long", long_text)], "\n") + b'2,"Open,\n3,After,\n4,Last,\n'
    )
    records_df = read_csv_folder(spark, str(tmp_path))
    assert parse_categories(records_df) == [
        ("1", "Long", long_text),
        ("3", "After", None),
        ("4", "Last", None),
    ]
    assert collect_sorted(split_lines(records_df).filter("malformed"), "line") == [
        ('2,"Open,',)
    ]


def test_reading_folder_without_tables_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_csv_folder(spark, str(tmp_path / "absent"))


def test_typed_records_report_first_error_and_default_only_omitted_columns(spark):
    short_header = "product_id,product_name,category_id,unit_price,cost_price"
    full_header = awkward.csv_header("products")
    lines = [
        (short_header, "1,Tea,1,2.505,1"),
        (full_header, "2,Tea,1,oops,1,,yes"),
        (full_header, "3,Tea,4294967296,2,1,5,yes"),
        (full_header, '4,Te"a,1,2,1,5,yes'),
        (short_header, "5,Tea,1,2,1,5"),
    ]
    records_df = make_df(
        spark,
        "csv_records",
        [(key, "d", "products", *line) for key, line in enumerate(lines)],
    )
    typed_rows = collect_sorted(
        parse_typed_records(records_df, PRODUCTS),
        "record_id",
        "fault",
        "unit_price",
        "stock_quantity",
        "is_active",
    )
    assert [row[1] for row in typed_rows] == [
        None,
        "missing_value",
        "bad_value",
        "malformed",
        "malformed",
    ]
    assert [row[2:] for row in typed_rows[:2]] == [
        (Decimal("2.51"), 0, True),
        (None, None, True),
    ]


def test_inferred_tables_keep_undeclared_columns(spark):
    header = "category_id,it's `odd`,flag,price"
    lines = [" 9007199254740993,a,TRUE,1e2", "+2,NA,false,3"]
    records_df = make_df(
        spark,
        "csv_records",
        [(key, "d", "categories", header, line) for key, line in enumerate(lines)],
    )
    categories_df = read_with_inferred_schemas(records_df, "d")["categories"]
    assert categories_df.columns == ["category_id", "flag", "it's `odd`", "price"]
    assert collect_sorted(categories_df) == [
        (2, False, None, 3.0),
        (9007199254740993, True, "a", 100.0),
    ]


def test_canonical_csv_uses_bulk_load_format_and_overwrites_previous_export(
    spark, tmp_path
):
    schema = "id bigint, flag boolean, day date, note string, amount decimal(12,2)"
    output_dir = tmp_path / "export"
    write_canonical_csv(
        make_df(spark, schema, [(9, False, None, "stale", 1)]), str(output_dir)
    )
    df = make_df(
        spark,
        schema,
        [(1, True, "2024-01-02", 'a "b", c', 0), (2, None, None, " x", None)],
    )
    write_canonical_csv(df.coalesce(1), str(output_dir))
    (file,) = output_dir.glob("*.csv")
    assert (
        file.read_text()
        == 'id,flag,day,note,amount\n1,TRUE,2024-01-02,"a ""b"", c",0.00\n2,,, x,\n'
    )


def test_export_round_trip_preserves_values_except_empty_strings(
    spark, awkward_dir, tmp_path
):
    extract = Extract(spark, awkward_dir)
    source_rows = awkward.tables()
    for name, actual_df in export_tables(
        spark, {name: extract[name] for name in TABLES}, str(tmp_path)
    ).items():
        assert collect_sorted(actual_df) == sort_rows(
            [None if value == "" else value for value in row]
            for row in source_rows[name]
        )


def test_database_round_trip_preserves_values(spark, awkward_dir):
    database = get_configured_database(spark)
    source_rows = awkward.tables()
    database.append_all(Extract(spark, awkward_dir))
    for name, actual_df in database.read_all().items():
        assert collect_sorted(actual_df) == sort_rows(source_rows[name])


def test_rerun_completes_partial_append_and_table_is_read_in_parallel(
    spark, medium_dir
):
    database = get_configured_database(spark)
    items_df = Extract(spark, medium_dir)["sales_items"]
    database.append(ITEMS, items_df.filter("quantity > 1"))
    database.append(ITEMS, items_df)
    assert collect_sorted(database.read(ITEMS)) == collect_sorted(items_df)
    assert (
        database.read(ITEMS).selectExpr("spark_partition_id()").distinct().count() > 1
    )


def test_task_retry_after_commit_writes_no_duplicates(
    spark, small_dir, monkeypatch, caplog
):
    database = replace(get_configured_database(spark), declares_keys=True)
    items_df = Extract(spark, small_dir)["sales_items"]
    original_write = Database._write
    unacknowledged_batches = [items_df.filter("quantity > 1")]

    def write_after_unacknowledged_commit(self, table, df, mode="append"):
        if mode == "append" and unacknowledged_batches:
            original_write(self, table, unacknowledged_batches.pop())
        original_write(self, table, df, mode)

    monkeypatch.setattr(Database, "_write", write_after_unacknowledged_commit)
    database.append(ITEMS, items_df)
    assert "attempt 1 to append to sales_items failed" in caplog.text
    assert collect_sorted(database.read(ITEMS)) == collect_sorted(items_df)


def test_database_repr_omits_credentials(spark):
    assert "made-up" not in repr(
        Database(spark, "jdbc:x://host?password=made-up", {"password": "made-up"})
    )


def test_replacing_delivery_leaves_other_deliveries_unchanged(spark, tmp_path):
    layer = Layer(spark, str(tmp_path / "raw"))
    schema = "delivery string, id bigint"
    deliveries = ["007", "a/b", "A/B", ""]
    layer.for_deliveries(deliveries).replace(
        "table", make_df(spark, schema, [(name, 1) for name in deliveries])
    )
    layer.for_deliveries(["a/b", ""]).replace(
        "table", make_df(spark, schema, [("a/b", 2), ("007", 2)])
    )
    assert collect_sorted(layer.for_deliveries(deliveries)["table"]) == [
        ("007", 1),
        ("A/B", 1),
        ("a/b", 2),
    ]


def test_interrupted_delivery_blocks_only_its_own_readers_until_reloaded(
    spark, tmp_path
):
    layer = Layer(spark, str(tmp_path))
    df = make_df(spark, "delivery string, id bigint", [("a", 1), ("b", 2)])
    with crashing(StoredTable, "replace"):
        layer.for_deliveries(["a"]).replace_all({"table": df})
    layer.for_deliveries(["b"]).replace_all({"table": df})
    assert collect_sorted(layer.for_deliveries(["b"])["table"]) == [("b", 2)]
    with pytest.raises(RuntimeError, match="did not finish"):
        layer["table"]
    layer.for_deliveries(["a"]).replace_all({"table": df})
    assert layer["table"].count() == 2


def test_batch_writes_are_idempotent_and_incomplete_batches_are_ignored(spark, folder):
    table = BatchTable(folder)
    for batch_id in (0, 1, 1):
        table.write(batch_id, spark.range(batch_id, batch_id + 1))
    (folder / "batch=2").create()
    assert table.numbers() == [0, 1]
    assert collect_sorted(table.read()) == [(0,), (1,)]


def test_only_latest_two_snapshots_are_retained(spark, folder):
    assert SnapshotTable(folder).read() is None
    for batch_id in range(4):
        SnapshotTable(folder).write(batch_id, spark.range(batch_id, batch_id + 1))
    assert collect_sorted(SnapshotTable(folder).read()) == [(3,)]
    assert collect_sorted(SnapshotTable(folder).read(before=3)) == [(2,)]
    assert len(folder.names()) == 2


def test_bucket_table_retains_two_files_per_bucket_and_can_replay_last_batch(
    spark, folder, tmp_path
):
    table = BucketTable(folder, "id", IdRangeBucketing(width=10))
    for batch_id in (*range(50), 49):
        buckets = [batch_id // 10]
        table.write(
            batch_id,
            union_all(
                [
                    table.read(buckets, before=batch_id),
                    spark.range(batch_id, batch_id + 1),
                ]
            ),
            buckets,
        )
    assert collect_sorted(table.read()) == [(key,) for key in range(50)]
    assert (len(file_mtimes(tmp_path)), len(table.read([4]).inputFiles())) == (10, 1)
    table.write(50, spark.range(0), [0, 1, 2, 3])
    assert (
        table.read().count(),
        table.read(before=50).count(),
        table.read([0]).count(),
    ) == (10, 50, 0)


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert create_scratch_folder(spark, "any").path.startswith(checkpoint_dir)
    assert all(
        checkpoint_dir in file for file in materialize(spark.range(5)).inputFiles()
    )


def test_metrics_include_filtered_out_rows(spark):
    filtered_df, metrics = materialize_and_measure(
        spark.range(10), keep="id > 7", rows="count(*)"
    )
    assert (collect_sorted(filtered_df), metrics) == ([(8,), (9,)], {"rows": 10})
