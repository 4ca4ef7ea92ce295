"""Tests for the write, sort and shuffle overhead of CSV loads. Records and data errors are synthetic."""

from __future__ import annotations

import re
from pathlib import Path
from urllib.parse import urlparse

from tests.support import make_df, collect_sorted
from tillhouse.quality.keys import validate_delivery_keys, count_key_violations
from tillhouse.quality.readings import ValidationProjection
from tillhouse.schema import FIELDS, ITEMS, PRODUCTS
from tillhouse.sources.csv_files import read_csv_folder
from tillhouse.sources.layer import Layer

EDGE_CASE_IDS = [
    "0",
    "7",
    "07",
    "7.0",
    "7\n",
    "-7",
    "63",
    "64",
    "A7",
    "9" * 18,
    "9" * 20,
]


def test_intermediate_files_are_small_and_delivery_write_skips_sort(spark, tmp_path):
    lines = (
        f"{10**10 + n},{10**9 + n // 3},{n * n % 977},2,{n % 50}.25,{n % 50 * 2}.50"
        for n in range(50_000)
    )
    csv_size = (tmp_path / "sales_items.csv").write_text(
        "\n".join([",".join(ITEMS.columns), *lines])
    )
    records_df = read_csv_folder(spark, str(tmp_path), "north")
    projected_df = ValidationProjection(records_df, keep_records=True).rows
    intermediate_files = [
        Path(urlparse(file).path)
        for file in records_df.inputFiles() + projected_df.inputFiles()
    ]
    assert sum(file.stat().st_size for file in intermediate_files) < csv_size / 2

    raw_layer = Layer(spark, str(tmp_path / "raw")).for_deliveries(["north"])
    raw_layer.replace("unsorted_lines", projected_df.select("delivery", "record_id"))
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    status_store = spark._jsparkSession.sharedState().statusStore()
    plan = (
        status_store.executionsList(status_store.executionsCount() - 1, 1)
        .head()
        .physicalPlanDescription()
    )
    assert "unsorted_lines" in plan and not re.search(r"\bSort\b", plan)
    assert raw_layer["unsorted_lines"].count() == 50_000
    raw_layer.replace(
        "unsorted_lines", projected_df.selectExpr("'south' AS delivery", "record_id")
    )
    assert raw_layer["unsorted_lines"].count() == 0


def test_key_validation_detects_all_violations_in_string_ids(spark):
    pk_field, fk_field = (
        FIELDS.index(table.field("product_id")) for table in (PRODUCTS, ITEMS)
    )
    valid_cells = [
        (fk_field, None),
        *(
            (field, raw_id)
            for field in (pk_field, fk_field, fk_field)
            for raw_id in EDGE_CASE_IDS
        ),
    ]
    invalid_cells = [
        (pk_field, None),
        (pk_field, "63"),
        (pk_field, "A7"),
        (fk_field, "8"),
        (fk_field, "007"),
        (fk_field, "+7"),
    ]
    schema = "delivery string, field_no bigint, id string"
    assert (
        validate_delivery_keys(
            make_df(spark, schema, [("sound", *cell) for cell in valid_cells])
        )
        is None
    )

    ids_df = make_df(
        spark,
        schema,
        [
            (name, *cell)
            for name, invalid in zip([None, *"abcde"], invalid_cells)
            for cell in [*valid_cells, invalid]
        ],
    )
    violations = collect_sorted(validate_delivery_keys(ids_df).filter("violations > 0"))
    assert violations == collect_sorted(
        count_key_violations(ids_df, ["delivery"]).filter("violations > 0")
    )
    assert len(violations) == len(invalid_cells)
