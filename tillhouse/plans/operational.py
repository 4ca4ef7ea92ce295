"""Bulk-load CSV deliveries into the operational tables, enforcing their constraints.

Unlike the raw load, which accepts or rejects a whole delivery, this job validates individual records.
Each record is parsed once. The checks then read only key columns and materialize only the rejections,
which are normally few enough for the full rows to be written without a shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.concurrency import map_concurrently
from tillhouse.folders import Folder
from tillhouse.functions.text import fold_case_and_accents
from tillhouse.operators.frames import sum_partial_totals, count_rows, union_all
from tillhouse.operators.joins import repeats
from tillhouse.quality.inputs import fill_missing_tables
from tillhouse.schema import TABLES, Table, get_load_order
from tillhouse.scratch import materialize
from tillhouse.sources.csv_files import read_csv_folder
from tillhouse.sources.csv_records import (
    deliveries,
    filter_by_tables,
    parse_typed_records,
)
from tillhouse.sources.database import Database
from tillhouse.sources.layer import Layer

REJECTED_TABLE = "rejected_records"
REJECTION_OUTCOMES = ("invalid", "orphaned", "repeated")


def load_csv_folder(
    spark: SparkSession,
    source_path: str,
    target_path: str,
    database: Database | None = None,
) -> DataFrame:
    """Load a folder of CSV files with headers via `load_records`, and append the valid rows to `database` if given."""
    delivery = Folder(spark, source_path).name
    layer = Layer(spark, target_path)
    audit_df = load_records(read_csv_folder(spark, source_path, delivery), layer)
    if database:
        loaded_tables = layer.for_deliveries([delivery])
        database.append_all(
            {name: loaded_tables[name].drop("delivery") for name in TABLES}
        )
    return audit_df


def load_records(records: DataFrame, target: Layer) -> DataFrame:
    """Load the records that satisfy the declared schema, parent tables first, and return a row count audit.

    Rejected records go to `rejected_records` with an `outcome` and a `reason`. A record is `invalid` if
    it violates its types or rules, `orphaned` if one of its parents was not loaded, and `repeated` if an
    earlier, otherwise valid record has the same primary or unique key. Reloading a delivery overwrites
    its rows.
    """
    spark = target.spark
    layer = target.for_deliveries(
        [row.delivery for row in deliveries(records).collect()]
    )
    parsed_tables = dict(
        zip(
            TABLES,
            map_concurrently(
                spark, lambda table: _parse_records(records, table), TABLES.values()
            ),
        )
    )

    def load_table(table: Table) -> DataFrame:
        rejected_df = _find_rejected_records(parsed_tables[table.name], table, layer)
        accepted_df = parsed_tables[table.name].join(
            rejected_df, "record_id", "left_anti"
        )
        layer.replace(table.name, accepted_df.select("delivery", *table.columns))
        return rejected_df

    with layer.updating():
        rejected_dfs = [
            df
            for level in get_load_order()
            for df in map_concurrently(spark, load_table, level)
        ]
        layer.replace(
            REJECTED_TABLE, records.join(union_all(rejected_dfs), "record_id")
        )
    return _audit_row_counts(records, layer)


def _parse_records(records: DataFrame, table: Table) -> DataFrame:
    """Parse and materialize a table's records. `fault` holds the parse error, or else the first violated value rule."""
    violation_exprs = [
        f"if(NOT ({rule}), 'broken_rule: {name}', NULL)"
        for name, rule in table.rules.items()
    ]
    parsed_df = parse_typed_records(records, table, ["record_id", "delivery"])
    return materialize(
        parsed_df.withColumn(
            "fault", F.expr(f"coalesce({', '.join(['fault', *violation_exprs])})")
        )
    )


def _find_rejected_records(
    parsed_df: DataFrame, table: Table, loaded_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the `record_id`, `outcome` and `reason` of each parsed record that fails validation."""
    rejected_df = parsed_df.filter("fault IS NOT NULL").selectExpr(
        "record_id", "'invalid' AS outcome", "fault AS reason"
    )
    valid_df = parsed_df.filter("fault IS NULL")
    if table.parents:
        rejected_df = materialize(
            rejected_df.union(_find_orphans(valid_df, table, loaded_tables))
        )
        valid_df = valid_df.join(rejected_df, "record_id", "left_anti")
    return materialize(rejected_df.union(_find_duplicates(valid_df, table)))


def _find_orphans(
    df: DataFrame, table: Table, loaded_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Return each orphaned record with its first unmatched foreign key.

    Null keys, such as a guest's customer id, are filtered out before the join.
    """
    unmatched_df = union_all(
        df.filter(f"{parent.key} IS NOT NULL")
        .join(loaded_tables[parent.name], ["delivery", parent.key], "left_anti")
        .selectExpr("record_id", f"{parent_index} AS place")
        for parent_index, parent in enumerate(table.parents)
    )
    reason = F.lit([f"unknown {parent.key}" for parent in table.parents])[
        F.min("place")
    ]
    return unmatched_df.groupBy("record_id").agg(
        F.lit("orphaned").alias("outcome"), reason.alias("reason")
    )


def _find_duplicates(df: DataFrame, table: Table) -> DataFrame:
    """Return the records that duplicate an earlier record's primary or unique key."""

    def find_duplicates_by_key(key_columns: Sequence[str]) -> DataFrame:
        key_exprs = (
            name if table.field(name).is_id else fold_case_and_accents(name).alias(name)
            for name in key_columns
        )
        keys_df = df.select("record_id", "delivery", *key_exprs)
        duplicates_df = repeats(
            keys_df,
            ["delivery", *key_columns],
            position="record_id",
            first="first_record",
        )
        return duplicates_df.selectExpr(
            "record_id",
            f"'{','.join(key_columns)} of record ' || first_record AS reason",
        )

    duplicates_df = find_duplicates_by_key([table.key])
    if table.unique:
        duplicates_df = (
            duplicates_df.union(find_duplicates_by_key(table.unique))
            .groupBy("record_id")
            .agg(F.min("reason").alias("reason"))
        )
    return duplicates_df.selectExpr("record_id", "'repeated' AS outcome", "reason")


def _audit_row_counts(records: DataFrame, layer: Layer) -> DataFrame:
    group_columns = ["delivery", "table_name"]
    partial_counts = [
        filter_by_tables(records).selectExpr(*group_columns, "1L AS rows_read"),
        layer[REJECTED_TABLE].selectExpr(
            *group_columns,
            *(
                f"bigint(outcome = '{outcome}') AS rows_{outcome}"
                for outcome in REJECTION_OUTCOMES
            ),
        ),
        count_rows({name: layer[name] for name in TABLES}, layer.per).withColumnRenamed(
            "row_count", "rows_loaded"
        ),
    ]
    return fill_missing_tables(
        sum_partial_totals(partial_counts, group_columns), records
    )
