"""Primary key and referential integrity checks."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.cleaning.ids import infer_id_modes, normalized_cells
from tillhouse.functions import bitmaps
from tillhouse.operators.frames import explode_variants, union_all
from tillhouse.operators.joins import broadcast_if_small, adaptive_skew_join
from tillhouse.quality.findings import Check
from tillhouse.schema import FIELDS, INTEGER_TYPES, TABLES, Field
from tillhouse.scratch import materialize, materialize_and_measure
from tillhouse.sources.csv_records import case_by_field_sql, field_labels_sql

PRIMARY_KEYS = tuple(table.fields[0] for table in TABLES.values())
FOREIGN_KEYS = {
    table.field(parent.key): parent
    for table in TABLES.values()
    for parent in table.parents
}
KEY_FIELDS = (*PRIMARY_KEYS, *FOREIGN_KEYS)

KEY_CHECKS = (
    *(
        Check(name, key.table, key.name)
        for name in ("null_key", "duplicate_key")
        for key in PRIMARY_KEYS
    ),
    *(Check("orphan", key.table, key.name) for key in FOREIGN_KEYS),
)

# A key family is a primary key followed by the foreign keys that reference it. All share the same column name.
_KEY_FAMILIES = [
    [key for key in KEY_FIELDS if key.name == primary_key.name]
    for primary_key in PRIMARY_KEYS
]
_FAMILY_OF_CELL = case_by_field_sql(
    {key: str(index) for index, family in enumerate(_KEY_FAMILIES) for key in family}
)
_MEMBER_OF_CELL = case_by_field_sql(
    {key: str(index) for family in _KEY_FAMILIES for index, key in enumerate(family)}
)


def validate_table_keys(tables: Mapping[str, DataFrame]) -> DataFrame | None:
    """Count null, duplicate and orphan keys in the tables, or return None if the pre-check finds no violations.

    Integer ids are pre-checked with bitmaps, so only key families with violations are counted row by row.
    """
    key_fields = [key for key in KEY_FIELDS if key.name in tables[key.table].columns]
    ids_df = _unpivot_keys(tables, key_fields)
    if dict(ids_df.dtypes)["id"] not in INTEGER_TYPES:
        return count_key_violations(ids_df)
    invalid_fields = [
        key
        for family in _find_invalid_families(ids_df)
        for key in family
        if key in key_fields
    ]
    return (
        count_key_violations(_unpivot_keys(tables, invalid_fields))
        if invalid_fields
        else None
    )


def _unpivot_keys(
    tables: Mapping[str, DataFrame], key_fields: Sequence[Field]
) -> DataFrame:
    """Unpivot the given key columns into (`field_no`, `id`) rows."""
    exprs_by_table = defaultdict(list)
    for key in key_fields:
        exprs_by_table[key.table].append(
            {"field_no": str(FIELDS.index(key)), "id": key.name}
        )
    return union_all(
        explode_variants(tables[name], [], exprs)
        for name, exprs in exprs_by_table.items()
    )


def _find_invalid_families(ids_df: DataFrame) -> list[list[Field]]:
    """Return the key families that have a null or duplicate primary key, or an orphan foreign key."""
    keys_df = ids_df.selectExpr(
        f"{_FAMILY_OF_CELL} AS family", f"{_MEMBER_OF_CELL} = 0 AS defines", "id"
    )
    invalid_df = _find_invalid_blocks(
        keys_df, ["family", bitmaps.block_index("id")], bitmaps.bit_mask("id")
    )
    return [
        _KEY_FAMILIES[index]
        for index in invalid_df.agg(F.collect_set("family")).first()[0]
    ]


def _find_invalid_blocks(
    keys_df: DataFrame, block_exprs: Sequence[str], mask_sql: str
) -> DataFrame:
    """Return the bitmap blocks that contain a null or duplicate primary key, or an orphan foreign key."""
    agg_exprs = (
        "count_if(defines) AS rows",
        f"bit_or(if(defines, {mask_sql}, 0)) AS defined",
        f"bit_or({mask_sql}) AS used",
    )
    blocks_df = keys_df.groupBy(*map(F.expr, block_exprs)).agg(*map(F.expr, agg_exprs))
    return blocks_df.filter("bit_count(defined) != rows OR used != defined")


def validate_delivery_keys(ids_df: DataFrame) -> DataFrame | None:
    """Run `count_key_violations` per `delivery` on unpivoted string ids, or return None if the pre-check passes.

    The ids are pre-checked, using bitmaps for canonical integers, so only the key families
    with violations in a delivery are counted per id.
    """
    keys_df = ids_df.selectExpr("*", f"{_FAMILY_OF_CELL} AS family")
    parsed_df = keys_df.selectExpr(
        "*",
        f"{_MEMBER_OF_CELL} = 0 AS defines",
        f"{bitmaps.parse_canonical_integer('id')} AS number",
    )
    # Each id that is not a canonical integer gets its own single-bit block.
    mask_sql = f"if(text IS NULL, {bitmaps.bit_mask('number')}, 1L)"
    classified_df = parsed_df.selectExpr("*", "if(number IS NULL, id, NULL) AS text")
    blocks_df = _find_invalid_blocks(
        classified_df,
        ["delivery", "family", "text", bitmaps.block_index("number")],
        mask_sql,
    )
    scope = F.struct("delivery", "family")
    invalid_df, metrics = materialize_and_measure(
        blocks_df.select(scope.alias("scope")).distinct(), count="count(*)"
    )
    if not metrics["count"]:
        return None
    candidates_df = keys_df.join(
        broadcast_if_small(invalid_df, metrics["count"]),
        scope == F.col("scope"),
        "left_semi",
    )
    return count_key_violations(candidates_df, ["delivery"])


def _find_invalid_ids(ids_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return each (`family`, `id`) whose id is null or does not occur exactly once as a primary key.

    `uses_<n>` counts the id's occurrences in the family's n-th key column. A single aggregation replaces
    eleven joins with one shuffle, and map-side partial aggregation reduces hot keys before that shuffle.
    """
    count_exprs = (
        f"count_if(member = {index}) AS uses_{index}"
        for index in range(max(map(len, _KEY_FAMILIES)))
    )
    return (
        ids_df.selectExpr(
            *group_cols,
            f"{_FAMILY_OF_CELL} AS family",
            f"{_MEMBER_OF_CELL} AS member",
            "id",
        )
        .groupBy(*group_cols, "family", "id")
        .agg(*map(F.expr, count_exprs))
        .filter("id IS NULL OR uses_0 != 1")
    )


def count_key_violations(
    ids_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count null, duplicate and orphan keys for all tables from unpivoted key values."""
    violations = {}
    for family_index, (primary_key, *foreign_keys) in enumerate(_KEY_FAMILIES):
        in_family = f"family = {family_index}"
        violations[Check("null_key", primary_key.table, primary_key.name)] = (
            f"if({in_family} AND is_null, uses_0, 0)"
        )
        violations[Check("duplicate_key", primary_key.table, primary_key.name)] = (
            f"if({in_family}, repeats, 0)"
        )
        for member_index, key in enumerate(foreign_keys, 1):
            violations[Check("orphan", key.table, key.name)] = (
                f"if({in_family} AND is_unknown, uses_{member_index}, 0)"
            )

    invalid_df = _find_invalid_ids(ids_df, group_cols)
    sum_exprs = [
        f"sum({name}) AS {name}"
        for name in invalid_df.columns
        if name.startswith("uses_")
    ]
    summary_df = (
        invalid_df.selectExpr(
            "*", "id IS NULL AS is_null", "id IS NOT NULL AND uses_0 = 0 AS is_unknown"
        )
        .groupBy(*group_cols, "family", "is_null", "is_unknown")
        .agg(*map(F.expr, [*sum_exprs, "sum(greatest(uses_0 - 1, 0)) AS repeats"]))
    )
    return explode_variants(
        summary_df,
        group_cols,
        (check.finding(count_sql) for check, count_sql in violations.items()),
    )


def find_invalid_primary_keys(records: DataFrame) -> DataFrame:
    """Return one row per null or duplicate primary key value, after id normalisation.

    `variants` counts the distinct CSV lines with that key. Only lines with invalid keys are shuffled.
    """
    id_modes = infer_id_modes(records, PRIMARY_KEYS)
    key_cols = ["delivery", "field_no", "id"]
    counts_df = (
        normalized_cells(records, id_modes, PRIMARY_KEYS, ["delivery"])
        .groupBy(*key_cols)
        .count()
    )
    invalid_df = materialize(
        counts_df.filter("id IS NULL OR count > 1").select(*key_cols)
    )

    # Ids are never empty, so the empty string is a safe sentinel that lets null keys match in the join.
    keys_df = normalized_cells(
        records, id_modes, PRIMARY_KEYS, ["record_id", "delivery", "line"]
    )
    keys_df, invalid_df = (df.fillna("", ["id"]) for df in (keys_df, invalid_df))
    agg_exprs = (
        "min(record_id) AS first_record_id",
        "count(*) AS record_count",
        "count(DISTINCT line) AS variants",
    )
    return (
        adaptive_skew_join(keys_df, invalid_df, key_cols, "left_semi")
        .groupBy(*key_cols)
        .agg(*map(F.expr, agg_exprs))
        .selectExpr(
            "first_record_id",
            "delivery",
            field_labels_sql(PRIMARY_KEYS)[0],
            "nullif(id, '') AS key_value",
            "record_count",
            "record_count - 1 AS duplicates",
            "variants",
        )
    )


def find_orphan_records(records: DataFrame) -> DataFrame:
    """Return one row per record and foreign key whose value has no parent in the same delivery.

    Orphan ids are found by aggregation. There are usually few, in which case the records are not shuffled.
    """
    id_modes = infer_id_modes(records, KEY_FIELDS)
    join_keys = ["delivery", "family", "id"]
    invalid_df = _find_invalid_ids(
        normalized_cells(records, id_modes, KEY_FIELDS, ["delivery"]), ["delivery"]
    )
    orphan_ids_df = materialize(
        invalid_df.filter("id IS NOT NULL AND uses_0 = 0").select(*join_keys)
    )

    child_df = normalized_cells(
        records, id_modes, list(FOREIGN_KEYS), ["record_id", "delivery"]
    )
    orphans_df = adaptive_skew_join(
        child_df.selectExpr("*", f"{_FAMILY_OF_CELL} AS family"),
        orphan_ids_df,
        join_keys,
        "left_semi",
    )
    table_name, column_name = field_labels_sql(list(FOREIGN_KEYS))
    parent_table = case_by_field_sql(
        {key: f"'{parent.name}'" for key, parent in FOREIGN_KEYS.items()}
    )
    return orphans_df.selectExpr(
        "record_id",
        column_name,
        "delivery",
        table_name,
        f"{parent_table} AS parent_table",
        "id AS orphan_value",
    )
