"""The sales and returns reports as SQL table functions, for SQL-only users and tools.

    SELECT * FROM sales_metrics(DATE'2024-01-01', DATE'2024-12-31')

They return the same rows as `sales.sales_metrics` and `returns.returns_analysis`.
"""

from __future__ import annotations

from collections.abc import Mapping
from importlib.resources import files
from string import Template
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.money import cast_money_to_decimal
from tillhouse.period import Period

# Maps each procedure to the warehouse tables it reads.
PROCEDURES = {
    "sales_metrics": ("fact_sales",),
    "returns_analysis": ("dim_product", "fact_sales_item", "fact_returns"),
}


def register(
    spark: SparkSession, warehouse: Mapping[str, DataFrame], *names: str
) -> None:
    """Register the named procedures (all by default) in the session. They read `warehouse` until re-registered."""
    for name in names or PROCEDURES:
        _create_function(spark, warehouse, name, function=name)


def call(
    spark: SparkSession, warehouse: Mapping[str, DataFrame], name: str, period: Period
) -> DataFrame:
    """Call a procedure by name on `warehouse` without affecting the session's views or registered procedures."""
    function = f"{name}_{uuid4().hex}"
    views = _create_function(spark, warehouse, name, function)
    try:
        return spark.sql(
            f"SELECT * FROM {function}(DATE'{period.start}', DATE'{period.end}')"
        )
    finally:
        spark.sql(f"DROP TEMPORARY FUNCTION {function}")
        for view in views:
            spark.catalog.dropTempView(view)


def _create_function(
    spark: SparkSession, warehouse: Mapping[str, DataFrame], name: str, function: str
) -> list[str]:
    """Create `function` over dedicated temporary views and return the view names."""
    if name not in PROCEDURES:
        raise ValueError(
            f"unknown procedure {name!r}; choose from {', '.join(PROCEDURES)}"
        )
    views = {table: f"_{function}_{table}" for table in PROCEDURES[name]}
    for table, view in views.items():
        cast_money_to_decimal(warehouse[table]).createOrReplaceTempView(view)
    sql_template = (
        files(__package__)
        .joinpath("routines", f"{name}.sql")
        .read_text(encoding="utf-8")
    )
    spark.sql(Template(sql_template).substitute(views, function=function))
    return list(views.values())
