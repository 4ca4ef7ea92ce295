"""Report job that runs the sales and returns procedures for a period and formats the results for display."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.analytics import procedures
from tillhouse.analytics.returns import refund_impact_order
from tillhouse.functions.display import format_for_display
from tillhouse.operators.frames import union_with_label
from tillhouse.period import REPORT_YEAR, Period
from tillhouse.sources.layer import Layer, get_single_delivery

REPORT_TABLE = "analytics_report"


def publish_report(
    warehouse: Mapping[str, DataFrame],
    target: Layer,
    start_date: str = REPORT_YEAR.start.isoformat(),
    end_date: str = REPORT_YEAR.end.isoformat(),
) -> DataFrame:
    """Build the report for the period between two ISO dates, overwrite the stored report, and return it.

    The report has a `sales` and a `returns` section; `cells` holds each row's pipe-delimited values.
    """
    period = Period.parse(start_date, end_date)
    delivery = get_single_delivery(warehouse, "fact_sales")
    call_procedure = partial(procedures.call, target.spark, warehouse, period=period)
    sections = {
        "sales": _format_section(call_procedure("sales_metrics"), ["month"]),
        "returns": _format_section(
            call_procedure("returns_analysis"), refund_impact_order()
        ),
    }
    report = union_with_label(sections, "section")
    target.replace(
        REPORT_TABLE,
        report if delivery is None else report.withColumn("delivery", F.lit(delivery)),
    )
    return target[REPORT_TABLE]


def _format_section(df: DataFrame, order_by: list) -> DataFrame:
    # An unpartitioned window is safe here: there is only one row per month or category.
    numbered_df = df.withColumn(
        "row_no", F.row_number().over(Window.orderBy(*order_by)).cast("bigint")
    )
    return format_for_display(numbered_df, df.columns).select(
        "row_no", F.concat_ws("|", *df.columns).alias("cells")
    )
