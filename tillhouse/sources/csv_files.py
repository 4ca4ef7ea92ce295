"""Read a folder of CSV files with headers into records.

Spark's multiline CSV reader uses one task per file. This module reads files as splittable text instead,
and merges lines into records only for files with a line break inside a quoted field.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from tillhouse.folders import Folder
from tillhouse.operators.frames import union_with_label, union_all
from tillhouse.operators.joins import broadcast_if_small
from tillhouse.operators.ordered import running_max, scan
from tillhouse.schema import TABLES
from tillhouse.scratch import materialize, materialize_and_measure
from tillhouse.sources.csv_records import (
    HEADER_COMMA_ESCAPE,
    SPLIT_FIELDS_SQL,
    QUOTED_TEXT_PATTERN,
)

# Alternative file names that exports use for a table.
FILE_ALIASES = {"product_returns": ("returns",)}

# Broadcast rows hold a split's path or a file's header. This many take about 200 MB and cover 100 TB of input.
_MAX_BROADCAST_SPLITS = 1_000_000

_UNCLOSED_QUOTE_PATTERN = (
    rf'^(?:(?:"{QUOTED_TEXT_PATTERN}"|[^,"]*+),)*+"{QUOTED_TEXT_PATTERN}\z'
)
_STRIP_TRAILING_CR_SQL = r"if(endswith(line, '\r'), left(line, length(line) - 1), line)"
_HEADER_NAME_SQL = (
    f"""translate(replace(name, '""', '"'), ',', '{HEADER_COMMA_ESCAPE}')"""
)
_HEADER_SQL = f"coalesce(array_join(transform({SPLIT_FIELDS_SQL}, name -> {_HEADER_NAME_SQL}), ','), '')"
_RECORD_COLUMNS = ("record_id", "header_id", "table_name", "line")


def read_csv_folder(
    spark: SparkSession, path: str, delivery: str | None = None
) -> DataFrame:
    """Read the records of one delivery. `delivery` defaults to the folder name.

    Each table is a file `<table>.csv` or a folder `<table>` of part files, each with a header. A
    table without a file has no records, which load validation reports. Blank lines are skipped.

    A file's first record is its header; a malformed header defines no columns. A record may span any number
    of lines. From an unclosed quote onward, each line is a separate record, and the first is malformed.
    """
    folder = Folder(spark, path)
    lines_by_table = {
        table: _read_lines(spark, file)
        for table, file in _find_table_files(folder).items()
    }
    lines = materialize(union_with_label(lines_by_table), compact=True)
    splits, stats = materialize_and_measure(
        _summarize_splits(lines), count="count(*)", multiline="bool_or(multiline)"
    )

    def maybe_broadcast(df: DataFrame) -> DataFrame:
        return broadcast_if_small(df, stats["count"], _MAX_BROADCAST_SPLITS)

    records = lines.join(maybe_broadcast(splits), ["file", "split"]).withColumn(
        "record_id", F.expr("place + shift")
    )
    if stats["multiline"]:
        merged_records = _merge_multiline_records(
            records.filter("multiline"), maybe_broadcast
        )
        records = union_all(
            [records.filter("NOT multiline").select(*_RECORD_COLUMNS), merged_records]
        )
    records = records.withColumn("line", F.expr(_STRIP_TRAILING_CR_SQL))
    headers = materialize(
        records.filter("record_id = header_id").selectExpr(
            "header_id", f"{_HEADER_SQL} AS header"
        )
    )
    return (
        records.filter("record_id > header_id AND line != ''")
        .join(maybe_broadcast(headers), "header_id")
        .select(
            "record_id",
            F.lit(delivery or folder.name).alias("delivery"),
            "table_name",
            "header",
            "line",
        )
    )


def _find_table_files(folder: Folder) -> dict[str, str]:
    existing_names = set(folder.names())
    files = {}
    for table in TABLES:
        candidates = (
            name + suffix
            for name in (table, *FILE_ALIASES.get(table, ()))
            for suffix in (".csv", "")
        )
        if file_name := next(
            (name for name in candidates if name in existing_names), None
        ):
            files[table] = (folder / file_name).path
    if not files:
        raise FileNotFoundError(f"no CSV file of any table in {folder.path}")
    return files


def _read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read physical lines, flagging those that end in quotes if started outside (`opens`) or inside (`stays_open`)."""
    return spark.read.text(path, lineSep="\n").selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS split",
        "monotonically_increasing_id() AS place",
        "value AS line",
        f"""contains(value, '"') AND value RLIKE r'{_UNCLOSED_QUOTE_PATTERN}' AS opens""",
        f"""NOT contains(value, '"') OR concat('"', value) RLIKE r'{_UNCLOSED_QUOTE_PATTERN}' AS stays_open""",
    )


def _summarize_splits(lines: DataFrame) -> DataFrame:
    """Return one row per file split, with file-level metadata and the offset (`shift`) from `place` to line number."""
    aggregations = (
        "min(place) AS first_place",
        r"min(if(line IN ('', '\r'), NULL, place)) AS first_filled",
        "count(*) AS lines",
        "bool_or(opens) AS opens",
    )
    return (
        lines.groupBy("file", "split")
        .agg(*map(F.expr, aggregations))
        .withColumn(
            "shift",
            F.expr("sum(lines) OVER (ORDER BY file, split) - lines - first_place + 1"),
        )
        .selectExpr(
            "file",
            "split",
            "shift",
            "min(first_filled + shift) OVER (PARTITION BY file) AS header_id",
            "bool_or(opens) OVER (PARTITION BY file) AS multiline",
        )
    )


def _merge_multiline_records(
    lines: DataFrame, maybe_broadcast: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Merge physical lines into records, including records that cross split boundaries."""
    split_window = Window.partitionBy("file", "split").orderBy("record_id")
    file_window = Window.partitionBy("file").orderBy("split")
    lines = _accumulate_quote_state(lines, split_window)
    split_end_states = lines.groupBy("file", "split").agg(
        *(F.max_by(name, "record_id").alias(name) for name in ("opens", "stays_open"))
    )
    split_start_states = _accumulate_quote_state(split_end_states, file_window).select(
        "file",
        "split",
        F.lag("opens", 1, False).over(file_window).alias("entered_open"),
    )
    lines = (
        lines.join(split_start_states, ["file", "split"])
        .withColumn("unfinished", F.expr("if(entered_open, stays_open, opens)"))
        .withColumn(
            "continues",
            F.coalesce(F.lag("unfinished").over(split_window), "entered_open"),
        )
        .select(*_RECORD_COLUMNS, "unfinished", "continues")
    )
    lines = materialize(lines, compact=True)
    record_start = running_max(F.expr("if(continues, NULL, record_id)"))
    fragments = materialize(
        scan(
            lines.filter("unfinished OR continues"),
            order=["record_id"],
            start=record_start,
        )
    )

    # An unclosed record (every line `unfinished`) runs to the end of its file, so there is at most one per file.
    unclosed_records = (
        fragments.groupBy("start")
        .agg(F.bool_and("unfinished").alias("unclosed"))
        .filter("unclosed")
    )
    merged_records = (
        fragments.join(maybe_broadcast(unclosed_records), "start", "left")
        .groupBy(
            F.expr("if(unclosed, record_id, start) AS record_id"),
            "header_id",
            "table_name",
        )
        .agg(
            F.expr(
                r"array_join(sort_array(collect_list(struct(record_id, line))).line, '\n') AS line"
            )
        )
    )
    return union_all(
        [
            lines.filter("NOT (unfinished OR continues)").select(*_RECORD_COLUMNS),
            materialize(merged_records),
        ]
    )


def _accumulate_quote_state(transitions: DataFrame, window: WindowSpec) -> DataFrame:
    """Replace `opens` and `stays_open` with the cumulative result of the transitions up to and including each row.

    A transition preserves the quote state, toggles it, or sets it unconditionally. The cumulative state is
    therefore the last value set (or the initial state), with any subsequent toggles applied.
    """
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    is_toggled = (
        F.count_if(F.expr("opens AND NOT stays_open")).over(running_window) % 2 == 1
    )
    last_set = F.last(
        F.expr("if(opens = stays_open, opens != _flipped, NULL)"), ignorenulls=True
    ).over(running_window)
    return (
        transitions.withColumn("_flipped", is_toggled)
        .withColumn("_set", last_set)
        .withColumns(
            {
                "opens": F.expr("coalesce(_set, false) != _flipped"),
                "stays_open": F.expr("coalesce(_set, true) != _flipped"),
            }
        )
        .drop("_flipped", "_set")
    )
