"""JDBC access to the operational database."""

from __future__ import annotations

import logging
import math
import tempfile
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.concurrency import map_concurrently
from tillhouse.folders import Folder
from tillhouse.schema import TABLES, Table, get_load_order
from tillhouse.scratch import materialize, is_local_mode

log = logging.getLogger(__name__)

URL_SETTING = "spark.tillhouse.database.url"
ROWS_PER_CALL = 10_000
WRITE_ATTEMPTS = 3


class _TableStats(NamedTuple):
    """A table's row count and primary key range."""

    rows: int
    lowest: int | None
    highest: int | None


@dataclass(frozen=True)
class Database:
    """A JDBC database, configured with a URL, `options` such as user and password, and table name overrides.

    `connections` limits how many tasks read or write one table at a time. `declares_keys` adds a
    primary key constraint to the tables that `append` creates.
    """

    spark: SparkSession
    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    table_names: Mapping[str, str] = field(default_factory=dict)
    connections: int = 8
    declares_keys: bool = True

    def read(self, table: Table) -> DataFrame:
        """Read the full table in parallel, partitioned by primary key range."""
        stats = self._extent(table)
        if stats.lowest is None:
            return self._load(self._name(table))
        return self._load(
            self._name(table),
            partitionColumn=table.key,
            # The bounds only determine partition boundaries, and Spark parses them as signed 64-bit integers.
            lowerBound=min(int(stats.lowest), 2**63 - 1),
            upperBound=min(int(stats.highest), 2**63 - 1),
            numPartitions=min(self.connections, math.ceil(stats.rows / ROWS_PER_CALL)),
        )

    def read_all(self) -> dict[str, DataFrame]:
        return dict(
            zip(TABLES, map_concurrently(self.spark, self.read, TABLES.values()))
        )

    def append(self, table: Table, df: DataFrame) -> None:
        """Append rows whose primary key is not already in the table, creating the table if needed.

        Spark reruns a task that is lost just after it commits. The primary key constraint then rejects the
        duplicates, which fails the write, and the next attempt inserts only the missing rows. If the
        table has no primary key, the final row count check detects the duplicates.
        """
        self._create_if_absent(table, df)
        initial_count = self._extent(table).rows
        pending_df = self._missing(table, df) if initial_count else df
        expected_count = initial_count + pending_df.count()
        for attempt in range(1, WRITE_ATTEMPTS + 1):
            try:
                self._write(table, pending_df)
                break
            except Py4JJavaError:
                if attempt == WRITE_ATTEMPTS:
                    raise
                log.warning(
                    "attempt %d to append to %s failed; trying the missing rows",
                    attempt,
                    self._name(table),
                )
                pending_df = self._missing(table, pending_df)
        if (actual_count := self._extent(table).rows) != expected_count:
            raise RuntimeError(
                f"{self._name(table)} holds {actual_count} rows after the load instead of {expected_count}"
            )

    def append_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Append all eight tables in dependency order, parents before children."""
        for level in get_load_order():
            map_concurrently(
                self.spark, lambda table: self.append(table, tables[table.name]), level
            )

    def _name(self, table: Table) -> str:
        return self.table_names.get(table.name, table.name)

    def _quoted_key(self, table: Table) -> str:
        return self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(
            self.url
        ).quoteIdentifier(table.key)

    def _create_if_absent(self, table: Table, df: DataFrame) -> None:
        # A literal makes Spark declare the key column NOT NULL. Spark cannot declare the primary key itself.
        non_null_key = F.lit(0).cast(df.schema[table.key].dataType)
        try:
            self._write(
                table, df.limit(0).withColumn(table.key, non_null_key), mode="error"
            )
        except AnalysisException as exc:
            if "already exists" not in str(exc):
                raise
            return
        if self.declares_keys:
            add_key_sql = f"ALTER TABLE {self._name(table)} ADD PRIMARY KEY ({self._quoted_key(table)})"
            # Without a fetch size the connection stays in auto-commit mode, so the statement takes effect.
            self._load(
                self._name(table), sessionInitStatement=add_key_sql, fetchsize=0
            ).count()

    def _missing(self, table: Table, df: DataFrame) -> DataFrame:
        return materialize(
            df.join(self.read(table).select(table.key), table.key, "left_anti")
        )

    def _extent(self, table: Table) -> _TableStats:
        key = self._quoted_key(table)
        aggregations = (
            f"count(*) AS row_total, min({key}) AS lowest, max({key}) AS highest"
        )
        return _TableStats(
            *self._load(
                f"(SELECT {aggregations} FROM {self._name(table)}) measured"
            ).first()
        )

    def _write(self, table: Table, df: DataFrame, mode: str = "append") -> None:
        writer = df.write.options(
            batchsize=ROWS_PER_CALL, numPartitions=self.connections
        )
        writer.jdbc(
            self.url, self._name(table), mode=mode, properties=dict(self.options)
        )

    def _load(self, relation: str, **options) -> DataFrame:
        reader = self.spark.read.option("fetchsize", ROWS_PER_CALL).options(**options)
        return reader.jdbc(self.url, relation, properties=dict(self.options))


def get_configured_database(spark: SparkSession) -> Database:
    """Return the database configured by `spark.tillhouse.database.url`.

    In local mode, an unset URL falls back to a new embedded Derby database that lasts until the program
    exits. No other process can open it, so a cluster must configure an external database.
    """
    if url := spark.conf.get(URL_SETTING, None):
        return Database(spark, url)
    if not is_local_mode(spark):
        raise RuntimeError(
            f"set {URL_SETTING} to a database that every executor can reach"
        )
    derby_home = (
        Folder(spark, f"file:{tempfile.gettempdir()}")
        .new_temporary("tillhouse-derby")
        .path.removeprefix("file:")
    )
    spark._jvm.System.getProperties().putIfAbsent(
        "derby.stream.error.file", f"{derby_home}/derby.log"
    )
    url = f"jdbc:derby:{derby_home}/operational"
    spark.read.jdbc(f"{url};create=true", "sys.systables")
    # Skip primary keys: local mode has no separate executor to lose, and Derby is slow to index parallel writes.
    return Database(spark, url, declares_keys=False)
