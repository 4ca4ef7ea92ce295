"""Layers: namespaces of Parquet tables, such as the raw layer and the warehouse."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.concurrency import map_concurrently
from tillhouse.folders import Folder
from tillhouse.functions.text import quoted
from tillhouse.scratch import create_scratch_folder
from tillhouse.sources.stored import StoredTable

_SAFE_NAME_PATTERN = "[a-z0-9_-]{1,60}"
# A single marker file lists a layer's partitions with incomplete updates, regardless of the number of deliveries.
_UNFINISHED_MARKER = "_UNFINISHED"


class Layer(Mapping[str, DataFrame]):
    """A folder with one subfolder per table, created on first write.

    During an update, or after an interrupted one, only the job updating the layer may read its tables.
    """

    per: tuple[str, ...] = ()
    """The columns that scope every key, join and aggregation in the layer."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)
        self._tables: dict[str, StoredTable] = {}
        self._parts = {"all"}
        self._is_updating = False

    @staticmethod
    def scratch(spark: SparkSession, label: str) -> Layer:
        """Create an empty layer in the cluster's shared scratch folder."""
        return Layer(spark, create_scratch_folder(spark, label).path)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self:
            raise KeyError(f"no table {name} in {self.folder.path}")
        if not self._is_updating:
            self.require_complete()
        return self._read(self.table(name))

    def _read(self, table: StoredTable) -> DataFrame:
        return table.read()

    def __contains__(self, name: object) -> bool:
        return self.table(str(name)).folder.exists()

    def __iter__(self) -> Iterator[str]:
        return (name for name in self.folder.names() if not name.startswith(("_", ".")))

    def __len__(self) -> int:
        return sum(1 for _ in self)

    def table(self, name: str) -> StoredTable:
        return self._tables.setdefault(name, StoredTable(self.folder / name))

    def lay_out(
        self, name: str, partition_by: str | None = None, cluster_by: Sequence[str] = ()
    ) -> None:
        """Set a table's partitioning and clustering, effective from its next overwrite."""
        self._tables[name] = StoredTable(
            self.folder / name, partition_by, cluster_by, gather=bool(partition_by)
        )

    def replace(self, name: str, df: DataFrame) -> None:
        self.table(name).create(df)

    def replace_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Overwrite the given tables concurrently, leaving the layer's other tables unchanged."""
        with self.updating():
            map_concurrently(
                self.spark, lambda name: self.replace(name, tables[name]), tables
            )

    @contextmanager
    def updating(self) -> Iterator[None]:
        """Mark a multi-table update as in progress. If it is interrupted, `require_complete` raises."""
        self.folder.write_note(
            _UNFINISHED_MARKER, "\n".join({*self._unfinished(), *self._parts})
        )
        self._is_updating = True
        try:
            yield
        finally:
            self._is_updating = False
        self.folder.write_note(
            _UNFINISHED_MARKER,
            "\n".join(part for part in self._unfinished() if not self._covers(part)),
        )

    def require_complete(self) -> None:
        """Raise if an incomplete update may have left a mix of old, new and partially written tables."""
        if any(map(self._covers, self._unfinished())):
            raise RuntimeError(
                f"the last update of {self.folder.path} did not finish; run it again first"
            )

    def _unfinished(self) -> list[str]:
        return (self.folder.read_note(_UNFINISHED_MARKER) or "").split()

    def _covers(self, part: str) -> bool:
        return True

    def publish(self, schema: str) -> None:
        """Register each table as `schema.table` in Spark's catalog, creating the schema if needed.

        Tables are registered as views, so they reflect later overwrites, and dropping them deletes no data.
        """
        self.require_complete()
        self.spark.sql(f"CREATE SCHEMA IF NOT EXISTS {quoted(schema)}")
        for name in self:
            view = f"{quoted(schema)}.{quoted(name)}"
            location = quoted((self.folder / name).uri)
            self.spark.sql(
                f"CREATE OR REPLACE VIEW {view} AS SELECT * FROM parquet.{location}"
            )

    def for_deliveries(self, delivery_names: Collection[str]) -> DeliveryLayer:
        return DeliveryLayer(self.spark, self.folder.path, delivery_names)


class DeliveryLayer(Layer):
    """A layer scoped to a set of deliveries. Other deliveries are never read or modified.

    Tables are partitioned by delivery, so the number of load jobs does not grow with the number of deliveries.
    A table without a `delivery` column, such as the calendar, is shared by all deliveries.
    """

    per = ("delivery",)

    def __init__(self, spark: SparkSession, path: str, delivery_names: Collection[str]):
        super().__init__(spark, path)
        self.names = sorted(delivery_names)
        self._parts = {_delivery_folder(name) for name in self.names}

    def table(self, name: str) -> StoredTable:
        return self._tables.setdefault(
            name, StoredTable(self.folder / name, partition_by="part")
        )

    def lay_out(
        self, name: str, partition_by: str | None = None, cluster_by: Sequence[str] = ()
    ) -> None:
        raise ValueError("the tables of deliveries are partitioned by delivery")

    def _read(self, table: StoredTable) -> DataFrame:
        """Read only these deliveries' partitions, since others may have different undeclared columns."""
        is_shared = not any(name.startswith("part=") for name in table.folder.names())
        return table.read() if is_shared else table.read(self._parts).drop("part")

    def replace(self, name: str, df: DataFrame) -> None:
        """Overwrite these deliveries' partitions of a table. Rows in `df` from other deliveries are ignored."""
        if "delivery" not in df.columns:
            self._tables[name] = StoredTable(self.folder / name)
            super().replace(name, df)
            return
        filtered_df = df.filter(F.col("delivery").isin(self.names))
        if len(self.names) == 1:
            self.table(name).replace(filtered_df.drop("part"), self._parts)
            return
        partition_expr = rf"if(delivery RLIKE r'^{_SAFE_NAME_PATTERN}\z', 'of-' || delivery, 'sha-' || sha2(delivery, 256))"
        self.table(name).replace(
            filtered_df.withColumn("part", F.expr(partition_expr)), self._parts
        )

    def _covers(self, part: str) -> bool:
        return part in self._parts


def get_single_delivery(tables: Mapping[str, DataFrame], table: str) -> str | None:
    """Return the single delivery that `tables` is scoped to, or None if `table` has no `delivery` column."""
    if "delivery" not in tables[table].columns:
        return None
    if not isinstance(tables, DeliveryLayer) or len(tables.names) != 1:
        raise ValueError(
            "ids mean nothing across the deliveries in a layer; name the one to work on"
        )
    return tables.names[0]


def _delivery_folder(name: str) -> str:
    """Return a delivery's partition value. Names are arbitrary text, so those that are not path-safe are hashed."""
    return (
        f"of-{name}"
        if re.fullmatch(_SAFE_NAME_PATTERN, name)
        else f"sha-{hashlib.sha256(name.encode()).hexdigest()}"
    )
