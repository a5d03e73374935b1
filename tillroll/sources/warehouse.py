"""Warehouse tables under fixed names, replaced whole and together.

A table has two folders, its slots.  A new version is written to the slot
that readers don't see.  Then one statement, which replaces the view
``current_slots`` of the database, moves readers to the new versions of all
tables concerned.  A job that stops before leaves the old versions as they
were, and its rerun writes over what it left.  The old version stays in its
slot until the next replacement, so queries that read it can finish.

Tables are views, so the catalog must be one that all readers share.  One job
at a time may replace tables of a database.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

LAYERS = ("staging", "marts", "published")
SLOTS = ("a", "b")


@dataclass(frozen=True)
class Warehouse:
    """Databases ``staging``, ``marts`` and ``published``, with ``prefix``
    before their names.  Files lie under ``root``, or the session's warehouse
    folder."""

    spark: SparkSession
    prefix: str = ""
    root: str | None = None

    def _database(self, layer: str) -> str:
        if layer not in LAYERS:
            raise ValueError(f"unknown layer {layer!r}; expected one of {LAYERS}")
        return self.prefix + layer

    def _folder(self, layer: str, name: str) -> str:
        root = self.root or self.spark.conf.get("spark.sql.warehouse.dir")
        return f"{root.rstrip('/')}/{self._database(layer)}_tables/{name}"

    def _current(self, layer: str) -> dict[str, str]:
        view = f"{self._database(layer)}.current_slots"
        return dict(self.spark.table(view).collect()) if self.spark.catalog.tableExists(view) else {}

    def _spare(self, layer: str, name: str) -> str:
        slot = SLOTS[self._current(layer).get(name) == SLOTS[0]]
        return f"{self._folder(layer, name)}/slot={slot}"

    def stage(self, layer: str, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Write new versions that readers don't see yet, and read them back."""
        out = {}
        for name, df in tables.items():
            path = self._spare(layer, name)
            df.write.mode("overwrite").parquet(path)
            out[name] = self.spark.read.schema(df.schema).parquet(path)
        return out

    def switch(self, layer: str, names: Iterable[str]) -> None:
        """Show readers the staged versions of all ``names`` at once."""
        database, current = self._database(layer), self._current(layer)
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
        slots = current | {name: SLOTS[current.get(name) == SLOTS[0]] for name in names}
        rows = ", ".join(f"('{name}', '{slot}')" for name, slot in slots.items())
        self.spark.sql(f"CREATE OR REPLACE VIEW {database}.current_slots AS SELECT * FROM VALUES {rows} AS v(name, slot)")
        for name in slots.keys() - current.keys():
            self.spark.sql(f"CREATE OR REPLACE VIEW {database}.{name} AS SELECT * EXCEPT (slot) "
                           f"FROM parquet.`{self._folder(layer, name)}` "
                           f"WHERE slot = (SELECT slot FROM {database}.current_slots WHERE name = '{name}')")

    def clear_spare(self, layer: str, tables: Mapping[str, DataFrame]) -> None:
        """Empty the slots that readers of ``tables`` don't see."""
        for name, df in tables.items():
            self.spark.createDataFrame([], df.schema).write.mode("overwrite").parquet(self._spare(layer, name))

    def replace(self, layer: str, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Replace all of ``tables`` and read them back."""
        out = self.stage(layer, tables)
        self.switch(layer, tables)
        return out

    def table(self, layer: str, name: str) -> DataFrame:
        """The version of a table that readers see."""
        return self.spark.table(f"{self._database(layer)}.{name}")

    def count(self, layer: str, name: str) -> int:
        """How many rows readers find in a table; none if it has no version yet."""
        return self.table(layer, name).count() if name in self._current(layer) else 0
