"""Stored layers that are replaced whole, and only by a refresh that succeeds.

A layer is a view.  A refresh writes each layer's rows to a new table, and when all are
written, points the views to them; each switch is a single step of the catalog.  Readers
so find the old layer or the new one, never none or a part.  If anything fails on the
way, the new tables go and the views stay, or go back.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from geozone.sources.catalog import _q, create_database


class Layers:
    """The refreshed layers of one database."""

    def __init__(self, spark: SparkSession, database: str, location: str | None = None):
        create_database(spark, database, location)
        self.spark, self.database = spark, database
        self._own: dict[str, str] = {}  # the table behind each layer, if it was written here

    def read(self, layer: str) -> DataFrame:
        return self.spark.table(f"{self.database}.{layer}")

    def exists(self, layer: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{layer}")

    @contextmanager
    def refresh(self) -> Iterator[Callable[[str, DataFrame], DataFrame]]:
        """Replace some layers together::

            with layers.refresh() as store:
                trips = store("trips", raw_trips)        # the rows as stored, for the next layer
                store("trips_by_day", count_days(trips))

        Readers see the new rows when the block ends, and the old ones if it raises.  The
        tables that this object wrote before are then dropped; a query that still reads
        them fails and can be repeated.  Tables of earlier runs are left in place, see
        ``unused``."""
        written: dict[str, str] = {}

        def store(layer: str, rows: DataFrame) -> DataFrame:
            if layer in written:
                raise ValueError(f"layer {layer} is stored twice in one refresh")
            table = written[layer] = f"{self.database}.{layer}__{uuid.uuid4().hex}"
            rows.write.format("parquet").saveAsTable(table)
            return self.spark.table(table)

        try:
            yield store
            self._publish(written)
        except BaseException:
            self._drop(written.values())
            raise
        replaced = [self._own[layer] for layer in written if layer in self._own]
        self._own.update(written)
        self._drop(replaced)

    def unused(self) -> list[str]:
        """Tables of this database that hold layer rows which no layer shows: replaced by
        a later run, or left by one that was killed.  Drop them when no refresh is running."""
        names = {t.name: t.tableType for t in self.spark.catalog.listTables(self.database) if not t.isTemporary}
        shown = {self._source(name) for name, kind in names.items() if kind == "VIEW"}
        return sorted(f"{self.database}.{name}" for name in names if "__" in name and f"SELECT * FROM {_q(f'{self.database}.{name}')}" not in shown)

    def _source(self, layer: str) -> str | None:
        """The query behind a layer; None if there is no such layer."""
        if not self.exists(layer):
            return None
        facts = {r.col_name: r.data_type for r in self.spark.sql(f"DESCRIBE TABLE EXTENDED {_q(f'{self.database}.{layer}')}").collect()}
        if facts.get("Type") != "VIEW":
            raise ValueError(f"{self.database}.{layer} is a table, not a refreshed layer")
        return facts["View Text"]

    def _show(self, layer: str, source: str | None, existed: bool) -> None:
        name = _q(f"{self.database}.{layer}")
        if source is None:
            self.spark.sql(f"DROP VIEW {name}")
        else:
            # Replacing a view would drop it first; altering it is one step.
            self.spark.sql(f"ALTER VIEW {name} AS {source}" if existed else f"CREATE VIEW {name} AS {source}")

    def _publish(self, written: dict[str, str]) -> None:
        before = {layer: self._source(layer) for layer in written}
        switched = []
        try:
            for layer, table in written.items():
                self._show(layer, f"SELECT * FROM {_q(table)}", existed=before[layer] is not None)
                switched.append(layer)
        except BaseException:
            for layer in reversed(switched):
                self._show(layer, before[layer], existed=True)
            raise

    def _drop(self, tables) -> None:
        for table in tables:
            self.spark.sql(f"DROP TABLE IF EXISTS {_q(table)} PURGE")
