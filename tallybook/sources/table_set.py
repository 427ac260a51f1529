"""Stored tables with atomic multi-table commits, for both Python and SQL readers.

A single version file lists the published version of every table. A *draft* is a transaction that stages its writes
in the same file, visible only to itself. Committing publishes all of them with one version file write.
"""

from collections.abc import Collection, Mapping
from dataclasses import dataclass, replace
from functools import cached_property
from typing import Self
from uuid import uuid4

from pyspark.sql import SparkSession

from tallybook.functions.text import identifier
from tallybook.sources.stored import StoredTable
from tallybook.sources.versions import VersionLog

_NO_DRAFT = {"draft_id": None, "drafted": {}}


@dataclass(frozen=True)
class TableSet:
    """The tables under ``path``. Writes outside a `draft` are committed immediately."""

    spark: SparkSession
    path: str
    draft_id: str | None = None
    pinned_state: Mapping | None = None

    def table(self, name: str, **table_options: object) -> StoredTable:
        """Return the named table, passing ``table_options`` to `StoredTable`."""
        return StoredTable(
            self.spark,
            f"{self.path}/{name}",
            **table_options,
            kept_in=_TableSetVersions(self, name),
        )

    def pinned(self) -> Self:
        """Return a snapshot of the current state, for consistent multi-table reads during concurrent writes."""
        return replace(self, pinned_state=self.state())

    def draft(self, resume: bool = False) -> Self:
        """Start a new draft and invalidate any open one, keeping its staged writes only if ``resume`` is set."""
        state, draft_id = self.state(), uuid4().hex
        self._versions.publish(
            state, draft_id=draft_id, drafted=state["drafted"] if resume else {}
        )
        return replace(self, draft_id=draft_id)

    def commit(self) -> None:
        """Publish all writes staged in this draft."""
        state = self.state()
        self._release({**state, **_NO_DRAFT}, state["drafted"])

    def name_in(self, schema: str, tables: Collection[str]) -> None:
        """Register ``tables`` as views in a catalog ``schema``. Each is created once written, then kept up to date."""
        state = self.state()
        views_by_schema = {
            **state["names"],
            schema: sorted({*state["names"].get(schema, []), *tables}),
        }
        if views_by_schema != state["names"]:
            self._versions.publish(state, names=views_by_schema)
        published_tables = state["published"].keys() & tables
        self._define_views(
            {schema: tables},
            {name: self._query(state, name) for name in published_tables},
        )

    def state(self) -> Mapping:
        """Return the version file's state. Raises if this draft is no longer active, blocking its reads and writes."""
        state = self.pinned_state or {
            "published": {},
            "names": {},
            **_NO_DRAFT,
            **self._versions.current(),
        }
        if self.draft_id and self.draft_id != state["draft_id"]:
            raise RuntimeError(f"Another run has begun to write {self.path}")
        return state

    def record(self, name: str, version: Mapping) -> None:
        """Stage a table's ``version`` in this draft, or else publish it and abort any draft that wrote to the table."""
        state = self.state()
        if self.draft_id:
            self._versions.publish(state, drafted={**state["drafted"], name: version})
        else:
            self._release(
                {**state, **_NO_DRAFT} if name in state["drafted"] else state,
                {name: version},
            )

    @cached_property
    def _versions(self) -> VersionLog:
        return VersionLog(self.spark, f"{self.path}/runs")

    def _release(self, state: Mapping, versions: Mapping) -> None:
        """Publish ``versions`` and update their views.

        Views can only be replaced one at a time, so each is first redefined to choose between its old and new
        rows based on the version file.
        """
        release_id = uuid4().hex
        released_versions = {
            name: {**version, "release": release_id}
            for name, version in versions.items()
        }
        new_state = {**state, "published": state["published"] | released_versions}
        view_names = versions.keys() & {
            name for names in state["names"].values() for name in names
        }
        queries = {name: self._query(new_state, name) for name in view_names}
        is_published = self._versions.mention(release_id)
        cutover_queries = {
            name: f"""SELECT * FROM ({self._query(state, name)}) WHERE NOT {is_published}
                UNION ALL SELECT * FROM ({query}) WHERE {is_published}"""
            for name, query in queries.items()
            if state["published"].get(name, {}).get("columns")
            == versions[name]["columns"]
        }
        self._define_views(state["names"], cutover_queries)
        self._versions.publish(new_state)
        self._define_views(state["names"], queries)

    def _define_views(
        self, views_by_schema: Mapping[str, Collection[str]], queries: Mapping[str, str]
    ) -> None:
        for schema, tables in views_by_schema.items():
            self.spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema}")
            for name in filter(queries.get, tables):
                self.spark.sql(
                    f"CREATE OR REPLACE VIEW {schema}.{identifier(name)} AS {queries[name]}"
                )

    def _query(self, state: Mapping, name: str) -> str:
        return replace(self, draft_id=None, pinned_state=state).table(name).query()


class _TableSetVersions(VersionLog):
    """Version log for a single table, backed by the version file of its `TableSet`."""

    def __init__(self, table_set: TableSet, name: str):
        super().__init__(table_set.spark, f"{table_set.path}/{name}")
        self._tables, self._name = table_set, name

    def current(self) -> dict:
        state = self._tables.state()
        visible_versions = state["published"] | (
            state["drafted"] if self._tables.draft_id else {}
        )
        return visible_versions.get(self._name, {"number": 0})

    def publish(self, base_version: Mapping, **changes: object) -> None:
        if base_version["number"] != self.current()["number"]:
            raise FileExistsError(f"{self._name} was written by another job")
        self._tables.record(
            self._name,
            {**base_version, **changes, "number": base_version["number"] + 1},
        )
