"""Atomic commits through small version files, so that readers never see a partial write."""

import json
from collections.abc import Collection, Mapping
from functools import cached_property, lru_cache
from uuid import uuid4

from pyspark.sql import SparkSession

from tallybook.functions.text import identifier, quoted
from tallybook.sources.files import HadoopFolder


class VersionLog:
    """Commit log for the data under ``path``. Each write creates new directories (*layers*), then records them here."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, path
        # Version files are immutable, so the most recently read one can be cached.
        self._text_of = lru_cache(1)(lambda filename: self._files.read_text(filename))

    def current(self) -> dict:
        """Return the latest committed version's metadata. Its ``number`` is 0 if nothing has been committed."""
        filename = self._files.last_name_like("*.json")
        return json.loads(self._text_of(filename)) if filename else {"number": 0}

    def new_layer(self) -> str:
        """Generate a unique layer directory name for the next version."""
        return f"layer-{self.current()['number'] + 1:010d}-{uuid4().hex}"

    def publish(self, base_version: Mapping, **changes: object) -> None:
        """Commit ``changes`` on top of ``base_version``. Fails if another job has committed since that version."""
        version = {**base_version, **changes, "number": base_version["number"] + 1}
        self._files.publish_text(
            f"{version['number']:010d}.json",
            json.dumps(version),
            f"{uuid4().hex}.draft",
        )

    def mention(self, text: str) -> str:
        """Return a SQL predicate that becomes true once a version containing ``text`` is published."""
        files_glob = identifier(f"{self._path}/versions/*.json")
        return f"EXISTS (SELECT 1 FROM text.{files_glob} WHERE contains(value, {quoted(text)}))"

    def superseded(self, in_use: Collection[str]) -> list[str]:
        """Return the paths of old version files and of layers not ``in_use``, excluding in-progress writes."""
        pending_prefix = f"layer-{self.current()['number'] + 1:010d}"
        names = HadoopFolder(self._spark, self._path).names()
        layers = [
            name
            for name in names
            if name.startswith("layer-") and name < pending_prefix
        ]
        old_files = [
            f"versions/{name}" for name in self._files.names_like("*.json")[:-1]
        ]
        return [
            f"{self._path}/{name}"
            for name in (*layers, *old_files)
            if name not in in_use
        ]

    @cached_property
    def _files(self) -> HadoopFolder:
        return HadoopFolder(self._spark, f"{self._path}/versions")
