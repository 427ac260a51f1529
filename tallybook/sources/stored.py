"""Versioned merge-on-read Parquet tables that support overwrites and upserts with concurrent readers.

Every write goes to a new folder, called a *layer*, and is then committed by publishing a small version file
that lists the table's layers. As a result, an interrupted job leaves the table unchanged, a job can read the
table it overwrites, and a small change needs only a small write. Only one writer per table is supported at a time.
"""

import logging
from collections import Counter
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date
from math import inf

from pyspark.sql import DataFrame, SparkSession

from tallybook.functions.dates import month_index, trunc_to_month
from tallybook.functions.frames import derive, over, project, summarize
from tallybook.functions.money import AMOUNT_TYPE, TOTAL_TYPE, cast_total
from tallybook.functions.text import identifier, is_one_of
from tallybook.operators.sieve import apply_bloom_filter
from tallybook.sources.buckets import BucketSpec
from tallybook.sources.files import HadoopFolder
from tallybook.sources.versions import VersionLog

log = logging.getLogger(__name__)

MONTH_COLUMN = "month_start"
DELETED_COLUMN = "is_deleted"
MAX_CHANGE_LAYERS = 12

# Maximum number of changed keys to broadcast. Broadcasting lets readers avoid shuffling the unchanged rows.
# Keys that differ only by month share a 64-bit bitmap and count as one.
MAX_BROADCAST_KEYS = 2_000_000

# Placeholder month for tables that are not partitioned by date.
_DEFAULT_PARTITION = "all"

Label = Mapping[str, object]


@dataclass(frozen=True)
class StoredTable:
    """A versioned Parquet table stored at ``path``.

    `merge` requires a ``key``. If ``dated_by`` names a non-null date column, the table is partitioned by its
    month as `MONTH_COLUMN`, which may be part of the key; all rows for a key must be in the same partition.
    A ``bucketed`` table is instead bucketed by the first key column, with the bucket count defaulting to the
    session's shuffle partition count. A write's ``label`` is commit metadata recording what it completed, such
    as a run date. Version files are stored in the table's folder unless ``kept_in`` specifies another version log.

    The ``sums`` columns are always read as decimal(28,2). They may be written as decimal(18,2), which Parquet stores
    as integers and is much cheaper to write and read. ``file_options`` are passed to the writer for every layer.
    """

    spark: SparkSession
    path: str
    key: tuple[str, ...] = ()
    dated_by: str | None = None
    bucketed: bool = False
    kept_in: VersionLog | None = None
    sums: tuple[str, ...] = ()
    file_options: Mapping[str, str] = field(default_factory=dict, compare=False)

    @property
    def name(self) -> str:
        """The table name, taken from the last path component."""
        return self.path.rsplit("/", 1)[-1]

    @property
    def label(self) -> Label | None:
        """The label of the latest commit, or ``None`` if nothing has been committed."""
        return self._version()["label"]

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self.label is not None

    def read(self, with_month: bool = False) -> DataFrame:
        """Read the current snapshot, which later writes do not affect. Filters on `MONTH_COLUMN` prune partitions."""
        return self._read(self._version(), with_month)

    def lookup(self, keys: DataFrame) -> DataFrame:
        """Return the rows, including `MONTH_COLUMN`, that match ``keys`` on the key columns it contains.

        Rows are filtered during the scan with a Bloom filter, so the result may include false positives.
        Other buckets are pruned, as are other month partitions if ``keys`` has `MONTH_COLUMN`.
        """
        version = self._version()
        if MONTH_COLUMN in keys.columns:
            version = _prune_to_months(
                version,
                [
                    month.isoformat()
                    for (month,) in keys.select(MONTH_COLUMN).distinct().collect()
                ],
            )
        return self._read(
            version,
            True,
            keys=keys.select([name for name in self.key if name in keys.columns]),
        )

    def replace(
        self,
        rows: DataFrame,
        label: Label | None = None,
        buckets: int = 0,
        **writer_options: str,
    ) -> None:
        """Overwrite the table with ``rows``. For a bucketed table, a nonzero ``buckets`` sets the bucket count."""
        version = self._version()
        rows = self._with_month(rows)
        bucket_spec = BucketSpec(self.key, buckets) if buckets else None
        self._publish(
            version, rows, [self._write_whole(rows, writer_options, bucket_spec)], label
        )

    def replace_months(
        self,
        rows: DataFrame,
        months: Iterable[date],
        label: Label | None = None,
        changes: DataFrame | None = None,
    ) -> None:
        """Overwrite the given month partitions with their ``rows``, and `merge` any ``changes`` in the same commit.

        Other partitions are preserved, as is the label unless a new one is given.
        """
        target_months = {month.replace(day=1).isoformat() for month in months}
        version = self._version()
        rows = self._conforming(rows, version).where(
            is_one_of(MONTH_COLUMN, *sorted(target_months))
        )
        other_layers = _prune_to_months(
            version, _months(version["layers"]).keys() - target_months
        )["layers"]
        change_layers = (
            []
            if changes is None
            else [self._write_changes(self._conforming(changes, version), version)]
        )
        self._publish(
            version,
            rows,
            [*other_layers, self._write_whole(rows, {}), *change_layers],
            label or version["label"],
        )
        self._compact_if_due()

    def merge(self, changes: DataFrame, label: Label | None = None) -> None:
        """Upsert ``changes``, replacing all stored rows for each key it contains. Key matching is null-safe.

        A row with `DELETED_COLUMN` set to true is a tombstone that deletes its key. Only the changes are written;
        the affected partitions are compacted once `MAX_CHANGE_LAYERS` change layers have accumulated.
        """
        version = self._version()
        changes = self._conforming(changes, version)
        self._publish(
            version,
            changes,
            [*version["layers"], self._write_changes(changes, version)],
            label,
        )
        self._compact_if_due()

    def compact(self) -> None:
        """Rewrite the partitions with uncompacted changes, so readers no longer have to merge them."""
        version = self._version()
        changed_months = _months(_change_layers(version))
        rows = self._read(
            _prune_to_months(version, changed_months), with_month=True, arranged=True
        )
        if version["dated"]:
            self.replace_months(rows, map(date.fromisoformat, changed_months))
        elif changed_months:
            self.replace(rows, version["label"])

    def changed_keys(self) -> Counter[str]:
        """Return the number of uncompacted key changes per month."""
        return _months(_change_layers(self._version()))

    def can_broadcast(self, keys: DataFrame) -> bool:
        """Return whether the changed keys would stay within the broadcast limit after merging ``keys``."""
        return (
            _max_index_entries(self._version()) + _count_index_entries(keys, self.key)
            <= MAX_BROADCAST_KEYS
        )

    def relabel(self, label: Label) -> None:
        """Commit a new label without changing the data."""
        self._versions.publish(self._version(), label=dict(label))

    def query(self) -> str:
        """Return SQL that selects the current snapshot, suitable for a view definition."""
        version = self._version()
        relations = self._bucketed_name(version) or [
            f"parquet.{identifier(folder)}" for folder in self._folders(version)
        ]
        return _merge_on_read_sql(version, relations)

    def folders(self) -> list[str]:
        """Return the current layer paths. After `replace` there is only one, readable as plain Parquet."""
        return self._folders(self._version())

    def superseded_paths(self) -> list[str]:
        """Return the paths of superseded layers and version files, for a retention job to delete."""
        return self._versions.superseded(
            {layer["folder"] for layer in self._version()["layers"]}
        )

    @property
    def _versions(self) -> VersionLog:
        return self.kept_in or VersionLog(self.spark, self.path)

    def _version(self) -> dict:
        return {"label": None, "layers": [], **self._versions.current()}

    def _read(
        self,
        version: Mapping,
        with_month: bool,
        arranged: bool = False,
        keys: DataFrame | None = None,
    ) -> DataFrame:
        if version["label"] is None:
            raise FileNotFoundError(f"Nothing is stored in {self.path}")
        layer_dfs = list(map(self.spark.table, self._bucketed_name(version))) or [
            self.spark.read.schema(
                _layer_schema(version, layer.get("narrowed", ()))
            ).parquet(folder)
            for layer, folder in zip(version["layers"], self._folders(version))
        ]
        if keys is not None:
            bucket_filter = (
                bucket_spec.holding(keys)
                if (bucket_spec := _common_bucket_spec(version))
                else "true"
            )
            layer_dfs = [
                apply_bloom_filter(df.where(bucket_filter), keys) for df in layer_dfs
            ]
        relations = {f"layer{index}": df for index, df in enumerate(layer_dfs)}
        return self.spark.sql(
            _merge_on_read_sql(
                version, [f"{{{name}}}" for name in relations], with_month, arranged
            ),
            **relations,
        )

    def _folders(self, version: Mapping) -> list[str]:
        return [f"{self.path}/{layer['folder']}" for layer in version["layers"]]

    def _bucketed_name(self, version: Mapping) -> list[str]:
        """Register all layers as one catalog table and return its name in a list, or ``[]`` if not bucketed."""
        bucket_spec = _common_bucket_spec(version)
        return (
            [
                bucket_spec.table(
                    self.spark, self._folders(version), _layer_schema(version)
                )
            ]
            if bucket_spec
            else []
        )

    def _with_month(self, rows: DataFrame) -> DataFrame:
        return (
            derive(rows, **{MONTH_COLUMN: trunc_to_month(self.dated_by)})
            if self.dated_by and MONTH_COLUMN not in rows.columns
            else rows
        )

    def _conforming(self, rows: DataFrame, version: Mapping) -> DataFrame:
        rows = self._with_month(rows)
        columns = self._columns(rows)
        if columns != version.get("columns", columns):
            raise ValueError(
                f"{self.name} has the columns {version['columns']}, not {columns}"
            )
        return rows.select(
            *version.get("columns", columns),
            *{DELETED_COLUMN}.intersection(rows.columns),
        )

    def _columns(self, rows: DataFrame) -> dict[str, str]:
        input_types = {
            name: data_type for name, data_type in rows.dtypes if name != DELETED_COLUMN
        }
        return input_types | dict.fromkeys(self._narrowed(rows), TOTAL_TYPE.lower())

    def _narrowed(self, rows: DataFrame) -> list[str]:
        return [
            name
            for name, data_type in rows.dtypes
            if name in self.sums and data_type == AMOUNT_TYPE.lower()
        ]

    def _write(
        self,
        rows: DataFrame,
        buckets: BucketSpec | None = None,
        by: str | None = None,
        **options: str,
    ) -> dict:
        folder = self._versions.new_layer()
        options = {**self.file_options, **options}
        if not self.bucketed:
            rows.write.options(**options).parquet(
                f"{self.path}/{folder}", partitionBy=by
            )
            return {"folder": folder, "narrowed": self._narrowed(rows)}
        buckets = buckets or BucketSpec(
            self.key, int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        )
        buckets.write(rows, f"{self.path}/{folder}", **options)
        return {"folder": folder, "buckets": buckets.count}

    def _write_whole(
        self,
        rows: DataFrame,
        options: Mapping[str, str],
        buckets: BucketSpec | None = None,
    ) -> dict:
        layer = self._write(
            rows, buckets, by=MONTH_COLUMN if self.dated_by else None, **options
        )
        months = [_DEFAULT_PARTITION]
        if self.dated_by:
            names = HadoopFolder(self.spark, f"{self.path}/{layer['folder']}").names()
            months = [
                name.removeprefix(f"{MONTH_COLUMN}=")
                for name in names
                if name.startswith(MONTH_COLUMN)
            ]
        return {**layer, "is_change": False, "months": dict.fromkeys(months, 0)}

    def _write_changes(self, changes: DataFrame, version: Mapping) -> dict:
        changes = (
            changes
            if DELETED_COLUMN in changes.columns
            else derive(changes, **{DELETED_COLUMN: "false"})
        )
        layer = self._write(changes, _common_bucket_spec(version))
        layer_df = self.spark.read.schema(changes.schema).parquet(
            f"{self.path}/{layer['folder']}"
        )
        month_expr = (
            f"string({MONTH_COLUMN})" if self.dated_by else f"'{_DEFAULT_PARTITION}'"
        )
        key_counts = summarize(
            layer_df,
            [f"{month_expr} AS month"],
            keys=f"count(DISTINCT struct({', '.join(self.key)}))",
        )
        index_stats = (
            {"entries": _count_index_entries(layer_df, self.key)}
            if MONTH_COLUMN in self.key
            else {}
        )
        return {
            **layer,
            **index_stats,
            "is_change": True,
            "months": dict(key_counts.collect()),
        }

    def _publish(
        self,
        earlier: Mapping,
        rows: DataFrame,
        layers: Sequence[dict],
        label: Label | None,
    ) -> None:
        self._versions.publish(
            earlier,
            label=dict(label or {}),
            columns=self._columns(rows),
            dated=bool(self.dated_by),
            key=self.key,
            layers=[layer for layer in layers if layer["months"]],
        )
        log.info(
            "Wrote version %d of %s %s", earlier["number"] + 1, self.path, label or ""
        )

    def _compact_if_due(self) -> None:
        if len(_change_layers(self._version())) >= MAX_CHANGE_LAYERS:
            self.compact()


def _layer_schema(version: Mapping, narrowed: Collection[str] = ()) -> str:
    columns = {
        **version["columns"],
        **dict.fromkeys(narrowed, AMOUNT_TYPE),
        DELETED_COLUMN: "boolean",
    }
    return ", ".join(
        f"{identifier(name)} {data_type}" for name, data_type in columns.items()
    )


def _cast_select_list(version: Mapping) -> str:
    """Return a SELECT list that casts the columns of any layer to their declared types."""
    narrowed = {
        identifier(name)
        for layer in version["layers"]
        for name in layer.get("narrowed", ())
    }
    return ", ".join(
        f"{cast_total(col)} AS {col}" if col in narrowed else col
        for col in map(identifier, version["columns"])
    )


def _common_bucket_spec(version: Mapping) -> BucketSpec | None:
    """Return the bucket spec shared by all layers, or ``None`` if they are not bucketed."""
    return next(
        (
            BucketSpec(version["key"], layer["buckets"])
            for layer in version["layers"]
            if "buckets" in layer
        ),
        None,
    )


def _change_layers(version: Mapping) -> list[dict]:
    return [layer for layer in version["layers"] if layer["is_change"]]


def _months(layers: Iterable[Mapping]) -> Counter[str]:
    """Return every month partition in ``layers`` with its number of key changes."""
    change_counts = Counter()
    for layer in layers:
        change_counts.update(layer["months"])
    return change_counts


def _change_index_entry(key: Sequence[str]) -> tuple[dict[str, str], str]:
    """Return SQL for the columns and the bitmask that identify a row's ``key`` in the changed-key index."""
    month_expr = f"({month_index(MONTH_COLUMN)})"
    index_columns = {
        f"_key{i}": f"({month_expr} >> 6)" if name == MONTH_COLUMN else name
        for i, name in enumerate(key)
    }
    return index_columns, (
        f"shiftleft(1L, coalesce({month_expr} & 63, 0))"
        if MONTH_COLUMN in key
        else "1L"
    )


def _count_index_entries(rows: DataFrame, key: Sequence[str]) -> int:
    return project(rows, **_change_index_entry(key)[0]).distinct().count()


def _max_index_entries(version: Mapping) -> int:
    """Return an upper bound on the number of rows in the changed-key index."""
    return sum(
        min(layer.get("entries", inf), sum(layer["months"].values()))
        for layer in _change_layers(version)
    )


def _prune_to_months(version: Mapping, months: Collection[str]) -> dict:
    """Return a copy of ``version`` restricted to the given month partitions."""
    layers = (
        {
            **layer,
            "months": {
                month: key_count
                for month, key_count in layer["months"].items()
                if month in months
            },
        }
        for layer in version["layers"]
    )
    return {**version, "layers": [layer for layer in layers if layer["months"]]}


def _unchanged(rows: str, changes_sql: str, version: Mapping) -> str:
    """Return SQL that anti-joins the ``rows`` query against the keys in ``changes_sql``."""
    index_columns, bitmask = _change_index_entry(version["key"])
    hint = (
        "/*+ BROADCAST(changed) */"
        if _max_index_entries(version) <= MAX_BROADCAST_KEYS
        else ""
    )
    select_list = ", ".join(f"{expr} AS {name}" for name, expr in index_columns.items())
    return f"""SELECT {hint} * FROM ({rows}) AS old
        LEFT ANTI JOIN (SELECT {select_list}, bit_or({bitmask}) AS _bits FROM ({changes_sql}) GROUP BY ALL) AS changed
        ON {" AND ".join(f"{expr} <=> {name}" for name, expr in index_columns.items())} AND (_bits & {bitmask}) != 0"""


def _merge_on_read_sql(
    version: Mapping,
    relations: Sequence[str],
    with_month: bool = False,
    arranged: bool = False,
) -> str:
    """Build the merge-on-read query for ``version``, selecting its layers from ``relations``.

    Partitions without changes are scanned directly. If ``arranged``, changed rows are rebalanced by month to
    avoid writing many small files; the other rows are already grouped by month.
    """
    key = version["key"]
    select_list = _cast_select_list(version)
    changed_months = _months(_change_layers(version))
    if bucket_spec := _common_bucket_spec(version):
        latest_sql = f"({bucket_spec.latest(*relations, changed_months.total() <= MAX_BROADCAST_KEYS)}) WHERE {DELETED_COLUMN} IS NOT TRUE"
        return f"SELECT {select_list} FROM {latest_sql if changed_months else relations[0]}"

    def build_scan_sql(
        relation: str, months: Collection[str], extra_columns: str = ""
    ) -> str:
        return f"SELECT {select_list}{extra_columns} FROM {relation} WHERE {is_one_of(MONTH_COLUMN, *sorted(months)) if version['dated'] else True}"

    layers = list(zip(relations, version["layers"]))
    changes_sql = " UNION ALL ".join(
        build_scan_sql(
            relation, layer["months"], f", {DELETED_COLUMN}, {index} AS _layer"
        )
        for index, (relation, layer) in enumerate(layers)
        if layer["is_change"]
    )
    subqueries = []
    for relation, months in (
        (relation, layer["months"].keys())
        for relation, layer in layers
        if not layer["is_change"]
    ):
        if months - changed_months.keys():
            subqueries.append(build_scan_sql(relation, months - changed_months.keys()))
        if months & changed_months.keys():
            subqueries.append(
                _unchanged(
                    build_scan_sql(relation, months & changed_months.keys()),
                    changes_sql,
                    version,
                )
            )
    if changes_sql:
        subqueries.append(
            f"""SELECT {f"/*+ REBALANCE({MONTH_COLUMN}) */" if arranged and version["dated"] else ""} {select_list}
            FROM (SELECT *, rank() {over(key, ["_layer DESC"])} AS _age FROM ({changes_sql}))
            WHERE _age = 1 AND {DELETED_COLUMN} IS NOT TRUE"""
        )
    if not subqueries:
        null_columns = (
            f"CAST(NULL AS {data_type}) AS {identifier(name)}"
            for name, data_type in version["columns"].items()
        )
        subqueries.append(f"SELECT {', '.join(null_columns)} WHERE false")
    output_columns = [
        name
        for name in version["columns"]
        if name != MONTH_COLUMN or with_month or not version["dated"]
    ]
    return f"SELECT {', '.join(map(identifier, output_columns))} FROM ({' UNION ALL '.join(subqueries)})"
