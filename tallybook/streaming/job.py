"""Shared infrastructure for streaming jobs: source streams, checkpoints and stored tables."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tallybook.session import create_isolated_session
from tallybook.sources.files import HadoopFolder
from tallybook.sources.schemas import SOURCE_SCHEMAS
from tallybook.sources.scratch import create_scratch_folder
from tallybook.sources.stored import Label, StoredTable
from tallybook.sources.tables import Sources

BACKLOG_BATCHES = 3
MAX_FILES_PER_BATCH = 10_000
MAX_ROWS_PER_FILE = 250_000

# Without a watermark, state grows with the data, so use RocksDB to keep it on disk rather than on the heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class SourceChangedError(Exception):
    """A single-file source table changed after a stream read it."""


class StreamJob:
    """A streaming job over the tables in ``source_dir``, with its checkpoint and output stored in ``workspace``."""

    def __init__(
        self, spark: SparkSession, source_dir: str, workspace: str | None = None
    ):
        # Streaming queries do not coalesce shuffle partitions adaptively. The caller's settings take precedence.
        defaults = {
            **STATE_SETTINGS,
            "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism),
        }
        self.spark = spark
        self.sources = Sources(
            create_isolated_session(spark, defaults), str(source_dir), checked=True
        )
        self.workspace = (
            str(workspace).rstrip("/")
            if workspace
            else create_scratch_folder(spark, "stream")
        )

    def feed(self, table: str) -> DataFrame:
        """Read a source table as a file stream, splitting the backlog across several micro-batches.

        New rows must arrive as new files. A single-file table is treated as a fixed backlog: it is read once,
        and `SourceChangedError` is raised if it later changes, because its new rows cannot be identified.
        """
        self.sources.verify([table])
        input_path = self.sources.path(table)
        staging_table = self.table(f"feeds/{table}")
        if staging_table.exists() or HadoopFolder(self.spark, input_path).is_file():
            input_path = self._cut_into_files(table, staging_table)
        schema = SOURCE_SCHEMAS[table]
        file_count = len(
            self.spark.read.schema(schema).parquet(input_path).inputFiles()
        )
        files_per_batch = min(
            max(ceil(file_count / BACKLOG_BATCHES), 1), MAX_FILES_PER_BATCH
        )
        # By default, Spark skips files whose modification time is over a week older than the newest it has seen.
        reader = self.sources.spark.readStream.options(
            maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
        )
        return reader.schema(schema).parquet(input_path)

    def table(self, name: str, *key: str, dated_by: str | None = None) -> StoredTable:
        """Return the named table in the workspace."""
        return StoredTable(self.spark, f"{self.workspace}/{name}", key, dated_by)

    def upsert(self, aggregates: DataFrame, table: StoredTable) -> DataFrame:
        """Run a streaming aggregation, upsert each micro-batch's changes into ``table``, and return the table's rows."""
        self.apply(aggregates, table.merge, marks=table)
        return table.read()

    def apply(
        self,
        rows: DataFrame,
        apply_batch: Callable[[DataFrame, Label], None],
        marks: StoredTable,
    ) -> None:
        """Call ``apply_batch`` on each micro-batch. Its last step must merge into ``marks`` with the given label.

        The label records the batch ID, so a batch replayed after a restart is applied exactly once.
        """

        def apply_once(batch_df: DataFrame, batch_id: int) -> None:
            last_batch_id = (marks.label or {}).get("batch_id", -1)
            if batch_id > last_batch_id:
                apply_batch(batch_df, {"batch_id": batch_id})
            elif batch_id == last_batch_id:
                # Spark only commits streaming state when the batch is consumed.
                batch_df.write.format("noop").mode("append").save()
            else:
                raise RuntimeError(
                    f"{marks.name} is at batch {last_batch_id}, but the checkpoint only at {batch_id}"
                )

        self._run(rows.writeStream.outputMode("update").foreachBatch(apply_once))
        if not marks.exists():
            apply_batch(self.spark.createDataFrame([], rows.schema), {})

    def append(self, rows: DataFrame, name: str) -> DataFrame:
        """Append a stream to a Parquet sink and return all its rows. The commit log ensures exactly-once output."""
        path = f"{self.workspace}/{name}"
        self._run(rows.writeStream.format("parquet").option("path", path))
        return self.spark.read.schema(rows.schema).parquet(path)

    def _run(self, writer: DataStreamWriter) -> None:
        writer = writer.option(
            "checkpointLocation", f"{self.workspace}/checkpoint"
        ).trigger(availableNow=True)
        writer.start().awaitTermination()

    def _cut_into_files(self, table: str, staging_table: StoredTable) -> str:
        """Stage a single-file table as several files on first use, since micro-batches consist of whole files."""
        source = HadoopFolder(self.spark, self.sources.path(table))
        fingerprint = {
            "bytes": source.size_in_bytes(),
            "modified_at": source.modified_at(),
        }
        if not staging_table.exists():
            rows = self.sources[table]
            rows_per_file = min(ceil(rows.count() / BACKLOG_BATCHES), MAX_ROWS_PER_FILE)
            staging_table.replace(
                rows, fingerprint, maxRecordsPerFile=str(rows_per_file)
            )
        if staging_table.label != fingerprint:
            raise SourceChangedError(
                f"{self.sources.path(table)} has changed since the stream in {self.workspace} read it. Start a new"
                " workspace, and from then on deliver new rows as new files in a folder of that name."
            )
        return staging_table.folders()[0]


@contextmanager
def held(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse within the context and unpersist it on exit."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
