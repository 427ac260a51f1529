"""Build training sequences from raw documents: filter by toxicity and language, deduplicate, redact secrets, pack.

Each stage takes the session, the previous stage's output and the corpus directory. All stages except the last
preserve the input columns. Rows with nulls get no special handling, but text with no letters has no language
and is dropped. Duplicate rows are reduced to one, and empty input produces empty output.
"""

import argparse
from collections.abc import Sequence
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tallybook.functions.frames import project, union_by_name, summarize
from tallybook.llm.language import fit_language_model
from tallybook.llm.packing import pack
from tallybook.llm.queries import LANGUAGE_HELD_OUT, TOXICITY_HELD_OUT, corpus_table
from tallybook.llm.secret_scan import BlobLedger
from tallybook.llm.simhash import drop_near_duplicates
from tallybook.llm.toxicity import fit_toxicity
from tallybook.llm.vocabularies import tokenizer_file
from tallybook.session import build_session
from tallybook.sources.scratch import create_scratch_folder, materialize
from tallybook.sources.stored import StoredTable


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with toxic passages, using a model trained on the corpus labels."""
    train_labels = corpus_table(spark, sf_dir, "labels").where(
        f"NOT {TOXICITY_HELD_OUT}"
    )
    return fit_toxicity(docs, train_labels).drop_toxic(docs)


def drop_unknown_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that do not match any language labeled in the corpus."""
    return fit_language_model(docs.where(f"NOT {LANGUAGE_HELD_OUT}")).drop_rejected(
        docs
    )


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the first in each group of near duplicates."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def redact_secrets(
    spark: SparkSession, docs: DataFrame, sf_dir: str, *, ledger: str | None = None
) -> DataFrame:
    """Replace each secret with a placeholder and update ``n_chars`` to the redacted length.

    Texts already recorded in the ``ledger`` directory are not rescanned. Defaults to a new, empty ledger.
    """
    redacted = BlobLedger(
        spark, ledger or create_scratch_folder(spark, "blob-ledger")
    ).redact(docs)
    return (
        redacted.withColumn("n_chars", length("text").cast("bigint"))
        if "n_chars" in docs.columns
        else redacted
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences of 1,024 token IDs, each with metadata for the documents it contains."""
    return pack(docs, tokenizer_file(), length=1024, separator_id=0)


STAGES = [
    ("toxicity", drop_toxic),
    ("language_id", drop_unknown_languages),
    ("simhash_near_dedup", drop_copies),
    ("secret_scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus documents, materializing each output as Parquet in the shared directory."""
    docs = corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def build(
    spark: SparkSession, corpus: str, target: str, resume: bool = False
) -> dict[str, StoredTable]:
    """Like `run`, but write each stage's output to its own table under ``target`` and return the tables by name.

    The secret scan ledger is stored there too, so later builds scan only new texts. With ``resume``, stages
    completed by the previous build are skipped unless a corpus file has changed since then.
    """
    target = target.rstrip("/")
    stages = dict(
        STAGES, secret_scan=partial(redact_secrets, ledger=f"{target}/secret_ledger")
    )
    tables = {name: StoredTable(spark, f"{target}/{name}") for name in stages}
    label = next(iter(tables.values())).label
    checksum = _compute_corpus_checksum(spark, corpus)
    if not (resume and label and label["files"] == checksum):
        label = {"files": checksum, "run_id": uuid4().hex}
    docs = corpus_table(spark, corpus, "documents")
    for name, table in tables.items():
        if table.label != label:
            table.replace(stages[name](spark, docs, corpus), label)
        docs = table.read()
    return tables


def main(arguments: Sequence[str] | None = None) -> None:
    """Build training sequences from a corpus and print each stage's row count and output paths."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--source",
        required=True,
        help="the folder that holds documents.parquet and labels.parquet",
    )
    parser.add_argument(
        "--target", required=True, help="the folder for the results of the stages"
    )
    parser.add_argument(
        "--resume",
        action="store_true",
        help="skip the stages that a stopped build has finished",
    )
    options = parser.parse_args(arguments)
    spark = SparkSession.getActiveSession() or build_session("corpus-pipeline")
    for name, table in build(
        spark, options.source, options.target, options.resume
    ).items():
        print(name, table.read().count(), *table.folders(), sep="\t")


def _compute_corpus_checksum(spark: SparkSession, corpus: str) -> int | None:
    """Checksum document and label file metadata to detect added, removed or rewritten files. Reads no data columns."""
    hash_expr = "xxhash64(_metadata.file_path, _metadata.file_size, _metadata.file_modification_time)"
    hashes = union_by_name(
        *(
            project(corpus_table(spark, corpus, name), stamp=hash_expr)
            for name in ("documents", "labels")
        )
    )
    return summarize(hashes.distinct(), [], checksum="bit_xor(stamp)").first().checksum


if __name__ == "__main__":
    main()
