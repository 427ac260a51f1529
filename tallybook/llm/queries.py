"""Queries that run each operator with its production settings on a full table from a corpus folder.

The folder contains ``documents``, ``labels``, ``embeddings`` and ``conversations`` as ``<table>.parquet``. When
an operator's output is as large as the corpus, the query returns digests that can be used to compare runs.
"""

import hashlib
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import replace
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from tallybook.functions.frames import derive, join_null_safe, project, union_by_name
from tallybook.functions.text import is_one_of
from tallybook.llm import bpe, top_k
from tallybook.llm.chat import (
    as_text_parts,
    format_conversations,
    parse_turns,
    unescape,
)
from tallybook.llm.chat_repair import repair_conversations
from tallybook.llm.divergence import audit_sources
from tallybook.llm.edit_lattice import DELETE, INSERT
from tallybook.llm.embedding_dedup import find_near_duplicate_vectors
from tallybook.llm.language import fit_language_model
from tallybook.llm.mixing import plan_mix
from tallybook.llm.packing import pack
from tallybook.llm.secret_scan import BASE_RULES, FORMAT_RULES, BlobLedger
from tallybook.llm.simhash import find_near_duplicate_groups
from tallybook.llm.term_counts import count_terms
from tallybook.llm.token_counts import count_tokens
from tallybook.llm.toxicity import fit_toxicity
from tallybook.llm.vocabularies import tokenizer_file
from tallybook.sources.scratch import create_scratch_folder

TOKEN_LIMIT = 512

# Holdout predicates: matching documents are excluded from training so they can be used to measure accuracy.
TOXICITY_HELD_OUT = "crc32(string(doc_id)) % 5 = 0"
LANGUAGE_HELD_OUT = "crc32(string(doc_id)) % 4 = 2"

_CHAT_DIGESTS_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
        "n_tokens": pa.int64(),
    }
)
_EMPTY_SHA256 = hashlib.sha256().hexdigest()
_FAULT_TYPES = ("blank", "duplicate", "truncated")
_REPAIR_COUNT_COLUMNS = ("gaps", *_FAULT_TYPES, "illegal", "cost")
_REPAIR_REPORT_SCHEMA = pa.schema(
    {
        **dict.fromkeys(["conv_id", *_REPAIR_COUNT_COLUMNS], pa.int64()),
        "audit": pa.string(),
        "repaired_sha256": pa.string(),
    }
)


def corpus_table(spark: SparkSession, corpus: str, name: str) -> DataFrame:
    """Read a Parquet table from the ``corpus`` folder."""
    return spark.read.parquet(f"{corpus.rstrip('/')}/{name}.parquet")


def compute_chat_digests(turns: DataFrame) -> DataFrame:
    """Format plain-text turns, then hash the turns and loss-span text parsed back from each formatted conversation."""
    segments = format_conversations(as_text_parts(turns), tokenizer_file()).drop(
        "attachments"
    )
    return _aggregate_by_conversation(
        segments, "segment", _digest_segments, _CHAT_DIGESTS_SCHEMA
    )


def build_repair_report(
    turns: DataFrame, expected_ids: DataFrame | None = None
) -> DataFrame:
    """Repair ``turns`` and report each conversation's fault counts, edits and a digest of the repaired text.

    ``gaps`` counts missing turn numbers, and ``illegal`` counts invalid role transitions between adjacent turns.
    A ``conv_id`` in ``expected_ids`` that has no turns gets zero counts, no edits and the digest of the empty string.
    """
    report = _aggregate_by_conversation(
        repair_conversations(turns), "step", _summarize_edits, _REPAIR_REPORT_SCHEMA
    )
    if expected_ids is None:
        return report
    joined = join_null_safe(
        project(expected_ids, conv_id="bigint(conv_id)").distinct(),
        report,
        ["conv_id"],
        "left",
    )
    return joined.fillna(
        {
            **dict.fromkeys(_REPAIR_COUNT_COLUMNS, 0),
            "audit": "",
            "repaired_sha256": _EMPTY_SHA256,
        }
    )


def token_counts(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the token limit."""
    counts = count_tokens(corpus_table(spark, corpus, "documents"), tokenizer_file())
    return project(
        counts,
        "doc_id",
        "n_bytes",
        "n_tokens",
        over_limit=f"n_tokens > {TOKEN_LIMIT}",
        n_chunks="n_chunks",
    )


def embedding_duplicates(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each embedding's matches at cosine similarity >= 0.95, its duplicate group, and whether to keep it."""
    return find_near_duplicate_vectors(
        corpus_table(spark, corpus, "embeddings"), min_cosine=0.95
    )


def toxicity_scores(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document's toxicity score and toxic passage count, training on the labels that are not held out."""
    documents = corpus_table(spark, corpus, "documents")
    labels = corpus_table(spark, corpus, "labels")
    scored = fit_toxicity(documents, labels.where(f"NOT {TOXICITY_HELD_OUT}")).score(
        documents
    )
    report = derive(
        scored,
        held_out=TOXICITY_HELD_OUT,
        predicted="int(score >= 0.5)",
        n_passages="size(passages)",
    )
    return report.select("doc_id", "held_out", "score", "predicted", "n_passages")


def bpe_round_trip(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and the decoded text."""
    encoded = bpe.encode(corpus_table(spark, corpus, "documents"), tokenizer_file())
    decoded = bpe.decode(derive(encoded, ids_sha256="sha2(ids, 256)"), tokenizer_file())
    return project(
        decoded, "doc_id", "n_tokens", "ids_sha256", decoded_sha256="sha2(text, 256)"
    )


def top_inner_products(spark: SparkSession, corpus: str) -> DataFrame:
    """Return the top 20 neighbors of every 20th embedding, ranked by inner product of the quantized vectors."""
    table = top_k.pivot_table(
        top_k.quantize_embeddings(corpus_table(spark, corpus, "embeddings"), scale=64)
    )
    return top_k.search(table, is_query="vec_id % 20 = 0", k=20)


def simhash_duplicates(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document's SimHash over four-word shingles and its duplicate group at Hamming distance <= 4."""
    groups = find_near_duplicate_groups(
        corpus_table(spark, corpus, "documents"), shingle_words=4, max_distance=4
    )
    return derive(groups, fingerprint="lower(lpad(hex(fingerprint), 16, '0'))")


def packed_pieces(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document piece's position in the packed 1,024-token sequences, with a checksum of its token ids."""
    sequences = pack(
        corpus_table(spark, corpus, "documents"),
        tokenizer_file(),
        length=1024,
        separator_id=0,
    )
    return sequences.selectExpr("sequence_id", "ids", "inline(pieces)").selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(substring(ids, int(4 * offset + 1), int(4 * length))) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def secret_findings(spark: SparkSession, corpus: str) -> DataFrame:
    """Scan each document with a new ledger, returning counts and a digest for the base rules and spans for all rules.

    Base rule spans cover the whole match, so an assignment's span starts at the variable name.
    """
    rules = [*(replace(rule, whole_match=True) for rule in BASE_RULES), *FORMAT_RULES]
    ledger = BlobLedger(spark, create_scratch_folder(spark, "blob-ledger"), rules)
    scanned = ledger.scan(
        corpus_table(spark, corpus, "documents").select("doc_id", "text")
    )
    base_kinds = [rule.kind for rule in BASE_RULES]

    def format_spans(findings: str) -> str:
        return f"array_join(transform({findings}, it -> concat_ws(':', it.kind, it.start, it.end)), ',')"

    base_spans = format_spans(
        f"filter(findings, it -> {is_one_of('it.kind', *base_kinds)})"
    )
    counts = {
        f"n_{kind}": f"bigint(size(filter(findings, it -> it.kind = '{kind}')))"
        for kind in base_kinds
    }
    return project(
        scanned,
        "doc_id",
        **counts,
        base_sha256=f"sha2({base_spans}, 256)",
        spans=format_spans("findings"),
    )


def document_languages(spark: SparkSession, corpus: str) -> DataFrame:
    """Predict each document's language, training on the documents that are not held out."""
    documents = corpus_table(spark, corpus, "documents")
    predictions = fit_language_model(
        documents.where(f"NOT {LANGUAGE_HELD_OUT}")
    ).identify(documents)
    return derive(predictions, held_out=LANGUAGE_HELD_OUT).select(
        "doc_id", "held_out", "lang_pred", "score", "rejected"
    )


def source_mix(spark: SparkSession, corpus: str) -> DataFrame:
    """Return the word count each document contributes to a mix 1.5 times the corpus size, with at most two copies."""
    plan = plan_mix(
        corpus_table(spark, corpus, "documents"),
        weights=(3, 1, 2),
        budget=1.5,
        max_copies=2,
    )
    return project(
        plan,
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def source_divergence(spark: SparkSession, corpus: str) -> DataFrame:
    """Return, per language, the pairwise divergence between sources and each source's 50 most distinctive terms."""
    terms = count_terms(corpus_table(spark, corpus, "documents"), min_documents=30)
    return audit_sources(terms, smoothing=5, scale=10**9, top_terms=50)


def _aggregate_by_conversation(
    df: DataFrame,
    order_by: str,
    aggregate: Callable[[Iterator], tuple],
    schema: pa.Schema,
) -> DataFrame:
    """Reduce each conversation to one row by applying ``aggregate`` to its rows, ordered by ``block`` and ``order_by``."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        aggregated = (
            (conv_id, *aggregate(group))
            for conv_id, group in groupby(rows, itemgetter("conv_id"))
        )
        for chunk in batched(aggregated, 10_000):
            yield pa.RecordBatch.from_struct_array(pa.array(chunk, pa.struct(schema)))

    # Partial SHA-256 digests cannot be merged, so all rows of a very large conversation must stream through one task.
    repartitioned = (
        df.where("is_spread")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "block", order_by)
    )
    colocated = df.where("NOT is_spread")
    return union_by_name(
        *(
            subset.mapInArrow(aggregate_partition, from_arrow_schema(schema))
            for subset in (colocated, repartitioned)
        )
    )


def _summarize_edits(edits: Iterator[dict]) -> tuple:
    counts = Counter()
    audit = bytearray()
    repaired_hash = hashlib.sha256()
    last_turn = last_role = None
    separator = ""
    for edit in edits:
        audit += edit["edit"].encode()
        counts["cost"] += edit["cost"]
        if edit["edit"] != INSERT:
            counts[edit["fault"]] += 1
            if last_turn is not None:
                counts["gaps"] += max(edit["turn"] - last_turn - 1, 0)
            if last_role is not None:
                counts["illegal"] += last_role[:1] + edit["found_role"][:1] not in (
                    "su",
                    "ua",
                    "au",
                )
            last_turn = edit["turn"]
            last_role = edit["found_role"]
        if edit["edit"] != DELETE:
            repaired_hash.update(f"{separator}{edit['role']}:{edit['text']}".encode())
            separator = "\n"
    return (
        *(counts[name] for name in _REPAIR_COUNT_COLUMNS),
        audit.decode(),
        repaired_hash.hexdigest(),
    )


def _digest_segments(segments: Iterator[dict]) -> tuple[int, str, int, str, int, int]:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = n_tokens = 0
    for segment in segments:
        for role, content in parse_turns(segment["text"]):
            turns_hash.update(f"{role}\n{content}\n".encode())
            n_turns += 1
        for span in segment["loss_spans"]:
            loss_text = unescape(segment["text"][span["start"] : span["end"]])
            loss_hash.update(loss_text.encode())
            loss_chars += len(loss_text)
        formatted_chars += len(segment["text"])
        n_tokens += segment["n_tokens"]
    return (
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
        n_tokens,
    )
