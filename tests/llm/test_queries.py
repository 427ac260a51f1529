"""Tests for the sample corpus queries against the tokenizers library, plain Python, SQL and held-out labels."""

import hashlib
import zlib

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallybook.definitions import render_definition
from tallybook.functions.frames import derive
from tallybook.llm import queries
from tests.expected import assert_same_rows
from tests.llm.corpus import (
    reference_component_labels,
    library_ids,
    pack_token_ids,
    to_multiset,
)
from tests.llm.test_embedding_dedup import generate_clustered_vectors
from tests.llm.test_simhash import find_pairs_within_distance, reference_fingerprint


def sha256(data: str | bytes) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def read_column_by_doc_id(corpus, table_name: str, column: str) -> dict:
    table = pq.read_table(f"{corpus}/{table_name}.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table[column].to_pylist()))


@pytest.fixture(scope="module")
def corpus(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="module")
def texts(corpus) -> dict[int, str]:
    return read_column_by_doc_id(corpus, "documents", "text")


def test_chat_digests_match_hashes_of_concatenated_turns(spark, corpus):
    turns = (
        pq.read_table(f"{corpus}/conversations.parquet").to_pandas().sort_values("turn")
    )
    expected = []
    for conv_id, rows in turns.groupby("conv_id"):
        transcript = "".join(rows.role + "\n" + rows.text + "\n")
        loss_text = "".join(rows.text[rows.role == "assistant"])
        expected.append(
            (conv_id, len(rows), sha256(transcript), len(loss_text), sha256(loss_text))
        )
    digests_df = queries.compute_chat_digests(
        queries.corpus_table(spark, corpus, "conversations")
    )
    assert to_multiset(digests_df.drop("formatted_chars", "n_tokens")) == to_multiset(
        expected
    )


def test_chat_digest_handles_conversation_split_across_tasks(spark):
    # Synthetic skew: one conversation contains nearly all turns.
    turns_df = spark.range(3000).selectExpr(
        "int(id = 0) AS conv_id", "-id AS turn", "'assistant' AS role", "id AS text"
    )
    digests = {
        row.conv_id: (row.n_turns, row.loss_sha256)
        for row in queries.compute_chat_digests(turns_df).collect()
    }
    assert digests == {
        0: (2999, sha256("".join(map(str, range(2999, 0, -1))))),
        1: (1, sha256("0")),
    }


def test_token_counts_and_round_trips_match_tokenizers_library(spark, corpus, texts):
    encoded = [(doc_id, text, library_ids(text)) for doc_id, text in texts.items()]
    assert to_multiset(
        queries.token_counts(spark, corpus).drop("n_chunks")
    ) == to_multiset(
        (doc_id, len(text.encode()), len(ids), len(ids) > 512)
        for doc_id, text, ids in encoded
    )
    assert to_multiset(queries.bpe_round_trip(spark, corpus)) == to_multiset(
        (doc_id, len(ids), sha256(pack_token_ids(ids)), sha256(text))
        for doc_id, text, ids in encoded
    )


def test_packed_pieces_cover_each_token_exactly_once(spark, corpus, texts):
    tokens_covered = dict.fromkeys(texts, 0)
    for piece in sorted(queries.packed_pieces(spark, corpus).collect()):
        ids = [*library_ids(texts[piece.doc_id]), 0]
        assert (piece.start, piece.doc_tokens) == (
            tokens_covered[piece.doc_id],
            len(ids),
        )
        assert piece.ids_crc32 == zlib.crc32(
            pack_token_ids(ids[piece.start : piece.start + piece.length])
        )
        tokens_covered[piece.doc_id] += piece.length
    assert tokens_covered == {
        doc_id: len(library_ids(text)) + 1 for doc_id, text in texts.items()
    }


def test_simhash_duplicates_match_brute_force(spark, corpus, texts):
    fingerprints = [reference_fingerprint(text) for text in texts.values()]
    expected = zip(
        texts,
        (f"{value:016x}" for value in fingerprints),
        reference_component_labels(texts, find_pairs_within_distance(fingerprints, 4)),
    )
    assert to_multiset(queries.simhash_duplicates(spark, corpus)) == to_multiset(
        expected
    )


def test_secret_assignment_span_starts_at_key_and_detection_depends_on_value(
    spark, tmp_path
):
    # Synthetic test data: none of these is a real secret.
    texts = ["🙂 Token = '0123456789abcdef'", "password: elevenchars", None]
    pq.write_table(
        pa.table({"doc_id": range(3), "text": texts}), tmp_path / "documents.parquet"
    )
    spans = "assign:2:27,hex:11:27"
    no_findings = (0, 0, 0, sha256(""), "")
    expected = [
        (0, 1, 0, 1, sha256(spans), spans),
        (1, *no_findings),
        (2, *no_findings),
    ]
    assert to_multiset(queries.secret_findings(spark, str(tmp_path))) == to_multiset(
        expected
    )


@pytest.mark.parametrize(
    "query", [queries.embedding_duplicates, queries.top_inner_products]
)
def test_vector_queries_match_sql_definitions(spark, tmp_path, query):
    vectors = [
        *generate_clustered_vectors(4, 200, 8).tolist(),
        None,
        [0.0] * 8,
        [float("nan")] * 8,
        [None] * 8,
    ]
    table = pa.table(
        {
            "vec_id": range(len(vectors)),
            "embedding": pa.array(vectors, pa.list_(pa.float32())),
        }
    )
    pq.write_table(table, tmp_path / "embeddings.parquet")
    db = duckdb.connect()
    db.execute(f"CREATE VIEW embeddings AS FROM '{tmp_path}/embeddings.parquet'")
    assert_same_rows(
        query(spark, str(tmp_path)),
        db.sql(render_definition(query.__name__)).to_arrow_table(),
    )


def test_toxicity_classifier_is_accurate_on_held_out_labels(spark, data_dir):
    corpus = str(data_dir / "sf0.1")
    labels = read_column_by_doc_id(corpus, "labels", "toxic")
    held_out = [
        row
        for row in queries.toxicity_scores(spark, corpus).collect()
        if row.held_out and row.doc_id in labels
    ]
    assert all(zlib.crc32(str(row.doc_id).encode()) % 5 == 0 for row in held_out)
    assert np.mean([row.predicted for row in held_out if labels[row.doc_id]]) > 0.9
    assert np.mean([row.predicted for row in held_out if not labels[row.doc_id]]) < 0.01


def test_language_classifier_is_accurate_on_held_out_documents(spark, corpus):
    labels = read_column_by_doc_id(corpus, "documents", "lang")
    held_out = [
        row
        for row in queries.document_languages(spark, corpus).collect()
        if row.held_out
    ]
    assert all(zlib.crc32(str(row.doc_id).encode()) % 4 == 2 for row in held_out)
    assert (
        np.mean(
            [
                row.lang_pred == labels[row.doc_id] and not row.rejected
                for row in held_out
            ]
        )
        > 0.98
    )


def test_held_out_labels_do_not_leak_into_training(spark, data_dir, tmp_path):
    corpus = str(data_dir / "sf0.001")
    label_overrides = {
        "labels": {"toxic": f"if({queries.TOXICITY_HELD_OUT}, 1 - toxic, toxic)"},
        "documents": {"lang": f"if({queries.LANGUAGE_HELD_OUT}, 'xx', lang)"},
    }
    for table, columns in label_overrides.items():
        derive(queries.corpus_table(spark, corpus, table), **columns).write.parquet(
            f"{tmp_path}/{table}.parquet"
        )
    for query in (queries.toxicity_scores, queries.document_languages):
        assert_same_rows(query(spark, str(tmp_path)), query(spark, corpus))
