"""End-to-end tests for the document-to-sequence pipeline. All toxic text and credentials are synthetic."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tallybook.llm.secret_scan import BlobLedger
from tests.llm.corpus import CONFLICTING_COLUMNS, library, prose
from tests.llm.test_toxicity import written

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    }
)
LABELS_SCHEMA = pa.schema({"doc_id": "int64", "toxic": "int32"})


def write_corpus(
    output_dir, docs: list[tuple[int | None, str | None, str | None]]
) -> str:
    rows = [dict(zip(DOCUMENTS_SCHEMA.names, row)) for row in docs]
    table = pa.Table.from_pylist(
        rows,
        pa.schema(
            [*DOCUMENTS_SCHEMA, *((name, "string") for name in CONFLICTING_COLUMNS)]
        ),
    )
    pq.write_table(table, output_dir / "documents.parquet")
    labels = [
        {"doc_id": doc_id, "toxic": int(doc_id % 5 == 0)}
        for doc_id in range(min(len(docs), 300))
    ]
    pq.write_table(
        pa.Table.from_pylist(labels, LABELS_SCHEMA), output_dir / "labels.parquet"
    )
    return str(output_dir)


def test_pipeline_applies_all_stages_and_preserves_clean_documents(spark, tmp_path):
    base_docs = {doc_id: written(doc_id) for doc_id in range(400)}
    clean_docs = {doc_id: text for doc_id, text in base_docs.items() if doc_id % 5}
    clean_docs |= {None: prose(5001, 50), 500: prose(5002, 200_000)}
    text_with_secret = prose(5003, 200) + " password=made-up-for-the-test end"
    rows_to_drop = [(600, None), (601, ""), (602, "12 34"), (603, "ωψφ χθξ " * 30)]
    rows_to_drop += [(604, f"{base_docs[1]}\n"), (2, base_docs[2])]
    rows = [
        (doc_id, text, "aa")
        for doc_id, text in (base_docs | clean_docs | {501: text_with_secret}).items()
    ]
    corpus = write_corpus(
        tmp_path, [*rows, *((doc_id, text, None) for doc_id, text in rows_to_drop)]
    )

    token_ids_by_doc = {}
    for sequence in sorted(corpus_pipeline.run(spark, corpus).collect()):
        for piece in sequence.pieces:
            piece_token_ids = np.frombuffer(sequence.ids, "<u4")[
                piece.offset : piece.offset + piece.length
            ]
            token_ids_by_doc.setdefault(piece.doc_id, []).extend(
                piece_token_ids.tolist()
            )
    assert {
        doc_id: library().decode(token_ids[:-1])
        for doc_id, token_ids in token_ids_by_doc.items()
    } == {
        **clean_docs,
        501: text_with_secret.replace("made-up-for-the-test", "[REDACTED]"),
    }


def test_redaction_preserves_columns_and_updates_n_chars(spark):
    docs_df = spark.createDataFrame(
        [(1, "token=made-up-for-the-test", 26)],
        "doc_id bigint, text string, n_chars bigint",
    )
    assert corpus_pipeline.redact_secrets(spark, docs_df, "").collect() == [
        (1, "token=[REDACTED]", 16)
    ]


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [])).collect() == []


def test_cli_writes_each_stage_and_prints_row_count_and_path(spark, tmp_path, capsys):
    texts = [prose(1, 40), prose(1, 40), prose(2, 40), None]
    corpus = write_corpus(
        tmp_path, [(doc_id, text, "aa") for doc_id, text in enumerate(texts, 1)]
    )
    corpus_pipeline.main(["--source", corpus, "--target", str(tmp_path / "built")])
    names, counts, paths = zip(
        *(line.split("\t") for line in capsys.readouterr().out.splitlines())
    )
    assert list(names) == [name for name, _ in corpus_pipeline.STAGES]
    assert counts == ("4", "3", "2", "2", "1")
    assert sorted(
        piece.doc_id for piece in spark.read.parquet(paths[-1]).first().pieces
    ) == [1, 3]


def test_resume_skips_completed_stages_unless_corpus_changed(
    spark, tmp_path, monkeypatch
):
    started_stages, failing_stages = [], {"last"}

    def make_passthrough_stage(name):
        def run_stage(_spark, docs_df, _corpus):
            started_stages.append(name)
            if name in failing_stages:
                raise InterruptedError(name)
            return docs_df

        return name, run_stage

    def resume_build(corpus):
        started_stages.clear()
        outputs = corpus_pipeline.build(
            spark, corpus, str(tmp_path / "built"), resume=True
        )
        return sorted(row.text for row in outputs["last"].read().collect())

    stages = [
        make_passthrough_stage("first"),
        ("secret_scan", corpus_pipeline.redact_secrets),
        make_passthrough_stage("last"),
    ]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    rows = [(1, "token=made-up-for-the-test", "aa")]
    corpus = write_corpus(tmp_path, rows)
    with pytest.raises(InterruptedError):
        resume_build(corpus)
    failing_stages.clear()
    assert (resume_build(corpus), started_stages) == (["token=[REDACTED]"], ["last"])

    updated_corpus = write_corpus(tmp_path, [*rows, (2, "new", "aa")])
    assert (resume_build(updated_corpus), started_stages) == (
        ["new", "token=[REDACTED]"],
        ["first", "last"],
    )
    assert (
        BlobLedger(spark, str(tmp_path / "built" / "secret_ledger")).entries().count()
        == 2
    )
