"""Test the sparse divergence audit against a dense computation over every term and source pair."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from tallybook.llm import divergence, queries, term_counts
from tallybook.llm.divergence import audit_sources, sparse_distances
from tallybook.llm.term_counts import TermCounts, count_terms
from tests.llm.corpus import make_documents_df, edge_case_rows, prose, to_multiset
from tests.plans import NO_BROADCAST_CONF, session_settings

GROUP_COLUMNS_DDL = ", lang string, source string"


def reference_terms(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def reference_ranks(
    lang: str, counts: dict[str, Counter], vocab: set[str], top: int
) -> list[tuple]:
    def compute_distribution(term_freqs: Counter) -> dict[str, int]:
        smoothed_total = sum(term_freqs[term] + 5 for term in vocab)
        return {
            term: 1 + 10**9 * (term_freqs[term] + 5) // smoothed_total for term in vocab
        }

    overall_dist = compute_distribution(sum(counts.values(), Counter()))
    source_dists = {source: compute_distribution(counts[source]) for source in counts}
    rows = []
    for source, p in source_dists.items():
        distances = {
            other: sum(abs(p[term] - q[term]) for term in vocab)
            for other, q in source_dists.items()
            if other != source
        }
        overrepresented = {
            term: p[term] - overall_dist[term]
            for term in vocab
            if counts[source][term] and p[term] > overall_dist[term]
        }
        for part, values, limit in (
            ("pair", distances, None),
            ("term", overrepresented, top),
        ):
            items = sorted(values, key=lambda item: (-values[item], item.encode()))[
                :limit
            ]
            rows += [
                (lang, source, part, item, values[item], rank)
                for rank, item in enumerate(items, 1)
            ]
    return rows


def reference_audit(rows: list[tuple], min_documents: int, top: int = 50) -> Counter:
    counts = defaultdict(lambda: defaultdict(Counter))
    doc_freqs = defaultdict(Counter)
    for _, text, lang, source in rows:
        counts[lang or ""][source or ""].update(reference_terms(text))
        doc_freqs[lang or ""].update(set(reference_terms(text)))
    vocabs = {
        lang: {term for term, freq in doc_freqs[lang].items() if freq >= min_documents}
        for lang in counts
    }
    return to_multiset(
        row
        for lang in counts
        for row in reference_ranks(lang, counts[lang], vocabs[lang], top)
    )


def generate_edge_case_rows() -> list[tuple]:
    rng = random.Random(0)
    sources = ["hot", "hot", "hot", "b", "É", "￿", "\U0001f642", "", None]
    rows = [
        (
            n,
            prose(n, rng.randint(0, 30)),
            rng.choice(["aa", "", None]),
            rng.choice(sources),
        )
        for n in range(300)
    ]
    rows += [(*row, "aa", rng.choice(sources)) for row in edge_case_rows() * 3]
    rows += [
        (1, "Été ÉTÉ été İ K k_K9x", "it's", source)
        for source in ("twin", "other twin", "twin", "￿")
    ]
    rows += [(2, None, "it's", "silent"), (3, "1 2 3", "aa", "digits")]
    return rows + [
        (4, "a b", "rare", "x"),
        (5, "a c", "rare", "y"),
        *((6, word, "no terms", word) for word in "abc"),
    ]


def test_audit_handles_edge_case_rows_ties_and_languages_without_terms(spark):
    rows = generate_edge_case_rows()
    terms = count_terms(
        make_documents_df(spark, rows, GROUP_COLUMNS_DDL), min_documents=3
    )
    assert to_multiset(audit_sources(terms, top_terms=7)) == reference_audit(
        rows, 3, top=7
    )


def test_vocabulary_sharding_and_small_tiles_do_not_change_results(spark, monkeypatch):
    monkeypatch.setattr(term_counts, "SLAB_TERMS", 16)
    monkeypatch.setattr(divergence, "TILE_SOURCES", 3)
    rows = [
        (*row[:2], "aa", row[3])
        for row in generate_edge_case_rows()
        if len(row[1] or "") < 1000
    ]
    with session_settings(spark, NO_BROADCAST_CONF):
        terms = count_terms(
            make_documents_df(spark, rows, GROUP_COLUMNS_DDL),
            min_documents=3,
            vocabulary_bytes=600,
        )
        assert to_multiset(audit_sources(terms)) == reference_audit(rows, 3)
    assert not terms.vocabulary.where("slab > 1e9").isEmpty()


def test_term_counts_are_preaggregated_per_source_and_chunk(monkeypatch):
    rows = [
        {"lang": "aa", "source": "xy"[n % 2], "text": "a B b c d é" if n < 200 else "1"}
        for n in range(600)
    ]
    batches = pa.Table.from_pylist(rows).to_batches(100)
    expected = {
        (source, term): 200 if term == "b" else 100
        for source in "xy"
        for term in "abcdé"
    }
    expected |= {(None, term): 200 for term in "abcdé"}
    monkeypatch.setattr(term_counts, "BAG_TERMS", 3)
    for occurrences, num_chunks in ((10_000, 1), (100, 2)):
        monkeypatch.setattr(term_counts, "OCCURRENCES_AT_ONCE", occurrences)
        bags = [
            bag
            for batch in term_counts._iter_term_bags(iter(batches))
            for bag in batch.to_pylist()
        ]
        entries = [
            (bag["source"], term, bag["times"])
            for bag in bags
            for term in bag["terms"].split(" ")
        ]
        assert Counter(entries) == {
            (*key, count // num_chunks): num_chunks for key, count in expected.items()
        }


def test_large_counts_do_not_lose_precision(spark):
    counts = {"x": Counter(a=7 * 10**13 + 1, b=3), "y": Counter(a=11, b=9 * 10**13 + 7)}
    rows = [
        ("l", source, 0, [0, 1], [term_freqs["a"], term_freqs["b"]])
        for source, term_freqs in counts.items()
    ]
    terms = TermCounts(
        spark.createDataFrame([("l", "x"), ("l", "y")], "lang string, source string"),
        spark.createDataFrame(
            [("l", 0, ["a", "b"])], "lang string, slab bigint, terms array<string>"
        ),
        spark.createDataFrame(
            rows,
            "lang string, source string, slab long, indices array<int>, counts array<long>",
        ),
    )
    assert to_multiset(audit_sources(terms)) == to_multiset(
        reference_ranks("l", counts, {"a", "b"}, 50)
    )


def test_sparse_distances_match_dense_distances():
    rng = np.random.default_rng(0)
    fill_values = rng.integers(1, 50, 9)
    is_stored = rng.random((9, 40)) < np.linspace(0, 1, 9)[:, None]
    dense = np.where(is_stored, rng.integers(1, 100, (9, 40)), fill_values[:, None])
    actual = sparse_distances(fill_values, 40, *np.nonzero(is_stored), dense[is_stored])
    assert (actual == np.abs(dense[:, None] - dense).sum(axis=2)).all()


def test_empty_input_returns_no_rows(spark):
    assert (
        audit_sources(
            count_terms(make_documents_df(spark, [], GROUP_COLUMNS_DDL))
        ).collect()
        == []
    )


def test_sample_corpus_audit_matches_brute_force(spark, data_dir):
    table = pq.read_table(
        data_dir / "sf0.01/documents.parquet",
        columns=["doc_id", "text", "lang", "source"],
    )
    rows = [tuple(row.values()) for row in table.to_pylist()]
    assert to_multiset(
        queries.source_divergence(spark, str(data_dir / "sf0.01"))
    ) == reference_audit(rows, 30)
