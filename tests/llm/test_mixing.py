"""Tests that source mixing meets its targets and selects the same documents as Pareto order sampling."""

import math
import random
from collections import Counter, defaultdict
from fractions import Fraction

import pytest

from tallybook.llm import queries
from tallybook.llm.mixing import CLASSES_PER_DOUBLING, build_mix, plan_mix
from tests.llm.corpus import make_documents_df, edge_case_rows, to_multiset
from tests.plans import NO_BROADCAST_CONF, get_explain_output, session_settings


def count_words(text: str | None) -> int:
    return len((text or "").encode().split())


def reference_targets(
    sizes: dict, weights: dict, budget: float, max_copies: int
) -> dict:
    """Allocate the budget by weight, repeatedly capping sources at ``max_copies`` and redistributing the excess."""
    capped = {}
    while True:
        remaining = Fraction(budget) * sum(sizes.values()) - sum(capped.values())
        uncapped_weight = sum(weights[name] for name in sizes.keys() - capped.keys())
        shares = {
            name: remaining * weights[name] / (uncapped_weight or 1)
            for name in sizes.keys() - capped.keys()
        }
        newly_capped = {
            name: max_copies * sizes[name]
            for name in shares
            if shares[name] > max_copies * sizes[name]
        }
        if not newly_capped:
            return {name: float(target) for name, target in (shares | capped).items()}
        capped |= newly_capped


def reference_copies(
    docs: list[tuple[int, int, float]], target: float
) -> dict[int, int]:
    """Compute copy counts for one source's ``(doc_id, size, draw)`` rows by fully sorting each size class."""
    base_copies, fraction = divmod(target / sum(size for _, size, _ in docs), 1)
    size_classes = defaultdict(list)
    for doc in docs:
        size_classes[int(math.log2(doc[1] + 0.5) * CLASSES_PER_DOUBLING)].append(doc)
    copies, deficit = {}, 0.0
    for _, class_docs in sorted(size_classes.items(), reverse=True):
        total_size = sum(size for _, size, _ in class_docs)
        size_per_draw = sum(size * size for _, size, _ in class_docs) / total_size
        deficit += fraction * total_size
        n_samples = max(
            0, min(len(class_docs), math.floor(deficit / size_per_draw + 0.5))
        )
        deficit -= n_samples * size_per_draw
        probs = {
            doc_id: min(max(n_samples * size / total_size, 1e-15), 1 - 1e-15)
            for doc_id, size, _ in class_docs
        }
        sort_keys = {
            doc_id: draw / (1 - draw) * (1 - probs[doc_id]) / probs[doc_id]
            for doc_id, _, draw in class_docs
        }
        copies |= {
            doc_id: int(base_copies) + (rank < n_samples)
            for rank, doc_id in enumerate(sorted(sort_keys, key=sort_keys.get))
        }
    return copies


def group_by_source(plan_df) -> dict[str | None, list]:
    rows_by_source = defaultdict(list)
    for row in plan_df.collect():
        rows_by_source[row.source].append(row)
    return rows_by_source


@pytest.fixture(scope="module")
def skewed(spark):
    rng = random.Random(0)
    sources = rng.choices(
        ["hot", "B", "a", "é", "\U0001f642", "￿", "", None],
        [30, 8, 6, 3, 1, 9, 2, 4],
        k=3000,
    )
    rows = [
        (doc_id, "w " * int(rng.lognormvariate(3, 1.2) + 1), source)
        for doc_id, source in enumerate(sources)
    ]
    return make_documents_df(spark, rows, ", source string")


def test_targets_and_copies_match_reference_regardless_of_partitioning(spark, skewed):
    uniform_expr = (
        "(shiftrightunsigned(xxhash64(0L, doc_id, text), 12) + 0.5D) / pow(2, 52)"
    )
    draws = dict(skewed.selectExpr("doc_id", uniform_expr).collect())
    plan_df = plan_mix(skewed, (3, 1, 2), 1.5)
    assert "Python" not in get_explain_output(
        plan_df
    ) and "Arrow" not in get_explain_output(plan_df)
    rows_by_source = group_by_source(plan_df)
    names = [*sorted(rows_by_source.keys() - {None}), None]
    sizes = {name: sum(row.size for row in rows_by_source[name]) for name in names}
    targets = reference_targets(sizes, dict(zip(names, (3, 1, 2) * 3)), 1.5, 2)
    assert 0 < sum(targets[name] == 2 * sizes[name] for name in names) < len(names)
    for name, rows in rows_by_source.items():
        assert {row.source_size for row in rows} == {sizes[name]}
        assert rows[0].target == pytest.approx(targets[name], rel=1e-12)
        assert sum(row.size * row.copies for row in rows) == pytest.approx(
            targets[name], rel=0.01
        )
        docs = [(row.doc_id, row.size, draws[row.doc_id]) for row in rows]
        assert {row.doc_id: row.copies for row in rows} == reference_copies(
            docs, rows[0].target
        )

    with session_settings(spark, NO_BROADCAST_CONF):
        assert to_multiset(
            plan_mix(skewed.repartition(7), (3, 1, 2), 1.5)
        ) == to_multiset(plan_df)


def test_sample_within_size_class_has_fixed_size_and_is_weighted_by_length(spark):
    # Synthetic texts of 32 and 37 words, which fall in the same size class.
    docs_df = spark.range(40_000).selectExpr(
        "id AS doc_id", "repeat('w ', 32 + 5 * int(id % 2)) AS text", "'s' AS source"
    )
    copies_by_size = dict(
        plan_mix(docs_df, [1], budget=0.4).groupBy("size").sum("copies").collect()
    )
    assert copies_by_size[32] + copies_by_size[37] == round(
        0.4 * 20_000 * 69 * 69 / (32**2 + 37**2)
    )
    assert copies_by_size[37] / copies_by_size[32] == pytest.approx(37 / 32, rel=0.04)


def test_mix_preserves_schema_and_values_of_edge_case_and_duplicate_rows(spark):
    rows = [(*row, "odd") for row in edge_case_rows()] + [(1, "a b c", None)] * 10
    rows += [(2, None, "blank"), (3, "x", "unlisted")]
    docs_df = make_documents_df(spark, rows, ", source string")
    n_edge_case_words = sum(count_words(text) for _, text in edge_case_rows())
    weights = {"odd": 2 * n_edge_case_words, None: 15, "blank": 1}
    mixed_df = build_mix(
        docs_df, weights, budget=(2 * n_edge_case_words + 15) / (n_edge_case_words + 31)
    )
    assert mixed_df.dtypes == docs_df.dtypes
    expected = Counter(
        [(*row, "odd") for row in edge_case_rows() if count_words(row[1])] * 2
        + [(1, "a b c", None)] * 5
    )
    assert to_multiset(mixed_df.select("doc_id", "text", "source")) == expected


def test_empty_input_returns_no_rows_and_negative_weights_raise(spark):
    empty_df = make_documents_df(spark, [], ", source string")
    assert plan_mix(empty_df, (3, 1, 2)).collect() == []
    with pytest.raises(ValueError, match="negative"):
        plan_mix(empty_df, (1, -1))


def test_small_sources_in_sample_corpus_meet_targets_within_tolerance(spark, data_dir):
    rows_by_source = group_by_source(
        queries.source_mix(spark, str(data_dir / "sf0.01"))
    )
    assert sum(
        rows[0].target - 1.5 * rows[0].source_size for rows in rows_by_source.values()
    ) == pytest.approx(0, abs=1e-6)
    for rows in rows_by_source.values():
        assert all(row.taken in (0, row.size, 2 * row.size) for row in rows)
        assert sum(row.taken for row in rows) == pytest.approx(rows[0].target, rel=0.02)
