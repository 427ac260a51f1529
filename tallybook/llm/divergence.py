"""Term distribution divergence between the sources of a language, and each source's most distinctive terms.

Every term missing from both sources contributes the same amount to their distance, so comparing a pair only requires
the terms present in at least one. Pairs are evaluated in tiles of one vocabulary slab and two blocks of sources.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from tallybook.functions.frames import (
    derive,
    project,
    hint_sort_merge,
    union_by_name,
    summarize,
)
from tallybook.llm.term_counts import (
    MAX_INTEGER,
    SUM_KEY,
    TermCounts,
    merge_partial_sums,
)
from tallybook.operators.ordering import top_n_per_group, number_rows
from tallybook.operators.skew import repartition_across_cluster
from tallybook.sources.scratch import materialize

TILE_SOURCES = 64

_TILE_KEY = ("lang", "slab", "blocks")
_FINDINGS_SCHEMA = pa.schema(
    {
        **dict.fromkeys(["lang", "source", "part", "item"], pa.string()),
        "value": pa.int64(),
    }
)


def audit_sources(
    terms: TermCounts, smoothing: int = 5, scale: int = 10**9, top_terms: int = 50
) -> DataFrame:
    """Compute pairwise source distances and overrepresented terms, using exact integer arithmetic.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``. In a (lang, source) group or a whole
    language with ``N`` occurrences of the language's ``V`` terms, a term's smoothed relative frequency is
    ``1 + floor(scale * (count + smoothing) / (N + smoothing * V))``.

    Rows with part ``pair`` hold the L1 distance to the frequencies of each other source in the language, or 0 if the
    vocabulary is empty. Rows with part ``term`` hold the group's ``top_terms`` terms whose frequency most exceeds the
    language-wide frequency, with the difference. Ranks start at 1 per group and part, by descending value, with ties
    broken by item in ascending UTF-8 order. The output is empty if there are no groups.
    """
    if smoothing < 1:
        raise ValueError(
            "Without smoothing, a source that has no kept term has no shares"
        )

    def evaluate(tile: pa.Table) -> pa.Table:
        return _evaluate_tile(smoothing, scale, top_terms, tile)

    tiles = repartition_across_cluster(
        _assign_tiles(terms, smoothing), *_TILE_KEY
    ).groupBy(*_TILE_KEY)
    findings = materialize(
        tiles.applyInArrow(evaluate, from_arrow_schema(_FINDINGS_SCHEMA)), "divergences"
    )

    def rank_per_source(df: DataFrame, limit: int) -> DataFrame:
        return top_n_per_group(
            df, ["lang", "source"], ["value DESC", "item"], limit, "rank"
        )

    pairs = summarize(
        findings.where("part = 'pair'"),
        ["lang", "source", "part", "item"],
        value="sum(value)",
    )
    return union_by_name(
        rank_per_source(pairs, MAX_INTEGER),
        rank_per_source(findings.where("part = 'term'"), top_terms),
    )


def sparse_distances(
    fill_values: np.ndarray,
    width: int,
    vector_ids: np.ndarray,
    columns: np.ndarray,
    values: np.ndarray,
) -> np.ndarray:
    """Return the L1 distance matrix for sparse vectors of length ``width`` that default to their ``fill_values``.

    Explicit entries are given in COO format as ``vector_ids``, ``columns`` and ``values``, sorted by ``vector_ids``.
    """
    vectors = np.tile(fill_values, (width, 1))
    is_explicit = np.zeros((width, len(fill_values)), bool)
    vectors[columns, vector_ids], is_explicit[columns, vector_ids] = values, True
    fill_distances = np.abs(fill_values[:, None] - fill_values)
    doubled_excess = np.zeros_like(fill_distances)
    for vector_id, indices in enumerate(
        np.split(columns, vector_ids.searchsorted(np.arange(1, len(fill_values))))
    ):
        excess = (
            np.abs(vectors[indices] - vectors[indices, vector_id, None])
            - fill_distances[vector_id]
        )
        # A component that is explicit in both vectors is visited from both sides, so it gets half the weight.
        doubled_excess[vector_id] = (excess * (2 - is_explicit[indices])).sum(axis=0)
    return width * fill_distances + (doubled_excess + doubled_excess.T) // 2


def _assign_tiles(terms: TermCounts, smoothing: int) -> DataFrame:
    """Build each tile's rows: one per source, even with no terms in the slab, plus language totals in diagonal tiles."""
    word_counts = project(
        terms.sums,
        "lang",
        "source",
        words="reduce(counts, 0L, (total, count) -> total + count)",
    )
    totals = materialize(
        summarize(
            union_by_name(terms.groups, word_counts),
            ["lang", "source"],
            words="coalesce(sum(words), 0)",
        ),
        "groups",
    )
    groups = derive(
        number_rows(totals, ["lang"], ["source"]),
        block=f"(position - 1) div {TILE_SOURCES}",
    )
    sizes = union_by_name(
        totals, project(terms.vocabulary, "lang", width="size(terms)")
    )
    lang_stats = summarize(
        sizes,
        ["lang"],
        smoothed=f"{smoothing} * coalesce(sum(width), 1)",
        lang_words="sum(words)",
        last_block=f"(count(source) - 1) div {TILE_SOURCES}",
    )
    # A language with an empty vocabulary gets one empty slab, so that its sources are still paired.
    slabs = lang_stats.join(hint_sort_merge(terms.vocabulary), "lang", "left")
    slabs = materialize(
        derive(slabs, slab="coalesce(slab, 0)", width="coalesce(array_size(terms), 0)"),
        "slabs",
    )

    block_pairs_sql = "transform(sequence(0L, last_block), it -> array(least(it, block), greatest(it, block)))"
    source_rows = groups.join(slabs.drop("terms"), "lang").join(
        hint_sort_merge(terms.sums), list(SUM_KEY), "left"
    )
    source_rows = derive(
        source_rows, mass="words + smoothed", blocks=f"explode({block_pairs_sql})"
    )
    lang_rows = slabs.join(
        hint_sort_merge(merge_partial_sums(derive(terms.sums, source="''"))),
        ["lang", "slab"],
    )
    diagonal_sql = "transform(sequence(0L, last_block), it -> array(it, it))"
    lang_rows = derive(
        lang_rows, mass="lang_words + smoothed", blocks=f"explode({diagonal_sql})"
    )
    common_cols = (*_TILE_KEY, "mass", "counts")
    return union_by_name(
        source_rows.select(*common_cols, "source", "width", "indices"),
        lang_rows.select(*common_cols, "terms"),
    )


def _evaluate_tile(
    smoothing: int, scale: int, top_terms: int, tile: pa.Table
) -> pa.Table:
    def compute_frequencies(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
        exact_dtype = (
            np.int64
            if (int(counts.max(initial=0)) + smoothing) * scale < 2**63
            else object
        )
        return (
            1
            + (counts.astype(exact_dtype) + smoothing)
            * scale
            // totals.astype(exact_dtype)
        ).astype(np.int64)

    def build_findings(
        part: str, row_indices: np.ndarray, items: pa.Array, values: np.ndarray
    ) -> pa.Table:
        key_cols = source_rows.select(["lang", "source"]).take(row_indices).columns
        return pa.table(
            [*key_cols, pa.repeat(part, len(row_indices)), items, values],
            schema=_FINDINGS_SCHEMA,
        )

    source_rows = tile.filter(tile["source"].is_valid()).sort_by("source")
    lang_rows = tile.filter(tile["source"].is_null())
    totals = source_rows["mass"].to_numpy()
    source_ids = np.repeat(
        np.arange(len(source_rows)),
        pc.list_value_length(source_rows["indices"]).fill_null(0),
    )
    columns, counts = (
        pc.list_flatten(source_rows[name]).to_numpy() for name in ("indices", "counts")
    )
    frequencies = compute_frequencies(counts, totals[source_ids])
    width = source_rows["width"][0].as_py()
    distances = sparse_distances(
        compute_frequencies(0 * totals, totals), width, source_ids, columns, frequencies
    )

    # A two-block tile (whose first block is full) emits only cross-block pairs; diagonal tiles cover the rest.
    sides = np.arange(len(source_rows)) // (
        TILE_SOURCES if len(source_rows) > TILE_SOURCES else 1
    )
    left, right = np.nonzero(sides[:, None] != sides)
    pairs = build_findings(
        "pair", left, source_rows["source"].take(right), distances[left, right]
    )
    if not len(lang_rows):
        return pairs

    terms = lang_rows["terms"][0].values
    freq_diffs = (
        frequencies
        - compute_frequencies(
            lang_rows["counts"][0].values.to_numpy(), lang_rows["mass"].to_numpy()
        )[columns]
    )
    order = np.lexsort([pc.rank(terms).to_numpy()[columns], -freq_diffs, source_ids])
    top_indices = order[
        (np.arange(len(order)) - source_ids.searchsorted(source_ids) < top_terms)
        & (freq_diffs[order] > 0)
    ]
    return pa.concat_tables(
        [
            pairs,
            build_findings(
                "term",
                source_ids[top_indices],
                terms.take(columns[top_indices]),
                freq_diffs[top_indices],
            ),
        ]
    )
