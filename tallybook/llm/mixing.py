"""Mix sources to target weights with Pareto order sampling (Rosén, 1997), using only Spark SQL.

A source whose target is 1.4 times its size contributes every document once, plus a sample for the remaining 0.4.
The sample is stratified by document length. Each stratum's sample size is fixed in advance, which keeps the word
count near the target even for a source with a few dozen documents. A document's inclusion probability is
proportional to its length. Its rank is the odds of a uniform draw divided by the odds of that probability,
and the lowest ranks are selected.

Strata are never fully sorted. A histogram of the ranks locates the block that contains each stratum's cutoff, and
only that block, whose size is about the square root of the stratum's, is sorted.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from tallybook.functions.frames import (
    CUMULATIVE_FRAME,
    derive,
    case_when,
    join_null_safe,
    over,
    project,
    union_by_name,
    summarize,
)
from tallybook.functions.text import identifier, quoted
from tallybook.operators.ordering import number_rows
from tallybook.sources.scratch import materialize

# Document lengths within a size class differ by less than 20%.
CLASSES_PER_DOUBLING = 4

WORD_COUNT_SQL = (
    r"bigint(regexp_count(coalesce(string(text), ''), r'[^\x20\x09-\x0D]+'))"
)

_STRATUM_KEY = ("source", "size_class")

Weights = Mapping[str | None, float] | Sequence[float]


def plan_mix(
    documents: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_copies: int = 2,
    seed: int = 0,
    carried: Sequence[str] = (),
) -> DataFrame:
    """Compute how many ``copies`` of each document (``doc_id``, ``source``, ``text``) go into a training mix.

    A total of ``budget`` times the corpus word count is allocated to sources by ``weights``: either a mapping by
    source name, where missing sources get weight 0, or a sequence cycled over the sources in code point order, nulls
    last. Each target is capped at ``max_copies`` times the source size, and the excess goes to the other sources.

    Returns one row per input row with ``doc_id``, ``source``, ``size`` in words, the source's ``source_size`` and
    ``target``, ``copies``, and the columns listed in ``carried`` as a struct of that name. Other columns are
    ignored. A null source is treated as a regular source. Null or blank text has size 0 and no copies, and empty
    input gives empty output. The random draw depends only on ``seed``, id and text, so results are deterministic
    regardless of partitioning. Duplicate rows and rows with a null id count as separate documents; rank ties go
    to the smaller id.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not weight_values or min(*weight_values, budget, max_copies) < 0:
        raise ValueError(
            "There must be weights, and neither they, the budget nor max_copies may be negative"
        )
    passthrough = (
        {"carried": f"struct({', '.join(map(identifier, carried))})"} if carried else {}
    )
    uniform = (
        f"(shiftrightunsigned(xxhash64({seed}L, doc_id, text), 12) + 0.5D) / {1 << 52}"
    )
    doc_sizes = project(
        documents,
        doc_id="bigint(doc_id)",
        source="string(source)",
        size=WORD_COUNT_SQL,
        draw=uniform,
        **passthrough,
    )
    stratified = derive(
        materialize(doc_sizes, "document-sizes"),
        size_class=f"int(log2(size + 0.5D) * {CLASSES_PER_DOUBLING})",
    )

    totals = summarize(
        stratified,
        _STRATUM_KEY,
        members="count(*)",
        words="sum(size)",
        squares="sum(double(size) * size)",
    )
    strata = materialize(totals, "size-classes")
    sources = _with_weights(
        summarize(strata, ["source"], source_size="sum(words)"), weights
    )
    sample_sizes = materialize(
        _compute_sample_sizes(
            strata, compute_source_targets(sources, budget, max_copies)
        ),
        "sample-sizes",
    )

    flagged = _flag_sampled_rows(
        _with_pareto_rank(join_null_safe(stratified, sample_sizes, _STRATUM_KEY))
    )
    copies = "if(size > 0, certain + int(is_drawn), 0) AS copies"
    return project(
        flagged,
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        copies,
        *passthrough,
    )


def build_mix(
    documents: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_copies: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Repeat each row of ``documents``, with all its columns, as many times as `plan_mix` specifies."""
    plan = plan_mix(
        documents, weights, budget, max_copies, seed, carried=documents.columns
    )
    return plan.selectExpr("inline(array_repeat(carried, copies))")


def compute_source_targets(
    sources: DataFrame, budget: float, max_copies: int
) -> DataFrame:
    """Add a ``target`` word count, given one row per source with its ``source_size`` and ``weight``.

    Each iteration redistributes the remaining budget among the uncapped sources and collects only sums to the driver.
    """
    sources = materialize(
        derive(sources, cap=f"double(source_size) * {max_copies}"), "sources"
    )
    words_per_weight = 0.0
    while True:
        is_capped = f"weight * {words_per_weight}D > cap"
        remaining_words, uncapped_weight = summarize(
            sources,
            [],
            words=f"sum(source_size) * {float(budget)}D - sum(if({is_capped}, cap, 0))",
            weight=f"sum(if({is_capped}, 0, weight))",
        ).first()
        if not uncapped_weight or remaining_words / uncapped_weight <= words_per_weight:
            return derive(
                sources, target=f"least(cap, weight * {words_per_weight}D)"
            ).drop("cap")
        words_per_weight = remaining_words / uncapped_weight


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        names = ("NULL" if name is None else quoted(name) for name in weights)
        cases = [
            (f"source <=> {name}", f"{float(weight)}D")
            for name, weight in zip(names, weights.values())
        ]
        return derive(sources, weight=case_when(cases, "0D"))
    numbered = number_rows(
        derive(sources, is_unnamed="source IS NULL"), [], ["is_unnamed", "source"]
    )
    weight_array = f"array({', '.join(f'{float(weight)}D' for weight in weights)})"
    return project(
        numbered,
        *sources.columns,
        weight=f"{weight_array}[int((position - 1) % {len(weights)})]",
    )


def _compute_sample_sizes(strata: DataFrame, targets: DataFrame) -> DataFrame:
    """Compute each stratum's guaranteed copies per document (``certain``) and how many get one more (``sample_size``).

    Strata are processed from longest documents to shortest, carrying the rounding error forward.
    A source has at most 125 strata, since a text has fewer than 2^31 words.
    """
    sorted_strata = (
        "sort_array(collect_list(struct(size_class, members, words, squares)), false)"
    )
    rate = "coalesce(try_divide(target, source_size), 0)"
    sources = join_null_safe(
        summarize(strata, ["source"], classes=sorted_strata), targets, ["source"]
    )

    words_per_draw = "greatest(try_divide(it.squares, it.words), 1)"
    target_words = "(done.owed + share * it.words)"
    sample_size = f"greatest(0, least(it.members, bigint(round({target_words} / {words_per_draw}))))"
    sample_sizes = f"""reduce(
        classes,
        named_struct('owed', 0D, 'sizes', CAST(array() AS array<bigint>)),
        (done, it) -> named_struct(
            'owed', {target_words} - {sample_size} * {words_per_draw}, 'sizes', array_append(done.sizes, {sample_size})
        ),
        done -> done.sizes
    )"""
    allocated = derive(sources, certain=f"int({rate})", share=f"{rate} % 1").transform(
        derive, sample_size=sample_sizes
    )
    source_columns = ("source", "source_size", "target", "certain")
    per_stratum = project(
        allocated, *source_columns, "inline(arrays_zip(classes, sample_size))"
    )
    return per_stratum.select(
        *source_columns,
        "classes.size_class",
        "classes.members",
        "classes.words",
        "sample_size",
    )


def _with_pareto_rank(documents: DataFrame) -> DataFrame:
    """Add ``pareto_rank`` and a ``block`` index that buckets each stratum by rank into roughly equal parts."""

    def odds(probability: str) -> str:
        clamped = f"least(greatest({probability}, 1e-15), 1 - 1e-15)"
        return f"({clamped} / (1 - {clamped}))"

    ranked = derive(
        documents,
        pareto_rank=f"{odds('draw')} / {odds('try_divide(double(sample_size) * size, words)')}",
    )
    # At the stratum's mean inclusion probability this equals the draw, so it is approximately uniform.
    normalized_rank = f"(1 - 1 / (1 + pareto_rank * {odds('sample_size / members')}))"
    return derive(ranked, block=f"bigint({normalized_rank} * sqrt(members))")


def _flag_sampled_rows(ranked: DataFrame) -> DataFrame:
    """Add ``is_drawn``, which is true for exactly ``sample_size`` rows of each stratum."""
    histogram = summarize(
        ranked, [*_STRATUM_KEY, "sample_size", "block"], held="count(*)"
    )
    quotas = derive(
        histogram,
        places=f"sample_size + held - sum(held) {over(_STRATUM_KEY, ['block'], CUMULATIVE_FRAME)}",
    )
    cutoffs = project(
        quotas.where("places > 0 AND places <= held"),
        *_STRATUM_KEY,
        "places",
        last_block="block",
    )
    with_cutoffs = join_null_safe(
        ranked, materialize(cutoffs, "sample-ends"), _STRATUM_KEY, "left"
    )
    rank_window = over(_STRATUM_KEY, ["pareto_rank", "doc_id", "size"])
    return union_by_name(
        derive(
            with_cutoffs.where("NOT block <=> last_block"),
            is_drawn="(block < last_block) IS TRUE",
        ),
        derive(
            with_cutoffs.where("block = last_block"),
            is_drawn=f"row_number() {rank_window} <= places",
        ),
    )
