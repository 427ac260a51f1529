"""Detect toxic passages as maximal-scoring segments, a technique from protein sequence analysis.

Each word is scored by its log-odds of appearing in a toxic rather than a clean document, under an informative
Dirichlet prior (Monroe, Colaresi and Quinn, 2008). It takes the score of its highest-scoring *stem* (a prefix or the
whole word), which generalizes to unseen forms. A word with no stem in the lexicon uses its own log-odds, shrunk
towards a slightly negative background score. A passage therefore extends only while toxic words continue, and milder
texts can still be ranked. One linear scan finds all maximal segments (Ruzzo and Tompa, 1999).

In clean text of ``n`` words, about ``K n exp(-lambda S)`` segments reach the score ``S`` (Karlin and Altschul,
1990). The *surprise* of a segment is the negative log of this E-value, so document length neither penalizes long
clean documents nor dilutes a single toxic passage.
"""

import math
import re
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field, replace
from functools import cached_property
from itertools import chain
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, col, explode

from tallybook.functions.frames import derive, project, union_by_name, summarize
from tallybook.llm.samples import bounded_sample
from tallybook.llm.shingles import iter_shingle_hashes, iter_utf8_chunks
from tallybook.llm.texts import (
    BLOCK_BYTES,
    iter_blocks,
    select_id_and_text,
    apply_text_udf,
)
from tallybook.sources.scratch import materialize

# The Dirichlet prior uses pooled class frequencies, weighted as this share of the smaller class, plus a per-stem floor.
PRIOR_SHARE, PRIOR_FLOOR = 0.01, 0.1

SHORTEST_STEM, LONGEST_STEM = 4, 10

# Longer runs of letters are split into several words, so text without whitespace can also be chunked.
MAX_WORD_LENGTH = 64

# Words are hashed into a fixed number of buckets, regardless of vocabulary size.
NUM_HASH_BUCKETS = 1 << 18

# Minimum log-odds and log-likelihood ratio for a stem to be included in the lexicon.
MIN_LOG_ODDS, MIN_EVIDENCE = 3.0, 7.0

# A passage is significant if clean text of the same document length would reach its score at most this often.
SIGNIFICANCE = 0.001

# One in this many examples is held out of the lexicon used for calibration.
CALIBRATION_MODULUS = 4

_WORD = re.compile(rf"[^\W\d_]{{1,{MAX_WORD_LENGTH}}}")
_PASSAGES_SCHEMA = (
    "array<struct<start bigint, end bigint, log_odds double, surprise double>>"
)


class Segment(NamedTuple):
    """A text span (end exclusive) and its total score."""

    start: int
    end: int
    score: float


def maximal_segments(items: Iterable[tuple[int, int, float]]) -> list[Segment]:
    """Find all maximal-scoring runs of consecutive ``(start, end, score)`` items in linear time."""
    # Each candidate is (start, end, running total before, running total after, index of the last one starting lower).
    candidates, total = [], 0.0
    for start, end, score in items:
        start_total, total = total, total + score
        if score <= 0:
            continue
        lower_idx = len(candidates) - 1
        while True:
            while lower_idx >= 0 and candidates[lower_idx][2] >= start_total:
                lower_idx = candidates[lower_idx][4]
            if lower_idx < 0 or candidates[lower_idx][3] >= total:
                break
            (start, _, start_total, _, next_lower_idx), candidates[lower_idx:] = (
                candidates[lower_idx],
                [],
            )
            lower_idx = next_lower_idx
        candidates.append((start, end, start_total, total, lower_idx))
    return [
        Segment(start, end, end_total - start_total)
        for start, end, start_total, end_total, _ in candidates
    ]


@dataclass(frozen=True)
class Lexicon:
    """Log-odds of the stems that indicate toxicity, with fallback scores for all other words.

    The fallback score is ``background`` plus the ``leanings`` entry for the word's hash bucket. As in training,
    repeats carry no extra weight: a bucket's entry is added only at its first occurrence in a text.
    """

    scores: dict[str, float]
    background: float
    leanings: np.ndarray = field(default_factory=lambda: np.zeros(1), compare=False)

    def search(self, text: str) -> tuple[int, list[Segment]]:
        """Return the word count and the maximal segments as word indices. See `to_char_offsets` for code points."""
        items, n_words, trailing_gap = [], 0, 0.0
        for scores in self._word_scores(text):
            # Collapse the words between two positive-scoring words into a single item.
            positive = np.flatnonzero(scores > 0)
            gaps = np.add.reduceat(
                np.minimum(np.append(trailing_gap, scores), 0),
                np.append(0, positive + 1),
            ).tolist()
            for word_idx, gap_score, score in zip(
                (positive + n_words).tolist(), gaps, scores[positive].tolist()
            ):
                items += (word_idx, word_idx, gap_score), (
                    word_idx,
                    word_idx + 1,
                    score,
                )
            n_words = n_words + len(scores)
            trailing_gap = gaps[-1]
        return n_words, maximal_segments(items)

    def _word_scores(self, text: str) -> Iterator[np.ndarray]:
        seen = np.zeros(len(self.leanings), bool)
        for _, _, words in _iter_text_chunks(text):
            hashes = np.fromiter(
                map(zlib.crc32, map(str.encode, words)), np.int64, len(words)
            )
            buckets, first_indices = np.unique(hashes % len(seen), return_index=True)
            scores = np.full(len(words), self.background, float)
            scores[first_indices] += self.leanings[buckets] * ~seen[buckets]
            seen[buckets] = True
            if matched_scores := self._marked(set(words)):
                scores = np.fromiter(
                    map(matched_scores.get, words, scores.tolist()), float, len(words)
                )
            yield scores

    @cached_property
    def _openings(self) -> set[str]:
        return {stem[:SHORTEST_STEM].rstrip() for stem in self.scores}

    def _marked(self, words: set[str]) -> dict[str, float]:
        """Map each word that has a stem in the lexicon to its highest stem score."""
        prefixes, scores = self._openings, self.scores
        matched_stems = {
            word: scores.keys() & _stems(word)
            for word in words
            if word[:SHORTEST_STEM] in prefixes
        }
        return {
            word: max(map(scores.get, stems))
            for word, stems in matched_stems.items()
            if stems
        }


def to_char_offsets(text: str, segments: list[Segment]) -> list[Segment]:
    """Convert ``segments`` from word indices to code point offsets in ``text``."""
    if not segments:
        return []
    boundary_indices = {idx for start, end, _ in segments for idx in (start, end - 1)}
    words = enumerate(
        (offset, word)
        for offset, chunk, _ in _iter_text_chunks(text)
        for word in _WORD.finditer(chunk)
    )
    spans = {
        idx: (base + word.start(), base + word.end())
        for idx, (base, word) in words
        if idx in boundary_indices
    }
    return [
        Segment(spans[start][0], spans[end - 1][1], score)
        for start, end, score in segments
    ]


@dataclass(frozen=True)
class Calibration:
    """Extreme-value distribution of segment scores in clean text, and the toxicity threshold ``cut`` on evidence."""

    log_k: float
    decay: float
    cut: float = -math.log(SIGNIFICANCE)

    @property
    def least_reported(self) -> float:
        """Minimum surprise to report a segment as a passage: it must be significant, or toxic on its own."""
        return min(self.cut, -math.log(SIGNIFICANCE))

    def surprise(self, n_words: int, score: float) -> float:
        """Return the negative log E-value of a segment with this positive ``score`` in ``n_words`` clean words.

        The distribution is valid only in the tail. Segments below ``MIN_LOG_ODDS`` are ranked by score, below all
        reported segments.
        """
        tail = (
            self.decay * max(score, MIN_LOG_ODDS)
            - self.log_k
            - math.log(max(n_words, 1))
        )
        return (
            tail
            if score >= MIN_LOG_ODDS
            else min(tail, self.least_reported) + math.log(score / MIN_LOG_ODDS)
        )

    def evidence(self, n_words: int, scores: Iterable[float]) -> float:
        """Sum the surprise of a document's top segment and of every other significant segment."""
        if not (ranked := sorted(scores)):
            return -math.inf
        surprises = (
            self.surprise(n_words, score)
            for score in ranked[:-1]
            if score >= MIN_LOG_ODDS
        )
        return self.surprise(n_words, ranked[-1]) + sum(
            x for x in surprises if x >= -math.log(SIGNIFICANCE)
        )


@dataclass(frozen=True)
class ToxicityModel:
    """Scores texts map-side, without a shuffle. Created by `fit_toxicity`."""

    lexicon: Lexicon
    calibration: Calibration

    def judge(self, text: str) -> dict:
        """Return the ``score`` and significant ``passages`` of a single text."""
        n_words, segments = self.lexicon.search(text)
        calib = self.calibration
        evidence = calib.evidence(n_words, (segment.score for segment in segments))
        passages = [
            s
            for s in _filter_tail_segments(segments)
            if calib.surprise(n_words, s.score) >= calib.least_reported
        ]
        return {
            "score": (1 + math.tanh((evidence - calib.cut) / 2)) / 2,
            "passages": [
                (*s, calib.surprise(n_words, s.score))
                for s in to_char_offsets(text, passages)
            ],
        }

    def score(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id``, a ``score`` from 0 to 1 (toxic if >= 0.5) and significant ``passages`` per ``text``.

        A passage has ``start`` and ``end`` (code points, end exclusive), ``log_odds`` and ``surprise``. A text
        with no positive segment, such as a null or empty one, scores 0. Each input row yields one output row,
        including duplicates and rows with a null ``doc_id``. Other columns are ignored. Long texts are processed
        in chunks, even if they contain no whitespace.
        """
        scored = documents.select(
            col("doc_id").cast("bigint"), self._verdict().alias("verdict")
        )
        return scored.select("doc_id", "verdict.*")

    def drop_toxic(self, documents: DataFrame) -> DataFrame:
        """Keep the rows that score below 0.5, preserving all columns."""
        return documents.where(self._verdict()["score"] < 0.5)

    def _verdict(self) -> Column:
        return apply_text_udf(
            self.judge, f"struct<score double, passages {_PASSAGES_SCHEMA}>"
        )


def fit_toxicity(
    documents: DataFrame, labels: DataFrame, max_examples: int = 40_000
) -> ToxicityModel:
    """Fit a model on the ``documents`` whose ``doc_id`` has a ``toxic`` label of 0 or 1.

    At most ``max_examples`` ids per class are sampled by hash. All sampled texts are used and all qualifying stems
    are kept, but words shared by near-duplicates are counted once. Null ids and labels are ignored, and an id with
    both labels is treated as toxic. If either class has no examples, the model flags nothing as toxic.
    """
    examples = materialize(
        _sample_examples(documents, labels, max_examples), "toxicity-examples"
    )
    words = materialize(_word_counts(examples), "toxicity-words")
    stems = _aggregate_counts(
        words.withColumn("stem", explode(apply_text_udf(_stems, "array<string>"))),
        "stem",
    )
    buckets = _aggregate_counts(
        derive(words, cell=f"int(crc32(text) % {NUM_HASH_BUCKETS})"), "cell"
    )
    train_lexicon = _fit_lexicon(
        stems.where("NOT calibrates"), buckets.where("NOT calibrates")
    )
    return ToxicityModel(
        _fit_lexicon(stems, buckets),
        _fit_calibration(examples.where("calibrates"), train_lexicon),
    )


def _sample_examples(
    documents: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    targets = project(labels, doc_id="bigint(doc_id)", toxic="int(toxic) > 0").dropna()
    targets = summarize(targets, ["doc_id"], toxic="max(toxic)")
    targets = materialize(
        targets.join(documents.select("doc_id").distinct(), "doc_id", "left_semi"),
        "toxicity-labels",
    )
    sampled = union_by_name(
        *(
            bounded_sample(targets.where(cond), "doc_id", max_examples)
            for cond in ("toxic", "NOT toxic")
        )
    )
    labelled = select_id_and_text(documents).join(broadcast(sampled), "doc_id")
    clustered = labelled.withColumn("family", apply_text_udf(_minhash, "bigint"))
    return derive(
        clustered, calibrates=f"pmod(xxhash64(family), {CALIBRATION_MODULUS}) = 0"
    )


def _iter_text_chunks(text: str) -> Iterator[tuple[int, str, list[str]]]:
    """Yield ``(offset, chunk, words)`` for bounded, lowercased chunks of ``text``, never splitting a word."""
    start = 0
    while start < len(text):
        chunk = _fold_case(text[start : start + BLOCK_BYTES])
        words = _WORD.findall(chunk)
        if start + len(chunk) < len(text) and _WORD.match(chunk[-1]):
            chunk = chunk[: -len(words.pop())]
        yield start, chunk, words
        start += len(chunk)


def _fold_case(text: str) -> str:
    # The dotted capital I is the only character that gets longer when lowercased, which would shift the offsets.
    # Sigma is the only one whose lowercase form depends on the surrounding characters.
    return text.replace("\u0130", "i").lower().replace("\u03c2", "\u03c3")


def _filter_tail_segments(segments: list[Segment]) -> list[Segment]:
    return [segment for segment in segments if segment.score >= MIN_LOG_ODDS]


def _stems(word: str) -> list[str]:
    """Return the whole word and its prefixes. A trailing space distinguishes the whole word from a prefix."""
    return [
        word + " ",
        *(
            word[:length]
            for length in range(SHORTEST_STEM, min(len(word), LONGEST_STEM) + 1)
        ),
    ]


def _minhash(text: str) -> int:
    """Return the MinHash over five-word shingles, which near-duplicates are likely to share."""
    return (
        min(
            (
                int(hashes.min())
                for hashes in iter_shingle_hashes(iter_utf8_chunks(text), 5)
            ),
            default=0,
        )
        >> 1
    )


def _word_counts(examples: DataFrame) -> DataFrame:
    """Count each word once per near-duplicate cluster (``family``), so repeats carry no extra weight.

    Texts that are clustered only because of shared boilerplate still contribute all of their own words.
    """
    group_cols = ("toxic", "calibrates", "kin")

    def count_partition_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches):
            counters = defaultdict(Counter)
            for example in block.to_pylist():
                words = set(
                    chain.from_iterable(
                        tokens for _, _, tokens in _iter_text_chunks(example["text"])
                    )
                )
                counters[itemgetter(*group_cols)(example)].update(words)
            sizes = [len(counter) for counter in counters.values()]
            keys = {
                name: np.repeat(values, sizes)
                for name, values in zip(group_cols, zip(*counters))
            }
            words = pa.array(chain.from_iterable(counters.values()), pa.string())
            counts = np.fromiter(
                chain.from_iterable(map(Counter.values, counters.values())), np.int64
            )
            yield pa.record_batch({"text": words, **keys, "n": counts})

    # Most texts have no near-duplicates; these are counted together under kin = 0.
    clusters = (
        examples.groupBy("family")
        .count()
        .where("count > 1")
        .selectExpr("family", "family AS kin")
    )
    clustered = examples.join(
        materialize(clusters, "toxicity-families"), "family", "left"
    ).fillna({"kin": 0})
    schema = "text string, toxic boolean, calibrates boolean, kin bigint, n bigint"
    per_cluster = summarize(
        clustered.mapInArrow(count_partition_words, schema),
        ["text", *group_cols],
        n="if(kin = 0, sum(n), 1)",
    )
    return summarize(per_cluster, ["text", "toxic", "calibrates"], n="sum(n)")


def _aggregate_counts(word_counts: DataFrame, key_col: str) -> DataFrame:
    return materialize(
        summarize(word_counts, [key_col, "toxic", "calibrates"], n="sum(n)"),
        f"toxicity-{key_col}s",
    )


def _fit_lexicon(stem_counts: DataFrame, bucket_counts: DataFrame) -> Lexicon:
    class_sums = {
        "bad": "double(sum(if(toxic, n, 0)))",
        "good": "double(sum(if(toxic, 0, n)))",
    }
    total_toxic, total_clean = summarize(stem_counts, [], **class_sums).first()
    if not total_toxic or not total_clean:
        return Lexicon({}, 0.0)

    toxic_share = total_toxic / (total_toxic + total_clean)
    prior_mass = PRIOR_SHARE * min(total_toxic, total_clean)
    prior = (
        f"({PRIOR_FLOOR}D + {prior_mass / (total_toxic + total_clean)}D * (bad + good))"
    )

    def log_odds(count_col: str, total: float) -> str:
        return f"ln(({count_col} + {prior}) / ({total + prior_mass + 2 * PRIOR_FLOOR}D - {count_col} - {prior}))"

    def log_ratio(count_col: str, share: float) -> str:
        return f"if({count_col} = 0, 0, {count_col} * ln({count_col} / (bad + good) / {share}D))"

    stems = derive(
        summarize(stem_counts, ["stem"], **class_sums),
        score=f"{log_odds('bad', total_toxic)} - {log_odds('good', total_clean)}",
        evidence=f"{log_ratio('bad', toxic_share)} + {log_ratio('good', 1 - toxic_share)}",
    )
    selected_stems = stems.where(
        f"score >= {MIN_LOG_ODDS} AND evidence >= {MIN_EVIDENCE}"
    ).collect()
    remaining_toxic_share = 1 - sum(row.bad for row in selected_stems) / (
        total_toxic + 1
    )
    remaining_clean_share = 1 - sum(row.good for row in selected_stems) / (
        total_clean + 1
    )
    background = math.log(remaining_toxic_share / remaining_clean_share)
    bucket_log_odds = _fit_bucket_log_odds(
        summarize(bucket_counts, ["cell"], **class_sums).toArrow(), background
    )
    return Lexicon(
        {row.stem: row.score for row in selected_stems}, background, bucket_log_odds
    )


def _fit_bucket_log_odds(bucket_counts: pa.Table, background: float) -> np.ndarray:
    """Fit per-bucket log-odds with a pseudocount of one in the smaller class, shrunk so clean text trends negative.

    Their root mean square in clean text is capped at half the background's magnitude. As a result, no language or
    topic with over a quarter of the clean words has a positive mean score, even if all toxic examples come from it.
    """
    buckets, toxic_counts, clean_counts = (
        column.to_numpy() for column in bucket_counts.columns
    )
    prior = 1 / min(toxic_counts.sum(), clean_counts.sum())
    log_odds = np.log(
        (toxic_counts / toxic_counts.sum() + prior)
        / (clean_counts / clean_counts.sum() + prior)
    )
    rms = math.sqrt(np.average(log_odds**2, weights=clean_counts))
    max_rms = abs(background) / 2
    bucket_log_odds = np.zeros(NUM_HASH_BUCKETS)
    bucket_log_odds[buckets] = log_odds * max_rms / rms if rms > max_rms else log_odds
    return bucket_log_odds


def _fit_calibration(examples: DataFrame, lexicon: Lexicon) -> Calibration:
    """Fit the tail distribution of segment scores on held-out clean examples, then select the decision threshold."""

    def score_text(text: str) -> dict:
        n_words, segments = lexicon.search(text)
        return {
            "n_words": n_words,
            "scores": [
                round(segment.score, 3) for segment in _filter_tail_segments(segments)
            ],
        }

    # Near-duplicates with identical segment scores count as one observation.
    scored = examples.withColumn(
        "it", apply_text_udf(score_text, "struct<n_words bigint, scores array<double>>")
    )
    deduplicated = summarize(
        scored, ["family", "toxic", "it.scores AS scores"], n_words="max(it.n_words)"
    )
    observations = materialize(deduplicated, "toxicity-segments")

    # Peaks-over-threshold fit, with one pseudo-observation at lambda = 1, the theoretical value for true log-odds.
    min_score = min(lexicon.scores.values(), default=MIN_LOG_ODDS)
    total_words, n_peaks, excess = summarize(
        observations.where("NOT toxic"),
        [],
        words="1 + coalesce(sum(n_words), 0)",
        peaks="1 + coalesce(sum(size(scores)), 0)",
        excess=f"1 + coalesce(sum(reduce(scores, 0D, (total, it) -> total + greatest(it - {min_score}D, 0))), 0)",
    ).first()
    # Cap the decay: single-word peaks concentrate at the threshold and make the tail look steeper than true log-odds.
    decay = min(n_peaks / excess, 1.0)
    calib = Calibration(math.log(n_peaks / total_words) + decay * min_score, decay)

    @arrow_udf("double")
    def evidence(n_words: pa.Array, scores: pa.Array) -> pa.Array:
        return pa.array(
            map(calib.evidence, n_words.to_pylist(), scores.to_pylist()), pa.float64()
        )

    candidates = (
        observations.where("size(scores) > 0")
        .select(evidence("n_words", "scores"), "toxic")
        .toArrow()
    )
    return replace(
        calib,
        cut=_select_threshold(
            *(column.to_numpy() for column in candidates.columns), calib.cut
        ),
    )


def _select_threshold(
    evidence: np.ndarray, is_toxic: np.ndarray, default: float
) -> float:
    """Return the threshold with the fewest misclassifications, breaking ties by distance to ``default``."""
    levels = np.unique(evidence)
    thresholds = np.concatenate(
        [[default], levels[:1] - 1, (levels[:-1] + levels[1:]) / 2, levels[-1:] + 1]
    )
    false_neg, true_neg = (
        np.searchsorted(np.sort(evidence[mask]), thresholds)
        for mask in (is_toxic, ~is_toxic)
    )
    return float(
        thresholds[np.lexsort([np.abs(thresholds - default), false_neg - true_neg])[0]]
    )
