"""Reference toxicity model using counters and exhaustive search. Only suitable for a few short texts."""

import math
import re
import zlib
from collections import Counter, defaultdict
from itertools import pairwise

import xxhash

from tallybook.llm.toxicity import NUM_HASH_BUCKETS, Segment

TAIL_LOG_ODDS = math.log(1000)


def reference_maximal_segments(scores: list[float], offset: int = 0) -> list[Segment]:
    """Find the maximum-sum segment, preferring the shortest on ties, then recurse to its left and right."""
    candidates = [
        (sum(scores[low:high]), low - high, low, high)
        for high in range(len(scores) + 1)
        for low in range(high)
    ]
    max_sum, _, low, high = max(candidates, default=(0, 0, 0, 0))
    if max_sum <= 0:
        return []
    middle = Segment(offset + low, offset + high, max_sum)
    return [
        *reference_maximal_segments(scores[:low], offset),
        middle,
        *reference_maximal_segments(scores[high:], offset + high),
    ]


def extract_words(text: str) -> list[str]:
    return re.findall(r"[^\W\d_]{1,64}", text.lower())


def extract_stems(word: str) -> list[str]:
    return [
        f"{word} ",
        *(word[:length] for length in range(4, 11) if length <= len(word)),
    ]


def cell_of(word: str) -> int:
    return zlib.crc32(word.encode()) % NUM_HASH_BUCKETS


def reference_minhash(text: str) -> int:
    words = text.split()
    shingles = [
        " ".join(words[start : start + 5]) for start in range(len(words) - 4)
    ] or [text]
    return min(xxhash.xxh64_intdigest(shingle.encode()) for shingle in shingles) // 2


def is_calibration_group(group_id: int) -> bool:
    return xxhash.xxh64_intdigest(group_id.to_bytes(8, "little"), 42) % 4 == 0


class ReferenceLexicon:
    """Toxicity lexicon trained on ``(group_id, label, text)`` examples."""

    def __init__(self, examples: list[tuple[int, int, str]]):
        group_words = {
            (group_id, toxic, word)
            for group_id, toxic, text in examples
            for word in extract_words(text)
        }
        class_words = [
            [word for _, toxic, word in group_words if toxic == label]
            for label in (0, 1)
        ]
        clean_counts, toxic_counts = stem_counts = [
            Counter(stem for word in words for stem in extract_stems(word))
            for words in class_words
        ]
        total = clean_counts.total() + toxic_counts.total()
        prior_mass = min(clean_counts.total(), toxic_counts.total()) / 100
        class_stats = [(counts, counts.total()) for counts in stem_counts]
        self.telling = {}
        for stem, count in (clean_counts + toxic_counts).items():
            prior = 0.1 + prior_mass * count / total
            odds = [
                (counts[stem] + prior)
                / (size + prior_mass + 0.2 - counts[stem] - prior)
                for counts, size in class_stats
            ]
            log_likelihood_ratio = sum(
                counts[stem] * math.log(counts[stem] / count * total / size)
                for counts, size in class_stats
                if counts[stem]
            )
            if math.log(odds[1] / odds[0]) >= 3 and log_likelihood_ratio >= 7:
                self.telling[stem] = math.log(odds[1] / odds[0])
        background_probs = [
            1 - sum(counts[stem] for stem in self.telling) / (size + 1)
            for counts, size in class_stats
        ]
        self.background = math.log(background_probs[1] / background_probs[0])

        (clean_counts, toxic_counts), (n_clean, n_toxic) = (
            Counter(map(cell_of, words)) for words in class_words
        ), map(len, class_words)
        prior = 1 / min(n_clean, n_toxic)
        log_odds = {
            bucket: math.log(
                (toxic_counts[bucket] / n_toxic + prior)
                / (clean_counts[bucket] / n_clean + prior)
            )
            for bucket in clean_counts + toxic_counts
        }
        rms = math.sqrt(
            sum(log_odds[cell_of(word)] ** 2 for word in class_words[0]) / n_clean
        )
        self.leanings = {
            bucket: value * min(1, -self.background / 2 / rms)
            for bucket, value in log_odds.items()
        }

    def segment_scores(self, text: str) -> list[float]:
        scores, seen_buckets = [], set()
        for word in extract_words(text):
            baseline = self.background + (
                0
                if cell_of(word) in seen_buckets
                else self.leanings.get(cell_of(word), 0)
            )
            scores.append(
                max(
                    (
                        self.telling[stem]
                        for stem in extract_stems(word)
                        if stem in self.telling
                    ),
                    default=baseline,
                )
            )
            seen_buckets.add(cell_of(word))
        return [segment.score for segment in reference_maximal_segments(scores)]


def reference_scores(
    rows: list[tuple[int, str | None]], labels: dict[int, int]
) -> dict[int, float]:
    texts = {doc_id: text or "" for doc_id, text in rows}
    examples = [
        (reference_minhash(texts[doc_id]), toxic, texts[doc_id])
        for doc_id, toxic in labels.items()
    ]
    train_lexicon = ReferenceLexicon(
        [ex for ex in examples if not is_calibration_group(ex[0])]
    )
    holdout_lengths = defaultdict(int)
    for group_id, toxic, text in (ex for ex in examples if is_calibration_group(ex[0])):
        key = (
            group_id,
            toxic,
            tuple(
                round(score, 3)
                for score in train_lexicon.segment_scores(text)
                if score >= 3
            ),
        )
        holdout_lengths[key] = max(holdout_lengths[key], len(extract_words(text)))

    min_weight = min(train_lexicon.telling.values())
    excesses = [
        1,
        *(
            max(score - min_weight, 0)
            for _, toxic, scores in holdout_lengths
            if not toxic
            for score in scores
        ),
    ]
    decay = min(len(excesses) / sum(excesses), 1)
    rate = len(excesses) / (
        1
        + sum(length for (_, toxic, _), length in holdout_lengths.items() if not toxic)
    )

    def compute_evidence(length: int, scores) -> float:
        e_values = sorted(
            rate * length * math.exp((min_weight - score) * decay) for score in scores
        )
        return -math.log(e_values[0]) - sum(
            math.log(e_value) for e_value in e_values[1:] if e_value <= 0.001
        )

    labeled_evidence = [
        (compute_evidence(length, scores), toxic)
        for (_, toxic, scores), length in holdout_lengths.items()
        if scores
    ]
    levels = sorted({level for level, _ in labeled_evidence})
    thresholds = [
        TAIL_LOG_ODDS,
        levels[0] - 1,
        *((low + high) / 2 for low, high in pairwise(levels)),
        levels[-1] + 1,
    ]
    threshold = min(
        thresholds,
        key=lambda t: (
            sum((level >= t) != toxic for level, toxic in labeled_evidence),
            abs(t - TAIL_LOG_ODDS),
        ),
    )

    def score_document(length: int, scores: list[float]) -> float:
        if high_scores := [score for score in scores if score >= 3]:
            return 1 / (1 + math.exp(threshold - compute_evidence(length, high_scores)))
        return (
            1
            / (
                1
                + 3
                / max(scores)
                * math.exp(
                    threshold
                    - min(compute_evidence(length, [3]), threshold, TAIL_LOG_ODDS)
                )
            )
            if scores
            else 0
        )

    lexicon = ReferenceLexicon(examples)
    return {
        doc_id: score_document(len(extract_words(text)), lexicon.segment_scores(text))
        for doc_id, text in texts.items()
    }
