"""Nearest-centroid language identification with multiple centroids per language.

Each text is represented as a unit TF-IDF vector of hashed letter n-grams. Spherical k-means fits a few centroids
per language to cover different scripts, dialects and genres. The centroid with the highest cosine similarity
determines the language. Short texts are noisier and score lower, so a text is rejected only if its similarity
is far below the typical value for that language and text length.
"""

import math
import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field, replace
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tallybook.functions.frames import derive, over, project, summarize
from tallybook.llm.texts import (
    BLOCK_BYTES,
    SANITIZED_TEXT_SQL,
    sizes_to_offsets,
    apply_text_udf,
    stretches,
)
from tallybook.operators.skew import repartition_across_cluster
from tallybook.sources.scratch import materialize

UNDETERMINED = "und"

MAX_NGRAM_LENGTH = 3
FEATURE_BITS = 16
CLUSTERING_PASSES = 10

# Up to this many centroids, each task expands them into a dense matrix (at most 16 MB) for faster multiplication.
DENSE_CENTROIDS = 64

# N-grams are counted in chunks, which end after a space whenever one occurs within this many characters.
MAX_CHUNK_LENGTH = BLOCK_BYTES + (1 << 16)

# A text is rejected if its cosine similarity is below this fraction of the typical value.
REJECTION_SHARE = 0.45

# An odd multiplier near 2^32 divided by the golden ratio, for multiplicative hashing.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


class SparseFeatureVector(NamedTuple):
    """The sorted feature indices of a text and their values."""

    features: np.ndarray
    values: np.ndarray


class NGramCounter:
    """Counts lowercase letter n-grams, collapsing each run of non-letters into a single space.

    Keys, addresses and other code-like tokens belong to no language and are skipped unless no other letters remain.
    """

    @cached_property
    def _letters(self) -> np.ndarray:
        code_points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
        return np.where(
            np.strings.isalpha(code_points.view("U1")), code_points, np.uint32(ord(" "))
        )

    def __call__(self, text: str) -> SparseFeatureVector:
        counts = SparseFeatureVector(np.empty(0, np.int32), np.empty(0, np.int64))
        for chunk in _iter_text_chunks(text):
            chunk_counts = SparseFeatureVector(
                *np.unique(self._features(chunk), return_counts=True)
            )
            counts = (
                _add_vectors(counts, chunk_counts)
                if len(counts.features)
                else chunk_counts
            )
        return counts

    def _features(self, text: str) -> np.ndarray:
        raw_code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), "<u4")
        code_points = self._letters[raw_code_points]
        if (in_code_token := _get_code_token_mask(raw_code_points)) is not None and (
            code_points[~in_code_token] != ord(" ")
        ).any():
            code_points[in_code_token] = ord(" ")
        is_letter = code_points != ord(" ")
        code_points = code_points[is_letter | np.concatenate([[True], is_letter[:-1]])]
        hashes = code_points * _HASH_MULTIPLIER
        ngram_hashes = [hashes[code_points != ord(" ")]]
        for length in range(1, MAX_NGRAM_LENGTH):
            hashes = (
                (hashes ^ hashes >> 15)[:-1] + code_points[length:]
            ) * _HASH_MULTIPLIER
            ngram_hashes.append(hashes)
        return (np.concatenate(ngram_hashes) >> 32 - FEATURE_BITS).view(np.int32)


class CentroidIndex:
    """An inverted index of sparse unit vectors, so a text is compared only to those that share a feature with it."""

    def __init__(self, vectors: Sequence[SparseFeatureVector]):
        features = np.concatenate(
            [np.empty(0, np.int32), *(vector.features for vector in vectors)]
        )
        values = np.concatenate(
            [np.empty(0, np.float32), *(vector.values for vector in vectors)]
        )
        centroid_ids = np.repeat(
            np.arange(len(vectors), dtype=np.int32),
            [len(vector.features) for vector in vectors],
        )
        order = features.argsort(kind="stable")
        self.count = len(vectors)
        self.owners = centroid_ids[order]
        self.values = values[order]
        self._bounds = sizes_to_offsets(
            np.bincount(features, minlength=1 << FEATURE_BITS)
        )

    def cosines(self, unit_vector: SparseFeatureVector) -> np.ndarray:
        """Return the cosine similarity between ``unit_vector`` and each centroid."""
        if self.count <= DENSE_CENTROIDS:
            return unit_vector.values @ self._matrix.take(unit_vector.features, axis=0)
        starts = self._bounds[unit_vector.features]
        sizes = self._bounds[unit_vector.features + 1] - starts
        entries = np.repeat(starts - sizes_to_offsets(sizes)[:-1], sizes) + np.arange(
            sizes.sum()
        )
        return np.bincount(
            self.owners[entries],
            self.values[entries] * np.repeat(unit_vector.values, sizes),
            self.count,
        )

    @cached_property
    def _matrix(self) -> np.ndarray:
        matrix = np.zeros((1 << FEATURE_BITS, self.count), np.float32)
        matrix[
            np.repeat(np.arange(len(matrix)), np.diff(self._bounds)), self.owners
        ] = self.values
        return matrix


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier that runs without a shuffle. Create one with `fit_language_model`.

    ``languages`` holds the label of each of the ``centroids``. The typical cosine similarity of a text
    with ``n`` features is ``sqrt(n / (n + spread))``, where ``spread`` depends on the language.
    """

    idf: np.ndarray
    centroids: CentroidIndex
    languages: list[str]
    spreads: dict[str, float]
    count_grams: NGramCounter = field(default_factory=NGramCounter)

    def judge(self, text: str) -> dict:
        """Return the predicted language, cosine similarity, feature count and rejection flag for one text."""
        features, weights = _tf_idf(self.count_grams(text), self.idf)
        if not len(features) or not self.languages:
            return {
                "lang_pred": UNDETERMINED,
                "score": 0.0,
                "n_features": 0,
                "rejected": not len(features),
            }
        cosines = self.centroids.cosines(SparseFeatureVector(features, weights))
        language = self.languages[cosines.argmax()]
        cosine = min(1.0, float(cosines.max()))
        expected_cosine = math.sqrt(
            len(features) / (len(features) + self.spreads.get(language, 0.0))
        )
        rejected = cosine < REJECTION_SHARE * expected_cosine
        return {
            "lang_pred": language,
            "score": cosine,
            "n_features": len(features),
            "rejected": rejected,
        }

    def identify(self, documents: DataFrame) -> DataFrame:
        """Classify each ``text``, returning ``doc_id``, ``lang_pred``, ``score`` (cosine similarity) and ``rejected``.

        A text rejected for low similarity still gets its nearest language; ties are broken alphabetically. Null
        texts and texts without letters are labeled ``und``, score 0 and are rejected. A model with no languages
        always predicts ``und`` and rejects only those texts. Each input row produces one output row, including
        duplicates and rows with a null ``doc_id``. Texts of any length are processed in full in bounded memory;
        to allow this, runs of over a million characters without a space are split about every million
        characters. Other columns are ignored.
        """
        predictions = documents.select(
            col("doc_id").cast("bigint"), self.verdict().alias("verdict")
        )
        return predictions.select(
            "doc_id", "verdict.lang_pred", "verdict.score", "verdict.rejected"
        )

    def drop_rejected(self, documents: DataFrame) -> DataFrame:
        """Filter out rejected rows, preserving all columns."""
        return documents.where(~self.verdict()["rejected"])

    def verdict(self) -> Column:
        """Return a struct column with the result of `judge` for each row's ``text``."""
        return apply_text_udf(
            self.judge,
            "struct<lang_pred string, score double, n_features int, rejected boolean>",
        )


def fit_language_model(
    documents: DataFrame, max_examples: int = 2000, centroids_each: int = 4
) -> LanguageModel:
    """Fit a model on ``text`` and ``lang``, sampling at most ``max_examples`` distinct texts per language by hash.

    Rows whose ``lang`` is null or ``und``, or whose text has no letters, are ignored. Any number of languages is
    supported; the model uses 8 bytes per nonzero centroid feature.
    """
    examples = _sample_training_examples(documents, max_examples).where(
        "size(features) > 0"
    )
    doc_frequencies = np.zeros(1 << FEATURE_BITS)
    for feature, frequency in (
        project(examples, feature="explode(features)")
        .groupBy("feature")
        .count()
        .collect()
    ):
        doc_frequencies[feature] = frequency
    idf = (1 + np.log((1 + examples.count()) / (1 + doc_frequencies))).astype(
        np.float32
    )

    def fit_centroids(group: pa.Table) -> pa.Table:
        return _fit_spherical_kmeans(group, idf, centroids_each)

    schema = "lang string, number int, features binary, weights binary"
    rows = sorted(
        examples.drop("text")
        .groupBy("lang")
        .applyInArrow(fit_centroids, schema)
        .collect()
    )
    centroids = [
        SparseFeatureVector(
            np.frombuffer(row.features, np.int32),
            np.frombuffer(row.weights, np.float32),
        )
        for row in rows
    ]
    model = LanguageModel(idf, CentroidIndex(centroids), [row.lang for row in rows], {})

    predictions = examples.select("lang", model.verdict().alias("it"))
    spreads = summarize(
        predictions, ["lang"], spread="median(it.n_features * (pow(it.score, -2) - 1))"
    )
    return replace(model, spreads=dict(spreads.collect()))


def _sample_training_examples(documents: DataFrame, max_examples: int) -> DataFrame:
    labeled = project(documents, lang="string(lang)", text=SANITIZED_TEXT_SQL).where(
        f"lang != '{UNDETERMINED}'"
    )
    labeled = derive(labeled, draw="xxhash64(text)")
    text_counts = materialize(
        summarize(labeled, ["lang"], n_texts="approx_count_distinct(draw)"),
        "language-sizes",
    )
    sampled = labeled.join(text_counts, "lang").where(
        f"pmod(draw, n_texts) < 1.25 * {max_examples}"
    )
    ngram_counts = apply_text_udf(
        NGramCounter(), "struct<features array<int>, counts array<bigint>>"
    )
    featurized = repartition_across_cluster(
        sampled.dropDuplicates(["lang", "draw"]), "draw"
    ).withColumn("it", ngram_counts)
    candidates = materialize(
        featurized.select("lang", "draw", "text", "it.*"), "language-examples"
    )
    # Rank only the hashes, so the window does not shuffle all of a language's texts to one task.
    ranked = project(
        candidates, "lang", "draw", number=f"row_number() {over(['lang'], ['draw'])}"
    )
    return candidates.join(
        materialize(ranked.where(f"number <= {max_examples}"), "language-draws"),
        ["lang", "draw"],
    )


def _iter_text_chunks(text: str) -> Iterator[str]:
    for segment in stretches(text):
        for start in range(0, len(segment), MAX_CHUNK_LENGTH):
            yield segment[start : start + MAX_CHUNK_LENGTH]


def _fit_spherical_kmeans(
    examples: pa.Table, idf: np.ndarray, num_clusters: int
) -> pa.Table:
    """Run spherical k-means on one language's examples, using the first few as initial centroids."""
    examples = examples.sort_by("number")
    rows = zip(examples["features"], examples["counts"])
    vectors = [
        _tf_idf(
            SparseFeatureVector(features.values.to_numpy(), counts.values.to_numpy()),
            idf,
        )
        for features, counts in rows
    ]
    assignments = list(range(min(num_clusters, len(vectors))))
    for _ in range(CLUSTERING_PASSES):
        sums = np.zeros((num_clusters, len(idf)), np.float32)
        for cluster, (features, weights) in zip(assignments, vectors):
            sums[cluster, features] += weights
        sums = sums[sorted(set(assignments))]
        centroids = sums / np.linalg.norm(sums, axis=1, keepdims=True)
        assignments = [
            int((centroids.take(features, axis=1) @ weights).argmax())
            for features, weights in vectors
        ]
    return pa.table(
        {
            "lang": pa.repeat(examples["lang"][0], len(centroids)),
            "number": np.arange(len(centroids), dtype=np.int32),
            "features": [
                np.flatnonzero(centroid).astype(np.int32).tobytes()
                for centroid in centroids
            ],
            "weights": [centroid[centroid != 0].tobytes() for centroid in centroids],
        }
    )


def _get_code_token_mask(code_points: np.ndarray) -> np.ndarray | None:
    """Return a mask of the visible ASCII runs that contain a digit or ``@``, or ``None`` if there are none."""
    is_marker = (code_points >= ord("0")) & (code_points <= ord("9")) | (
        code_points == ord("@")
    )
    if not is_marker.any():
        return None
    is_visible = (code_points > ord(" ")) & (code_points <= ord("~"))
    run_ids = np.cumsum(~is_visible)
    return is_visible & np.isin(run_ids, run_ids[is_marker], kind="table")


def _tf_idf(counts: SparseFeatureVector, idf: np.ndarray) -> SparseFeatureVector:
    """Return L2-normalized TF-IDF weights. Counts are log-scaled so that a repeated line does not dominate."""
    weights = (1 + np.log(counts.values, dtype=np.float32)) * idf[counts.features]
    return SparseFeatureVector(
        counts.features, weights / (np.linalg.norm(weights) or 1)
    )


def _add_vectors(
    left: SparseFeatureVector, right: SparseFeatureVector
) -> SparseFeatureVector:
    features, inverse = np.unique(
        np.concatenate([left.features, right.features]), return_inverse=True
    )
    return SparseFeatureVector(
        features,
        np.bincount(inverse, np.concatenate([left.values, right.values])).astype(
            np.int64
        ),
    )
