"""Exact counts of each language's common terms, per source.

Texts are scanned once. Each task pre-aggregates batches of documents into *bags*: terms with the same term frequency
in a source, or the same document frequency in a language. The latter sum to the global document frequencies. Fitting
directly would scan the corpus once per language, shuffle every rare term as a Java object and use 32-bit counts.

For each language, a `CountVectorizer` with an unlimited vocabulary converts the source bags to sparse vectors, so a
term is looked up once per source and batch rather than per occurrence. Vectors are weighted and summed per source. The
sums stay sparse and integer-valued, whereas ``Summarizer.sum`` would keep a dense vector of doubles per source and task.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import batched, groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import CountVectorizer, CountVectorizerModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    inline,
    lit,
    pmod,
    struct,
    unwrap_udt,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tallybook.functions.frames import derive, project, summarize
from tallybook.llm.texts import (
    SANITIZED_TEXT_SQL,
    Batches,
    iter_blocks,
    get_bytes_and_offsets,
    limit_arrow_batch_size,
)
from tallybook.sources.files import HadoopFolder
from tallybook.sources.scratch import (
    LARGE_ROW_WRITER_OPTIONS,
    create_scratch_folder,
    materialize,
)

MAX_INTEGER = 2**31 - 1

# Vectorizers broadcast their vocabularies, so each pass over the bags is limited to roughly this many bytes of
# terms. A language with a larger vocabulary is sharded.
VOCABULARY_BYTES = 16 << 20
VECTORIZERS_PER_PASS = 32

# Vocabularies and sums are stored in segments (slabs) of this many terms. Must be a power of two.
SLAB_TERMS = 8192

# Number of term occurrences, or vector entries, that a task processes at a time.
OCCURRENCES_AT_ONCE = 3 << 20
ENTRIES_PER_BATCH = 1 << 19

# Larger bags are split to keep rows and vectors small.
BAG_TERMS = 512

# A term is a sequence of ASCII letters and non-ASCII characters. Only A to Z are lowercased.
_BYTE_NORMALIZATION_TABLE = np.frombuffer(
    bytes(
        byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)
    ).lower(),
    "u1",
)

SUM_KEY = ("lang", "source", "slab")
_SLAB_FIELDS = {"lang": pa.string(), "slab": pa.int64()}
_BAGS_SCHEMA = pa.schema(
    {
        "lang": pa.string(),
        "source": pa.string(),
        "times": pa.int64(),
        "terms": pa.string(),
    }
)
_VOCABULARY_SCHEMA = pa.schema({**_SLAB_FIELDS, "terms": pa.list_(pa.string())})
_SUMS_SCHEMA = pa.schema(
    {
        **_SLAB_FIELDS,
        "source": pa.string(),
        "indices": pa.list_(pa.int32()),
        "counts": pa.list_(pa.int64()),
    }
)


@dataclass(frozen=True)
class TermCounts:
    """Aggregated term count vectors for a corpus, reusable across audits.

    ``groups`` holds the distinct (``lang``, ``source``) pairs, and ``vocabulary`` the ``terms`` in each ``slab`` of a
    language. ``sums`` holds the ``indices`` and ``counts`` of the terms that occur, per group and slab.
    """

    groups: DataFrame
    vocabulary: DataFrame
    sums: DataFrame


class _Vectorizer(NamedTuple):
    lang: str
    first_slab: int
    model: CountVectorizerModel


def count_terms(
    documents: DataFrame,
    min_documents: int = 30,
    vocabulary_bytes: int = VOCABULARY_BYTES,
) -> TermCounts:
    """Count the terms in ``text`` per ``lang`` and ``source``.

    Only terms found in at least ``min_documents`` documents of the language are included. A null text, language or
    source is treated as an empty string. Texts are not truncated, and duplicate rows count as separate documents.
    Groups without terms are retained, and empty input produces no groups. Other columns are ignored.
    """
    if min_documents < 1:
        raise ValueError("A term must be in at least one document")
    spark = documents.sparkSession
    folder = create_scratch_folder(documents.sparkSession, "term-counts")
    limit_arrow_batch_size(spark)
    rows = project(
        documents,
        **{name: f"coalesce(string({name}), '')" for name in ("lang", "source")},
        text=SANITIZED_TEXT_SQL,
    )
    serialized_bags = materialize(
        rows.mapInArrow(_iter_term_bags, from_arrow_schema(_BAGS_SCHEMA)),
        "term-bags",
        LARGE_ROW_WRITER_OPTIONS,
    )
    bags = derive(serialized_bags, terms="split(terms, ' ')")
    partial_frequencies = project(
        bags.where("source IS NULL"), "lang", "times", term="explode(terms)"
    )
    doc_frequencies = summarize(
        partial_frequencies, ["lang", "term"], documents="sum(times)"
    )
    common_terms = materialize(
        doc_frequencies.where(f"documents >= {min_documents}"), "common-terms"
    )

    for shards in _passes(common_terms, vocabulary_bytes):
        vectorizers = [
            _Vectorizer(lang, first_slab, _fit_vectorizer(terms))
            for lang, first_slab, terms in shards
        ]
        slabs = [
            (lang, slab, terms)
            for lang, first_slab, model in vectorizers
            for slab, terms in enumerate(
                batched(model.vocabulary, SLAB_TERMS), first_slab
            )
        ]
        vocabulary = spark.createDataFrame(
            pa.Table.from_struct_array(pa.array(slabs, pa.struct(_VOCABULARY_SCHEMA)))
        )
        vocabulary.write.parquet(f"{folder}/vocabulary", "append")
        _compute_source_sums(
            bags.where("source IS NOT NULL"), vectorizers
        ).write.parquet(f"{folder}/sums", "append")

    def read_output(name: str, schema: pa.Schema) -> DataFrame:
        if not HadoopFolder(spark, folder).names():
            return spark.createDataFrame(schema.empty_table())
        return spark.read.schema(from_arrow_schema(schema)).parquet(f"{folder}/{name}")

    groups = rows.select("lang", "source").distinct()
    return TermCounts(
        groups,
        read_output("vocabulary", _VOCABULARY_SCHEMA),
        read_output("sums", _SUMS_SCHEMA),
    )


def merge_partial_sums(parts: DataFrame) -> DataFrame:
    """Merge partial ``sums`` into one row per `SUM_KEY`. Each task accumulates one slab at a time.

    A hot source has partial sums from every task, so aggregation runs in two stages, the first of them salted.
    """

    def sum_by_key(batches: Batches) -> Iterator[dict]:
        rows = (
            row
            for batch in batches
            for row in zip(
                batch.select(SUM_KEY).to_pylist(), batch["indices"], batch["counts"]
            )
        )
        for key, group in groupby(rows, itemgetter(0)):
            total = np.zeros(SLAB_TERMS, np.int64)
            for _, indices, counts in group:
                total[indices.values.to_numpy()] += counts.values.to_numpy()
            yield {
                **key,
                "indices": np.flatnonzero(total).astype(np.int32),
                "counts": total[total > 0],
            }

    def merge(batches: Batches) -> Batches:
        return (
            pa.RecordBatch.from_pylist(rows, _SUMS_SCHEMA)
            for rows in batched(sum_by_key(batches), 64)
        )

    num_salts = math.isqrt(
        int(parts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    for salt_buckets in (num_salts, 1):
        salted = parts.withColumn(
            "salt", pmod(xxhash64("counts"), lit(salt_buckets))
        ).repartition(*SUM_KEY, "salt")
        parts = salted.sortWithinPartitions(*SUM_KEY).mapInArrow(
            merge, from_arrow_schema(_SUMS_SCHEMA)
        )
    return parts


def _passes(
    common_terms: DataFrame, limit: int
) -> Iterator[list[tuple[str, int, DataFrame]]]:
    """Yield the vocabulary shards for each pass over the bags, as (language, first slab, terms) tuples."""
    shards, pass_bytes = [], 0
    for lang, size in summarize(
        common_terms, ["lang"], size="sum(octet_length(term) + 1L)"
    ).toLocalIterator():
        num_shards = -(-size // limit)
        for shard in range(num_shards):
            if (
                pass_bytes + size // num_shards > limit
                or len(shards) == VECTORIZERS_PER_PASS
            ):
                yield shards
                shards, pass_bytes = [], 0
            terms = common_terms.where(col("lang") == lang).where(
                f"pmod(xxhash64(term), {num_shards}) = {shard}"
            )
            shards.append((lang, shard << 32, terms))
            pass_bytes += size // num_shards
    if shards:
        yield shards


def _fit_vectorizer(common_terms: DataFrame) -> CountVectorizerModel:
    """Fit a vectorizer on one row per term. Terms are already filtered by document frequency, so no recount is needed."""
    return CountVectorizer(vocabSize=MAX_INTEGER, inputCol="terms").fit(
        project(common_terms, terms="array(term)")
    )


def _compute_source_sums(bags: DataFrame, vectorizers: list[_Vectorizer]) -> DataFrame:
    """Vectorize all bags in one scan and sum per source. Shuffling partial sums by slab also spreads out hot sources."""
    vectors = bags.where(
        col("lang").isin([vectorizer.lang for vectorizer in vectorizers])
    )
    vector_columns = []
    for index, (lang, first_slab, model) in enumerate(vectorizers):
        model_input = vectors.withColumn(
            "own", when(col("lang") == lang, col("terms")).otherwise(array())
        )
        vectors = (
            model.setInputCol("own")
            .setOutputCol(f"vector{index}")
            .transform(model_input)
        )
        vector = unwrap_udt(f"vector{index}").alias("it")
        vector_columns.append(
            struct(lit(first_slab).cast("bigint").alias("first_slab"), vector)
        )
    exploded = vectors.select(
        "lang", "source", "times", inline(array(*vector_columns))
    ).where("size(it.indices) > 0")
    entries = exploded.select(
        "lang", "source", "times", "first_slab", "it.indices", "it.values"
    )
    return merge_partial_sums(
        entries.mapInArrow(_compute_partial_sums, from_arrow_schema(_SUMS_SCHEMA))
    )


def _split_into_terms(batches: Batches) -> Batches:
    for block in iter_blocks(batches):
        data, text_offsets = get_bytes_and_offsets(block["text"])
        normalized = _BYTE_NORMALIZATION_TABLE.take(data)
        in_term = normalized != ord(" ")
        follows_delimiter = np.concatenate([[True], ~in_term])
        follows_delimiter[text_offsets] = True
        is_term_start = follows_delimiter[:-1] & in_term
        term_bytes = normalized[in_term]
        term_offsets = np.append(
            np.flatnonzero(is_term_start[in_term]), len(term_bytes)
        ).astype(np.int32)
        terms = pa.Array.from_buffers(
            pa.string(),
            len(term_offsets) - 1,
            [None, *map(pa.py_buffer, (term_offsets, term_bytes))],
        )
        terms_per_text = pa.ListArray.from_arrays(
            np.flatnonzero(is_term_start).searchsorted(text_offsets).astype(np.int32),
            terms,
        )
        yield block.drop_columns("text").append_column("terms", terms_per_text)


def _coalesce_batches(
    batches: Iterable[pa.RecordBatch], column: str, size: int
) -> Iterator[pa.Table]:
    """Combine ``batches`` into tables, flushing once the lists in ``column`` reach about ``size`` entries in total."""
    buffered, entry_count = [], 0
    for batch in batches:
        buffered.append(batch)
        entry_count += len(batch[column].values) + len(batch)
        if entry_count >= size:
            yield pa.Table.from_batches(buffered)
            buffered, entry_count = [], 0
    if buffered:
        yield pa.Table.from_batches(buffered)


def _find_run_starts(sorted_values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values. Values must be non-negative."""
    return np.flatnonzero(np.diff(sorted_values, prepend=-1))


def _find_first_occurrences(keys: pa.Table) -> np.ndarray:
    """Return, for each row, the index of the first row with the same key."""
    first_row_by_key = {}
    return np.array(
        [
            first_row_by_key.setdefault(key, row)
            for row, key in enumerate(zip(*keys.to_pydict().values()))
        ]
    )


def _iter_term_bags(batches: Batches) -> Batches:
    """Yield bags of space-separated ``terms`` that share a frequency.

    ``times`` is the term frequency within the source, or the document frequency when ``source`` is null.
    """
    for table in _coalesce_batches(
        _split_into_terms(batches), "terms", OCCURRENCES_AT_ONCE
    ):
        terms = pc.list_flatten(table["terms"]).combine_chunks().dictionary_encode()
        term_ids = terms.indices.to_numpy()
        sizes = pc.list_value_length(table["terms"]).to_numpy()
        groups = table.select(["lang", "source"])
        yield from _build_term_bags(
            groups,
            terms.dictionary,
            np.repeat(_find_first_occurrences(groups) << 32, sizes) | term_ids,
        )

        postings = np.repeat(np.arange(len(table)) << 32, sizes) | term_ids
        postings.sort()
        postings = postings[_find_run_starts(postings)]
        langs = groups.set_column(1, "source", pa.nulls(len(table), pa.string()))
        yield from _build_term_bags(
            langs,
            terms.dictionary,
            _find_first_occurrences(langs)[postings >> 32] << 32
            | postings.astype(np.int32),
        )


def _build_term_bags(
    groups: pa.Table, dictionary: pa.Array, packed_keys: np.ndarray
) -> list[pa.RecordBatch]:
    """Build bags from ``packed_keys``: a ``groups`` row index in the upper 32 bits and a term id in the lower 32."""
    packed_keys.sort()
    run_starts = _find_run_starts(packed_keys)
    packed_keys, counts = packed_keys[run_starts], np.diff(
        run_starts, append=len(packed_keys)
    )
    bag_keys = packed_keys >> 32 << 32 | counts
    order = bag_keys.argsort(kind="stable")
    bag_starts = np.union1d(
        _find_run_starts(bag_keys[order]), np.arange(0, len(order), BAG_TERMS)
    )
    offsets = np.append(bag_starts, len(order)).astype(np.int32)
    first_indices = order[bag_starts]
    terms = pc.binary_join(
        pa.ListArray.from_arrays(
            offsets, dictionary.take(packed_keys[order].astype(np.int32))
        ),
        " ",
    )
    return pa.table(
        [
            *groups.take(packed_keys[first_indices] >> 32).columns,
            counts[first_indices],
            terms,
        ],
        schema=_BAGS_SCHEMA,
    ).to_batches()


def _compute_partial_sums(batches: Batches) -> Batches:
    for vectors in _coalesce_batches(batches, "indices", ENTRIES_PER_BATCH):
        group_ids = _find_first_occurrences(
            vectors.select(["lang", "source", "first_slab"])
        )
        indices, values = (
            pc.list_flatten(vectors[name]).to_numpy() for name in ("indices", "values")
        )
        sizes = pc.list_value_length(vectors["indices"]).to_numpy()
        packed_keys = np.repeat(group_ids << 32, sizes) | indices
        occurrences = values.astype(np.int64) * np.repeat(
            vectors["times"].to_numpy(), sizes
        )
        order = packed_keys.argsort()
        run_starts = _find_run_starts(packed_keys[order])
        packed_keys, counts = packed_keys[order[run_starts]], np.add.reduceat(
            occurrences[order], run_starts
        )

        slab_starts = _find_run_starts(packed_keys // SLAB_TERMS)
        groups = (
            vectors.select(["lang", "source", "first_slab"])
            .take(packed_keys[slab_starts] >> 32)
            .combine_chunks()
        )
        slab = (
            groups["first_slab"].to_numpy()
            + packed_keys[slab_starts].astype(np.int32) // SLAB_TERMS
        )
        offsets = np.append(slab_starts, len(packed_keys)).astype(np.int32)
        list_columns = [
            pa.ListArray.from_arrays(offsets, flat_values)
            for flat_values in ((packed_keys % SLAB_TERMS).astype(np.int32), counts)
        ]
        yield from pa.table(
            [groups["lang"], slab, groups["source"], *list_columns], schema=_SUMS_SCHEMA
        ).to_batches()
