"""Small test corpora. All text is synthetic."""

import random
from collections import Counter
from collections.abc import Iterable
from functools import cache

import numpy as np
import pyarrow as pa
import tokenizers
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallybook.llm.vocabularies import tokenizer_file

# Column names the operators use themselves, added to test inputs to catch name collisions.
CONFLICTING_COLUMNS = """
    a b blob block cell chunk component_id copy draw family findings fingerprint id ids key n_tokens number offset
    part rank row rules score text_hash toxic vector verdict weight
""".split()

SYLLABLES = {
    "aa": "ka lo mi nu sa te vi ro".split(),
    "bb": "sch ung ein ber zu ach ich tz".split(),
    "cc": "eau oi ré çon que ell ien aux".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n\t ",
    "one",
    "it's they'll I'M 'tis ''s",
    "naïve 日本語 🙂🙂 e\u0301 \ufeff \x00 \xa0\u2003x",
    "a<|endoftext|> <|endoftext|><|endoftext <s></s>",
    "12345 3.14 !!! ---",
]


def prose(seed: int, num_words: int, language: str = "aa") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def edge_case_rows(first_id: int = 1000) -> list[tuple[int | None, str | None]]:
    """Return the edge-case texts plus a very long text, a duplicate row, a duplicate id with new text and a null id."""
    rows = list(enumerate([*EDGE_CASE_TEXTS, prose(0, 200_000)], first_id))
    return [*rows, rows[4], (first_id + 5, prose(1, 30)), (None, prose(2, 30))]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("extra") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple], extra_ddl: str = ""
) -> DataFrame:
    """Build a DataFrame of ``doc_id``, ``text``, ``extra_ddl`` and conflicting columns in up to three partitions."""
    return with_conflicting_columns(
        spark.createDataFrame(
            list(rows), f"doc_id bigint, text string{extra_ddl}"
        ).coalesce(3)
    )


def make_embeddings_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    schema = pa.struct({"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())})
    table = pa.Table.from_struct_array(pa.array(list(rows), schema))
    return with_conflicting_columns(spark.createDataFrame(table).coalesce(3))


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Convert rows to a multiset for order-insensitive comparison."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


@cache
def library(name: str = "byte_bpe_50k.json") -> tokenizers.Tokenizer:
    return tokenizers.Tokenizer.from_file(tokenizer_file(name))


@cache
def library_ids(text: str | None) -> list[int]:
    return library().encode(text or "", add_special_tokens=False).ids


def pack_token_ids(ids: Iterable[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def reference_component_labels(
    labels: Iterable, edges: Iterable[tuple[int, int]]
) -> list:
    """Return the minimum non-null label in each row's connected component. ``edges`` are pairs of row indices."""
    labels = list(labels)
    components = [{row} for row in range(len(labels))]
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            for row in merged:
                components[row] = merged
    return [
        min((labels[row] for row in members if labels[row] is not None), default=None)
        for members in components
    ]
