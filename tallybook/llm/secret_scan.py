"""Incremental secret scanning over file history. The same content is never scanned twice by the same rule.

Each version of each path is content-addressed by the SHA-256 of its text, its *blob*. A ledger records which
rule versions have scanned each blob and what they found. A run scans only the (blob, rule) pairs missing from
the ledger, appends the results, and joins the findings back to all paths. Everything runs in Spark SQL, and the
cost per text is linear in its length regardless of the number of findings.
"""

import hashlib
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_except,
    array_join,
    array_max,
    array_position,
    array_prepend,
    array_repeat,
    arrays_zip,
    coalesce,
    col,
    concat,
    decode,
    element_at,
    encode,
    flatten,
    inline_outer,
    isnull,
    length,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
)

from tallybook.functions.frames import (
    CUMULATIVE_FRAME,
    derive,
    over,
    project,
    summarize,
)
from tallybook.llm.texts import SANITIZED_TEXT_SQL
from tallybook.operators.sieve import split_by_bloom_filter
from tallybook.operators.skew import prepare_for_skew_join
from tallybook.sources.files import HadoopFolder
from tallybook.sources.scratch import materialize

REDACTED = "[REDACTED]"

_BLOB_HASH_SQL = f"unhex(sha2({SANITIZED_TEXT_SQL}, 256))"
_LEDGER_SCHEMA = "blob binary, rules array<string>, findings array<struct<rule string, start bigint, end bigint>>"


@dataclass(frozen=True)
class Rule:
    """Finds the leftmost non-overlapping matches of a Java regex ``pattern``, which must not match the empty string.

    The secret is the capture ``group``, which must end where the match ends. A match whose secret is shorter than
    ``min_length`` is dropped but still consumes its text. A finding spans the secret or, with ``whole_match``,
    the entire match, which may include the name the secret is assigned to.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    whole_match: bool = False

    @property
    def version(self) -> str:
        """An identifier that changes whenever the rule is edited, triggering a rescan with only this rule."""
        return f"{self.kind}@{hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:12]}"


# Assignments to secret-like names, cloud access key ids and long hexadecimal strings.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=12,
    ),
    Rule("access", r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", r"[0-9a-f]{16,}"),
)

# Optional encrypted-key headers, then Base64 with line breaks (backslash-escaped in JSON).
_KEY_BODY_PATTERN = r"[A-Za-z0-9+/=\s\\:,]++(?:-[A-Za-z0-9+/=\s\\:,]++){0,16}+"

# Well-known formats: PEM private keys, JSON Web Tokens, passwords in URLs, and vendor-prefixed tokens.
FORMAT_RULES = (
    Rule(
        "private_key",
        rf"-----BEGIN [A-Z ]*PRIVATE KEY-----{_KEY_BODY_PATTERN}-----END [A-Z ]*PRIVATE KEY-----",
    ),
    Rule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    Rule("url_password", r"://[^\s:/@]++:([^\s/@]++)(?=@)", group=1, min_length=6),
    Rule("vendor_token", r"(?:gh[oprsu]_|xox[abprs]-|sk_live_)[A-Za-z0-9-]{20,}"),
)


@dataclass(frozen=True)
class BlobLedger:
    """A ledger of scan results stored in the ``location`` folder, together with the active ``rules``.

    The folder is append-only and each row is independent, so the next run reuses an interrupted run's results,
    and concurrent runs at worst write duplicate rows. Secret values are never stored.
    """

    spark: SparkSession
    location: str
    rules: Sequence[Rule] = BASE_RULES + FORMAT_RULES

    def __post_init__(self):
        if not self.rules or len({rule.kind for rule in self.rules}) < len(self.rules):
            raise ValueError(
                "A ledger needs at least one rule, and only one of each kind"
            )

    def entries(self) -> DataFrame:
        """Return one row per run and scanned ``blob``, with the versions of the ``rules`` and their ``findings``."""
        if not HadoopFolder(self.spark, self.location).names():
            return self.spark.sql(
                f"SELECT inline(CAST(array() AS array<struct<{_LEDGER_SCHEMA}>>))"
            )
        return self.spark.read.schema(_LEDGER_SCHEMA).parquet(self.location)

    def unseen(self, file_versions: DataFrame) -> DataFrame:
        """Return each ``blob`` in ``file_versions`` that needs scanning, with the ``rules`` not yet applied to it."""
        blobs = project(file_versions, blob=_BLOB_HASH_SQL).distinct()
        seen = summarize(self.entries(), ["blob"], seen="flatten(collect_set(rules))")
        missing_rules = array_except(self._rule_versions(), coalesce("seen", array()))
        return (
            blobs.join(seen, "blob", "left")
            .select("blob", missing_rules.alias("rules"))
            .where("size(rules) > 0")
        )

    def update(self, file_versions: DataFrame) -> None:
        """Scan the `unseen` blobs, one text per blob, and append the results to the ledger."""
        unseen = materialize(self.unseen(file_versions), "unseen-blobs")
        if unseen.isEmpty():
            return
        blobs = project(
            file_versions, blob=_BLOB_HASH_SQL, text=SANITIZED_TEXT_SQL
        ).dropDuplicates(["blob"])
        # If few blobs are new, Spark broadcasts the semi-join and applies it before shuffling the texts.
        pending = blobs.join(unseen.select("blob"), "blob", "left_semi").join(
            unseen, "blob"
        )
        _scan_blobs(pending, self.rules).write.mode("append").parquet(self.location)

    def scan(self, file_versions: DataFrame) -> DataFrame:
        """Return each input row, such as a path at a commit, with ``text`` replaced by ``blob`` and ``findings``.

        A finding has ``start`` and ``end`` (code points, end exclusive) and ``kind``. Findings are sorted by
        start, then by rule order, and findings of different kinds may overlap. Null text is treated as empty.
        Duplicate rows, null paths and other columns are preserved; existing ``blob`` and ``findings`` are replaced.
        """
        self.update(file_versions)
        hashed = derive(
            file_versions.drop("blob", "findings"), blob=_BLOB_HASH_SQL
        ).drop("text")
        with_findings = hashed.join(self._findings(), "blob", "left")
        return derive(
            with_findings,
            blob="lower(hex(blob))",
            findings="coalesce(findings, array())",
        )

    def redact(
        self, file_versions: DataFrame, replacement: str = REDACTED
    ) -> DataFrame:
        """Replace each contiguous run of findings in ``text`` with ``replacement``, leaving everything else unchanged.

        Only rows that match a Bloom filter of the blobs with findings are shuffled for the join.
        """
        self.update(file_versions)
        findings = self._findings()
        candidates, clean = split_by_bloom_filter(
            project(file_versions, row="struct(*)", blob=_BLOB_HASH_SQL),
            findings.select("blob"),
        )
        with_findings = candidates.join(findings, "blob", "left")
        redacted = array_join(
            _split_around_findings(make_valid_utf8("row.text"), col("findings")),
            replacement,
        )
        text = when(isnull("findings"), col("row.text")).otherwise(redacted)
        return (
            clean.select("row")
            .union(with_findings.select(col("row").withField("text", text)))
            .select("row.*")
        )

    def _rule_versions(self) -> Column:
        return lit([rule.version for rule in self.rules])

    def _findings(self) -> DataFrame:
        """Return the active rules' findings for each blob that has any."""
        active_findings = (
            self.entries()
            .selectExpr("blob", "inline(findings)")
            .withColumn(
                "number", array_position(self._rule_versions(), col("rule")).cast("int")
            )
            .where("number > 0")
            .withColumn(
                "kind",
                element_at(lit([rule.kind for rule in self.rules]), col("number")),
            )
        )
        sorted_findings = "sort_array(collect_set(struct(start, number, end, kind)))"
        findings = f"transform({sorted_findings}, it -> named_struct('start', it.start, 'end', it.end, 'kind', it.kind))"
        return prepare_for_skew_join(
            summarize(active_findings, ["blob"], findings=findings)
        )


def _scan_blobs(pending: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Scan each blob's ``text`` and return ledger rows. Each window partition or group holds only one text's matches."""
    deltas = pending.select(
        "blob", "rules", inline_outer(concat(*map(_get_match_end_deltas, rules)))
    )
    with_offsets = derive(
        deltas,
        end=f"sum(advance) {over(['blob', 'rule'], ['match'], CUMULATIVE_FRAME)}",
    )
    finding = "named_struct('rule', rule, 'start', end - span_length, 'end', end)"
    return summarize(
        with_offsets,
        ["blob", "rules"],
        findings=f"collect_list({finding}) FILTER (WHERE long_enough)",
    )


def _get_match_end_deltas(rule: Rule) -> Column:
    """Return each match's end offset relative to the previous match's end. Spark has no function to list match offsets."""
    text, pattern = col("text"), lit(rule.pattern)
    matches = arrays_zip(
        split(text, rule.pattern).alias("gap"),
        regexp_extract_all(text, pattern, 0).alias("whole"),
        regexp_extract_all(text, pattern, rule.group).alias("secret"),
    )

    def build_delta(match: Column, index: Column) -> Column:
        return struct(
            lit(rule.version).alias("rule"),
            index.alias("match"),
            (length(match.gap) + length(match.whole)).alias("advance"),
            length(match.whole if rule.whole_match else match.secret).alias(
                "span_length"
            ),
            (length(match.secret) >= rule.min_length).alias("long_enough"),
        )

    deltas = transform(
        F.filter(matches, lambda match: match.whole.isNotNull()), build_delta
    )
    return when(
        array_contains("rules", rule.version) & text.rlike(rule.pattern), deltas
    ).otherwise(array())


def _split_around_findings(text: Column, findings: Column) -> Column:
    """Return the substrings of ``text`` before, between and after runs of adjacent or overlapping ``findings``."""
    # With starts and ends sorted independently, a gap exists exactly where an end is less than the next start.
    gaps = arrays_zip(
        array_prepend(sort_array(findings["end"]), 0).alias("since"),
        array_append(sort_array(findings["start"]), length(text)).alias("until"),
    )
    gaps = F.filter(gaps, lambda gap: (gap.since < gap.until) | (gap.since == 0))
    ends_with_finding = array_max(findings["end"]) == length(text)

    # Fixed-width UTF-32 allows slicing by byte offset, whereas each substring of a string scans from its start.
    def extract_gaps(utf32_text: Column) -> Column:
        def extract_gap(gap: Column) -> Column:
            gap_bytes = substring(
                utf32_text,
                (4 * gap.since + 1).cast("int"),
                (4 * (gap.until - gap.since)).cast("int"),
            )
            return decode(
                concat(lit("\ufeff".encode("utf-32-be")), gap_bytes), "UTF-32"
            )

        return transform(gaps, extract_gap)

    substrings = flatten(transform(array(encode(text, "UTF-32")), extract_gaps))
    return concat(substrings, array_repeat(lit(""), ends_with_finding.cast("int")))
