"""Streaming jobs on the account change log."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallybook.functions.dates import trunc_to_month, utc_date
from tallybook.functions.frames import derive, project, union_by_name, summarize
from tallybook.mart import change_log, rates
from tallybook.operators.intervals import number_islands
from tallybook.operators.sieve import apply_bloom_filter
from tallybook.sources.stored import DELETED_COLUMN, MONTH_COLUMN, Label, StoredTable
from tallybook.streaming.job import StreamJob, held

SESSION_GAP_SECONDS = 30 * 60


def stream_latest_field_values(
    spark: SparkSession, source_dir: str, workspace: str | None = None
) -> DataFrame:
    """Maintain the latest value per loan and field. An out-of-order edit never overwrites a newer one."""
    job = StreamJob(spark, source_dir, workspace)
    latest_edits = summarize(
        job.feed("account_history"),
        ["loan_id", "field"],
        latest=f"max(struct({', '.join(change_log.EDIT_ORDER)}, newvalue))",
        first_changed_at="min(createddate)",
    )
    latest_values = project(
        latest_edits,
        "loan_id",
        "field",
        field_value="latest.newvalue",
        changed_at="latest.createddate",
        history_id="latest.history_id",
        first_changed_at="first_changed_at",
    )
    return job.upsert(
        latest_values, job.table("latest_field_values", "loan_id", "field")
    )


def stream_net_rate_changes(
    spark: SparkSession, source_dir: str, workspace: str | None = None
) -> DataFrame:
    """Maintain net daily rate changes. A late-arriving edit may update, delete or restore a published change."""
    job = StreamJob(spark, source_dir, workspace)
    opening = job.table("opening_edits", *rates.LOAN_DAY_KEY, dated_by="chng_dt")
    published = job.table("net_rate_changes", *rates.LOAN_DAY_KEY, dated_by="chng_dt")
    edits = change_log.rate_edits(job.feed("account_history"))
    job.apply(
        edits, partial(_upsert_net_rate_changes, opening, published), marks=opening
    )
    return published.read()


def _upsert_net_rate_changes(
    opening: StoredTable, published: StoredTable, edits: DataFrame, label: Label
) -> None:
    """Recompute and upsert the net rate change for each loan and day in a micro-batch.

    Only each day's first two edits are needed, and ``opening`` stores them. It is written last, so a failure
    before that point just republishes the same changes on retry.
    """
    with held(rates.first_two_daily_edits(edits)) as batch_edits:
        loan_days = derive(batch_edits, **{MONTH_COLUMN: trunc_to_month("chng_dt")})
        existing = (
            [opening.lookup(loan_days).drop(MONTH_COLUMN)] if opening.exists() else []
        )
        with held(
            rates.first_two_daily_edits(union_by_name(batch_edits, *existing))
        ) as first_edits:
            published.merge(
                rates.net_daily_edits(first_edits).withColumnRenamed(
                    "undone", DELETED_COLUMN
                )
            )
            opening.merge(first_edits, label)


def stream_account_edit_sessions(
    spark: SparkSession, source_dir: str, workspace: str | None = None
) -> DataFrame:
    """Sessionize each loan's edits into servicing sessions, with at most 30 minutes between consecutive edits."""
    job = StreamJob(spark, source_dir, workspace)
    sessions = job.table(
        "edit_sessions", "loan_id", "first_edit", dated_by=utc_date("first_edit")
    )
    edits = project(
        job.feed("account_history"),
        "history_id",
        "loan_id",
        "createddate",
        is_rate_edit=f"field = '{change_log.RATE_FIELD}'",
    )
    job.apply(
        edits.dropDuplicates(["history_id"]),
        partial(_upsert_sessions, sessions),
        marks=sessions,
    )
    return sessions.read()


def _upsert_sessions(sessions: StoredTable, edits: DataFrame, label: Label) -> None:
    """Upsert a micro-batch of new edits into the stored sessions, merging any sessions they connect.

    Edits in the same 30-minute bucket always share a session, so they are pre-aggregated by bucket. The rows
    a task sorts per loan are then bounded by the time range, however many edits a sync job generates. Only
    stored sessions for the batch's loans and days are shuffled.
    """
    time_buckets = summarize(
        edits,
        [
            "loan_id",
            f"floor(unix_seconds(createddate) / {SESSION_GAP_SECONDS}) AS slot",
        ],
        first_edit="min(createddate)",
        last_edit="max(createddate)",
        edit_count="count(*)",
        rate_edit_count="count_if(is_rate_edit)",
        is_new="true",
    ).drop("slot")
    with held(time_buckets) as new_spans:
        loan_ids = new_spans.select("loan_id")
        existing = (
            [
                find_candidate_sessions(
                    sessions.lookup(loan_ids).drop(MONTH_COLUMN), new_spans
                )
            ]
            if sessions.exists()
            else []
        )
        sessions.merge(_session_changes(union_by_name(new_spans, *existing)), label)


def find_candidate_sessions(sessions: DataFrame, spans: DataFrame) -> DataFrame:
    """Return a superset of the ``sessions`` that could merge with ``spans``.

    Candidates are matched by loan and day, after extending each span by the session gap on both sides.
    """

    def explode_days(start: str, end: str) -> str:
        return f"explode(sequence(unix_date({utc_date(start)}), unix_date({utc_date(end)})))"

    gap = f"INTERVAL {SESSION_GAP_SECONDS} SECONDS"
    candidate_keys = project(
        spans, "loan_id", day=explode_days(f"first_edit - {gap}", f"last_edit + {gap}")
    )
    sessions_by_day = project(
        sessions, "*", day=explode_days("first_edit", "last_edit")
    )
    return apply_bloom_filter(sessions_by_day, candidate_keys).drop("day").distinct()


def _session_changes(spans: DataFrame) -> DataFrame:
    """Return upserts for sessions that contain new spans, and tombstones for stored sessions merged into them."""
    session_timeout = f"last_edit + INTERVAL {SESSION_GAP_SECONDS} SECONDS"
    merged = summarize(
        number_islands(spans, ["loan_id"], "first_edit", session_timeout, "session"),
        ["loan_id", "session"],
        began="min(first_edit)",
        last_edit="max(last_edit)",
        edit_count="sum(edit_count)",
        rate_edit_count="sum(rate_edit_count)",
        is_touched="max(is_new)",
        stored_starts="collect_list(if(is_new, NULL, first_edit))",
    )
    session_starts = merged.where("is_touched").selectExpr(
        "*", "explode(array_union(array(began), stored_starts)) AS first_edit"
    )
    return project(
        session_starts,
        "loan_id",
        "first_edit",
        "last_edit",
        "edit_count",
        "rate_edit_count",
        **{DELETED_COLUMN: "first_edit != began"},
    )
