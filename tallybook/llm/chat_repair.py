"""Repair conversations whose turns are missing, blank, duplicated, truncated or assigned the wrong role.

Spark sorts the turns and detects faults, and `edit_lattice` finds the minimum-cost edits. Long conversations are
split into blocks. A shortest-path search runs on each block for every pair of entry and exit states, the same search
over those results selects the boundary states, and the blocks are then repaired independently. The result is
identical to a single search over the whole conversation.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import groupby, product
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallybook.functions.frames import derive, case_when, over, project, union_by_name
from tallybook.llm.edit_lattice import (
    FINAL_LAYER,
    DELETE,
    EMPTY,
    FINISHED,
    INSERT,
    KEEP,
    ROLE_BY_STATE,
    STATES,
    Edge,
    Layer,
    find_shortest_path,
    get_row_layer,
)
from tallybook.llm.texts import BLOCK_BYTES, Batches
from tallybook.operators.ordering import number_rows
from tallybook.operators.skew import repartition_across_cluster, with_group_totals
from tallybook.sources.scratch import LARGE_ROW_WRITER_OPTIONS, materialize

EDITS_SCHEMA = """
    conv_id bigint, block bigint, step int, edit string, cost int,
    turn bigint, found_role string, fault string, role string, text string
"""
_BLOCK_TRANSITIONS_SCHEMA = (
    "conv_id bigint, block bigint, label int, entry int, goal int, cost bigint"
)
_ROUTES_SCHEMA = "conv_id bigint, block bigint, entry int, goal int"

_TURN_ORDER = ("turn", "role", "text")
_LAST_NON_WHITESPACE_SQL = r"right(trim(TRAILING ' \t\n\u000B\u000C\r' FROM text), 1)"
_FAULT_SQL = case_when(
    [
        (f"{_LAST_NON_WHITESPACE_SQL} = ''", "'blank'"),
        ("position > first_said", "'duplicate'"),
        (f"{_LAST_NON_WHITESPACE_SQL} NOT IN ('.', '!', '?')", "'truncated'"),
    ]
)


def repair_conversations(turns: DataFrame, block_turns: int = 1024) -> DataFrame:
    """Return the edits (`EDITS_SCHEMA`) that make each conversation well formed.

    Input rows have ``conv_id``, ``turn``, ``role`` and ``text``. A conversation is well formed if the initials of its
    roles match ``(s?(ua)+)?``. A row's ``fault`` is the first that applies of ``blank``, ``duplicate`` (same role and
    text as an earlier turn) and ``truncated`` (does not end in ``.``, ``!`` or ``?``). Its ``edit`` is K (keep, cost
    0), R (reassign to user or assistant, cost 2) or D (delete, cost 3, required for blanks and duplicates), and
    retaining truncated text costs 1 more. I inserts an empty turn at cost 2. The minimum-cost edit sequence is chosen,
    with ties broken lexicographically by edit code.

    The output has one row per edit, sequenced by ``block`` and ``step``. ``turn``, ``found_role`` and ``fault``
    describe the input row and are null for an insert; ``role`` and ``text`` are the repaired values and are null for
    a delete. A conversation's rows are contiguous within one partition, unless it has more than ``block_turns`` turns,
    in which case it is flagged ``is_spread``.

    Turns are sorted by number, nulls first, with ties broken by role and then text. A null role or text is treated as
    a single space, a repeated row counts as a duplicate, and rows with a null ``conv_id`` form one conversation. Texts
    may have any length. Empty input gives empty output, and other columns are ignored.
    """
    sanitized_cols = {
        name: f"make_valid_utf8(coalesce(string({name}), ' '))"
        for name in ("role", "text")
    }
    # Wrap the id in a struct so that a null id still works as a join key.
    df = project(
        turns,
        conversation="named_struct('id', bigint(conv_id))",
        turn="bigint(turn)",
        **sanitized_cols,
    )
    long_conv_ids = materialize(
        df.groupBy("conversation")
        .count()
        .where(f"count > {block_turns}")
        .drop("count"),
        "long-chats",
    )

    short_conv_turns = derive(
        repartition_across_cluster(
            df.join(long_conv_ids, "conversation", "left_anti"), "conversation"
        ),
        position=f"row_number() {over(['conversation'], _TURN_ORDER)}",
    ).transform(
        derive, first_said=f"min(position) {over(['conversation', 'role', 'text'])}"
    )
    short_conv_blocks = derive(
        short_conv_turns,
        fault=_FAULT_SQL,
        block="0L",
        is_last="true",
        entry=str(EMPTY),
        goal=str(FINISHED),
    )
    short_conv_edits = derive(
        _map_blocks(short_conv_blocks, _compute_block_edits, EDITS_SCHEMA),
        is_spread="false",
    )
    if long_conv_ids.isEmpty():
        return short_conv_edits
    long_conv_blocks = _with_boundary_states(
        _assign_blocks(df.join(long_conv_ids, "conversation", "left_semi"), block_turns)
    )
    return union_by_name(
        short_conv_edits,
        derive(
            _map_blocks(
                repartition_across_cluster(long_conv_blocks, "conversation", "block"),
                _compute_block_edits,
                EDITS_SCHEMA,
            ),
            is_spread="true",
        ),
    )


def get_repaired_turns(edits: DataFrame) -> DataFrame:
    """Return the turns after applying ``edits``: ``conv_id``, ``turn`` renumbered from 0, ``role`` and ``text``."""
    retained = materialize(
        derive(edits.where(f"edit != '{DELETE}'"), conversation="struct(conv_id)"),
        "repaired",
        LARGE_ROW_WRITER_OPTIONS,
    )
    numbered = number_rows(retained, ["conversation"], ["step"], block="block")
    return project(numbered, "conv_id", "position - 1 AS turn", "role", "text")


def _assign_blocks(df: DataFrame, block_turns: int) -> DataFrame:
    """Number the turns, assign blocks and detect faults.

    Avoids shuffling a whole conversation, or all duplicates of a turn, into a single task.
    """
    # The tie-breaker allows a range partition boundary to fall between identical rows, which are interchangeable.
    keyed_turns = materialize(
        derive(df, arrival="monotonically_increasing_id()"),
        "long-turns",
        LARGE_ROW_WRITER_OPTIONS,
    )
    numbered = materialize(
        number_rows(keyed_turns, ["conversation"], [*_TURN_ORDER, "arrival"]),
        "numbered",
        LARGE_ROW_WRITER_OPTIONS,
    )
    hashed = derive(numbered, digest="sha2(text, 256)")
    with_first_position = with_group_totals(
        hashed,
        ["conversation", "role", "digest"],
        "position",
        first_said=("min", "position"),
    )
    block_sql, last_block_sql = (
        f"({col_name} - 1) div {block_turns}" for col_name in ("position", "group_size")
    )
    columns = {
        "fault": _FAULT_SQL,
        "block": block_sql,
        "is_last": f"{block_sql} = {last_block_sql}",
    }
    return materialize(
        project(
            with_first_position, "conversation", "position", *_TURN_ORDER, **columns
        ),
        "blocks",
        LARGE_ROW_WRITER_OPTIONS,
    )


def _with_boundary_states(blocks: DataFrame) -> DataFrame:
    """Add each block's optimal entry and exit states. Only 16 transition costs per block are shuffled to one task."""
    turn_metadata = repartition_across_cluster(
        blocks.drop("turn", "text"), "conversation", "block"
    )
    routes = (
        _map_blocks(
            turn_metadata, _compute_block_transitions, _BLOCK_TRANSITIONS_SCHEMA
        )
        .groupBy("conv_id")
        .applyInArrow(_find_best_route, _ROUTES_SCHEMA)
    )
    keyed_routes = derive(routes, conversation="named_struct('id', conv_id)").drop(
        "conv_id"
    )
    return blocks.join(keyed_routes, ["conversation", "block"])


def _map_blocks(
    df: DataFrame, func: Callable[[Sequence[dict]], Iterator[tuple]], schema: str
) -> DataFrame:
    """Apply ``func`` to each block's turns and return the resulting rows. A block must not span partitions."""
    row_type = pa.struct(to_arrow_schema(StructType.fromDDL(schema)))

    def process_batches(batches: Batches) -> Batches:
        turns = (turn for batch in batches for turn in batch.to_pylist())
        results, estimated_bytes = [], 0
        for block_key, group in groupby(turns, itemgetter("conv_id", "block")):
            block = list(group)
            results += [(*block_key, *result) for result in func(block)]
            estimated_bytes += sum(len(turn.get("text", "")) + 100 for turn in block)
            if estimated_bytes >= BLOCK_BYTES:
                yield pa.RecordBatch.from_struct_array(pa.array(results, row_type))
                results, estimated_bytes = [], 0
        yield pa.RecordBatch.from_struct_array(pa.array(results, row_type))

    sorted_turns = df.sortWithinPartitions("conversation", "block", "position")
    return (
        derive(sorted_turns, conv_id="conversation.id")
        .drop("conversation")
        .mapInArrow(process_batches, schema)
    )


def _layers(block: Sequence[dict]) -> list[Layer]:
    return [
        *(get_row_layer(turn["role"], turn["fault"]) for turn in block),
        *[FINAL_LAYER] * block[0]["is_last"],
    ]


def _compute_block_edits(block: Sequence[dict]) -> Iterator[tuple]:
    input_turns = iter(block)
    path = find_shortest_path(_layers(block), block[0]["entry"], block[0]["goal"])
    for step, edge in enumerate(edge for edge in path if edge.label):
        if edge.label == INSERT:
            yield step, INSERT, edge.cost, None, None, None, ROLE_BY_STATE[
                edge.target
            ], ""
            continue
        turn = next(input_turns)
        role = turn["role"] if edge.label == KEEP else ROLE_BY_STATE.get(edge.target)
        result = (None, None) if edge.label == DELETE else (role, turn["text"])
        yield step, edge.label, edge.cost, turn["turn"], turn["role"], turn[
            "fault"
        ], *result


def _compute_block_transitions(block: Sequence[dict]) -> Iterator[tuple]:
    """Yield the cost of each feasible (entry, exit) state pair, labelled with the lexicographic rank of its edits.

    Inserts belong to the following row, so no edit sequence is a prefix of another, and comparing ranks orders full
    paths the same way as comparing their edit codes.
    """
    layers = _layers(block)
    paths = {
        state_pair: path
        for state_pair in product(STATES, STATES)
        if (path := find_shortest_path(layers, *state_pair))
    }
    for rank, state_pair in enumerate(
        sorted(paths, key=lambda state_pair: [edge.label for edge in paths[state_pair]])
    ):
        yield rank, *state_pair, sum(edge.cost for edge in paths[state_pair])


def _find_best_route(passages: pa.Table) -> pa.Table:
    transitions = zip(
        *passages.sort_by("block")
        .select(["block", "label", "entry", "goal", "cost"])
        .to_pydict()
        .values()
    )
    layers = [
        tuple(
            Edge(label, entry, goal, 1, cost)
            for _, label, entry, goal, cost in block_transitions
        )
        for _, block_transitions in groupby(transitions, itemgetter(0))
    ]
    path = find_shortest_path(layers)
    return pa.table(
        {
            "conv_id": pa.repeat(passages["conv_id"][0], len(path)),
            "block": pa.array(range(len(path)), pa.int64()),
            "entry": pa.array([edge.source for edge in path], pa.int32()),
            "goal": pa.array([edge.target for edge in path], pa.int32()),
        }
    )
