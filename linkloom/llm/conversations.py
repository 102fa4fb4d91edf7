"""Repair the structure of conversations with minimum-cost edits, and record those edits in an audit string.

Dynamic programming over the states of `turn_grammar` finds the edits, with audits stored in the persistent data
structure from `trails`. Long conversations are split into segments. Each segment is summarized by its best path
between every pair of states, the same algorithm then picks one path per segment, and the segments are repaired in
parallel. The result is the same as processing the conversation unsplit.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import lru_cache, partial
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from linkloom.llm import turn_grammar as grammar
from linkloom.llm.batches import Batches
from linkloom.llm.trails import Transition, Step, cheapest_ways
from linkloom.llm.turn_grammar import EditCosts
from linkloom.operators.joins import skew_join
from linkloom.operators.ranking import add_row_numbers
from linkloom.operators.summaries import with_group_aggregates
from linkloom.scratch import Staged, stage

_SEGMENT_KEY = ["key", "segment"]
_PATHS_SCHEMA = "segment long, ways array<struct<source: int, target: int, cost: long>>"
_ENDPOINTS_SCHEMA = "segment long, source int, target int"
_REPAIRED_SCHEMA = """segment long, n_segments long, gaps long, blank long, duplicate long, truncated long, illegal long,
    cost long, audit string, messages array<struct<turn: long, role: string, text: string>>"""

_ROWS_PER_BATCH = 64
_SOLVER_CACHE_SIZE = 1024


def repair_conversations(
    turns: DataFrame, costs: EditCosts = EditCosts(), segment_turns: int = 1024
) -> DataFrame:
    """Repair the conversations in a table of turns (conv_id, turn, role, text). Other columns are ignored.

    Returns a row per conversation or, if it has over `segment_turns` turns, `n_segments` rows numbered by `segment`:

    - `messages`: the repaired turns. An inserted turn has a null `turn` and empty text.
    - `audit`: one letter per edit (Keep, Rerole, Delete, Insert), with the total in `cost`. Ties between minimum-cost
      audits of a conversation are broken by ASCII order. Blank and duplicate turns are always deleted.
    - Counts of faults in the input: `gaps` (missing turn numbers); turns that are `blank`, `duplicate` (same role and
      text as an earlier turn) or `truncated` (not ending a sentence), in that order of precedence; and pairs of
      adjacent turns whose roles are `illegal`.

    Turns are ordered by number, nulls first, then by role and text. A null role or text is treated as empty, a
    repeated row counts as a duplicate, and rows with a null `conv_id` form one conversation. Empty input gives empty
    output. Each segment is stored in a single row, so lower `segment_turns` if texts are megabytes in size.
    """
    if min(costs) < 0 or costs.insert == 0 or segment_turns < 2:
        raise ValueError(
            "No cost is negative, inserts are not free, and a segment holds at least two turns."
        )
    keyed_turns = turns.select(
        F.struct("conv_id")
        .cast(turns.select("conv_id").schema.toNullable())
        .alias("key"),
        F.col("turn").cast("long"),
        *(F.nvl(name, F.lit("")).alias(name) for name in ("role", "text")),
    )
    long_convs = Staged(
        keyed_turns.groupBy("key").count().where(F.col("count") > segment_turns)
    )
    if long_convs.count:
        short_df, long_df = (
            skew_join(keyed_turns, long_convs.rows, "key", how)
            for how in ("left_anti", "left_semi")
        )
        segments = _as_single_segments(short_df).unionByName(
            _split_into_segments(long_df, costs, segment_turns),
            allowMissingColumns=True,
        )
    else:
        segments = _as_single_segments(keyed_turns)
    repaired = _flat_map_rows(
        segments,
        lambda: partial(_repair_segment, _make_solver(costs)),
        _REPAIRED_SCHEMA,
    )
    return repaired.select("key.conv_id", *repaired.drop("key").columns)


def _as_single_segments(df: DataFrame) -> DataFrame:
    """Collect the turns of each conversation into a single segment."""
    turns = F.sort_array(
        F.collect_list(F.struct("turn", "role", "text", F.lit(False).alias("repeats")))
    )
    constants = {
        "segment": 0,
        "n_segments": 1,
        "source": grammar.START,
        "target": grammar.CLOSED,
    }
    return df.groupBy("key").agg(
        turns.alias("turns"),
        *(F.lit(value).alias(name) for name, value in constants.items()),
    )


def _split_into_segments(df: DataFrame, costs: EditCosts, max_turns: int) -> DataFrame:
    """Split conversations into segments of at most `max_turns` turns.

    Each segment includes the preceding turn (`before`) and its required `source` and `target` states.
    """
    # A unique id lets range partitioning spread even identical rows across partitions.
    df = stage(df.withColumn("serial", F.monotonically_increasing_id()))
    df = add_row_numbers(df, df.columns, "position").withColumn(
        "stretch", F.expr(f"position div {max_turns}")
    )
    df = with_group_aggregates(
        df, ["key"], first=F.min("stretch"), last=F.max("stretch")
    )
    df = with_group_aggregates(df, ["key", "role", "text"], earliest=F.min("position"))

    turn = F.struct("turn", "role", "text", F.expr("position > earliest AS repeats"))
    segments = df.groupBy(
        "key",
        F.expr("stretch - first AS segment"),
        F.expr("last - first + 1 AS n_segments"),
    )
    segments = stage(segments.agg(F.sort_array(F.collect_list(turn)).alias("turns")))

    endpoints = _resolve_boundary_states(
        _flat_map_rows(
            segments,
            lambda: partial(_summarize_segment, _make_solver(costs)),
            _PATHS_SCHEMA,
        ),
        max_turns,
    )
    previous_turns = segments.selectExpr(
        "key", "segment + 1 AS segment", "element_at(turns, -1) AS before"
    )
    return segments.join(endpoints, _SEGMENT_KEY).join(
        previous_turns, _SEGMENT_KEY, "left"
    )


def _resolve_boundary_states(summaries: DataFrame, fan_in: int) -> DataFrame:
    """Return the `source` and `target` state of each segment on its conversation's best path.

    Runs of `fan_in` consecutive segments are reduced like the turns of a segment. This tree reduction repeats level
    by level, so no task handles more than `fan_in` segments at a time.
    """
    runs = summaries.groupBy("key", F.expr(f"segment div {fan_in} AS run"))
    runs = runs.agg(F.sort_array(F.collect_list(F.struct("segment", "ways")))).toDF(
        *_SEGMENT_KEY, "parts"
    )
    runs = Staged(runs, last=F.max("segment"))
    if runs.measured["last"]:
        resolved = runs.rows.join(
            _resolve_boundary_states(
                _flat_map_rows(runs.rows, lambda: _merge_summaries, _PATHS_SCHEMA),
                fan_in,
            ),
            _SEGMENT_KEY,
        )
    else:
        resolved = runs.rows.withColumns(
            {"source": F.lit(grammar.START), "target": F.lit(grammar.CLOSED)}
        )
    return _flat_map_rows(resolved, lambda: _expand_merged_path, _ENDPOINTS_SCHEMA)


TurnPattern = tuple[tuple[str, str | None], ...]
Solver = Callable[[TurnPattern, bool, int], list[Transition]]


def _make_solver(costs: EditCosts) -> Solver:
    """Build a solver that finds the best paths from a state through a turn pattern.

    Results are cached because most conversations share a few patterns.
    """
    turn_step = lru_cache(_SOLVER_CACHE_SIZE)(partial(grammar.turn_step, costs=costs))

    @lru_cache(_SOLVER_CACHE_SIZE)
    def solve(pattern: TurnPattern, is_last: bool, source: int) -> list[Transition]:
        return cheapest_ways(
            source,
            [turn_step(*turn) for turn in pattern]
            + [grammar.closing_step(costs)] * is_last,
        )

    return solve


def _get_turn_pattern(segment: dict) -> tuple[TurnPattern, bool]:
    """Return the (role initial, fault) pair of each turn, and whether this is the conversation's last segment."""
    seen, pattern = set(), []
    for turn in segment["turns"]:
        content = turn["role"], turn["text"]
        pattern.append(
            (
                turn["role"][:1],
                grammar.detect_fault(turn["text"], turn["repeats"] or content in seen),
            )
        )
        seen.add(content)
    return tuple(pattern), segment["segment"] == segment["n_segments"] - 1


def _summarize_segment(solve: Solver, segment: dict) -> Iterator[dict]:
    yield _build_summary(segment, partial(solve, *_get_turn_pattern(segment)))


def _merge_summaries(run: dict) -> Iterator[dict]:
    yield _build_summary(
        run,
        partial(cheapest_ways, steps=[_summary_to_step(part) for part in run["parts"]]),
    )


def _build_summary(
    segment: dict, find_paths: Callable[[int], list[Transition]]
) -> dict:
    """List a segment's paths in audit order. The audits are omitted: their order is enough to break ties."""
    paths = [
        (source, path.target, path.cost)
        for source in grammar.OPEN_STATES
        for path in find_paths(source)
    ]
    return {"segment": segment["segment"], "ways": paths}


def _summary_to_step(summary: dict) -> Step:
    """Convert a segment summary to a single step, labelling each path with its list index encoded as a character."""
    step = defaultdict(list)
    for index, path in enumerate(summary["ways"]):
        step[path["source"]].append(
            Transition(path["target"], path["cost"], chr(index))
        )
    return step


def _expand_merged_path(run: dict) -> Iterator[dict]:
    paths = cheapest_ways(run["source"], map(_summary_to_step, run["parts"]))
    encoded_indices = next(
        path.letters for path in paths if path.target == run["target"]
    )
    for part, encoded_index in zip(run["parts"], encoded_indices, strict=True):
        yield part | part["ways"][ord(encoded_index)]


def _repair_segment(solve: Solver, segment: dict) -> Iterator[dict]:
    pattern, is_last = _get_turn_pattern(segment)
    best_path = next(
        path
        for path in solve(pattern, is_last, segment["source"])
        if path.target == segment["target"]
    )
    faults = [fault for _, fault in pattern]
    turns_with_previous = (
        [segment["before"], *segment["turns"]]
        if segment["segment"]
        else segment["turns"]
    )
    turn_numbers = {turn["turn"] for turn in turns_with_previous} - {None}
    yield {
        **segment,
        **{fault: faults.count(fault) for fault in grammar.FAULTS},
        "gaps": (
            min(
                max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers), 2**63 - 1
            )
            if turn_numbers
            else 0
        ),
        "illegal": sum(
            a["role"][:1] + b["role"][:1] not in grammar.VALID_ROLE_PAIRS
            for a, b in pairwise(turns_with_previous)
        ),
        "cost": best_path.cost,
        "audit": best_path.letters,
        "messages": list(
            _apply_edits(best_path.letters, iter(segment["turns"]), segment["source"])
        ),
    }


def _apply_edits(audit: str, turns: Iterator[dict], state: int) -> Iterator[dict]:
    for edit in audit:
        turn = {"text": ""} if edit == "I" else next(turns)
        if edit != "D":
            role = turn["role"] if edit == "K" else grammar.expected_role(state)
            state = grammar.state_after(role)
            yield turn | {"role": role}


def _flat_map_rows(
    df: DataFrame,
    make_mapper: Callable[[], Callable[[dict], Iterator[dict]]],
    output_ddl: str,
) -> DataFrame:
    """Flat-map each row with a function that `make_mapper` creates once per task.

    Each output row has the `key` of its input row, followed by the columns in `output_ddl`.
    """
    schema = StructType([df.schema["key"], *StructType.fromDDL(output_ddl)])
    arrow_schema = to_arrow_schema(schema)

    def process_partition(batches: Batches) -> Batches:
        mapper = make_mapper()
        for batch in batches:
            for offset in range(0, len(batch), _ROWS_PER_BATCH):
                input_rows = batch.slice(offset, _ROWS_PER_BATCH).to_pylist()
                output_rows = [
                    result | {"key": row["key"]}
                    for row in input_rows
                    for result in mapper(row)
                ]
                yield pa.RecordBatch.from_pylist(output_rows, arrow_schema)

    return df.mapInArrow(process_partition, schema)
