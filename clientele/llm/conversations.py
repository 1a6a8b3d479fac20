"""Repairing the role structure of conversations at the least cost.

A well-formed conversation is an optional system turn followed by pairs of a user turn and an assistant
turn. The edits of a repair are K (keep a row), R (give it the role that has to come next), D (delete it)
and I (insert an empty turn of that role). Among the cheapest repairs, the one whose letters come first in
ASCII order is taken.

Rows are sorted by conversation over all tasks, so that a very long conversation is shared by many of them.
Each task sums up the open conversation at its edges as a table of costs from state to state. These small
tables, one per task, are put together on the driver and tell each task how its rows go on behind its edge.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clientele.session import stable

LETTERS = np.array(["D", "I", "K", "R"])  # in ASCII order
INSERT_COST, REROLE_COST, DELETE_COST, TRUNCATED_COST = 2, 2, 3, 1
ROLES = ["system", "user", "assistant"]
# States: nothing yet, after the system turn, after a user turn, after an assistant turn.
NEXT_STATE = np.array([2, 2, 3, 2])
# State after a kept row of class system, user, assistant or other; -1 where it may not stand.
KEPT_STATE = np.array([[1, 2, -1, -1], [-1, 2, -1, -1], [-1, -1, 3, -1], [-1, 2, -1, -1]])
END_COST = np.array([0, 2 * INSERT_COST, INSERT_COST, 0])
FINE, TRUNCATED, DELETED = 0, 1, 2
FAR = 1 << 40
EDGE_TYPES = pa.schema([("part", pa.int32()), ("first", pa.int64()), ("final", pa.int64()), ("whole", pa.bool_()), ("role", pa.int32()), ("cost", pa.list_(pa.int64()))])
# Rows whose paths are ranked at once.
CHUNK_ROWS = 1 << 15


def minimum_sum(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Least costs from state to state over two stretches, from those over each."""
    return np.minimum((a[..., :, :, None] + b[..., None, :, :]).min(-2), FAR)


def edit_tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per kind of row (3 * class + fault), state and letter: cost and next state; and the costs from state to state."""
    cost, target = np.full((12, 4, 4), FAR), np.zeros((12, 4, 4), int)
    for kind in range(12):
        role, fault = divmod(kind, 3)
        for state in range(4):
            cost[kind, state, :2] = DELETE_COST, INSERT_COST
            target[kind, state] = state, NEXT_STATE[state], max(KEPT_STATE[state, role], 0), NEXT_STATE[state]
            if fault != DELETED:
                extra = TRUNCATED_COST * (fault == TRUNCATED)
                cost[kind, state, 2] = extra if KEPT_STATE[state, role] >= 0 else FAR
                cost[kind, state, 3] = REROLE_COST + extra
    insert = np.full((4, 4), FAR)
    insert[range(4), range(4)] = 0
    insert[range(4), NEXT_STATE] = INSERT_COST
    through = np.full((12, 4, 4), FAR)
    for letter in (0, 2, 3):
        kinds, states = np.indices((12, 4))
        np.minimum.at(through, (kinds, states, target[:, :, letter]), cost[:, :, letter])
    return cost, target, minimum_sum(minimum_sum(insert, insert), through)


EDIT_COST, EDIT_TARGET, ROW_COST = edit_tables()


def suffix_costs(kinds: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Costs from state to state from each row to the end of its conversation (or of the rows), in doubled steps."""
    table, rows = ROW_COST[kinds], np.arange(len(kinds))
    ends = np.flatnonzero(np.append(last[:-1], True))
    ends = ends[np.searchsorted(ends, rows)]
    step = 1
    while (joined := np.flatnonzero(rows + step <= ends)).size:
        table[joined] = minimum_sum(table[joined], table[joined + step])
        step *= 2
    return table


def costs_to_go(kinds: np.ndarray, last: np.ndarray, behind: np.ndarray) -> np.ndarray:
    """The least cost from each row and state to the end. ``behind`` holds after the last row, if its conversation goes on."""
    costs = np.zeros((len(kinds), 4), np.int64)
    for at in reversed(range(0, len(kinds), CHUNK_ROWS)):
        part = slice(at, at + CHUNK_ROWS)
        ends_here = np.flip(np.cumsum(np.flip(last[part]))) > 0
        final = np.where(ends_here[:, None], END_COST, behind)
        costs[part] = (suffix_costs(kinds[part], last[part]) + final[:, None, :]).min(-1)
        behind = costs[at]
    return costs


def least_paths(kinds: np.ndarray, last: np.ndarray, costs: np.ndarray, behind: np.ndarray, entry: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """The cheapest edits whose letters come first, for the rows of one chunk.

    Each optimal edit is a node that points to the best edit after it. Nodes are ranked by their next 1, 2,
    4, ... letters, doubling the pointers each time, until all pointers have left their conversation. The
    ranks pick the best edit of each row and state, and the doubled pointers reach all edits of the path.
    Returns per row its letter, the state in which a turn is inserted before it (-1: none; 4: a user and an
    assistant turn) and the state after it, and the state after all rows.
    """
    n = len(kinds)
    after = np.where(last[:, None], END_COST, np.concatenate([costs[1:], behind[None]]))
    ways = EDIT_COST[kinds] + np.take_along_axis(after[:, None, :].repeat(4, 1), EDIT_TARGET[kinds], 2)
    ways[:, :, 1] = INSERT_COST + costs[:, NEXT_STATE]
    row, state, letter = np.nonzero(ways == costs[:, :, None])
    target = EDIT_TARGET[kinds[row], state, letter]
    first = np.searchsorted(4 * row + state, np.arange(4 * n))
    leaves = (letter != 1) & (last[row] | (row == n - 1))
    follower = np.where(leaves, len(row), first[np.minimum(4 * (row + (letter != 1)) + target, 4 * n - 1)])
    rank, jumps = np.append(letter + 1, 0), [np.append(follower, len(row))]
    while (jumps[-1] < len(row)).any():
        rank = np.unique(rank * (rank.max() + 1) + rank[jumps[-1]], return_inverse=True)[1]
        jumps.append(jumps[-1][jumps[-1]])
    order = np.lexsort((rank[:-1], 4 * row + state))
    best = order[first]
    starts = np.flatnonzero(np.append(True, last[:-1]))
    seen = np.zeros(len(row) + 1, bool)
    seen[best[4 * starts + np.where(starts == 0, entry, 0)]] = True
    for jump in jumps:
        seen[jump[seen]] = True
    path = np.flatnonzero(seen[:-1])
    inserted, edits = path[letter[path] == 1], path[letter[path] != 1]
    before = np.full(n, -1)
    before[row[inserted]] = state[inserted]
    before[np.bincount(row[inserted], minlength=n) > 1] = 4
    return letter[edits], before, target[edits], int(target[edits][-1])


def read_rows(batches: Iterator[pa.RecordBatch]) -> tuple[pa.Table | None, np.ndarray, np.ndarray, np.ndarray]:
    """All rows of a task, their kinds, conversation hashes, and which rows are the last of their conversation here."""
    found = [b for b in batches if b.num_rows]
    if not found:
        return None, np.zeros(0, int), np.zeros(0, int), np.zeros(0, bool)
    table = pa.Table.from_batches(found)
    conversation = table.column("conversation").to_numpy()
    return table, table.column("kind").to_numpy().astype(np.int64), conversation, np.append(conversation[1:] != conversation[:-1], True)


def walk(kinds: np.ndarray, last: np.ndarray, behind: np.ndarray, entry: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, int]]:
    """``least_paths`` of all rows, chunk by chunk."""
    costs = costs_to_go(kinds, last, behind)
    for at in range(0, len(kinds), CHUNK_ROWS):
        end = at + CHUNK_ROWS
        found = least_paths(kinds[at:end], last[at:end], costs[at:end], costs[end] if end < len(kinds) else behind, entry)
        entry = 0 if last[at:end][-1] else found[3]
        yield found


@dataclass
class Edge:
    """What a task has to know of its neighbours."""
    goes_on: bool = False  # whether its last conversation does, in the next task
    behind: tuple[int, ...] = tuple(END_COST.tolist())  # least costs by state after its last row
    entry: int = 0  # state before its first row
    role: int = -1  # role class before its first row; -1 if a conversation starts with it


def join_edges(ordered: DataFrame) -> dict[int, Edge]:
    """The edges of all tasks. Only tables of 4 by 4 costs and 4 states per task reach the driver."""
    def sum_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, kinds, conversation, last = read_rows(batches)
        if table:
            size, cost = int(np.flatnonzero(last)[0]) + 1, None
            for at in reversed(range(0, size, CHUNK_ROWS)):
                rows = kinds[at:min(at + CHUNK_ROWS, size)]
                stretch = suffix_costs(rows, np.zeros(len(rows), bool))[0]
                cost = stretch if cost is None else minimum_sum(stretch, cost)
            yield pa.RecordBatch.from_pylist([{
                "part": TaskContext.get().partitionId(), "first": int(conversation[0]), "final": int(conversation[-1]),
                "whole": size == len(kinds), "role": int(kinds[-1]) // 3, "cost": cost.ravel().tolist()}], EDGE_TYPES)

    found = sorted(ordered.select("conversation", "kind").mapInArrow(sum_up, "part int, first bigint, final bigint, whole boolean, role int, cost array<bigint>").collect())
    edges = {r["part"]: Edge() for r in found}
    for a, b in reversed(list(zip(found, found[1:]))):
        if a["final"] == b["first"]:
            behind = edges[b["part"]].behind if b["whole"] else END_COST
            cost = (np.array(b["cost"]).reshape(4, 4) + np.array(behind)).min(-1)
            edges[a["part"]] = Edge(True, tuple(cost.tolist()))
            edges[b["part"]].role = a["role"]
    if not any(e.goes_on for e in edges.values()):
        return edges

    def leave(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, kinds, _, last = read_rows(batches)
        part = TaskContext.get().partitionId()
        if table and edges[part].goes_on:
            last[-1] = False
            states = [list(walk(kinds, last, np.array(edges[part].behind), entry))[-1][3] for entry in range(4)]
            yield pa.RecordBatch.from_pylist([{"part": part, "states": states}], pa.schema([("part", pa.int32()), ("states", pa.list_(pa.int32()))]))

    left = {r["part"]: r["states"] for r in ordered.select("conversation", "kind").mapInArrow(leave, "part int, states array<int>").collect()}
    for a, b in zip(found, found[1:]):
        if edges[a["part"]].goes_on:
            edges[b["part"]].entry = left[a["part"]][edges[a["part"]].entry]
    return edges


def find_edits(ordered: DataFrame) -> DataFrame:
    """``ordered`` with each row's ``place``, its ``edit`` and ``new_role``, and the roles inserted ``before`` and ``after`` it.

    ``illegal`` counts the neighbours, up to this row, whose roles may not follow each other.
    """
    edges = join_edges(ordered)
    roles = T.ArrayType(T.StringType())
    added = {"place": T.LongType(), "edit": T.StringType(), "new_role": T.StringType(), "before": roles, "after": roles, "illegal": T.LongType()}
    schema = T.StructType([*ordered.schema, *(T.StructField(*x) for x in added.items())])
    follows = np.zeros((4, 4), bool)
    follows[[0, 1, 2], [1, 2, 1]] = True
    inserts = {-1: [], 0: ["user"], 1: ["user"], 2: ["assistant"], 3: ["user"], 4: ["user", "assistant"]}
    closing = {0: [], 1: ["user", "assistant"], 2: ["assistant"], 3: []}

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, kinds, _, last = read_rows(batches)
        if not table:
            return
        part, at = TaskContext.get().partitionId(), 0
        edge = edges[part]
        last[-1] = not edge.goes_on
        classes = kinds // 3
        starts = np.append(edge.role < 0, last[:-1])
        illegal = table.column("times").to_numpy() - 1 + (~starts & ~follows[np.append(edge.role, classes[:-1]), classes])
        for letters, before, states, _ in walk(kinds, last, np.array(edge.behind), edge.entry):
            rows = slice(at, at + len(letters))
            columns = [
                pa.array((part << 40) + np.arange(rows.start, rows.stop)), pa.array(LETTERS[letters]),
                pa.array([ROLES[s - 1] if r else None for s, r in zip(states.tolist(), letters == 3)], pa.string()),
                pa.array([inserts[s] for s in before.tolist()], pa.list_(pa.string())),
                pa.array([closing[s] if end else [] for s, end in zip(states.tolist(), last[rows])], pa.list_(pa.string())),
                pa.array(illegal[rows])]
            own = table.slice(at, len(letters)).combine_chunks()
            yield pa.RecordBatch.from_arrays([*(c.combine_chunks() if isinstance(c, pa.ChunkedArray) else c for c in own.columns), *columns], schema.names)
            at = rows.stop

    return ordered.mapInArrow(edit, schema)


def order_rows(df: DataFrame) -> DataFrame:
    """The rows of ``df`` (``id``, ``turn``, ``role``, ``text``) without their texts, in order, with ``kind``, ``fault`` and ``times``.

    Equal rows of one turn become one row for the first of them and one for the rest.
    """
    core = F.rtrim("text", F.lit(" \t\n\x0b\f\r"))
    marks = df.select("id", "turn", "role", "key", F.substring("text", 1, 64).alias("start"), (core == "").alias("blank"), (~F.right(core, F.lit(1)).isin(".", "!", "?")).alias("truncated"))
    marks = marks.groupBy(*marks.columns).agg(F.count("*").alias("n"))
    turn = F.struct(F.col("turn").isNotNull().alias("known"), "turn")
    seen = marks.groupBy("key").agg(F.min(turn).alias("seen"))
    again = ~F.col("seen").eqNullSafe(turn)

    def piece(fault: str | None, times: Column | int) -> Column:
        return F.struct(F.lit(fault).cast("string").alias("fault"), (times if isinstance(times, Column) else F.lit(times)).cast("long").alias("times"))

    own = F.when(F.col("truncated"), piece("truncated", 1)).otherwise(piece(None, 1))
    pieces = (F.when(F.col("blank"), F.array(piece("blank", F.col("n")))).when(again, F.array(piece("duplicate", F.col("n"))))
              .when(F.col("n") > 1, F.array(own, piece("duplicate", F.col("n") - 1))).otherwise(F.array(own)))
    initial = F.substring("role", 1, 1)
    role_class = F.when(initial == "s", 0).when(initial == "u", 1).when(initial == "a", 2).otherwise(3)
    fault_class = F.when(F.col("fault").isNull(), FINE).when(F.col("fault") == "truncated", TRUNCATED).otherwise(DELETED)
    rows = marks.join(seen, "key").select("*", F.posexplode(pieces).alias("copy", "piece")).select("*", "piece.*")
    order = [F.col("id").asc_nulls_first(), F.col("turn").asc_nulls_first(), "role", "start", "key", "copy"]
    return (rows.repartitionByRange(*order).sortWithinPartitions(*order)
            .select("id", F.xxhash64("id").alias("conversation"), "turn", "key", "fault", "times", (3 * role_class + fault_class).cast("int").alias("kind")))


def repair_conversations(df: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """The cheapest edits that make every conversation well-formed, one row per edit.

    Rows stand in the order of ``turn`` (nulls first), those of one turn by role and text. Blank rows and
    those whose role and text stood earlier in the conversation must be deleted; rows without a sentence
    end are truncated, and cost 1 unless deleted. Null roles and texts count as a space, and a null id is a
    conversation like any other. An empty table has no edits; other columns are left out.

    Returns ``conversation``, ``place`` and ``step`` (their order), ``edit`` (K, R, D or I), ``times`` (equal
    rows deleted together), ``turn``, ``fault`` (blank, duplicate, truncated or null), ``illegal`` (neighbours
    before the repair whose roles may not follow each other), and ``role`` and ``text`` after the repair,
    for deleted rows as they were.
    """
    rows = df.select(F.col(conversation).alias("id"), F.col(turn).alias("turn"), F.coalesce(role, F.lit(" ")).alias("role"), F.coalesce(text, F.lit(" ")).alias("text"))
    rows = rows.withColumn("key", F.unhex(F.md5(F.to_json(F.struct("id", "role", "text")))))
    found = find_edits(stable(order_rows(rows)))

    def inserted(roles: str) -> Column:
        return F.transform(roles, lambda r: edit_row(F.lit("I"), r))

    def edit_row(letter: Column, new_role: Column, times: Column = F.lit(1), illegal: Column = F.lit(0), fault: Column = F.lit(None), at: Column = F.lit(None), key: Column = F.lit(None)) -> Column:
        return F.struct(letter.alias("edit"), times.cast("long").alias("times"), at.cast(df.schema[turn].dataType).alias("turn"), fault.cast("string").alias("fault"),
                        illegal.cast("long").alias("illegal"), new_role.alias("new_role"), key.cast("binary").alias("key"))

    own = edit_row(*(F.col(c) for c in ("edit", "new_role", "times", "illegal", "fault", "turn", "key")))
    edits = found.select("id", "place", F.posexplode(F.concat(inserted("before"), F.array(own), inserted("after"))).alias("step", "x")).select("id", "place", "step", "x.*")
    # Equal rows have one key, so each text is joined once.
    texts = rows.groupBy("key").agg(F.first("role").alias("role"), F.first("text").alias("text"))
    return edits.join(texts, "key", "left").select(
        F.col("id").alias("conversation"), "place", "step", "edit", "times", "turn", "fault", "illegal",
        F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))


class Report:
    """The summary of one conversation, from its edits in order."""

    def __init__(self, conversation):
        self.conversation, self.counts, self.cost, self.illegal = conversation, dict.fromkeys(("blank", "duplicate", "truncated"), 0), 0, 0
        self.turns, self.audit, self.digest, self.joint = [], [], hashlib.sha256(), b""

    def add(self, edit: str, times: int, turn: int | None, fault: str | None, illegal: int, role: str, text: str) -> None:
        if turn is not None and (not self.turns or self.turns[1] != turn):
            self.turns = [self.turns[0], turn, self.turns[2] + 1] if self.turns else [turn, turn, 1]
        if fault:
            self.counts[fault] += times
        self.illegal += illegal
        self.audit.append(edit * times)
        self.cost += {"K": 0, "R": REROLE_COST, "D": DELETE_COST * times, "I": INSERT_COST}[edit] + TRUNCATED_COST * (fault == "truncated" and edit != "D")
        if edit != "D":
            self.digest.update(self.joint + f"{role}:{text}".encode())
            self.joint = b"\n"

    def row(self) -> tuple:
        gaps = self.turns[1] - self.turns[0] + 1 - self.turns[2] if self.turns else 0
        return (self.conversation, gaps, *self.counts.values(), self.illegal, self.cost, "".join(self.audit), self.digest.hexdigest())


def summarize_repairs(edits: DataFrame) -> DataFrame:
    """Per conversation of ``repair_conversations``: its faults, the cost and letters of its repair, and a digest.

    ``gaps`` counts the turn numbers missing between the first and the last; ``repaired_sha256`` is that of
    the repaired ``role:text`` lines. Texts are read as a stream, so a conversation of any length fits.
    """
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    schema = T.StructType([edits.schema["conversation"], *(T.StructField(c, T.LongType()) for c in counts), T.StructField("audit", T.StringType()), T.StructField("repaired_sha256", T.StringType())])

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        report, id_type = None, None

        def batch(done: list[tuple]) -> pa.RecordBatch:
            columns = list(zip(*done))
            return pa.RecordBatch.from_arrays([pa.array(columns[0], id_type), *(pa.array(c, pa.int64()) for c in columns[1:7]), *(pa.array(c, pa.string()) for c in columns[7:])], schema.names)

        for rows in batches:
            done, id_type = [], rows.column(0).type
            for conversation, *edit in zip(*(c.to_pylist() for c in rows.columns)):
                if report is None or report.conversation != conversation:
                    done += [report.row()] if report else []
                    report = Report(conversation)
                report.add(*edit)
            if done:
                yield batch(done)
        if report:
            yield batch([report.row()])

    dealt = edits.repartition("conversation").sortWithinPartitions("conversation", "place", "step")
    return dealt.select("conversation", "edit", "times", "turn", "fault", "illegal", "role", "text").mapInArrow(summarize, schema)
