"""Repair of conversations whose turns are blank, repeated, cut off or out of order.

The cheapest edits that give a conversation the shape ``system? (user assistant)*`` are a shortest path through
its rows: after each row one of four things was said last (nothing, a system, a user or an assistant turn). Working from the
end, a vector of four costs tells how much the rest takes from either state; walking forward along these costs gives the edits.

A long conversation is cut into chunks that are solved at once. Each starts from the costs that hold at the end
of a conversation. Where the next chunk in fact begins with others, the chunk runs again, until all
vectors agree but for a constant, which does not change any decision. Such vectors forget where they started within a few rows, so one
more pass is nearly always enough. The states between chunks settle in the same way, from front to back.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType

from riskflow.functions.ordering import global_rank
from riskflow.functions.stages import store

#: Rows of a conversation that are solved in one go.
CHUNK_ROWS = 4096
REROLE, DELETE, INSERT, CUT_OFF = 2, 3, 2, 1
_WHITE_SPACE = " \t\n\v\f\r"
#: What was said last: nothing, then a system, user or assistant turn.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
#: The user or assistant turn that may follow each of them.
_NEXT = (_USER, _USER, _ASSISTANT, _USER)
#: Costs at the end of a conversation: nothing is missing, or a whole exchange, or an answer.
_END = (0, 2 * INSERT, INSERT, 0)


def _options(after: tuple[int, ...], code: str, state: int) -> list[tuple[int, str, int]]:
    """Cost to the end, initial and next state of everything that can be done with a row.

    ``code`` is the initial of its role (``o`` for others), as a capital where the text is cut off, or ``x`` where the row must go.
    """
    found = [(DELETE + after[state], "D", state)]
    if code != "x":
        extra, said = CUT_OFF * code.isupper(), {"s": _SYSTEM, "u": _USER, "a": _ASSISTANT}.get(code.lower())
        if said == _NEXT[state] or said == _SYSTEM and state == _START:
            found.append((extra + after[said], "K", said))
        found.append((REROLE + extra + after[_NEXT[state]], "R", _NEXT[state]))
    return found


def _costs(after: tuple[int, ...], code: str) -> list[int]:
    """Costs from each state before a row. Two inserted turns lead back to the same state, so more than two never help."""
    costs = [min(_options(after, code, state))[0] for state in range(4)]
    for _ in range(2):
        costs = [min(cost, INSERT + costs[_NEXT[state]]) for state, cost in enumerate(costs)]
    return costs


@cache
def _before(after: tuple[int, ...], code: str) -> tuple[int, ...]:
    """The costs before a row, less the smallest of them: few such vectors exist."""
    costs = _costs(after, code)
    return tuple(cost - min(costs) for cost in costs)


@cache
def _edits(after: tuple[int, ...], code: str, state: int) -> tuple[str, int]:
    """The cheapest edits at one row, of equal ones the first in the alphabet, and the state that they lead to.

    Each edit is its initial and that of what was said last after it (``-`` for nothing).
    """
    costs, done, edit = _costs(after, code), "", ""
    while edit not in ("D", "K", "R"):
        options = [*_options(after, code, state), (INSERT + costs[_NEXT[state]], "I", _NEXT[state])]
        edit, state = min((name, to) for cost, name, to in options if cost == costs[state])
        done += edit + "-sua"[state]
    return done, state


def _vectors(codes: str, after: tuple[int, ...]) -> list[tuple[int, ...]]:
    """Costs before each row of a chunk, and after the last."""
    found = [after]
    for code in reversed(codes):
        found.append(_before(found[-1], code))
    return found[::-1]


def _walk(codes: str, after: tuple[int, ...], state: int) -> tuple[list[str], int]:
    """Edits of each row of a chunk that starts in ``state``, and the state behind it."""
    found = []
    for code, costs in zip(codes, _vectors(codes, after)[1:], strict=True):
        edits, state = _edits(costs, code, state)
        found.append(edits)
    return found, state


@F.pandas_udf(ArrayType(IntegerType()))
def _costs_before(codes: pd.Series, after: pd.Series) -> pd.Series:
    return pd.Series([_vectors(c, tuple(int(v) for v in a))[0] for c, a in zip(codes, after, strict=True)])


@F.pandas_udf(IntegerType())
def _state_behind(codes: pd.Series, after: pd.Series, state: pd.Series) -> pd.Series:
    return pd.Series([_walk(c, tuple(int(v) for v in a), s)[1] for c, a, s in zip(codes, after, state, strict=True)])


@F.pandas_udf(ArrayType(StringType()))
def _edits_of_rows(codes: pd.Series, after: pd.Series, state: pd.Series, last: pd.Series) -> pd.Series:
    found = []
    for c, a, s, end in zip(codes, after, state, last, strict=True):
        edits, s = _walk(c, tuple(int(v) for v in a), s)
        while end and _END[s]:
            s = _NEXT[s]
            edits[-1] += "I" + "-sua"[s]
        found.append(edits)
    return pd.Series(found)


def _settled(chunks: DataFrame, given: str, guess: Column, result: Column, step: int) -> DataFrame:
    """``chunks`` with a column ``given`` that equals the ``result`` of the chunk ``step`` places on.

    All chunks run from ``guess`` first; those whose neighbour turns out to give something else run again.
    """
    run = store(chunks.withColumn(given, guess).withColumn("result", result), "chunks")
    while True:
        neighbours = run.select(F.col("conv_id").alias("conv"), (F.col("chunk") - step).alias("at"), F.col("result").alias("wanted"))
        differing = run.select("conv_id", "chunk", given).join(
            neighbours, F.col("conv_id").eqNullSafe(F.col("conv")) & (F.col("chunk") == F.col("at"))) \
            .where(F.col("wanted") != F.col(given)).select("conv", "at", "wanted")
        differing = store(differing, "differing")
        if differing.isEmpty():
            return run.drop("result")
        joined = run.join(differing, F.col("conv_id").eqNullSafe(F.col("conv")) & (F.col("chunk") == F.col("at")), "left")
        again = joined.where("at is not null").withColumn(given, F.col("wanted")).withColumn("result", result)
        run = store(joined.where("at is null").select(run.columns).unionByName(again.select(run.columns)), "chunks")


def repair_conversations(rows: DataFrame) -> DataFrame:
    """The cheapest edits that make every conversation of ``rows`` (``conv_id``, ``turn``, ``role``, ``text``) well formed.

    A well-formed conversation is empty, or has at most one system turn, at its start, and then pairs of a user and an assistant turn;
    the initial of a role decides. Rows are taken by turn, nulls first; equal turns by role, then by text (its first 100 characters,
    then its hash). A row's first fault counts: ``blank`` (only white space), ``duplicate`` (role and text seen earlier in the conversation) or
    ``truncated`` (does not end in ``.``, ``!`` or ``?``). Keeping a row costs nothing, giving it the role user or assistant 2,
    deleting it 3 (blank rows and duplicates must go), inserting an empty turn 2, and a truncated row that stays 1. Of equally cheap repairs the one whose initials
    (delete, insert, keep, rerole) come first in the alphabet is taken.

    Returns a row per edit: ``conv_id``, ``place`` (of the row in its conversation, from 1; an inserted turn has that of the row beside it),
    ``step`` (order of the edits at one place), ``turn``, ``old_role``, ``fault`` (all three null for inserted turns; no fault is null), ``edit``, ``role`` and ``text`` (after the edit),
    ``cost``. Null roles and texts count as one blank; rows without conv_id form one conversation. Other columns are not read, and an empty table gives an
    empty table.
    """
    placed = global_rank(
        rows.select("conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
        .withColumns({"beginning": F.left("text", F.lit(100)), "same": F.xxhash64("role", "text")}),
        ["turn", "role", "beginning", "same"], "place", partition_by=["conv_id"])
    first = placed.groupBy("conv_id", "same").agg(F.min("place").alias("first"), F.count("*").alias("n")).where("n > 1") \
        .select(F.col("conv_id").alias("conv"), F.col("same").alias("seen"), "first")
    spoken = F.rtrim("text", F.lit(_WHITE_SPACE))
    fault = F.when(spoken == "", "blank").when(F.col("place") > F.col("first"), "duplicate") \
        .when(~F.right(spoken, F.lit(1)).isin(".", "!", "?"), "truncated")
    judged = store(placed.join(first, F.col("conv_id").eqNullSafe(F.col("conv")) & (F.col("same") == F.col("seen")), "left")
                   .select("conv_id", "place", "turn", "role", "text", fault.alias("fault")), "turns")

    initial = F.left("role", F.lit(1))
    code = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    code = F.when(F.col("fault") == "truncated", F.upper(code)).when(F.col("fault").isNotNull(), "x").otherwise(code)
    chunk = F.floor((F.col("place") - 1) / CHUNK_ROWS)
    chunks = judged.groupBy("conv_id", chunk.alias("chunk")).agg(F.array_sort(F.collect_list(F.struct("place", code.alias("code")))).alias("rows")) \
        .select("conv_id", "chunk", F.array_join("rows.code", "").alias("codes"))
    end = F.array(*map(F.lit, _END))
    chunks = _settled(chunks, "after", end, _costs_before("codes", "after"), 1)
    state = F.when(F.col("chunk") == 0, _START).otherwise(_ASSISTANT)
    chunks = _settled(chunks, "state", state, _state_behind("codes", "after", "state"), -1)
    lengths = chunks.groupBy("conv_id").agg(F.max("chunk").alias("last")).withColumnRenamed("conv_id", "conv")
    edits = chunks.join(lengths, F.col("conv_id").eqNullSafe(F.col("conv"))) \
        .select("conv", "chunk", F.posexplode(_edits_of_rows("codes", "after", "state", F.col("chunk") == F.col("last"))).alias("row", "edits")) \
        .select("conv", (F.col("chunk") * CHUNK_ROWS + F.col("row") + 1).alias("at"), F.regexp_extract_all("edits", F.lit(".."), F.lit(0)).alias("edits"))

    edit, said = F.left("done", F.lit(1)), F.right("done", F.lit(1))
    own = edit != "I"
    role = F.when(edit.isin("K", "D"), F.col("role")).when(said == "u", "user").otherwise("assistant")
    cost = F.when(edit == "I", INSERT).when(edit == "D", DELETE).otherwise(
        F.when(edit == "R", REROLE).otherwise(0) + F.when(F.col("fault") == "truncated", CUT_OFF).otherwise(0))
    names = F.create_map(*[F.lit(x) for pair in (("K", "keep"), ("R", "rerole"), ("D", "delete"), ("I", "insert")) for x in pair])
    return judged.join(edits, F.col("conv_id").eqNullSafe(F.col("conv")) & (F.col("place") == F.col("at"))) \
        .select("conv_id", "place", "turn", "role", "text", "fault", F.posexplode("edits").alias("step", "done")) \
        .select("conv_id", "place", "step", F.when(own, F.col("turn")).alias("turn"), F.when(own, F.col("role")).alias("old_role"),
                F.when(own, F.col("fault")).alias("fault"), names[edit].alias("edit"), role.alias("role"),
                F.when(own, F.col("text")).otherwise("").alias("text"), cost.cast("long").alias("cost"))


def repair_report(edits: DataFrame) -> DataFrame:
    """One row per conversation of ``edits``, as ``repair_conversations`` returns them.

    ``gaps`` (turn numbers missing between the smallest and the largest), ``blank``, ``duplicate`` and ``truncated`` rows, ``illegal`` (neighbours whose roles may not follow each other
    before the repair), ``cost``, ``audit`` (initials of the edits in order) and ``repaired_sha256`` (of ``role:text`` of the repaired turns, joined by line feeds).
    Rows stream through in order: a task holds one batch and the initials of one conversation, whatever its length.
    """
    columns = ["conv_id", "turn", "old_role", "fault", "edit", "role", "text", "cost"]
    fields = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]
    id_type = edits.schema["conv_id"].dataType.simpleString()

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, done, schema = None, [], None
        for batch in batches:
            schema = pa.schema([("conv_id", batch.schema.field("conv_id").type), *[(f, pa.int64()) for f in fields[1:7]],
                                ("audit", pa.string()), ("repaired_sha256", pa.string())])
            for conv, *row in zip(*(batch[c].to_pylist() for c in columns), strict=True):
                if current is None or current.conv_id != conv:
                    if current is not None:
                        done.append(current.row())
                    current = _Report(conv)
                current.add(*row)
            yield pa.RecordBatch.from_pylist(done, schema)
            done = []
        if current is not None:
            yield pa.RecordBatch.from_pylist([current.row()], schema)

    return edits.repartition("conv_id").sortWithinPartitions("conv_id", "place", "step").select(columns).mapInArrow(
        summarise, f"conv_id {id_type}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
                   "repaired_sha256 string")


class _Report:
    """Running figures of one conversation."""

    def __init__(self, conv_id: object):
        self.conv_id = conv_id
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.first = self.turn = self.said = None
        self.turns = self.illegal = self.cost = 0
        self.audit: list[str] = []
        self.digest, self.separator = hashlib.sha256(), b""

    def add(self, turn: int | None, old_role: str | None, fault: str | None, edit: str, role: str, text: str, cost: int) -> None:
        if edit != "insert":
            if turn is not None and turn != self.turn:
                self.first, self.turn, self.turns = turn if self.first is None else self.first, turn, self.turns + 1
            self.illegal += self.said is not None and self.said + old_role[:1] not in ("su", "ua", "au")
            self.said = old_role[:1]
        if fault:
            self.faults[fault] += 1
        self.cost += cost
        self.audit.append(edit[0].upper())
        if edit != "delete":
            self.digest.update(self.separator + f"{role}:{text}".encode())
            self.separator = b"\n"

    def row(self) -> dict:
        gaps = self.turn - self.first + 1 - self.turns if self.turns else 0
        return {"conv_id": self.conv_id, "gaps": gaps, **self.faults, "illegal": self.illegal, "cost": self.cost,
                "audit": "".join(self.audit), "repaired_sha256": self.digest.hexdigest()}
