"""Cheapest repair of conversations whose turns are faulty or out of order.

A conversation should start with at most one system turn, followed by pairs of a
user and an assistant turn.  Each turn is kept, deleted or given another role,
and empty turns may be inserted.  A turn's role and fault decide what it costs
to get from one place in that order to another, so each turn is a small min-plus
matrix, and a conversation is the product of its turns' matrices.

Conversations are much alike.  Pairs of neighbouring symbols that are frequent
in many of them become rules (Re-Pair), each rule's matrix is computed once from
those of its two parts, and all conversations of a task share it.  Beside each
cost stands the audit of the edits as a rope: a pair of ropes, spelled out only
for the final result.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from tickweave.llm.common import BLANKS, stage

#: Places in the order of turns: the start, and after a system, user or assistant turn.
START, SYSTEM, USER, ASSISTANT = PLACES = range(4)
#: Where a turn of a role leads from each place where it may stand.
LEGAL = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
#: Inserted turns that lead from one place to another.
INSERTED = {(p, p): 0 for p in PLACES} | {(START, USER): 1, (START, ASSISTANT): 2, (SYSTEM, USER): 1, (SYSTEM, ASSISTANT): 2, (USER, ASSISTANT): 1, (ASSISTANT, USER): 1}
INSERT, REROLE, DELETE, TRUNCATED = 2, 2, 3, 1  # costs
#: A turn that must go; turns that may stay are the initial of their role, in capitals if truncated.
LOST, OTHER = "x", "o"
SYMBOLS = LOST + "suao" + "SUAO"
#: Rules of a batch of conversations, and the turns of a batch.
MOST_RULES, BATCH_TURNS = 512, 1 << 18

Rope = str | tuple  # letters K, R, D and I, or two ropes
Matrix = dict[tuple[int, int], tuple[int, Rope]]


def letters(rope: Rope) -> Iterator[str]:
    """The letters of a rope, strand by strand."""
    waiting = [rope]
    while waiting:
        part = waiting.pop()
        if isinstance(part, str):
            yield from part
        else:
            waiting += (part[1], part[0])


def before(a: Rope, b: Rope) -> bool:
    """Whether the letters of `a` come before those of `b`.

    Ends at the first difference.  The same edits lead to the same place, so
    repairs that part ways differ within the turns they cover.
    """
    ours, theirs = letters(a), letters(b)
    for x in ours:
        y = next(theirs, "")
        if x != y:
            return x < y
    return next(theirs, None) is not None


def add(to: dict, key, cost: int, rope: Rope) -> None:
    """Keep the cheaper repair; of equal ones, the one whose audit comes first."""
    if key not in to or cost < to[key][0] or (cost == to[key][0] and before(rope, to[key][1])):
        to[key] = cost, rope


def turn_matrix(symbol: str) -> Matrix:
    """What one turn may cost between two places, turns inserted before it included."""
    out: Matrix = {}
    extra = TRUNCATED * symbol.isupper()
    for (start, at), n in INSERTED.items():
        add(out, (start, at), n * INSERT + DELETE, "I" * n + "D")
        if symbol != LOST:
            for role, moves in LEGAL.items():
                if at in moves and role == symbol.lower():
                    add(out, (start, moves[at]), n * INSERT + extra, "I" * n + "K")
                elif at in moves and role != "s":
                    add(out, (start, moves[at]), n * INSERT + REROLE + extra, "I" * n + "R")
    return out


def product(a: Matrix, b: Matrix) -> Matrix:
    """The matrix of two neighbours."""
    out: Matrix = {}
    for (start, middle), (cost, rope) in a.items():
        for end in PLACES:
            if (middle, end) in b:
                more, rest = b[middle, end]
                add(out, (start, end), cost + more, (rope, rest))
    return out


def re_pair(line: np.ndarray, first: int, most: int = MOST_RULES) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """Replace the most frequent pair of neighbours by a new symbol, again and again.

    Symbols are numbers below `first`; 0 separates conversations and is never
    paired.  Ends when no pair occurs twice, or after `most` rules.
    """
    rules: list[tuple[int, int]] = []
    while len(rules) < most and len(line) > 1:
        base = first + len(rules)
        pairs = line[:-1] * base + line[1:]
        counts = np.bincount(pairs, minlength=base * base).reshape(base, base)
        counts[0] = 0
        counts[:, 0] = 0
        a, b = divmod(int(counts.argmax()), base)
        if counts[a, b] < 2:
            break
        at = np.flatnonzero(pairs == a * base + b)
        if a == b:  # of overlapping pairs, every other one
            run = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) > 1, np.arange(len(at)), 0))
            at = at[(np.arange(len(at)) - run) % 2 == 0]
        line[at] = base
        line = np.delete(line, at + 1)
        rules.append((a, b))
    return line, rules


class Repairs:
    """Cheapest repairs of sequences of symbols, with the matrices that they share."""

    def __init__(self):
        self.single = [{}, *map(turn_matrix, SYMBOLS)]  # by symbol number, from 1
        self.closing = {end: (n * INSERT, "I" * n) for (end, to), n in INSERTED.items() if (to == ASSISTANT and end in (SYSTEM, USER)) or end == to in (START, ASSISTANT)}

    def audits(self, sequences: Iterable[str]) -> dict[str, tuple[int, str]]:
        """Cost and audit of each different sequence."""
        known = sorted(set(sequences))
        line = np.frombuffer("".join("\0" + s for s in known).encode(), np.uint8)
        number = np.zeros(256, np.int64)
        number[list(SYMBOLS.encode())] = np.arange(1, len(SYMBOLS) + 1)
        line, rules = re_pair(number[line], len(self.single))
        matrices = list(self.single)
        for a, b in rules:
            matrices.append(product(matrices[a], matrices[b]))
        parts = np.split(line, np.flatnonzero(line == 0))[1:]
        return {s: self.total([matrices[i] for i in part[1:].tolist()]) for s, part in zip(known, parts)}

    def total(self, matrices: list[Matrix]) -> tuple[int, str]:
        """Cost and audit from the start to an allowed end, evaluated from the last turn to the first."""
        rest = self.closing
        for matrix in reversed(matrices):
            longer: dict = {}
            for (start, end), (cost, rope) in matrix.items():
                if end in rest:
                    add(longer, start, cost + rest[end][0], (rope, rest[end][1]))
            rest = longer
        cost, rope = rest[START]
        return cost, "".join(letters(rope))


def mark_turns(turns: DataFrame) -> DataFrame:
    """Each turn with its `place` in the conversation, its first `fault` and its `symbol`.

    Turns are ordered by turn (nulls first), role and text; null roles and
    texts count as one blank.  Faults, in this order: blank (no visible
    character), duplicate (role and text seen earlier), truncated (the last
    visible character is none of ``.!?``).  `jump` marks a role that may not
    follow the one before, `new_turn` the first row of a turn number.  Rows
    without conv_id form a conversation of their own.  The result is written to
    the shared folder, as several steps read it.
    """
    whole = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    initial = F.substring("role", 1, 1)
    placed = turns.select("conv_id", "turn", *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")]).withColumns(
        {
            "place": F.row_number().over(whole).cast("long"),
            "jump": F.coalesce(~F.concat(F.lag(initial).over(whole), initial).isin("su", "ua", "au"), F.lit(False)),
            "new_turn": F.coalesce(F.col("turn") != F.lag("turn").over(whole), F.col("turn").isNotNull()),
        }
    )
    copy = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("place"))
    seen = F.rtrim(F.col("text"), F.lit(BLANKS))
    fault = F.when(seen == "", "blank").when(copy > 1, "duplicate").when(~F.right(seen, F.lit(1)).isin(*".!?"), "truncated")
    role = F.when(initial.isin(*LEGAL), initial).otherwise(OTHER)
    symbol = F.when(F.col("fault").isin("blank", "duplicate"), LOST).when(F.col("fault") == "truncated", F.upper(role)).otherwise(role)
    return stage(placed.withColumn("fault", fault).withColumn("symbol", symbol))


def count_faults(marked: DataFrame) -> DataFrame:
    """Per conversation: missing turn numbers, faults of each kind and roles out of order."""
    span = F.max("turn") - F.min("turn") + 1 - F.count_if("new_turn")
    kinds = [F.count_if(F.coalesce(F.col("fault") == k, F.lit(False))).alias(k) for k in ("blank", "duplicate", "truncated")]
    return marked.groupBy("conv_id").agg(F.coalesce(span, F.lit(0)).cast("long").alias("gaps"), *kinds, F.count_if("jump").alias("illegal"))


def in_order(turns: DataFrame) -> DataFrame:
    """Every conversation in one partition, its turns behind each other."""
    return turns.repartition("conv_id").sortWithinPartitions("conv_id", "place")


def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def table_of(rows: Iterable[tuple], schema: pa.Schema, size: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Batches of rows, each with about `size` characters of its last column."""
    waiting, length = [], 0
    for row in rows:
        waiting.append(row)
        length += len(row[-1]) + 64
        if length >= size:
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in waiting], schema)
            waiting, length = [], 0
    yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in waiting], schema)


def plan_repairs(marked: DataFrame) -> DataFrame:
    """The `cost` of each conversation's cheapest repair, and its `audit`.

    The audit has a letter for each edit in order: K(eep), R(erole), D(elete)
    and I(nsert); of equally cheap repairs the one whose audit comes first in
    the alphabet is taken.  A task holds one symbol for each turn of a batch of
    conversations, never their texts.
    """
    kind = marked.select("conv_id").schema["conv_id"]
    schema = StructType([kind]).add("cost", "long").add("audit", "string")

    def plans(rows: Iterator[tuple]) -> Iterator[tuple]:
        repairs, batch, length = Repairs(), [], 0

        def finished() -> Iterator[tuple]:
            found = repairs.audits(s for _, s in batch)
            return ((conversation, *found[s]) for conversation, s in batch)

        for conversation, turns in groupby(rows, key=lambda row: row[0]):
            batch.append((conversation, "".join(symbol for _, _, symbol in turns)))
            length += len(batch[-1][1])
            if length >= BATCH_TURNS:
                yield from finished()
                batch, length = [], 0
        yield from finished()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return table_of(plans(rows_of(batches)), to_arrow_schema(schema))

    return in_order(marked.select("conv_id", "place", "symbol")).mapInArrow(run, schema)


def apply_repairs(marked: DataFrame, plans: DataFrame) -> DataFrame:
    """The repaired turns: conv_id, place, role and text, each conversation in order.

    Each audit is sorted before its conversation's turns, which then pass by one
    by one, so a task never holds a whole conversation's texts.
    """
    schema = StructType([StructField("conv_id", marked.schema["conv_id"].dataType)]).add("place", "long").add("role", "string").add("text", "string")

    def repaired(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conversation, turns in groupby(rows, key=lambda row: row[0]):
            edits, at, place = iter(next(turns)[3]), START, 0
            for _, _, role, text in chain(turns, [(None, None, "", "")]):  # turns may be inserted after the last
                for edit in edits:
                    if edit == "D":
                        break
                    name = role if edit == "K" else "assistant" if at == USER else "user"
                    at, place = LEGAL[name[0]][at], place + 1
                    yield conversation, place, name, "" if edit == "I" else text
                    if edit != "I":
                        break

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return table_of(repaired(rows_of(batches)), to_arrow_schema(schema))

    audits = plans.select("conv_id", F.lit(0).cast("long").alias("place"), F.lit("").alias("role"), F.col("audit").alias("text"))
    return in_order(audits.union(marked.select("conv_id", "place", "role", "text"))).mapInArrow(run, schema)


def digest_turns(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's lines ``role:text``, of turns as `apply_repairs` leaves them.

    A conversation without turns has no row.
    """
    schema = StructType([repaired.schema["conv_id"]]).add("digest", "string")

    def digests(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conversation, turns in groupby(rows, key=lambda row: row[0]):
            digest = sha256()
            for _, place, role, text in turns:
                digest.update(f"{chr(10) * (place > 1)}{role}:{text}".encode())
            yield conversation, digest.hexdigest()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return table_of(digests(rows_of(batches)), to_arrow_schema(schema))

    return repaired.mapInArrow(run, schema)


def repair_report(turns: DataFrame) -> DataFrame:
    """Faults, cost and audit of each conversation's repair, and a digest of the repaired turns.

    `turns` has the columns conv_id, turn, role and text; further ones are
    ignored.  Turns that occur twice are duplicates.  A conversation that loses
    all its turns has the digest of an empty text; an empty table gives an
    empty table.
    """
    marked = mark_turns(turns)
    plans = stage(plan_repairs(marked))
    report = count_faults(marked)
    for more in (plans, digest_turns(apply_repairs(marked, plans))):
        more = more.withColumnRenamed("conv_id", "__conversation")
        report = report.join(more, F.col("conv_id").eqNullSafe(F.col("__conversation")), "left").drop("__conversation")
    return report.withColumn("digest", F.coalesce("digest", F.sha2(F.lit("").cast("binary"), 256)))
