"""Repair of chat conversations at the least cost, so that user and assistant take turns.

A conversation is a sequence of letters, one per turn: its role and fault. An edit script
is a walk through the few states of a well-formed conversation, and all cheapest walks over a
piece of a sequence fit in a small matrix. Conversations are much alike, so pairs of letters that
come up often are replaced by rules (Re-Pair). Each rule's matrix is made once, from
those of its two parts, and serves every conversation.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curato.llm.staging import staged

#: Costs of the edits, and of leaving a truncated turn in.
INSERT, RENAME, DELETE, TRUNCATED = 3, 3, 4, 3
_SPACE = " \t\n\x0b\x0c\r"
#: What has been said: nothing, by system, by user, by assistant. A conversation may end at the first and last.
_STATES = range(4)
_START, _ENDS = 0, (0, 3)
_TO_USER, _TO_ASSISTANT = [(0, 2), (1, 2), (3, 2)], [(2, 3)]
_KEPT = {"s": [(0, 1)], "u": _TO_USER, "a": _TO_ASSISTANT, "o": []}

#: A piece of an edit script: a text, or two pieces in a row.
Rope = str | tuple
#: The least cost and its first script by letters, for a walk from the first state to the second.
Matrix = dict[tuple[int, int], tuple[int, Rope]]


def letters(rope: Rope) -> Iterator[str]:
    """The edits of a rope in order."""
    stack = [rope]
    while stack:
        piece = stack.pop()
        if isinstance(piece, str):
            yield from piece
        else:
            stack += reversed(piece)


def _before(a: Rope, b: Rope) -> bool:
    """Whether `a` sorts before `b`. Scripts of equal cost over the same turns never begin with one another."""
    return next((x < y for x, y in zip(letters(a), letters(b)) if x != y), False)


def _keep_best(matrix: Matrix, way: tuple[int, int], cost: int, rope: Rope) -> None:
    known = matrix.get(way)
    if known is None or cost < known[0] or (cost == known[0] and _before(rope, known[1])):
        matrix[way] = (cost, rope)


def joined(a: Matrix, b: Matrix) -> Matrix:
    """The matrix of two pieces in a row: a product with minimum for sum and sum for product."""
    out: Matrix = {}
    for (i, k), (cost, rope) in a.items():
        for j in _STATES:
            if (k, j) in b:
                more, rest = b[k, j]
                _keep_best(out, (i, j), cost + more, (rope, rest) if rope and rest else rope or rest)
    return out


def _inserts() -> Matrix:
    once: Matrix = {(i, i): (0, "") for i in _STATES} | {way: (INSERT, "I") for way in _TO_USER + _TO_ASSISTANT}
    return joined(once, once)  # two are always enough


def turn_matrix(letter: str) -> Matrix:
    """All ways to treat one turn, with any turns inserted before it."""
    edits: Matrix = {(i, i): (DELETE, "D") for i in _STATES}
    if letter != "x":
        more = TRUNCATED if letter.isupper() else 0
        for way in _TO_USER + _TO_ASSISTANT:
            _keep_best(edits, way, RENAME + more, "R")
        for way in _KEPT[letter.lower()]:
            _keep_best(edits, way, more, "K")
    return joined(_inserts(), edits)


class Grammar:
    """Rules that each stand for two letters or earlier rules, with a matrix for every one."""

    def __init__(self) -> None:
        self.rules: list[tuple[str, str]] = []
        self.matrices = {c: turn_matrix(c) for c in "suaoSUAOx"}
        self.closing = _inserts()

    def add(self, pair: str) -> None:
        rule = chr(0x1000 + len(self.rules))
        self.rules.append((pair, rule))
        self.matrices[rule] = joined(self.matrices[pair[0]], self.matrices[pair[1]])

    def compressed(self, sequences: list[str]) -> list[str]:
        text = "\n".join(sequences)
        for pair, rule in self.rules:
            text = text.replace(pair, rule)
        return text.split("\n")

    def cheapest(self, symbols: str) -> tuple[int, str]:
        """Cost and edits of the best repair of a compressed sequence."""
        parts = [self.matrices[c] for c in symbols]
        while len(parts) > 1:
            parts = [joined(*parts[i : i + 2]) if i + 1 < len(parts) else parts[i] for i in range(0, len(parts), 2)]
        whole, best = joined(parts[0], self.closing) if parts else {(0, 0): (0, "")}, {}
        for end in _ENDS:
            if (_START, end) in whole:
                _keep_best(best, (0, 0), *whole[_START, end])
        cost, rope = best[0, 0]
        return cost, "".join(letters(rope))


def learn_grammar(sequences: DataFrame, rules: int = 240, rounds: int = 12) -> Grammar:
    """Rules for the most frequent pairs in a column of distinct `sequence`s.

    Every round counts the pairs that earlier rules left, in one pass over all sequences. It
    takes those that cannot overlap one another, most frequent first. A pair seen once makes
    no rule. Fewer rules only mean more products later, never another result.
    """
    grammar = Grammar()
    for _ in range(rounds):

        def counted(batches: Iterator[pa.RecordBatch], grammar: Grammar = grammar) -> Iterator[pa.RecordBatch]:
            pairs: Counter = Counter()
            for batch in batches:
                for symbols in grammar.compressed(batch.column(0).to_pylist()):
                    pairs.update(map(str.__add__, symbols, symbols[1:]))
            yield pa.RecordBatch.from_arrays([pa.array([*pairs], pa.string()), pa.array([*pairs.values()], pa.int64())], ["pair", "n"])

        pairs = sequences.select("sequence").mapInArrow(counted, "pair string, n long").groupBy("pair").agg(F.sum("n").alias("n"))
        firsts, lasts, known = set(), set(), len(grammar.rules)
        for row in pairs.where("n > 1").orderBy(F.desc("n"), "pair").limit(rules).collect():
            first, last = row["pair"]
            if len(grammar.rules) < rules and first != last and first not in lasts and last not in firsts:
                firsts.add(first)
                lasts.add(last)
                grammar.add(row["pair"])
        if len(grammar.rules) == known:
            break
    return grammar


def conversation_faults(turns: DataFrame) -> DataFrame:
    """A row per conversation of `turns` (conv_id, turn, role, text): counts of faults and the sequence of letters.

    Turns are taken by `turn`, nulls first, and where that is equal by role and text. A null
    role or text counts as one space. A turn is blank without a character other than white
    space, else a duplicate if its role and text came before, else truncated if it does not
    end in `.`, `!` or `?`. `gaps` are numbers missing between the first and last turn, and
    `illegal` are neighbours in whose roles a system, user or assistant is out of place.
    The sequence has a letter per turn, as the list of edits has, and is one value.
    """
    rows = turns.select("conv_id", "turn", *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
    own = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    same = Window.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn"))
    initial = F.substring("role", 1, 1)
    end = F.rtrim("text", F.lit(_SPACE))
    rows = rows.select(
        "conv_id", "turn",
        F.when(initial.isin("s", "u", "a"), initial).otherwise("o").alias("role"),
        F.when(end == "", "blank").when(F.row_number().over(same) > 1, "duplicate")
        .when(~F.right(end, F.lit(1)).isin(".", "!", "?"), "truncated").alias("fault"),
        F.row_number().over(own).alias("at"))
    own = Window.partitionBy("conv_id").orderBy("at")
    letter = F.when(F.col("fault") == "truncated", F.upper("role")).when(F.col("fault").isNotNull(), "x").otherwise(F.col("role"))
    pair = F.concat(F.lag("role").over(own), "role")
    before = F.lag("turn").over(own)
    rows = rows.select("conv_id", "turn", "fault", "at", letter.alias("letter"), (~pair.isin("su", "ua", "au")).alias("illegal"),
                       (F.col("turn").isNotNull() & ~before.eqNullSafe(F.col("turn"))).alias("new_turn"))
    number = lambda condition: F.count_if(condition).alias
    return rows.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_if("new_turn"), F.lit(0)).cast("long").alias("gaps"),
        *[number(F.col("fault") == f)(f) for f in ("blank", "duplicate", "truncated")],
        number(F.col("illegal"))("illegal"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "letter"))), lambda x: x["letter"]), "").alias("sequence"))


def plan_repairs(turns: DataFrame) -> DataFrame:
    """`conversation_faults` with the `cost` of the cheapest repair and its edits, the `audit`.

    A letter of the audit stands for each edit in order: Keep, Rename the role, Delete, or
    Insert a turn without text. Of repairs that cost the same the first by letters is taken.
    Each distinct sequence is repaired once.
    """
    faults = staged(conversation_faults(turns), "faults")
    distinct = staged(faults.select("sequence").distinct(), "sequences")
    grammar = learn_grammar(distinct)

    def repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [grammar.cheapest(s) for s in grammar.compressed(batch.column(0).to_pylist())] if batch.num_rows else []
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([c for c, _ in found], pa.int64()), pa.array([a for _, a in found], pa.string())], ["sequence", "cost", "audit"])

    return faults.join(distinct.mapInArrow(repaired, "sequence string, cost long, audit string"), "sequence").drop("sequence")


def apply_repairs(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The repaired conversations: conv_id, at (from 0), role and text.

    A conversation's rows are in order and in one partition. They are read as a stream behind
    their plan, so a long conversation needs no more memory than a short one.
    """
    rows = turns.select("conv_id", "turn", *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")], F.lit(None).cast("string").alias("audit"))
    heads = plans.select("conv_id", F.lit(None).cast(turns.schema["turn"].dataType).alias("turn"), F.lit("").alias("role"), F.lit("").alias("text"), "audit")
    stream = heads.union(rows).repartition("conv_id").sortWithinPartitions(
        "conv_id", F.asc_nulls_last("audit"), F.asc_nulls_first("turn"), "role", "text")

    def edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        audit, at, end, n, last = "", 0, 0, 0, ""
        for batch in batches:
            out: list[tuple] = []
            for conv, role, text, plan in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text", "audit"))):
                if plan is not None:
                    audit, at, end, n, last = plan, 0, len(plan.rstrip("I")), 0, ""
                    continue
                while True:
                    edit, at = audit[at], at + 1
                    if edit != "D":
                        turned = "assistant" if last == "u" else "user"
                        kept = (role if edit == "K" else turned, "" if edit == "I" else text)
                        out.append((conv, n, *kept))
                        n, last = n + 1, kept[0][0]
                    if at == len(audit) or (edit != "I" and at < end):
                        break
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out) if out else [[]] * 4, types)], ["conv_id", "at", "role", "text"])

    types = [pa.int64(), pa.int64(), pa.string(), pa.string()]
    return stream.select("conv_id", "role", "text", "audit").mapInArrow(edited, "conv_id long, at long, role string, text string")


def repaired_digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's `role:text` lines, from the ordered stream of `apply_repairs`."""

    def digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, digest = None, None
        for batch in batches:
            done = []
            for c, at, role, text in zip(*(column.to_pylist() for column in batch.columns)):
                if at == 0:
                    if digest:
                        done.append((conv, digest.hexdigest()))
                    conv, digest = c, hashlib.sha256()
                digest.update(f"{chr(10) if at else ''}{role}:{text}".encode())
            yield pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], pa.int64()), pa.array([d[1] for d in done], pa.string())], ["conv_id", "sha256"])
        if digest:
            yield pa.RecordBatch.from_arrays([pa.array([conv], pa.int64()), pa.array([digest.hexdigest()])], ["conv_id", "sha256"])

    return repaired.select("conv_id", "at", "role", "text").mapInArrow(digested, "conv_id long, sha256 string")


def conversation_repairs(turns: DataFrame) -> DataFrame:
    """Faults, cost, audit and the digest of the repaired text of every conversation in `turns`."""
    plans = staged(plan_repairs(turns), "repairs")
    digests = repaired_digests(apply_repairs(turns, plans)).withColumnRenamed("conv_id", "own")
    nothing = hashlib.sha256().hexdigest()
    return plans.join(digests, F.col("conv_id").eqNullSafe(F.col("own")), "left").select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", F.coalesce("sha256", F.lit(nothing)).alias("repaired_sha256"))
