"""Repair of conversations by weighted interval parsing.

A well-formed conversation is empty, or an optional system turn followed by pairs of a user
and an assistant turn. Every turn is kept, given the role that is due, or deleted, and empty
turns are inserted, at the least total cost.

The repair grammar is in Chomsky normal form. A nonterminal says what a span of turns becomes:
nothing, or turns whose first and last role it names. A rule joins two neighboring spans if
the last role of one may precede the first of the other. A cell holds the cheapest edits for
each nonterminal, ties to the edits that come first as text; inserted turns are added to a
cell until it no longer improves. As the nonterminals say all that neighbors need to know,
every split of a span gives the same cell, so each span is split once, in the middle, and
cells are combined bottom-up by doubling span lengths.

Turns are parsed from one letter each. No task holds the texts of a conversation, only its
letters and digests: texts pass by in order, once to find faults and once to be repaired.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from connscope.llm.text import batches_of, rows_of, staged

REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1
ROLES = {"u": "user", "a": "assistant"}
FOLLOWS = {"su", "ua", "au"}
WHITE = " \t\n\x0b\f\r"

# What a span may become: nothing, or its first and last role.
SPANS = ("", "ss", "su", "sa", "uu", "ua", "au", "aa")
WHOLE = ("", "ua", "sa")

Cell = tuple[tuple[int, str] | None, ...]


def _joined(left: str, right: str) -> str | None:
    if not left or not right:
        return left or right
    return left[0] + right[1] if left[1] + right[0] in FOLLOWS else None


RULES = [(i, j, SPANS.index(k)) for i, a in enumerate(SPANS) for j, b in enumerate(SPANS) if (k := _joined(a, b)) is not None]


def combined(left: Cell, right: Cell, least: Cell = (None,) * len(SPANS)) -> Cell:
    """The cheapest edits of two neighboring spans together, or those in ``least`` if cheaper."""
    best = list(least)
    for i, j, k in RULES:
        a, b = left[i], right[j]
        if a and b and (best[k] is None or a[0] + b[0] <= best[k][0]):
            found = (a[0] + b[0], a[1] + b[1])
            if best[k] is None or found < best[k]:
                best[k] = found
    return tuple(best)


def _cell(edits: dict[str, tuple[int, str]]) -> Cell:
    return tuple(edits.get(s) for s in SPANS)


INSERTED = _cell({"uu": (INSERT, "I"), "aa": (INSERT, "I")})


@lru_cache(maxsize=None)
def turn_cell(letter: str) -> Cell:
    """One turn with any insertions around it. The letter is the role's initial (``x``: none of
    the known roles), upper case if the text is truncated, or ``-`` if the turn must go."""
    edits = {"": (DELETE, "D")}
    if letter != "-":
        more = TRUNCATED if letter.isupper() else 0
        edits |= {"uu": (REROLE + more, "R"), "aa": (REROLE + more, "R")}
        if letter.lower() in "sua":
            edits[letter.lower() * 2] = (more, "K")
    cell, before = _cell(edits), None
    while cell != before:
        before, cell = cell, combined(INSERTED, cell, cell)
        cell = combined(cell, INSERTED, cell)
    return cell


@lru_cache(maxsize=50_000)
def _short(letters: str) -> tuple[int, str]:
    return parse(letters)


def parse(letters: str) -> tuple[int, str]:
    """Cost and edits (K keep, R rerole, D delete, I insert) of the cheapest repair."""
    cells = [turn_cell(x) for x in letters]
    while len(cells) > 1:
        odd = cells[len(cells) & ~1 :]
        cells = [combined(a, b) for a, b in zip(cells[::2], cells[1::2], strict=False)] + odd
    return min(cells[0][SPANS.index(s)] for s in WHOLE if cells[0][SPANS.index(s)]) if cells else (0, "")


def repaired(edits: str, turns: Iterator[tuple[str, str]]) -> Iterator[tuple[str, str]]:
    """Role and text of each turn that the edits leave or insert."""
    last = "a"
    for edit in edits:
        role, text = ("", "") if edit == "I" else next(turns)
        if edit == "D":
            continue
        if edit != "K":
            role = ROLES["a" if last == "u" else "u"]
        last = role[0]
        yield role, text


def _turns(conversations: DataFrame) -> DataFrame:
    """The columns in use; a missing role or text counts as one space."""
    text = [F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text")]
    return conversations.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), *text)


PLAN = pa.schema([(c, pa.int64()) for c in ("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost")] + [("audit", pa.string())])
PLAN_TYPES = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def repair_plans(conversations: DataFrame) -> DataFrame:
    """Per conversation its faults, and cost and edits (audit) of the cheapest repair.

    Turns stand in the order of their number, missing numbers first, then of role and text.
    A turn counts for its first fault only: ``blank`` has no text, ``duplicate`` repeats role
    and text of an earlier turn, ``truncated`` doesn't end a sentence. ``gaps`` are missing
    turn numbers, ``illegal`` are neighbors whose roles may not follow each other. Turns
    without conversation id form one conversation. An empty table gives no rows.
    """

    def plan(conv_id: int | None, turns: Iterator[tuple]) -> tuple:
        numbers, seen, letters, faults = [0, None, None], set(), [], {"blank": 0, "duplicate": 0, "truncated": 0}
        illegal, before = 0, None
        for _, turn, initial, tail, digest in turns:
            if turn is not None and turn != numbers[2]:
                numbers = [numbers[0] + 1, turn if numbers[1] is None else numbers[1], turn]
            fault = "blank" if not tail else "duplicate" if digest in seen else "truncated" if tail not in ".!?" else None
            if fault:
                faults[fault] += 1
            seen.add(digest)
            illegal += before is not None and before + initial not in FOLLOWS
            before, letter = initial, initial if initial and initial in "sua" else "x"
            letters.append("-" if fault in ("blank", "duplicate") else letter.upper() if fault else letter)
        gaps = numbers[2] - numbers[1] + 1 - numbers[0] if numbers[0] else 0
        return conv_id, gaps, *faults.values(), illegal, *(parse if len(letters) > 64 else _short)("".join(letters))

    def plans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from batches_of((plan(k, turns) for k, turns in groupby(rows_of(batches), itemgetter(0))), PLAN)

    ordered = _turns(conversations).repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    digest = F.unhex(F.md5(F.concat_ws(":", F.length("role"), "role", "text")))
    tail = F.right(F.rtrim("text", F.lit(WHITE)), F.lit(1))
    return ordered.select("conv_id", "turn", F.left("role", F.lit(1)), tail, digest).mapInArrow(plans, PLAN_TYPES)


def repaired_turns(conversations: DataFrame, plans: DataFrame) -> DataFrame:
    """conv_id, role and text of the turns after repair by the plans of ``repair_plans``.

    Each conversation's turns lie together in one partition, in order.
    """

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for conv_id, turns in groupby(rows_of(batches), itemgetter(0)):
                edits = next(turns)[1]
                yield from ((conv_id, *turn) for turn in repaired(edits, (t[2:] for t in turns)))

        yield from batches_of(rows(), pa.schema([("conv_id", pa.int64()), ("role", pa.string()), ("text", pa.string())]))

    # the plan of a conversation goes ahead of its turns
    none = F.lit(None).cast("string")
    heads = plans.select("conv_id", F.lit(0).alias("is_turn"), F.lit(None).cast("long").alias("turn"), none.alias("role"), none.alias("text"), "audit")
    turns = _turns(conversations).select("conv_id", F.lit(1).alias("is_turn"), "turn", "role", "text", none.alias("audit"))
    ordered = heads.union(turns).repartition("conv_id").sortWithinPartitions("conv_id", "is_turn", "turn", "role", "text")
    return ordered.select("conv_id", "audit", "role", "text").mapInArrow(repair, "conv_id long, role string, text string")


def repair_reports(conversations: DataFrame, ids: DataFrame) -> DataFrame:
    """The plan of every conversation in ``ids`` (conv_id) and the SHA-256 of its repaired turns.

    The digest covers ``role:text`` of each turn, joined by line breaks. A conversation without
    turns has no faults, costs nothing and is empty after repair.
    """

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def digest(turns: Iterator[tuple]) -> str:
            sha, between = hashlib.sha256(), ""
            for _, role, text in turns:
                sha.update(f"{between}{role}:{text}".encode())
                between = "\n"
            return sha.hexdigest()

        rows = ((k, digest(turns)) for k, turns in groupby(rows_of(batches), itemgetter(0)))
        yield from batches_of(rows, pa.schema([("conv_id", pa.int64()), ("repaired_sha256", pa.string())]))

    plans = staged(repair_plans(conversations), "repair-plans")
    shas = repaired_turns(conversations, plans).mapInArrow(digests, "_id long, repaired_sha256 string")
    named = ids.select(F.col("conv_id").cast("long")).distinct()
    found = named.join(plans.withColumnRenamed("conv_id", "_plan"), F.col("conv_id").eqNullSafe(F.col("_plan")), "left")
    found = found.join(shas, F.col("conv_id").eqNullSafe(F.col("_id")), "left")
    empty = {c: 0 for c in PLAN.names[1:-1]} | {"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}
    return found.select("conv_id", *[F.coalesce(c, F.lit(v)).alias(c) for c, v in empty.items()])
