"""Repair of damaged conversations: the cheapest edits that make user and assistant take turns.

A repaired conversation is empty, or may open with a system turn and then alternates between user and
assistant, ending with the assistant. Roles count by their first letter. Turns are taken in order of ``turn``
(nulls first; equal turns by role and text), and the first fault that applies to a turn counts: ``blank``,
``duplicate`` (role and text seen earlier in the conversation), ``truncated`` (doesn't end in ``.``, ``!`` or ``?``).

======  =====================================  ====
Edit    Meaning                                Cost
======  =====================================  ====
``D``   delete the turn                        3
``I``   insert an empty turn of the next role  2
``K``   keep the turn                          0
``R``   give the turn the next role            2
======  =====================================  ====

Blank and duplicate turns must be deleted; a truncated turn that stays costs 1 more. Of the cheapest edits those
are taken whose letters come first in ASCII order. They are found by iterative-deepening A*: a depth-first search
that tries edits in that order within a cost bound, which grows until a path is accepted.

Conversations are streamed in order through the tasks. Once :data:`STEADY` sound turns alternate, the last of them
is kept in every cheapest repair, so the edits up to it are final: the search and the memory for texts cover the
stretch since then, not the conversation. What grows with a conversation is 16 bytes for each distinct turn.

Turns without ``conv_id`` are one conversation. A null text is blank, a null role fits nowhere. Repeated rows are
duplicates. An empty table gives no rows. Other columns are not read.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b, sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEEP, INSERT, REROLE, DELETE, LEAVE_TRUNCATED = 0, 2, 2, 3, 1
STEADY = 4
BATCH_ROWS, BATCH_CHARS = 1000, 4 << 20

# What came last, and what it may be followed by.
START, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = {
    (START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER
}
LEGAL_PAIRS = {"su", "ua", "au"}
NEXT_ROLE = {START: "user", SYSTEM: "user", USER: "assistant", ASSISTANT: "user"}
ENDS = {START, ASSISTANT}

REPAIRED_SCHEMA = "conv_id bigint, turn bigint, role string, text string, edit string, fault string, given_role string"
SUMMARY_SCHEMA = (
    "conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, "
    "audit string, repaired_sha256 string"
)


class _LowerBound:
    """A cost that the turns from any place on need at least.

    Faults have a fixed least cost. Among the turns that may stay, every illegal pair of neighbours needs an edit of
    one of its two turns or an insertion between them, so a run of ``n`` such pairs costs at least ``2 * ceil(n / 2)``.
    """

    def __init__(self, turns: list[tuple[str, str | None]], closed: bool):
        n = len(turns)
        self._closed = closed
        self._base, self._first, self._run, self._later = [0] * (n + 1), [n] * (n + 1), [0] * (n + 1), [0] * (n + 1)
        for i in range(n - 1, -1, -1):
            initial, fault = turns[i]
            after = self._first[i + 1]
            if fault in ("blank", "duplicate"):
                self._base[i], self._first[i] = self._base[i + 1] + DELETE, after
                continue
            self._base[i] = self._base[i + 1] + (LEAVE_TRUNCATED if fault else 0)
            self._first[i] = i
            legal = initial + turns[after][0] in LEGAL_PAIRS if after < n else closed or initial == "a"
            if legal:
                self._later[i] = self._later[after] + self._even(self._run[after])
            else:
                self._run[i], self._later[i] = self._run[after] + 1, self._later[after]
        self._turns = turns

    @staticmethod
    def _even(pairs: int) -> int:
        return pairs + pairs % 2

    def __call__(self, row: int, state: int) -> int:
        first = self._first[row]
        if first == len(self._turns):
            legal = self._closed or state in ENDS
        else:
            legal = (state, self._turns[first][0]) in FOLLOWS
        return self._base[row] + self._later[first] + self._even(self._run[first] + (not legal))


def cheapest_edits(turns: list[tuple[str, str | None]], state: int = START, closed: bool = False) -> str:
    """The letters of the cheapest edits, first in ASCII order, for ``turns`` (role initial, fault) after ``state``.

    With ``closed`` the last turn must be kept and the conversation goes on after it.
    """
    n, at_least = len(turns), _LowerBound(turns, closed)

    def edits(row: int, state: int) -> Iterator[tuple[str, int, int, int]]:
        """Letter, cost, next row and next state of each edit, in ASCII order."""
        role = NEXT_ROLE[state]
        next_state = FOLLOWS[state, role[0]]
        last = closed and row == n - 1
        if row < n and not last:
            yield "D", DELETE, row + 1, state
        yield "I", INSERT, row, next_state
        if row < n and turns[row][1] not in ("blank", "duplicate"):
            cut = LEAVE_TRUNCATED if turns[row][1] else 0
            if (state, turns[row][0]) in FOLLOWS:
                yield "K", KEEP + cut, row + 1, FOLLOWS[state, turns[row][0]]
            if not last:
                yield "R", REROLE + cut, row + 1, next_state

    # For each place and state, the largest rest of a bound that is known not to suffice.
    failed: dict[tuple[int, int], int] = {}

    def first_path(bound: int) -> str | None:
        path, nodes = [], [(0, state, bound, edits(0, state))]
        while nodes:
            row, at, left, untried = nodes[-1]
            if row == n and (closed or at in ENDS):
                return "".join(path)
            for letter, cost, to, then in untried:
                rest = left - cost
                if rest >= at_least(to, then) and rest > failed.get((to, then), -1):
                    path.append(letter)
                    nodes.append((to, then, rest, edits(to, then)))
                    break
            else:
                failed[row, at] = max(left, failed.get((row, at), -1))
                nodes.pop()
                if path:
                    path.pop()
        return None

    bound = at_least(0, state)
    while (found := first_path(bound)) is None:
        bound += 1
    return found


class _Conversation:
    """The turns of one conversation as they stream by; gives repaired turns as soon as they are final."""

    def __init__(self, conv_id: int | None):
        self.conv_id, self._state, self._steady, self._last = conv_id, START, 0, ""
        self._seen: set[bytes] = set()
        self._pending: list[tuple] = []

    def _fault(self, role: str | None, text: str | None) -> str | None:
        key = blake2b(f"{role is None:d}{role}\n{text is None:d}{text}".encode(), digest_size=16).digest()
        seen = key in self._seen
        self._seen.add(key)
        stripped = (text or "").rstrip(" \t\n\v\f\r")
        if not stripped:
            return "blank"
        return "duplicate" if seen else None if stripped[-1] in ".!?" else "truncated"

    def add(self, turn: int | None, role: str | None, text: str | None) -> list[tuple]:
        fault, initial = self._fault(role, text), (role or "")[:1]
        self._pending.append((turn, role, text, fault, initial))
        if fault or initial not in ("u", "a"):
            self._steady = 0
        else:
            self._steady = self._steady + 1 if self._steady and initial != self._last else 1
        self._last = initial
        return self._edited(closed=True) if self._steady >= STEADY else []

    def end(self) -> list[tuple]:
        return self._edited(closed=False)

    def _edited(self, closed: bool) -> list[tuple]:
        """The pending turns with their edits: columns of :data:`REPAIRED_SCHEMA`."""
        rows, turns = [], iter(self._pending)
        for edit in cheapest_edits([(t[4], t[3]) for t in self._pending], self._state, closed):
            role = NEXT_ROLE[self._state]
            if edit == "I":
                rows.append((self.conv_id, None, role, "", edit, None, None))
            else:
                turn, given, text, fault, initial = next(turns)
                role = role if edit == "R" else given
                rows.append((self.conv_id, turn, role, text, edit, fault, given))
            if edit != "D":
                self._state = FOLLOWS[self._state, role[0]]
        self._pending = []
        return rows


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Rows as Arrow batches of bounded size."""

    def batch(held: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)

    held, size = [], 0
    for row in rows:
        held.append(row)
        size += sum(len(v) for v in row if isinstance(v, str))
        if len(held) == BATCH_ROWS or size > BATCH_CHARS:
            yield batch(held)
            held, size = [], 0
    if held:
        yield batch(held)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(c.to_pylist() for c in batch.columns))


def repair(conversations: DataFrame) -> DataFrame:
    """Every turn with its edit, and the inserted ones, in the order of the repaired conversation.

    Columns: ``conv_id``, ``turn`` (null if inserted), ``role`` and ``text`` after the repair, ``edit``, ``fault``,
    ``given_role`` (before the repair). Rows with edit ``D`` are the deleted ones. The turns of a conversation stand
    together and in order, as :func:`summarise` needs them.
    """
    fields = [("conv_id", pa.int64()), ("turn", pa.int64())]
    fields += [(name, pa.string()) for name in ("role", "text", "edit", "fault", "given_role")]
    schema = pa.schema(fields)

    def stream(rows: Iterator[tuple]) -> Iterator[tuple]:
        current = None
        for conv_id, turn, role, text in rows:
            if current is None or current.conv_id != conv_id:
                if current:
                    yield from current.end()
                current = _Conversation(conv_id)
            yield from current.add(turn, role, text)
        if current:
            yield from current.end()

    order = [F.col(c).asc_nulls_first() for c in ("conv_id", "turn", "role", "text")]
    turns = conversations.select("conv_id", "turn", "role", "text").repartition("conv_id").sortWithinPartitions(*order)
    return turns.mapInArrow(lambda batches: _batches(stream(_rows(batches)), schema), REPAIRED_SCHEMA)


class _Summary:
    """Counts and digests of one repaired conversation, taken turn by turn."""

    def __init__(self, conv_id: int | None):
        self.conv_id, self._text, self._first = conv_id, sha256(), True
        self._counts = {"blank": 0, "duplicate": 0, "truncated": 0}
        self._illegal = self._cost = self._turns = 0
        self._audit: list[str] = []
        self._lowest = self._turn = self._initial = None

    def add(self, turn: int | None, role: str, text: str | None, edit: str, fault: str | None, given: str | None) -> None:
        self._audit.append(edit)
        self._cost += {"D": DELETE, "I": INSERT, "K": KEEP, "R": REROLE}[edit]
        if edit != "D":
            self._cost += LEAVE_TRUNCATED if fault == "truncated" else 0
            self._text.update(f"{'' if self._first else chr(10)}{role}:{text}".encode())
            self._first = False
        if edit == "I":
            return
        if fault:
            self._counts[fault] += 1
        initial = (given or "")[:1]
        self._illegal += self._initial is not None and self._initial + initial not in LEGAL_PAIRS
        self._initial = initial
        if turn is not None:
            self._turns += turn != self._turn
            self._lowest = turn if self._lowest is None else self._lowest
            self._turn = turn

    def row(self) -> tuple:
        gaps = 0 if self._turn is None else self._turn - self._lowest + 1 - self._turns
        counts = (gaps, *self._counts.values(), self._illegal, self._cost)
        return self.conv_id, *counts, "".join(self._audit), self._text.hexdigest()


def summarise(repaired: DataFrame) -> DataFrame:
    """One row for each conversation of :func:`repair`.

    ``gaps`` (missing numbers between its lowest and highest turn), turns by ``fault``, ``illegal`` pairs of neighbours
    before the repair, ``cost``, ``audit`` (letters of the edits) and ``repaired_sha256`` (of the repaired turns as lines
    ``role:text``).
    """
    names = [c.split()[0] for c in SUMMARY_SCHEMA.split(", ")]
    schema = pa.schema([(name, pa.string() if name in ("audit", "repaired_sha256") else pa.int64()) for name in names])

    def stream(rows: Iterator[tuple]) -> Iterator[tuple]:
        current = None
        for conv_id, *turn in rows:
            if current is None or current.conv_id != conv_id:
                if current:
                    yield current.row()
                current = _Summary(conv_id)
            current.add(*turn)
        if current:
            yield current.row()

    return repaired.mapInArrow(lambda batches: _batches(stream(_rows(batches)), schema), SUMMARY_SCHEMA)
