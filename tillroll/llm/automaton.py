"""One deterministic automaton for many regular expressions.

Expressions over bytes are compiled to a non-deterministic automaton, turned
into a deterministic one by subset construction, minimised, and stored as an
array with one row of 256 transitions per state.  A single pass over the
bytes then follows all expressions at once, wherever they begin.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

LANE_BYTES = 2048


class Automaton(NamedTuple):
    """``table[state * 256 + byte]`` is the next state.  State 0 is the start,
    in which no expression has begun; states from ``accept`` on end a match."""

    table: np.ndarray
    accept: int


class _Nfa:
    """States with transitions on byte sets and on nothing, built from one
    expression: literals, ``[classes]``, ``(groups)``, ``|``, ``? * +``,
    ``{m}``, ``{m,}``, ``{m,n}`` and the escapes of ``\\x20`` kind."""

    def __init__(self) -> None:
        self.on: list[list[tuple[frozenset[int], int]]] = []
        self.free: list[list[int]] = []

    def state(self) -> int:
        self.on.append([])
        self.free.append([])
        return len(self.on) - 1

    def add(self, pattern: str, fold: bool) -> tuple[int, int]:
        self.text, self.at, self.fold = pattern, 0, fold
        begin, end = self._either()
        if self.at != len(pattern):
            raise ValueError(f"cannot read {pattern!r} from character {self.at}")
        return begin, end

    def _next(self) -> str:
        return self.text[self.at] if self.at < len(self.text) else ""

    def _either(self) -> tuple[int, int]:
        begin, end = self.state(), self.state()
        while True:
            first, last = self._sequence()
            self.free[begin].append(first)
            self.free[last].append(end)
            if self._next() != "|":
                return begin, end
            self.at += 1

    def _sequence(self) -> tuple[int, int]:
        begin = end = self.state()
        while self._next() not in ("", "|", ")"):
            start = self.at
            first, last = self._one()
            least, most = self._times()
            after = self.at
            for n in range(max(least, most or 0, 1)):
                if n:
                    self.at = start
                    first, last = self._one()
                self.free[end].append(first)
                if most is None and n + 1 >= least:
                    self.free[last].append(first)
                joined = self.state()
                self.free[last].append(joined)
                if n >= least:
                    self.free[end].append(joined)
                end = joined
            self.at = after
        return begin, end

    def _times(self) -> tuple[int, int | None]:
        sign = self._next()
        if sign and sign in "?*+":
            self.at += 1
            return {"?": (0, 1), "*": (0, None), "+": (1, None)}[sign]
        if sign != "{":
            return 1, 1
        close = self.text.index("}", self.at)
        least, comma, most = self.text[self.at + 1: close].partition(",")
        self.at = close + 1
        return int(least), int(most) if most else (None if comma else int(least))

    def _one(self) -> tuple[int, int]:
        if self._next() == "(":
            self.at += 1
            begin, end = self._either()
            self.at += 1
            return begin, end
        begin, end = self.state(), self.state()
        self.on[begin].append((self._bytes(), end))
        return begin, end

    def _byte(self) -> int:
        char = self._next()
        self.at += 1
        if char != "\\":
            return ord(char)
        char = self._next()
        self.at += 1
        if char == "x":
            self.at += 2
            return int(self.text[self.at - 2: self.at], 16)
        return ord(char)

    def _bytes(self) -> frozenset[int]:
        found: set[int] = set()
        if self._next() == "[":
            self.at += 1
            while self._next() != "]":
                low = high = self._byte()
                if self._next() == "-" and self.text[self.at + 1] != "]":
                    self.at += 1
                    high = self._byte()
                found |= set(range(low, high + 1))
            self.at += 1
        else:
            found.add(self._byte())
        if self.fold:
            found |= {b ^ 32 for b in found if chr(b).isalpha() and b < 128}
        return frozenset(found)

    def closure(self, states: set[int]) -> frozenset[int]:
        todo, seen = list(states), set(states)
        while todo:
            for other in self.free[todo.pop()]:
                if other not in seen:
                    seen.add(other)
                    todo.append(other)
        return frozenset(s for s in seen if self.on[s] or s in self.final)

    final: set[int] = set()


def compile_rules(rules: list[tuple[str, bool]]) -> Automaton:
    """The minimal automaton of ``rules``, pairs of an expression and
    whether letters match in either case.  No rule may match nothing."""
    nfa = _Nfa()
    ends = [nfa.add(pattern, fold) for pattern, fold in rules]
    nfa.final = {end for _, end in ends}
    begins = nfa.closure({begin for begin, _ in ends})

    # Bytes that no expression tells apart share a class.
    sets = list({b for moves in nfa.on for b, _ in moves})
    kinds: dict[tuple, int] = {}
    class_of = [kinds.setdefault(tuple(b in s for s in sets), len(kinds)) for b in range(256)]
    example = [class_of.index(c) for c in range(len(kinds))]

    numbers, rows, todo = {begins: 0}, [], [begins]
    while todo:
        state = todo.pop(0)
        row = []
        for byte in example:
            reached = nfa.closure({t for s in state for chars, t in nfa.on[s] if byte in chars}) | begins
            if reached not in numbers:
                numbers[reached] = len(numbers)
                todo.append(reached)
            row.append(numbers[reached])
        rows.append(row)
    moves = np.array(rows)
    accepts = np.array([bool(s & nfa.final) for s in numbers])

    # States are the same unless they differ in accepting or in where they lead.
    group = accepts.astype(np.int64)
    while True:
        _, finer = np.unique(np.column_stack([group, group[moves]]), axis=0, return_inverse=True)
        if finer.max() == group.max():
            break
        group = finer.ravel()
    _, one = np.unique(group, return_index=True)
    order = sorted(range(len(one)), key=lambda g: (accepts[one[g]], g != group[0], g))
    new = np.empty(len(one), np.int64)
    new[order] = np.arange(len(one))
    table = new[group[moves[one[order]]]][:, class_of]
    return Automaton(table.astype(np.uint16).ravel(), int((~accepts[one]).sum()))


def follow(automaton: Automaton, data: np.ndarray) -> np.ndarray:
    """The state after each byte of ``data``.

    The bytes are cut into lanes that numpy follows side by side, each as if
    it began in the start state.  Lanes whose left neighbour ended in another
    state are then followed again from there, until both runs agree.
    """
    n = len(data)
    lanes = -(-n // LANE_BYTES)
    grid = np.zeros(lanes * LANE_BYTES, np.uint8)
    grid[:n] = data
    grid = np.ascontiguousarray(grid.reshape(lanes, LANE_BYTES).T)
    states = np.empty(grid.shape, np.uint16)
    now = np.zeros(lanes, np.intp)
    for step in range(LANE_BYTES):
        now = automaton.table[(now << 8) + grid[step]].astype(np.intp)
        states[step] = now
    began = np.zeros(lanes, np.uint16)
    while True:
        truly = np.concatenate((np.zeros(1, np.uint16), states[-1, :-1]))
        again = np.flatnonzero(truly != began)
        if not len(again):
            return states.T.ravel()[:n]
        began = truly
        now = truly[again].astype(np.intp)
        for step in range(LANE_BYTES):
            now = automaton.table[(now << 8) + grid[step, again]].astype(np.intp)
            differs = states[step, again] != now
            if not differs.any():
                break
            again, now = again[differs], now[differs]
            states[step, again] = now


def active_spans(automaton: Automaton, data: np.ndarray) -> list[tuple[int, int]]:
    """Stretches of bytes between two visits to the start state in which an
    expression matched.  Every match lies within one of them."""
    if not len(data):
        return []
    states = follow(automaton, data)
    accepted = np.flatnonzero(states >= automaton.accept)
    if not len(accepted):
        return []
    idle = np.concatenate(([-1], np.flatnonzero(states == 0), [len(data)]))
    after = np.unique(np.searchsorted(idle, accepted))
    return [(int(idle[i - 1]) + 1, int(idle[i])) for i in after]
