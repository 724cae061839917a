"""Many byte-level regular expressions as one deterministic automaton.

Rules are parsed by the standard library, joined into one nondeterministic
automaton that may start at every byte, made deterministic by subset
construction and minimised. The result is three small arrays, so a scan reads
each byte once whatever the number of rules.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from re import _constants as op
from re import _parser


class _Graph:
    """Nondeterministic automaton: byte edges and empty edges by state."""

    def __init__(self):
        self.edges: list[list[tuple[frozenset[int], int]]] = []
        self.empty: list[list[int]] = []

    def state(self) -> int:
        self.edges.append([])
        self.empty.append([])
        return len(self.edges) - 1

    def add(self, tree, start: int, fold: bool) -> int:
        """Append a parsed expression after ``start``; the state reached at its end."""
        for kind, value in tree:
            if kind in (op.LITERAL, op.NOT_LITERAL, op.IN, op.ANY):
                end = self.state()
                self.edges[start].append((frozenset(_bytes(kind, value, fold)), end))
                start = end
            elif kind is op.SUBPATTERN:
                start = self.add(value[-1], start, fold)
            elif kind is op.BRANCH:
                end = self.state()
                for option in value[1]:
                    self.empty[self.add(option, start, fold)].append(end)
                start = end
            elif kind is op.MAX_REPEAT:
                least, most, body = value
                for _ in range(least):
                    start = self.add(body, start, fold)
                if most is op.MAXREPEAT:
                    loop, end = self.state(), self.state()
                    self.empty[start] += [loop, end]
                    self.empty[self.add(body, loop, fold)] += [loop, end]
                    start = end
                else:
                    end = self.state()
                    self.empty[start].append(end)
                    for _ in range(most - least):
                        start = self.add(body, start, fold)
                        self.empty[start].append(end)
                    start = end
            else:
                raise ValueError(f"{kind} is not supported in a scanning rule")
        return start

    def closure(self, states) -> frozenset[int]:
        found, open_ = set(states), list(states)
        while open_:
            for s in self.empty[open_.pop()]:
                if s not in found:
                    found.add(s)
                    open_.append(s)
        return frozenset(found)


def _bytes(kind, value, fold: bool) -> set[int]:
    if kind is op.ANY:
        return set(range(256)) - {10}
    if kind in (op.LITERAL, op.NOT_LITERAL):
        found, negate = {value}, kind is op.NOT_LITERAL
    else:
        found, negate = set(), False
        for k, v in value:
            if k is op.NEGATE:
                negate = True
            elif k is op.LITERAL:
                found.add(v)
            elif k is op.RANGE:
                found.update(range(v[0], v[1] + 1))
            else:
                raise ValueError(f"{k} is not supported in a scanning rule")
    if fold:
        found |= {c ^ 32 for c in found if chr(c).isascii() and chr(c).isalpha()}
    return set(range(256)) - found if negate else found


@dataclass(frozen=True)
class Automaton:
    """``step[state * groups + group[byte]]`` is the next state; 0 is the start.

    ``rules[state]`` has bit r set where rule r's match ends. ``resets`` marks
    the bytes that lead back to the start from everywhere: no match holds one.
    """

    group: np.ndarray
    step: np.ndarray
    rules: np.ndarray
    groups: int
    resets: np.ndarray

    def scan(self, data: np.ndarray, width: int = 1024) -> tuple[np.ndarray, np.ndarray]:
        """Positions where matches end, ascending, and the bits of the rules that end there.

        The bytes are cut at reset bytes into runs of about ``width``, which
        are read side by side, a byte of each at a time.
        """
        resets = np.flatnonzero(self.resets[data])
        if not len(data):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        near = np.searchsorted(resets, np.arange(width, len(data), width))
        begin = np.unique(np.r_[0, resets[near[near < len(resets)]]])
        length = np.diff(np.r_[begin, len(data)])
        order = np.argsort(-length, kind="stable")
        at, length = begin[order], length[order]
        active = np.searchsorted(-length, -np.arange(length[0]), side="left")
        groups = self.group[data]
        state = np.zeros(len(at), np.int64)
        ends, bits = [], []
        for n in active.tolist():
            state, at = state[:n], at[:n]
            state = self.step[state * self.groups + groups[at]]
            found = self.rules[state]
            if found.any():
                hit = np.flatnonzero(found)
                ends.append(at[hit])
                bits.append(found[hit])
            at = at + 1
        if not ends:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        ends, bits = np.concatenate(ends), np.concatenate(bits)
        order = np.argsort(ends)
        return ends[order], bits[order]


def compile_rules(patterns: Sequence[tuple[str, bool]]) -> Automaton:
    """One automaton for all (pattern, ignore case) rules over ASCII literals and classes."""
    graph = _Graph()
    start = graph.state()
    finals = {}
    for r, (pattern, fold) in enumerate(patterns):
        first = graph.state()
        graph.empty[start].append(first)
        finals[graph.add(_parser.parse(pattern, re.ASCII), first, fold)] = 1 << r

    # Bytes that no edge tells apart share a group.
    labels = {chars for edges in graph.edges for chars, _ in edges}
    kinds: dict[tuple, int] = {}
    group = np.array([kinds.setdefault(tuple(b in chars for chars in labels), len(kinds)) for b in range(256)], np.int64)
    sample = [int(np.flatnonzero(group == g)[0]) for g in range(len(kinds))]

    begin = graph.closure({start})
    number, steps, open_ = {begin: 0}, [], [begin]
    for states in open_:
        row = []
        for byte in sample:
            after = graph.closure({end for s in states for chars, end in graph.edges[s] if byte in chars} | {start})
            if after not in number:
                number[after] = len(number)
                open_.append(after)
            row.append(number[after])
        steps.append(row)
    step = np.array(steps, np.int32)
    rules = np.array([sum(finals.get(s, 0) for s in states) for states in open_], np.int32)

    # States stay together while their rules and the classes of all next states agree.
    part = np.unique(rules, return_inverse=True)[1].reshape(-1)
    while True:
        new = np.unique(np.c_[part, part[step]], axis=0, return_inverse=True)[1].reshape(-1)
        if new.max() == part.max():
            break
        part = new
    part = np.where(part == part[0], 0, np.where(part == 0, part[0], part)).astype(np.int32)
    first = np.unique(part, return_index=True)[1]
    step, rules = part[step[first]], rules[first]
    return Automaton(group, step.reshape(-1), rules, len(sample), (step == 0).all(axis=0)[group])
