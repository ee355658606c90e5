"""Secrets in texts, found by one automaton for all rules.

The rules' regular expressions are compiled together, by subset construction and minimisation, into one
table of transitions. Every text runs through it once, one byte for each character; only where a rule
ends are its start and full length looked up, with small automata of that rule alone.
"""

from __future__ import annotations

import codecs
import functools
import re
from collections.abc import Iterator
from dataclasses import dataclass
from re import _constants as op
from re import _parser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """``pattern`` finds spans, leftmost and longest; those that don't match ``keep`` as a whole are dropped.

    A rule must not be able to start a match before, and end it after, the first end of another match;
    rules that begin with a fixed word or repeat one class are like that. Least lengths after a fixed word
    belong in ``keep``: in the common automaton they would multiply its states.
    """

    kind: str
    pattern: str
    keep: str | None = None
    any_case: str | None = None  # a part of the patterns whose letters may be in either case


_NAMES = "(password|passwd|secret|token|api_?key)"
_ASSIGNED = _NAMES + r"""["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]"""
RULES = (
    Rule("assign", _ASSIGNED + "+", _ASSIGNED + "{6,}", any_case=_NAMES),
    Rule("access", "AKIA[A-Z0-9]+", "AKIA[A-Z0-9]{16,}"),
    Rule("hex", "[0-9a-f]{24,}"),
    Rule("private_key", "-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("github", "gh[opsur]_[A-Za-z0-9]+", "gh[opsur]_[A-Za-z0-9]{36,}"),
    Rule("slack", "xox[abprs]-[A-Za-z0-9-]+", "xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("google_key", "AIza[A-Za-z0-9_-]+", "AIza[A-Za-z0-9_-]{35,}"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
)

codecs.register_error("one_byte_each", lambda e: ("\0" * (e.end - e.start), e.end))


class Nfa:
    """States with byte-set transitions and empty moves."""

    def __init__(self):
        self.moves: list[list[tuple[frozenset[int], int]]] = []
        self.empty: list[list[int]] = []

    def state(self) -> int:
        self.moves.append([])
        self.empty.append([])
        return len(self.moves) - 1

    def add(self, pattern: str, any_case: str | None = None, backwards: bool = False,
            first_end: bool = False) -> tuple[int, int]:
        """First and last state of a pattern, read backwards on request.

        ``first_end`` stops a match where it may first end: a last repeat takes its least count only.
        """
        if any_case:
            folded = re.sub("[a-z]", lambda m: f"[{m[0]}{m[0].upper()}]", any_case)
            pattern = pattern.replace(any_case, folded)
        items, start = list(_parser.parse(pattern)), self.state()
        if first_end and items[-1][0] is op.MAX_REPEAT:
            least, _, repeated = items[-1][1]
            items[-1] = (op.MAX_REPEAT, (least, least, repeated))
        return start, self._items(items, start, backwards)

    def _items(self, items, at: int, backwards: bool) -> int:
        for kind, value in (reversed(list(items)) if backwards else items):
            at = self._item(kind, value, at, backwards)
        return at

    def _item(self, kind, value, at: int, backwards: bool) -> int:
        if kind in (op.LITERAL, op.IN):
            end = self.state()
            self.moves[at].append((_bytes_of(kind, value), end))
            return end
        if kind is op.SUBPATTERN:
            return self._items(value[-1], at, backwards)
        if kind is op.BRANCH:
            end = self.state()
            for branch in value[1]:
                self.empty[self._items(branch, at, backwards)].append(end)
            return end
        if kind is op.MAX_REPEAT:
            least, most, items = value
            for _ in range(least):
                at = self._items(items, at, backwards)
            if most is op.MAXREPEAT:
                loop, end = self.state(), self.state()
                self.empty[at] += [loop, end]
                self.empty[self._items(items, loop, backwards)] += [loop, end]
                return end
            end = self.state()
            self.empty[at].append(end)
            for _ in range(most - least):
                at = self._items(items, at, backwards)
                self.empty[at].append(end)
            return end
        raise ValueError(f"rules can't hold {kind}")

    def closure(self, states) -> frozenset[int]:
        seen, todo = set(states), list(states)
        while todo:
            for s in self.empty[todo.pop()]:
                if s not in seen:
                    seen.add(s)
                    todo.append(s)
        return frozenset(seen)


def _bytes_of(kind, value) -> frozenset[int]:
    if kind is op.LITERAL:
        return frozenset([value])
    found: set[int] = set()
    for k, v in value:
        if k not in (op.LITERAL, op.RANGE):
            raise ValueError(f"a rule's class can't hold {k}")
        found |= {v} if k is op.LITERAL else set(range(v[0], v[1] + 1))
    return frozenset(found)


@dataclass
class Dfa:
    """``table[state + byte]`` is the next state; states are multiples of 256, accepting ones come last."""

    table: list[int]
    start: int
    first_accepting: int
    accepted: dict[int, tuple[int, ...]]
    dead: int | None


def compile_dfa(nfa: Nfa, starts: list[int], ends: dict[int, int], search: bool) -> Dfa:
    """Subset construction, then minimisation. ``ends``: last state -> rule number. ``search``: a match may
    start at any byte."""
    classes: dict[tuple, int] = {}
    sets = sorted({chars for moves in nfa.moves for chars, _ in moves}, key=sorted)
    byte_class = [classes.setdefault(tuple(b in s for s in sets), len(classes)) for b in range(256)]
    sample = [byte_class.index(k) for k in range(len(classes))]
    first = nfa.closure(starts)
    numbers, order, rows = {first: 0}, [first], []
    for states in order:  # grows while it is read
        row = []
        for byte in sample:
            reached = {to for s in states for chars, to in nfa.moves[s] if byte in chars}
            target = nfa.closure(reached) | first if search else nfa.closure(reached)
            if target not in numbers:
                numbers[target] = len(order)
                order.append(target)
            row.append(numbers[target])
        rows.append(row)
    accepts = [tuple(sorted({ends[s] for s in states if s in ends})) for states in order]

    group_of = _numbered(accepts)
    while True:  # split groups of states until all states of a group move alike
        finer = _numbered([(group_of[s], *(group_of[t] for t in row)) for s, row in enumerate(rows)])
        if max(finer) == max(group_of):
            break
        group_of = finer
    member = {g: s for s, g in enumerate(group_of)}
    ranked = sorted(member, key=lambda g: (bool(accepts[member[g]]), g))
    place = {g: 256 * k for k, g in enumerate(ranked)}
    table = [place[group_of[rows[member[g]][byte_class[b]]]] for g in ranked for b in range(256)]
    accepted = {place[g]: accepts[member[g]] for g in ranked if accepts[member[g]]}
    dead = [place[g] for g in ranked if not accepts[member[g]]
            and all(group_of[t] == g for t in rows[member[g]])]
    return Dfa(table, place[group_of[0]], min(accepted, default=len(table)), accepted, dead[0] if dead else None)


def _numbered(keys: list) -> list[int]:
    numbers: dict = {}
    return [numbers.setdefault(k, len(numbers)) for k in keys]


class Scanner:
    """One automaton that finds where any rule first ends, and per rule those that find its starts and ends."""

    def __init__(self, rules: tuple[Rule, ...]):
        self.rules = rules
        nfa, starts, ends = Nfa(), [], {}
        for k, rule in enumerate(rules):
            first, last = nfa.add(rule.pattern, rule.any_case, first_end=True)
            starts.append(first)
            ends[last] = k
        self.all = compile_dfa(nfa, starts, ends, search=True)
        self.forward = [self._single(r.pattern, r) for r in rules]
        self.backward = [self._single(r.pattern, r, backwards=True) for r in rules]
        self.keep = [self._single(r.keep, r) if r.keep else None for r in rules]

    @staticmethod
    def _single(pattern: str, rule: Rule, backwards: bool = False) -> Dfa:
        nfa = Nfa()
        first, last = nfa.add(pattern, rule.any_case, backwards)
        return compile_dfa(nfa, [first], {last: 0}, search=False)

    def spans(self, text: str) -> list[tuple[int, int, int]]:
        """``(start, end, rule number)`` in code points, ordered by start and rule; per rule they don't overlap."""
        data = text.encode("ascii", "one_byte_each")
        table, first_accepting, state = self.all.table, self.all.first_accepting, self.all.start
        found, past = [], [0] * len(self.rules)
        for at, byte in enumerate(data, 1):
            state = table[state + byte]
            if state >= first_accepting:
                for k in self.all.accepted[state]:
                    if at > past[k]:
                        self._resolve(k, data, at, past, found)
        return sorted(found)

    def _resolve(self, k: int, data: bytes, at: int, past: list[int], found: list) -> None:
        length = _longest(self.backward[k], data[past[k]:at][::-1])
        if length:
            start = at - length
            end = start + _longest(self.forward[k], memoryview(data)[start:])
            past[k] = end
            if not self.keep[k] or _longest(self.keep[k], data[start:end]) == end - start:
                found.append((start, end, k))


def _longest(dfa: Dfa, data) -> int:
    """Length of the longest match that starts with ``data``, 0 if there is none."""
    state, longest = dfa.start, 0
    for n, byte in enumerate(data, 1):
        state = dfa.table[state + byte]
        if state >= dfa.first_accepting:
            longest = n
        elif state == dfa.dead:
            break
    return longest


@functools.lru_cache(maxsize=4)
def scanner(rules: tuple[Rule, ...]) -> Scanner:
    """One instance per Python worker, kept between tasks."""
    return Scanner(rules)


def scan_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``doc_id, spans`` for every row of ``docs`` (``doc_id``, ``text``).

    ``spans`` is an array of structs ``start, end, kind``: code points from 0, end exclusive, ordered by
    start, then by the rules' order. Spans of one kind don't overlap; those of different kinds may. A null
    or empty text has none. Repeated rows give a row each; other columns are ignored.
    """
    span = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())])

    @F.arrow_udf("array<struct<start:long,end:long,kind:string>>")
    def scan(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        find = scanner(rules).spans
        for batch in texts:
            yield pa.array([[{"start": a, "end": b, "kind": rules[k].kind} for a, b, k in find(t.as_py())]
                            for t in batch], pa.list_(span))

    return docs.select("doc_id", scan(F.coalesce("text", F.lit(""))).alias("spans"))
