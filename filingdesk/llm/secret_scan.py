"""Find credentials in texts with one automaton for all rules, and mask them.

The rules' patterns become one deterministic automaton (subset construction, then minimisation),
kept as an array of transitions.  It reads each byte once whatever the number of rules.  Bytes that
lead every state back to the start cut the text into stretches, which are read side by side; only
stretches in which the automaton accepts are searched for the exact spans.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from re import _constants as op
from re import _parser as parser

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from filingdesk.llm.textarrays import Texts, flat, sliced, totals


@dataclass(frozen=True)
class SecretRule:
    """``probe`` is what the automaton looks for: the shortest beginning that makes a match likely.
    ``exact`` finds the spans, of which those with ``size`` characters in ``group`` count."""

    kind: str
    probe: str
    exact: bytes
    group: int = 0
    size: int = 1


KEYWORD = r"(?i:password|passwd|secret|token|api_?key)[\"']? *[:=] *[\"']?"
#: The first three are counted one by one; the others only add spans.
RULES = (
    SecretRule("assign", KEYWORD + "[A-Za-z0-9+/_.=-]{12}", b"(?i:(password|passwd|secret|token|api_?key))[\"']? *[:=] *[\"']?([A-Za-z0-9+/_.=-]+)", 2, 12),
    SecretRule("access", "AKIA[A-Z0-9]{14}", b"AKIA[A-Z0-9]+", 0, 18),
    SecretRule("hex", "[0-9a-f]{16}", b"[0-9a-f]+", 0, 16),
    SecretRule("github", "gh[oprsu]_[A-Za-z0-9]{4}", b"gh[oprsu]_[A-Za-z0-9]+", 0, 40),
    SecretRule("slack", "xox[abprs]-[0-9]{4}", b"xox[abprs]-[0-9A-Za-z-]+", 0, 24),
    SecretRule("private_key", "-----BEGIN [A-Z]", b"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----", 0, 1),
)
BASE_KINDS = 3
#: Bytes that the automaton reads one after the other.
PIECE = 1024
SCHEMA = "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string"


class Automaton:
    """``table[state * classes + class_of[byte]]`` is the next state; 0 is the start, ``hit`` accepts."""

    def __init__(self, patterns: tuple[str, ...]):
        self.steps: list[list[tuple[frozenset[int], int]]] = []
        self.free: list[list[int]] = []
        start, self.end = self._state(), self._state()
        for p in patterns:
            self.free[self._part(parser.parse(p), start, False)].append(self.end)
        self._determine(start)

    def _state(self) -> int:
        self.steps.append([])
        self.free.append([])
        return len(self.steps) - 1

    def _part(self, nodes, at: int, fold: bool) -> int:
        """Add states that read ``nodes`` from state ``at``; the state reached."""
        for kind, what in nodes:
            if kind in (op.LITERAL, op.IN):
                chosen = {what} if kind is op.LITERAL else {c for k, v in what for c in ([v] if k is op.LITERAL else range(v[0], v[1] + 1))}
                if fold:
                    chosen |= {ord(x) for c in chosen for x in (chr(c).lower(), chr(c).upper())}
                self.steps[at].append((frozenset(chosen), then := self._state()))
            elif kind is op.SUBPATTERN:
                then = self._part(what[3], at, fold or bool(what[1] & re.IGNORECASE))
            elif kind is op.BRANCH:
                then = self._state()
                for branch in what[1]:
                    self.free[self._part(branch, at, fold)].append(then)
            elif kind is op.MAX_REPEAT:
                least, most, inner = what
                then = at
                for _ in range(least):
                    then = self._part(inner, then, fold)
                if most is op.MAXREPEAT:
                    self.free[then].append(loop := self._state())
                    self.free[self._part(inner, loop, fold)].append(loop)
                    then = loop
                else:
                    last = self._state()
                    for _ in range(most - least):
                        self.free[then].append(last)
                        then = self._part(inner, then, fold)
                    self.free[then].append(last)
                    then = last
            else:
                raise ValueError(f"secret rules can't use {kind}")
            at = then
        return at

    def _closed(self, states: set[int]) -> frozenset[int]:
        todo = list(states)
        while todo:
            for s in self.free[todo.pop()]:
                if s not in states:
                    states.add(s)
                    todo.append(s)
        return frozenset(s for s in states if self.steps[s] or s == self.end)

    def _determine(self, start: int) -> None:
        groups: dict[frozenset, int] = {}
        sets = list({chosen for steps in self.steps for chosen, _ in steps})
        self.class_of = np.array([groups.setdefault(frozenset(i for i, s in enumerate(sets) if b in s), len(groups)) for b in range(256)], np.uint8)
        samples = [int(np.flatnonzero(self.class_of == c)[0]) for c in range(len(groups))]
        origin = self._closed({start})
        known, rows, todo = {origin: 0}, [], [origin]
        after = cache(lambda s, b: frozenset(self._closed({t for chosen, t in self.steps[s] if b in chosen})))
        for states in todo:
            if self.end in states:
                rows.append([known[states]] * len(samples))
                continue
            row = []
            for b in samples:
                then = origin.union(*(after(s, b) for s in states))
                then = frozenset([self.end]) if self.end in then else then
                if then not in known:
                    known[then] = len(todo)
                    todo.append(then)
                row.append(known[then])
            rows.append(row)
        table, part = np.array(rows), np.array([self.end in s for s in todo]).astype(np.int64)
        while True:  # split groups of states until equal states have equal ways on
            _, first, finer = np.unique(np.column_stack([part, part[table]]), axis=0, return_index=True, return_inverse=True)
            finer = finer.ravel()
            if len(first) == part.max() + 1:
                break
            part = finer
        name = np.arange(len(first))
        zero = finer[0]
        name[[0, zero]] = name[[zero, 0]]  # the start becomes state 0; this exchange is its own inverse
        small = name[finer[table[first[name]]]]
        self.classes = len(samples)
        self.hit = int(name[finer[known[frozenset([self.end])]]])
        self.table = (small * self.classes).astype(np.int32).ravel()
        back = (small[np.arange(len(small)) != self.hit] == 0).all(axis=0)
        self.resets = back[self.class_of]

    def _read(self, codes: np.ndarray, start: np.ndarray, size: np.ndarray, state: np.ndarray) -> np.ndarray:
        """The state after each of many pieces of the text, all read side by side from their given states."""
        order = np.argsort(-size)
        place, size, now = start[order], size[order], state[order]
        active = len(size) - np.searchsorted(size[::-1], np.arange(size[0] if len(size) else 0), "right")
        for step, n in enumerate(active):
            now[:n] = self.table[now[:n] + codes[place[:n] + step]]
        state[order] = now
        return state

    def stretches(self, texts: Texts) -> list[tuple[int, int]]:
        """Stretches of the texts in which a pattern occurs, in order.

        Long ones are read in pieces side by side, at first each from the start state.  Where the piece before
        ends in another state, a piece is read again from that one.  What is accepted from the start state is
        accepted from every state, so pieces with a hit need no second reading.
        """
        data = texts.data
        start = np.union1d(texts.at[:-1], np.flatnonzero(self.resets[data]) + 1)
        start = start[start < len(data)]
        size = np.diff(start, append=len(data))
        pieces = -(-size // PIECE)
        owner = np.repeat(np.arange(len(start)), pieces)
        nth = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        place = start[owner] + nth * PIECE
        length, codes, hit = np.minimum(size[owner] - nth * PIECE, PIECE), self.class_of[data], self.hit * self.classes
        entry, end = np.zeros(len(owner), np.int32), np.zeros(len(owner), np.int32)
        todo = np.arange(len(owner))
        while len(todo):
            end[todo] = self._read(codes, place[todo], length[todo], entry[todo])
            before = np.where((nth == 0) | (np.roll(end, 1) == hit), 0, np.roll(end, 1))
            todo = np.flatnonzero((before != entry) & (end != hit))
            entry[todo] = before[todo]
        hits = np.unique(owner[end == hit])
        return [(int(start[k]), int(start[k] + size[k])) for k in hits]


@cache
def automaton(rules: tuple[SecretRule, ...] = RULES) -> Automaton:
    return Automaton(tuple(r.probe for r in rules))


def find_spans(texts: Texts, machine: Automaton, rules: tuple[SecretRule, ...]) -> dict[int, list[tuple[int, int, int]]]:
    """By text: (start, index of the rule, end) of each secret, in characters."""
    found: dict[int, list[tuple[int, int, int]]] = {}
    hits = machine.stretches(texts)
    chars = totals((texts.data & 0xC0) != 0x80) if hits else None
    for first, last in hits:
        part = texts.data[first:last].tobytes()
        owner = int(np.searchsorted(texts.at, first, "right")) - 1
        offset = int(chars[first] - chars[texts.at[owner]])
        for k, rule in enumerate(rules):
            for m in re.finditer(rule.exact, part):
                if m.end(rule.group) - m.start(rule.group) >= rule.size:
                    found.setdefault(owner, []).append((offset + m.start(), k, offset + m.end()))
    return {owner: sorted(spans) for owner, spans in found.items()}


def scan_secrets(docs: DataFrame, rules: tuple[SecretRule, ...] = RULES) -> DataFrame:
    """Count and list the secrets of each document of ``docs`` (doc_id, text).

    Spans are ``kind:start:end`` in characters, the end exclusive, ordered by start and then by rule.
    Each row gives one row, repeated ones too; a null text holds no secrets; other columns are ignored.
    """
    machine = automaton(rules)

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [x.split()[0] for x in SCHEMA.split(", ")]
        nothing = hashlib.sha256(b"").hexdigest()
        for batch in batches:
            counts = np.zeros((BASE_KINDS, len(batch)), np.int64)
            digests, lists = [nothing] * len(batch), [""] * len(batch)
            for first, _, texts in sliced(flat(batch.column(1))):
                for owner, spans in find_spans(texts, machine, rules).items():
                    base = [s for s in spans if s[1] < BASE_KINDS]
                    for _, kind, _ in base:
                        counts[kind, first + owner] += 1
                    digests[first + owner] = hashlib.sha256(_joined(base, rules).encode()).hexdigest()
                    lists[first + owner] = _joined(spans, rules)
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, counts), pa.array(digests, pa.string()), pa.array(lists, pa.string())], names)

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(scanned, SCHEMA)


def _joined(spans: list[tuple[int, int, int]], rules: tuple[SecretRule, ...]) -> str:
    return ",".join(f"{rules[k].kind}:{start}:{end}" for start, k, end in spans)


def mask_secrets(docs: DataFrame, mask: str = "[secret]", rules: tuple[SecretRule, ...] = RULES) -> DataFrame:
    """``docs`` with each secret of ``text`` replaced by ``mask``; all rows and columns stay."""
    machine, column = automaton(rules), docs.columns.index("text")

    def masked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            old, changed = batch.column(column), {}
            for first, _, texts in sliced(flat(old)):
                for owner, spans in find_spans(texts, machine, rules).items():
                    text, parts, done = old[first + owner].as_py(), [], 0
                    for start, _, end in spans:
                        if start >= done:
                            parts += [text[done:start], mask]
                        done = max(done, end)
                    changed[first + owner] = "".join([*parts, text[done:]])
            if changed:
                rows = np.zeros(len(batch), bool)
                rows[list(changed)] = True
                new = pc.replace_with_mask(old, pa.array(rows), pa.array([changed[k] for k in sorted(changed)], old.type))
                batch = batch.set_column(column, batch.schema.field(column), new)
            yield batch

    return docs.mapInArrow(masked, docs.schema)
