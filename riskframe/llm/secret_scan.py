"""Secret scans with one combined deterministic automaton.

A rule is a head, as a small regular expression, followed by a run of body
characters.  All rules are compiled together: Thompson's construction, subset
construction over classes of bytes, then minimisation into rows of transitions.
One pass over the bytes of a text follows these rows; wherever a rule is met,
its head is traced back by the reversed head automaton and its body is taken to
the end of the run.  Matches of one rule are leftmost and do not overlap; a
match that is too short is dropped, but what it covered is not searched again.

Null and empty texts have no secrets.  Positions count code points, not bytes.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.sources.tables import read_table


@dataclass(frozen=True)
class Rule:
    """A kind of secret: ``head`` then body characters, at least ``least`` of them.

    ``head`` knows literals, classes, groups, ``|``, ``?`` and ``*``.  ``any_case``
    lets ASCII letters of the head stand in either case.
    """

    kind: str
    head: str
    body: str
    least: int
    any_case: bool = False

    @property
    def seen(self) -> int:
        """Body characters after which the automaton reports the rule.

        With a head, any match uses up its text, so the first one counts; runs
        without a head never overlap and are reported when they are long enough.
        """
        return 1 if self.head else self.least


#: Order matters: spans that start together are listed in this order.
RULES = (
    Rule("assign", "(password|passwd|secret|token|api_?key)[\"']? *[:=] *[\"']?", "A-Za-z0-9+/_.=-", 6, True),
    Rule("access", "AKIA", "A-Z0-9", 16),
    Rule("hex", "", "0-9a-f", 24),
    Rule("github", "gh[pousr]_", "A-Za-z0-9", 36),
    Rule("slack", "xox[abeprs]-", "A-Za-z0-9-", 10),
    Rule("google", "AIza", "A-Za-z0-9_-", 35),
    Rule("jwt", "eyJ", "A-Za-z0-9_.-", 40),
    Rule("private_key", "-----BEGIN (RSA |EC |OPENSSH |DSA |)PRIVATE KEY-----\n", "A-Za-z0-9+/=\n", 40),
)
BASE_KINDS = ("assign", "access", "hex")


def byte_class(spec: str) -> frozenset[int]:
    """Bytes of a class such as ``A-Z0-9_``."""
    found, at = set(), 0
    while at < len(spec):
        if at + 2 < len(spec) and spec[at + 1] == "-":
            found.update(range(ord(spec[at]), ord(spec[at + 2]) + 1))
            at += 3
        else:
            found.add(ord(spec[at]))
            at += 1
    return frozenset(found)


class Nfa:
    """States with moves on sets of bytes and free moves."""

    def __init__(self):
        self.moves: list[list[tuple[frozenset[int], int]]] = []
        self.free: list[list[int]] = []

    def state(self) -> int:
        self.moves.append([])
        self.free.append([])
        return len(self.moves) - 1

    def add(self, tree: tuple, start: int) -> int:
        """Attach a parsed expression to a state; return the state where it ends."""
        kind, value = tree
        if kind == "set":
            end = self.state()
            self.moves[start].append((value, end))
            return end
        if kind == "all":
            for part in value:
                start = self.add(part, start)
            return start
        end = self.state()
        if kind == "any":
            for part in value:
                first = self.state()
                self.free[start].append(first)
                self.free[self.add(part, first)].append(end)
        else:
            first = self.state()
            self.free[start] += [first, end]
            last = self.add(value, first)
            self.free[last] += [end, first] if kind == "many" else [end]
        return end

    def reach(self, states: set[int]) -> frozenset[int]:
        """The states and all that free moves lead to."""
        found, todo = set(states), list(states)
        while todo:
            for to in self.free[todo.pop()]:
                if to not in found:
                    found.add(to)
                    todo.append(to)
        return frozenset(found)


def parse(pattern: str, any_case: bool = False) -> tuple:
    """Tree of an expression: set, all (in order), any (one of), maybe, many."""
    at = 0

    def either() -> tuple:
        nonlocal at
        parts = [sequence()]
        while at < len(pattern) and pattern[at] == "|":
            at += 1
            parts.append(sequence())
        return parts[0] if len(parts) == 1 else ("any", parts)

    def sequence() -> tuple:
        nonlocal at
        parts = []
        while at < len(pattern) and pattern[at] not in "|)":
            sign = pattern[at]
            at += 1
            if sign == "(":
                part = either()
                at += 1
            else:
                if sign == "[":
                    end = pattern.index("]", at)
                    chosen = byte_class(pattern[at:end])
                    at = end + 1
                else:
                    chosen = frozenset([ord(sign)])
                if any_case:
                    chosen |= {b ^ 32 for b in chosen if chr(b).isalpha()}
                part = ("set", chosen)
            if at < len(pattern) and pattern[at] in "?*":
                part = ("maybe" if pattern[at] == "?" else "many", part)
                at += 1
            parts.append(part)
        return "all", parts

    return either()


def reversed_tree(tree: tuple) -> tuple:
    """The expression for the same texts read backwards."""
    kind, value = tree
    if kind == "set":
        return tree
    if kind in ("maybe", "many"):
        return kind, reversed_tree(value)
    parts = [reversed_tree(part) for part in value]
    return kind, parts[::-1] if kind == "all" else parts


def deterministic(nfa: Nfa, start: int, ends: dict[int, int], anywhere: bool) -> tuple[list[list[int]], list[int]]:
    """Subset construction and minimisation: a row of 256 next states and a mask of met ends per state.

    With ``anywhere`` a match may begin at every byte.  State 0 is the start.
    """
    columns = [tuple(k for k, moves in enumerate(nfa.moves) for chosen, _ in moves if b in chosen) for b in range(256)]
    alike = {c: b for b, c in reversed(list(enumerate(columns)))}
    of_byte = [alike[c] for c in columns]
    letters = sorted(set(of_byte))
    first = nfa.reach({start})
    number, order, rows = {first: 0}, [first], []
    for states in order:
        row = {}
        for b in letters:
            to = nfa.reach({end for s in states for chosen, end in nfa.moves[s] if b in chosen}
                           | ({start} if anywhere else set()))
            if to not in number:
                number[to] = len(order)
                order.append(to)
            row[b] = number[to]
        rows.append([row[b] for b in letters])
    masks = [sum({ends[s] for s in states if s in ends}) for states in order]
    # states stay apart while their masks or the blocks that they lead to differ
    block = masks
    while True:
        keys: dict[tuple, int] = {}
        new = [keys.setdefault((block[s], *(block[t] for t in rows[s])), len(keys)) for s in range(len(rows))]
        if len(keys) == len(set(block)):
            break
        block = new
    keys = {}
    block = [keys.setdefault(b, len(keys)) for b in block]
    table: list[list[int]] = [[] for _ in keys]
    met = [0] * len(keys)
    place = {b: k for k, b in enumerate(letters)}
    for s, b in enumerate(block):
        if not table[b]:
            table[b] = [block[rows[s][place[of_byte[x]]]] for x in range(256)]
            met[b] = masks[s]
    return table, met


class SecretScanner:
    """All rules compiled into one automaton."""

    def __init__(self, rules: tuple[Rule, ...] = RULES):
        self.rules = rules
        nfa, ends = Nfa(), {}
        start = nfa.state()
        for k, rule in enumerate(rules):
            first = nfa.state()
            nfa.free[start].append(first)
            last = nfa.add(parse(rule.head, rule.any_case), first)
            for _ in range(rule.seen):
                last = nfa.add(("set", byte_class(rule.body)), last)
            ends[last] = 1 << k
        self.table, self.met = deterministic(nfa, start, ends, True)
        self.bodies = [re.compile(b"[" + re.escape(bytes(sorted(byte_class(r.body)))) + b"]*") for r in rules]
        self.heads = []
        for rule in rules:
            nfa = Nfa()
            first = nfa.state()
            last = nfa.add(reversed_tree(parse(rule.head, rule.any_case)), first)
            self.heads.append(deterministic(nfa, first, {last: 1}, False))
        self._link()

    def _link(self):
        """Rows that hold the next rows themselves; the last entry is the mask."""
        self.rows: list[list] = [[] for _ in self.table]
        for row, to, met in zip(self.rows, self.table, self.met):
            row.extend(self.rows[s] for s in to)
            row.append(met)

    def __getstate__(self):
        return {k: v for k, v in self.__dict__.items() if k != "rows"}

    def __setstate__(self, state):
        self.__dict__.update(state)
        self._link()

    def _head_start(self, k: int, data: bytes, end: int, least: int) -> int | None:
        """Leftmost start, from ``least`` on, of a head of rule k that ends at ``end``."""
        table, met = self.heads[k]
        state, best = 0, end if met[0] else None
        dead = next((s for s, row in enumerate(table) if not met[s] and set(row) == {s}), None)
        for at in range(end - 1, least - 1, -1):
            state = table[state][data[at]]
            if state == dead:
                break
            if met[state]:
                best = at
        return best

    def scan(self, text: str | None) -> list[tuple[str, int, int]]:
        """Secrets as (kind, start, end) in code points, by start and then in rule order."""
        if not text:
            return []
        data = text.encode()
        done, found = [0] * len(self.rules), []
        row = self.rows[0]
        for at, byte in enumerate(data, 1):
            row = row[byte]
            if row[256]:
                for k, rule in enumerate(self.rules):
                    if not row[256] >> k & 1 or at <= done[k]:
                        continue
                    body = at - rule.seen
                    start = self._head_start(k, data, body, done[k]) if body >= done[k] else None
                    if start is None:
                        continue
                    done[k] = self.bodies[k].match(data, body).end()
                    if done[k] - body >= rule.least:
                        found.append((start, k, done[k]))
        found.sort()
        if len(data) == len(text):
            return [(self.rules[k].kind, start, end) for start, k, end in found]
        return [(self.rules[k].kind, len(data[:start].decode()), len(data[:end].decode())) for start, k, end in found]


def redact(text: str, spans: list[tuple[str, int, int]]) -> str:
    """The text with each secret replaced by its kind in brackets."""
    out, at = [], 0
    for kind, start, end in spans:
        if start >= at:
            out += [text[at:start], f"[{kind}]"]
        at = max(at, end)
    return "".join([*out, text[at:]])


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """One row per document: doc_id and ``found``, an array of (kind, start, end)."""
    shared = docs.sparkSession.sparkContext.broadcast(SecretScanner(rules))

    @F.pandas_udf("array<struct<kind:string,start:long,end:long>>")
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scanner = shared.value
        for texts in batches:
            yield pd.Series([[{"kind": k, "start": s, "end": e} for k, s, e in scanner.scan(t)] for t in texts],
                            dtype=object)

    return docs.select(F.col(id_col).alias("doc_id"), scan(F.col(text_col).cast("string")).alias("found"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts and a digest of the base kinds, and the spans of all kinds."""
    found = scan_secrets(read_table(spark, folder, "documents"))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    base = F.filter("found", lambda s: s["kind"].isin(*BASE_KINDS))

    def count(kind: str):
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, BASE_KINDS), F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"),
                        listed(F.col("found")).alias("spans"))
