"""Secrets in whole texts, found by patterns and by reading assignments.

Three patterns mark well-known forms: values assigned to secret-like names,
access keys and long hexadecimal strings. Beyond them, assignments in source
and configuration syntax (``name = "literal"``, ``name: literal``,
``"name": "literal"``, ``name => literal``, ``name: type = "literal"``,
``table["name"] = "literal"``, ``a, b = "literal", "literal"``) are read as
name-value pairs. Values may be sums of literals and earlier names, in brackets or
not, arguments of a call or blocks of indented lines, so a literal is followed
through the names it is passed to, and each target's name decides how sensitive it
is. Arguments of calls such as ``set_password("literal")`` and passwords in
addresses count as well.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from curbscan.llm.texts import quoted, with_text_columns
from curbscan.sources.tables import read_table

#: Span kinds; spans that start together are listed in this order.
KINDS = ("assign", "access", "hex", "literal")
SPAN_TYPE = "array<struct<kind:string,start:bigint,end:bigint,value_start:bigint>>"

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.ASCII | re.IGNORECASE)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")

#: A type as in ``Optional[str]``, ``&'static str`` or ``string | null``.
_TYPE = r"""[&*]?(?:'\w+[ ])?[A-Za-z_][\w.:]*(?:\[[^="\n]{0,80}\]|<[^="\n]{0,80}>)?[?!]?"""
#: A name, maybe the end of a subscript, maybe a type, and an assignment sign at the start of a value.
#: A sign after a type stands apart or before a quote; otherwise it belongs to a value such as ``a2V5=``.
_TARGET = re.compile(rf"""(?<![\w.\-])([\w.\-]++)["']?(?:[ \t]*\])?[?!]?(?:
    [ \t]*:[ \t]*({_TYPE}(?:[ \t]*\|[ \t]*{_TYPE}){{0,8}})(?:[ \t]+=|=(?=[ \t]*["']))(?![=>])
    |[ \t]+\*?string[ \t]*=(?!=)
    |[ \t]*(?:=>|:=|(\+=)|[:=]))[ \t]*""", re.ASCII | re.VERBOSE)
#: One part of a value: a quoted literal, maybe with a prefix as in ``f"..."``, or a bare one or name.
#: A bare one ends before the next field of a URL query.
_TERM = re.compile(r"""(?:[bfruBFRU]{1,2}(?=["']))?(?:
    "{3}(?P<long>(?:[^"\\]|\\.|"(?!""))*+)"{3}|'{3}(?P<long_single>(?:[^'\\]|\\.|'(?!''))*+)'{3}
    |"(?P<double>(?:[^"\\\n]|\\.)*)"|'(?P<single>(?:[^'\\\n]|\\.)*)'
    |(?P<bare>(?:[^\s"',;(){}\[\]&]|&(?![\w.\-]+=))+))""", re.VERBOSE | re.DOTALL)
_PLUS = re.compile(r"[ \t]*\+[ \t]*(?=[\w\"'])")
#: In round brackets, a sum goes on over lines and literals may stand side by side.
_OPEN = re.compile(r"\(\s*")
_PLUS_IN_BRACKETS = re.compile(r"\s*(?:\+\s*(?=[\w\"'])|(?=[bfruBFRU]{0,2}[\"']))")
_COMMA = re.compile(r"\s*,\s*")
#: A call whose first argument is a literal, and parts of names of functions whose first argument is only a name.
_CALL = re.compile(r"""(?<![\w.\-])([\w.\-]++)\((?=["'])""", re.ASCII)
_LOOKUP = {"get", "getenv", "env", "environ", "lookup", "fetch", "find", "read", "load", "has"}
#: Names before the last one of ``a, b = ...``.
_NAMES_BEFORE = re.compile(r"[ \t]*(?:[A-Za-z_]\w*[ \t]*,[ \t]*)+", re.ASCII)
#: The start of a YAML block, whose lines are indented further than its name.
_BLOCK = re.compile(r"[|>][+\-\d]*[ \t]*\n")
_LINE = re.compile(r"([ \t]*)([^\n]*?)[ \t\r]*(?:\n|\Z)")
#: The password in ``scheme://user:password@host``.
_ADDRESS = re.compile(r"""://[^\s/:@"']*:([^\s/@"']+)@""")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])|\d+")
#: How strongly parts of a name speak for a secret value.
SENSITIVE = {"password": 1.0, "passwd": 1.0, "pwd": 1.0, "passphrase": 1.0, "pass": 0.8, "secret": 1.0,
             "token": 0.9, "apikey": 1.0, "credential": 0.9, "credentials": 0.9, "auth": 0.7, "private": 0.6,
             "access": 0.4, "api": 0.4, "key": 0.4, "client": 0.2, "signing": 0.5, "encryption": 0.5, "ssh": 0.3,
             "master": 0.3}
#: Marks of placeholders, addresses and prose; none is longer than ``EDGE`` + 1.
_WEAK = re.compile(r"example|changeme|placeholder|your[_-]|://|\s", re.IGNORECASE)
EDGE = 10


def name_sensitivity(name: str) -> float:
    """0 to 1: how much a target's name says that its value is secret."""
    return min(1.0, sum(SENSITIVE.get(part.lower(), 0.0) for part in set(_NAME_PART.findall(name))))


def is_lookup(function: str) -> bool:
    """Does a function look up what its first argument names, as in ``os.getenv("PASSWORD")``?"""
    return not _LOOKUP.isdisjoint(part.lower() for part in _NAME_PART.findall(function))


class Traits(NamedTuple):
    """What the strength of a value depends on; that of a sum follows from its parts'."""

    counts: Counter
    head: str
    tail: str
    weak: bool

    @classmethod
    def of(cls, value: str) -> Traits:
        return cls(Counter(value), value[:EDGE], value[-EDGE:], bool(_WEAK.search(value)))

    def plus(self, other: Traits) -> Traits:
        counts = Counter(self.counts)
        counts.update(other.counts)
        if counts.total() > 2 ** 40:  # sums of sums can double without end; only the proportions matter then
            counts = Counter({c: -(-n // 2 ** 20) for c, n in counts.items()})
        return Traits(counts, (self.head + other.head)[:EDGE], (self.tail + other.tail)[-EDGE:],
                      self.weak or other.weak or bool(_WEAK.search(self.tail + other.head)))

    def strength(self) -> float:
        """0 to 1: how much a value looks like a generated or chosen secret."""
        size = self.counts.total()
        if size < 8 or self.weak or self.head[0] in "<$%{[" or len({c.lower() for c in self.counts}) == 1:
            return 0.0
        bits = -sum(n / size * math.log2(n / size) for n in self.counts.values())
        found = "".join(self.counts)
        classes = sum(bool(re.search(p, found)) for p in ("[a-z]", "[A-Z]", "[0-9]", "[^A-Za-z0-9]"))
        return min(1.0, bits * size / 60) * (0.4 if classes == 1 else 1.0)


class Sum:
    """A value made of several parts: spans of literals and earlier sums."""

    __slots__ = ("parts", "traits")

    def __init__(self, parts: list, traits: Traits):
        self.parts, self.traits = parts, traits


def assigned_secrets(text: str, threshold: float = 0.5, begun: frozenset[int] = frozenset()) -> list[tuple[int, int]]:
    """Spans of literals that reach a sensitive name, directly or through other names.

    Quoted literals that start at an offset in ``begun`` are known to be secret.
    Sums refer to the values they are made of, so each literal is read and
    reported once, however many sums it is part of.
    """
    known: dict[str, tuple[int, int] | Sum] = {}
    found: set[tuple[int, int]] = set()

    def traits(part: tuple[int, int] | Sum) -> Traits:
        return part.traits if isinstance(part, Sum) else Traits.of(text[slice(*part)])

    def arguments(function: str, at: int) -> tuple[list, int]:
        """The literals and known names that a call is given, up to its first argument with a name."""
        parts, skipped = [], is_lookup(function)
        while (term := _TERM.match(text, at)) and "=" not in (term["bare"] or ""):
            if not skipped:
                if term["bare"] is None:
                    parts.append(term.span(term.lastgroup))
                elif term["bare"] in known:
                    parts.append(known[term["bare"]])
            skipped, at = False, term.end()
            if not (comma := _COMMA.match(text, at)):
                break
            at = comma.end()
        return parts, at

    def value_at(at: int) -> tuple[list, int]:
        """The parts of the value that starts at ``at``, and where it ends."""
        parts, more = [], _PLUS
        if opened := _OPEN.match(text, at):
            at, more = opened.end(), _PLUS_IN_BRACKETS
        while term := _TERM.match(text, at):
            at, bare = term.end(), term["bare"]
            if bare is None:
                parts.append(term.span(term.lastgroup))
                if parts[-1][0] in begun:
                    found.add(parts[-1])
            elif text.startswith("(", at):
                given, at = arguments(bare, at + 1)
                parts += given
                at += text.startswith(")", at)
            else:
                parts.append(known.get(bare) or term.span("bare"))
            if not (plus := more.match(text, at)):
                break
            at = plus.end()
        return parts, at + (opened is not None and text.startswith(")", at))

    def block_at(at: int, name_at: int) -> tuple[list, int]:
        """The lines of a block; marks around a key are no part of it."""
        parts, outer = [], _LINE.match(text, text.rfind("\n", 0, name_at) + 1).end(1)
        outer -= text.rfind("\n", 0, name_at) + 1
        while at < len(text) and (line := _LINE.match(text, at)) and (not line[2] or len(line[1]) > outer):
            if line[2] and not line[2].startswith("-----"):
                parts.append(line.span(2))
            at = line.end()
        return parts, at

    def assign(name: str, kind: str, parts: list) -> None:
        parts = list(dict.fromkeys(parts))
        if not parts:
            return
        value = parts[0] if len(parts) == 1 else Sum(parts, reduce(Traits.plus, map(traits, parts)))
        known[name] = value
        # A type can say it too, as in ``key: SecretStr = ...``; after a label it is the name itself.
        sensitive = max(name_sensitivity(name), name_sensitivity(kind))
        if sensitive and sensitive * traits(value).strength() >= threshold:
            reached = [value]
            while reached:
                part = reached.pop()
                if isinstance(part, Sum):
                    reached += part.parts
                    part.parts = []  # reported now
                elif part[1] > part[0]:
                    found.add(part)

    at = 0
    while target := _TARGET.search(text, at):
        before, at, name = at, target.end(), target[1]
        line = max(before, text.rfind("\n", before, target.start()) + 1)
        if _NAMES_BEFORE.fullmatch(text, line, target.start()):
            for other in text[line:target.start()].split(",")[:-1]:
                parts, at = value_at(at)
                assign(other.strip(), "", parts)
                if not (comma := _COMMA.match(text, at)):
                    break
                at = comma.end()
            else:
                parts, at = value_at(at)
                assign(name, "", parts)
        elif block := _BLOCK.match(text, at):
            parts, at = block_at(block.end(), target.start())
            assign(name, "", parts)
        else:
            parts, at = value_at(at)
            assign(name, target[2] or "", ([known[name]] if target[3] and name in known else []) + parts)
    for call in _CALL.finditer(text):
        if name_sensitivity(call[1]) and not is_lookup(call[1]):
            for part in arguments(call[1], call.end())[0]:
                if not isinstance(part, Sum) and name_sensitivity(call[1]) * traits(part).strength() >= threshold:
                    found.add(part)
    found.update(m.span(1) for m in _ADDRESS.finditer(text) if traits(m.span(1)).strength() >= threshold)
    return sorted(found)


def find_secrets(text: str | None) -> list[dict]:
    """All spans of a text in order of start and kind; offsets count code points, ends are exclusive."""
    if not text:
        return []
    signs = ":" in text or "=" in text or "(" in text
    spans = [("hex", m.start(), m.end(), m.start()) for m in _HEX.finditer(text)]
    if "AKIA" in text:
        spans += [("access", m.start(), m.end(), m.start()) for m in _ACCESS.finditer(text)]
    if signs:
        spans += [("assign", m.start(), m.end(), m.start(2)) for m in _ASSIGN.finditer(text) if len(m[2]) >= 12]
        base = list(spans)
        begun = frozenset(value for kind, _, _, value in base if kind == "assign")
        # A pattern's value may end within a literal, which then counts as well.
        spans += [("literal", a, b, a) for a, b in assigned_secrets(text, begun=begun)
                  if not any(value <= a and b <= end for _, _, end, value in base)]
    spans.sort(key=lambda s: (s[1], KINDS.index(s[0])))
    return [dict(zip(("kind", "start", "end", "value_start"), s)) for s in spans]


def redact(text: str | None, spans: list[dict], mark: str = "[REDACTED]") -> str | None:
    """``text`` with the value of every span replaced by ``mark``; overlapping values become one."""
    parts, at = [], 0
    for start, end in sorted((s["value_start"], s["end"]) for s in spans):
        if start >= at:
            parts += [text[at:start], mark]
        at = max(at, end)
    return "".join(parts) + text[at:] if parts else text


def with_secrets(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with the column ``secrets``: the spans found in each whole text.

    Null and empty texts have none. Rows are read one by one, so repeated rows
    and null keys need no care; an input column called ``secrets`` is replaced.
    """
    schema = StructType.fromDDL(f"secrets {SPAN_TYPE}")
    return with_text_columns(docs, text_col, schema, lambda: lambda text: {"secrets": find_secrets(text)})


def with_secrets_redacted(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with secret values replaced in the text; every row stays, null texts stay null."""
    result = with_text_columns(
        docs.withColumn("_original", quoted(text_col)), "_original", StructType.fromDDL("_redacted string"),
        lambda: lambda text: {"_redacted": redact(text, find_secrets(text))})
    return result.withColumn(text_col, F.col("_redacted")).select(*[quoted(c) for c in docs.columns])


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of pattern matches of each kind per document, with all spans as text."""
    found = with_secrets(read_table(spark, data_dir, "documents").select("doc_id", "text"))

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    patterns = F.filter("secrets", lambda s: s.kind != "literal")

    def count(kind):
        return F.size(F.filter("secrets", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, KINDS[:3]), F.sha2(joined(patterns), 256).alias("base_sha256"),
                        joined(F.col("secrets")).alias("spans"))
