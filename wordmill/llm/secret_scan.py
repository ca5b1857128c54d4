"""Secrets in source code, configuration and prose.

A light lexer reads each text as name-literal pairs: assignments with or without
a type, mapping entries, subscripts, YAML blocks, XML elements, setters and flags,
also those inside quoted literals such as connection strings.  Literals are joined
over ``+`` and followed through names that were given a literal earlier in the
text, so a key kept in a neutral constant counts once that constant reaches a
sensitive name.  A literal is a secret if its name is sensitive and
its characters look random enough.  Fixed patterns for assignments to the
usual names, cloud access keys and long hexadecimal runs are always reported.
"""

from __future__ import annotations

import math
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tokens import blocks, large_texts


def _either_case(words: str) -> str:
    return re.sub("[a-z]", lambda m: f"[{m[0]}{m[0].upper()}]", words)


#: Fixed patterns by kind; an assignment's value is its second group.
ASSIGN = re.compile("(" + _either_case("password|passwd|secret|token|api_?key") +
                    r""")["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
KINDS = ("assign", "access", "hex", "literal")

#: How strongly a part of a name tells that it holds a secret.
SENSITIVE = {
    "password": 1.0, "passwd": 1.0, "pwd": 1.0, "passphrase": 1.0, "secret": 1.0, "apikey": 1.0, "privatekey": 1.0,
    "accesskey": 1.0, "credential": 0.9, "credentials": 0.9, "token": 0.9, "auth": 0.7, "bearer": 0.8,
    "signingkey": 1.0, "encryptionkey": 1.0, "pass": 0.7, "key": 0.5,
}
#: Least product of name weight and literal randomness (bits a character) of a secret.
LEAST_SCORE = 2.0

#: Quoted literals: with escaped quotes around them, as in JSON kept in a string, with three quotes, or plain.
_QUOTED = (r"""(?:\\++"[^"\\\n]*+\\++"|\\++'[^'\\\n]*+\\++'|""" r'"""(?:[^"]|"(?!""))*+"""' r"""|\'\'\'(?:[^']|'(?!''))*+\'\'\'"""
           r"""|"(?:[^"\\\n]|\\.)*+"|'(?:[^'\\\n]|\\.)*+'|`[^`]*+`)""")
_LITERAL = rf"(?:{_QUOTED}|[A-Za-z0-9+/_.=$-]++)"
#: Between a name and its literal: the rest of a subscript, then a sign, or a type and an equals sign.
_SIGN = (r"""(?:\\*+["'])?+\]?+(?:[ \t]*+:[ \t]*+[A-Za-z_][A-Za-z0-9_.|<>\[\], \t]*+=(?!=)"""
         r"|[ \t]*+(?::=|=>|=|:))")
#: A second word before an equals sign is the name or its type, as languages have it.
_SECOND = r"(?:[ \t]++[A-Za-z_*\[][A-Za-z0-9_.*\[\]]*+(?=[ \t]*+=(?!=)))?+"
#: A literal may stand in parentheses, or on indented lines below its name as in YAML.
_PAIR = re.compile(rf"(?<![A-Za-z0-9_.-])-*+([A-Za-z_][A-Za-z0-9_.-]*+{_SECOND}){_SIGN}(?:[ \t]|\([ \t\r\n]*+)*+"
                   rf"(?:[|>][+-]?[ \t]*+(?=[\r\n]))?+((?:\r?\n[ \t]++[^\s:]++(?=[ \t]*+(?:[\r\n]|\Z)))++"
                   rf"|{_LITERAL}(?:[ \t]*+\+[ \t]*+{_LITERAL})*+)")
#: Other places of a name and its literal, each with a piece of text that it cannot do without.
_PLACES = [
    # a flag whose value is the next argument
    ("--", re.compile(rf"(?<![A-Za-z0-9_.-])--([A-Za-z_][A-Za-z0-9_.-]*+)[ \t]++(?!-)({_LITERAL})")),
    # an XML element
    ("</", re.compile(r"<([A-Za-z_][A-Za-z0-9_.:-]*+)(?:[ \t][^<>\n]*+)?+>[ \t\r\n]*+([^<>\s]++)[ \t\r\n]*+</")),
    # a setter, and a call with a name and its value
    ("(", re.compile(rf"(?<![A-Za-z0-9_])set([A-Z_][A-Za-z0-9_]*+)\([ \t]*+({_QUOTED})[ \t]*+\)")),
    ("(", re.compile(rf"""\([ \t]*+["']([A-Za-z_][A-Za-z0-9_.-]*+)["'][ \t]*+,[ \t]*+({_QUOTED})""")),
]
_PART = re.compile(_LITERAL)
_QUOTES = re.compile(r"""\\*+(?:"{3}|'{3}|["'`])""")
_NAME_PART = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
_NAME = re.compile(r"\$?[A-Za-z_][A-Za-z0-9_.]*")


def name_weight(name: str) -> float:
    """How sensitive a name is, from its parts and neighbouring pairs of parts."""
    parts = [p.lower() for p in _NAME_PART.findall(name)]
    return max((SENSITIVE.get(p, 0.0) for p in [*parts, *(a + b for a, b in zip(parts, parts[1:]))]), default=0.0)


class Literal:
    """A literal at a span of the text, or one joined from ``parts``, which other literals may share.

    ``chars`` counts its characters, so that a long chain of joins is never spelt out.
    """

    def __init__(self, start: int, end: int, text: str, parts: tuple[Literal, ...] = ()):
        self.start, self.end, self.text, self.parts = start, end, text, parts
        self.titled = text.istitle()
        self._chars: Counter | None = None

    @classmethod
    def joined(cls, parts: list[Literal]) -> Literal:
        if len(parts) == 1:
            return parts[0]
        out = cls(0, 0, "", tuple(parts))
        out._chars = Counter()
        for part in parts:
            out.titled = part.titled if not out._chars else out.titled and "".join(part.chars).islower()
            out._chars.update(part.chars)
        return out

    @property
    def chars(self) -> Counter:
        if self._chars is None:
            self._chars = Counter(self.text)
        return self._chars

    def randomness(self) -> float:
        """Entropy of the characters in bits, 0 for short literals and for plain words."""
        length, distinct = sum(self.chars.values()), "".join(self.chars)
        if length < 8 or distinct.isalpha() and (distinct.islower() or self.titled) or " " in distinct:
            return 0.0
        return -sum(c / length * math.log2(c / length) for c in self.chars.values() if c / length)


def _inside(text: str, start: int, end: int) -> tuple[int, int]:
    """The span of a literal without its quotes."""
    quotes = _QUOTES.match(text, start, end)
    width = quotes.end() - start if quotes else 0
    return (start + width, end - width) if 2 * width <= end - start else (start + 1, end - 1)


def _pairs(text: str, start: int, end: int):
    """Matches of name-literal pairs, those inside a quoted literal before the pair it belongs to."""
    for pair in _PAIR.finditer(text, start, end):
        for part in _PART.finditer(text, *pair.span(2)):
            if part[0][0] in "\"'`\\" and ("=" in part[0] or ":" in part[0]):
                yield from _pairs(text, *_inside(text, *part.span()))
        yield pair


def _assigned(text: str):
    """Spans of literals that reach a sensitive name: (start, end, name)."""
    constants: dict[str, Literal] = {}
    secrets: list[tuple[Literal, str]] = []

    def check(name: str, literal: Literal):
        weight = name_weight(name)
        if weight and weight * literal.randomness() >= LEAST_SCORE:
            secrets.append((literal, name))

    for pair in _pairs(text, 0, len(text)):
        parts = []
        for part in _PART.finditer(text, *pair.span(2)):
            value, start, end = part[0], part.start(), part.end()
            if value == "+":
                continue
            if value[0] in "\"'`\\":
                start, end = _inside(text, start, end)
                parts.append(Literal(start, end, text[start:end]))
            elif _NAME.fullmatch(value) and (known := constants.get(value.lstrip("$"))):
                parts.append(known)
            else:
                parts.append(Literal(start, end, value))
        literal, names = Literal.joined(parts), pair[1].split()
        constants.update(dict.fromkeys(names, literal))
        check(max(names, key=name_weight), literal)
    for needed, place in _PLACES:
        for found in place.finditer(text) if needed in text else ():
            start, end = _inside(text, *found.span(2))
            check(found[1], Literal(start, end, text[start:end]))
    # Each literal is visited once, for the last name that it reaches.
    seen = set()
    for literal, name in reversed(secrets):
        open_ = [literal]
        while open_:
            literal = open_.pop()
            if id(literal) not in seen:
                seen.add(id(literal))
                open_ += literal.parts
                if literal.text:
                    yield literal.start, literal.end, name


def find_secrets(text: str) -> list[tuple[str, int, int, str]]:
    """All spans as (kind, start, end, name), by start and then by kind as in ``KINDS``."""
    found = {("access", m.start(), m.end()): "" for m in ACCESS.finditer(text)}
    found |= {("hex", m.start(), m.end()): "" for m in HEX.finditer(text)}
    if ":" in text or "=" in text:
        found |= {("assign", m.start(), m.end()): m[1] for m in ASSIGN.finditer(text) if len(m[2]) >= 8}
    if any(c in text for c in (":", "=", "--", "</", "(")):
        found |= {("literal", start, end): name for start, end, name in _assigned(text)}
    return sorted(((*span, name) for span, name in found.items()), key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


_SPANS = "array<struct<kind: string, start: int, end: int, name: string>>"
_ARROW = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("name", pa.string())]))


def _scan(batches):
    for batch in batches:
        texts = large_texts(batch.column(1))
        for first, last in blocks(texts):
            spans = [[dict(zip(("kind", "start", "end", "name"), s)) for s in find_secrets(t)]
                     for t in texts.slice(first, last - first).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(first, last - first), pa.array(spans, _ARROW)], ["id", "secrets"])


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id and ``secrets``, an array of (kind, start, end, name).

    Offsets count code points, ends are exclusive.  Null and empty texts have
    none, repeated rows come back as often as they came, and other columns are
    ignored.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    found = docs.mapInArrow(_scan, f"id {docs.schema['id'].dataType.simpleString()}, secrets {_SPANS}")
    return found.withColumnRenamed("id", id_col)


def _redact(batches):
    for batch in batches:
        at = batch.schema.get_field_index("text")
        texts = large_texts(batch.column(at))
        for first, last in blocks(texts):
            part = batch.slice(first, last - first)
            out = []
            for text in part.column(at).to_pylist():
                kept, done = [], 0
                for kind, start, end, _ in find_secrets(text or ""):
                    if kind == "assign":
                        start = ASSIGN.match(text, start).start(2)
                    if end > done:
                        kept += [text[done:start], "[SECRET]"] if start >= done else []
                        done = end
                out.append("".join([*kept, text[done:]]) if done else text)
            yield part.set_column(at, part.schema.field(at), pa.array(out, part.schema.field(at).type))


def redact_secrets(docs: DataFrame) -> DataFrame:
    """The same rows and columns, with every secret in ``text`` replaced by ``[SECRET]``.

    The name an assignment gives its secret stays.  Texts without secrets,
    nulls among them, are left as they are.
    """
    return docs.mapInArrow(_redact, docs.schema)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts by kind, and the spans as text and as a digest."""
    found = scan_secrets(spark.read.parquet(f"{data_dir}/documents.parquet"))
    joined = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    base = F.filter("secrets", lambda s: s["kind"] != "literal")
    return found.select(
        "doc_id", *[count(kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")],
        F.sha2(joined(base), 256).alias("base_sha256"), joined("secrets").alias("spans"),
        count("literal").alias("n_literal"), F.col("secrets")["name"].alias("names"))
