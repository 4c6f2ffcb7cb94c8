"""Personal data in texts: patterns propose spans, checks confirm them, words nearby adjust the score."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripcraft.llm.arrow import texts


class Span(NamedTuple):
    """A find: kind, first code point, end (exclusive), and how sure it is from 0 to 1."""

    kind: str
    start: int
    end: int
    score: float


#: Kinds that count wherever their pattern and check hold; the others also need a score of LEAST_SCORE.
BASE_KINDS = ("email", "ip", "card", "phone")
LEAST_SCORE = 0.7

#: Words that make a kind likelier when they stand within CONTEXT code points before the span.
CONTEXT = 40
NEARBY = {
    "email": ("mail", "contact", "write"),
    "ip": ("ip", "address", "host", "server"),
    "card": ("card", "visa", "credit", "payment"),
    "phone": ("phone", "tel", "call", "mobile", "fax"),
    "iban": ("iban", "account", "bank", "transfer"),
    "ssn": ("ssn", "social security", "taxpayer"),
}

_EMAIL_NAME = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_EMAIL_HOST = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# The possessive runs and the look-behinds keep a long run of digits from being tried at each of its digits.
_IP = re.compile(r"[0-9](?<![0-9][0-9])[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN = re.compile(r"[A-Z](?<![A-Za-z0-9][A-Z])[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])")
_SSN = re.compile(r"[0-9](?<![0-9-][0-9])[0-9]{2}-[0-9]{2}-[0-9]{4}(?![0-9-])")


def luhn(digits: str) -> bool:
    """Payment card checksum."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def mod97(iban: str) -> bool:
    """Bank account checksum: country and check digits moved to the end, letters as 10 to 35."""
    return int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1


def _digits(text: str) -> str:
    return "".join(c for c in text if c in "0123456789")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost addresses that do not overlap, searched from each at sign outwards."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _EMAIL_NAME:
            start -= 1
        host = _EMAIL_HOST.match(text, at + 1) if start < at else None
        if host:
            free = host.end()
            yield start, free
        at = text.find("@", max(at + 1, free))


def _matching(pattern: re.Pattern[str], check: Callable[[str], bool]) -> Callable[[str], Iterator[tuple[int, int]]]:
    return lambda text: (m.span() for m in pattern.finditer(text) if check(m[0]))


_FINDERS: dict[str, tuple[float, Callable[[str], Iterator[tuple[int, int]]]]] = {
    "email": (0.9, _emails),
    "ip": (0.7, _matching(_IP, lambda t: all(int(p[-4:]) <= 255 and len(p.lstrip("0")) <= 3 for p in t.split(".")))),
    "card": (0.9, _matching(_CARD, lambda t: 16 <= len(d := _digits(t)) <= 19 and luhn(d))),
    "phone": (0.7, _matching(_PHONE, lambda t: 8 <= len(_digits(t)) <= 15)),
    "iban": (0.7, _matching(_IBAN, lambda t: 15 <= len(i := t.replace(" ", "")) <= 34 and mod97(i))),
    "ssn": (0.4, _matching(_SSN, lambda t: t[:3] not in ("000", "666") and t[0] != "9" and t[4:6] != "00" and t[7:] != "0000")),
}


def find_spans(text: str) -> list[Span]:
    """All confirmed spans, by kind as listed, then by start."""
    found = []
    for kind, (score, finder) in _FINDERS.items():
        for start, end in finder(text):
            before = text[max(0, start - CONTEXT) : start].lower()
            sure = min(1.0, score + 0.3 * any(w in before for w in NEARBY[kind]))
            if kind in BASE_KINDS or sure >= LEAST_SCORE:
                found.append(Span(kind, start, end, sure))
    return found


def redact(text: str) -> str:
    """The text with each span replaced by its kind in angle brackets; overlapping spans become one."""
    out, done = [], 0
    for kind, start, end, _ in sorted(find_spans(text), key=lambda s: (s.start, -s.end)):
        if start >= done:
            out += [text[done:start], f"<{kind.upper()}>"]
        done = max(done, end)
    return "".join([*out, text[done:]]) if out else text


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Spans in each text of ``docs`` (doc_id, text): doc_id and an array of kind, start, end, score.

    Places count code points. Null and empty texts have no spans; repeated doc_ids
    keep a row each.
    """
    kinds = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [[s._asdict() for s in find_spans(t)] for t in texts(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(spans, kinds)], ["doc_id", "spans"])

    chosen = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return chosen.mapInArrow(scan, "doc_id bigint, spans array<struct<kind:string,start:bigint,end:bigint,score:double>>")


def written(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def redact_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced; all other columns stay as they are."""

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index("text")
            new = pa.array([t and redact(t) for t in batch.column(at).to_pylist()], batch.schema.field(at).type)
            yield batch.set_column(at, batch.schema.field(at), new)

    return docs.mapInArrow(replace, docs.schema)
