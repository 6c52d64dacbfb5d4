"""Detect and redact PII: email addresses, IP addresses, card numbers and phone numbers.

Each text is scanned as is and again after deobfuscation (:mod:`fadeout.llm.deobfuscation`). Matches from the
second pass are mapped back, so all spans use code point offsets into the original text. Rows are processed
independently with no shuffle, in time linear in the text length.
"""

import re
import string
from bisect import bisect_right
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from fadeout.llm.deobfuscation import NormalisedText
from fadeout.llm.staging import text_or_empty

_LOCAL_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


class Span(NamedTuple):
    """A PII match. ``end`` is exclusive, and ``disguised`` means it was only found after deobfuscation."""

    kind: str
    start: int
    end: int
    disguised: bool


def find_personal_data(documents: DataFrame) -> DataFrame:
    """Add a ``spans`` column from :func:`find_spans`, empty for null text. Duplicate rows are preserved."""
    span_type = pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "disguised": pa.bool_(),
        }
    )

    @arrow_udf(
        "array<struct<kind: string, start: long, end: long, disguised: boolean>>"
    )
    def find_spans_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [find_spans(text.as_py()) for text in texts], pa.list_(span_type)
        )

    return documents.withColumn("spans", find_spans_udf(text_or_empty()))


def redact_personal_data(documents: DataFrame) -> DataFrame:
    """Replace each PII match in ``text`` with a tag such as ``<EMAIL>``. Null text stays null."""

    @arrow_udf("string")
    def redact_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_redact_text(text.as_py()) if text.is_valid else None for text in texts],
            pa.string(),
        )

    return documents.withColumn("text", redact_udf("text"))


def find_spans(text: str) -> list[Span]:
    """Return all PII spans, sorted by kind (in ``PII_TYPES`` order) and then by start offset.

    Plain-text matches are leftmost and do not overlap within a kind. A match that fails validation is dropped,
    and its substrings are not retried. An obfuscated match is added unless a plain-text match of the same kind
    contains it.
    """
    normalised, spans = NormalisedText(text), []
    for kind, finder in _FINDERS.items():
        plain_spans = list(finder(text))
        matches = {Span(kind, *span, False) for span in plain_spans}
        for span in finder(normalised.text) if normalised.text != text else ():
            start, end = normalised.source_span(*span)
            n_before = bisect_right(plain_spans, (start, len(text)))
            if not n_before or plain_spans[n_before - 1][1] < end:
                matches.add(Span(kind, start, end, True))
        spans += sorted(matches)
    return spans


def _redact_text(text: str) -> str:
    parts, cursor = [], 0
    for span in sorted(find_spans(text), key=lambda span: (span.start, -span.end)):
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"<{span.kind.upper()}>"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])


def _find_emails(text: str) -> Iterator[tuple[int, int]]:
    """Yield email spans, matching outward from ``@`` to avoid the usual regex's quadratic time on long words."""
    cursor = 0
    for domain in _DOMAIN.finditer(text):
        start = cursor + len(text[cursor : domain.start()].rstrip(_LOCAL_CHARACTERS))
        if start < domain.start():
            yield start, domain.end()
        cursor = domain.end() if start < domain.start() else start


def _find_ips(text: str) -> Iterator[tuple[int, int]]:
    for match in _IP.finditer(text):
        octets = (octet.lstrip("0") for octet in match[0].split("."))
        if all((len(octet), octet) <= (3, "255") for octet in octets):
            yield match.span()


def _find_cards(text: str) -> Iterator[tuple[int, int]]:
    for match in _CARD.finditer(text):
        digits = [
            int(character) for character in reversed(match[0]) if character.isdigit()
        ]
        luhn_sum = sum(digits[::2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[1::2]
        )
        if 16 <= len(digits) <= 19 and luhn_sum % 10 == 0:
            yield match.span()


def _find_phones(text: str) -> Iterator[tuple[int, int]]:
    return (
        match.span()
        for match in _PHONE.finditer(text)
        if 8 <= sum(map(str.isdigit, match[0])) <= 15
    )


_FINDERS = {
    "email": _find_emails,
    "ip": _find_ips,
    "card": _find_cards,
    "phone": _find_phones,
}
PII_TYPES = tuple(_FINDERS)
