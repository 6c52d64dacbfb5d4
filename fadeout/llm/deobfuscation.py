"""Transducers that deobfuscate text while tracking each character's source offset.

``ｊоhn [at] example (dot) com`` becomes ``john@example.com``, and ``four one one one`` becomes ``4111``. Each
transducer yields its edits from left to right. A span in the final output can be mapped back through all
of them to the corresponding span in the source.
"""

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from typing import NamedTuple

# Cyrillic and Greek letters, and punctuation, that look like ASCII but do not decompose to it.
HOMOGLYPHS = {
    "авекмнорстухіјѕԁһӏԛԝ": "abekmhopctyxijsdhlqw",
    "АВЕКМНОРСТУХІЈЅ": "ABEKMHOPCTYXIJS",
    "αικνορτυχ": "aikvoptux",
    "ΑΒΕΖΗΙΚΜΝΟΡΤΥΧ": "ABEZHIKMNOPTYX",
    "‐‑‒–—−": "------",
    "。｡·•": "....",
}
# The words for the digits 0 to 9 in English, German, French and Spanish.
DIGIT_WORDS = (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)
AT_WORDS = "at|arroba|arobase"
DOT_WORDS = "dot|punkt|point|punto"


class Edit(NamedTuple):
    """A span of a transducer's input and its replacement."""

    start: int
    end: int
    replacement: str


class Rewrite:
    """The ``text`` produced by sorted, non-overlapping edits, with an offset mapping back to the source."""

    def __init__(self, source: str, edits: Iterable[Edit]):
        self._edits, self._starts = list(edits), []
        parts, source_pos, output_pos = [], 0, 0
        for start, end, replacement in self._edits:
            parts += [source[source_pos:start], replacement]
            self._starts.append(output_pos + start - source_pos)
            source_pos = end
            output_pos = self._starts[-1] + len(replacement)
        self.text = "".join([*parts, source[source_pos:]])

    def origin(self, position: int) -> tuple[int, int]:
        """Return the source span that produced the character at ``position``."""
        n_prior_edits = bisect_right(self._starts, position)
        if n_prior_edits:
            edit = self._edits[n_prior_edits - 1]
            offset_after_edit = (
                position - self._starts[n_prior_edits - 1] - len(edit.replacement)
            )
            if offset_after_edit < 0:
                return edit.start, edit.end
            position = edit.end + offset_after_edit
        return position, position + 1


class NormalisedText:
    """The ``text`` produced by applying all transducers in order."""

    def __init__(self, source: str):
        self.text, self._rewrites = source, []
        for transducer in (homoglyph_edits, digit_edits, at_edits, dot_edits):
            self._rewrites.append(Rewrite(self.text, transducer(self.text)))
            self.text = self._rewrites[-1].text

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Map a non-empty span of ``text`` back to its span in the source."""
        for rewrite in reversed(self._rewrites):
            start = rewrite.origin(start)[0]
            end = rewrite.origin(end - 1)[1]
        return start, end


_HOMOGLYPH_TO_ASCII = {
    glyph: char
    for glyphs, chars in HOMOGLYPHS.items()
    for glyph, char in zip(glyphs, chars, strict=True)
}
_WORD_TO_DIGIT = {
    word: str(digit)
    for words in DIGIT_WORDS
    for digit, word in enumerate(words.split())
}

_NOT_LATIN = re.compile(r"[^\x00-\x7f\xc0-ɏ]")
_DIGIT_WORD = re.compile(rf"\b(?:{'|'.join(_WORD_TO_DIGIT)}|plus)\b")


def _bracketed_pattern(pattern: str) -> str:
    return rf" {{0,3}}[\[({{<] ?(?:{pattern}) ?[\])}}>] {{0,3}}"


_DOT = rf"(?:{_bracketed_pattern(DOT_WORDS + '|[.]')}| {{1,3}}(?:{DOT_WORDS}|[.]) {{1,3}}|[_-](?:{DOT_WORDS})[_-])"
_SEPARATOR = rf"(?:{_DOT}|[ ().,-]{{1,3}})"
_DOMAIN_LABELS = r"[a-z0-9-]{1,63}(?:\.[a-z0-9-]{1,63}){0,8}"
_NUMBER_SEPARATOR = re.compile(_SEPARATOR)
_DIGIT_BEFORE = re.compile(rf"(?:[0-9]{_SEPARATOR}|\+ ?)\Z")
_DIGIT_AFTER = re.compile(rf"{_SEPARATOR}[0-9]")
_OBFUSCATED_DOT = re.compile(rf"(?=[ \[({{<_-])(?<=[a-z0-9]){_DOT}(?=[a-z0-9])")
_OBFUSCATED_AT = re.compile(
    rf"(?=[ \[({{<_@-])(?<=[a-z0-9])(?:{_bracketed_pattern(AT_WORDS + '|@')}| @ ?|@ |[_-](?:{AT_WORDS})[_-]"
    rf"| (?P<bare>{AT_WORDS}) )(?={_DOMAIN_LABELS}(?:(?P<spoken>{_DOT})|\.)[a-z]{{2}})(?![\w.%+-]{{0,64}}@)"
)
_MAILBOX = re.compile(r"(?:[a-z][._]?[0-9]+|[a-z0-9][._][a-z]+)\Z")


def homoglyph_edits(text: str) -> Iterator[Edit]:
    """Yield edits that map homoglyphs, compatibility forms and Unicode digits to ASCII and drop format characters."""
    for match in _NOT_LATIN.finditer(text):
        char = match[0]
        if unicodedata.category(char) == "Cf":
            yield Edit(*match.span(), "")
        elif char.isdecimal():
            yield Edit(*match.span(), str(int(char)))
        elif (
            normalised := _HOMOGLYPH_TO_ASCII.get(char)
            or unicodedata.normalize("NFKC", char)
        ).isascii():
            yield Edit(*match.span(), normalised)


def digit_edits(text: str) -> Iterator[Edit]:
    """Yield edits that convert spelled-out digits to numerals, and "plus" before a digit to ``+``.

    A word must be next to another digit word or between digits, as "one" and "un" also occur in ordinary prose.
    """
    text = _lower(text)
    words = list(_DIGIT_WORD.finditer(text))
    separators = [
        False,
        *(
            _NUMBER_SEPARATOR.fullmatch(text, a.end(), b.start())
            for a, b in zip(words, words[1:])
        ),
        False,
    ]
    for word, prev_sep, next_sep in zip(words, separators, separators[1:]):
        start, end = word.span()
        precedes_digit = next_sep or _DIGIT_AFTER.match(text, end)
        if word[0] == "plus":
            if precedes_digit:
                yield Edit(start, end + (text[end] == " "), "+")
        elif (
            prev_sep
            or next_sep
            or precedes_digit
            and _DIGIT_BEFORE.search(text, max(start - 16, 0), start)
        ):
            yield Edit(
                start,
                next_sep.end() if next_sep and not next_sep[0].strip(" ,-") else end,
                _WORD_TO_DIGIT[word[0]],
            )


def at_edits(text: str) -> Iterator[Edit]:
    """Yield edits that replace an obfuscated at sign before a domain with ``@``.

    A bare "at" also occurs in ordinary prose, so it is only replaced if it is uppercase, the domain has an
    obfuscated dot, or the preceding text looks like the local part of an email address.
    """
    lowered = _lower(text)
    for match in _OBFUSCATED_AT.finditer(lowered):
        start, end = match.span()
        is_ambiguous = (
            match["bare"] and not match["spoken"] and not text[start:end].isupper()
        )
        if not is_ambiguous or _MAILBOX.search(lowered, max(start - 64, 0), start):
            yield Edit(start, end, "@")


def dot_edits(text: str) -> Iterator[Edit]:
    """Yield edits that replace a spelled-out, bracketed or spaced dot between letters or digits with ``.``."""
    return (
        Edit(*match.span(), ".") for match in _OBFUSCATED_DOT.finditer(_lower(text))
    )


def _lower(text: str) -> str:
    """Lowercase text, preserving offsets. Only the dotted capital I would otherwise expand to two characters."""
    return text.replace("İ", "i").lower()
