"""Normalize obfuscated spellings and match weighted terms in the result using Aho-Corasick."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterable, Mapping
from itertools import chain, product
from operator import itemgetter

import ahocorasick

# Lowercase Cyrillic, Greek and Latin letters that resemble ASCII letters in upper or lower case.
_HOMOGLYPHS = {
    "a": "аαɑ",
    "b": "вβ",
    "c": "сς",
    "d": "ԁđ",
    "e": "еε",
    "g": "ɡ",
    "h": "нһ",
    "i": "іιı",
    "j": "ј",
    "k": "кκ",
    "l": "ӏł",
    "m": "мμ",
    "n": "η",
    "o": "оοø",
    "p": "рρ",
    "s": "ѕ",
    "t": "тτ",
    "u": "υ",
    "v": "ν",
    "w": "ԝω",
    "x": "хχ",
    "y": "уγ",
    "z": "ζ",
}
# Leetspeak substitutions. The digit 1 is ambiguous (i or l), so the matcher resolves it.
_LEET_DIGITS = {"0": "o", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g"}

_HOMOGLYPH_TRANSLATION = str.maketrans(
    {glyph: letter for letter, glyphs in _HOMOGLYPHS.items() for glyph in glyphs}
    | {chr(code): " " for code in range(128) if not chr(code).isalnum()}
)
# Maps each accented Latin, Greek or Cyrillic letter to a single normalized base letter.
_BASE_LETTER_TRANSLATION = {
    code: parts[0].translate(_HOMOGLYPH_TRANSLATION)
    for code in (*range(0xC0, 0x500), *range(0x1E00, 0x2000))
    if len(parts := unicodedata.normalize("NFD", chr(code))) > 1
}
_LEET_TRANSLATION = str.maketrans(_LEET_DIGITS)
_COMBINING_OR_INVISIBLE = re.compile("[\u00ad\u0300-\u036f\u200b-\u200f\u2060\ufeff]+")
_AT_INSIDE_WORD = re.compile(r"@(?<=\w@)(?=\w)")
_DOLLAR_BEFORE_LETTER = re.compile(r"\$(?<!\$\$)(?=\d*[^\W\d])")
_SEPARATOR = re.compile(r"\W+")
_ANY_DIGIT = re.compile("[0-9]")
_MAX_AMBIGUOUS_LETTERS = 6


def normalize_words(text: str) -> list[str]:
    """Tokenize `text` into lowercase words, replacing homoglyphs and leetspeak.

    Numeric tokens are preserved. So are accents, since they distinguish real words.
    """
    text = unicodedata.normalize("NFKC", text).lower()
    if not text.isascii():
        text = _COMBINING_OR_INVISIBLE.sub("", text).replace("ß", "ss")
    text = _DOLLAR_BEFORE_LETTER.sub("s", _AT_INSIDE_WORD.sub("a", text)).translate(
        _HOMOGLYPH_TRANSLATION
    )
    words = (text if text.isascii() else _SEPARATOR.sub(" ", text)).split()
    if not _ANY_DIGIT.search(text):
        return words
    return [
        word if word.isalpha() or word.isdigit() else word.translate(_LEET_TRANSLATION)
        for word in words
    ]


def without_accents(folded: str) -> str:
    """Replace accented letters in normalized text with their base letters, preserving length."""
    return folded if folded.isascii() else folded.translate(_BASE_LETTER_TRANSLATION)


class TermMatcher:
    """Aho-Corasick matcher for weighted terms that ignores matches within allowlisted phrases.

    A term is a word or phrase. It matches whole words, or as a prefix if it ends with `*`.
    Accented terms require the same accents in the text; unaccented terms also match accented text.
    """

    def __init__(self, weights: Mapping[str, float], allowlist: Iterable[str]) -> None:
        self._automaton = ahocorasick.Automaton()
        for term, weight in [
            *weights.items(),
            *((phrase, None) for phrase in allowlist),
        ]:
            if words := normalize_words(term):
                pattern = " " + " ".join(words) + ("" if term.endswith("*") else " ")
                for variant in _expand_digit_one_variants(pattern):
                    self._automaton.add_word(variant, (len(pattern), term, weight))
        self._automaton.make_automaton()

    def find(self, words: list[str]) -> list[tuple[str, float]]:
        """Return (term, weight) for the longest match starting at each of the normalized `words`.

        Matches contained in an allowlisted phrase are excluded.
        """
        if not len(self._automaton):
            return []
        text = f" {' '.join(words)} "
        longest_by_start = {}
        variants = dict.fromkeys([without_accents(text), text])
        matches = sorted(
            chain.from_iterable(map(self._automaton.iter, variants)), key=itemgetter(0)
        )
        for end, (length, term, weight) in matches:
            longest_by_start[end - length + 1] = term, weight, end
        matched_terms, allowlisted_end = [], -1
        for _, (term, weight, end) in sorted(longest_by_start.items()):
            if weight is None:
                allowlisted_end = max(allowlisted_end, end)
            elif end > allowlisted_end:
                matched_terms.append((term, weight))
        return matched_terms


def _expand_digit_one_variants(pattern: str) -> Iterable[str]:
    """Generate variants of `pattern` with each i and l optionally replaced by the digit 1.

    Above `_MAX_AMBIGUOUS_LETTERS` such letters, replace all occurrences of each letter or none.
    """
    choices = [letter + "1" if letter in "il" else letter for letter in pattern]
    if pattern.count("i") + pattern.count("l") <= _MAX_AMBIGUOUS_LETTERS:
        return map("".join, product(*choices))
    return (
        pattern.replace("i", i_char).replace("l", l_char)
        for i_char, l_char in product("i1", "l1")
    )
