"""Weighted lexicon matching with Aho-Corasick on text normalized to undo obfuscation."""

import unicodedata
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

import ahocorasick
import numpy as np

# Maps Cyrillic and Greek letters to the Latin letters they resemble in upper or lower case.
HOMOGLYPHS = dict(
    zip("авекмнорстухѕіјԁһ" "αβεικνορτυχ", "abekmhopctyxsijdh" "abeikvoptux")
)
# Greek capitals that resemble a different Latin letter than their lowercase forms do.
CAPITAL_HOMOGLYPHS = dict(zip("ΖΗΜΝΥ", "ZHMNY"))
# Leetspeak digits and symbols, mapped to the letters they replace.
LEET_SUBSTITUTIONS = dict(zip("0134578@$", "oieastbas"))
# "I", "l" and "1" look alike, so all three normalize to the same letter.
CONFUSABLES = HOMOGLYPHS | {"l": "i"}

# Smoothing prior added to each word count, so that a single match does not flag a short text.
PRIOR_WORDS = 100
# How sharply the score rises around the threshold.
_SCORE_STEEPNESS = 4

_DROPPED, _SPACE = 0, ord(" ")
_EXCEPTION_ID = -1


def _normalize_code_point(code: int) -> int:
    character = CAPITAL_HOMOGLYPHS.get(chr(code), chr(code)).lower()[0]
    category = unicodedata.category(character)
    if category == "Cf" or "\u0300" <= character <= "\u036f":
        return _DROPPED
    if category[0] in "LMN" or character in LEET_SUBSTITUTIONS:
        return ord(CONFUSABLES.get(character, character))
    return _SPACE


def normalize_texts(texts: Iterable[str]) -> list[str]:
    """Normalize each text to lowercase words with one space before, between and after them.

    Styled letters, full-width letters and homoglyphs are mapped to plain letters. Invisible
    characters and standalone combining marks are removed. Leetspeak digits are decoded in words
    that contain a letter, as are ``@`` and ``$`` when they precede one. Accents are preserved
    because they distinguish words.
    """
    padded = [f"  {unicodedata.normalize('NFKC', text)} " for text in texts]
    codes = np.frombuffer("".join([*padded, " "]).encode("utf-32-le"), "<u4")
    lookup_table = np.bincount(codes).astype("<u4")
    distinct_codes = np.flatnonzero(lookup_table)
    lookup_table[distinct_codes] = [
        _normalize_code_point(code) for code in distinct_codes.tolist()
    ]
    codes = lookup_table[codes]
    # Mark the start of each text with a line feed, which normalization never produces.
    codes[np.cumsum([0, *map(len, padded)])] = ord("\n")
    codes = codes[codes != _DROPPED]

    symbol_idx = np.flatnonzero((codes == ord("@")) | (codes == ord("$")))
    codes[
        symbol_idx[
            (codes[symbol_idx + 1] < ord("0")) | (codes[symbol_idx + 1] == ord("@"))
        ]
    ] = _SPACE
    is_separator = codes <= _SPACE
    leet_idx = np.flatnonzero(~is_separator & (codes < ord("a")))
    word_starts = np.flatnonzero(is_separator)
    has_letter = np.logical_or.reduceat(codes >= ord("a"), word_starts)
    leet_idx = leet_idx[has_letter[word_starts.searchsorted(leet_idx) - 1]]
    leet_table = np.array(
        [ord(LEET_SUBSTITUTIONS.get(chr(code), chr(code))) for code in range(ord("a"))]
    )
    codes[leet_idx] = leet_table[codes[leet_idx]]

    is_repeated_space = np.append(False, (codes[1:] == _SPACE) & (codes[:-1] == _SPACE))
    return codes[~is_repeated_space].tobytes().decode("utf-32-le").split("\n")[1:-1]


def word_count(normalized_text: str) -> int:
    return normalized_text.count(" ") - 1


def build_automaton(
    terms: Iterable[str], exceptions: Iterable[str] = ()
) -> ahocorasick.Automaton:
    """Build an automaton matching whole words or phrases; a ``*`` at either end is a wildcard."""
    indexed_terms = [
        *enumerate(terms),
        *((_EXCEPTION_ID, phrase) for phrase in exceptions),
    ]
    automaton = ahocorasick.Automaton()
    for (term_id, term), key in zip(
        indexed_terms, normalize_texts(term for _, term in indexed_terms)
    ):
        if key.strip():
            key = key[term.startswith("*") : len(key) - term.endswith("*")]
            automaton.add_word(key, (term_id, len(key)))
    automaton.make_automaton()
    return automaton


def find_terms(
    automaton: ahocorasick.Automaton, normalized_text: str
) -> list[tuple[int, int, int]]:
    """Return ``(start, end, term_id)`` for each match that is not inside an exception phrase.

    Matches with the same start are ordered longest first.
    """
    matches = automaton.iter(normalized_text) if len(automaton) else ()
    spans = [
        (last + 1 - length, last + 1, term_id) for last, (term_id, length) in matches
    ]
    term_spans, exception_end = [], 0
    for start, end, term_id in sorted(spans, key=lambda span: (span[0], -span[1])):
        if term_id == _EXCEPTION_ID:
            exception_end = max(exception_end, end)
        elif end > exception_end:
            term_spans.append((start, end, term_id))
    return term_spans


@dataclass(frozen=True)
class Lexicon:
    """Weighted terms, allowlisted exception phrases, and the density threshold that scores 0.5."""

    weights: Mapping[str, float]
    exceptions: tuple[str, ...] = ()
    threshold: float = 0.01

    def score(self, density: np.ndarray) -> np.ndarray:
        """Map ``density``, a text's total match weight per word, to a score from 0 to 1."""
        odds = (np.maximum(density, 0) / self.threshold) ** _SCORE_STEEPNESS
        return odds / (1 + odds)
