"""Word-list sentiment, as native expressions."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

# The default word lists, in alphabetical order.
POSITIVE_WORDS = tuple("""
    bonus bull bullish buy buying gained good great growth highs long nice positive potential
    profits strong success support top update upgrade upgraded well win winner winning
    """.split())
NEGATIVE_WORDS = tuple("""
    bear bearish bears blowout down downgraded drop forget loser losses lost negative resistance
    sell sellers selling short sold volatile war
    """.split())

# The dashboard's colours for a net sentiment above, below and at zero.
POSITIVE_COLOR = "#5CFF5C"
NEGATIVE_COLOR = "#FF5C5C"
NEUTRAL_COLOR = "#5C5CFF"


@dataclass(frozen=True)
class Lexicon:
    """Two lists of literal, case-sensitive substrings."""

    positive: Sequence[str] = POSITIVE_WORDS
    negative: Sequence[str] = NEGATIVE_WORDS

    def __post_init__(self) -> None:
        for words in (self.positive, self.negative):
            if isinstance(words, str) or not all(words):
                raise ValueError("a word list must be a sequence of non-empty strings")

    def edited(
        self,
        *,
        remove: Iterable[str] = (),
        add_positive: Iterable[str] = (),
        add_negative: Iterable[str] = (),
    ) -> Lexicon:
        """A copy without the words in `remove` and with the added ones."""
        removed = set(remove)
        return Lexicon(
            (*(word for word in self.positive if word not in removed), *add_positive),
            (*(word for word in self.negative if word not in removed), *add_negative),
        )

    def polarities(self) -> dict[str, int]:
        """Each distinct word with 1 or -1. A word on both lists is positive, as in `score`."""
        return dict.fromkeys(self.negative, -1) | dict.fromkeys(self.positive, 1)

    def score(self, content: Column) -> Column:
        """1 if `content` holds any positive word, else -1 if any negative word, else 0.

        Words match anywhere, so "stop" holds "top". Null content has a null score.
        """
        return (
            F.when(_contains_any(content, self.positive), 1)
            .when(_contains_any(content, self.negative), -1)
            .when(content.isNotNull(), 0)
        )


DEFAULT_LEXICON = Lexicon()


def literal_pattern(text: Iterable[str]) -> str:
    """A Java regular expression that matches exactly `text`."""
    return "".join(
        c if c.isascii() and c.isalnum() else f"\\x{{{ord(c):x}}}" for c in text
    )


def _contains_any(content: Column, words: Sequence[str]) -> Column:
    # Java tries every alternative at every position. Looking ahead for characters that can begin
    # a word rules out most positions at once, which makes the match about four times faster. The
    # shortest word limits the lookahead, so very short ones are searched for by themselves.
    longer = [word for word in words if len(word) >= 3]
    tests = [content.contains(word) for word in words if word not in longer]
    if longer:
        starts = "".join(
            f"[{literal_pattern(sorted(set(column)))}]" for column in zip(*longer)
        )
        tests.append(
            content.rlike(f"(?={starts})(?:{'|'.join(map(literal_pattern, longer))})")
        )
    return reduce(or_, tests, F.lit(False))


def sentiment_color(total: Column) -> Column:
    """The colour for a summed sentiment."""
    return (
        F.when(total > 0, POSITIVE_COLOR)
        .when(total < 0, NEGATIVE_COLOR)
        .otherwise(NEUTRAL_COLOR)
    )
