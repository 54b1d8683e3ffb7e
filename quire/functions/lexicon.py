"""Keyword genre lexicons compiled into one Column expression.

A lexicon is an ordered list of ``(genre, keywords)``; the first genre
with a matching keyword wins. It becomes a single ``CASE WHEN`` over
``contains`` tests, evaluated per book inside the JVM, so labelling a
book is a projection: no join and no shuffle. The lexicon is a hand-kept
table that does not grow with the corpus; it is read to the driver once.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN = "Unknown"

Lexicon = list[tuple[str, list[str]]]

# Characters that make a keyword match part of a longer word.
_WORD_CHAR = "A-Za-z0-9_"


def lexicon_from_table(keywords: DataFrame) -> Lexicon:
    """Ordered lexicon from ``genre, priority, keyword`` rows.

    Genres are tried by ascending priority, ties by genre name; repeated
    rows count once.
    """
    rows = (keywords.select("genre", "priority", "keyword")
            .where(F.col("genre").isNotNull() & F.col("keyword").isNotNull())
            .dropDuplicates(["genre", "keyword"]).collect())
    order: dict[str, tuple] = {}
    kws: dict[str, list[str]] = {}
    for r in rows:
        prio = r["priority"] if r["priority"] is not None else 1 << 30
        order[r["genre"]] = min(order.get(r["genre"], (prio, r["genre"])), (prio, r["genre"]))
        kws.setdefault(r["genre"], []).append(r["keyword"])
    return [(g, sorted(kws[g])) for g in sorted(order, key=lambda g: order[g])]


def _whole_word_pattern(keywords: list[str]) -> str:
    alternatives = "|".join(re.escape(k) for k in keywords)
    return f"(?<![{_WORD_CHAR}])(?:{alternatives})(?![{_WORD_CHAR}])"


def _any_of(tests: list[Column]) -> Column:
    """True where one of ``tests`` is; halved again and again, so never nested deeply."""
    if len(tests) == 1:
        return tests[0]
    middle = len(tests) // 2
    return _any_of(tests[:middle]) | _any_of(tests[middle:])


def genre_expr(text: Column, lexicon: Lexicon, whole_word: bool = False,
               lower: bool = True) -> Column:
    """The first genre of ``lexicon`` with a keyword in ``text``, else
    ``Unknown``; null text gives null.

    Substring mode matches anywhere (``several`` contains ``era``).
    Whole-word mode requires that neither neighbour of the match is an
    ASCII letter, digit or underscore.
    """
    t = F.lower(text) if lower else text
    expr = F.when(text.isNull(), F.lit(None).cast("string"))
    for genre, keywords in lexicon:
        if not keywords:
            continue
        if whole_word:
            test = t.rlike(_whole_word_pattern(keywords))
        else:
            test = _any_of([t.contains(k) for k in keywords])
        expr = expr.when(test, F.lit(genre))
    return expr.otherwise(F.lit(UNKNOWN))
