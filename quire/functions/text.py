"""Column functions for the corpus's text rules.

Everything here is a built-in Spark expression, so it runs inside the JVM
and inside whole-stage code generation; no Python runs per row.

The corpus uses several definitions of "word" and "sentence" that give
different numbers and must stay apart:

* W1 word: a maximal run of characters other than ASCII white space
  (space, tab, LF, VT, FF, CR). Lone punctuation counts.
* W2 word: a W1 word with every ``.``, ``!`` and ``?`` deleted, dropped if
  nothing is left.
* W3 length: the number of W1 words in a sentence piece, but 1 for an
  empty piece.
* W4 token: the lower-cased text cut at every single white-space
  character; leading and inner empty tokens stay, trailing ones go.
* S1 sentence: a piece between end marks holding a character above U+0020.
* S2 piece: every piece between end marks, trimmed of characters up to
  U+0020; trailing pieces that were empty before trimming are dropped.

Regular expressions are Java's, where ``\\s`` is exactly the ASCII white
space listed above.
"""

from __future__ import annotations

from string import ascii_lowercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F

# Book boundary markers, matched against cleaned text.
MARKER = r"isbn|copyright [0-9]{4}"

# Characters that survive cleaning: lower-case ASCII letters, digits, the
# three end marks and ASCII white space. Each is listed by itself, as Java tests
# listed characters with one look at a table, but ranges one after the other.
_DELETED_BY_CLEANING = rf"[^{ascii_lowercase}{digits}.!?\t\n\x0B\f\r ]"

# Accented lower-case vowels and the plain vowel each folds to.
ACCENTED_VOWELS = "àáâãäåèéêëìíîïòóôõöùúûüýÿ"
PLAIN_VOWELS = "aaaaaaeeeeiiiiooooouuuuyy"

# Every character up to U+0020, the set a sentence piece is trimmed of.
_CONTROL_AND_SPACE = "".join(chr(i) for i in range(0x21))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fold_accents(c: Column | str) -> Column:
    """Map accented lower-case vowels to plain ones; other characters stay."""
    return F.translate(_col(c), ACCENTED_VOWELS, PLAIN_VOWELS)


def clean_text(c: Column | str, fold: bool = False) -> Column:
    """Lower-case, optionally fold accents, then delete every character
    except a-z, 0-9, ``.!?`` and ASCII white space.

    Nothing is inserted or collapsed: ``well-known`` becomes ``wellknown``.
    Cleaning acts on single characters, so cleaning lines one by one and
    joining them with a space equals cleaning the joined text.
    """
    lowered = F.lower(_col(c))
    if fold:
        lowered = fold_accents(lowered)
    return F.regexp_replace(lowered, _DELETED_BY_CLEANING, "")


def w1_words(c: Column | str) -> Column:
    """Array of W1 words in text order."""
    return F.regexp_extract_all(_col(c), F.lit(r"\S+"), 0)


def w1_count(c: Column | str) -> Column:
    """Number of W1 words; null for null text."""
    return F.regexp_count(_col(c), F.lit(r"\S+")).cast("bigint")


def strip_end_marks(c: Column | str) -> Column:
    """Delete every ``.``, ``!`` and ``?``."""
    return F.regexp_replace(_col(c), r"[.!?]", "")


def s1_count(c: Column | str) -> Column:
    """Number of S1 sentences: pieces between end marks that hold a
    character above U+0020. Each such piece yields exactly one match,
    starting at its first non-blank character and running to the next
    end mark."""
    return F.regexp_count(_col(c), F.lit(r"[^.!?\x00-\x20][^.!?]*")).cast("bigint")


def s2_pieces(c: Column | str) -> Column:
    """Array of trimmed S2 sentence pieces.

    Trailing end marks produce only empty trailing pieces, which are
    dropped, so they are stripped before splitting. Empty text is one empty
    piece; non-empty text made only of end marks has no piece.
    """
    text = _col(c)
    body = F.rtrim(text, F.lit(".!?"))
    pieces = F.split(body, r"[.!?]", -1)
    trimmed = F.transform(pieces, lambda p: F.trim(p, F.lit(_CONTROL_AND_SPACE)))
    return (F.when(text.isNull(), F.lit(None))
            .when(text == "", F.array(F.lit("")))
            .when(body == "", F.array().cast("array<string>"))
            .otherwise(trimmed))


def w3_length(c: Column | str) -> Column:
    """Words in a trimmed sentence piece; an empty piece counts as 1."""
    return F.size(F.split(_col(c), r"\s+")).cast("bigint")


def w4_tokens(c: Column | str) -> Column:
    """W4 tokens: lower-cased text cut at each single white-space character,
    leading and inner empty tokens kept, trailing empty tokens dropped."""
    text = F.lower(_col(c))
    body = F.rtrim(text, F.lit("\t\n\x0b\f\r "))
    return (F.when(text.isNull(), F.lit(None))
            .when(text == "", F.array(F.lit("")))
            .when(body == "", F.array().cast("array<string>"))
            .otherwise(F.split(body, r"\s", -1)))
