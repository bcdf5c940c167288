"""Text column expressions.

Everything here is a built-in Spark expression, so it runs inside the JVM and
is planned by Catalyst like any other projection.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A term is a maximal run of Unicode letters (category L) or digits (N).
TERM_PATTERN = r"[\p{L}\p{N}]+"

# Sentence breaks: the five literal characters . ? ! - :
SENTENCE_BREAKS = r"[.?!\-:]"
# The same class written as a range (!-: spans ASCII 0x21-0x3A), which also
# breaks at digits, commas, quotes and slashes; kept as an option.
SENTENCE_BREAKS_AS_RANGE = r"[.?!-:]"

# Separators of the ASCII word tokenizer: anything but ASCII letters/digits.
NON_WORD = r"[^a-z0-9]+"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def empty_strings() -> Column:
    return F.array().cast("array<string>")


def terms(text) -> Column:
    """Ordered terms of a text: lower-case, then maximal letter/digit runs.

    Repeats are kept; a null text gives an empty list.
    """
    return F.coalesce(
        F.regexp_extract_all(F.lower(_col(text)), F.lit(TERM_PATTERN), 0),
        empty_strings())


def compose(first, second, sep: str = " ", null_when_empty: bool = False) -> Column:
    """``first + sep + second``, leaving out a null part with its separator.

    Both parts null gives ``""`` (or null with ``null_when_empty``).
    """
    a, b = _col(first), _col(second)
    joined = F.concat_ws(sep, a, b)
    if null_when_empty:
        return F.when(a.isNull() & b.isNull(), F.lit(None).cast("string")).otherwise(joined)
    return joined


def clean_word(c) -> Column:
    """Trim surrounding white space and lower-case (lexicon entries)."""
    return F.lower(F.regexp_replace(_col(c), r"^\s+|\s+$", ""))


def trim_space(c) -> Column:
    """Trim surrounding white space only."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def ascii_word_tokens(text, min_len: int = 4) -> Column:
    """Lower-case, split on runs of non ASCII letters/digits, keep long pieces."""
    pieces = F.split(F.lower(_col(text)), NON_WORD)
    return F.filter(pieces, lambda p: F.length(p) >= F.lit(min_len))


def message_body(text, drop_trailing_empty: bool = True) -> Column:
    """Body of a message: lower-case, cut at each blank line ("\\n\\n"),
    drop the header piece and join the rest with one space.

    A text without a blank line gives ``""``.  Trailing empty pieces (a text
    ending in blank lines) are dropped like a Java ``split`` does.
    """
    pieces = F.split(F.lower(_col(text)), "\n\n", -1)
    n = F.size(pieces)
    if drop_trailing_empty:
        # 1-based position of the last non-empty piece, 0 when all are empty.
        from_end = F.array_position(F.reverse(F.transform(pieces, lambda p: p != F.lit(""))), True)
        last = F.when(from_end == 0, F.lit(0)).otherwise(n - from_end + 1)
    else:
        last = n
    body = F.when(last >= 2, F.slice(pieces, F.lit(2), last - 1)).otherwise(empty_strings())
    return F.array_join(body, " ")


def split_on_space(text) -> Column:
    """Split on every single U+0020, keeping empty pieces."""
    return F.split(_col(text), " ", -1)


def sentence_texts(text, breaks: str = SENTENCE_BREAKS) -> Column:
    """Lower-cased pieces of a text between sentence breaks, in order."""
    return F.split(F.lower(_col(text)), breaks, -1)
