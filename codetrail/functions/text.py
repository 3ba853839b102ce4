"""Text helpers shared by the queries."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Words whose presence in a commit message marks a fix (case-sensitive
# substrings, so "prefix" counts and "fIx" does not).
FIX_WORDS = ("fix", "Fix", "FIX")


def col(c: "str | Column") -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_text(content: "str | Column") -> Column:
    """Binary content read one byte per character.

    ISO-8859-1 maps every byte to exactly one character, so invalid UTF-8 and
    binary files never fail the job and ASCII needles match byte for byte.
    """
    return F.decode(col(content), "ISO-8859-1")


def contains_any(text: "str | Column", needles: Iterable[str]) -> Column:
    """True when any needle is a case-sensitive substring; null text gives false."""
    t = col(text)
    cond = F.lit(False)
    for needle in needles:
        cond = cond | t.contains(needle)
    return F.coalesce(cond, F.lit(False))


def mentions_fix(message: "str | Column") -> Column:
    return contains_any(message, FIX_WORDS)


def utc(ts: "str | Column") -> Column:
    """A timestamp shifted so that year()/month() give its UTC calendar fields
    whatever the session time zone is (identity when the session is UTC)."""
    return F.to_utc_timestamp(col(ts), F.current_timezone())


def utc_year(ts: "str | Column") -> Column:
    return F.year(utc(ts))


def utc_month(ts: "str | Column") -> Column:
    return F.month(utc(ts))


def stripped(text: "str | Column") -> Column:
    """Without leading and trailing white space of any kind."""
    return F.regexp_replace(col(text), r"^\s+|\s+$", "")


def author_identity(email: "str | Column") -> Column:
    """One identity per person-ish: e-mail lower-cased, outer white space removed."""
    return F.lower(stripped(email))


def packed(c: str) -> F.Column:
    """A text as bytes, with half the size if it is a hexadecimal id.  Equal texts stay equal,
    others different; :func:`unpacked` restores them."""
    short = F.unhex(c)
    return F.when(F.lower(F.hex(short)) == F.col(c), F.concat(F.lit(b"\0"), short)).otherwise(F.concat(F.lit(b"\1"), F.col(c).cast("binary")))


def unpacked(c: F.Column) -> F.Column:
    rest = F.substring(c, 2, 1 << 30)
    return F.when(F.substring(c, 1, 1) == F.lit(b"\0"), F.lower(F.hex(rest))).otherwise(rest.cast("string"))
