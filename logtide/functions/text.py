"""Text expressions: byte decoding and space tokenizing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_text(body: Column | str, charset: str = "UTF-8") -> Column:
    """Decode bytes to text without ever failing.

    For UTF-8 every invalid byte sequence becomes U+FFFD, one per maximal
    subpart (the Unicode recommended practice): ``61 FF 62`` gives
    ``a\\ufffdb`` and ``ED A0 80`` three replacement characters. Valid text is
    kept as is, NUL and a final carriage return included. In US-ASCII every
    byte above 7F becomes U+FFFD; in ISO-8859-1 all bytes are characters.
    Other charsets are refused, as bad bytes would fail the job.
    """
    c = _col(body)
    name = charset.upper().replace("-", "").replace("_", "")
    if name == "UTF8":
        return F.make_valid_utf8(c.cast("string"))
    if name == "ISO88591":
        return F.decode(c, "ISO-8859-1")
    if name in ("USASCII", "ASCII"):
        return F.regexp_replace(F.decode(c, "ISO-8859-1"), "[^\\x00-\\x7F]", "\ufffd")
    raise ValueError(f"cannot decode {charset}: use UTF-8, US-ASCII or ISO-8859-1")


def strip_final_cr(line: Column | str) -> Column:
    """Drop one carriage return at the end of a line, as line readers do."""
    c = _col(line)
    return F.when(c.endswith("\r"), F.left(c, F.length(c) - 1)).otherwise(c)


def split_tokens(line: Column | str) -> Column:
    """Split a line on single U+0020 spaces into an array of tokens.

    Trailing spaces are dropped first; leading and inner empty tokens stay
    (``'a  b'`` gives ``a, '', b``); an empty line gives one empty token and a
    non-empty line of only spaces gives none. Tabs and every other character
    stay inside tokens, and case, punctuation and Unicode form are kept.
    """
    c = _col(line)
    trimmed = F.rtrim(c)  # removes U+0020 only
    return (F.when(c == "", F.array(F.lit("")))
            .when(trimmed == "", F.array().cast("array<string>"))
            .otherwise(F.split(trimmed, " ", -1)))
