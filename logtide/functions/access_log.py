"""The access-log grammar as column expressions.

A line is a request when the grammar below matches at its start:

    host ident user [date offset] "METHOD URL PROTOCOL" status size

Text after the size (the combined format's referer and user agent) is
ignored. Fields are taken exactly as matched; the date is not validated here.
Java regular-expression classes apply: ``\\s`` is one of space, tab, LF, VT,
FF and CR, ``\\S`` any other character (non-ASCII included), ``\\w`` an ASCII
letter, digit or underscore.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The common-log-format pattern; groups 1..9 are the nine fields below.
LOG_PATTERN = r'^(\S+) (\S+) (\S+) \[([\w:/]+\s[+\-]\d{4})\] "(\S+) (\S+) (\S+)" (\d{3}) (\S+)'

# Column names of the nine groups, in pattern order.
FIELDS = ["ip", "client", "user", "date", "method", "request", "protocol", "respcode", "size"]

# Key spelling of the map and long (key, value) views, in pattern order.
RECORD_KEYS = ["IP", "client", "user", "date", "method", "request", "protocol", "respcode", "size"]

# Only the date group can hold whitespace (exactly one character), so one
# rewrite lists the other eight groups space-separated and the date last;
# a split with limit 9 then recovers all nine from a single regex pass.
_WHOLE_LINE = LOG_PATTERN + "(?s:.*)"
_REWRITE = "$1 $2 $3 $5 $6 $7 $8 $9 $4"
_REWRITTEN_ORDER = ["ip", "client", "user", "method", "request", "protocol", "respcode",
                    "size", "date"]

# Layout of the date field, with English month abbreviations.
DATE_FORMAT = "dd/MMM/yyyy:HH:mm:ss Z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def matches_log_grammar(line: Column | str) -> Column:
    """True when the access-log grammar matches at the start of the line."""
    return _col(line).rlike(LOG_PATTERN)


def rewrite_log_line(line: Column | str) -> Column:
    """The line rewritten as its nine fields, space-separated, the date last.

    A line that does not match comes back unchanged; a matching line always
    comes back shorter (its brackets, quotes and trailing text are gone), so
    comparing lengths tells the two apart without a second regex pass.
    """
    return F.regexp_replace(_col(line), _WHOLE_LINE, _REWRITE)


def rewritten_fields(parts: Column) -> dict[str, Column]:
    """The nine fields from ``split(rewrite_log_line(line), ' ', 9)``."""
    by_name = {name: parts.getItem(i) for i, name in enumerate(_REWRITTEN_ORDER)}
    return {name: by_name[name] for name in FIELDS}


def log_fields(line: Column | str) -> dict[str, Column]:
    """The nine matched texts of a line that matches the grammar.

    Use on rows already filtered with :func:`matches_log_grammar`; for other
    rows the values are meaningless.
    """
    parts = F.split(F.regexp_replace(_col(line), _WHOLE_LINE, _REWRITE), " ", 9)
    by_name = {name: parts.getItem(i) for i, name in enumerate(_REWRITTEN_ORDER)}
    return {name: by_name[name] for name in FIELDS}


def event_time(date: Column | str) -> Column:
    """The log's own time as a UTC instant; NULL when the text is no real time.

    ``01/Jan/2024:00:00:04 -0800`` is 2024-01-01 08:00:04 UTC; ``99/Foo/2024``
    and the 31st of a 30-day month give NULL.
    """
    return F.try_to_timestamp(_col(date), F.lit(DATE_FORMAT))


def page_of(request: Column | str) -> Column:
    """The requested URL without its query string."""
    return F.substring_index(_col(request), "?", 1)


def size_in_bytes(size: Column | str) -> Column:
    """Size as a 64-bit integer when it is only ASCII digits and fits, else NULL."""
    c = _col(size)
    return F.when(c.rlike("^[0-9]+$"), c.try_cast("bigint"))
