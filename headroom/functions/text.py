"""SQL expressions for cleaning exported text fields.

The builders return SQL text (``*_sql``) so an operator can assemble a whole
projection and hand it to ``selectExpr`` in one call; the plain functions wrap
the same text in a ``Column``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One field per match: a double-quoted run (commas inside kept) or a run
# without commas, each after the line start or a comma. Matching is linear
# in the line length.
QUOTED_FIELD = '(?:^|,)("[^"]*"|[^,]*)'

# A plain decimal number (optional sign, fraction and exponent) and a whole number.
NUMBER_PATTERN = "^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"
WHOLE_PATTERN = "^[+-]?[0-9]+$"


def unquote_sql(x: str, trim_inner: bool = True) -> str:
    """Trim, drop one pair of surrounding double quotes, and (by default) trim again."""
    t = f"trim({x})"
    body = (f"CASE WHEN length({t}) >= 2 AND startswith({t}, '\"') AND endswith({t}, '\"') "
            f"THEN substring({t}, 2, length({t}) - 2) ELSE {t} END")
    return f"trim({body})" if trim_inner else body


def field_sql(fields: str, i: int) -> str:
    """The i-th (1-based) element of a split line, trimmed and unquoted; NULL when missing."""
    return unquote_sql(f"get({fields}, {i - 1})", trim_inner=False)


# The log time layout as a pattern: month, day, 4-digit year, hour (one or two
# digits), two-digit minutes and seconds, three-digit milliseconds.
LOG_TIME_PATTERN = "^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-5][0-9]:[0-5][0-9][.][0-9]{3}$"


def time_sql(x: str) -> str:
    """Log time text (``M/d/yyyy H:mm:ss.SSS``) to ``timestamp_ntz``; NULL when it does not parse.

    The wall clock is built from its parts with ``try_make_timestamp_ntz``, so
    no session time zone is involved (a zone's daylight-saving gap cannot move
    a time). The split runs once per value inside a one-element ``transform``.
    """
    parts = ("try_make_timestamp_ntz(int(p[2]), int(p[0]), int(p[1]), int(p[3]), int(p[4]), "
             "CAST(concat(p[5], '.', p[6]) AS DECIMAL(8, 6)))")
    return (f"CASE WHEN {x} RLIKE '{LOG_TIME_PATTERN}' "
            f"THEN element_at(transform(array(split({x}, '[/ :.]')), p -> {parts}), 1) END")


def number_sql(x: str) -> str:
    """Text to double; NULL for blanks and text that is not a plain number."""
    return f"CASE WHEN {x} RLIKE '{NUMBER_PATTERN}' THEN try_cast({x} AS DOUBLE) END"


def whole_sql(x: str) -> str:
    """Text of a whole number to bigint; NULL otherwise."""
    return f"CASE WHEN {x} RLIKE '{WHOLE_PATTERN}' THEN try_cast({x} AS BIGINT) END"


def split_sql(x: str, quote_aware: bool = False) -> str:
    """Split a line into fields on commas (optionally only on commas outside quotes)."""
    if quote_aware:
        return f"regexp_extract_all({x}, '{QUOTED_FIELD}', 1)"
    return f"split({x}, ',', -1)"


def unquote(col: str, trim_inner: bool = True) -> Column:
    return F.expr(unquote_sql(col, trim_inner))


def parse_log_time(col: str) -> Column:
    return F.expr(time_sql(col))


def parse_number(col: str) -> Column:
    return F.expr(number_sql(col))


def parse_whole(col: str) -> Column:
    return F.expr(whole_sql(col))
