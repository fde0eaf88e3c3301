"""Decoding of raw ERP values into typed columns.

All functions return Catalyst expressions, so decoding stays inside
whole-stage code generation.  Decoding is lenient: a value that is missing
(``false``) or malformed becomes NULL.  The matching ``*_is_valid``
expressions tell the ingest jobs which rows to quarantine.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from milestone_billing.schemas import MONEY

MISSING = "false"
MISSING_DATE_SENTINEL = "1900-01-01"

# A relation is a JSON array holding an integer id and a JSON string label.
# Group 1 is the id, group 2 the label's JSON string body (escapes kept);
# possessive quantifiers keep matching linear on labels thousands of chars long.
RELATION_PATTERN = r'^\[\s*(-?[0-9]{1,19})\s*,\s*"((?:[^"\\]++|\\.)*+)"\s*\]$'
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

# The characters Python's str.strip() removes: the Unicode white space set
# used when project names are matched against the routing sheet.
UNICODE_WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x20\x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def not_missing(c: str | Column) -> Column:
    """The raw value with the ERP's ``false`` marker turned into NULL."""
    c = _col(c)
    return F.when(c != F.lit(MISSING), c)


def relation_parts(c: str | Column) -> Column:
    """``[id, "label"]`` text as ``struct<id: bigint, name: string>``.

    ``false``, NULL and any text that is not such an array give NULL.  The
    label is JSON-decoded; only labels holding an escape sequence go through
    the JSON parser, the rest are taken from the match directly.
    """
    c = _col(c)
    # Group 1 is never empty in a match and the extract gives "" otherwise,
    # so a non-NULL id both proves the match and fits a bigint: one regex
    # evaluation decides validity, a second (on matches only) takes the label.
    rel_id = relation_id(c)
    body = F.regexp_extract(c, RELATION_PATTERN, 2)
    label = F.when(body.contains("\\"), F.get_json_object(c, "$[1]")).otherwise(body)
    return F.when(rel_id.isNotNull(), F.struct(rel_id.alias("id"), label.alias("name")))


def relation_id(c: str | Column) -> Column:
    """The id of ``[id, "label"]`` text; NULL for ``false``, NULL or malformed text."""
    return F.regexp_extract(_col(c), RELATION_PATTERN, 1).try_cast(T.LongType())


def relation_is_valid(c: str | Column) -> Column:
    """True when the raw relation is ``false`` or a well-formed ``[id, "label"]``."""
    c = _col(c)
    return c.isNotNull() & ((c == F.lit(MISSING)) | relation_id(c).isNotNull())


def parse_timestamp(c: str | Column) -> Column:
    """``YYYY-MM-DD HH:MM:SS`` text as ``timestamp_ntz`` (no zone shift)."""
    c = _col(c)
    return F.when(c.rlike(TIMESTAMP_PATTERN), c.try_cast(T.TimestampNTZType()))


def timestamp_is_valid(c: str | Column) -> Column:
    c = _col(c)
    return c.isNotNull() & ((c == F.lit(MISSING)) | parse_timestamp(c).isNotNull())


def parse_date(c: str | Column) -> Column:
    """``YYYY-MM-DD`` text as ``date``."""
    c = _col(c)
    return F.when(c.rlike(DATE_PATTERN), c.try_cast(T.DateType()))


def date_is_valid(c: str | Column) -> Column:
    c = _col(c)
    return c.isNotNull() & ((c == F.lit(MISSING)) | parse_date(c).isNotNull())


def default_missing_date(c: str | Column) -> Column:
    """Calendar date of a timestamp text; a missing value becomes 1900-01-01.

    The sentinel makes a milestone without a due date fail any due-date
    cutoff while still carrying a start date into the report.
    """
    return F.coalesce(parse_timestamp(c).cast(T.DateType()),
                      F.lit(MISSING_DATE_SENTINEL).cast(T.DateType()))


def money(c: str | Column) -> Column:
    """A money double as ``decimal(18,4)``, rounded to four places; NULL beyond its range."""
    return _col(c).try_cast(MONEY)


def money_is_valid(c: str | Column) -> Column:
    return _col(c).isNull() | money(c).isNotNull()


def first_sale_line(c: str | Column) -> Column:
    """First element of a sale line id list; NULL for an empty list.

    An invoice line naming several sale lines is credited in full to the
    first one.
    """
    return F.try_element_at(_col(c), F.lit(1))


def strip_unicode(c: str | Column) -> Column:
    """Text without leading and trailing Unicode white space."""
    return F.btrim(_col(c), F.lit(UNICODE_WHITESPACE))
