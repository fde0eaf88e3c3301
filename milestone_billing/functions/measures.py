"""Money and date measures of the backlog."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_date(value: str | dt.date | Column) -> Column:
    """A date parameter: a literal date or date text, or a date column."""
    if isinstance(value, Column):
        return value.cast(T.DateType())
    return F.lit(str(value)).cast(T.DateType())


def invoiced_amount(amount_currency: str | Column) -> Column:
    """Amount an accounting line invoices: credits add, refunds subtract."""
    return -_col(amount_currency)


def amount_to_invoice(price: str | Column, invoiced: str | Column) -> Column:
    """Subtotal less what was invoiced, in exact decimals."""
    return _col(price) - _col(invoiced)


def percentage_to_invoice(price: str | Column, invoiced: str | Column) -> Column:
    """Fraction left to invoice, ``1 - invoiced / subtotal``, not clamped.

    A zero subtotal gives +Infinity when the net invoiced amount is negative
    (a refund), -Infinity when it is positive, and NULL when nothing was
    invoiced, so that the outstanding filter keeps the first and drops the rest.
    """
    price_d = _col(price).cast(T.DoubleType())
    invoiced_d = _col(invoiced).cast(T.DoubleType())
    return (
        F.when(_col(price) != 0, F.lit(1.0) - invoiced_d / price_d)
        .when(_col(invoiced) < 0, F.lit(float("inf")))
        .when(_col(invoiced) > 0, F.lit(float("-inf")))
    )


def days_to_invoice(date_to: str | Column, as_of: str | dt.date | Column) -> Column:
    """Signed whole days from the analysis date to the due date."""
    return F.datediff(_col(date_to), as_date(as_of))


def month_label(c: str | Column) -> Column:
    """``MM-yyyy`` label of a date or timestamp, such as ``03-2024``."""
    return F.date_format(_col(c), "MM-yyyy")


def month_start(c: str | Column) -> Column:
    """First day of the month of a date or timestamp."""
    return F.trunc(_col(c).cast(T.DateType()), "month")
