"""Column expressions shared by the jobs.

All are built-in Spark expressions, so they stay inside whole-stage code generation.
Code tables hold the marketplace's fixed code values.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# The business day is the local date at UTC+05:30: 5.5 hours in milliseconds.
LOCAL_OFFSET_MS = 19_800_000
MS_PER_DAY = 86_400_000
MS_PER_HOUR = 3_600_000

# Order line status codes and their names.
ORDER_STATUS = {14: "Accepted", 15: "Redeemed", 16: "Refunded", 17: "Cancelled"}

# Payment gateway (payment mode) codes and their names; 4 and 5 are both Citrus.
PAYMENT_GATEWAY = {
    0: "Credits",
    1: "PayU",
    2: "PayTM",
    3: "MobiKwik",
    4: "Citrus",
    5: "Citrus",
    6: "FreeCharge",
    7: "Airtel Money",
    8: "PayTM Gateway",
}

# Payment failure reason codes and their names.
FAILURE_REASON = {1: "timeout", 2: "failed/cancelled at Payment gateway"}

# Payment attempt status codes and their names (21 initiated, 24 other: no name).
ATTEMPT_STATUS = {22: "Failed", 23: "Successful transaction"}

# Payment transaction types.
CREDIT_TYPE = 1  # store credits
CASH_TYPE = 2  # gateway payment
REPORTABLE_FLAG = 2  # paymentflag of attempts that count for reporting
INITIATED_STATUS = 21  # attempts still initiated do not count
FAILED_STATUS = 22
SUCCESSFUL_STATUS = 23

# Review source codes: the marketplace's own reviews and the two external sites.
FIRST_PARTY_SOURCE = "INHOUSE"
EXTERNAL_SOURCES = ("ZOMATO", "TRIPADVISOR")

LIVE_OUTLET = "Live Outlet"
RAFFLE_OFFER = "RAF"
PAY_AT_LOCATION = "PAL"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def local_date(ms: str | Column, offset_ms: int = LOCAL_OFFSET_MS) -> Column:
    """Calendar date of an epoch-millisecond instant shifted by ``offset_ms``.

    Pure integer arithmetic on the epoch day, so the result never depends on the
    session time zone: with the default offset the day turns at 18:30:00.000 UTC.
    """
    shifted = col_of(ms) + F.lit(offset_ms)
    return F.date_from_unix_date(F.floor(shifted / F.lit(MS_PER_DAY)).cast("int"))


def local_hour(ms: str | Column, offset_ms: int = LOCAL_OFFSET_MS) -> Column:
    """Hour of day (0-23) of the shifted instant, independent of the session time zone."""
    shifted = col_of(ms) + F.lit(offset_ms)
    return F.floor(F.pmod(shifted, F.lit(MS_PER_DAY)) / F.lit(MS_PER_HOUR)).cast("int")


def iso_weekday(date: str | Column) -> Column:
    """1 for Monday through 7 for Sunday."""
    return (F.weekday(col_of(date)) + F.lit(1)).cast("int")


def month_start(date: str | Column) -> Column:
    return F.trunc(col_of(date), "month")


def major_units(amount: str | Column) -> Column:
    """Hundredths to whole currency units, keeping the fraction."""
    return col_of(amount) / F.lit(100)


def decode(code: str | Column, table: Mapping[int, str]) -> Column:
    """Map a code to its name; unknown and NULL codes give NULL."""
    code = col_of(code)
    expr = None
    for key, name in table.items():
        expr = (F.when(code == key, name) if expr is None else expr.when(code == key, name))
    return expr


def decode_order_status(code: str | Column) -> Column:
    return decode(code, ORDER_STATUS)


def decode_gateway(code: str | Column) -> Column:
    return decode(code, PAYMENT_GATEWAY)


def decode_failure_reason(code: str | Column) -> Column:
    return decode(code, FAILURE_REASON)


def decode_attempt_status(code: str | Column) -> Column:
    return decode(code, ATTEMPT_STATUS)


def tender(transaction_type: str | Column) -> Column:
    """'credit' for store credits, 'cash' for gateway payments, else 'other' (NULL too)."""
    t = col_of(transaction_type)
    return F.when(t == CREDIT_TYPE, "credit").when(t == CASH_TYPE, "cash").otherwise("other")


def gross_billing(is_paid: str | Column, unit_price: str | Column) -> Column:
    """Unit price of a paid order ('t' exactly), otherwise NULL."""
    return F.when(col_of(is_paid) == "t", col_of(unit_price))


def gross_revenue(
    flat_commission: str | Column, margin_pct: str | Column, unit_price: str | Column
) -> Column:
    """Flat commission when present (0 counts), else margin percent of the unit price."""
    return F.coalesce(
        col_of(flat_commission), col_of(margin_pct) * col_of(unit_price) / F.lit(100)
    )


def flag_equals(c: str | Column, value) -> Column:
    """1 when the value matches exactly, else 0 (NULL gives 0)."""
    return F.when(col_of(c) == value, 1).otherwise(0).cast("int")


def raffle_flag(otype: str | Column) -> Column:
    return flag_equals(otype, RAFFLE_OFFER)


def live_flag(status: str | Column) -> Column:
    return flag_equals(status, LIVE_OUTLET)


def deal_type(contract_type: str | Column) -> Column:
    """'POSTPAID' for pay-at-location units ('PAL' exactly), else 'PREPAID' (NULL too)."""
    return F.when(col_of(contract_type) == PAY_AT_LOCATION, "POSTPAID").otherwise("PREPAID")


def payment_outcome(cash_status: str | Column, credit_status: str | Column) -> Column:
    """'FAILED' when either attempt failed, otherwise 'SUCCESSFUL' (also when both are NULL)."""
    failed = ATTEMPT_STATUS[FAILED_STATUS]
    either = (col_of(cash_status) == failed) | (col_of(credit_status) == failed)
    return F.when(either, "FAILED").otherwise("SUCCESSFUL")


def id_text(c: str | Column) -> Column:
    """An integer id as plain decimal text, for matching string ids exactly."""
    return col_of(c).cast("string")


def strip_space(c: str | Column) -> Column:
    """Text without surrounding white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(col_of(c), r"^\s+|\s+$", "")


def normalized_text(c: str | Column) -> Column:
    """Trimmed, lower-cased text; NULL or blank gives NULL."""
    t = F.lower(strip_space(c))
    return F.when(t != "", t)


def is_blank(c: str | Column) -> Column:
    """True for NULL or text that is empty after trimming."""
    c = col_of(c)
    return c.isNull() | (strip_space(c) == "")
