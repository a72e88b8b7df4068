"""Derived market metrics: percent changes and relative volume."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stockweave.functions.numbers import round_half_away, truthy


def bar_change_percent(close: Column, previous_close: Column, open_: Column) -> Column:
    """Change of a daily bar against the previous close if positive, else the open if positive.

    NULL without a truthy close or a base; an exact zero becomes NULL before rounding, so a tiny
    non-zero change rounds to 0.0 while an unchanged bar gives NULL. Four decimals, half away
    from zero on the exact binary value."""
    base = F.when(previous_close > 0, previous_close).when(open_ > 0, open_)
    x = (close - base) / base * F.lit(100.0)
    ok = truthy(close) & base.isNotNull() & (x != 0)
    return F.when(ok, round_half_away(x, 4))


def quote_change_percent(vendor_change: Column, price: Column, previous_close: Column) -> Column:
    """The vendor's change when given (zero kept), else derived from price and previous close
    when both are truthy, to four places (screen rule)."""
    derived = F.when(truthy(price) & truthy(previous_close),
                     round_half_away((price - previous_close) / previous_close * F.lit(100.0), 4))
    return F.coalesce(vendor_change, derived)


def relative_volume_screen(volume: Column, average: Column) -> Column:
    """Volume over average, two places; NULL when either is missing or the average is zero."""
    ok = volume.isNotNull() & average.isNotNull() & (average != 0)
    return F.when(ok, round_half_away(volume / average, 2))


def relative_volume_refresh(volume: Column, average: Column) -> Column:
    """As the screen variant, but a zero (or NaN) volume also gives NULL."""
    ok = truthy(volume) & truthy(average)
    return F.when(ok, round_half_away(volume / average, 2))
