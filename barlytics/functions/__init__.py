"""Column expressions and window specifications shared by the operators."""

from barlytics.functions.series import (
    BAR_FIELDS, KEY, PRICE_FIELDS, bar_number, by_ticker, missing, nan_to_null,
    pct, pick_one, preceding, ratio, return_rows, round2, running, runs, trailing, when_full,
)
