"""String expressions for comma-separated ticker lists and report summary labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def join_tickers(tickers: str) -> Column:
    """Serialize a ticker array as a sorted, comma-separated string, or '' if it is empty."""
    return F.expr(f"array_join(sort_array({tickers}), ',')")


def split_tickers(tickers_csv: str) -> Column:
    """Parse a comma-separated ticker string into an array. Null and '' produce an empty array."""
    return F.expr(f"IF({tickers_csv} <> '', split({tickers_csv}, ','), array())")


def is_storable_ticker(ticker: str) -> Column:
    """Return false if the ticker contains a comma, which is the delimiter in stored ticker lists."""
    return F.expr(f"NOT contains({ticker}, ',')")


def format_number_label(value: str) -> Column:
    """Format to two decimals (half-even on the binary value) and drop one trailing zero: '2.0', '1.5', '0.29'."""
    return F.expr(f"regexp_replace(format_number({value}, 2), ',|0$', '')")


def format_percent_label(value: str) -> Column:
    """Format the value as a number label followed by a percent sign."""
    return F.concat(format_number_label(value), F.lit("%"))


def format_list_label(items: str) -> Column:
    """Join a string array with ', ', or return 'None' if it is empty."""
    return F.expr(f"IF(size({items}) > 0, array_join({items}, ', '), 'None')")


def format_date_label(value: str) -> Column:
    """Format a date as YYYY-MM-DD."""
    return F.expr(f"date_format({value}, 'yyyy-MM-dd')")
