"""Reusable DataFrame transformations for building the index.

Three schemas are used throughout:

* a *panel* has one row per ``ticker`` and ``trade_date``, with ``price`` and ``market_cap``;
* *members* are the top-ranked panel rows for each date, with their ``cap_rank``;
* *closes* have one row per ``ticker`` and ``trade_date``, with an unrounded ``close_price``.

Tables grow with the number of tickers, while the calendar adds about 250 dates a year. A single
ticker's panel rows therefore fit in one task, and a table with one row per date can be broadcast.
Rows per date and raw quotes per ticker are unbounded, so they are never shuffled into a single task.
"""
