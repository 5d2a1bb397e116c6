"""Daily index membership, additions and removals.

"Previous" always means the previous date present in the membership data. All dates are
compared at once, so the number of Spark jobs is independent of the number of dates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from indexloom.defaults import INDEX_SIZE
from indexloom.functions.columns import alias_columns
from indexloom.functions.text import join_tickers
from indexloom.operators.calendar import with_calendar


def with_weight(members: DataFrame, size: int = INDEX_SIZE) -> DataFrame:
    """Add an equal ``weight`` of ``1 / size``, even on dates with fewer than ``size`` members."""
    return members.withColumn("weight", F.lit(1 / size))


def daily_composition(members: DataFrame, size: int = INDEX_SIZE) -> DataFrame:
    """Return members in the storage schema: ``trade_date``, ``ticker`` and ``weight``."""
    return with_weight(members.select("trade_date", "ticker"), size)


def get_previous_members(members: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Return the members as of ``prev_date`` for each date after the first.

    Columns listed in ``carry`` are included as ``previous_<name>``.
    """
    return (
        with_calendar(members)
        .filter("next_date IS NOT NULL")
        .selectExpr(
            "next_date AS trade_date",
            "trade_date AS prev_date",
            "ticker",
            *(f"{name} AS previous_{name}" for name in carry),
        )
    )


def _union_current_and_previous(
    members: DataFrame, carry: Sequence[str] = (), calendar: DataFrame | None = None
) -> DataFrame:
    """Emit each member as ``is_current`` on its own date and as a previous member on the next date."""
    stack_expr = "stack(2, trade_date, prev_date, true, next_date, trade_date, false) AS (later, earlier, is_current)"
    return (
        with_calendar(members, calendar)
        .selectExpr("ticker", *carry, stack_expr)
        .filter("later IS NOT NULL AND earlier IS NOT NULL")
        .withColumnsRenamed({"later": "trade_date", "earlier": "prev_date"})
    )


def get_member_transitions(
    members: DataFrame, carry: Sequence[str] = (), calendar: DataFrame | None = None
) -> DataFrame:
    """Flag previous and current members with ``was_member`` and ``is_member`` on each date after the first.

    Columns listed in ``carry`` are included as ``<name>`` and ``previous_<name>``, and are null when
    the ticker is not a member on that date. Pass ``calendar`` if it contains dates with no members.
    """
    return (
        _union_current_and_previous(members, carry, calendar)
        .groupBy("trade_date", "prev_date", "ticker")
        .agg(
            *alias_columns(
                was_member="bool_or(NOT is_current)", is_member="bool_or(is_current)"
            ),
            *alias_columns(
                **{name: f"max({name}) FILTER (WHERE is_current)" for name in carry}
            ),
            *alias_columns(
                **{
                    f"previous_{name}": f"max({name}) FILTER (WHERE NOT is_current)"
                    for name in carry
                }
            ),
        )
    )


def get_member_events(members: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Return membership changes with a ``change_type`` of 'added' or 'removed'.

    A removal is recorded on the first date the ticker is absent. A missing panel row also causes a removal.
    """
    changes = get_member_transitions(members, carry).filter("was_member <> is_member")
    return changes.selectExpr("*", "IF(is_member, 'added', 'removed') AS change_type")


def get_added_members(members: DataFrame) -> DataFrame:
    """Return the tickers added to the index on each date. The first date has no additions."""
    return get_member_events(members).filter("is_member").select("trade_date", "ticker")


def get_removed_members(members: DataFrame) -> DataFrame:
    """Return the tickers removed from the index on each date."""
    return (
        get_member_events(members).filter("was_member").select("trade_date", "ticker")
    )


def composition_changes(members: DataFrame) -> DataFrame:
    """Return ``added`` and ``removed`` lists for each date after the first; both are '' if nothing changed.

    Each group contains two dates' members, so it scales with the index size rather than the market size.
    """
    return (
        _union_current_and_previous(members)
        .groupBy("trade_date")
        .agg(
            *alias_columns(
                today="collect_list(ticker) FILTER (WHERE is_current)",
                earlier="collect_list(ticker) FILTER (WHERE NOT is_current)",
            )
        )
        .select(
            "trade_date",
            *alias_columns(
                added=join_tickers("array_except(today, earlier)"),
                removed=join_tickers("array_except(earlier, today)"),
            ),
        )
    )
