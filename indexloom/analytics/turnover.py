"""Index turnover analytics: additions, removals and membership duration."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from indexloom.defaults import INDEX_SIZE
from indexloom.functions.columns import alias_columns
from indexloom.operators.calendar import build_trading_calendar, with_calendar
from indexloom.operators.keyed import prefilter_by_tickers
from indexloom.operators.membership import get_member_events
from indexloom.operators.ranking import get_ranks_for_keys, select_top_members
from indexloom.operators.returns import BY_TICKER, compute_daily_returns
from indexloom.storage.scratch import materialize

RANK_BUFFER = 10
EVENT_WINDOW_DAYS = 5


def membership_events(panel: DataFrame, members: DataFrame) -> DataFrame:
    """Return each addition and removal with its ``cause`` and the market-wide ranks before and after.

    The cause is 'missing_data' if the ticker has no row or market cap on either date, otherwise 'rank'.
    ``members`` already has the rank for the date the ticker is in the index, so only the other is computed.
    """
    events = materialize(
        get_member_events(members, carry=["cap_rank", "market_cap"]).selectExpr(
            "trade_date AS event_date",
            "IF(is_member, prev_date, trade_date) AS trade_date",
            "ticker",
            "change_type",
            "is_member",
            "coalesce(cap_rank, previous_cap_rank) AS rank_inside",
            "coalesce(market_cap, previous_market_cap) AS cap_inside",
        )
    )
    return events.join(
        get_ranks_for_keys(panel, events), ["trade_date", "ticker"], "left"
    ).selectExpr(
        "event_date AS trade_date",
        "ticker",
        "change_type",
        "IF(is_member, cap_rank, rank_inside) AS rank_before",
        "IF(is_member, rank_inside, cap_rank) AS rank_after",
        "IF(market_cap IS NULL OR cap_inside IS NULL, 'missing_data', 'rank') AS cause",
    )


def _group_by_spell(members: DataFrame) -> GroupedData:
    """Group rows into spells of consecutive membership (gaps and islands).

    The difference between day number and row number is constant within a spell.
    """
    numbered = with_calendar(members).selectExpr(
        "*", f"day_no - row_number() OVER ({BY_TICKER}) AS spell"
    )
    return numbered.groupBy("ticker", "spell")


def membership_spells(members: DataFrame) -> DataFrame:
    """Return each continuous membership period with the price return from its first to its last date."""
    entry_price = "min_by(price, trade_date)"
    exit_price = "max_by(price, trade_date)"
    spells = _group_by_spell(members).agg(
        *alias_columns(
            start_date="min(trade_date)",
            end_date="max(trade_date)",
            member_days="count(*)",
            ongoing="bool_or(next_date IS NULL)",
            price_return=f"IF({entry_price} > 0 AND {exit_price} > 0, {exit_price} / {entry_price} - 1, NULL)",
        )
    )
    return spells.drop("spell")


def member_turnover(members: DataFrame) -> DataFrame:
    """Count each stock's membership days, additions and removals. Membership on the first date is not an addition."""
    spells = _group_by_spell(members).agg(
        *alias_columns(
            days="count(*)",
            entered="min(day_no) > 1",
            removed_on="max_by(next_date, trade_date)",
        )
    )
    return spells.groupBy("ticker").agg(
        *alias_columns(
            appearances="sum(days)",
            always_member="bool_and(NOT entered AND removed_on IS NULL)",
            additions="count_if(entered)",
            removals="count(removed_on)",
            first_removed="min(removed_on)",
        )
    )


def membership_event_returns(
    panel: DataFrame, members: DataFrame, reach: int = EVENT_WINDOW_DAYS
) -> DataFrame:
    """Compute mean returns in excess of the market mean around additions and removals.

    The event window spans ``reach`` trading days on either side of each event.
    """
    calendar = build_trading_calendar(members)
    market_returns = (
        compute_daily_returns(panel, calendar)
        .groupBy("day_no")
        .agg(*alias_columns(market_return="avg(price_return)"))
    )
    member_returns = compute_daily_returns(
        prefilter_by_tickers(panel, members), calendar
    )
    event_days = (
        with_calendar(get_member_events(members), calendar)
        .selectExpr(
            "ticker",
            "change_type",
            "day_no",
            f"explode(sequence(-{reach}, {reach})) AS day_offset",
        )
        .withColumn("day_no", F.expr("day_no + day_offset"))
    )
    return (
        event_days.join(member_returns, ["ticker", "day_no"])
        .join(F.broadcast(market_returns), "day_no")
        .groupBy("change_type", "day_offset")
        .agg(
            *alias_columns(
                observations="count(*)", mean_excess="avg(price_return - market_return)"
            )
        )
    )


def buffered_membership(
    panel: DataFrame, size: int = INDEX_SIZE, buffer: int = RANK_BUFFER
) -> DataFrame:
    """Select members with a rank buffer: incumbents are ``retained`` down to rank ``size + buffer``.

    Each date depends on the previous one, so the final step processes dates sequentially. The market is
    ranked in parallel first, so that step reads just one row of ``size + buffer`` tickers per date and
    keeps only the latest selection as state.
    """
    candidates = (
        select_top_members(panel, size + buffer)
        .groupBy("trade_date")
        .agg(
            *alias_columns(
                ranked="sort_array(collect_list(struct(cap_rank, ticker))).ticker"
            )
        )
    )

    def apply_rank_buffer(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        selected: list[str] = []
        for batch in batches:
            selections = []
            for ranked in batch["ranked"].to_pylist():
                retained = set(selected).intersection(ranked)
                selected = [
                    *sorted(retained),
                    *(ticker for ticker in ranked if ticker not in retained),
                ][:size]
                selections.append({"kept": len(retained), "chosen": selected})
            selection_type = pa.struct(
                {"kept": pa.int32(), "chosen": batch["ranked"].type}
            )
            yield batch.append_column("choice", pa.array(selections, selection_type))

    return (
        candidates.repartition(1)
        .sortWithinPartitions("trade_date")
        .mapInArrow(
            apply_rank_buffer,
            "trade_date DATE, ranked ARRAY<STRING>, choice STRUCT<kept INT, chosen ARRAY<STRING>>",
        )
        .selectExpr("*", "posexplode(choice.chosen) AS (place, ticker)")
        .selectExpr(
            "trade_date",
            "ticker",
            "int(array_position(ranked, ticker)) AS cap_rank",
            "place < choice.kept AS retained",
        )
    )
