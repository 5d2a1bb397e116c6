"""Impute missing company sectors from business descriptions.

The naive Bayes model is stored as a table of word weights and applied with a join, so it scales to any number
of words or sectors. Each sector's word frequencies are interpolated equally with the corpus frequencies
(Jelinek and Mercer, 1980). Unlike Laplace smoothing, this does not penalise small sectors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from indexloom.functions.columns import alias_columns
from indexloom.operators.keyed import get_latest_per_key
from indexloom.operators.skew import join_skewed
from indexloom.sources.snapshots import parse_snapshots
from indexloom.storage.scratch import materialize

# Hold out every fifth labelled snapshot to measure accuracy.
HOLD_OUT_EVERY = 5

# Pseudocount added to each word's corpus count to downweight rare words, which are mostly company names.
_DOUBT = 5

# Scores are summed as fixed-point integers so that summation order cannot affect ties.
_FIXED_POINT_SCALE = 1_000_000

# Uppercasing also case-folds letters such as the sharp s, which expands to two letters.
_TOKENS_EXPR = (
    r"array_distinct(regexp_extract_all(upper(description), r'[\p{L}\p{N}]+', 0))"
)


def get_company_descriptions(snapshots: DataFrame) -> DataFrame:
    """Return each ticker's latest non-empty ``description``, with that snapshot's ``known_sector`` and ``fold``."""
    descriptions = parse_snapshots(snapshots, ["description", "sector"]).filter(
        "description <> ''"
    )
    fold_expr = f"""CASE WHEN coalesce(sector, '') = '' THEN 'unlabelled'
                    WHEN fetch_id % {HOLD_OUT_EVERY} = 0 THEN 'test'
                    ELSE 'train' END"""
    return get_latest_per_key(descriptions, ["ticker"], ["fetch_id"]).selectExpr(
        "ticker",
        f"{fold_expr} AS fold",
        "nullif(sector, '') AS known_sector",
        "description",
    )


def _predict_sectors(
    companies: DataFrame, training: DataFrame, sector_stats: DataFrame
) -> DataFrame:
    """Predict each company's most likely sector among those that share a word with its description."""
    total_words = sector_stats.selectExpr("coalesce(sum(words), 0)").first()[0]
    word_counts = (
        training.selectExpr("sector", "explode(words) AS word")
        .groupBy("word", "sector")
        .count()
    )
    gain_expr = f"bigint({_FIXED_POINT_SCALE} * ln(1 + it.share * {total_words} / (uses + {_DOUBT})))"
    weights = (
        join_skewed(word_counts, sector_stats, ["sector"], "word")
        .groupBy("word")
        .agg(
            *alias_columns(
                uses="sum(count)",
                shares="collect_list(struct(sector, companies, count / words AS share))",
            )
        )
        .selectExpr(
            "word",
            f"transform(shares, it -> struct(it.sector, it.companies, {gain_expr} AS gain)) AS gains",
        )
    )
    return (
        join_skewed(
            companies.selectExpr("ticker", "explode(words) AS word"),
            weights,
            ["word"],
            "ticker",
        )
        .selectExpr("ticker", "inline(gains)")
        .groupBy("ticker", "sector")
        .agg(
            *alias_columns(
                score=f"sum(gain) / {_FIXED_POINT_SCALE} + ln(max(companies))"
            )
        )
        .groupBy("ticker")
        .agg(*alias_columns(predicted_sector="min(struct(-score, sector)).sector"))
    )


def impute_sectors(snapshots: DataFrame) -> DataFrame:
    """Return a ``predicted_sector`` for every company with a description, using all of its words.

    The model is fitted on the 'train' fold only. A description with only out-of-vocabulary words falls back to
    the most frequent sector. The prediction is null if there are no training rows.
    """
    descriptions = get_company_descriptions(snapshots)
    companies = materialize(
        descriptions.selectExpr(
            "ticker", "fold", "known_sector", f"{_TOKENS_EXPR} AS words"
        )
    )
    training = companies.filter("fold = 'train'").selectExpr(
        "known_sector AS sector", "words"
    )
    sector_stats = materialize(
        training.groupBy("sector").agg(
            *alias_columns(companies="count(*)", words="sum(size(words))")
        )
    )
    most_frequent_sector = sector_stats.selectExpr(
        "min(struct(-companies, sector)).sector"
    ).first()[0]
    return (
        companies.drop("words")
        .join(_predict_sectors(companies, training, sector_stats), "ticker", "left")
        .withColumn(
            "predicted_sector",
            F.coalesce("predicted_sector", F.lit(most_frequent_sector)),
        )
    )
