"""Parsing of company snapshots, which land as one JSON payload per lookup."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class PayloadField(NamedTuple):
    key: str
    sql_type: str
    if_absent: str


# Maps each output column to its top-level JSON key, SQL type and SQL default for a missing key.
PAYLOAD_FIELDS = {
    "company_name": PayloadField("shortName", "STRING", "''"),
    "sector": PayloadField("sector", "STRING", "''"),
    "market_cap": PayloadField("marketCap", "BIGINT", "0"),
    "reported_shares": PayloadField("sharesOutstanding", "BIGINT", "NULL"),
    "description": PayloadField("longBusinessSummary", "STRING", "NULL"),
}

_LOOKUP_COLUMNS = ("fetch_id", "ticker", "run_date")
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Randomized so that it cannot collide with payload content.
_END_SENTINEL = f"end_{uuid4().hex}"


def _cast_payload_field(name: str) -> str:
    key, sql_type, default_sql = PAYLOAD_FIELDS[name]
    # An object with duplicate keys cannot be parsed as a variant and would otherwise be treated as missing.
    is_present = f"array_contains(json_object_keys(payload), '{key}')"
    return f"""CASE WHEN body.{key} IS NULL THEN IF({is_present}, NULL, {default_sql})
                    WHEN schema_of_variant(body.{key}) = '{sql_type}' THEN try_cast(body.{key} AS {sql_type})
               END AS {name}"""


def parse_snapshots(
    snapshots_df: DataFrame,
    fields: Sequence[str] = ("company_name", "sector", "market_cap"),
) -> DataFrame:
    """Extract the selected ``PAYLOAD_FIELDS`` from every payload that is a single complete JSON object.

    Any other payload is dropped as a failed lookup. An explicit null or a value of the wrong JSON
    type yields null; parsing values as variants distinguishes those cases from a missing key.
    Supports streaming DataFrames.

    Spark's JSON parser ignores trailing content after the first value. To detect it, the payload is
    parsed as the first element of an array whose second element must be a sentinel.
    """
    fields_ddl = ", ".join(f"{PAYLOAD_FIELDS[name].key} VARIANT" for name in fields)
    parsed_items = F.from_json(
        F.expr(f"""concat('[', payload, ',{{"{_END_SENTINEL}":true}}]')"""),
        f"ARRAY<STRUCT<{fields_ddl}, {_END_SENTINEL} BOOLEAN>>",
        _STRICT_JSON,
    )
    is_valid = f"size(items) = 2 AND get(items, 0) IS NOT NULL AND get(items, 1).{_END_SENTINEL}"
    # Drop invalid payloads with explode rather than a filter, so downstream filters do not re-parse the JSON.
    return (
        snapshots_df.withColumn("items", parsed_items)
        .selectExpr(
            *_LOOKUP_COLUMNS,
            "payload",
            f"explode(IF({is_valid}, array(get(items, 0)), NULL)) AS body",
        )
        .selectExpr(*_LOOKUP_COLUMNS, *map(_cast_payload_field, fields))
    )
