"""Column expressions shared by the operators and jobs.

Every function here returns a ``pyspark.sql.Column`` built from Spark's own
SQL functions, so it stays inside whole-stage code generation.
"""

from tickerlake.functions.json import (
    json_kind,
    is_json_number,
    kind_of_schema,
    is_truthy,
    parse_json_text,
)
from tickerlake.functions.text import (
    add_suffix,
    ends_with_upper_f,
    match_key,
    percent_encode,
    strip_suffix,
)
from tickerlake.functions.time import (
    MARKET_ZONE,
    local_date,
    local_date_text,
    market_time,
    parse_date,
    parse_instant,
)

__all__ = [
    "MARKET_ZONE",
    "add_suffix",
    "ends_with_upper_f",
    "is_json_number",
    "is_truthy",
    "json_kind",
    "kind_of_schema",
    "local_date",
    "local_date_text",
    "market_time",
    "match_key",
    "parse_date",
    "parse_instant",
    "parse_json_text",
    "percent_encode",
    "strip_suffix",
]
