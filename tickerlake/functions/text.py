"""Text expressions: exchange suffixes, key comparison and URL encoding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Suffix the exchange appends to a listed symbol to form a provider ticker.
EXCHANGE_SUFFIX = ".SA"

# Collation under which staged keys compare: case, accents and trailing
# spaces are ignored, while the stored value keeps its spelling.
KEY_COLLATION = "UNICODE_CI_AI_RTRIM"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_suffix(c: Column | str, n: int = 3) -> Column:
    """Drop the last ``n`` characters whatever they are.

    ``ABCD3.SA`` gives ``ABCD3``; three characters or fewer give ``''``;
    NULL stays NULL. Lengths count Unicode code points.
    """
    s = _col(c)
    return F.substring(s, F.lit(1), F.greatest(F.length(s) - F.lit(n), F.lit(0)))


def add_suffix(c: Column | str, suffix: str = EXCHANGE_SUFFIX) -> Column:
    """Append the exchange suffix to a symbol, making the provider's ticker."""
    return F.concat(_col(c), F.lit(suffix))


def ends_with_upper_f(c: Column | str) -> Column:
    """True for fractional-lot symbols: those ending in an upper-case ``F``."""
    return _col(c).endswith("F")


def match_key(c: Column | str) -> Column:
    """The value under the staging key collation (case, accents and trailing
    spaces ignored). Grouping, joining or comparing on it treats such variants
    as one key; the value itself is not changed."""
    return F.collate(_col(c), KEY_COLLATION)


def percent_encode(c: Column | str) -> Column:
    """Percent-encode text as UTF-8, leaving ASCII letters, digits and
    ``-._~`` as they are and writing every other byte as upper-case ``%XX``.

    Spark's ``url_encode`` follows HTML form encoding (space as ``+``, ``*``
    kept, ``~`` encoded); three replacements turn it into the strict form.
    """
    enc = F.url_encode(_col(c))
    enc = F.replace(enc, F.lit("+"), F.lit("%20"))
    enc = F.replace(enc, F.lit("*"), F.lit("%2A"))
    return F.replace(enc, F.lit("%7E"), F.lit("~"))
