"""Fixed lookups: country to currency, instrument legs and impact scores."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The nine calendar countries that map to a traded currency. Matching is
# exact; any other value, including NULL, '' and 'US', is 'Unknown'.
COUNTRY_TO_CURRENCY = {
    "United States": "USD",
    "Euro Zone": "EUR",
    "United Kingdom": "GBP",
    "Japan": "JPY",
    "Canada": "CAD",
    "Australia": "AUD",
    "New Zealand": "NZD",
    "Switzerland": "CHF",
    "China": "CNY",
}
UNKNOWN_CURRENCY = "Unknown"


def currency_of(country: Column, mapping: dict[str, str] | None = None) -> Column:
    """Currency of a calendar country through an exact-match table."""
    table = mapping or COUNTRY_TO_CURRENCY
    lookup = F.create_map(*[F.lit(x) for kv in table.items() for x in kv])
    return F.coalesce(F.try_element_at(lookup, country), F.lit(UNKNOWN_CURRENCY))


def base_leg(pair: Column) -> Column:
    """Characters 1-3 of a six-letter instrument, e.g. EUR of EURUSD."""
    return F.substring(pair, 1, 3)


def quote_leg(pair: Column) -> Column:
    """Characters 4-6 of a six-letter instrument, e.g. USD of EURUSD."""
    return F.substring(pair, 4, 3)


def pair_legs(pair: Column) -> Column:
    """The distinct currencies an instrument exposes, base first."""
    return F.array_distinct(F.array(base_leg(pair), quote_leg(pair)))


# Impact scores: high 2, medium 1, anything else 0, under three encodings.
IMPACT_MODES = ("exact", "title", "contains")


def impact_code(impact: Column, mode: str = "exact") -> Column:
    """Score an impact label 2 (high), 1 (medium) or 0 (other, NULL included).

    ``exact``: the lower-cased label equals 'high' or 'medium' (the trainer's
    encoding). ``title``: the label equals 'High Impact Expected' or 'Medium
    Impact Expected' (the notebook's). ``contains``: the lower-cased label
    contains 'high', else 'medium'.
    """
    low = F.lower(impact)
    if mode == "exact":
        code = F.when(low == "high", 2).when(low == "medium", 1)
    elif mode == "title":
        code = F.when(impact == "High Impact Expected", 2).when(impact == "Medium Impact Expected", 1)
    elif mode == "contains":
        code = F.when(low.contains("high"), 2).when(low.contains("medium"), 1)
    else:
        raise ValueError(f"unknown impact mode {mode!r}; expected one of {IMPACT_MODES}")
    return F.coalesce(code, F.lit(0)).cast("int")


def is_market_moving_impact(impact: Column) -> Column:
    """Impact mentions 'high' or 'medium' in any case; NULL is not market-moving."""
    low = F.lower(impact)
    return F.coalesce(low.contains("high") | low.contains("medium"), F.lit(False))
