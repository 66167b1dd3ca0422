"""Parsing of calendar value texts such as '1,234.5', '-0.3%' or '216K'."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits with an optional point (single
# underscores allowed between digits), optional exponent.
_DIGITS = r"[0-9](?:_?[0-9])*"
DECIMAL_PATTERN = rf"^[+-]?(?:{_DIGITS}(?:\.(?:{_DIGITS})?)?|\.{_DIGITS})(?:[eE][+-]?{_DIGITS})?$"
# 'inf' or 'infinity' in any case, optionally signed.
INFINITY_PATTERN = r"(?i)^[+-]?inf(?:inity)?$"

_EDGE_SPACE = r"(?U)^\s+|\s+$"

# A plain number directly followed by a unit letter, and what each letter stands for.
UNIT_PATTERN = r"^([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+))[KMBTkmbt]$"
UNITS = {"K": 1e3, "M": 1e6, "B": 1e9, "T": 1e12}


def parse_macro_number(text: Column, units: bool = False) -> Column:
    """Turn a cleaned value text into a double, or NULL when it is not a number.

    Commas are ignored; a '%' anywhere makes the value a fraction (divided by
    100); suffixes such as K, M or B, a leading '<', letters and 'nan' give NULL. With
    ``units``, a plain number with one such suffix ('216K') is scaled by it.
    """
    no_commas = F.regexp_replace(F.replace(text, F.lit(","), F.lit("")), _EDGE_SPACE, "")
    percent = no_commas.contains("%")
    core = F.regexp_replace(F.replace(no_commas, F.lit("%"), F.lit("")), _EDGE_SPACE, "")
    finite = F.when(core.rlike(DECIMAL_PATTERN),
                    F.replace(core, F.lit("_"), F.lit("")).try_cast("double"))
    infinite = F.when(core.rlike(INFINITY_PATTERN),
                      F.when(core.startswith("-"), F.lit(float("-inf"))).otherwise(F.lit(float("inf"))))
    number = F.coalesce(finite, infinite)
    value = F.when(percent, number / F.lit(100.0)).otherwise(number)
    if units:
        factors = F.create_map(*[F.lit(x) for unit in UNITS.items() for x in unit])
        factor = F.try_element_at(factors, F.upper(F.right(no_commas, F.lit(1))))
        scaled = F.regexp_extract(no_commas, UNIT_PATTERN, 1).try_cast("double") * factor
        value = F.coalesce(value, scaled)
    return F.when(text.isNull() | text.isin("", "undefined"), F.lit(None).cast("double")).otherwise(value)
