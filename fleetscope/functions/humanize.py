"""Human-readable numbers and durations as Column expressions.

Numbers keep four significant digits, drop trailing zeros and a trailing
point, and take an SI prefix in steps of 1000 (k, M, G, T above one; m, u
below).  Durations of a minute or more are written as whole ``d h m s``
parts with zero parts left out; shorter ones use ``s``, ``ms`` or ``us``
with the number rule.  Everything stays JVM-side.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# SI prefixes in steps of 1000, from micro to tera.
PREFIXES = [(-2, "u"), (-1, "m"), (0, ""), (1, "k"), (2, "M"), (3, "G"), (4, "T")]


def _strip(text: Column) -> Column:
    """Drop trailing zeros after a decimal point, then a bare point."""
    return F.regexp_replace(F.regexp_replace(text, r"(\.\d*?)0+$", "$1"), r"\.$", "")


def _four_digits(m: Column) -> Column:
    """A magnitude in [1, 1000) rounded to four significant digits, as text."""
    return _strip(
        F.when(m < 10, F.format_string("%.3f", m))
        .when(m < 100, F.format_string("%.2f", m))
        .otherwise(F.format_string("%.1f", m))
    )


def humanize(value: Column) -> Column:
    v = value.cast("double")
    a = F.abs(v)
    sign = F.when(v < 0, F.lit("-")).otherwise(F.lit(""))
    # exponent group: floor(log1000(|v|)), clipped to the known prefixes
    group = F.least(F.greatest(F.floor(F.log10(a) / 3), F.lit(-2)), F.lit(4)).cast("int")
    m = a / F.pow(F.lit(1000.0), group)
    # rounding can carry a magnitude up to 1000: move it to the next prefix
    carry = (F.round(m, 1) >= 1000) & (group < 4)
    group = F.when(carry, group + 1).otherwise(group)
    m = F.when(carry, m / 1000.0).otherwise(m)
    prefix = F.lit("")
    for g, p in PREFIXES:
        prefix = F.when(group == g, F.lit(p)).otherwise(prefix)
    text = F.concat(sign, _four_digits(m), prefix)
    return (
        F.when(v.isNull(), F.lit(None).cast("string"))
        .when(F.isnan(v), F.lit("NaN"))
        .when(v == float("inf"), F.lit("+Inf"))
        .when(v == float("-inf"), F.lit("-Inf"))
        .when(v == 0, F.lit("0"))
        .when(a < 1e-6, F.concat(sign, _strip(F.format_string("%.4g", a))))
        .otherwise(text)
    )


def humanize_duration(seconds: Column) -> Column:
    s = seconds.cast("double")
    a = F.abs(s)
    sign = F.when(s < 0, F.lit("-")).otherwise(F.lit(""))
    whole = F.floor(a).cast("long")
    d, h = F.floor(whole / 86400), F.floor(whole % 86400 / 3600)
    mi, se = F.floor(whole % 3600 / 60), whole % 60

    def part(n: Column, unit: str) -> Column:
        return F.when(n > 0, F.concat(n.cast("string"), F.lit(unit)))

    scaled = F.when(a >= 1, a).when(a >= 1e-3, a * 1000.0).otherwise(a * 1e6)
    unit = F.when(a >= 1, F.lit("s")).when(a >= 1e-3, F.lit("ms")).otherwise(F.lit("us"))
    long_form = F.concat_ws(" ", part(d, "d"), part(h, "h"), part(mi, "m"), part(se, "s"))
    return (
        F.when(s.isNull(), F.lit(None).cast("string"))
        .when(F.isnan(s), F.lit("NaN"))
        .when(F.abs(s) == float("inf"), F.when(s > 0, F.lit("+Inf")).otherwise(F.lit("-Inf")))
        .when(s == 0, F.lit("0s"))
        .when(a >= 60, F.concat(sign, long_form))
        .otherwise(F.concat(sign, humanize(scaled), unit))
    )
