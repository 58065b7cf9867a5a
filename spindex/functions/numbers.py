"""English number words for digit strings, as Spark expressions.

The digit string is read as text (never cast, so long numbers cannot overflow):
leading zeros are ignored, digits are grouped in threes from the right, each
non-zero group is spelled with its scale word, and groups are joined by ", ".
A final group below one hundred after higher groups is joined by " and ".
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Word tables: units 0-9, the teens 10-19, tens 20-90, and the scale word of each
# three-digit group counted from the right (group 0 has none).
UNITS = ["", "one", "two", "three", "four", "five", "six", "seven", "eight", "nine"]
TEENS = ["ten", "eleven", "twelve", "thirteen", "fourteen", "fifteen", "sixteen", "seventeen",
         "eighteen", "nineteen"]
TENS = ["", "", "twenty", "thirty", "forty", "fifty", "sixty", "seventy", "eighty", "ninety"]
SCALES = ["", "thousand", "million", "billion", "trillion", "quadrillion", "quintillion", "sextillion",
          "septillion", "octillion", "nonillion", "decillion"]
MAX_DIGITS = 3 * len(SCALES)


def _words(values: list[str]) -> Column:
    return F.array(*[F.lit(v) for v in values])


def _below_100(r: Column) -> Column:
    t, u = (r / 10).cast("int"), r % 10
    tens = F.concat(F.element_at(_words(TENS), t + 1), F.when((t > 0) & (u > 0), F.lit("-")).otherwise(F.lit("")),
                    F.element_at(_words(UNITS), u + 1))
    return F.when(t == 1, F.element_at(_words(TEENS), u + 1)).otherwise(tens)


def _group(g: Column, scale: Column) -> Column:
    h, r = (g / 100).cast("int"), g % 100
    body = F.when(h > 0, F.concat(F.element_at(_words(UNITS), h + 1), F.lit(" hundred"),
                                  F.when(r > 0, F.concat(F.lit(" and "), _below_100(r))).otherwise(F.lit(""))))
    body = body.otherwise(_below_100(r))
    suffix = F.when(scale > 0, F.concat(F.lit(" "), F.element_at(_words(SCALES), scale + 1))).otherwise(F.lit(""))
    return F.when(g > 0, F.concat(body, suffix))


def is_number_token(token: Column) -> Column:
    return token.rlike(r"^[0-9]+\z") & (F.length(token) <= MAX_DIGITS)


def spell_number(digits: Column) -> Column:
    """English words of an all-digit string of at most 36 digits."""
    s = F.regexp_replace(digits, "^0+", "")
    ng = F.ceil(F.length(s) / 3).cast("int")
    padded = F.lpad(s, ng * 3, "0")
    groups = F.transform(F.sequence(F.lit(0), ng - 1), lambda i: F.substring(padded, i * 3 + 1, 3).cast("int"))
    words = F.transform(groups, lambda g, i: _group(g, ng - 1 - i))
    nonzero = F.filter(words, lambda w: w.isNotNull())
    last = F.element_at(groups, -1)
    with_and = F.concat(F.array_join(F.slice(nonzero, 1, F.size(nonzero) - 1), ", "), F.lit(" and "),
                        F.element_at(nonzero, -1))
    return (F.when(s == "", F.lit("zero"))
            .when((F.size(nonzero) > 1) & (last > 0) & (last < 100), with_and)
            .otherwise(F.array_join(nonzero, ", ")))
