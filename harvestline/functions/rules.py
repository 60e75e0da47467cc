"""Grammar of the export rules held in value-type comments.

A comment line ending in ``ICASA: variable[*factor][, aggregate]`` asks for
the value type's readings to be exported as ``variable``, divided by
``factor`` and rolled up by day with ``aggregate``. Factors are unsigned
decimals without an exponent; a line that does not fit is ignored.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One rule: variable (group 1), optional factor (group 2), optional
# aggregate (group 3), then only blanks up to the end of the line. ``(?m)``
# lets ``$`` stop before a line feed; ``(?d)`` makes the line feed the only
# line terminator, so a carriage return is an ordinary blank.
RULE_PATTERN = (
    r"(?md)ICASA:\s*([^*\n,]+)(?:\*(\d+(?:\.\d+)?))?(?:,\s*(\S+))?\s*$"
)


def strip_blanks(c: Column) -> Column:
    """Remove leading and trailing whitespace, carriage returns included."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def rule_matches(comment: Column) -> Column:
    """Array of ``struct(pos, variable, divisor, aggregation)`` per comment.

    The three group arrays come from the same left-to-right scan, so their
    elements line up match by match.
    """
    text = F.coalesce(comment, F.lit(""))
    pattern = F.lit(RULE_PATTERN)
    variables = F.regexp_extract_all(text, pattern, F.lit(1))
    factors = F.regexp_extract_all(text, pattern, F.lit(2))
    aggregations = F.regexp_extract_all(text, pattern, F.lit(3))
    return F.arrays_zip(
        variables.alias("variable"),
        factors.alias("factor"),
        aggregations.alias("aggregation"),
    )
