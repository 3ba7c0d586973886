"""Tokenizing lines into word tokens with a single-space split rule.

Lines split at every single space (U+0020). Leading and inner empty tokens
stay and trailing empty tokens are dropped, so an empty line gives one empty
token and a line of only spaces gives none. Tabs, no-break spaces, zero-width
spaces and carriage returns are ordinary characters.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def space_split(value: Column | str) -> Column:
    """Array of tokens of ``value`` split at single spaces, trailing empties dropped.

    ``rtrim`` without a trim string removes only U+0020, which is exactly the
    set of trailing empty tokens. The two special cases are an empty line,
    which keeps its single empty token, and a line of spaces, which has none.
    """
    value = F.col(value) if isinstance(value, str) else value
    trimmed = F.rtrim(value)
    return (
        F.when(value.isNull(), F.lit(None))
        .when(value == "", F.array(F.lit("")))
        .when(trimmed == "", F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, " ", -1))
    )
