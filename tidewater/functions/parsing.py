"""Strict integer parsing of text fields.

A field is an integer when it is an optional ``+`` or ``-`` followed by ASCII
digits only and its value fits the target type. ``try_cast`` alone is too
lenient (it trims white space), so a regular expression guards it; ``\\z`` is
used instead of ``$`` because ``$`` also matches before a final line break.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SIGNED_DIGITS = r"^[+-]?[0-9]+\z"


def strict_int(field: Column, type_name: str = "int") -> Column:
    """``field`` as ``type_name`` when it is a well-formed in-range integer, else null."""
    return F.when(field.rlike(SIGNED_DIGITS), field.try_cast(type_name))
