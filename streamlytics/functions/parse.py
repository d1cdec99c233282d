"""Strict parsing of delimited text fields.

Fields are split at every separator with no quoting, and trailing empty fields are
dropped (the JVM's ``String.split`` rule). Numbers are strict: an integer is an
optional sign and ASCII digits only, so ``" 5"``, ``"5\\r"`` and ``"5.0"`` are
rejected (a plain Spark cast would accept some of them), and a value that does not
fit its type is rejected too. Decimal numbers allow a fraction, an exponent and
surrounding white space.

Regular expressions anchor with ``\\A``/``\\z``: ``$`` in a JVM pattern also matches
before a final line terminator, which would let a trailing carriage return through.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# An integer: optional sign and ASCII digits only.
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
# A decimal number: optional sign, digits, optional fraction and exponent,
# surrounding white space allowed.
DECIMAL_PATTERN = r"\A\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_fields(line, sep: str = ",") -> Column:
    """Array of fields, trailing empty fields dropped; a line of separators has none."""
    line = _col(line)
    esc = re.escape(sep)
    stripped = F.regexp_replace(line, f"(?:{esc})+\\z", "")
    return (F.when(line == "", F.array(F.lit("")))
            .when(stripped == "", F.array().cast("array<string>"))
            .otherwise(F.split(stripped, esc, -1)))


def field(fields: Column, n: int) -> Column:
    """The n-th field (1-based), null when absent."""
    return F.get(fields, n - 1)


def strict_int(text, type_name: str = "int") -> Column:
    """Integer of ``type_name`` if ``text`` is sign-and-digits and fits, else null."""
    text = _col(text)
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast(type_name))


def strict_decimal(text) -> Column:
    """Double if ``text`` is a decimal number, else null."""
    text = _col(text)
    trimmed = F.regexp_replace(text, r"\A\s+|\s+\z", "")
    return F.when(text.rlike(DECIMAL_PATTERN), trimmed.try_cast("double"))


def is_integer(text) -> Column:
    return _col(text).rlike(INTEGER_PATTERN)


def is_decimal(text) -> Column:
    return _col(text).rlike(DECIMAL_PATTERN)
