"""Tokenising text columns, entirely with JVM-side expressions.

Two tokenisers are used throughout:

* ``space_tokens``: split at every single space, as the JVM's ``String.split(" ")``
  does: trailing empty tokens are dropped, leading and inner ones kept, an empty
  line gives one empty token and a line of only spaces gives none. Tabs and
  carriage returns stay inside tokens.
* ``word_list``: lower-case, then split at every run of characters other than
  ASCII letters, digits and underscore, dropping empty strings (``café`` gives
  ``caf``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that are not part of a normalised word.
NON_WORD = r"[^A-Za-z0-9_]+"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def space_tokens(line) -> Column:
    """Array of the line's space-separated tokens with JVM split semantics."""
    line = _col(line)
    stripped = F.regexp_replace(line, r" +\z", "")
    return (F.when(line == "", F.array(F.lit("")))
            .when(stripped == "", F.array().cast("array<string>"))
            .otherwise(F.split(stripped, " ", -1)))


def word_list(line) -> Column:
    """Array of the line's normalised lower-case words, empty strings removed."""
    parts = F.split(F.lower(_col(line)), NON_WORD, -1)
    return F.filter(parts, lambda w: w != "")
