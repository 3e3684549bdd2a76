"""Column expressions for text: tokens and word lengths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def tokenize(text: Column | str) -> Column:
    """Split text at every U+0020 space, dropping the empty tokens at the end.

    Leading and doubled spaces give empty tokens (the word ``''``).  An empty
    text gives ``['']``, and a text of only spaces gives ``[]``.  Tabs,
    carriage returns, non-breaking and ideographic spaces are ordinary
    characters.  ``rtrim`` removes only U+0020, so splitting the right-trimmed
    text drops exactly the trailing empty tokens.
    """
    t = F.col(text) if isinstance(text, str) else text
    trimmed = F.rtrim(t)
    return (
        F.when(t == F.lit(""), F.array(F.lit("")))
        .when(trimmed == F.lit(""), F.array().cast(T.ArrayType(T.StringType())))
        .otherwise(F.split(trimmed, " ", -1))
    )


def word_length(word: Column | str) -> Column:
    """Length of a word in Unicode code points, as a 64-bit integer."""
    w = F.col(word) if isinstance(word, str) else word
    return F.length(w).cast("bigint")
