"""Short entity keys.

Entity ids are URLs such as ``https://example.org/I5000000134``.  Joins use the
short key: the text after the *last* occurrence of the literal, case-sensitive
marker ``.org/``.  An id without the marker is kept whole, an id ending in the
marker gives an empty key and a null id stays null.

``substring_index`` implements exactly this rule on the JVM: the marker is
matched byte for byte (no regex, so the dot is a dot) and a negative count
returns the text after the last match, or the whole string when there is none.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Literal text that separates an entity URL's host from its short key.
ENTITY_KEY_MARKER = ".org/"


def tail_after(col: Column | str, marker: str) -> Column:
    """Text after the last literal ``marker``; the whole value when absent."""
    return F.substring_index(F.col(col) if isinstance(col, str) else col, marker, -1)


def short_key(col: Column | str, marker: str = ENTITY_KEY_MARKER) -> Column:
    """Short key of an entity URL column (null stays null)."""
    return tail_after(col, marker)
