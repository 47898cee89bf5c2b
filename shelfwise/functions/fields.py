"""Quote-aware splitting of semicolon-separated export lines.

Export lines look like ``"276725";"034545104X";"0"``: fields are separated by
';' outside double quotes, a quoted field is unwrapped, ``\\"`` inside quotes
stands for one double quote, and an unquoted ``NULL`` is a missing value.
The split is one regular-expression scan per line, evaluated in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One field: starts at the beginning of the line or right after a ';', and is
# either a complete double-quoted string followed by ';' or the end, or any
# run of characters other than ';'. The loops never give back what they took
# (*+), so a field may have any length.
FIELD_PATTERN = r'(?:^|(?<=;))("(?:[^"\\]|\\.)*+"(?=;|\z)|[^;]*)'
QUOTED_FIELD = r'^"(?:[^"\\]|\\.)*+"\z'
NULL_TOKEN = "NULL"


def strip_carriage_return(line: Column) -> Column:
    """Remove one trailing carriage return."""
    return F.regexp_replace(line, "\r\\z", "")


def split_fields(line: Column) -> Column:
    """Split an export line into its fields (array<string>).

    One trailing carriage return is removed first; a line that is then empty
    gives an empty array. No trimming or case change is applied.
    """
    text = strip_carriage_return(line)
    raw = F.regexp_extract_all(text, F.lit(FIELD_PATTERN), 1)

    def unwrap(f: Column) -> Column:
        inner = F.substring(f, F.lit(2), F.length(f) - 2)
        return (
            F.when(f.rlike(QUOTED_FIELD), F.replace(inner, F.lit('\\"'), F.lit('"')))
            .when(f == NULL_TOKEN, F.lit(None).cast("string"))
            .otherwise(f)
        )

    return F.when(text == "", F.array().cast("array<string>")).otherwise(F.transform(raw, unwrap))
