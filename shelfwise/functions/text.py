"""Text normalisation, tokenisation and feature hashing as Column expressions.

All of these are built-in Spark expressions, so they run inside the JVM and
keep whole texts: nothing is truncated or sampled.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that separate words for the word-count classifier: the Unicode
# White_Space set (tab, line feed, vertical tab, form feed, carriage return,
# space, next line, no-break space, ogham space mark, en quad to hair space,
# line separator, paragraph separator, narrow no-break space, medium
# mathematical space, ideographic space) plus the information separators
# U+001C to U+001F.
WHITESPACE_CLASS = (
    "[\\x{9}-\\x{D}\\x{1C}-\\x{1F}\\x{20}\\x{85}\\x{A0}\\x{1680}"
    "\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"
)
WHITESPACE_RUN = WHITESPACE_CLASS + "+"

# Punctuation that normalisation turns into spaces: comma, full stop, hyphen.
PUNCTUATION_TO_SPACE = ",.-"

# Width of the hashed feature space of the TF-IDF classifier.
NUM_BUCKETS = 1 << 20


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_text(text: Column | str) -> Column:
    """Replace ',', '.' and '-' with one space each, then lower-case.

    A null text is treated as empty text.
    """
    spaces = " " * len(PUNCTUATION_TO_SPACE)
    return F.lower(F.translate(F.coalesce(_col(text), F.lit("")), PUNCTUATION_TO_SPACE, spaces))


def tokenize_whitespace(norm_text: Column | str) -> Column:
    """Split on runs of whitespace; no empty tokens (blank text gives [])."""
    return F.array_remove(F.split(_col(norm_text), WHITESPACE_RUN, -1), "")


def tokenize_space(norm_text: Column | str) -> Column:
    """Split at every U+0020 space and nowhere else; empty tokens are kept."""
    return F.split(_col(norm_text), " ", -1)


def keep_length(tokens: Column | str, min_len: int, max_len: int | None = None) -> Column:
    """Keep tokens whose length in code points lies in [min_len, max_len]."""
    if max_len is None:
        return F.filter(_col(tokens), lambda t: F.length(t) >= min_len)
    if max_len == min_len:
        return F.filter(_col(tokens), lambda t: F.length(t) == min_len)
    return F.filter(_col(tokens), lambda t: (F.length(t) >= min_len) & (F.length(t) <= max_len))


def term_bucket(term: Column | str, num_buckets: int = NUM_BUCKETS) -> Column:
    """Feature bucket of a term: first 8 hex digits of MD5(UTF-8 bytes) as an
    unsigned 32-bit integer, modulo ``num_buckets``."""
    head = F.substring(F.md5(_col(term)), 1, 8)
    return (F.conv(head, 16, 10).cast("bigint") % F.lit(num_buckets)).cast("int")
