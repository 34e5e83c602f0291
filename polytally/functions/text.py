"""Column expressions for delimited, list-valued text fields.

Everything here returns a ``pyspark.sql.Column`` built from Spark's own
functions, so it stays inside whole-stage code generation and never sends a
row to a Python worker.

The split rule is the one of ``java.lang.String.split`` with a one-character
separator: empty strings at the end of the result are dropped, empty strings at
the start and in the middle are kept, and an input without any separator gives
itself as the only element (so ``""`` gives ``[""]``).
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters U+0000 to U+0020: what java.lang.String.trim removes at both ends.
ASCII_CONTROL_AND_SPACE = "".join(chr(c) for c in range(0x21))

# The Unicode White_Space property, as a Java regex character class:
# tab, LF, VT, FF, CR, space, U+0085, U+00A0, U+1680, U+2000-U+200A,
# U+2028, U+2029, U+202F, U+205F, U+3000.
UNICODE_WHITE_SPACE_CLASS = (
    "[\\t\\n\\x0B\\f\\r \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}"
    "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"
)

BYTE_ORDER_MARK = "\ufeff"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _check_sep(sep: str) -> str:
    if len(sep) != 1:
        raise ValueError(f"separator must be one character, got {sep!r}")
    return sep


def drop_trailing_separators(c: Column | str, sep: str) -> Column:
    """``c`` without any run of ``sep`` at its very end (a final CR is not removed).

    ``TRIM(TRAILING sep FROM c)``: a character scan, several times cheaper
    than a regular expression on every line.
    """
    return F.rtrim(_col(c), F.lit(_check_sep(sep)))


def split_keep_leading(c: Column | str, sep: str) -> Column:
    """Split ``c`` on ``sep`` and drop trailing empty strings.

    ``"x,"`` -> ``["x"]``, ``",x"`` -> ``["", "x"]``, ``","`` -> ``[]`` and
    ``""`` -> ``[""]``. A null input gives null.
    """
    c = _col(c)
    t = drop_trailing_separators(c, sep)
    return F.when((t == "") & (c != ""), F.array().cast("array<string>")).otherwise(
        F.split(t, re.escape(sep))
    )


def field_count(c: Column | str, sep: str) -> Column:
    """Number of elements :func:`split_keep_leading` would give, without building the array.

    Counting separators keeps lines with kilobytes of trailing text cheap.
    """
    c = _col(c)
    t = drop_trailing_separators(c, sep)
    n = F.length(t) - F.length(F.replace(t, F.lit(sep), F.lit(""))) + 1
    return F.when((t == "") & (c != ""), F.lit(0)).otherwise(n).cast("int")


def leading_fields(c: Column | str, sep: str, n: int) -> Column:
    """The first ``n`` fields of ``c``: the same as ``split_keep_leading(c)[:n]``.

    Uses a split limit so the tail of a long line is never cut into pieces.
    Only the first ``n`` elements of the result are meaningful.
    """
    c = _col(c)
    t = drop_trailing_separators(c, sep)
    return F.when((t == "") & (c != ""), F.array().cast("array<string>")).otherwise(
        F.split(t, re.escape(_check_sep(sep)), n + 1)
    )


def only_separators(c: Column | str, sep: str) -> Column:
    """True for a non-empty value made only of ``sep`` (it splits into no element)."""
    c = _col(c)
    return (c != "") & (drop_trailing_separators(c, sep) == "")


def trim_control(c: Column | str) -> Column:
    """Remove characters U+0000 to U+0020 at both ends; U+00A0 and tabs inside stay."""
    return F.btrim(_col(c), F.lit(ASCII_CONTROL_AND_SPACE))


def trim_unicode_space(c: Column | str) -> Column:
    """Remove Unicode white space (tab, U+00A0, U+3000, ...) at both ends."""
    ws = UNICODE_WHITE_SPACE_CLASS
    return F.regexp_replace(_col(c), f"^{ws}+|{ws}+\\z", "")


def clean_key(c: Column | str, missing: str = "?") -> Column:
    """The category key of one list element: ``missing`` for an exactly empty
    element, otherwise the element with :func:`trim_control` applied.

    The empty test comes before the trim, so ``" "`` becomes the empty key and
    a literal ``"?"`` joins the missing group.
    """
    c = F.coalesce(_col(c), F.lit(""))
    return F.when(c == "", F.lit(missing)).otherwise(trim_control(c))


def clean_text(c: Column | str) -> Column:
    """``c`` without Unicode white space at both ends, lower-cased; accents stay and a null gives ``""``."""
    return F.lower(trim_unicode_space(F.coalesce(_col(c), F.lit(""))))


def fold_key(c: Column | str, missing: str = "?") -> Column:
    """A case- and white-space-insensitive key: Unicode-trimmed, lower-cased,
    with empty and ``"?"`` folded into ``missing``."""
    k = clean_text(c)
    return F.when((k == "") | (k == "?"), F.lit(missing)).otherwise(k)


def clean_elements(lists: Column | str) -> Column:
    """The distinct :func:`clean_text` of a list's elements, without ``""`` and ``"?"``; ``[]`` for a null list."""
    cleaned = F.transform(F.coalesce(_col(lists), F.array().cast("array<string>")), clean_text)
    return F.array_distinct(F.filter(cleaned, lambda e: ~e.isin("", "?")))


def strip_bom(value: Column | str, line_no: Column | str | None = None) -> Column:
    """Remove one U+FEFF at the start of ``value`` (only on line 1 when given)."""
    v = _col(value)
    stripped = F.regexp_replace(v, "^" + BYTE_ORDER_MARK, "")
    if line_no is None:
        return stripped
    return F.when(_col(line_no) == 1, stripped).otherwise(v)


def base_name(path: Column | str) -> Column:
    """Text after the last ``/`` of a path."""
    return F.substring_index(_col(path), "/", -1)


def is_visible_path(path: Column | str) -> Column:
    """False for files whose base name starts with ``_`` or ``.`` (temporary or
    unfinished files that Hadoop-style readers skip)."""
    b = base_name(path)
    return ~(b.startswith("_") | b.startswith("."))


def label_by_prefix(c: Column | str, prefix: str, match: str, other: str) -> Column:
    """``match`` when ``c`` starts with ``prefix`` (case-sensitive, untrimmed), else ``other``.

    A null reads as the empty string, so it gets ``other``.
    """
    c = F.coalesce(_col(c), F.lit(""))
    return F.when(c.startswith(prefix), F.lit(match)).otherwise(F.lit(other))
