"""The few pieces of per-row logic Spark has no built-in function for.

They run inside Spark tasks on Arrow batches (``pandas_udf``) and use only pandas and the standard library. The module is
registered with cloudpickle to be shipped by value, so executors run it
without having this package installed.
"""

from __future__ import annotations

import sys
import unicodedata
from decimal import Decimal

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

cloudpickle.register_pickle_by_value(sys.modules[__name__])


# Unicode's White_Space characters; str.strip() would also take U+001C to U+001F.
WHITE_SPACE = "\t\n\v\f\r \x85\xa0\u1680" + "".join(map(chr, range(0x2000, 0x200B))) + "\u2028\u2029\u202f\u205f\u3000"


def fold_name_text(s: str) -> str:
    """NFD, combining marks removed, lower-cased, surrounding white space removed."""
    decomposed = unicodedata.normalize("NFD", s)
    kept = "".join(ch for ch in decomposed if not unicodedata.category(ch).startswith("M"))
    return kept.lower().strip(WHITE_SPACE)


@F.pandas_udf(StringType())
def fold_name(names: pd.Series) -> pd.Series:
    """Vectorised :func:`fold_name_text` (Spark has no Unicode normalization)."""
    return names.map(lambda s: None if s is None else fold_name_text(s))


def plain_number_text(x: float) -> str:
    """The fewest decimal digits that read back as ``x``, without exponent or closing zeros."""
    text = format(Decimal(repr(x)), "f")
    return text.rstrip("0").rstrip(".") if "." in text else text


@F.pandas_udf(StringType())
def plain_number(numbers: pd.Series) -> pd.Series:
    """Vectorised :func:`plain_number_text`; null for null and for numbers that are not finite."""
    return numbers.map(lambda x: None if pd.isna(x) or x in (float("inf"), float("-inf")) else plain_number_text(float(x)))
