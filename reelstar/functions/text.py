"""Text expressions over names and multi-valued fields."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Separator of the multi-valued catalogue fields (cast, country, listed_in).
LIST_SEPARATOR = ", "

# Letters that have no Unicode decomposition but are folded by convention,
# with their plain-letter spellings, in this order.
FOLD_EXPANSIONS = [
    ("ß", "ss"), ("ø", "o"), ("Ø", "O"), ("æ", "ae"), ("Æ", "AE"),
    ("ł", "l"), ("Ł", "L"), ("đ", "d"), ("Đ", "D"),
]


def split_list(col: Column, sep: str = LIST_SEPARATOR) -> Column:
    """Split at every occurrence of ``sep``: items untrimmed, empty items kept.

    'A, B, ' gives ['A', 'B', '']; 'A,B' is one item; null gives null.
    """
    return F.split(col, re.escape(sep), -1)


def first_name(name: Column) -> Column:
    """Text before the first space (U+0020), or the whole name without one."""
    return F.substring_index(name, " ", 1)


def last_name(name: Column, sep: str = "") -> Column:
    """Pieces after the first, split at every single space, joined with ``sep``.

    By default 'Ana de la Vey' gives 'delaVey'; ``sep=' '`` keeps 'de la Vey'.
    A one-word name or '' gives ''.
    """
    pos = F.instr(name, " ")
    rest = F.substring(name, pos + 1, 1 << 30)
    return F.when(name.isNull(), F.lit(None).cast("string")).when(
        pos > 0, F.replace(rest, F.lit(" "), F.lit(sep))
    ).otherwise(F.lit(""))


def fill_null(col: Column, default: str = "") -> Column:
    """The value, or ``default`` where it is null."""
    return F.coalesce(col, F.lit(default))


@F.pandas_udf(T.StringType())
def _nfkd(names: pd.Series) -> pd.Series:
    return names.map(lambda s: None if s is None else unicodedata.normalize("NFKD", s))


def fold_ascii(name: Column) -> Column:
    """Fold accents away: conventional expansions, then NFKD without marks.

    'é' gives 'e' and 'Ç' gives 'C'; letters without a decomposition, such as
    Cyrillic ones, stay. Case and spaces are kept, and folding is idempotent.
    Only the decomposition runs in Python, as an Arrow-batched UDF.
    """
    expanded = name
    for src, dst in FOLD_EXPANSIONS:
        expanded = F.replace(expanded, F.lit(src), F.lit(dst))
    return F.regexp_replace(_nfkd(expanded), r"\p{M}", "")


def request_key(name: Column) -> Column:
    """Name-service request key: the folded name with each space as '+'."""
    return F.replace(fold_ascii(name), F.lit(" "), F.lit("+"))
