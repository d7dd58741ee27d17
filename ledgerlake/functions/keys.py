"""Key expressions: how the two source systems' keys are compared and cut apart.

Text keys are matched ignoring case and trailing spaces (leading spaces still
count), which is how the source systems compare them.  ``match_key`` gives the
form to join, group and rank on; the stored value itself is never rewritten.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Largest length passed to substring when "to the end of the string" is meant.
_TO_END = 1 << 30


def match_key(c: Column) -> Column:
    """Comparison form of a text key: trailing spaces removed, upper case."""
    return F.upper(F.rtrim(c))


def tail_from(c: Column, pos: int) -> Column:
    """Characters of ``c`` from position ``pos`` (1-based) to the end."""
    return F.substring(c, pos, _TO_END)


def first_chars(c: Column, n: int) -> Column:
    return F.substring(c, 1, n)


def last_chars(c: Column, n: int) -> Column:
    """Last ``n`` characters (the whole string when shorter)."""
    return F.right(c, F.lit(n))


def category_id_of_product_key(prd_key: Column) -> Column:
    """Category id of a CRM product key: its first 5 characters with '-' made '_'."""
    return F.replace(first_chars(prd_key, 5), F.lit("-"), F.lit("_"))


def product_number_of_product_key(prd_key: Column) -> Column:
    """Product number of a CRM product key: the key from character 7 on."""
    return tail_from(prd_key, 7)


def strip_nas_prefix(cid: Column) -> Column:
    """ERP customer number without one leading 'NAS' (any case)."""
    return F.when(F.upper(first_chars(cid, 3)) == F.lit("NAS"), tail_from(cid, 4)).otherwise(cid)


def remove_hyphens(cid: Column) -> Column:
    return F.replace(cid, F.lit("-"), F.lit(""))
