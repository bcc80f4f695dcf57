"""Identifier cleaning for sample names, read groups and unit ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space as Python's str.strip() removes it: the Unicode White_Space
# set plus the ASCII information separators 0x1c-0x1f.
WHITE_SPACE_CLASS = (
    r"[\t\n\x{0b}\x{0c}\r\x{1c}-\x{1f} \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
)
EDGE_SPACE = f"^{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+$"
# Runs of characters outside the safe file-name set become one underscore.
UNSAFE_RUN = r"[^A-Za-z0-9_.\-]+"

# Cells that a pandas reader treats as missing; they become empty text.
NA_WORDS = ("NA", "N/A", "NaN", "null", "NULL", "#N/A", "nan")


def strip_unicode(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, EDGE_SPACE, "")


def clean_id(col: Column | str) -> Column:
    """Strip white space at both ends, then replace each unsafe run with '_'."""
    return F.regexp_replace(strip_unicode(col), UNSAFE_RUN, "_")


def unit_uid(sample: Column | str, read_group: Column | str) -> Column:
    """Unit identifier: clean(clean(sample) + '__' + clean(read_group))."""
    return clean_id(F.concat(clean_id(sample), F.lit("__"), clean_id(read_group)))


def blank_missing(col: Column | str, na_words=NA_WORDS) -> Column:
    """Null, empty and NA-like words become ''; anything else is kept as written."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.isNull() | c.isin(*na_words), F.lit("")).otherwise(c)
