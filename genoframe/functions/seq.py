"""Base, quality and flag expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# SAM flag bits.
PAIRED = 0x1
PROPER_PAIR = 0x2
UNMAPPED = 0x4
MATE_UNMAPPED = 0x8
REVERSE = 0x10
MATE_REVERSE = 0x20
READ1 = 0x40
READ2 = 0x80
SECONDARY = 0x100
QC_FAIL = 0x200
DUPLICATE = 0x400
SUPPLEMENTARY = 0x800


def has(flag: Column | str, bit: int) -> Column:
    c = F.col(flag) if isinstance(flag, str) else flag
    return (c.bitwiseAND(F.lit(bit)) != 0)


def lacks(flag: Column | str, bit: int) -> Column:
    c = F.col(flag) if isinstance(flag, str) else flag
    return (c.bitwiseAND(F.lit(bit)) == 0)


def is_primary(flag: str = "flag") -> Column:
    return lacks(flag, SECONDARY | SUPPLEMENTARY)


def is_mapped(flag: str = "flag") -> Column:
    return lacks(flag, UNMAPPED)


def revcomp(seq: Column | str) -> Column:
    """Reverse complement of upper- or lower-case bases; other letters kept."""
    c = F.col(seq) if isinstance(seq, str) else seq
    return F.reverse(F.translate(c, "ACGTacgtNn", "TGCAtgcaNn"))


def complement(seq: Column | str) -> Column:
    c = F.col(seq) if isinstance(seq, str) else seq
    return F.translate(c, "ACGTacgt", "TGCAtgca")


# Phred+64 characters ('@' .. '~') and their Phred+33 equivalents ('!' .. '_').
PHRED64_CHARS = "".join(chr(c) for c in range(64, 127))
PHRED33_CHARS = "".join(chr(c - 31) for c in range(64, 127))


def phred64_to_33(qual: Column | str) -> Column:
    c = F.col(qual) if isinstance(qual, str) else qual
    return F.translate(c, PHRED64_CHARS, PHRED33_CHARS)


def qual_at(qual: str, offset0: str) -> Column:
    """Phred+33 value of the base at a 0-based offset."""
    return F.expr(f"ascii(substring({qual}, {offset0} + 1, 1)) - 33")


def quality_sum_expr(qual: str = "qual", min_q: int = 15) -> str:
    """Sum of Phred+33 qualities that are at least min_q (the duplicate-set score)."""
    return (
        f"aggregate(transform(split({qual}, ''), c -> ascii(c) - 33), 0L, "
        f"(a, q) -> a + if(q >= {min_q}, q, 0))"
    )


def md5_prefix_int(text: Column, hex_digits: int = 15) -> Column:
    """First hex digits of the MD5 of text as a non-negative bigint."""
    return F.conv(F.substring(F.md5(text), 1, hex_digits), 16, 10).cast("bigint")
