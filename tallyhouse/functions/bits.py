"""Integer bitmaps stored as 64-bit words. Adjacent IDs share a word, so they are shuffled as one row."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def word_index(column: str) -> Column:
    """Return the index of the bitmap word that contains the integer."""
    return F.expr(f"shiftright(bigint(`{column}`), 6)")


def bit_mask(column: str) -> Column:
    """Return the single-bit mask for the integer's position within its word."""
    return F.expr(f"shiftleft(1L, int(`{column}` & 63))")


def count_distinct(mask: Column | str) -> Column:
    """Return an aggregate that counts the distinct set bits across one word's masks, ignoring nulls."""
    return F.zeroifnull(F.bit_count(F.bit_or(mask)))
