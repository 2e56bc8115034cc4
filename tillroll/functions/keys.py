"""Deterministic surrogate keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_BITS = 22  # holds every day of the years 1 to 9999
FIRST_DAY = 719162  # days from 0001-01-01 to 1970-01-01
PACKED_STORES = 1 << 40


def store_day_key(store: str | Column, date: str | Column) -> Column:
    """A 64-bit key of a store number and a date; NULL if either is NULL.

    Both are packed side by side, so two pairs never share a key. Store numbers
    of 13 digits and more don't fit; those pairs get a hash from a range of its own.
    """
    store, date = (F.col(c) if isinstance(c, str) else c for c in (store, date))
    packed = F.shiftleft(store, DAY_BITS).bitwiseOR((F.unix_date(date) + FIRST_DAY).cast("long"))
    hashed = F.xxhash64(store, date).bitwiseAND((1 << 62) - 1).bitwiseOR(F.lit(1 << 62))
    return F.when(store.isNotNull() & date.isNotNull(),
                  F.when(store.between(-PACKED_STORES, PACKED_STORES - 1), packed).otherwise(hashed))
