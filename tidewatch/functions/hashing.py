"""Replayable pseudo-random draws.

A stateful stage must make the same choice when a record is replayed after a
failure. Drawing from a hash of stable record fields (instead of a generator
whose state depends on arrival order) gives that for free and is identical in
every engine that implements MD5.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Seed of the benchmark's stateful stages.
DEFAULT_SEED = 123123

_TWO_POW_32 = 4294967296.0


def md5_u32(*parts) -> Column:
    """First 8 hex digits of the MD5 of ``"p1:p2:..."`` as an unsigned integer."""
    text = F.concat_ws(":", *[p.cast("string") if isinstance(p, Column) else F.lit(str(p))
                             for p in parts])
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long")


def md5_fraction(*parts) -> Column:
    """:func:`md5_u32` scaled to [0, 1)."""
    return md5_u32(*parts) / F.lit(_TWO_POW_32)
