"""Stable hash slots for gauges without a known position."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def md5_slot(id_col, n) -> Column:
    """The whole 128-bit MD5 digest of the decimal id, as an unsigned integer, modulo ``n``.

    The 32 hex digits are folded in four 32-bit chunks with ``pmod``, so every
    intermediate value fits in a bigint and the whole digest counts, not a prefix.
    """
    ident = F.col(id_col) if isinstance(id_col, str) else id_col
    n_col = F.col(n) if isinstance(n, str) else F.lit(n) if isinstance(n, int) else n
    digest = F.md5(ident.cast("string"))
    acc = F.lit(0).cast("long")
    for i in range(4):
        chunk = F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long")
        acc = F.pmod(acc * F.lit(4294967296) + chunk, n_col.cast("long"))
    return acc.cast("int")
