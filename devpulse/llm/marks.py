"""A test of fixed size for hashed keys, which keeps rows that can't match out of a join."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from devpulse.llm.staging import staged

#: One bit for each remainder of a key: 16 MB.
MARKS = 1 << 27


def marker(rows: DataFrame, key: str) -> Callable[[DataFrame, str], DataFrame]:
    """A function that adds ``_marked`` to a table: true for every ``key`` of ``rows`` and few others.

    Keys are 64-bit hashes. When there are so many that it holds for most hashes, it only saves less.
    """

    def bit(column: str):
        return F.pmod(F.col(column), F.lit(MARKS)) + 1  # Bitmaps count from 1.

    bitmaps = rows.groupBy(F.bitmap_bucket_number(bit(key)).alias("_bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(bit(key))).alias("_bitmap")
    )
    bitmaps = staged(bitmaps, "marks")

    def mark(table: DataFrame, column: str) -> DataFrame:
        place = F.bitmap_bit_position(bit(column))
        byte = F.conv(F.hex(F.substring("_bitmap", F.shiftright(place, 3).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
        found = table.withColumn("_bucket", F.bitmap_bucket_number(bit(column))).join(F.broadcast(bitmaps), "_bucket", "left")
        marked = F.coalesce(F.getbit(byte, (place % 8).cast("int")) == 1, F.lit(False))
        return found.withColumn("_marked", marked).drop("_bucket", "_bitmap")

    return mark
