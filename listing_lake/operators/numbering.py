"""Global row numbering without a single-partition sort."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listing_lake.sources.scratch import checkpoint

# monotonically_increasing_id() is the partition id followed by this many bits of row number.
_ROW_BITS = 33


def add_row_index(
    df: DataFrame, order_by: Sequence[str], index_col: str
) -> tuple[DataFrame, int]:
    """Add a zero-based row index as ``index_col`` and return the DataFrame and its row count.

    Rows are range-partitioned, sorted and checkpointed, so indices stay stable if an executor is
    lost. Only the partition sizes are collected to the driver.
    """
    sorted_df = checkpoint(
        df.orderBy(*order_by).withColumn(index_col, F.monotonically_increasing_id())
    )
    partition_sql = f"int(shiftright({index_col}, {_ROW_BITS}))"
    sizes = dict(sorted_df.groupBy(F.expr(partition_sql)).count().collect())
    offsets = [
        0,
        *accumulate(sizes.get(index, 0) for index in range(max(sizes, default=0) + 1)),
    ]
    offset_sql = (
        f"get(array({', '.join(f'{offset}L' for offset in offsets)}), {partition_sql})"
    )
    return (
        sorted_df.withColumn(
            index_col, F.expr(f"{offset_sql} + ({index_col} & {2**_ROW_BITS - 1})")
        ),
        offsets[-1],
    )
