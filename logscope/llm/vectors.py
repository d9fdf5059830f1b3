"""Reading embedding columns into numpy, and dealing them out in blocks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(vector: str) -> Column:
    """Whether an array column has a direction: it isn't null, all zero, or holding null or non-finite values."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def in_blocks(vectors: DataFrame, groups: list[str], rows: int, name: str = "block") -> DataFrame:
    """Deal the vectors of each group into blocks of about ``rows``; adds the ``name`` and the count ``<name>s``."""
    sizes = vectors.groupBy(*groups).agg(F.ceil(F.count(F.lit(1)) / rows).alias(name + "s"))
    return vectors.join(sizes, groups).withColumn(name, F.expr(f"pmod(xxhash64(vec_id), {name}s)"))


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Lists of equal length as the rows of a matrix."""
    lists = column.combine_chunks()
    lists = lists.chunk(0) if isinstance(lists, pa.ChunkedArray) else lists
    return lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(lists), -1)
