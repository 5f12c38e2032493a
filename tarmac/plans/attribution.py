"""The shared attribution table: who wrote which rows of the mart.

Rows are ``(author, group_members)``. Replacing an author's row
deletes whatever the table holds for that author and inserts the given row,
so running it again gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.operators.store import TableStore

ATTRIBUTION = "attribution"


def replace_attribution_row(store: TableStore, author: int, group_members: str) -> DataFrame:
    """Replace the row of ``author`` with ``(author, group_members)``; returns the table."""
    row = store.spark.range(1).select(
        F.lit(author).cast("long").alias("author"), F.lit(group_members).cast("string").alias("group_members")
    )
    store.replace_where(ATTRIBUTION, F.col("author") == author, row)
    return store.read(ATTRIBUTION)
