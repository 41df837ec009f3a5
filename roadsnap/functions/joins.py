"""Joins of rows with a table of their groups, however uneven these are."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Groups with over one in HOT of all rows are sent to the rows. There are
#: fewer than HOT of them, whatever the size of the table.
HOT = 1000


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size: str) -> DataFrame:
    """Join `rows` with the one row that `groups` has for their `key`.

    The column `size` of `groups` says how many of the rows have the key. The
    rows of large groups stay where they are; only the others are shuffled by
    key, so no task gets a large group. Rows without a group are absent. Both
    tables are read several times, so they should be stored ones.
    """
    large = F.col(size) * HOT > rows.count()
    few = F.broadcast(groups.filter(large))
    rest = rows.join(few.select(key), key, "left_anti")
    # Stored groups look small and take much more room in memory: a merge join
    # keeps them from being broadcast.
    return rows.join(few, key).unionByName(rest.join(groups.filter(~large).hint("merge"), key))
