"""Building blocks shared by the operators: bounded broadcasts and dense row ids."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

from ..session import checkpoint_dir
from ..settings import DEFAULT

# Rows per numbering block when rows are numbered in line order.  A block is
# sorted by one task, so this bounds the work of a task whatever the data.
LINE_BLOCK = 1 << 18


def row_bytes(df: DataFrame) -> Column:
    """About how many bytes a row takes in memory: 8 a column, and the length of its texts."""
    texts = [f.name for f in df.schema if isinstance(f.dataType, (StringType, BinaryType))]
    return sum((F.coalesce(F.octet_length(c), F.lit(0)) for c in texts), F.lit(8 * len(df.columns))).cast("long")


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT.broadcast_max_rows,
                      max_bytes: int = DEFAULT.broadcast_max_bytes) -> DataFrame:
    """Materialise a small side once and broadcast it only if it is small.

    The side is checkpointed to the shared checkpoint folder (so its lineage is
    cut and a lost executor does not recompute it), then measured.  With at most
    ``max_rows`` rows and ``max_bytes`` bytes it is marked for broadcast; above
    that it is returned unmarked and the join stays a shuffle join.  A side that
    already went through this check is returned as it is.
    """
    if getattr(df, "_bounded_side", False):
        return df
    checkpoint_dir(df.sparkSession)
    small = df.checkpoint(eager=True)
    held = small.agg(F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum(row_bytes(small)), F.lit(0)).alias("bytes")).first()
    out = F.broadcast(small) if held["rows"] <= max_rows and held["bytes"] <= max_bytes else small
    out._bounded_side = True
    return out


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left") -> DataFrame:
    """Join on ``keys`` where null equals null, keeping one copy of each key."""
    renamed = right
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"__r_{k}")
    cond = [left[k].eqNullSafe(renamed[f"__r_{k}"]) for k in keys]
    return left.join(renamed, cond, how).drop(*[f"__r_{k}" for k in keys])


def number_rows(
    df: DataFrame,
    blocks: Sequence[Column | str],
    order: Sequence[Column | str],
    id_col: str = "row_id",
    max_rows: int = DEFAULT.broadcast_max_rows,
    null_blocks: bool = True,
    in_order: bool = False,
) -> DataFrame:
    """Number rows 0 to n-1 without gaps in the order (blocks, order).

    A window over the whole table would move every row into one partition.
    Instead the rows are cut into blocks whose order is known from the block
    columns alone: the rows per block are counted (a small table), a running
    sum over that table gives each block its first id, and rows are numbered
    within their block by a window partitioned by block.  Nulls sort last.
    Without ``null_blocks`` no block column may be null; the offsets then join
    on plain equality, whose partitioning the window can use again.

    With ``in_order``, which needs a single block column, the blocks are dealt
    by range instead of by hash, so the result also comes in the order of its
    ids and needn't be sorted, that is shuffled, once more.
    """
    block_names = [f"__blk{i}" for i in range(len(blocks))]
    tagged = df.select("*", *[(F.col(b) if isinstance(b, str) else b).alias(n) for b, n in zip(blocks, block_names)])
    counts = tagged.groupBy(*block_names).agg(F.count(F.lit(1)).alias("__n"))
    # The running sum runs over one row per block, not over the rows.
    before = Window.orderBy(*[F.asc_nulls_last(n) for n in block_names]).rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = counts.select(*block_names, F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__first"))
    offsets = bounded_broadcast(offsets, max_rows)
    joined = null_safe_join(tagged, offsets, block_names, "inner") if null_blocks else tagged.join(offsets, block_names)
    if in_order:
        joined = joined.repartitionByRange(*block_names)
    within = Window.partitionBy(*block_names).orderBy(
        *[F.asc_nulls_last(o) if isinstance(o, str) else o for o in order])
    numbered = joined.withColumn(id_col, (F.row_number().over(within) - 1 + F.col("__first")).cast("long"))
    return numbered.drop(*block_names, "__first")


def number_by_place(stored: DataFrame, parts: Sequence[str], place: str, id_col: str) -> DataFrame:
    """Number stored rows 0 to n-1 by the place they had when they were written; nothing is moved or sorted.

    ``place`` is the ``monotonically_increasing_id`` of each row, whose numbers have
    no gaps within a part.  So the rows per part, added up in the order of
    ``parts``, tell with which number each part begins.
    """
    sizes = stored.groupBy(*parts).agg(F.count(F.lit(1)).alias("__n"), F.min(place).alias("__first"))
    # The running sum runs over one row per part, not over the rows.
    earlier = Window.orderBy(*parts).rowsBetween(Window.unboundedPreceding, -1)
    starts = bounded_broadcast(sizes.select(
        *parts, (F.coalesce(F.sum("__n").over(earlier), F.lit(0)) - F.col("__first")).alias("__start")))
    return stored.join(starts, list(parts)).withColumn(id_col, F.col(place) + F.col("__start")).drop(*parts, place, "__start")


def keep_last(df: DataFrame, keys: Sequence[str], order: Column | Sequence[Column], columns: Sequence[str],
              near: Column | None = None, in_order: bool = False) -> DataFrame:
    """One row per key (null counting as a value): the row whose ``order`` is greatest.

    The rows are dealt out by key before they are ranked.  Ranked first, every
    task that reads a file would sort all its rows, and a well compressed file
    has many millions of them in one task; a task behind the shuffle has its
    share only.  ``order`` must be unique within a key.

    ``near`` is a coarser value of the keys behind the first, such as the month
    of a day.  Keys that agree in it and in the first key stay together and come
    in order, so what they have in common takes little room when it is moved or stored.

    With ``in_order``, which is for keys without nulls, they are dealt out by
    range, so the rows come in the order of their keys.
    """
    first, *others = keys
    if in_order:
        dealt = df.repartitionByRange(*keys)
    else:
        dealt = df.repartition(*keys) if near is None else df.withColumn("__near", near).repartition(first, "__near")
    groups = keys if near is None else (first, "__near", *others)
    latest_first = Window.partitionBy(*groups).orderBy(*[o.desc() for o in ([order] if isinstance(order, Column) else order)])
    ranked = dealt.select(*keys, *columns, F.row_number().over(latest_first).alias("__rank"))
    return ranked.where(F.col("__rank") == 1).select(*keys, *columns)
