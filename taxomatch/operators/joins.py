"""Join helpers: size-checked broadcast and signature tiling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Row bounds under which a side is broadcast. They are checked with a
# bounded count (``limit(n + 1)``), so the check itself never scans more
# than n + 1 rows; above the bound Spark's shuffled joins take over.
NARROW_ROWS = 2_000_000


def vector_rows(dim: int, budget_bytes: int = 256 << 20) -> int:
    """Rows of ``dim``-wide float vectors that fit in a broadcast budget."""
    return max(1, budget_bytes // (4 * dim + 64))


def broadcast_if_bounded(df: DataFrame, max_rows: int = NARROW_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``max_rows`` rows.

    Larger inputs are returned unchanged, so the join falls back to a
    shuffled join that AQE can still re-plan at run time.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def signature_key(c) -> Column:
    """Unambiguous string key of a KSIC prefix array (its JSON text)."""
    return F.to_json(F.col(c) if isinstance(c, str) else c)


def tiles(n: Column, per_tile: int) -> Column:
    """Number of tiles of at most about ``per_tile`` rows for ``n`` rows."""
    return F.greatest(F.lit(1), F.ceil(n / F.lit(per_tile)).cast("int"))


def tile_of(key: Column, n_tiles: Column) -> Column:
    """Stable tile number in ``[0, n_tiles)`` of a row, by hash of its key."""
    return F.pmod(F.xxhash64(key), n_tiles.cast("bigint")).cast("int")


def every_tile(n_tiles: Column) -> Column:
    """All tile numbers ``0 .. n_tiles - 1``, to replicate a row to each."""
    return F.explode(F.sequence(F.lit(0), n_tiles - 1))


def spread(df: DataFrame, key: str) -> DataFrame:
    """``df`` dealt by ``key`` over a fixed number of tasks that adaptive execution will not merge.

    For rows that are small themselves but stand for much work. They are dealt
    by a hash of the key, as Spark would leave out a shuffle by the key itself
    where ``df`` is dealt by it already, and merge its partitions after all.
    """
    spark = df.sparkSession
    n = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    return df.repartition(n, F.xxhash64(key))
