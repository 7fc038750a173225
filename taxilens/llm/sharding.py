"""Deal rows to shards of limited size by extendible hashing.

A directory is indexed by the leading bits of a hash of the key.  It starts with about as
many buckets as the data needs; only a bucket over the byte limit splits, on one more bit,
until every shard fits.  The directory comes from one small table of sizes, not from the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from taxilens.llm.components import saved

SHARD_BYTES = 32 * 1024 * 1024
#: Bits beyond the starting depth in which buckets are measured.
_MORE_BITS = 7
#: Rows that more bits can't part are dealt to tasks of about this many shards.
_SHARDS_A_TASK = 8
_WIDTHS = {T.DoubleType(): 8, T.LongType(): 8, T.FloatType(): 4, T.IntegerType(): 4, T.ShortType(): 2, T.ByteType(): 1}


def _bits(hashed: Column, depth: int) -> Column:
    return F.shiftrightunsigned(hashed, 64 - depth) if depth else F.lit(0).cast("long")


def _size(rows: DataFrame) -> Column:
    """Bytes of a row: arrays of numbers by their elements, other nested values as JSON, the rest as text."""
    total = F.lit(0).cast("long")
    for field in rows.schema:
        one, kind = rows[f"`{field.name}`"], field.dataType
        if isinstance(kind, T.ArrayType) and kind.elementType in _WIDTHS:
            size = F.array_size(one) * _WIDTHS[kind.elementType]
        elif isinstance(kind, (T.ArrayType, T.MapType, T.StructType)):
            size = F.octet_length(F.to_json(one))
        else:
            size = F.octet_length(one.cast("string"))
        total += F.coalesce(size, F.lit(0))
    return total


def assign_shards(rows: DataFrame, key: str = "doc_id", limit: int = SHARD_BYTES) -> DataFrame:
    """One row per row of ``rows``: key, ``bytes``, ``shard`` and ``shard_bytes``.

    ``shard`` is the hash prefix in bits.  Rows of one key, null included, share a hash; where
    they alone exceed the limit, or a few large rows do, the bucket is cut into numbered parts,
    by several tasks if it is large.
    Only a single row larger than the limit makes a shard larger than it.  An empty table has
    no shards.
    """
    sized = saved(
        rows.sparkSession,
        rows.select(rows[key].alias("key"), _size(rows).alias("bytes"), F.monotonically_increasing_id().alias("row"))
        .withColumn("hash", F.xxhash64("key")),
        "sizes",
    )
    total = sized.agg(F.sum("bytes")).first()[0] or 0
    start = max(0, (total // limit).bit_length() - 1)
    deepest = min(62, start + _MORE_BITS)
    fine = sized.groupBy(_bits(F.col("hash"), deepest).alias("fine")).agg(F.sum("bytes").alias("held"))
    # All depths are summed within the coarsest buckets, so that one shuffle serves them.
    fine = fine.withColumn("coarse", F.shiftrightunsigned("fine", deepest - start)).repartition("coarse")
    depth, shard_bytes = F.lit(None).cast("int"), F.lit(None).cast("long")
    for bits in range(deepest, start - 1, -1):
        bucket = F.shiftrightunsigned("fine", deepest - bits)
        held = F.sum("held").over(Window.partitionBy("coarse", bucket))
        depth = F.when(held <= limit, bits).otherwise(depth)
        shard_bytes = F.when(held <= limit, held).otherwise(shard_bytes)
    directory = saved(rows.sparkSession, fine.select("fine", "held", depth.alias("depth"), shard_bytes.alias("shard_bytes")), "directory")

    placed = sized.withColumn("fine", _bits(F.col("hash"), deepest)).join(directory, "fine")
    prefix = F.expr(f"substring(lpad(bin(fine), {deepest}, '0'), 1, coalesce(depth, {deepest}))") if deepest else F.lit("")
    fits = placed.where("depth IS NOT NULL").select("key", "bytes", prefix.alias("shard"), "shard_bytes")

    # Buckets that more bits don't help: cut where the running size passes half the limit, large rows alone.
    tasks = F.ceil(F.col("held") / (limit * _SHARDS_A_TASK))
    over = placed.where("depth IS NULL").withColumns({"large": F.col("bytes") * 2 > limit, "task": F.pmod(F.xxhash64("row"), tasks)})
    in_order = Window.partitionBy("fine", "large", "task").orderBy("row")
    running = F.coalesce(F.sum("bytes").over(in_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    number = F.when(F.col("large"), F.row_number().over(in_order)).otherwise(F.floor(running * 2 / limit))
    cut = over.withColumn("shard", F.concat(prefix, F.when(F.col("large"), "-L").otherwise("-"), "task", F.lit("."), number))
    cut = cut.select("key", "bytes", "shard", F.sum("bytes").over(Window.partitionBy("shard")).alias("shard_bytes"))
    return fits.unionByName(cut).withColumnRenamed("key", key)


def write_shards(rows: DataFrame, folder: str, key: str = "doc_id", limit: int = SHARD_BYTES) -> None:
    """Write ``rows`` as Parquet with one folder a shard.  Keys are taken to be distinct; one may be null.

    The folders are named by ``shard``, with underscores added if ``rows`` has a column of that name.
    """
    name = "shard"
    while name in map(str.lower, rows.columns):
        name += "_"
    shards = assign_shards(rows, key, limit).select(F.col(key).alias("key of shard"), F.col("shard").alias(name))
    placed = rows.join(shards, rows[key].eqNullSafe(shards["key of shard"])).drop("key of shard")
    placed.repartition(name).write.partitionBy(name).parquet(folder)
