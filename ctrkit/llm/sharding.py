"""Extendible hashing: shards of bounded size, split one hash bit at a time.

All rows start in one bucket.  A bucket over the byte limit splits on the next
bit of the rows' hashes; buckets that fit stay whole.  The directory lists the
resulting shards by depth (number of prefix bits) and prefix.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ctrkit.session import materialize

# Bits that one pass over the rows of open buckets can split on.
BITS_PER_PASS = 10
HASH_BITS = 64


def _prefix(hashed: str | Column, depth: Column) -> Column:
    """The first ``depth`` bits of a 64-bit hash as a number; 0 for depth 0."""
    shift = (F.lit(HASH_BITS) - depth).cast("int")
    value = F.col(hashed) if isinstance(hashed, str) else hashed
    return F.when(depth == 0, F.lit(0).cast("long")).otherwise(F.call_function("shiftrightunsigned", value, shift))


def build_directory(rows: DataFrame, max_bytes: int) -> DataFrame:
    """The shards ``(depth, prefix, shard_bytes, shard_rows)`` of rows ``(hash, bytes)``.

    Each pass sums bytes by hash prefix, then rolls the sums up bit by bit, so
    it costs one aggregation however many buckets split.  Only rows of buckets
    that are still too large take part in the next pass.  A bucket whose rows
    all have the same hash cannot split and stays as it is.
    """
    found, depth, still = [], 0, rows.select("hash", "bytes")
    while True:
        low, high = depth, min(depth + BITS_PER_PASS, HASH_BITS)
        cells = still.groupBy(_prefix("hash", F.lit(high)).alias("cell")).agg(
            F.sum("bytes").alias("bytes"), F.count("*").alias("n"),
            F.min("hash").alias("least"), F.max("hash").alias("most"))
        up = F.call_function("shiftrightunsigned", F.col("cell"), (F.lit(high) - F.col("depth")).cast("int"))
        at_depth = F.when((F.col("depth") == 0) & (F.lit(high) == HASH_BITS), F.lit(0)).otherwise(up)
        levels = materialize(
            cells.select("*", F.explode(F.sequence(F.lit(low), F.lit(high))).alias("depth"))
            .groupBy("depth", at_depth.alias("prefix"))
            .agg(F.sum("bytes").alias("shard_bytes"), F.sum("n").alias("shard_rows"),
                 (F.min("least") == F.max("most")).alias("one_hash"))
            .withColumn("fits", (F.col("shard_bytes") <= max_bytes) | F.col("one_hash")), "shard_levels")
        fits = levels.where("fits")
        parents = fits.select((F.col("depth") + 1).alias("depth"),
                              F.explode(F.array(F.col("prefix") * 2, F.col("prefix") * 2 + 1)).alias("prefix"))
        found.append(fits.join(parents, ["depth", "prefix"], "left_anti")
                     .select("depth", "prefix", "shard_bytes", "shard_rows"))
        large = levels.where(f"depth = {high} and not fits").select(F.col("prefix").alias("open"))
        if large.isEmpty():
            return reduce(DataFrame.union, found)
        still = still.join(large, _prefix("hash", F.lit(high)) == F.col("open"), "left_semi")
        depth = high


def assign_shards(docs: DataFrame, max_bytes: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Assign every document to a shard of at most ``max_bytes`` of text.

    Returns ``(id_col, bytes, shard, depth, shard_bytes, shard_rows)`` per row;
    ``shard`` is the bit string of the shard's hash prefix, empty while one
    shard holds all.  The hash covers id and text, so rows that share an id,
    null included, still spread.  Rows equal in both stay together.  A shard
    exceeds the limit only if it is a single such row or run of equal rows.
    Null texts have 0 bytes.  Other columns of ``docs`` are not read.
    """
    rows = materialize(docs.select(
        F.col(id_col).alias("id"), F.xxhash64(id_col, text_col).alias("hash"),
        F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("bytes")), "shard_rows")
    directory = materialize(build_directory(rows, max_bytes), "shard_directory")
    depths = [r[0] for r in directory.select("depth").distinct().collect()]
    if not depths:
        depths = [0]
    placed = rows.select("*", F.explode(F.array(*map(F.lit, sorted(depths)))).alias("depth"))
    bits = F.when(F.col("depth") == 0, "").otherwise(
        F.substring(F.lpad(F.bin("hash"), HASH_BITS, "0"), F.lit(1), F.col("depth")))
    return (placed.withColumn("prefix", _prefix("hash", F.col("depth"))).join(directory, ["depth", "prefix"])
            .select(F.col("id").alias(id_col), "bytes", bits.alias("shard"), "depth", "shard_bytes", "shard_rows"))


def write_shards(docs: DataFrame, shards: DataFrame, path: str, id_col: str = "doc_id") -> None:
    """Write the documents to one folder per shard, ``path/shard=<bits>``; ids must be unique."""
    (docs.join(shards.select(id_col, F.concat(F.lit("b"), "shard").alias("shard")), id_col)
     .repartition("shard").write.partitionBy("shard").parquet(path))
