"""Embedding tables kept as layers, and their vectors inside Spark tasks.

A table is a base and layers of later changes; a token's newest row counts.
Training writes only the rows that it touched as another layer.

Samples carry hundreds of tokens each, most of them shared.  They are dealt
into shards of bounded size, and every distinct token of a shard is looked up
once; the samples find its vector by position.  No sample is taken apart.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Samples of one shard, hence of one task.
SHARD_ROWS = 4096
VALUES = ("emb", "squares", "last_seen")
LAYER_SCHEMA = "token string, emb array<float>, squares array<float>, last_seen date"


def zero_vector(dim: int) -> Column:
    return F.array_repeat(F.lit(0.0).cast("float"), dim)


def as_layer(table: DataFrame, dim: int) -> DataFrame:
    """A stored table (token, emb, last_seen) as the base of a layered one; no squared gradients yet."""
    return table.select("token", F.col("emb").cast("array<float>").alias("emb"), zero_vector(dim).alias("squares"), "last_seen")


def _stacked(layers: Sequence[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, [
        layer.select("token", F.lit(i).alias("version"), F.struct(*VALUES).alias("found")) for i, layer in enumerate(layers)])


def merged(layers: Sequence[DataFrame]) -> DataFrame:
    """The table that the layers make up: the newest row of every token."""
    if len(layers) == 1:
        return layers[0].select("token", *VALUES)
    return _stacked(layers).groupBy("token").agg(F.max_by("found", "version").alias("found")).select("token", "found.*")


def with_vectors(rows: DataFrame, count: int, layers: Sequence[DataFrame], missing: Column,
                 work: Callable[[pa.Table, np.ndarray, pa.Table], pa.Table], schema: str,
                 id_col: str = "_rid", shard_rows: int = SHARD_ROWS) -> DataFrame:
    """Run ``work`` on shards of ``rows`` together with the vectors of their ``tokens``.

    ``count`` is the number of rows and ``id_col`` tells them apart.  ``work``
    gets the rows of a shard, for each row the places of its tokens in the
    vocabulary, and the vocabulary: ``token``, ``emb``, ``squares``,
    ``last_seen`` and ``known``.  Unknown tokens have the vector ``missing``.
    """
    shards = max(1, -(-count // shard_rows))
    dealt = rows.withColumn("shard", F.pmod(F.xxhash64(id_col), F.lit(shards)))
    wanted = dealt.select("shard", F.explode("tokens").alias("token")).distinct()
    found = wanted.join(_stacked(layers), "token", "left")
    if len(layers) > 1:
        found = found.groupBy("shard", "token").agg(F.max_by("found", "version").alias("found"))
    vocabulary = found.select(
        F.col("shard").alias("part"), "token", F.coalesce("found.emb", missing).alias("emb"), "found.last_seen",
        F.coalesce("found.squares", F.transform(missing, lambda _: F.lit(0.0).cast("float"))).alias("squares"),
        F.col("found").isNotNull().alias("known"))

    def run(samples: pa.Table, words: pa.Table) -> pa.Table:
        places = pc.index_in(samples["tokens"].combine_chunks().flatten(), value_set=words["token"].combine_chunks())
        return work(samples, places.to_numpy().reshape(samples.num_rows, -1), words)

    return dealt.groupBy("shard").cogroup(vocabulary.groupBy("part")).applyInArrow(run, schema)


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    """A column of equally long lists as a matrix that may be written to."""
    lists = column.combine_chunks()
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1).copy()


def as_lists(values: np.ndarray) -> pa.ListArray:
    """The rows of a matrix as lists."""
    offsets = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.ravel()))
