"""Shards that are balanced in bytes, tokens and rows at once.

The things to place are groups of documents with equal texts, each a vector of
its bytes, tokens and rows. A group goes to the shard where the dot product of
its vector with the shard's residual capacity is highest, largest groups
first. So that the list of things to place stays bounded at any corpus size,
small groups are first bundled by a hash of their text. Only a group that doesn't
fit into one shard is split, by a hash of its documents.

Only the vectors of at most about ``BUNDLES`` bundles and pieces reach the
driver. Slots are numbered by adding each bundle's place in its shard to the
row number within the bundle, so no task ever holds a whole shard.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.store import stored

#: Bundles of small groups. A group that outweighs a bundle is placed by itself.
BUNDLES = 8192
#: Added to each document's size for what a record needs besides its text.
RECORD_BYTES = 16


def place(vectors: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each vector (rows: items; columns: what is balanced)."""
    total = vectors.sum(0).astype(float)
    scaled = vectors / np.where(total > 0, total, 1) * shards
    residual = np.ones((shards, vectors.shape[1]))
    out = np.zeros(len(vectors), np.int64)
    for i in np.lexsort((np.arange(len(vectors)), -scaled.max(1))):
        out[i] = np.argmax(residual @ scaled[i])
        residual[out[i]] -= scaled[i]
    return out


def balance_shards(docs: DataFrame, shards: int = 40, bundles: int = BUNDLES) -> DataFrame:
    """``doc_id, size, text_crc32, tokens, shard, slot`` for every row of
    ``docs``. Sizes per shard are near equal. ``tokens`` counts the runs of
    visible characters. A null text has size 16 and the checksum of an empty
    one; null and repeated keys are rows like any other. An empty table gives
    an empty result."""
    text = F.coalesce("text", F.lit(""))
    sized = docs.select(
        "doc_id",
        (F.octet_length(text) + RECORD_BYTES).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.regexp_count(text, F.lit(r"\S+")).cast("long").alias("tokens"),
        F.xxhash64(text, F.lit(1)).alias("text_key"),
    )
    sized = stored(sized, "shard_sizes")
    total = sized.agg(F.count("*").alias("rows"), F.sum("size").alias("size")).first()
    if not total["rows"]:
        return sized.select("doc_id", "size", "text_crc32", "tokens", F.lit(0).alias("shard"), F.lit(0).cast("long").alias("slot"))
    # A group is large if it holds more than a bundle's share of bytes or rows: there are at most 2 * bundles.
    share = F.greatest(F.sum("size") / total["size"], F.count("*") / total["rows"])
    large = (
        sized.groupBy("text_key").agg(share.alias("share"), F.count("*").alias("copies"))
        .where((F.col("share") > 1 / bundles) & (F.col("copies") > 1))
        .select("text_key", F.when(F.col("share") * shards <= 1, 1).otherwise(F.ceil(F.col("share") * bundles)).alias("pieces"))
    )
    rows = sized.join(F.broadcast(large), "text_key", "left")
    piece = F.pmod(F.xxhash64("doc_id", F.lit(2)), F.col("pieces"))
    bundle = F.when(F.col("pieces").isNull(), F.pmod("text_key", F.lit(bundles))).otherwise(
        F.xxhash64("text_key", piece))
    rows = stored(rows.select("doc_id", "size", "text_crc32", "tokens", bundle.alias("bundle")), "shard_bundles")
    items = (
        rows.groupBy("bundle").agg(F.sum("size").alias("size"), F.sum("tokens").alias("tokens"), F.count("*").alias("n"))
        .orderBy("bundle").toPandas()
    )
    items["shard"] = place(items[["size", "tokens", "n"]].to_numpy(float), shards)
    items["first"] = items.groupby("shard")["n"].cumsum() - items["n"]
    plan = rows.sparkSession.createDataFrame(items[["bundle", "shard", "first"]].astype("int64"))
    within = Window.partitionBy("bundle").orderBy("doc_id", "text_crc32", "size")
    return rows.join(F.broadcast(plan), "bundle").select(
        "doc_id", "size", "text_crc32", "tokens", F.col("shard").cast("int").alias("shard"),
        (F.col("first") + F.row_number().over(within) - 1).cast("long").alias("slot"),
    )
