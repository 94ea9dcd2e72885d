"""Near-duplicate vectors by iterative quantisation.

A rotation learned on a bounded sample turns vectors into balanced binary
codes. Vectors of one label meet in several Hamming tables, each keyed by its
own choice of code bits, and those that meet are compared by the cosine of
the original vectors in double precision. The number of tables follows from
how often bits agree at the cosine that is asked for, so that a pair right at
the limit is found with the wanted chance and closer ones more surely.
"""

from __future__ import annotations

import functools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from tessera.llm.common import connected_components, corpus_job, stored
from tessera.sources.tables import read_table

COSINE = 0.93
#: Vectors that the rotation is fitted on, at most. All vectors are indexed.
SAMPLE = 10_000
#: Chance to find a pair whose cosine is right at the limit.
RECALL = 0.99
#: Tables at most. If they would not reach the recall, their keys get shorter.
TABLES = 500
#: Vectors wanted in a bucket, and those compared at once when one is larger.
BUCKET, BLOCK = 32, 512


@dataclass
class Codes:
    """Centre and rotated projection of the vectors, and the code bits of every table."""
    centre: np.ndarray
    projection: np.ndarray
    tables: np.ndarray

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """The bucket of each unit vector in each table."""
        bits = (vectors - self.centre) @ self.projection > 0
        return np.stack([bits[:, t] @ (1 << np.arange(len(t))) for t in self.tables], axis=1)


def unit(vectors: np.ndarray) -> np.ndarray:
    """Rows of length one. Scaling by the largest component first keeps huge and tiny vectors finite."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def fit_codes(sample: np.ndarray, largest: int, cosine: float = COSINE, recall: float = RECALL, seed: int = 3) -> Codes:
    """Learn the rotation on unit vectors and lay out tables for ``largest`` vectors under one label."""
    rng = np.random.default_rng(seed)
    centre = sample.mean(axis=0)
    centred = sample - centre
    values, axes = np.linalg.eigh(centred.T @ centred)
    n_bits = min(64, sample.shape[1])
    axes = axes[:, np.argsort(values)[::-1][:n_bits]]
    reduced = centred @ axes
    rotation = np.linalg.qr(rng.normal(size=(n_bits, n_bits)))[0]
    for _ in range(50):
        left, _, right = np.linalg.svd(np.where(reduced @ rotation > 0, 1.0, -1.0).T @ reduced)
        rotation = (left @ right).T
    projection = axes @ rotation

    # Vectors moved to exactly the asked cosine show how often each bit survives.
    noise = rng.normal(size=sample.shape)
    noise -= (noise * sample).sum(axis=1, keepdims=True) * sample
    length = np.maximum(np.linalg.norm(noise, axis=1, keepdims=True), 1e-12)
    moved = cosine * sample + np.sqrt(1 - cosine**2) * noise / length
    same = ((moved - centre) @ projection > 0) == (centred @ projection > 0)
    width = int(min(n_bits, max(1, np.ceil(np.log2(max(largest, 2) / BUCKET)))))
    while True:
        tables, missed = [], np.ones(len(sample))
        while missed.mean() > 1 - recall and len(tables) < TABLES:
            chosen = rng.permutation(n_bits)[:width]
            tables.append(chosen)
            missed = missed * ~same[:, chosen].all(axis=1)
        if missed.mean() <= 1 - recall:
            return Codes(centre, projection, np.array(tables, int))
        width -= 1  # fewer bits agree more often; with none, all vectors of a label meet


def link_blocks(table: pa.Table, cosine: float) -> pa.Table:
    """Links within the buckets of one group: for every vector that has any, how many rows it
    links to here and the smallest vector that it reaches.

    A pair that also met in an earlier table is not counted again.
    """
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    if table.num_rows:
        ids, copies = table["id"].to_numpy(), table["copies"].to_numpy()
        chunk, low, high = (table[c].to_numpy() for c in ("chunk", "low", "high"))
        number = table["table"].to_numpy()
        vectors = unit(np.stack(table["vector"].to_numpy()).astype(np.float64))
        keys = np.stack(table["keys"].to_numpy())
        place = np.stack([table["label"].to_numpy(), number, table["key"].to_numpy(), low, high], axis=1)
        order = np.lexsort(place.T)
        starts = np.flatnonzero(np.r_[True, (place[order][1:] != place[order][:-1]).any(axis=1)])
        for rows in np.split(order, starts[1:]):
            if len(rows) < 2:
                continue
            near = vectors[rows] @ vectors[rows].T >= cosine
            np.fill_diagonal(near, False)
            if low[rows[0]] != high[rows[0]]:
                near &= chunk[rows][:, None] != chunk[rows]
            if not near.any():
                continue
            new = near.copy()
            for earlier in keys[rows, :number[rows[0]]].T:
                new &= earlier[:, None] != earlier
            reached, before = ids[rows], None
            while before is None or (reached != before).any():
                before = reached
                reached = np.minimum(before, np.where(near, before, np.iinfo(np.int64).max).min(axis=1))
            linked = near.any(axis=1)
            found.append((ids[rows][linked], (new @ copies[rows])[linked], reached[linked]))
    columns = [np.concatenate(c) for c in zip(*found)] if found else [np.array([], np.int64)] * 3
    return pa.table([pa.array(c, pa.int64()) for c in columns], names=["id", "links", "least"])


def links_within(distinct: DataFrame, cosine: float, sample: int) -> DataFrame:
    """Links between distinct vectors of one length: ``id, links, least`` as ``link_blocks`` gives them.

    Large buckets are compared block by block.
    """
    largest = distinct.groupBy("label").count().agg(F.max("count")).first()[0]
    picked = distinct.orderBy(F.xxhash64("embedding"), "id").limit(sample).select("embedding").toPandas()["embedding"]
    codes = fit_codes(unit(np.stack(picked).astype(np.float64)), largest, cosine)

    def keys_of(batch: pa.Array) -> pa.Array:
        return pa.array(list(codes.keys(unit(np.stack(batch.to_numpy(zero_copy_only=False)).astype(np.float64)))
                             .astype(np.int32)), pa.list_(pa.int32()))

    coded = stored(distinct.withColumn("keys", F.arrow_udf(keys_of, ArrayType(IntegerType()))("embedding")), "codes")
    place = ["label", "table", "key"]
    met = coded.select("id", "label", F.posexplode("keys").alias("table", "key"))
    buckets = met.groupBy(*place).agg(F.count("*").alias("n")).where("n > 1")
    chunks = F.ceil(F.col("n") / BLOCK).cast("int")
    blocks = (coded.select("*", F.posexplode("keys").alias("table", "key")).join(buckets, place)
              .withColumn("chunk", F.pmod(F.xxhash64("id"), chunks).cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), chunks - 1)))
              .select("id", "copies", F.col("embedding").alias("vector"), "keys", *place, "chunk",
                      F.least("chunk", "other").alias("low"), F.greatest("chunk", "other").alias("high")))
    groups = max(1, coded.count() * len(codes.tables) // 4096)
    return stored(
        blocks.groupBy(F.pmod(F.xxhash64(*place, "low", "high"), F.lit(groups)).alias("group"))
        .applyInArrow(lambda t: link_blocks(t, cosine), "id long, links long, least long"), "vector-links")


def linked_vectors(vectors: DataFrame, cosine: float = COSINE, sample: int = SAMPLE) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for a table ``vec_id, embedding, label``.

    Equal vectors of a label are searched once and count as many links as they
    have rows. Vectors without a label, and those that are null, zero or not
    finite, link with nothing. Vectors link only with others of their length,
    and each length has its own codes. A repeated ``vec_id`` keeps one row each.
    """
    whole = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    usable = F.col("label").isNotNull() & whole & F.exists("embedding", lambda x: x != 0)
    rows = vectors.select("vec_id", "embedding", "label").withColumn("usable", F.coalesce(usable, F.lit(False)))
    distinct = stored(
        rows.where("usable and vec_id is not null").groupBy(F.col("label").cast("long").alias("label"), "embedding")
        .agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")), "distinct-vectors")
    lengths = [r.n for r in distinct.groupBy(F.size("embedding").alias("n")).count().orderBy("n").collect()]
    alone = rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"),
                        F.lit(True).alias("kept"))
    if not lengths:
        return alone
    found = functools.reduce(DataFrame.union, (
        links_within(distinct.where(F.size("embedding") == n), cosine, sample) for n in lengths))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    components = connected_components(found, "id", "least").withColumnRenamed("node", "id")
    members = stored(
        distinct.join(links, "id", "left").join(components, "id", "left")
        .select("label", "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                F.coalesce("component", "id").alias("component_id")), "vector-groups")
    joined = rows.join(members.withColumnsRenamed({"label": "_label", "embedding": "_embedding"}),
                       F.col("usable") & (F.col("label") == F.col("_label"))
                       & (F.col("embedding") == F.col("_embedding")), "left")
    component = F.coalesce("component_id", "vec_id")
    return joined.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
                         F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"))


@corpus_job
def embedding_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Links, group and verdict of every embedding."""
    return linked_vectors(read_table(spark, base_dir, "embeddings"))
