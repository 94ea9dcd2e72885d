"""Stored rollups that later batches merge into.

Two kinds of mergeable state are kept:

* exact: sums and counts per group, plus a *members* table holding each
  distinct (group, kind, member) once, so distinct counts stay exact after
  any number of merges without keeping raw rows;
* approximate: sums and counts plus HyperLogLog sketches (``hll_sketch_agg``)
  that merge with ``hll_union_agg``.

A merge reads the stored version and the new batch only, and writes a new
version to a fresh path (a path being read is never overwritten).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.tables import write_parquet


def exact_partials(batch: DataFrame, keys: Sequence[str], sums: Mapping[str, Column],
                   counts: Mapping[str, Column], members: Mapping[str, Column]) -> tuple[DataFrame, DataFrame]:
    """Mergeable partial state of one batch.

    ``sums`` are summed, ``counts`` counted (non-null), and for ``members``
    each distinct (group, kind, member) is kept once.
    """
    aggs = [F.sum(c).alias(n) for n, c in sums.items()] + [F.count(c).alias(n) for n, c in counts.items()]
    partial = batch.groupBy(*keys).agg(*aggs)
    kinds = [F.struct(F.lit(kind).alias("kind"), c.cast("string").alias("member")) for kind, c in members.items()]
    mem = (batch.select(*keys, F.explode(F.array(*kinds)).alias("m"))
                .select(*keys, "m.kind", "m.member").filter(F.col("member").isNotNull()).distinct())
    return partial, mem


def merge_exact(stored: tuple[DataFrame, DataFrame] | None, batch: tuple[DataFrame, DataFrame],
                keys: Sequence[str], additive: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Merge a batch's partial state into the stored state (union, re-aggregate)."""
    if stored is None:
        return batch
    partial = (stored[0].unionByName(batch[0]).groupBy(*keys)
                        .agg(*[F.sum(c).alias(c) for c in additive]))
    mem = stored[1].unionByName(batch[1]).distinct()
    return partial, mem


def write_state(spark: SparkSession, state: tuple[DataFrame, DataFrame], path: str,
                partition_by: Sequence[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Persist both parts of the state under ``path`` and read them back."""
    write_parquet(state[0], f"{path}/partials", partition_by=list(partition_by or []))
    write_parquet(state[1], f"{path}/members", partition_by=list(partition_by or []))
    return spark.read.parquet(f"{path}/partials"), spark.read.parquet(f"{path}/members")


def finish_exact(state: tuple[DataFrame, DataFrame], keys: Sequence[str],
                 member_counts: Mapping[str, str]) -> DataFrame:
    """Final rows: the partial columns plus one exact distinct count per kind."""
    partial, mem = state
    counted = (mem.groupBy(*keys).pivot("kind", list(member_counts.keys()))
                  .agg(F.count(F.lit(1))))
    counted = counted.withColumnsRenamed(dict(member_counts))
    joined = partial.join(counted, [partial[k].eqNullSafe(counted[k]) for k in keys], "left")
    out_cols = [partial[k] for k in keys] + [partial[c] for c in partial.columns if c not in keys]
    out_cols += [F.coalesce(counted[v], F.lit(0)).cast("bigint").alias(v) for v in member_counts.values()]
    return joined.select(*out_cols)


def sketch_partials(batch: DataFrame, keys: Sequence[str], sums: Mapping[str, Column],
                    sketches: Mapping[str, Column], lg_k: int = 14) -> DataFrame:
    """Per-group sums and counts plus HLL sketches of a batch."""
    aggs = [F.sum(c).alias(n) for n, c in sums.items()]
    aggs += [F.hll_sketch_agg(c, lg_k).alias(n) for n, c in sketches.items()]
    return batch.groupBy(*keys).agg(*aggs)


def merge_sketches(stored: DataFrame | None, batch: DataFrame, keys: Sequence[str],
                   additive: Sequence[str], sketch_cols: Sequence[str]) -> DataFrame:
    """Merge one or more pending batches (already reduced to partial state)
    into the stored summary: sums add, sketches union. The merge is
    associative and commutative, so batches may be merged one at a time or
    all pending ones in a single aggregation, in any order."""
    both = batch if stored is None else stored.unionByName(batch)
    return (both.groupBy(*keys)
                .agg(*[F.sum(c).alias(c) for c in additive],
                     *[F.hll_union_agg(c, True).alias(c) for c in sketch_cols]))
