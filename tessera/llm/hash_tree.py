"""Shards chosen by a weighted hash tree of regions, racks and shards.

A row descends the tree. At every level each child draws a number from the
row's key and its own name, scaled by its weight, and the smallest draw wins.
A child's draw depends on nothing but the key, its name and its weight, so a
changed weight moves rows only into or out of that child's subtree.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import corpus_job, documents, number_within, stored


@dataclass(frozen=True)
class Shard:
    """A leaf of the tree: its number, where it stands, and its weight."""
    number: int
    region: str
    rack: str
    weight: float = 1.0


#: Eight equal shards in two regions of two racks.
EIGHT_SHARDS = [Shard(i, f"region{i // 4}", f"rack{i // 2}") for i in range(8)]


def with_new_region(tree: list[Shard]) -> list[Shard]:
    """``tree`` and one more shard in a region of its own.

    The other regions keep their weights, so rows move only into the new shard.
    """
    number = max(s.number for s in tree) + 1
    return [*tree, Shard(number, f"region-of-{number}", f"rack-of-{number}")]


def _draw(key: Column, name: str, weight: float) -> Column:
    """An exponential draw with rate ``weight``; the child with the least one wins."""
    bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(name)), 11)
    return -F.log((bits + F.lit(1)) / F.lit(float(2**53 + 1))) / F.lit(weight)


def _choose(key: Column, children: dict[str, tuple[float, Column]]) -> Column:
    """The value of the child with the least draw; equal draws go to the first name."""
    if len(children) == 1:
        return next(iter(children.values()))[1]
    draws = [F.struct(_draw(key, name, weight).alias("draw"), F.lit(i).alias("child"))
             for i, (name, (weight, _)) in enumerate(sorted(children.items()))]
    winner = F.least(*draws)["child"]
    chosen = F.when(F.lit(False), F.lit(None).cast("int"))
    for i, (_, (_, value)) in enumerate(sorted(children.items())):
        chosen = chosen.when(winner == i, value)
    return chosen


def shard_of(key: Column, tree: list[Shard]) -> Column:
    """The shard number for ``key``. Null keys share one shard; shards of no weight get nothing."""
    regions: dict[str, dict[str, list[Shard]]] = defaultdict(lambda: defaultdict(list))
    for shard in tree:
        if shard.weight > 0:
            regions[shard.region][shard.rack].append(shard)
    if not regions:
        raise ValueError("the tree has no shard with a weight above zero")

    def rack(shards: list[Shard]) -> tuple[float, Column]:
        leaves = {f"shard/{s.number}": (s.weight, F.lit(s.number)) for s in shards}
        return sum(s.weight for s in shards), _choose(key, leaves)

    def region(racks: dict[str, list[Shard]]) -> tuple[float, Column]:
        children = {f"rack/{name}": rack(shards) for name, shards in racks.items()}
        return sum(weight for weight, _ in children.values()), _choose(key, children)

    return _choose(key, {f"region/{name}": region(racks) for name, racks in regions.items()})


@corpus_job
def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """The shard and the place in it of every document, and its shard once one more is added.

    The document id alone decides, so equal texts under different ids may part
    and repeated ids meet. Null texts count as empty.
    """
    text = F.coalesce("text", F.lit(""))
    placed = documents(spark, base_dir).select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        shard_of(F.col("doc_id"), EIGHT_SHARDS).alias("shard"),
        shard_of(F.col("doc_id"), with_new_region(EIGHT_SHARDS)).alias("grown_shard"))
    return number_within(stored(placed, "placed"), ["shard"], "slot").select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
