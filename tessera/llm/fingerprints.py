"""Near-duplicate groups by 64-bit SimHash fingerprints.

Fingerprints that differ in few bits are found by a generalised pigeonhole
search. The bits are split into parts, correlated bits together, and every
part gets its own distance: if the distances plus one add up to the allowed
distance plus one, two linked fingerprints are within that distance in at
least one part. A dynamic programme picks the distances with the fewest
expected candidates. Fingerprints then meet in buckets of equal parts and are
compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType
from xxhash import xxh64_intdigest

from tessera.llm.common import connected_components, corpus_job, documents, free_name, small_batches, stored

BITS = 64
SHINGLE = 3
DISTANCE = 2
SEED = 42
#: Buckets with more fingerprints than this are linked through one-bit neighbours instead of pairs.
CROWD = 50


def fingerprint(text: str, shingle: int = SHINGLE) -> int:
    """The SimHash of a text's word shingles; zero without a word."""
    words = text.encode().lower().split()
    if not words:
        return 0
    width = min(shingle, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(width))))
    n = len(words) - width + 1
    hashes = np.fromiter((xxh64_intdigest(s, SEED) for s in shingles), "<u8", n).view(np.uint8).reshape(n, 8)
    ones = sum(np.unpackbits(hashes[i:i + 4096], axis=1, bitorder="little").sum(0, dtype=np.int64)
               for i in range(0, n, 4096))
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprints(shingle: int = SHINGLE):
    """A column function from text to its fingerprint as a signed long. Null counts as empty."""
    def of_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = np.array([fingerprint(t.as_py() or "", shingle) for t in texts], np.uint64)
            yield pa.array(found.view(np.int64))

    return F.arrow_udf(of_texts, LongType())


def count_ones(prints: DataFrame, column: str) -> tuple[int, np.ndarray]:
    """How many fingerprints there are, and in how many each two bits are both one."""
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = np.zeros((BITS, BITS), np.int64)
        for batch in batches:
            values = batch.column(0).to_numpy().astype("<i8")
            bits = np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.float32)
            both += (bits.T @ bits).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BITS * BITS)), pa.array(both.ravel())], ["cell", "n"])

    cells = prints.select(column).mapInArrow(partial, "cell long, n long").groupBy("cell").sum("n").collect()
    both = np.zeros(BITS * BITS, np.int64)
    for cell, n in cells:
        both[cell] = n
    return prints.count(), both.reshape(BITS, BITS)


def group_bits(correlation: np.ndarray, parts: int) -> list[list[int]]:
    """Equal parts of the bits; each grows by the bit most correlated with it."""
    free, groups = set(range(BITS)), []
    for k in range(parts, 0, -1):
        group = [min(free)]
        free.discard(group[0])
        while len(group) < (len(free) + len(group)) / k:
            nearest = max(sorted(free), key=lambda b: correlation[b, group].sum())
            group.append(nearest)
            free.discard(nearest)
        groups.append(group)
    return groups


def near_chance(agree: np.ndarray, distance: int) -> np.ndarray:
    """The chance that two fingerprints differ in at most 0, 1, ... ``distance`` of some bits."""
    exactly = np.zeros(distance + 1)
    exactly[0] = 1
    for p in agree:
        exactly = exactly * p + np.concatenate([[0], exactly[:-1]]) * (1 - p)
    return exactly.cumsum()


def plan_search(n: int, both: np.ndarray, distance: int) -> list[tuple[list[int], int]]:
    """Parts of the bits, each with the distance to search there, at the least expected cost.

    The cost of a part is its buckets' rows plus its expected candidate pairs.
    """
    ones = both.diagonal() / max(n, 1)
    covariance = both / max(n, 1) - np.outer(ones, ones)
    scale = np.sqrt(np.maximum(covariance.diagonal(), 1e-12))
    correlation = np.abs(covariance / np.outer(scale, scale))
    agree = ones**2 + (1 - ones)**2
    plans = []
    for parts in range(1, distance + 2):
        # best[s]: cost and distances of the parts so far whose distances plus one add up to s
        best: dict[int, tuple[float, list[tuple[list[int], int]]]] = {0: (0.0, [])}
        for group in group_bits(correlation, parts):
            near = near_chance(agree[group], distance)
            longer: dict[int, tuple[float, list[tuple[list[int], int]]]] = dict(best)
            for used, (cost, chosen) in best.items():
                for d in range(distance + 1 - used):
                    keys = len([*combinations(group, d)])
                    more = cost + n * keys + n * n / 2 * near[d]
                    if used + d + 1 not in longer or more < longer[used + d + 1][0]:
                        longer[used + d + 1] = (more, [*chosen, (group, d)])
            best = longer
        plans.append(best[distance + 1])
    return min(plans, key=lambda p: p[0])[1]


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def bucket_masks(plan: list[tuple[list[int], int]]) -> list[int]:
    """For each part, the masks that leave out every choice of as many bits as its distance."""
    return [sum(1 << b for b in group if b not in left_out)
            for group, d in plan for left_out in combinations(group, d)]


def near_links(prints: DataFrame, column: str, distance: int = DISTANCE, crowd: int = CROWD) -> DataFrame:
    """``a``, ``b``: links that join all fingerprints within ``distance`` bits.

    Every pair within the distance is connected, if not always directly, and
    no link is longer than the distance. ``prints`` holds distinct
    fingerprints and is read several times: pass a stored table. Crowded
    buckets are not expanded into pairs: each of their fingerprints is written
    under all values within half the distance of it, and those that share a
    value are linked to the smallest one there.
    """
    plan = plan_search(*count_ones(prints, column), distance)
    value = F.col(column)
    keys = F.array(*(F.struct(F.lit(i).alias("part"), value.bitwiseAND(F.lit(_signed(m))).alias("bits"))
                     for i, m in enumerate(bucket_masks(plan))))
    rows = prints.select(value.alias("print"), F.explode(keys).alias("key")).select("print", "key.*")
    sizes = rows.groupBy("part", "bits").agg(F.count("*").alias("n")).where("n > 1")
    shared = stored(rows.join(sizes, ["part", "bits"]), "shared-buckets")

    few = shared.where(F.col("n") <= crowd).drop("n")
    pairs = (few.withColumnRenamed("print", "a").join(few.withColumnRenamed("print", "b"), ["part", "bits"])
             .where("a < b").where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance)
             .select("a", "b"))
    return pairs.union(_neighbour_links(shared.where(F.col("n") > crowd).select("print").distinct(), distance)).distinct()


def _neighbour_links(prints: DataFrame, distance: int) -> DataFrame:
    """Links between fingerprints that have a common neighbour within half of an even distance."""
    if distance % 2:
        raise ValueError("crowded buckets need an even distance")
    flips = [0] + [sum(1 << b for b in bits) for d in range(1, distance // 2 + 1)
                   for bits in combinations(range(BITS), d)]
    around = prints.select(F.col("print").alias("b"), F.explode(F.array(
        *(F.col("print").bitwiseXOR(F.lit(_signed(f))) for f in flips))).alias("near"))
    # At most len(flips) fingerprints share a neighbour, so these windows are small.
    return around.select(F.min("b").over(Window.partitionBy("near")).alias("a"), "b").where("a < b")


def duplicate_groups(prints: DataFrame, key: str, value: str, distance: int = DISTANCE) -> DataFrame:
    """``prints`` with ``component_id``: the smallest ``key`` reachable over links.

    Rows with equal fingerprints are one node of the search, so copies cost
    nothing more. Rows whose key is null take part but never name a group.
    ``prints`` is read several times: pass a stored table.
    """
    nodes = stored(prints.groupBy(value).agg(F.min(key).alias("_least")), "distinct-fingerprints")
    groups = connected_components(near_links(nodes, value, distance), "a", "b")
    rooted = nodes.join(groups, F.col(value) == F.col("node"), "left").select(
        value, "_least", F.coalesce("component", value).alias("_root"))
    rooted = stored(rooted, "fingerprint-groups")
    least = rooted.groupBy("_root").agg(F.min("_least").alias("component_id"))
    return prints.join(rooted.join(least, "_root").select(value, "component_id"), value)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Pipeline stage: one document of each near-duplicate group stays, the one with the smallest id.

    A document is known by its id and text, so different texts under one id
    are judged apart, and of rows that repeat both, one stays.
    """
    small_batches(spark)
    h = free_name(docs, "_text_hash")
    known = docs.withColumn(h, F.xxhash64("doc_id", "text"))
    prints = stored(known.select(F.struct("doc_id", h).alias("row"), fingerprints()("text").alias("print")),
                    "fingerprints")
    kept = stored(duplicate_groups(prints, "row", "print").where("row = component_id").select("row.*")
                  .withColumnsRenamed({"doc_id": "_kept_id", h: "_kept_hash"}), "kept-documents")
    same = F.col("doc_id").eqNullSafe(F.col("_kept_id")) & (F.col(h) == F.col("_kept_hash"))
    return known.join(kept, same, "left_semi").dropDuplicates(["doc_id", h]).drop(h)


def hexadecimal(value: Column) -> Column:
    return F.lower(F.lpad(F.hex(value), 16, "0"))


@corpus_job
def document_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fingerprint of every document and the smallest id in its near-duplicate group."""
    prints = documents(spark, base_dir).select("doc_id", fingerprints()("text").alias("print"))
    return duplicate_groups(stored(prints, "fingerprints"), "doc_id", "print").select(
        "doc_id", hexadecimal(F.col("print")).alias("fingerprint"), "component_id")
