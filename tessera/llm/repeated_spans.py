"""Removal of long passages that an earlier document already has.

A passage counts from ``SPAN`` words on. The words of all documents form a
sparse De Bruijn graph: some word triples, picked by their hash alone, are its
nodes, and the text from one picked triple to the next is an edge. Most edges
occur in one document only, and no window of words around one of them repeats.
Of the rest, an edge is closed if its neighbours on both sides are the same in
every document. Consecutive closed edges form a path without branches: who has
one of them has them all, so the first document of an edge settles all windows
of words along the path at once. Only windows at branches and at the ends of
paths are compared one by one, by their exact words and the first document in
which they stand.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, compress

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, BinaryType, LongType, StringType, StructField, StructType

from tessera.llm.common import corpus_job, documents, free_name, small_batches

#: Words in a passage that counts as repeated.
SPAN = 50
#: Words in a node, and the share of all positions that are nodes, as a power of two: one in eight.
NODE = 3
NODE_BITS = 3
#: Texts are searched together up to about this many words.
WORDS_AT_ONCE = 50_000
#: Makes the same window in two texts differ.
PER_TEXT = np.int64(0x51ED270B9F2C8A35)


def _struct(**fields) -> StructType:
    return StructType([StructField(name, kind) for name, kind in fields.items()])


EDGES = ArrayType(_struct(edge=LongType(), around=LongType()))
WINDOWS = ArrayType(_struct(a=LongType(), b=LongType()))
RESULT = _struct(n_words=LongType(), n_removed=LongType(), kept=StringType(),
                 removed=ArrayType(_struct(start=LongType(), length=LongType())))


class Texts:
    """The words of some texts in a row as running sums, from which any stretch gets its hash at once.

    The hash of the bytes ``c0 c1 ...`` is the sum of ``random(ci) * B**i``
    modulo 2**64 for an odd ``B``. There are two of them, with their own random
    numbers and ``B``. Words count as joined by one space.
    """
    bases = [np.uint64(b) for odd in (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93) for b in (odd, pow(odd, -1, 1 << 64))]
    random = np.random.default_rng(11).integers(0, 2**64, (2, 256), np.uint64)

    def __init__(self, texts: list[list[bytes]], powers: list[np.ndarray]):
        """``powers`` holds the powers of ``bases`` so far, and grows as needed."""
        sizes = np.array([len(words) for words in texts], np.int64)
        self.ends = np.cumsum(sizes)
        self.begins = self.ends - sizes
        self.text_of = np.repeat(np.arange(len(texts)), sizes)
        self.n = len(self.text_of)
        letters = np.frombuffer(b" ".join(chain.from_iterable(texts)) + b" " * (self.n > 0), np.uint8)
        if len(powers[0]) <= len(letters):
            powers[:] = [np.cumprod(np.r_[np.uint64(1), np.full(2 * len(letters), b)], dtype=np.uint64) for b in self.bases]
        at = np.r_[0, np.flatnonzero(letters == 32) + 1]
        self.back = [powers[1][at], powers[3][at]]
        self.sums = []
        for random, power in zip(self.random, powers[::2]):
            sums = np.zeros(len(letters) + 1, np.uint64)
            np.cumsum(random[letters] * power[:len(letters)], out=sums[1:])
            self.sums.append(sums[at])

    def hashes(self, which: int, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        sums = self.sums[which]
        return ((sums[end] - sums[start]) * self.back[which][start]).view(np.int64)

    def edges(self) -> tuple[np.ndarray, np.ndarray]:
        """Where each edge starts and ends, its nodes included; texts too short for a passage have none."""
        sums, back = self.sums[0], self.back[0]
        nodes = np.flatnonzero((sums[NODE:] - sums[:-NODE]) * back[:-NODE] >> np.uint64(64 - NODE_BITS) == 0)
        text = self.text_of[nodes]
        within = (nodes + NODE <= self.ends[text]) & (self.ends[text] - self.begins[text] >= SPAN)
        nodes, text = nodes[within], text[within]
        same = text[1:] == text[:-1]
        return nodes[:-1][same], nodes[1:][same] + NODE

    def judge_windows(self, keys: np.ndarray, repeated: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Where windows start that surely stand in an earlier document, and those that are still open.

        ``repeated`` has the texts' edges that occur in several documents. A
        window that holds an edge of one document alone is in no other one. One
        that holds closed edges only is in all documents that have the first of
        them. Any other window is open.
        """
        start, end = self.edges()
        inside = end - start <= SPAN
        start, end = start[inside], end[inside]
        shared = closed = earlier = np.zeros(len(start), bool)
        if len(repeated["edge"]):
            edge, one = np.unique(repeated["edge"], return_index=True)
            own = self.hashes(0, start, end)
            where = np.minimum(np.searchsorted(edge, own), len(edge) - 1)
            shared = edge[where] == own
            closed = shared & repeated["closed"][one][where].astype(bool)
            earlier = closed & (repeated["least"][one][where] < keys[self.text_of[start]])
        first = np.maximum(end - SPAN, self.begins[self.text_of[start]])

        def holding(edges: np.ndarray) -> np.ndarray:
            """Which windows hold one of these edges."""
            steps = np.bincount(first[edges], minlength=self.n + 1) - np.bincount(start[edges] + 1, minlength=self.n + 1)
            return np.cumsum(steps[:-1]) > 0

        fits = np.arange(SPAN, self.n + SPAN) <= np.repeat(self.ends, self.ends - self.begins)
        unsettled = holding(~closed)
        return (np.flatnonzero(fits & holding(earlier) & ~unsettled),
                np.flatnonzero(fits & (unsettled | ~holding(closed)) & ~holding(~shared)))


@F.arrow_udf(BinaryType())
def packed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Each text compressed, which takes half the room that it takes in a shuffle otherwise."""
    pack = zstandard.ZstdCompressor(level=3).compress
    for texts in batches:
        yield pa.array([pack((text.as_py() or "").encode()) for text in texts], pa.binary())


def unpacked(texts: pa.Array) -> pa.Array:
    unpack = zstandard.ZstdDecompressor().decompress
    return pa.array([unpack(text.as_py()) for text in texts], pa.binary())


def in_parts(texts: pa.Array) -> Iterator[tuple[slice, list[list[bytes]]]]:
    """The words of some texts in UTF-8 at a time, with the rows that they are."""
    begin, waiting, size = 0, [], 0
    for k, text in enumerate(texts, 1):
        waiting.append((text.as_py() or b"").split())
        size += len(waiting[-1])
        if size >= WORDS_AT_ONCE or k == len(texts):
            yield slice(begin, k), waiting
            begin, waiting, size = k, [], 0


def fields(column: pa.Array, rows: slice) -> dict[str, np.ndarray]:
    """The structs in the lists of some rows as one array per field, and the ``row`` of each."""
    part = column[rows]
    structs = part.flatten()
    sizes = part.value_lengths().fill_null(0).to_numpy()
    return {"row": np.repeat(np.arange(len(part)), sizes),
            **{f.name: structs.field(f.name).to_numpy(zero_copy_only=False) for f in structs.type}}


def lists(sizes: list[np.ndarray], columns: tuple[list[np.ndarray], ...], kind: ArrayType) -> pa.Array:
    """An array of lists of structs from the structs' columns and the lists' sizes."""
    values = [pa.array(np.concatenate([np.empty(0, np.int64), *c])) for c in columns]
    return pa.ListArray.from_arrays(pa.array(np.cumsum(np.concatenate([[0], *sizes])), pa.int32()),
                                    pa.StructArray.from_arrays(values, kind.elementType.names))


@F.arrow_udf(EDGES)
def graph_edges(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """The edges of each text, each with a hash of the text from the edge before it to the one after it."""
    powers = [np.ones(1, np.uint64)] * 4
    for texts in batches:
        sizes, edges, around = [], [], []
        for _, words in in_parts(texts.cast(pa.binary())):
            part = Texts(words, powers)
            start, end = part.edges()
            text = part.text_of[start]
            same = text[1:] == text[:-1]
            outer_start, outer_end = part.begins[text], part.ends[text]
            outer_start[1:][same], outer_end[:-1][same] = start[:-1][same], end[1:][same]
            edges.append(part.hashes(0, start, end))
            around.append(part.hashes(1, outer_start, outer_end))
            sizes.append(np.bincount(text, minlength=len(words)))
        yield lists(sizes, (edges, around), EDGES)


@F.arrow_udf(WINDOWS)
def open_windows(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """The hashes of the distinct windows of each text that its edges do not settle."""
    powers = [np.ones(1, np.uint64)] * 4
    for keys, texts, repeated in batches:
        sizes, a, b = [], [], []
        for rows, words in in_parts(unpacked(texts)):
            part = Texts(words, powers)
            at = part.judge_windows(keys[rows].to_numpy(), fields(repeated, rows))[1]
            text, window = part.text_of[at], part.hashes(0, at, at + SPAN)
            order = np.lexsort((window, text))
            at, text, window = at[order], text[order], window[order]
            new = np.r_[True, (text[1:] != text[:-1]) | (window[1:] != window[:-1])][:len(at)]
            a.append(window[new])
            b.append(part.hashes(1, at[new], at[new] + SPAN))
            sizes.append(np.bincount(text[new], minlength=len(words)))
        yield lists(sizes, (a, b), WINDOWS)


@F.arrow_udf(RESULT)
def without_repeats(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """Each text without the words that repeated windows cover."""
    powers = [np.ones(1, np.uint64)] * 4
    for keys, texts, repeated, earlier in batches:
        results = []
        for rows, words in in_parts(unpacked(texts)):
            part, found = Texts(words, powers), fields(earlier, rows)
            settled, at = part.judge_windows(keys[rows].fill_null(0).to_numpy(), fields(repeated, rows))
            # Windows are looked up per text, and each hash by itself: finding those of two different windows is as unlikely as a collision.
            for which, column in enumerate("ab"):
                own = part.hashes(which, at, at + SPAN) + part.text_of[at] * PER_TEXT
                at = at[np.isin(own, found[column] + found["row"] * PER_TEXT)]
            steps = np.zeros(part.n + 1, np.int64)
            for starts in (settled, at):
                steps[starts] += 1
                steps[starts + SPAN] -= 1
            covered = np.cumsum(steps[:-1]) > 0
            removed = np.bincount(part.text_of[covered], minlength=len(words)).tolist()
            for own, begin, end, n in zip(words, part.begins, part.ends, removed):
                spans = []
                if n:
                    gone = covered[begin:end]
                    bounds = np.flatnonzero(np.diff(np.r_[False, gone, False])).tolist()
                    spans = [(s, e - s) for s, e in zip(bounds[::2], bounds[1::2])]
                results.append((len(own), n, b" ".join(compress(own, ~gone) if n else own).decode(), spans))
        yield pa.array(results, to_arrow_type(RESULT))


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", name: str = "deduplicated") -> DataFrame:
    """``docs`` with only the words that no earlier document has in the same passage, joined by one space.

    The struct column ``name`` tells ``n_words``, ``n_removed`` and the
    ``removed`` stretches of words.

    A word is removed if a window of ``SPAN`` words around it also stands in a
    document with a smaller ``key``, a long number. So the first document with
    a passage keeps it, and rows that repeat a key remove nothing from each
    other. Null texts count as empty. Rows without a key take no part in the
    comparison and keep all their words. Other columns are kept.
    """
    small_batches(docs.sparkSession)
    repeated, earlier = free_name(docs, "_repeated"), free_name(docs, "_earlier")
    has_key = F.col(key).isNotNull()

    edges = docs.where(has_key).select(F.col(key).alias("key"), F.explode(graph_edges(text)).alias("e")).select("key", "e.*")
    shared = (edges.groupBy("edge")
              .agg(F.min("key").alias("least"), F.max("key").alias("last"),
                   (F.min("around") == F.max("around")).alias("closed"))
              .where("least < last").drop("last"))
    of_text = (edges.select("key", "edge").join(shared, "edge").groupBy(F.col("key").alias(key))
               .agg(F.collect_list(F.struct("edge", "least", "closed")).alias(repeated)))
    docs = docs.withColumn(text, packed(text))
    joined = docs.where(has_key).join(of_text, key, "left")

    windows = (joined.select(F.col(key).alias("key"), F.explode(open_windows(key, text, repeated)).alias("w"))
               .select("key", "w.*"))
    shared = (windows.groupBy("a", "b").agg(F.min("key").alias("least"), F.max("key").alias("last"))
              .where("least < last").drop("last"))
    of_text = (windows.join(shared, ["a", "b"]).where("key > least").groupBy(F.col("key").alias(key))
               .agg(F.collect_list(F.struct("a", "b")).alias(earlier)))
    joined = joined.join(of_text, key, "left")

    alone = docs.where(~has_key).select("*", *(
        F.lit(None).cast(joined.schema[c].dataType).alias(c) for c in (repeated, earlier)))
    return (joined.select(*alone.columns).union(alone)
            .withColumn(name, without_repeats(key, text, repeated, earlier)).drop(repeated, earlier)
            .withColumn(text, F.col(name)["kept"]).withColumn(name, F.col(name).dropFields("kept")))


@corpus_job
def document_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words each document loses to earlier documents, and a digest of the rest."""
    docs = remove_repeats(documents(spark, base_dir).select("doc_id", "text"))
    return docs.select("doc_id", "deduplicated.n_words", "deduplicated.n_removed",
                       F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
