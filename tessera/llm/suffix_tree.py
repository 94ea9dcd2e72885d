"""Scoring texts with a probabilistic suffix tree over their letters.

The tree's states are contexts of up to five bytes. A context is a state if
it occurs more than once and if the bytes that follow it are distributed
differently enough from those after its longest shorter state, so the tree
grows with the corpus. Every text is scored byte by byte in the longest state
that matches what came before.

Only the states of one and two bytes are held in one place. The longer ones
are grown in many tasks, each with all contexts that end in the same bytes,
and what they say about every byte in context is kept as a table.

Beside it stands a plain word model, the usual yardstick: every token by its
own smoothed share of the training tokens.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tessera.llm.common import checksum_bucket, corpus_job, documents, stored

#: Bytes of context. With the next byte they take 48 bits, beside 16 for a text's place in its batch.
DEPTH = 5
#: Depth of the states that every task has: of two bytes there are 65,536 at most, whatever the corpus.
SHARED_DEPTH = 2
#: Times a context must occur in the training texts, whatever their size.
LEAST_COUNT = 2
#: Nats by which a state must describe its own training bytes better than its parent does.
DIVERGENCE = 4.0
#: Weight of the parent's distribution in a state's own, in bytes for each different byte seen there.
PARENT_WEIGHT = 3.0
#: Chances of bytes in context with this share of all bytes are looked up in memory, the others are joined.
CODE_SHARE = 2e-7
#: Words with this share of the training tokens are looked up in memory, so there are 1 / WORD_SHARE of them at most.
WORD_SHARE = 2e-6
#: Bytes whose contexts are worked on at once.
PART = 1 << 20

END = b"\n"


def tokens_of(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


def contexts(texts: Iterable[bytes]) -> Iterator[np.ndarray]:
    """Sorted codes of every byte with the five before it, over the place of its text, in parts of bounded size."""
    parts: list[bytes] = []
    owners: list[int] = []
    size = 0
    for i, text in enumerate(texts):
        padded = END * DEPTH + text
        for start in range(0, len(text), PART):
            parts.append(padded[start:start + PART + DEPTH])
            owners.append(i)
            size += len(parts[-1])
            if size >= PART:
                yield _codes(parts, owners)
                parts, owners, size = [], [], 0
    if parts:
        yield _codes(parts, owners)


def _codes(parts: list[bytes], owners: list[int]) -> np.ndarray:
    data = np.frombuffer(b"".join(parts), np.uint8)
    lengths = np.array([len(p) for p in parts])
    codes = np.zeros(len(data) - DEPTH, np.uint64)
    for i in range(DEPTH + 1):
        codes = (codes << np.uint64(8)) | data[i:len(data) - DEPTH + i]
    codes = (codes << np.uint64(16)) | np.repeat(np.array(owners, np.uint64), lengths)[DEPTH:]
    inside = np.ones(len(data), bool)
    inside[(np.cumsum(lengths) - lengths)[:, None] + np.arange(DEPTH)] = False
    codes = codes[inside[DEPTH:]]
    codes.sort()
    return codes


def runs(ordered: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values of a sorted array and how often each occurs."""
    starts = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]]) if len(ordered) else np.array([], int)
    return ordered[starts], np.diff(np.r_[starts, len(ordered)])


class Tally:
    """Counts of 64-bit codes, merged whenever many have gathered."""

    def __init__(self) -> None:
        self.codes: list[np.ndarray] = []
        self.counts: list[np.ndarray] = []
        self.waiting = 0

    def add(self, codes: np.ndarray, counts: np.ndarray) -> None:
        self.codes.append(codes)
        self.counts.append(counts)
        self.waiting += len(codes)
        if self.waiting > 3_000_000:
            self.merge()

    def merge(self) -> tuple[np.ndarray, np.ndarray]:
        if self.codes:
            codes, counts = np.concatenate(self.codes), np.concatenate(self.counts)
            order = np.argsort(codes)
            codes, sizes = runs(codes[order])
            counts = np.add.reduceat(counts[order], np.cumsum(sizes) - sizes) if len(codes) else counts
            self.codes, self.counts = [codes], [counts]
            self.waiting = 0
            return codes, counts
        return np.array([], np.uint64), np.array([], np.int64)


def count_corpus(docs: DataFrame, text: str, train: str) -> DataFrame:
    """``kind, code, n, seen``: bytes in context (``c``) of all texts and word hashes (``w``) of those learned from.

    ``n`` counts the texts learned from, ``seen`` all of them.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tallies = {("c", 1): Tally(), ("c", 0): Tally(), ("w", 1): Tally()}
        for batch in batches:
            texts = [(tokens_of(t.as_py()), bool(own.as_py())) for t, own in zip(*batch.columns)]
            for learned in (1, 0):
                for codes in contexts(b" ".join(w) + END for w, own in texts if own == learned):
                    tallies["c", learned].add(*runs(codes >> np.uint64(16)))
            hashes = np.array([xxh64_intdigest(w) for words, own in texts if own for w in words], np.uint64)
            hashes.sort()
            tallies["w", 1].add(*runs(hashes))
        for (kind, learned), tally in tallies.items():
            codes, counts = tally.merge()
            for i in range(0, len(codes), 100_000):
                part, seen = codes[i:i + 100_000].view(np.int64), counts[i:i + 100_000]
                yield pa.RecordBatch.from_arrays([pa.array([kind] * len(part)), pa.array(part),
                                                  pa.array(seen * learned), pa.array(seen)], ["kind", "code", "n", "seen"])

    return (docs.select(text, train).mapInArrow(count, "kind string, code long, n long, seen long")
            .groupBy("kind", "code").agg(F.sum("n").alias("n"), F.sum("seen").alias("seen")))


@dataclass
class Level:
    """The states of one depth and the bytes seen after them, as sorted codes with their counts."""
    states: np.ndarray
    totals: np.ndarray
    weights: np.ndarray
    followed: np.ndarray
    counts: np.ndarray


def find(ordered: np.ndarray, wanted: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The value of each wanted code, zero where it is missing."""
    if not len(ordered):
        return np.zeros(len(wanted))
    at = np.minimum(np.searchsorted(ordered, wanted), len(ordered) - 1)
    return np.where(ordered[at] == wanted, values[at], 0)


class SuffixTree:
    def __init__(self, first: np.ndarray):
        self.first = (first + 0.5) / (first.sum() + 128)
        self.levels: list[Level] = []

    def chances(self, codes: np.ndarray, depth: int = DEPTH) -> np.ndarray:
        """The chance of each code's last byte after the bytes before it."""
        chance = self.first[(codes & np.uint64(255)).astype(int)]
        for d, level in enumerate(self.levels[:depth], 1):
            own = codes & np.uint64((1 << 8 * (d + 1)) - 1)
            total = find(level.states, own >> np.uint64(8), level.totals)
            weight = find(level.states, own >> np.uint64(8), level.weights)
            count = find(level.followed, own, level.counts)
            chance = np.where(total > 0, (count + weight * chance) / np.maximum(total + weight, 1), chance)
        return chance

    def grow(self, codes: np.ndarray, counts: np.ndarray) -> None:
        """Add the next depth's states from the codes of its contexts, in order."""
        states, sizes = runs(codes >> np.uint64(8))
        starts = np.cumsum(sizes) - sizes
        totals = np.add.reduceat(counts, starts) if len(counts) else counts
        gain = counts * np.log(counts / np.repeat(totals, sizes) / self.chances(codes))
        kept = ((np.add.reduceat(gain, starts) if len(gain) else gain) > DIVERGENCE) & (totals >= LEAST_COUNT)
        own = np.repeat(kept, sizes)
        self.levels.append(Level(states[kept], totals[kept], PARENT_WEIGHT * sizes[kept], codes[own], counts[own]))


def learn_shared(counted: DataFrame) -> SuffixTree:
    """The tree's first depths, from ``code, n`` of all bytes in full context."""
    def at(depth: int) -> DataFrame:
        mask = (1 << 8 * (depth + 1)) - 1
        return (counted.where("n > 0").groupBy(F.col("code").bitwiseAND(F.lit(mask)).alias("code"))
                .agg(F.sum("n").alias("n")))

    first = np.zeros(256)
    for code, n in at(0).collect():
        first[code] = n
    tree = SuffixTree(first)
    for _ in range(SHARED_DEPTH):
        rows = at(len(tree.levels) + 1).toArrow().sort_by("code")
        tree.grow(rows["code"].to_numpy().astype(np.uint64), rows["n"].to_numpy())
    return tree


def ending(codes: np.ndarray) -> np.ndarray:
    """The last bytes of each code's context, one more than the shared states have."""
    return (codes >> np.uint64(8)) & np.uint64((1 << 8 * (SHARED_DEPTH + 1)) - 1)


def whole_endings(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Rows ``code, n, seen`` ordered by ending, as three-row arrays that never part an ending."""
    parts: list[np.ndarray] = []
    size = 0
    for batch in batches:
        parts.append(np.array([c.to_numpy() for c in batch.columns]))
        size += batch.num_rows
        if size >= PART:
            rows = np.concatenate(parts, axis=1)
            ends = ending(rows[0].view(np.uint64))
            cut = int(np.searchsorted(ends, ends[-1]))
            if cut:
                yield rows[:, :cut]
            parts, size = [rows[:, cut:]], 0
    if parts:
        yield np.concatenate(parts, axis=1)


def learn_chances(counted: DataFrame, shared: SuffixTree) -> DataFrame:
    """``code, seen, chance`` with the logarithm of each byte's chance in its context.

    A state's bytes and those of all longer states share an ending, so the
    deeper states grow ending by ending.
    """
    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_endings(batches):
            codes, counts, seen = rows[0].view(np.uint64), rows[1], rows[2]
            tree = SuffixTree.__new__(SuffixTree)
            tree.first, tree.levels = shared.first, list(shared.levels)
            learned = counts > 0
            for depth in range(SHARED_DEPTH + 1, DEPTH + 1):
                tally = Tally()
                tally.add(codes[learned] & np.uint64((1 << 8 * (depth + 1)) - 1), counts[learned])
                tree.grow(*tally.merge())
            chances = np.log10(tree.chances(codes))
            for i in range(0, len(codes), 100_000):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x[i:i + 100_000]) for x in (rows[0], seen, chances)], ["code", "seen", "chance"])

    end = F.shiftright("code", 8).bitwiseAND(F.lit((1 << 8 * (SHARED_DEPTH + 1)) - 1))
    return (counted.select("code", "n", "seen").repartition(end).sortWithinPartitions(end)
            .mapInArrow(grow, "code long, seen long, chance double"))


def score_texts(docs: DataFrame, train: str, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Columns ``keep`` with ``n_tokens, n_known, train_tokens, base_score, score`` of every row.

    Rows where the boolean column ``train`` is true are learned from, all rows
    are scored. A null text counts as empty, which is an end alone. Words are
    known by 64-bit hashes. Frequent words and frequent bytes in context are
    few, so every task has what was learned of them; the rest are joined to it.
    """
    learned = docs.where(F.col(train))
    counted = stored(count_corpus(docs, text, train), "corpus-counts")
    letters = counted.where("kind = 'c'")
    chances = stored(learn_chances(letters, learn_shared(letters)), "letter-chances")
    least = CODE_SHARE * (chances.agg(F.sum("seen")).first()[0] or 0)
    frequent = chances.where(F.col("seen") >= least).select("code", "chance").toArrow().sort_by("code")
    frequent_codes, frequent_chances = frequent["code"].to_numpy().astype(np.uint64), frequent["chance"].to_numpy()
    words = counted.where("kind = 'w'")
    ends = learned.count()
    size = words.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("*").alias("v")).first()
    n_train, n_distinct = size["n"] + ends, size["v"] + (ends > 0)
    common = words.where(F.col("n") >= WORD_SHARE * n_train).select("code", "n").toArrow().sort_by("code")
    known_codes, known_counts = common["code"].to_numpy(), common["n"].to_numpy()
    scale = n_train + 0.5 * (n_distinct + 1)
    end_score = float(np.log10((ends + 0.5) / scale))

    def measure(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            texts = [tokens_of(t.as_py()) for t in batch]
            scores = np.zeros(len(texts))
            rare = [np.array([], np.uint64)]
            for codes in contexts(b" ".join(w) + END for w in texts):
                distinct, sizes = runs(codes >> np.uint64(16))
                logs = np.repeat(find(frequent_codes, distinct, frequent_chances), sizes)
                owners = (codes & np.uint64(0xFFFF)).astype(int)
                scores += np.bincount(owners, logs, len(texts))
                rare.append(codes[logs == 0])
            codes = np.concatenate(rare)
            owners = (codes & np.uint64(0xFFFF)).astype(int)
            letters_of = np.split((codes >> np.uint64(16)).view(np.int64)[np.argsort(owners, kind="stable")],
                                  np.cumsum(np.bincount(owners, minlength=len(texts)))[:-1])
            rows = []
            for words_here, score, letters_here in zip(texts, scores, letters_of):
                hashes = np.array([xxh64_intdigest(w) for w in words_here], np.uint64).view(np.int64)
                hashes.sort()
                codes, times = runs(hashes)
                counts = find(known_codes, codes, known_counts)
                common_here = counts > 0
                rows.append({
                    "n_tokens": len(words_here) + 1,
                    "n_common": int(times[common_here].sum()),
                    "common_score": float((times * np.log10((counts + 0.5) / scale))[common_here].sum()),
                    "score": float(score),
                    "rare": codes[~common_here], "times": times[~common_here].astype(np.int32),
                    "letters": letters_here})
            yield pa.array(rows, MEASURED)

    measured = stored(
        docs.select(*keep, F.arrow_udf(measure, MEASURED_DDL)(text).alias("m"))
        .select(F.monotonically_increasing_id().alias("_row"), F.struct(*keep).alias("_kept"), "m.*"), "scored-texts")
    rare = measured.select("_row", F.explode(F.arrays_zip("rare", "times")).alias("w")).select(
        "_row", F.col("w.rare").alias("code"), F.col("w.times").alias("times"))
    count = F.coalesce("n", F.lit(0))
    of_words = rare.join(words.select("code", "n"), "code", "left").select(
        "_row", F.when(count > 0, F.col("times")).otherwise(0).alias("n_rare"),
        (F.col("times") * F.log10((count + 0.5) / F.lit(scale))).alias("rare_score"), F.lit(0.0).alias("chance"))
    of_letters = (measured.select("_row", F.explode("letters").alias("code"))
                  .join(chances.where(F.col("seen") < least), "code")
                  .select("_row", F.lit(0).alias("n_rare"), F.lit(0.0).alias("rare_score"), "chance"))
    sums = of_words.union(of_letters).groupBy("_row").agg(
        *(F.sum(c).alias(c) for c in ("n_rare", "rare_score", "chance")))
    return measured.drop("rare", "times", "letters").join(sums, "_row", "left").select(
        "_kept.*", F.col("n_tokens"),
        (F.col("n_common") + F.coalesce("n_rare", F.lit(0)) + F.lit(int(ends > 0))).alias("n_known"),
        F.lit(n_train).cast("long").alias("train_tokens"),
        (F.col("common_score") + F.coalesce("rare_score", F.lit(0.0)) + F.lit(end_score)).alias("base_score"),
        (F.col("score") + F.coalesce("chance", F.lit(0.0))).alias("score"))


MEASURED = pa.struct([("n_tokens", pa.int64()), ("n_common", pa.int64()), ("common_score", pa.float64()),
                      ("score", pa.float64()), ("rare", pa.list_(pa.int64())), ("times", pa.list_(pa.int32())),
                      ("letters", pa.list_(pa.int64()))])
MEASURED_DDL = ("n_tokens long, n_common long, common_score double, score double, "
                "rare array<long>, times array<int>, letters array<long>")


@corpus_job
def document_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scores of every document; a fifth of them is held out from learning."""
    held_out = checksum_bucket("doc_id", 5) == 1
    docs = documents(spark, base_dir).select("doc_id", "text", held_out.alias("held_out"), (~held_out).alias("train"))
    return score_texts(docs, "train", keep=("doc_id", "held_out"))
