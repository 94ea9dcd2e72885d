"""Periodic runs: stretches of text that repeat the same words over and over.

A run is a stretch of consecutive words in which words ``period`` apart are
equal, that cannot be made longer on either side. It counts from three whole
periods and 24 words on. Generated boilerplate, stuck loops and copied list
items look like this.

Every word of a run occurs in it at least three times. So the words of a text
that occur less often split it, and the pieces are split again by the words
that have become too rare within them, until nothing changes. What is left is
little in ordinary prose, and only that is searched for lags at which the text
equals itself.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import compress, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from tessera.llm.common import free_name, small_batches

#: A run holds at least so many whole periods, and at least so many words.
REPEATS = 3
LEAST_WORDS = 24
#: Texts are searched together up to about this many words.
WORDS_AT_ONCE = 200_000
#: Texts built to lose one word a round stop being split here; the lag search is exact on any piece.
ROUNDS = 100

RUN = StructType([StructField(c, LongType()) for c in ("start", "length", "period")])
RESULT = StructType([StructField("n_words", LongType()), StructField("runs", ArrayType(RUN)),
                     StructField("collapsed", StringType())])


def pieces_with_repeats(codes: np.ndarray, text_of: np.ndarray) -> list[tuple[int, int]]:
    """``(start, end)`` of the pieces in which every word occurs often enough.

    ``codes`` holds the words of many texts in a row as numbers, and
    ``text_of`` the text of each word in ascending order.
    """
    found = []
    at, piece = np.arange(len(codes)), text_of
    for _ in range(ROUNDS):
        first = np.flatnonzero(np.r_[True, (np.diff(piece) != 0) | (np.diff(at) != 1)])[:len(at)]
        sizes = np.diff(np.r_[first, len(at)])
        long = np.repeat(sizes >= LEAST_WORDS, sizes)
        piece = np.repeat(np.arange(len(first)), sizes)[long]
        at = at[long]
        if not len(at):
            return found
        _, which, times = np.unique(piece * (codes.max() + 1) + codes[at], return_inverse=True, return_counts=True)
        often = times[which] >= REPEATS
        changed = np.bincount(piece, ~often) > 0
        whole = ~changed[piece]
        stable = at[whole]
        if len(stable):
            cuts = np.flatnonzero(np.diff(piece[whole])) + 1
            found += [(int(p[0]), int(p[-1]) + 1) for p in np.split(stable, cuts)]
        at, piece = at[~whole & often], piece[~whole & often]
    cuts = np.flatnonzero((np.diff(piece) != 0) | (np.diff(at) != 1)) + 1
    return found + [(int(p[0]), int(p[-1]) + 1) for p in np.split(at, cuts) if len(p) >= LEAST_WORDS]


def runs_in(codes: np.ndarray) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run in one piece.

    Windows of ``width`` words, for widths 1, 2, 4 and so on, are numbered so
    that equal ones share a number. Inside a run with a period of over half
    the width and at most the width, each window comes again exactly one
    period later and never sooner. So a run is a stretch of windows whose next
    equal one is equally far away.
    """
    runs, width, names = [], 1, codes
    while len(names):
        order = np.argsort(names, kind="stable")
        again = np.flatnonzero(names[order[1:]] == names[order[:-1]])
        lag = np.zeros(len(names), np.int64)
        lag[order[again]] = order[again + 1] - order[again]
        lag[(2 * lag <= width) | (lag > width)] = 0
        first = np.flatnonzero(np.r_[True, lag[1:] != lag[:-1]])
        period, windows = lag[first], np.diff(np.r_[first, len(lag)])
        length = windows - 1 + width + period
        good = (period > 0) & (length >= np.maximum(LEAST_WORDS, REPEATS * period))
        runs += zip(first[good].tolist(), length[good].tolist(), period[good].tolist())
        if REPEATS * (width + 1) > len(codes):
            break
        pairs = names[:-width] * (names.max() + 1) + names[width:]
        names = np.unique(pairs, return_inverse=True)[1]
        width *= 2
    return runs


def find_runs(texts: list[list[bytes]]) -> list[list[tuple[int, int, int]]]:
    """The runs of each text, given as its words, by start and then period."""
    numbers = defaultdict(count().__next__)
    codes = np.fromiter((numbers[w] for words in texts for w in words), np.int64)
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    if not len(codes):
        return found
    sizes = np.array([len(words) for words in texts])
    begins = np.cumsum(sizes) - sizes
    text_of = np.repeat(np.arange(len(texts)), sizes)
    for start, end in pieces_with_repeats(codes, text_of):
        text = text_of[start]
        own = np.unique(codes[start:end], return_inverse=True)[1]
        found[text] += [(int(start - begins[text]) + s, n, p) for s, n, p in runs_in(own)]
    return [sorted(runs, key=lambda r: (r[0], r[2])) for runs in found]


def first_periods(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words that no run contains after its first period."""
    if not runs:
        return words
    steps = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        steps[start + period] += 1
        steps[start + length] -= 1
    return [*compress(words, np.cumsum(steps[:-1]) == 0)]


@F.arrow_udf(RESULT)
def text_runs(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for texts in batches:
        rows, waiting, size = [], [], 0
        for k, text in enumerate(texts, 1):
            waiting.append((text.as_py() or "").encode().split())
            size += len(waiting[-1])
            if size > WORDS_AT_ONCE or k == len(texts):
                rows += [(len(words), runs, b" ".join(first_periods(words, runs)).decode())
                         for words, runs in zip(waiting, find_runs(waiting))]
                waiting, size = [], 0
        yield pa.array(rows, to_arrow_type(RESULT))


def with_runs(docs: DataFrame, text: str = "text", name: str = "periodic") -> DataFrame:
    """``docs`` with a struct column ``name``: ``n_words``, ``runs`` and ``collapsed``.

    ``collapsed`` is the text with each run cut to its first period, its words
    joined by one space. Each row is judged by itself: null and empty texts
    have no words and no runs, and repeated rows get equal results. A column
    called ``name`` is replaced, all others are kept.
    """
    small_batches(docs.sparkSession)
    return docs.withColumn(name, text_runs(F.col(text)))


def run_report(docs: DataFrame) -> DataFrame:
    """Per document: how many runs it has, the one with most periods, and digests of all runs and of the collapsed text.

    Of runs with equally many periods the first one counts, then the one with the shorter period.
    """
    name = free_name(docs, "_periodic")
    found = with_runs(docs, name=name).select("doc_id", f"{name}.*")
    # length / period is compared by cross products, so that no rounding decides.
    most = F.expr("""reduce(runs, cast(null as struct<start: long, length: long, period: long>),
        (best, r) -> if(best is null or r.length * best.period > best.length * r.period, r, best))""")
    lines = F.expr("array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\\n')), '')")
    return found.withColumn("most", most).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "most.start", "most.length", "most.period",
        F.expr("most.length * 1000 div most.period").alias("exponent_milli"),
        F.sha2(lines.cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"), "n_words")
