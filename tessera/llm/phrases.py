"""Phrases whose words stand together much more often than chance would have it.

How often each phrase of up to five words occurs comes from one count of the
longest windows: every word with the four after it, padded where a piece of
text ends. A rollup over the five columns then sums the windows that share
their first words, which gives all shorter phrases too.

Most windows are unique, so words, pairs and triples are first looked at by
themselves: a phrase can be frequent only if all its parts are. Windows end
before the first part that is not. The frequent parts are kept as bits at the
place of their hash in a table of fixed size. Two of them may share a bit,
which makes a window longer than it need be but never too short.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tessera.llm.common import corpus_job, documents, small_batches, stored

#: Words in the longest phrase, and how often a phrase must occur.
LONGEST = 5
LEAST = 100
#: Sequences of up to so many words are first looked at by themselves.
TABLES = 3
#: Bits of a hash that tell sequences apart while they are counted. Two that share one seem more frequent, never less.
HASH_BITS = 40
#: Bits in each table of frequent sequences, as a power of two: 16 MB.
TABLE_BITS = 27
#: Texts are counted together up to about this many letters.
LETTERS_AT_ONCE = 2_000_000

#: Characters that end a piece of text become line feeds, and tabs become spaces.
PIECES = bytes.maketrans(b".,;:!?\x0b\x0c\r\t", b"\n" * 9 + b" ")
WORDS = [f"w{i}" for i in range(1, LONGEST + 1)]


class Part:
    """The words of some texts in a row as numbers. 0 stands between two pieces, and each language numbers its own words."""

    def __init__(self, texts: list[tuple[str, str]]):
        new = count(1).__next__
        numbers: dict[str, dict[bytes, int]] = {}
        codes = []
        for lang, text in texts:
            known = numbers.setdefault(lang, defaultdict(new, {b"\n": 0, b"": -1}))
            tokens = text.encode().lower().translate(PIECES).replace(b"\n", b" \n ").split(b" ")
            codes += [np.fromiter(map(known.__getitem__, tokens), np.int64, len(tokens)), np.zeros(1, np.int64)]
        codes = np.concatenate(codes)
        self.codes = codes[codes >= 0]
        spelt = sorted((k, lang, word) for lang, known in numbers.items() for word, k in known.items() if k > 0)
        self.words = [b"", *(word for _, _, word in spelt)]
        self.langs = [*numbers]
        places = {lang: k for k, lang in enumerate(numbers)}
        self.lang_of = np.array([0, *(places[lang] for _, lang, _ in spelt)])
        self.hashes = np.fromiter((0, *(xxh64_intdigest(lang.encode() + b"\n" + word) for _, lang, word in spelt)),
                                  np.uint64, len(self.words))

    def sequences(self, tables: list[np.ndarray], length: int) -> tuple[list[np.ndarray], np.ndarray]:
        """For each number of words up to ``length``, where sequences start that can be frequent, and a hash of the last ones.

        A sequence can be frequent if its first and its last words are, and if
        the table of its length, where there is one, has it.
        """
        likely, of_word = self.codes > 0, self.hashes[self.codes]
        found, hashes = [likely], of_word
        for n in range(1, length):
            if n <= len(tables):
                bit = hashes >> np.uint64(64 - TABLE_BITS)
                likely &= (tables[n - 1][bit >> np.uint64(6)] >> (bit & np.uint64(63)) & np.uint64(1)).astype(bool)
            likely = likely[:-1] & likely[1:]
            hashes = hashes[:-1] * np.uint64(0x9E3779B97F4A7C15) + of_word[n:]
            hashes = (hashes ^ hashes >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
            found.append(likely)
        return found, hashes


def counted(docs: DataFrame, count_part, tables: list[bytes], schema: str) -> DataFrame:
    """What ``count_part``, given the tables, returns as columns for every part of ``docs``, which has a language and a text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of_part = count_part(unpacked(tables))
        names = [column.split()[0] for column in schema.split(",")]
        waiting, size = [], 0
        for batch in batches:
            for lang, text in zip(*(column.to_pylist() for column in batch.columns)):
                waiting.append((lang, text))
                size += len(text)
                if size >= LETTERS_AT_ONCE:
                    yield pa.RecordBatch.from_arrays(of_part(Part(waiting)), names)
                    waiting, size = [], 0
        if waiting:
            yield pa.RecordBatch.from_arrays(of_part(Part(waiting)), names)

    return docs.mapInArrow(run, schema)


def bit_table(hashes: DataFrame) -> bytes:
    """A bit for each value of the column ``hash``, at the place that its upper bits name.

    The table has the same size for any number of values. It is compressed, as
    it goes to every executor.
    """
    bit = F.shiftrightunsigned("hash", HASH_BITS - TABLE_BITS)
    cells = (hashes.select(F.shiftrightunsigned(bit, 6).alias("cell"), F.lit(1).cast("long").alias("one"), bit.alias("bit"))
             .groupBy("cell").agg(F.bit_or(F.expr("shiftleft(one, cast(bit % 64 as int))")).alias("bits")).toArrow())
    table = np.zeros(1 << TABLE_BITS - 6, np.int64)
    table[cells["cell"].to_numpy()] = cells["bits"].to_numpy()
    return zstandard.compress(table.tobytes())


def unpacked(tables: list[bytes]) -> list[np.ndarray]:
    return [np.frombuffer(zstandard.decompress(table), np.uint64) for table in tables]


def count_sequences(tables: list[np.ndarray]):
    """Counts sequences one word longer than the last table's, if their shorter parts are frequent."""
    def of_part(part: Part) -> list[pa.Array]:
        found, hashes = part.sequences(tables, len(tables) + 1)
        distinct, times = np.unique(hashes[found[-1]] >> np.uint64(64 - HASH_BITS), return_counts=True)
        return [pa.array(distinct.view(np.int64)), pa.array(times)]

    return of_part


def count_windows(tables: list[np.ndarray]):
    """Counts the longest window from each word on, in which infrequent words and all after them are padding."""
    def of_part(part: Part) -> list[pa.Array]:
        codes, n = part.codes, len(part.words)
        found, _ = part.sequences(tables, LONGEST)
        # A first word that is infrequent still tells its language.
        first = np.where(found[0], codes, n + part.lang_of[codes])
        long = np.r_[found[1], np.zeros(len(codes) - len(found[1]), bool)]
        alone = np.bincount(first[(codes > 0) & ~long], minlength=n + len(part.langs))
        short = np.flatnonzero(alone)
        at = np.flatnonzero(long)
        columns, key = [first[at]], first[at]
        for k in range(1, LONGEST):
            inside = at < len(found[k])
            inside[inside] = found[k][at[inside]]
            columns.append(np.where(inside, codes[np.minimum(at + k, len(codes) - 1)], 0))
            key = np.unique(key * n + columns[-1], return_inverse=True)[1]
        _, one, times = np.unique(key, return_index=True, return_counts=True)
        columns = [np.r_[short, columns[0][one]], *(np.r_[np.zeros_like(short), c[one]] for c in columns[1:])]
        langs = np.r_[part.lang_of, np.arange(len(part.langs))][columns[0]]
        words = pa.array([*part.words, *[b""] * len(part.langs)], pa.binary()).cast(pa.string())
        return [pa.array(part.langs).take(pa.array(langs)), *(words.take(pa.array(c)) for c in columns),
                pa.array(np.r_[alone[short], times])]

    return of_part


def phrase_counts(docs: DataFrame, least: int = LEAST) -> DataFrame:
    """``lang``, ``words`` and ``f``: how often each phrase occurs that is found ``least`` times. That of no words is the number of all words."""
    tables: list[bytes] = []
    for _ in range(TABLES):
        sequences = counted(docs, count_sequences, [*tables], "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n"))
        tables.append(bit_table(sequences.where(F.col("n") >= least)))
    windows = counted(docs, count_windows, tables, ", ".join(["lang string", *(f"{w} string" for w in WORDS), "n long"]))
    # Columns that are rolled up are null, padding is empty. A phrase ends in neither.
    words = F.filter(F.array(*WORDS), lambda w: w.isNotNull())
    return stored(windows.groupBy("lang", *WORDS).agg(F.sum("n").alias("n"))
                  .rollup("lang", *WORDS).agg(F.sum("n").alias("f"))
                  .select("lang", words.alias("words"), "f").where("lang is not null")
                  .where((F.size("words") == 0) | (F.col("f") >= least) & (F.get("words", F.size("words") - 1) != "")),
                  "phrase-counts")


def lift(a: Column, n: Column, left: Column, right: Column) -> Column:
    """``floor(1000 * a * n / (left * right))`` without rounding; the products may pass 64 bits."""
    whole = [c.cast("decimal(19,0)") for c in (a, n, left, right)]
    return F.call_function("div", F.lit(1000).cast("decimal(4,0)") * whole[0] * whole[1], whole[2] * whole[3])


def collocations(docs: DataFrame, least: int = LEAST, top: int = 2000, share: int = 100,
                 text: str = "text", lang: str = "lang") -> DataFrame:
    """The ``top`` phrases of each language by how much more often their words meet than by chance.

    A phrase of two to five words counts if it occurs ``least`` times within
    pieces of text. It is cut in two where the cut explains it best: its
    ``score`` is 1000 times its number ``a`` times all words ``n``, over the
    numbers ``l`` and ``r`` of its two parts. A phrase is left out if a longer
    one with it has at least ``share`` percent of its number.

    Null texts count as empty and a null language as ``und``. Repeated rows
    count each time. Other columns are not read.
    """
    small_batches(docs.sparkSession)
    rows = docs.select(F.coalesce(lang, F.lit("und")).alias("lang"), F.coalesce(text, F.lit("")).alias("text"))
    phrases = phrase_counts(rows, least).withColumn("phrase", F.array_join("words", " "))
    totals = phrases.where(F.size("words") == 0).select("lang", F.col("f").alias("n"))
    candidates = phrases.where(F.size("words") > 1)

    part = phrases.select("lang", "phrase", "f")
    cuts = (candidates.select("lang", "phrase", F.col("f").alias("a"), "words", F.explode(F.expr("sequence(1, size(words) - 1)")).alias("k"))
            .select("lang", "phrase", "a", "k", F.expr("array_join(slice(words, 1, k), ' ')").alias("first"),
                    F.expr("array_join(slice(words, k + 1, size(words)), ' ')").alias("rest"))
            .join(part.withColumnsRenamed({"phrase": "first", "f": "l"}), ["lang", "first"])
            .join(part.withColumnsRenamed({"phrase": "rest", "f": "r"}), ["lang", "rest"])
            .join(totals, "lang"))
    scored = (cuts.withColumn("score", lift(*map(F.col, ("a", "n", "l", "r"))))
              .groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")))

    inner = F.expr("""flatten(transform(sequence(2, size(words) - 1),
        m -> transform(sequence(1, size(words) - m + 1), i -> array_join(slice(words, i, m), ' '))))""")
    longer = (candidates.where(F.size("words") > 2).select("lang", F.explode(inner).alias("phrase"), "f")
              .groupBy("lang", "phrase").agg(F.max("f").alias("within")))
    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return (scored.join(longer, ["lang", "phrase"], "left")
            .where(F.coalesce(100 * F.col("within") < share * F.col("a"), F.lit(True)))
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
            .select("lang", F.col("rank").cast("long"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))


@corpus_job
def document_phrases(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 2,000 most telling phrases of each language."""
    return collocations(documents(spark, base_dir))
