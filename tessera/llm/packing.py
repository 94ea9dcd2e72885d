"""Best-fit packing of tokenized documents into sequences of fixed length.

The plan is made over the histogram of piece lengths, not over documents: for
every length, longest first, runs of equally long pieces are put into the
fullest sequences that still have room. Documents then find their planned
place by their rank among the pieces of their length.
"""

from __future__ import annotations

import base64
import os
from collections import defaultdict
from collections.abc import Iterator, Mapping
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
import tokenizers
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, LongType, StructField, StructType

from tessera.llm.common import corpus_job, documents, number_within, small_batches, stored

CAPACITY = 1024
#: The id that ends every document.
END_ID = 2
RANKS_FILE = "byte_bpe_50k.tiktoken"
#: The same vocabulary, for texts whose white space is too long for the faster encoder.
VOCABULARY_FILE = "byte_bpe_50k.json"
SPECIAL_IDS = {"<|endoftext|>": 50256}
#: How text is split before byte pairs are merged.
SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+"
         r"| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

PIECE = StructType([StructField("piece", IntegerType()), StructField("start", LongType()),
                    StructField("length", LongType()), StructField("token_ids", BinaryType())])
PLACE = StructType([StructField("sequence_id", LongType()), StructField("offset", LongType())])


@lru_cache(1)
def encoding(path: str) -> tiktoken.Encoding:
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte-pairs", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=SPECIAL_IDS)


@lru_cache(1)
def patient_encoding(path: str) -> tokenizers.Tokenizer:
    tokenizer = tokenizers.Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def token_ids(text: str, folder: str) -> list[int]:
    try:
        return encoding(os.path.join(folder, RANKS_FILE)).encode(text, allowed_special="all")
    except ValueError:  # a run of white space beyond what its regular expression can hold
        return patient_encoding(os.path.join(folder, VOCABULARY_FILE)).encode(text, add_special_tokens=False).ids


def cut(n_tokens: int, capacity: int) -> list[int]:
    """Where the pieces of a document start. Only the first may be shorter than ``capacity``."""
    first = n_tokens % capacity or capacity
    return [0, *range(first, n_tokens, capacity)]


def token_pieces(docs: DataFrame, tokenizer_dir: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """``doc_id, piece, start, length, token_ids``: the pieces of every document.

    ``token_ids`` holds little-endian unsigned 32-bit ids. Null and empty
    texts give one piece with the end id alone; repeated rows give repeated
    pieces. Other columns are left out. Without ``tokenizer_dir`` the workers
    use the folder named by the environment variable ``TOKENIZER_DIR``.
    """
    def pieces_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
        for texts in batches:
            ends, rows = [0], []
            for text in texts:
                ids = np.array([*token_ids(text.as_py() or "", folder), END_ID], "<u4")
                starts = cut(len(ids), capacity)
                for i, (start, stop) in enumerate(zip(starts, [*starts[1:], len(ids)])):
                    rows.append((i, start, stop - start, ids[start:stop].tobytes()))
                ends.append(len(rows))
            columns = zip(*rows) if rows else [()] * 4
            pieces = pa.StructArray.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.int64(), pa.int64(), pa.binary()))],
                names=PIECE.names)
            yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pieces)

    pieces = F.arrow_udf(pieces_of, ArrayType(PIECE))
    return docs.select("doc_id", F.explode(pieces(F.col("text"))).alias("p")).select("doc_id", "p.*")


def plan_slots(counts: Mapping[int, int], capacity: int = CAPACITY) -> np.ndarray:
    """Runs of planned places: ``length, rank, count, sequence, offset`` per row.

    Piece ``rank + i`` of a length, for ``i < count``, goes to ``offset`` in
    sequence ``sequence + i``. Sequences that look alike are kept as one range,
    so the number of runs depends on ``capacity``, not on the number of pieces.
    """
    if counts and (min(counts) < 1 or max(counts) > capacity):
        raise ValueError(f"piece lengths must be from 1 to {capacity}")
    runs: list[tuple[int, int, int, int, int]] = []
    open_ranges: dict[int, list[tuple[int, int]]] = defaultdict(list)  # room left -> (first, how many)
    sequences = 0
    for length in sorted(counts, reverse=True):
        left, rank = counts[length], 0
        for room in [*sorted(r for r in open_ranges if r >= length), capacity]:
            each = room // length
            while left and (open_ranges[room] or room == capacity):
                if room == capacity:
                    first, n = sequences, -(-left // each)
                    sequences += n
                else:
                    first, n = open_ranges[room].pop()
                full = min(n, left // each)
                for i in range(each if full else 0):
                    runs.append((length, rank, full, first, capacity - room + i * length))
                    rank += full
                left -= full * each
                if full:
                    open_ranges[room - each * length].append((first, full))
                if full < n and left:  # one sequence takes what is left
                    for i in range(left):
                        runs.append((length, rank, 1, first + full, capacity - room + i * length))
                        rank += 1
                    open_ranges[room - left * length].append((first + full, 1))
                    full, left = full + 1, 0
                if full < n:
                    open_ranges[room].append((first + full, n - full))
    return np.array(runs, np.int64).reshape(-1, 5)


def assign_slots(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``. ``pieces`` is read twice: pass a stored table."""
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = plan_slots(counts, capacity)
    plan = plan[np.lexsort((plan[:, 1], plan[:, 0]))]

    def places(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        keys = (plan[:, 0] << 48) + plan[:, 1]
        for lengths, ranks in batches:
            length, rank = lengths.to_numpy(), ranks.to_numpy()
            run = plan[np.searchsorted(keys, (length << 48) + rank, "right") - 1]
            yield pa.StructArray.from_arrays(
                [pa.array(run[:, 3] + rank - run[:, 1]), pa.array(run[:, 4])], names=PLACE.names)

    ranked = number_within(pieces, ["length"], "_rank_in_length")
    return (ranked.withColumn("_place", F.arrow_udf(places, PLACE)("length", "_rank_in_length"))
            .select(*pieces.columns, "_place.*"))


def pack(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Pipeline stage: the place of every piece of every document, with a checksum of its ids."""
    small_batches(spark)
    pieces = token_pieces(docs).select(
        "doc_id", "piece", "start", "length", F.crc32("token_ids").alias("ids_crc32"))
    return assign_slots(stored(pieces, "pieces"))


@corpus_job
def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents packed into sequences of 1,024 tokens."""
    return pack(spark, documents(spark, base_dir), base_dir)
