"""Byte-pair encoding and decoding with word ends.

A word's symbols are merged pair by pair. A segment tree over the ranks of
adjacent pairs holds the next merge, the leftmost one of the lowest rank, at
its root; a merge changes at most three leaves, so a word of n symbols takes
O(n log n) steps however long it is. The trees of many words are rows of one
array, and each step makes one merge in every word that has any left.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType

from tessera.llm.common import corpus_job, documents

VOCABULARY_FILE = "word_bpe_49k.json"
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+|\n")
WORD_END = "</w>"
#: Words, and stretches of text, whose ids a worker remembers before it starts anew.
REMEMBERED = 600_000
#: Words of one size whose trees change together.
MERGED_TOGETHER = 4096
NO_MERGE = 1 << 62
#: Stands between the ids of two stretches of text.
BREAK = b"\xff\xff\xff\xff"
POSITION_BITS = 40


def byte_letters() -> list[str]:
    """A printable letter for every byte: itself where it is printable Latin-1, else one from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


def parts(texts: pa.Array) -> list[str]:
    """Texts without line feeds as a list. Splitting one long string is faster than making them one by one."""
    whole = pa.ListArray.from_arrays(pa.array([0, len(texts)], pa.int32()), texts)
    return pc.binary_join(whole, "\n")[0].as_py().split("\n") if len(texts) else []


class PairTrees:
    """Minimum trees over the merges of adjacent symbols: one tree a word, one leaf a pair.

    The trees are equally large and change together, each at leaves of its own.
    """

    def __init__(self, merges: np.ndarray):
        words, self.size = merges.shape
        nodes = np.full((words, 2 * self.size), NO_MERGE)
        nodes[:, self.size:] = merges
        level = self.size
        while level > 1:
            nodes[:, level // 2:level] = np.minimum(nodes[:, level:2 * level:2], nodes[:, level + 1:2 * level:2])
            level //= 2
        self.nodes = nodes.ravel()

    def roots(self, words: np.ndarray) -> np.ndarray:
        return self.nodes[words * (2 * self.size) + 1]

    def update(self, words: np.ndarray, leaves: np.ndarray, merges: np.ndarray) -> None:
        """Set some leaves of every named word, given as rows of ``leaves``, and the nodes above them."""
        start = words * (2 * self.size)
        at = leaves + self.size
        self.nodes[start + at] = merges
        for _ in range(self.size.bit_length() - 1):
            at >>= 1
            below = start + 2 * at
            self.nodes[start + at] = np.minimum(self.nodes[below], self.nodes[below + 1])


class WordPairs:
    """The vocabulary and merges of one tokenizer file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            settings = json.load(file)
        model = settings["model"]
        self.ids: dict[str, int] = model["vocab"]
        self.special = {t["content"]: t["id"] for t in settings["added_tokens"]}
        tokens = {i: token for token, i in [*self.ids.items(), *self.special.items()]}
        self.spelt = pa.array([tokens.get(i) for i in range(max(tokens) + 1)])
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        keys = self.pair_keys(*np.array([(self.ids[a], self.ids[b]) for a, b in pairs]).T)
        #: Ranks by pair, in the upper bits, so that a position can be added below.
        self.ranks = np.argsort(keys) << POSITION_BITS
        self.known_pairs = np.sort(keys)
        self.merged = np.array([self.ids[a + b] for a, b in pairs])
        letters = byte_letters()
        self.letter_ids = np.array([self.ids[c] for c in letters])
        self.last_ids = np.array([self.ids[c + WORD_END] for c in letters])
        self.chunks: dict[str, bytes] = {"": b""}
        #: The ids of the line feed that parts two stretches, and of special tokens.
        self.fixed = {"\n": BREAK, **{token: np.int32(i).tobytes() for token, i in self.special.items()}}
        self.words: dict[str, bytes] = self.fixed.copy()

    @staticmethod
    def pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (left + 1 << 32) + right + 1

    def merges(self, left: np.ndarray, right: np.ndarray, position: np.ndarray) -> np.ndarray:
        """Rank and position of the merge of two symbols, as one number; ``NO_MERGE`` if they do not merge."""
        keys = self.pair_keys(left, right)
        at = np.minimum(np.searchsorted(self.known_pairs, keys), len(self.known_pairs) - 1)
        return np.where(self.known_pairs[at] == keys, self.ranks[at] + position, NO_MERGE)

    def merge(self, words: list[bytes]) -> list[bytes]:
        """The ids of words given by their UTF-8 bytes, as 32-bit integers."""
        lengths = np.array([len(w) for w in words])
        longest = int(lengths.max())
        # Symbols start at place 1; -1 stands before and after them and for symbols merged away.
        width = 1 << (longest + 1).bit_length()
        places, rows = np.arange(width), np.arange(len(words))
        data = np.array(words, f"S{longest}").view(np.uint8).reshape(-1, longest)
        symbols = np.full((len(words), width), -1)
        symbols[:, 1:longest + 1] = self.letter_ids[data]
        symbols[rows, lengths] = self.last_ids[data[rows, lengths - 1]]
        symbols[places > lengths[:, None]] = -1
        after = np.tile(places + 1, (len(words), 1))
        before = after - 2
        trees = PairTrees(np.pad(self.merges(symbols[:, :-1], symbols[:, 1:], places[:-1]), ((0, 0), (0, 1)),
                                 constant_values=NO_MERGE))

        while True:
            best = trees.roots(rows)
            rows, best = rows[best < NO_MERGE], best[best < NO_MERGE]
            if not len(rows):
                break
            place = best & ((1 << POSITION_BITS) - 1)
            gone, left = after[rows, place], before[rows, place]
            right = after[rows, gone]
            new = self.merged[best >> POSITION_BITS]
            symbols[rows, place], symbols[rows, gone] = new, -1
            after[rows, place], before[rows, right] = right, place
            trees.update(rows, np.stack([left, place, gone]), np.stack([
                self.merges(symbols[rows, left], new, left),
                self.merges(new, symbols[rows, right], place),
                np.full(len(rows), NO_MERGE)]))

        kept = symbols >= 0
        ids, ends = symbols[kept].astype(np.int32).tobytes(), 4 * np.cumsum(kept.sum(axis=1))
        return [ids[start:end] for start, end in zip([0, *ends], ends)]

    def split(self, chunks: list[str]) -> list[str]:
        """The words and special tokens of stretches of text without ASCII white space, with a line feed between two stretches."""
        found: list[str] = []
        for part in self.specials.split("\n".join(chunks)):
            if part in self.special:
                found.append(part)
            else:
                # One letter at a time: a capital sigma has one small form here, also at a word's end.
                found += PIECES.findall(unicodedata.normalize("NFC", part).replace("Σ", "σ").lower())
        return found

    def learn(self, chunks: list[str]) -> list[bytes]:
        """Remember the ids of stretches of text. New words are merged together with others of about their length."""
        if not chunks:
            return []
        split = self.split(chunks)
        new = [*{*split} - self.words.keys()]
        spelt = [w.encode() for w in new]
        sizes = np.frexp(np.fromiter(map(len, spelt), np.int64, len(new)) + 1)[1]
        for size in np.unique(sizes):
            words = np.flatnonzero(sizes == size).tolist()
            for i in range(0, len(words), MERGED_TOGETHER):
                block = words[i:i + MERGED_TOGETHER]
                self.words.update(zip([new[k] for k in block], self.merge([spelt[k] for k in block])))
        # Ids are far below 2**24, so the mark can't appear within or between them.
        ids = b"".join(map(self.words.__getitem__, split)).split(BREAK)
        self.chunks.update(zip(chunks, ids))
        return ids

    def encode_column(self, texts: pa.Array) -> pa.ListArray:
        """The ids of whole texts. White space always parts words, so stretches between it are remembered."""
        if len(self.chunks) > REMEMBERED:
            self.chunks = {"": b""}
        if len(self.words) > REMEMBERED:
            self.words = self.fixed.copy()
        stretches = pc.ascii_split_whitespace(texts)
        each = stretches.flatten().dictionary_encode()
        distinct = parts(each.dictionary)
        found = [*map(self.chunks.get, distinct)]
        new = [k for k, ids in enumerate(found) if ids is None]
        for k, ids in zip(new, self.learn([distinct[k] for k in new])):
            found[k] = ids
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
        which = each.indices.to_numpy()
        # Each stretch's ids lie together in ``known``; they are put in the order of the texts at once.
        known, begins = np.frombuffer(b"".join(found), np.int32), np.cumsum(sizes) - sizes
        ends = np.r_[0, np.cumsum(sizes[which])]
        ids = known[np.arange(ends[-1]) + np.repeat(begins[which] - ends[:-1], sizes[which])]
        words = np.r_[0, np.cumsum(stretches.value_lengths().to_numpy())]
        return pa.ListArray.from_arrays(pa.array(ends[words], pa.int32()), pa.array(ids))

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as 32-bit integers."""
        return [ids.values.to_numpy().tobytes() for ids in self.encode_column(pa.array(texts, pa.string()))]

    def decode_column(self, ids: pa.ListArray) -> pa.Array:
        """The tokens' text with their word ends, parted by spaces."""
        lengths = np.r_[0, np.cumsum(ids.value_lengths().to_numpy())]
        return pc.binary_join(pa.ListArray.from_arrays(pa.array(lengths, pa.int32()), self.spelt.take(ids.flatten())), " ")

    def decode(self, ids: list[int]) -> str:
        return self.decode_column(pa.array([ids], pa.list_(pa.int32())))[0].as_py()


@lru_cache(1)
def load(tokenizer_dir: str | None) -> WordPairs:
    return WordPairs(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))


def encoder(tokenizer_dir: str | None = None):
    """A column function from text to token ids. Null gives no ids.

    Without ``tokenizer_dir`` the workers use the folder named by the
    environment variable ``TOKENIZER_DIR``.
    """
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pairs = load(tokenizer_dir)
        for texts in batches:
            yield pairs.encode_column(texts.fill_null(""))

    return F.arrow_udf(encode, ArrayType(IntegerType()))


def decoder(tokenizer_dir: str | None = None):
    """A column function from token ids to text."""
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pairs = load(tokenizer_dir)
        for ids in batches:
            yield pairs.decode_column(ids)

    return F.arrow_udf(decode, StringType())


@corpus_job
def encoded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token counts and digests of the ids and the decoded text of every document."""
    ids = documents(spark, base_dir).select("doc_id", encoder()("text").alias("ids"))
    return ids.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2(decoder()("ids"), 256).alias("decoded_sha256"))
