import os
import random
from collections import Counter

import numpy as np
from tokenizers import Tokenizer

from tessera.llm import packing


def simulate(counts, capacity):
    """Best fit, one piece at a time, longest first: the number of sequences."""
    rooms = []
    for length in sorted(Counter(counts).elements(), reverse=True):
        fitting = [r for r in rooms if r >= length]
        if fitting:
            rooms.remove(min(fitting))
            rooms.append(min(fitting) - length)
        else:
            rooms.append(capacity - length)
    return len(rooms)


def test_plan_fills_without_gaps_and_equals_best_fit():
    rng = random.Random(3)
    for _ in range(60):
        capacity = rng.choice([1, 7, 20, 64])
        counts = {length: rng.randrange(1, 40) for length in rng.sample(range(1, capacity + 1), rng.randint(1, min(capacity, 12)))}
        filled, ranks = {}, {}
        for length, rank, count, sequence, offset in packing.plan_slots(counts, capacity).tolist():
            for i in range(count):
                filled.setdefault(sequence + i, []).append((offset, length))
                ranks.setdefault(length, []).append(rank + i)
        assert {k: sorted(v) for k, v in ranks.items()} == {k: [*range(n)] for k, n in counts.items()}
        for places in filled.values():
            end = 0
            for offset, length in sorted(places):
                assert offset == end
                end += length
            assert end <= capacity
        assert len(filled) == simulate(counts, capacity)


def test_only_the_first_piece_is_short():
    assert packing.cut(1, 4) == [0] and packing.cut(4, 4) == [0]
    assert packing.cut(9, 4) == [0, 1, 5] and packing.cut(8, 4) == [0, 4]


def test_pieces_and_places(spark):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = {1: "A short text.", 2: None, 3: "", 4: "long words " * 1500, 5: "x <|endoftext|>\n\n  y  é", 6: " " * 3000}
    rows = [(i, t, "clash") for i, t in texts.items()] + [(1, texts[1], "clash")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length string")
    ids = {}
    for r in packing.token_pieces(docs).where("doc_id != 1").orderBy("doc_id", "start").collect():
        ids.setdefault(r.doc_id, []).extend(np.frombuffer(r.token_ids, "<u4").tolist())
    for i, found in ids.items():
        assert found == [*library.encode(texts[i] or "", add_special_tokens=False).ids, packing.END_ID]
    places = packing.pack(spark, docs, "").collect()
    assert Counter((r.doc_id, r.piece) for r in places)[(1, 0)] == 2
    used = {}
    for r in sorted(places, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == used.get(r.sequence_id, 0)
        used[r.sequence_id] = r.offset + r.length
    assert max(used.values()) <= packing.CAPACITY
    assert packing.pack(spark, docs.limit(0), "").count() == 0


def test_very_long_white_space(spark):
    texts = [f"a{c * 1_000_000}b" for c in (" ", "\n")]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    found = {i: b"" for i in range(len(texts))}
    for r in packing.token_pieces(docs).orderBy("doc_id", "piece").collect():
        found[r.doc_id] += r.token_ids
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for i, text in enumerate(texts):
        ids = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(found[i], "<u4").tolist() == [*ids, 2]
