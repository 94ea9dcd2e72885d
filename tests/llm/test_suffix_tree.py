import math
from collections import Counter

import numpy as np

from tessera.llm import suffix_tree


def test_scores(spark):
    texts = ["the cat sat on the mat"] * 40 + ["the dog sat on the log"] * 40 + ["", None]
    rows = [(i, t, True) for i, t in enumerate(texts)] + [
        (100, "The cat\tsat on the log", False), (101, "zq xkw vvj", False), (102, "the " * 300_000, False),
        (100, "The cat\tsat on the log", False)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, train boolean")
    found = suffix_tree.score_texts(docs, "train").collect()
    counts = Counter(w for t in texts for w in (t or "").split()) + Counter({"END": len(texts)})
    total, distinct = sum(counts.values()), len(counts)

    def base(words):
        return sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in [*words, "END"])

    by_id = {r.doc_id: r for r in found}
    assert len(found) == len(rows)
    for i, text, _ in rows:
        words = (text or "").lower().split()
        r = by_id[i]
        assert (r.n_tokens, r.train_tokens) == (len(words) + 1, total)
        assert r.n_known == sum(counts[w] > 0 for w in words) + 1
        assert math.isclose(r.base_score, base(words), rel_tol=1e-9)
        assert r.score < 0 and math.isfinite(r.score)
    assert by_id[100].score > by_id[100].base_score
    assert by_id[101].score < by_id[100].score
    assert suffix_tree.score_texts(docs.limit(0), "train").count() == 0


def test_chances_after_a_context_add_up_to_one():
    text = b"abracadabra abracadabra cadabra\n" * 30
    codes, counts = suffix_tree.runs(next(suffix_tree.contexts([text])) >> np.uint64(16))
    tree = suffix_tree.SuffixTree(np.bincount((codes & np.uint64(255)).astype(int), counts, 256))
    for depth in range(1, suffix_tree.DEPTH + 1):
        own = codes & np.uint64((1 << 8 * (depth + 1)) - 1)
        distinct = np.unique(own)
        tree.grow(distinct, np.array([counts[own == c].sum() for c in distinct]))
    assert sum(len(level.states) for level in tree.levels) > 0
    for context in (b"abrac", b"zzzzz", b"\n\n\n\n\n"):
        every = (np.uint64(int.from_bytes(context)) << np.uint64(8)) | np.arange(256, dtype=np.uint64)
        assert math.isclose(tree.chances(every).sum(), 1)


def test_parts_of_a_long_text_lose_no_byte():
    texts = [b"x" * 10, b"ab" * suffix_tree.PART, b"y\n"]
    assert sum(len(c) for c in suffix_tree.contexts(texts)) == sum(map(len, texts))


def test_rare_contexts_stay_however_large_the_corpus(spark):
    common = "the cat sat on the mat and the dog lay by the door " * 40
    rows = [(i, common, True) for i in range(1500)] + [(i, "zqxj vkwq", True) for i in range(3000, 3005)] + [
        (9000, "zqxj vkwq", False), (9001, "jxqz qwkv", False)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, train boolean").repartition(4)
    scores = {r.doc_id: r.score for r in suffix_tree.score_texts(docs, "train").where("doc_id >= 9000").collect()}
    assert scores[9000] > -9 > scores[9001]


def test_joined_chances_equal_those_of_one_tree(spark, monkeypatch):
    texts = ["the cat sat on the mat", "a dog sat on the log", "cats and dogs and logs"] * 9 + ["the rats sat"]
    docs = spark.createDataFrame([(i, t, i < 27) for i, t in enumerate(texts)], "doc_id long, text string, train boolean")
    every = [next(suffix_tree.contexts([t.encode() + b"\n"])) >> np.uint64(16) for t in texts]
    codes, counts = suffix_tree.runs(np.sort(np.concatenate(every[:27])))
    tree = suffix_tree.SuffixTree(np.bincount((codes & np.uint64(255)).astype(int), counts, 256))
    for depth in range(1, suffix_tree.DEPTH + 1):
        tally = suffix_tree.Tally()
        tally.add(codes & np.uint64((1 << 8 * (depth + 1)) - 1), counts)
        tree.grow(*tally.merge())
    for share in (suffix_tree.CODE_SHARE, 0.01, 2.0):
        monkeypatch.setattr(suffix_tree, "CODE_SHARE", share)
        for row in suffix_tree.score_texts(docs, "train").collect():
            assert math.isclose(row.score, np.log10(tree.chances(every[row.doc_id])).sum(), rel_tol=1e-9)
