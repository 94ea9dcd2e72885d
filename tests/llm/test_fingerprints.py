import random

import numpy as np
from xxhash import xxh64_intdigest

from tessera.llm import fingerprints as f


def groups_by_hand(rows, distance):
    """The smallest id reachable over fingerprints that differ in few bits."""
    least = {i: i for i, _ in rows}
    changed = True
    while changed:
        changed = False
        for i, a in rows:
            for j, b in rows:
                if (a ^ b).bit_count() <= distance and least[j] < least[i]:
                    least[i], changed = least[j], True
    return least


def test_fingerprint_is_the_majority_of_bits():
    hashes = [xxh64_intdigest(s, 42) for s in (b"a b c", b"b c a", b"c a b", b"a b c")]
    expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert f.fingerprint("A b\tC a B\nc") == expected
    assert f.fingerprint("É x") == xxh64_intdigest("É x".encode(), 42)
    assert f.fingerprint(" \n") == f.fingerprint("") == 0
    assert f.fingerprint("x " * 20_000) == xxh64_intdigest(b"x x x", 42)


def test_groups_equal_brute_force(spark):
    rng = random.Random(11)
    values = [rng.getrandbits(64) for _ in range(60)]
    for _ in range(90):  # chains of near fingerprints
        values.append(rng.choice(values) ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 3))))
    rows = [*enumerate(values)]
    signed = [(i, int(np.uint64(v).astype(np.int64))) for i, v in rows]
    prints = spark.createDataFrame(signed, "id long, print long")
    found = {r.id: r.component_id for r in f.duplicate_groups(prints, "id", "print").collect()}
    assert found == groups_by_hand(rows, f.DISTANCE)


def test_crowded_buckets_lose_no_link(spark):
    rng = random.Random(2)
    centre = rng.getrandbits(63)
    values = sorted({centre ^ sum(1 << b for b in rng.sample(range(63), k)) for k in (0, 1, 2, 3) for _ in range(25)})
    prints = spark.createDataFrame([(v,) for v in values], "print long")
    for crowd in (1, 1000):
        links = f.near_links(prints, "print", crowd=crowd).collect()
        assert all((r.a ^ r.b).bit_count() <= f.DISTANCE for r in links)
        joined = f.connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()
        least = groups_by_hand([(v, v) for v in values], f.DISTANCE)
        assert {r.node: r.component for r in joined} == {v: m for v, m in least.items() if v != m}


def test_plan_covers_the_distance():
    rng = np.random.default_rng(1)
    for n in (100, 10**6, 10**10):
        ones = rng.uniform(0.2, 0.8, 64)
        both = np.outer(ones, ones) * n
        np.fill_diagonal(both, ones * n)
        for distance in (1, 2, 3):
            plan = f.plan_search(n, both, distance)
            assert sum(d + 1 for _, d in plan) == distance + 1
            bits = [b for group, _ in plan for b in group]
            assert len(bits) == len(set(bits))


def test_stage_keeps_one_document_of_each_group(spark):
    text = "one two three four five six seven eight nine ten eleven twelve"
    rows = [(3, text, "x"), (2, text, "y"), (2, text, "y"), (2, "quite another text under the same id", "y"),
            (None, None, None), (5, "", "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, print string")
    kept = f.keep_one_of_each(spark, docs, "")
    assert kept.columns == docs.columns
    assert {(r.doc_id, r.text) for r in kept.collect()} in (
        {(2, text), (2, rows[3][1]), (None, None)}, {(2, text), (2, rows[3][1]), (5, "")})
    assert f.keep_one_of_each(spark, docs.limit(0), "").count() == 0
