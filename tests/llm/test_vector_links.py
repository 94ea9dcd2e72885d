import numpy as np

from tessera.llm import vector_links


def test_links_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_links, "BLOCK", 16)
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(40, 24))
    vectors = np.concatenate([centres[rng.integers(0, 40, 150)] + rng.normal(0, 0.2, (150, 24)),
                              centres[0] + rng.normal(0, 0.05, (90, 24))]).astype(np.float32)
    labels = rng.integers(0, 2, len(vectors)).tolist()
    rows = [(i, v.tolist(), label) for i, (v, label) in enumerate(zip(vectors, labels))]
    rows += [(300, rows[0][1], labels[0]), (301, None, 1), (302, [0.0] * 24, 1), (303, [float("nan")] * 24, 1),
             (304, rows[0][1], None), (305, [1.0], 1), (306, [None] + [1.0] * 23, 1)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    found = {r.vec_id: r for r in vector_links.linked_vectors(df).collect()}
    assert len(found) == len(rows)
    good = rows[:len(vectors) + 1]
    matrix = vector_links.unit(np.array([v for _, v, _ in good], float))
    near = (matrix @ matrix.T >= vector_links.COSINE) & np.equal.outer([r[2] for r in good], [r[2] for r in good])
    np.fill_diagonal(near, False)
    links = np.array([found[r[0]].n_links for r in good])
    assert (links <= near.sum(axis=1)).all() and links.sum() >= 0.97 * near.sum()
    for i in range(301, 307):
        assert (found[i].n_links, found[i].component_id, found[i].kept) == (0, i, True)
    assert all(r.kept == (r.vec_id == r.component_id) and r.component_id <= r.vec_id for r in found.values())
    assert vector_links.linked_vectors(df.limit(0)).count() == 0

    # Components of the links that were found are those of all links, since copies are well connected.
    component = np.array([r[0] for r in good])
    while (least := np.where(near | np.eye(len(good), dtype=bool), component, 10**6).min(axis=1)).tolist() != component.tolist():
        component = least
    assert np.mean([found[r[0]].component_id == c for r, c in zip(good, component)]) >= 0.97


def test_every_length_is_searched(spark):
    rng = np.random.default_rng(2)
    rows = []
    for length in (1, 2, 3, 16):
        for i in range(20):
            v = rng.normal(size=length)
            rows += [(len(rows), v.tolist(), 1, "x"), (len(rows) + 1, (2 * v).tolist(), 1, "x")]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, component_id string")
    found = {r.vec_id: r for r in vector_links.linked_vectors(df).collect()}
    for i, v, _, _ in rows:
        same = [np.array(w) for _, w, _, _ in rows if len(w) == len(v)]
        near = sum(w @ v / np.linalg.norm(w) / np.linalg.norm(v) >= vector_links.COSINE for w in same) - 1
        assert 1 <= found[i].n_links <= near and (len(v) > 3 or found[i].n_links >= 0.8 * near), (i, len(v))
