"""Links between vectors against all cosines, on made-up vectors."""

import numpy as np

from mobilytics.llm.vector_links import PivotSettings, linked_embeddings, vector_links

SCHEMA = "vec_id long, embedding array<float>, node string, list string, id string"  # the last three are there to clash


def near(vector: np.ndarray, cosine: float, random: np.random.Generator) -> np.ndarray:
    """A vector at the given cosine to another of length one."""
    side = random.normal(size=vector.shape)
    side -= side @ vector * vector
    return cosine * vector + np.sqrt(1 - cosine**2) * side / np.linalg.norm(side)


def plain_links(vectors: dict[int, np.ndarray], limit: float = 0.9) -> dict[int, tuple[int, int]]:
    """Links and component of every id, from all cosines."""
    ids = sorted(vectors)
    rows = np.array([vectors[i] for i in ids], np.float32).astype(float)
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    linked = rows @ rows.T >= limit
    least = np.arange(len(ids))
    while (new := np.where(linked, least, len(ids)).min(axis=1)).tolist() != least.tolist():
        least = new
    return {i: (int(linked[k].sum()) - 1, ids[least[k]]) for k, i in enumerate(ids)}


def rows_of(spark, vectors: dict[int, np.ndarray]):
    return spark.createDataFrame([(i, [float(x) for x in v], "n", "l", "i") for i, v in vectors.items()], SCHEMA)


def test_groups_equal_all_cosines(spark):
    random = np.random.default_rng(3)
    centres = random.normal(size=(60, 24))
    centres /= np.linalg.norm(centres, axis=1, keepdims=True)
    vectors = {i: c * (i + 1) for i, c in enumerate(centres)}
    for i in range(100, 400):  # one group holds a third of all rows
        centre = centres[0] if i % 3 == 0 else centres[i % 60]
        vectors[i] = near(centre, 0.985, random)
    vectors[7_000], vectors[7_001] = vectors[0], vectors[0]
    expected = plain_links(vectors)
    for block in (2048, 50):  # whole lists, and lists in blocks
        found = vector_links(rows_of(spark, vectors).repartition(5), settings=PivotSettings(block=block)).collect()
        assert {r.vec_id: (r.n_links, r.component_id) for r in found} == expected
        assert all(r.kept == (r.vec_id == r.component_id) for r in found)


def test_recall_at_the_limit(spark):
    random = np.random.default_rng(4)
    centres = random.normal(size=(1500, 64))
    centres /= np.linalg.norm(centres, axis=1, keepdims=True)
    vectors = dict(enumerate(centres)) | {i + 10_000: near(c, 0.901, random) for i, c in enumerate(centres)}
    expected, found = plain_links(vectors), vector_links(rows_of(spark, vectors)).collect()
    assert all(r.n_links <= expected[r.vec_id][0] for r in found)
    assert sum(r.n_links for r in found) >= 0.9 * sum(n for n, _ in expected.values())


def test_odd_vectors(spark):
    up, nan, inf = [0.0, 1.0], float("nan"), float("inf")
    values = [
        (1, None), (2, []), (3, [0.0, 0.0]), (4, [None, 1.0]), (5, [nan, 1.0]), (6, [inf, 1.0]), (9, up), (8, up), (None, up),
        (10, [0.0, 3.0]), (11, [0.0, 1.0, 0.0]), (12, [0.0, 1e-38]), (13, [1.0, 0.0]), (13, [0.0, -1.0]),
    ]
    found = vector_links(spark.createDataFrame([(i, v, "n", "l", "i") for i, v in values], SCHEMA)).collect()
    rows = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in found if r.vec_id != 13}
    assert len(found) == len(values) and all(rows[i] == (0, i, True) for i in (1, 2, 3, 4, 5, 6, 11))
    assert rows[8] == (4, 8, True) and rows[9] == rows[10] == rows[12] == (4, 8, False) and rows[None] == (4, 8, False)
    assert [(r.n_links, r.component_id) for r in found if r.vec_id == 13] == [(0, 13)] * 2
    assert vector_links(spark.createDataFrame([], SCHEMA)).count() == 0


def test_embeddings_of_a_folder(spark, tmp_path):
    random = np.random.default_rng(5)
    vectors = {i: random.normal(size=8) for i in range(40)}
    vectors[50] = vectors[3] * 2
    rows_of(spark, vectors).write.parquet(f"{tmp_path}/embeddings.parquet")
    found = linked_embeddings(spark, str(tmp_path))
    assert found.columns == ["vec_id", "n_links", "component_id", "kept"]
    assert {r.vec_id: (r.n_links, r.component_id) for r in found.collect()} == plain_links(vectors)
