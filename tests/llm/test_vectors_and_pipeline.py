"""Near-duplicate vectors against all pairs, and the pipeline from end to end."""

import os

import numpy as np
import pytest

from tillwise.llm.embedding_duplicates import near_duplicate_vectors
from tillwise.llm.links import classes, star_edges


def test_vectors_match_all_pairs(spark):
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((30, 16))
    vectors = np.repeat(centres, 8, axis=0) + rng.standard_normal((240, 16)) * 0.2
    rows = [(i, v.tolist(), 1) for i, v in enumerate(vectors)]
    rows += [(300, rows[0][1], 1), (301, [2 * x for x in rows[0][1]], 2)]
    odd = [(400, None, 1), (401, [], 1), (402, [0.0] * 16, 1), (403, [float("nan")] * 16, 1), (404, [None] + [1.0] * 15, 1),
           (405, [float("inf")] + [1.0] * 15, 1)]
    found = {r.vec_id: r for r in near_duplicate_vectors(
        spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")).collect()}
    ids = [r[0] for r in rows]
    unit = np.array([r[1] for r in rows])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    component = np.array(ids)
    for _ in ids:
        component = np.where(linked, component[None, :], 10**6).min(1)
    assert [found[i].n_links for i in ids] == (linked.sum(1) - 1).tolist()
    assert [found[i].component_id for i in ids] == component.tolist()
    assert all(found[i].n_links == 0 and found[i].kept for i, *_ in odd)
    assert near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<double>")).count() == 0


def test_pipeline_runs_on_stored_tables(spark, small_dir):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("no tokenizer files")
    import corpus_pipeline

    out = corpus_pipeline.run(spark, small_dir)
    assert out.columns == ["doc_id", "ids"] and 100 < out.count() < 400


def test_members_that_share_their_hubs_take_one_edge_each(spark):
    found = spark.range(100, 200).selectExpr("id AS item", "explode(sequence(0L, 39L)) AS hub").unionByName(
        spark.createDataFrame([(500, 300), (501, 300)], "item long, hub long"))
    edges = star_edges(found)
    assert edges.count() == 100 + 39 + 2
    groups = classes(edges).groupBy("component").count().collect()
    assert {tuple(g) for g in groups} == {(0, 140), (300, 3)}
