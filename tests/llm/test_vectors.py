"""Vector operators against brute force."""

from __future__ import annotations

import numpy as np
import pytest

from taxilens.llm import vector_links, vector_search, vectors


def _table(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(60, 8))
    near = base[:20].repeat(6, 0) + rng.normal(size=(120, 8)) * 0.12
    rows = [row.tolist() for row in np.concatenate([base, near, near[:5]])]
    odd = [None, [], [0.0] * 8, [1.0, None, *[0.0] * 6], [float("nan")] * 8, [1.0, 2.0], [2.0, 4.0]]
    return [*rows, *odd], spark.createDataFrame([(i, v, 0) for i, v in enumerate([*rows, *odd])], "vec_id bigint, embedding array<double>, size int")


def test_links_and_groups(spark):
    given, table = _table(spark)
    good = {i: np.array(v) for i, v in enumerate(given) if v and None not in v and np.isfinite(v).all() and any(v)}
    links = {i: set() for i in range(len(given))}
    for i, a in good.items():
        for j, b in good.items():
            if i != j and len(a) == len(b) and a @ b / np.sqrt((a @ a) * (b @ b)) >= 0.95:
                links[i].add(j)
    group = list(range(len(given)))
    for i, others in links.items():
        for j in others:
            low, high = sorted((group[i], group[j]))
            group = [low if g == high else g for g in group]
    rows = vector_links.vector_groups(spark, table).orderBy("vec_id").collect()
    assert [tuple(r) for r in rows] == [(i, len(links[i]), g, i == g) for i, g in enumerate(group)]


def test_top_matches(spark):
    given, table = _table(spark)
    whole = {i: np.floor(256 * np.array(v)).astype(int) for i, v in enumerate(given) if v and None not in v and np.isfinite(v).all()}
    want = []
    for i in (i for i in whole if i % 10 == 0):
        scored = sorted((-int(whole[i] @ b), j) for j, b in whole.items() if j != i and len(b) == len(whole[i]))[:5]
        want += [(i, rank, j, -score) for rank, (score, j) in enumerate(scored, 1)]
    found = vector_search.nearest_vectors(spark, table, table["vec_id"] % 10 == 0)
    assert sorted(map(tuple, found.collect())) == want


def test_cells_that_all_meet_share_blocks():
    """Vectors spread evenly: each cell can link with all others, so that only larger blocks save copies."""
    pivots = np.eye(32)
    cover = [(32, cell, 1_000, 1.3) for cell in range(32)] + [(5, 0, 10, 1.0)]
    found = vector_links.meetings(cover, pivots)
    copies = [sum(other_parts for size, cell_, *_, other_parts in found if (size, cell_) == (32, cell)) for cell in range(32)]
    assert max(copies) <= 11
    blocks = {(size, cell): (block, parts) for size, cell, block, parts, *_ in found}
    assert len(blocks) == 33 and all(parts == 1 for _, parts in blocks.values())
    met = {(size, cell, other) for size, cell, _, _, other, _ in found}
    for size, cell, *_ in cover:
        assert {other for s, c, other in met if (s, c) == (size, cell)} == {block for (s, _), (block, _) in blocks.items() if s == size}


def test_cells_go_only_to_blocks_they_can_link_with():
    pivots = np.eye(32)
    narrow = vector_links.meetings([(32, cell, 1_000, 0.1) for cell in range(32)], pivots)
    assert len(narrow) == 32 and all(own == other for _, _, own, _, other, _ in narrow)
    large = vector_links.meetings([(32, 0, 20_000, 1.3), (32, 1, 100, 1.3)], pivots)
    assert large == [(32, 0, 0, 4, 0, 4), (32, 0, 0, 4, 1, 1), (32, 1, 1, 1, 0, 4), (32, 1, 1, 1, 1, 1)]
    assert vector_links.meetings([], pivots) == []


def test_null_and_repeated_keys(spark):
    """A null key links with nothing; rows of one key share the links of all of them."""
    schema = "vec_id bigint, embedding array<float>"
    rows = [(1, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [1.0, 0.1]), (None, [1.0, 0.0]), (3, [0.0, 1.0]), (4, None)]
    found = vector_links.vector_groups(spark, spark.createDataFrame(rows, schema)).collect()
    assert sorted(map(tuple, found), key=str) == [(1, 4, 1, True), (1, 4, 1, True), (2, 2, 1, False), (3, 0, 3, True), (4, 0, 4, True), (None, 0, None, True)]
    assert vector_links.vector_groups(spark, spark.createDataFrame([], schema)).collect() == []


@pytest.mark.parametrize("split", [None, 900])
def test_links_of_points_that_fill_several_leaves(split):
    """Even, clustered and equal points, enough of them for trees with branches on either side."""
    rng = np.random.default_rng(5)
    close = rng.normal(size=(40, 12)).repeat(25, 0) + rng.normal(size=(1_000, 12)) * 0.15
    points = np.concatenate([rng.normal(size=(700, 12)), close, close[:1].repeat(700, 0)])[rng.permutation(2_400)]
    points /= np.sqrt((points * points).sum(1))[:, None]
    linked = points @ points.T >= vector_links.COSINE
    np.fill_diagonal(linked, False)
    if split:
        linked[:split, :split] = linked[split:, split:] = False
    counts, roots = vector_links.count_links(points, split)
    assert (counts == linked.sum(1)).all()
    group = np.arange(len(points))
    while ((lower := np.minimum(group, np.where(linked, group, len(points)).min(1))) != group).any():
        group = lower
    assert len(set(zip(group.tolist(), roots.tolist()))) == len(set(group.tolist())) == len(set(roots.tolist()))


@pytest.mark.parametrize("element", ["float", "double", "int"])
def test_vectors_keep_their_own_width_in_cells(spark, element):
    rows = [(1, [3.0, 4.0]), (2, [0.1, 2.2]), (3, [0.0, 0.0]), (4, None), (5, [1.0, None])]
    table = spark.createDataFrame(rows, "id bigint, vector array<double>").selectExpr("id", f"CAST(vector AS array<{element}>) AS vector")
    cells = vectors.in_cells(table, np.eye(2), vector_links._unit, as_given=True)
    assert dict(cells.dtypes)["vector"] == f"array<{element}>"
    given = {r["id"]: r["vector"] for r in table.collect()}
    assert {r["id"]: r["vector"] for r in cells.collect()} == {i: given[i] for i in (1, 2)}
