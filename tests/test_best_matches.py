"""The best items of every user against the scores of all pairs."""

from __future__ import annotations

import numpy as np

from starmart.operators import best_matches as B


def test_best_matches_are_those_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(B, "CENTRES", 40)
    rng = np.random.default_rng(3)  # made-up vectors
    users, items = rng.normal(size=(600, 3)).astype("f4"), (rng.normal(size=(3000, 3)) * rng.random((3000, 1))).astype("f4")
    users[0] = 0
    wanted = np.where(np.arange(600) % 50, 4, 20)
    wanted[7] = 5000  # more than there are
    found: dict[int, list] = {}
    left = spark.createDataFrame([(i, u.tolist(), int(w)) for i, (u, w) in enumerate(zip(users, wanted))], "id int, features array<float>, wanted long")
    right = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(items)], "id int, features array<float>")
    for r in B.best_matches(left, right).collect():
        found.setdefault(r.user, []).append((r.score, r.item))
    scores = users.astype(float) @ items.astype(float).T
    for i, n in enumerate(wanted):
        best = sorted(found[i], reverse=True)
        assert len({item for _, item in best}) == len(best) == min(n, 3000)
        assert np.allclose([s for s, _ in best], np.sort(scores[i])[::-1][:n])
