"""Audiences of users who are like a store's buyers."""

import numpy as np

from storepulse.operators.audiences import in_blocks, lookalikes


def _tables(spark, n_stores=60, n_users=700, dim=8, seed=4):
    rng = np.random.default_rng(seed)
    vectors = rng.normal(size=(n_users, dim))
    vectors[300:420] = vectors[7]  # equal users tie
    vectors[500] = 0
    buyers = sorted({(int(s), f"u{u}") for s, u in zip(rng.integers(0, n_stores, 900), rng.integers(0, n_users, 900))})
    return (buyers, vectors, spark.createDataFrame(buyers, "store long, user string"),
            spark.createDataFrame([(f"u{i}", v.tolist()) for i, v in enumerate(vectors)], "user string, vector array<double>"))


def test_small_blocks_give_the_best_of_all_users(spark):
    buyers, vectors, bought, users = _tables(spark)
    n, want = 30, set()
    unit = {f"u{i}": v / np.linalg.norm(v) for i, v in enumerate(vectors) if v.any()}
    for store in {s for s, _ in buyers}:
        mine = {u for s, u in buyers if s == store}
        profile = np.mean([unit[u] for u in sorted(mine & set(unit))], axis=0)
        profile /= np.linalg.norm(profile)
        score = {u: round(float((profile * v).sum()), 6) for u, v in unit.items() if u not in mine}
        want |= {(store, i + 1, u, score[u], len(mine & set(unit))) for i, u in enumerate(sorted(score, key=lambda u: (-score[u], u))[:n])}
    for blocks in ({}, {"store_block": 7, "user_block": 50}, {"store_block": 7, "user_block": 10}):
        assert {tuple(r) for r in lookalikes(bought, users, n, dim=8, **blocks).collect()} == want


def test_no_user_is_copied_for_further_blocks_of_stores(spark, capsys):
    _, _, bought, users = _tables(spark)
    lookalikes(bought, users, 5, dim=8, store_block=2, user_block=50).explain()
    assert "Generate" not in capsys.readouterr().out
    packed, blocks = in_blocks(users, "user", 50, "block", "rows")
    held = [row.user for block in packed.collect() for row in block.rows]
    assert blocks == 14 and len(held) == len(set(held)) == 700
