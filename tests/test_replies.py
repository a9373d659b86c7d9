"""Reply threads and communities against brute-force answers."""

import random

from playtally.operators import replies

from .helpers import message_log


def _random_messages(seed=5, n=400):
    rng = random.Random(seed)
    rows = []
    for mid in range(n):
        parent = None
        roll = rng.random()
        if roll < 0.5 and mid:
            parent = mid - 1 if rng.random() < 0.6 else rng.randrange(mid)
        elif roll < 0.55:
            parent = mid + rng.randint(0, 3)
        elif roll < 0.6:
            parent = n + 100
        user = None if rng.random() < 0.03 else f"u{rng.randrange(40)}"
        rows.append((mid, user, "public", "all", parent, "t"))
    return rows + rows[:10]


def test_threads_follow_long_chains(spark):
    rows = _random_messages()
    got = {r.message_id: (r.root_id, r.depth) for r in replies.reply_threads(message_log(spark, rows)).collect()}
    ids = {r[0] for r in rows}
    parent = {r[0]: r[4] for r in rows}
    for mid in ids:
        node, depth = mid, 0
        while parent[node] is not None and parent[node] in ids and parent[node] < node:
            node, depth = parent[node], depth + 1
        assert got[mid] == (node, depth)


def test_communities_are_connected_components(spark):
    rows = _random_messages(seed=9)
    got = {r.user_id: (r.community, r.size) for r in replies.reply_communities(message_log(spark, rows)).collect()}
    users = {r[0]: r[1] for r in rows}
    links = {}
    for mid, user, _, _, parent, _ in rows:
        if parent is not None and parent in users and parent < mid:
            a, b = user, users[parent]
            if a and b and a != b:
                links.setdefault(a, set()).add(b)
                links.setdefault(b, set()).add(a)
    seen = {}
    for start in links:
        if start in seen:
            continue
        comp, todo = set(), [start]
        while todo:
            u = todo.pop()
            if u not in comp:
                comp.add(u)
                todo += links[u]
        for u in comp:
            seen[u] = (min(comp), len(comp))
    assert got == seen


def test_communities_join_a_long_chain_with_its_smallest_user_at_the_end(spark):
    names = [f"u{9999 - i}" for i in range(1000)]
    rows = [(i, name, "public", "all", i - 1 if i else None, "t") for i, name in enumerate(names)]
    got = {tuple(r) for r in replies.reply_communities(message_log(spark, rows)).collect()}
    assert got == {(name, "u9000", 1000) for name in names}


def test_thread_of_a_hundred_thousand_messages(spark):
    ids = spark.range(100_000)
    log = ids.selectExpr("id as message_id", "'u1' as user_id", "'public' as status",
                         "nullif(id, 0) - 1 as in_response_to")
    got = replies.reply_threads(log).selectExpr(
        "count(*)", "max(root_id)", "max(depth)", "count_if(depth = message_id)").first()
    assert tuple(got) == (100_000, 0, 99_999, 100_000)
