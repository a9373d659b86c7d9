"""Influence, profiles, word pairs, the search index and the cleaned log on small inputs."""

import numpy as np
import pytest

from playtally.operators import billing
from playtally.operators.capacity import concurrent_games
from playtally.operators.influence import counted_replies, user_influence
from playtally.operators.search import find_messages, write_index
from playtally.plans import jobs
from playtally.plans.jobs import clean_game_log_job
from playtally.sources import tables
from tests.helpers import game_log, message_log


def solved(links, damping):
    """Influence by solving the linear equations directly."""
    names = sorted({n for s, r, _ in links for n in (s, r)})
    place = {n: i for i, n in enumerate(names)}
    passed = np.zeros((len(names), len(names)))
    for sender, receiver, n in links:
        passed[place[receiver], place[sender]] += n
    made = passed.sum(0)
    passed[:, made > 0] /= made[made > 0]
    passed[:, made == 0] = 1 / len(names)
    right = np.full(len(names), (1 - damping) / len(names))
    return dict(zip(names, np.linalg.solve(np.eye(len(names)) - damping * passed, right)))


@pytest.mark.parametrize("damping", [0.85, 0.5])
def test_influence_solves_its_equations(spark, data_dir, damping):
    for messages in (tables.messages(spark, f"{data_dir}/odd"),
                     message_log(spark, [(1, "a", "public", "all", None, ""), (2, "b", "public", "all", 1, ""),
                                         (2, "b", "public", "all", 1, ""), (3, "a", "public", "all", 2, ""),
                                         (4, "c", "public", "all", 1, ""), (5, "c", "public", "all", 4, ""),
                                         (6, None, "public", "all", 1, ""), (7, "d", "public", "all", 9, "")])):
        want = solved([tuple(r) for r in counted_replies(messages).collect()], damping)
        got = {r.user_id: r.influence for r in user_influence(messages, damping).collect()}
        assert got == pytest.approx(want, rel=1e-6) and sum(got.values()) == pytest.approx(1)


def test_no_replies_give_no_influence(spark):
    assert user_influence(message_log(spark, [(1, "a", "public", "all", None, "x")])).count() == 0


def test_search_finds_messages_with_all_words(spark, tmp):
    messages = message_log(spark, [(i, "u", "public", "all", None, t) for i, t in enumerate(
        ["red fish", "Blue fish fish", "red, blue", None, "", "RED blue fish"])])
    write_index(messages, f"{tmp}/index", block=2)
    find = lambda *words: sorted(r.message_id for r in find_messages(spark, f"{tmp}/index", list(words)).collect())
    assert find("fish") == [0, 1, 5] and find("red", "Fish") == [0, 5] and find("red", "green") == []


def test_clean_log_keeps_unrepairable_rows_apart(spark, tmp):
    log = game_log(spark, [
        '{"game": 1, "user": " U1\\t", "action": {"actionType": "gamestart", "actionNumber": 1}}',
        '{"game": 1, "user": null, "action": {"actionType": "Undo", "actionNumber": 2, "pointsAdded": 50, "points": 45}}',
        '{"game": 1, "user": "u1", "action": {"actionType": "gameEnd ", "actionNumber": 3}}',
        '{"game": null, "user": "u1", "action": {"actionType": "Move", "actionNumber": 3}}',
        '{"game": 2, "user": "u1", "action": {"actionType": null, "actionNumber": 3}}', '{"game": 3, "user": "u2"}'])
    job = clean_game_log_job(log, f"{tmp}/clean", f"{tmp}/apart")
    assert (job.accepted, job.rejected) == (3, 3)
    assert sorted((r.seq, r.user_id, r.action_type, r.points_added, r.points, r.game_status) for r in job.result.collect()) == [
        (0, "u1", "gameStart", None, 0, None), (1, "u1", "specialMove", 45, 45, None), (2, "u1", "gameEnd", None, 45, "WIN")]
    assert {r.seq for r in spark.read.parquet(f"{tmp}/apart").collect()} == {3, 4, 5}


def test_games_stay_open_across_stretches(spark):
    log = game_log(spark, ['{"game": 1, "seq": 1, "action": {"actionType": "gameStart"}}',
                           '{"game": 2, "seq": 4, "action": {"actionType": "gameStart"}}',
                           '{"game": 1, "seq": 10, "action": {"actionType": "gameEnd"}}',
                           '{"game": 1, "seq": 25, "action": {"actionType": "Move"}}'])
    got = sorted(tuple(r) for r in concurrent_games(log, stretch=10, limit=1).collect())
    assert got == [(0, 2, 0, 2, 2, True), (1, 0, 1, 1, 1, False), (2, 0, 0, 1, 1, False)]


def test_invoices_credit_the_discount_and_never_charge_twice(spark, tmp_path):
    path = str(tmp_path / "invoices")
    rows = [(i, "a", "public", "all", None, "x") for i in range(120)] + [(119, "b", "public", "all", None, "x" * 101)]
    first = jobs.invoice_senders_job(message_log(spark, rows[:60]), path, period_size=50, until=1)
    assert [(r.user_id, r.period, r.total_messages, str(r.amount)) for r in first.collect()] == [("a", 0, 50, "3.00")]
    for _ in range(2):
        again = jobs.invoice_senders_job(message_log(spark, rows), path, period_size=50)
        assert sorted((r.user_id, r.period, r.total_messages, str(r.amount)) for r in again.collect()) == [
            ("a", 0, 50, "3.00"), ("a", 1, 100, "3.00"), ("a", 2, 120, "0.84"), ("b", 2, 1, "0.21")]
    whole = billing.sender_invoices(message_log(spark, rows), period_size=20)
    assert {r.period: str(r.amount) for r in whole.where("user_id = 'a'").collect()} == {
        0: "1.20", 1: "1.20", 2: "1.20", 3: "1.20", 4: "1.20", 5: "0.84"}


def test_links_stay_distributed_while_influence_is_passed_on(spark, capsys):
    from playtally.operators import influence

    state = spark.createDataFrame([("a", 1.0, 1.0), ("b", 1.0, 1.0)], "user_id string, moving double, total double")
    links = spark.createDataFrame([("a", "b", 0.5, 0.0), ("a", "a", 0.0, 1.0), ("b", "b", 0.0, 1.0)],
                                  "sender string, receiver string, share double, keep double")
    after = influence.passed_on(state, links.coalesce(1))
    assert sorted(map(tuple, after.collect())) == [("a", 0.0, 1.0), ("b", 0.5, 1.5)]
    influence.passed_on(spark.range(2).selectExpr("string(id) user_id", "1D moving", "1D total"),
                        spark.range(2).selectExpr("string(id) sender", "'0' receiver", "1D share", "0D keep")).explain()
    assert "Broadcast" not in capsys.readouterr().out
