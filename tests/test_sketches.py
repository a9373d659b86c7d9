"""Approximate reports stay within their stated error over the whole tables."""

from pyspark.sql import functions as F

from playtally.operators import games, words
from playtally.sources import tables


def test_game_length_quantiles_within_rank_window(spark, data_dir):
    events = tables.game_actions(spark, f"{data_dir}/sf0.01")
    got = {r.p: r.value for r in games.approx_game_length_quantiles(events).collect()}
    ends = sorted(r.action_number for r in events.where(
        F.col("game_id").isNotNull() & (F.col("action_type") == "gameEnd")
        & F.col("action_number").isNotNull()).dropDuplicates(["seq"]).collect())
    n = len(ends)
    for p, value in got.items():
        ranks = [i + 1 for i, v in enumerate(ends) if v == value]
        assert any((p - 0.01) * n <= r <= (p + 0.01) * n for r in ranks)


def test_top_words_bounds(spark, data_dir):
    msgs = tables.messages(spark, f"{data_dir}/sf0.01")
    counts = {r.word: r.n for r in words.word_counts(msgs).collect()}
    total = sum(counts.values())
    got = {r.word: r.n_estimate for r in words.approx_top_words(msgs).collect()}
    assert all(w in got for w, n in counts.items() if n > 0.001 * total)
    assert all(counts[w] >= 0.0005 * total for w in got)
    assert all(abs(got[w] - counts[w]) <= 0.01 * counts[w] for w in got)
