"""Hand-computed cases of the message reports: tokens, prices, bills, audiences."""

from decimal import Decimal

import pytest

from playtally.operators import audience, billing, words

from .helpers import as_dict, bag, message_log

# Made-up messages covering stop words in any case, punctuation, a newline,
# an accent, '#', empty text and emoji.
TEXTS = [
    (1, "u1", "public", "all", None, "The the THE cat, cat!"),
    (2, "u2", "public", "all", None, "I i  it, it's"),
    (3, "u3", "public", "all", None, "a the !!!"),
    (4, "u4", "public", "all", None, "end.\nNext café #Tag tag"),
    (5, "u5", "public", "all", None, ""),
    (6, "u6", "public", "all", None, "\U0001F600" * 6),
]


@pytest.fixture(scope="module")
def msgs(spark):
    return message_log(spark, TEXTS).cache()


def test_prices_use_utf16_units(msgs):
    got = {r.user_id: (r.units, r.cents) for r in billing.message_prices(msgs).collect()}
    assert got == {"u1": (21, 8), "u2": (13, 7), "u3": (9, 6), "u4": (23, 8), "u5": (0, 5),
                   "u6": (12, 7)}


@pytest.mark.parametrize("length,cents", [(0, 5), (1, 6), (10, 6), (11, 7), (100, 15), (101, 21)])
def test_price_boundaries(spark, length, cents):
    got = billing.message_prices(message_log(spark, [(1, "u", "public", "all", None, "x" * length)]))
    assert got.first().cents == cents


@pytest.mark.parametrize("count,amount", [(100, "7.00"), (101, "6.72"), (130, "8.64")])
def test_discount_and_half_even_rounding(spark, count, amount):
    rows = [(i, "u", "public", "all", None, "x" * 15) for i in range(count)]
    bill = billing.sender_bills(message_log(spark, rows)).first()
    assert (bill.n_messages, bill.amount) == (count, Decimal(amount))


def test_sender_top_words_keep_ties_and_drop_stop_words_before_lowercasing(msgs):
    got = {r.user_id: (r.words, r.n) for r in words.sender_top_words(msgs).collect()}
    assert got == {"u1": ("cat, the", 2), "u2": ("i, its", 1), "u4": ("tag", 2)}


def test_popular_words_order_and_positions(msgs):
    got = [tuple(r) for r in words.popular_words(msgs).collect()]
    assert got == [(1, 4, "the"), (2, 2, "cat"), (3, 2, "i"), (4, 2, "tag"), (5, 1, "a"),
                   (6, 1, "caf"), (7, 1, "endnext"), (8, 1, "it"), (9, 1, "its")]


def test_word_counts_sum_to_token_count(msgs):
    counts = words.word_counts(msgs)
    tokens = words.message_words(msgs).count()
    assert sum(r.n for r in counts.collect()) == tokens


def test_message_words_piece_numbers_count_empty_pieces(msgs):
    got = [(r.piece, r.word, r.is_stop) for r in
           words.message_words(msgs.where("user_id = 'u2'")).orderBy("piece").collect()]
    assert got == [(0, "i", True), (1, "i", False), (3, "it", True), (4, "its", False)]


def test_sender_vocabulary_gives_zero_for_senders_without_tokens(msgs):
    got = {r.user_id: (r.tokens, r.distinct_words) for r in words.sender_vocabulary(msgs).collect()}
    assert got["u3"] == (0, 0) and got["u5"] == (0, 0)
    assert got["u1"] == (4, 2)


def test_positions_are_consecutive_across_many_partitions(spark):
    counts = spark.range(0, 5000).selectExpr("concat('w', cast(id as string)) as word",
                                              "id % 7 as n").repartition(13)
    ranked = words.rank_words(counts).collect()
    assert [r.position for r in ranked] == list(range(1, 5001))
    keys = [(-r.n, r.word) for r in ranked]
    assert keys == sorted(keys)


def test_audience_rules(spark):
    rows = [
        (1, "a", "protected", "all", None, "x"),
        (2, "a", "private", "subscribers", None, "x"),
        (3, "a", "private", "u9", None, "x"),
        (4, "a", "public", "all", None, "x"),
        (5, "a", "Public", "all", None, "x"),
        (1, "a", "protected", "all", None, "x"),
    ]
    msgs = message_log(spark, rows)
    assert {r.message_id for r in audience.audience_violations(msgs).collect()} == {1, 2}
    mix = {(r.status, r.recipient_kind): (r.n, r.allowed) for r in audience.audience_mix(msgs).collect()}
    assert mix[("protected", "all")] == (2, False)
    assert mix[("private", "user")] == (1, True)
    assert mix[("Public", "all")] == (1, None)


def test_reply_links_precedence(spark):
    rows = [
        (10, "a", "public", "all", None, "x"),
        (11, "b", "public", "all", 10, "x"),
        (12, "c", "public", "all", 12, "x"),
        (13, "d", "public", "all", 14, "x"),
        (14, "e", "public", "all", 99, "x"),
    ]
    got = {r.message_id: (r.link, r.parent_user_id) for r in
           __import__("playtally.operators.replies", fromlist=["x"]).reply_links(message_log(spark, rows)).collect()}
    assert got == {11: ("earlier", "a"), 12: ("self", "c"), 13: ("forward", "e"), 14: ("dangling", None)}


def test_top_senders_keep_ties(spark):
    rows = [(i, f"u{i % 3}", "public", "all", None, "x") for i in range(6)]
    got = bag(billing.top_senders_by_bill(message_log(spark, rows), k=1))
    assert sum(got.values()) == 3


def test_custom_tariff(spark):
    from playtally.functions.pricing import Tariff
    rows = [(i, "u", "public", "all", None, "x" * 25) for i in range(3)]
    bill = billing.sender_bills(message_log(spark, rows), Tariff(base_cents=10, discount_threshold=2,
                                                                  discount_percent=50)).first()
    assert bill.amount == Decimal("0.20")


def test_token_array_matches_exploded_tokens(msgs):
    from pyspark.sql import functions as F

    from playtally.functions.text import STOP_WORDS, tokens
    arrays = msgs.select("user_id", F.explode(tokens(F.col("text"), STOP_WORDS)).alias("word"))
    assert bag(arrays) == bag(words.words(msgs, STOP_WORDS))
