"""Strict landing of raw record bodies and the reasons for rejects."""

import pytest

from playtally.sources import records

GOOD = '{\n   "game": 5,\n   "user": "u{1}",\n   "action": {"actionType": "Move", "actionNumber": 2, "location": {"x": 3, "y": 4}}\n}\n'

GAME_CASES = [
    (GOOD, None),
    (GOOD.replace("\n", "\r\n"), None),
    ('{"game": 5, "extra": {"a": "}"}}', None),
    ('{"game": 5, "action": null}', None),
    ('{"game": 5, "action": {"actionType": "Move", "actionNumber": ', "unparseable"),
    ('#### log rotated ####\n', "unparseable"),
    ('{"game": 5} trailing', "unparseable"),
    ('[{"game": 5}]', "unparseable"),
    ('{"game": NaN}', "unparseable"),
    ('{"user": "u1"}', "no_game"),
    ('{"game": null, "user": "u1"}', "no_game"),
    ('{"game": "5"}', "bad_type"),
    ('{"game": 5, "action": {"location": {"x": "3", "y": 4}}}', "bad_type"),
    ('{"game": 5, "action": {"actionNumber": 2.5}}', "bad_type"),
    ('{"game": 5, "action": {"points": 2147483648}}', "bad_type"),
    ('{"game": 5, "action": "Move"}', "bad_type"),
    ('{"game": 5, "action": {"actionNumber": true}}', "bad_type"),
    ('{"game": 5.0}', "bad_type"),
]


def _records(spark, bodies):
    return spark.createDataFrame([(i, "f", b) for i, b in enumerate(bodies)], "seq long, file_name string, body string")


def test_game_reasons(spark):
    df = _records(spark, [b for b, _ in GAME_CASES] + ["  \n", ""])
    landed = {r.seq for r in records.land_game_records(df).collect()}
    rejects = {r.seq: r.reason for r in records.game_record_rejects(df).collect()}
    for i, (_, reason) in enumerate(GAME_CASES):
        if reason is None:
            assert i in landed and i not in rejects, GAME_CASES[i]
        else:
            assert rejects.get(i) == reason, GAME_CASES[i]
    assert len(landed) + len(rejects) == len(GAME_CASES)


def test_landed_values_keep_strings_as_written(spark):
    row = records.land_game_records(_records(spark, [GOOD])).first()
    assert (row.game_id, row.user_id, row.action_type, row.action_number, row.x, row.y) == (
        5, "u{1}", "Move", 2, 3, 4)


MESSAGE_CASES = [
    ('{\n  "messageId": 1,\n  "user": "u1",\n  "text": "a \\"b\\" {c}"\n},', None),
    ('{"messageId": 2, "text": "x"}', None),
    ('{"messageId": 3, "text": "caf\\u00e9", "in-response": 1},  ', None),
    ('{"messageId": "4", "text": "x"},', "bad_type"),
    ('{"messageId": 5, "user": "u"},', "no_text"),
    ('{"messageId": 6, "text": null},', "no_text"),
    ('{"messageId": 7, "text": 7},', "bad_type"),
    ('{"messageId": 8, "text": "x"},,', "unparseable"),
    ('},', "unparseable"),
    ('{"messageId": 9, "user": "u98", "status": "public", "recepient": "su', "unparseable"),
]


def test_message_reasons_and_framing(spark):
    df = _records(spark, [b for b, _ in MESSAGE_CASES] + ["[", " ]\n", ""])
    landed = {r.seq: r for r in records.land_message_records(df).collect()}
    rejects = {r.seq: r.reason for r in records.message_record_rejects(df).collect()}
    for i, (_, reason) in enumerate(MESSAGE_CASES):
        if reason is None:
            assert i in landed, MESSAGE_CASES[i]
        else:
            assert rejects.get(i) == reason, MESSAGE_CASES[i]
    assert len(landed) + len(rejects) == len(MESSAGE_CASES)
    assert landed[0].text == 'a "b" {c}'
    assert landed[2].text == "café" and landed[2].in_response_to == 1


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_every_nonblank_body_is_landed_or_rejected(spark, data_dir, folder):
    from playtally.sources import tables
    raw = tables.game_records(spark, f"{data_dir}/{folder}")
    blank = raw.where(records.is_blank(raw.body)).count()
    landed = records.land_game_records(raw).count()
    rejected = records.game_record_rejects(raw).count()
    assert landed + rejected + blank == raw.count()


def test_lone_surrogate_escape_is_stored_as_replacement_character(spark):
    # Made-up bodies: a valid escape naming half of a surrogate pair, and a full pair.
    df = _records(spark, ['{"text": "a\\ud800b"}', '{"text": "\\ud83d\\ude00"}'])
    got = {r.seq: r.text for r in records.land_message_records(df).collect()}
    assert got == {0: "a�b", 1: "\U0001F600"}
