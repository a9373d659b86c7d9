"""Whole jobs run file to file."""

import json
import os

import pytest

from playtally.plans import cli, jobs

GAMES = [
    {"game": 1, "user": "u2", "action": {"actionType": "gameStart", "actionNumber": 1}},
    {"game": 1, "user": "u2", "action": {"actionType": "Move", "actionNumber": 2, "pointsAdded": -7,
                                         "points": -7, "location": {"x": 10, "y": 2}}},
    {"game": 1, "user": "u2", "action": {"actionType": "Move", "actionNumber": 3, "pointsAdded": 0,
                                         "points": -7, "location": {"x": 2, "y": 1}}},
    {"game": 1, "user": "u2", "action": {"actionType": "gameEnd", "actionNumber": 9, "points": -7,
                                         "gameStatus": "WIN"}},
    {"game": 2, "user": "u10", "action": {"actionType": "Move", "actionNumber": 2, "pointsAdded": 3,
                                          "location": {"x": 2, "y": 1}}},
    {"game": 2, "user": "u10", "action": {"actionType": "Move", "actionNumber": 3, "pointsAdded": 3,
                                          "location": {"x": "2", "y": 1}}},
]


def _write_games(folder):
    os.makedirs(folder)
    with open(os.path.join(folder, "games.json"), "w") as fh:
        fh.write("".join(json.dumps(g, indent=3) + "\n" for g in GAMES))
        fh.write("#### junk ####\n")


def _lines(folder):
    out = []
    for name in sorted(os.listdir(folder)):
        if name.startswith("part-"):
            with open(os.path.join(folder, name)) as fh:
                out += fh.read().splitlines()
    return out


def test_cell_histogram_job_writes_sorted_lines_and_refuses_existing_output(spark, tmp):
    src, out = os.path.join(tmp, "in"), os.path.join(tmp, "out")
    _write_games(src)
    result = jobs.cell_histogram_job(spark, src, out)
    assert _lines(out) == ["(10,2)\t1", "(2,1)\t2"]
    assert (result.accepted, result.rejected) == (3, 2)
    assert "EvalPython" not in result.result._jdf.queryExecution().executedPlan().toString()
    with pytest.raises(Exception):
        jobs.cell_histogram_job(spark, src, out)
    jobs.cell_histogram_job(spark, src, out, mode="overwrite")
    assert _lines(out) == ["(10,2)\t1", "(2,1)\t2"]


def test_player_jobs_render_json_values(spark, tmp):
    src = os.path.join(tmp, "in")
    _write_games(src)
    jobs.player_summary_job(spark, src, os.path.join(tmp, "s"))
    assert _lines(os.path.join(tmp, "s")) == [
        'u10\t{"user":"u10","moves":2,"regular":2,"special":0,"score":6,"perMove":3}',
        'u2\t{"user":"u2","moves":2,"regular":2,"special":0,"score":-7,"perMove":-3}',
    ]
    jobs.player_activity_job(spark, src, os.path.join(tmp, "a"), win_label="WIN")
    assert _lines(os.path.join(tmp, "a")) == [
        'u2\t{"gamePlayed":1,"gamesWon":1,"gamesLost":0,"highestGameEndScore":-7,"largestNMoves":9}']


def _write_posts(folder, rows):
    os.makedirs(folder)
    bodies = [json.dumps(r, indent=2) + "," for r in rows]
    with open(os.path.join(folder, "posts.json"), "w") as fh:
        fh.write("[\n" + "\n".join(bodies) + "\n]\n")


def test_message_jobs(spark, tmp):
    rows = [{"messageId": i, "user": "u1", "text": "x" * 15} for i in range(130)]
    rows += [{"messageId": 200, "user": "u2", "text": "The the cat, cat!"},
             {"messageId": 201, "user": 5, "text": "bad user"},
             {"messageId": 202, "user": "u3"}]
    src = os.path.join(tmp, "in")
    _write_posts(src, rows)
    result = jobs.sender_billing_job(spark, src, os.path.join(tmp, "bills"))
    assert _lines(os.path.join(tmp, "bills")) == ["u1\t$8.64", "u2\t$0.07"]
    assert result.rejected == 1
    jobs.sender_top_words_job(spark, src, os.path.join(tmp, "top"))
    assert _lines(os.path.join(tmp, "top")) == ["u1\txxxxxxxxxxxxxxx", "u2\tcat"]
    ranked = jobs.ranked_word_count_job(spark, src, os.path.join(tmp, "c"), os.path.join(tmp, "r"))
    assert _lines(os.path.join(tmp, "c")) == ["bad\t1", "cat\t2", "the\t2", "user\t1",
                                              "xxxxxxxxxxxxxxx\t130"]
    assert _lines(os.path.join(tmp, "r")) == ["130\txxxxxxxxxxxxxxx", "2\tcat", "2\tthe", "1\tbad",
                                              "1\tuser"]
    assert [r.position for r in ranked.result.collect()] == [1, 2, 3, 4, 5]


def test_command_line(spark, tmp, capsys):
    src = os.path.join(tmp, "in")
    _write_games(src)
    assert cli.main(["cell-histogram", src, os.path.join(tmp, "out")]) == 0
    assert "accepted=3 rejected=2" in capsys.readouterr().out
    with pytest.raises(SystemExit):
        cli.main(["ranked-word-count", src, os.path.join(tmp, "x")])


def test_merged_word_ranking_job(spark, tmp):
    src = os.path.join(tmp, "counts")
    os.makedirs(src)
    with open(os.path.join(src, "part-0"), "w") as fh:
        fh.write("b\t3\nA\t5\nbad\t1x\n")
    with open(os.path.join(src, "part-1"), "w") as fh:
        fh.write("b\t4\t\nlone\n")
    result = jobs.merged_word_ranking_job(spark, src, os.path.join(tmp, "out"))
    assert _lines(os.path.join(tmp, "out")) == ["7\tb", "5\tA"]
    assert (result.accepted, result.rejected) == (3, 2)


def test_exports_refuse_existing_output(spark, tmp, data_dir):
    from playtally.sinks import export
    from playtally.sources import tables
    events = tables.game_actions(spark, f"{data_dir}/sf0.001")
    out = os.path.join(tmp, "json")
    export.export_game_log(events, out)
    assert spark.read.json(out).count() == events.count()
    with pytest.raises(Exception):
        export.export_game_log(events, out)
    export.write_flat_game_actions(events, os.path.join(tmp, "flat"))
    assert spark.read.parquet(os.path.join(tmp, "flat")).count() == events.count()


def test_command_line_ingest_and_merge(spark, tmp, capsys):
    src = os.path.join(tmp, "in")
    _write_games(src)
    landed, quarantine = os.path.join(tmp, "l"), os.path.join(tmp, "q")
    assert cli.main(["ingest-games", src, landed, quarantine]) == 0
    assert "accepted=5 rejected=2" in capsys.readouterr().out
    counts = os.path.join(tmp, "counts")
    os.makedirs(counts)
    with open(os.path.join(counts, "part-0"), "w") as fh:
        fh.write("w\t2\nv\t9\n")
    assert cli.main(["merged-word-ranking", counts, os.path.join(tmp, "ranked")]) == 0
    assert _lines(os.path.join(tmp, "ranked")) == ["9\tv", "2\tw"]
