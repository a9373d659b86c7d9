"""Streaming versions of the running reports.

The aggregate reports (cell counts, player summaries, word counts, sender
bills) reuse the batch operators unchanged: on a streaming DataFrame the
same ``groupBy().agg()`` becomes a stateful aggregation in update mode.

Game states, open-game alerts and rule alerts keep custom per-key state
with ``applyInPandasWithState``. The log arrives in seq order and copies
of a row share its seq, so copies are adjacent: each key remembers the
last seq it applied and skips a row carrying the same seq again, which
counts copies once even when they straddle two micro-batches.

A game has few rows, and a call into Python costs more than they do. So games
with neighbouring ids share one state, a small table, and one call.
"""

from __future__ import annotations

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from ..operators import billing, cells, players, words
from ..operators.games import END, SPECIAL, START
from ..operators.sequence import RULES, points_step, rule_checks
from ..session import ship_package

#: Games whose ids are equal but for this many last bits share one state.
NEIGHBOUR_BITS = 10

GAME_STATE_OUTPUT = ("game_id long, user_id string, points long, last_action int, "
                     "specials_used long, is_open boolean, since long")
GAME_STATE_STORE = "points long, last_action int, specials long, ended boolean, last_seq long, since long"


def stream_move_histogram(events: DataFrame) -> DataFrame:
    return cells.move_histogram(events)


def stream_player_summaries(events: DataFrame) -> DataFrame:
    return players.player_summaries(events)


def stream_word_counts(messages: DataFrame) -> DataFrame:
    return words.word_counts(messages)


def stream_sender_bills(messages: DataFrame) -> DataFrame:
    """Running bills; the discount covers the whole bill from the batch in
    which a sender's count first exceeds the threshold."""
    return billing.sender_bills(messages)


def _neighbours():
    return F.shiftright("game_id", NEIGHBOUR_BITS).alias("neighbours")


def _packed(rows: pd.DataFrame) -> bytes:
    table = pa.Table.from_pandas(rows, preserve_index=False).replace_schema_metadata()
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def _unpacked(data: bytes) -> pd.DataFrame:
    return pa.ipc.open_stream(bytes(data)).read_all().to_pandas()


def _num(value):
    return None if value is None or pd.isna(value) else int(value)


def _game_state_updater(ended_retention_ms: int | None, open_expiry_ms: int | None):
    def update(key, batches, state):
        game_id, user_id = key
        if state.hasTimedOut:
            state.remove()
            return
        if state.exists:
            points, last_action, specials, ended, last_seq, since = state.get
        else:
            points, last_action, specials, ended, last_seq, since = 0, None, 0, False, None, None
        rows = pd.concat(list(batches)).sort_values("seq", kind="stable")
        for seq, kind, number, delta in zip(rows["seq"], rows["action_type"],
                                            rows["action_number"], rows["points_added"]):
            seq = int(seq)
            if seq == last_seq:
                continue
            last_seq, since = seq, seq if since is None else since
            kind = None if kind is None or (isinstance(kind, float) and pd.isna(kind)) else kind
            if kind not in (START, END):
                points += _num(delta) or 0
            number = _num(number)
            if number is not None:
                last_action = number if last_action is None else max(last_action, number)
            if kind == SPECIAL:
                specials += 1
            if kind == END:
                ended = True
        state.update((points, last_action, specials, ended, last_seq, since))
        expiry = ended_retention_ms if ended else open_expiry_ms
        if expiry:
            state.setTimeoutDuration(expiry)
        yield pd.DataFrame({"game_id": [game_id], "user_id": [user_id], "points": [points],
                            "last_action": pd.array([last_action], dtype="Int32"),
                            "specials_used": [specials], "is_open": [not ended], "since": [since]})
    return update


#: How the states of a game add up. A single row of the log is a state too.
STATE_SUMS = {"points": "sum", "last_action": "max", "specials_used": "sum", "ended": "max",
              "since": "min", "last_seq": "max", "touched": "max"}


def _neighbour_states_updater(key, batches, state):
    """Add new rows to the states of neighbouring games and return the states they touch."""
    rows = pd.concat(list(batches), ignore_index=True).drop(columns="neighbours").assign(touched=True)
    known = _unpacked(state.get[0]).assign(touched=False) if state.exists else rows.iloc[:0]
    copies = rows["last_seq"].duplicated() | rows["last_seq"].isin(known["last_seq"])
    rows.loc[copies, ["points", "specials_used"]] = 0
    rows = pd.concat([known, rows], ignore_index=True) if len(known) else rows
    states = rows.groupby(["game_id", "user_id"], dropna=False, sort=False, as_index=False).agg(STATE_SUMS)
    state.update((_packed(states.drop(columns="touched")),))
    yield states[states["touched"]].assign(is_open=~states["ended"])[[
        "game_id", "user_id", "points", "last_action", "specials_used", "is_open", "since"]]


def stream_game_states(events: DataFrame, ended_retention_ms: int | None = None,
                       open_expiry_ms: int | None = None) -> DataFrame:
    """Changed game states per micro-batch (update mode).

    A game's state is five numbers. After its end only what late rows need
    is kept (points, last number, specials, the ended flag and the last
    seq); ``ended_retention_ms`` frees it after that much processing time
    without new rows, and ``open_expiry_ms`` expires abandoned open games. A late
    row after that starts a new state, which counts from zero; ``since`` is the seq
    of the first row that a state counts, and ``joined_game_states`` adds up the
    states of a game. Both default to keeping state. Expiry needs
    a continuous (processing-time) trigger: with a timeout configured Spark
    keeps running empty batches to check it, so an ``availableNow`` run
    would not finish. It also needs a timer, and so a state and a call, for each
    game; without expiry, neighbouring games share them.
    """
    ship_package(events.sparkSession)
    rows = events.where(F.col("game_id").isNotNull() & F.col("has_action"))
    if ended_retention_ms or open_expiry_ms:
        return rows.select("game_id", "user_id", "seq", "action_type", "action_number", "points_added").groupBy(
            "game_id", "user_id").applyInPandasWithState(
                _game_state_updater(ended_retention_ms, open_expiry_ms), GAME_STATE_OUTPUT,
                GAME_STATE_STORE, "update", GroupStateTimeout.ProcessingTimeTimeout)
    is_a = lambda kind: F.coalesce(F.col("action_type") == kind, F.lit(False))
    singles = rows.select(
        _neighbours(), "game_id", "user_id", points_step().alias("points"), F.col("action_number").alias("last_action"),
        is_a(SPECIAL).cast("long").alias("specials_used"), is_a(END).alias("ended"),
        F.col("seq").alias("since"), F.col("seq").alias("last_seq"))
    return singles.groupBy("neighbours").applyInPandasWithState(
        _neighbour_states_updater, GAME_STATE_OUTPUT, "states binary", "update", GroupStateTimeout.NoTimeout)


def joined_game_states(states: DataFrame) -> DataFrame:
    """One row per game and player from the last emitted row of each of its states."""
    return states.groupBy("game_id", "user_id").agg(
        F.sum("points").alias("points"), F.max("last_action").alias("last_action"),
        F.sum("specials_used").alias("specials_used"), F.bool_and("is_open").alias("is_open"))


OVERLAP_OUTPUT = "seq long, user_id string, game_id long, open_games long"


def _overlap_updater(key, batches, state):
    (user_id,) = key
    open_games, last_seq = state.get if state.exists else (0, None)
    rows = pd.concat(list(batches)).sort_values("seq", kind="stable")
    alerts = []
    for seq, game_id, kind in zip(rows["seq"], rows["game_id"], rows["action_type"]):
        seq = int(seq)
        if seq == last_seq:
            continue
        last_seq = seq
        open_games += 1 if kind == START else -1
        if kind == START and open_games > 1:
            alerts.append((seq, user_id, int(game_id), open_games))
    state.update((open_games, last_seq))
    if alerts:
        yield pd.DataFrame(alerts, columns=["seq", "user_id", "game_id", "open_games"])


def stream_overlapping_games(events: DataFrame) -> DataFrame:
    """Alerts for starts by players who already have an open game; each start
    is judged by the log before it, so alerts are final (append mode)."""
    ship_package(events.sparkSession)
    rows = events.where(F.col("game_id").isNotNull() & F.col("user_id").isNotNull()
                        & F.col("has_action") & F.col("action_type").isin(START, END)).select(
        "user_id", "seq", "game_id", "action_type")
    return rows.groupBy("user_id").applyInPandasWithState(
        _overlap_updater, OVERLAP_OUTPUT, "open_games long, last_seq long", "append",
        GroupStateTimeout.NoTimeout)


ALERT_OUTPUT = "seq long, rule string, game_id long, action_number int, active boolean"
#: One bit for each rule.
RULE_BITS = {rule: 1 << i for i, rule in enumerate(RULES)}


def _rule_updater(key, batches, state):
    """Judge the rows of neighbouring games anew and return those whose broken rules changed.

    Rules about a row alone are judged already (``broken_alone``)."""
    rows = pd.concat(list(batches), ignore_index=True).drop(columns="neighbours").assign(reported=0)
    if state.exists:
        rows = pd.concat([_unpacked(state.get[0]), rows], ignore_index=True)
    rows = rows.drop_duplicates("seq").sort_values(["game_id", "action_number", "seq"], ignore_index=True)
    running = rows.groupby("game_id")["step"].cumsum()
    mismatch = rows["points"].notna() & (rows["points"] != running)
    repeated = rows["special_move"].notna() & rows.duplicated(["game_id", "special_move"])
    broken = (rows["broken_alone"] + mismatch * RULE_BITS["points_mismatch"] + repeated * RULE_BITS["repeated_special"])
    changed = rows["reported"] ^ broken
    state.update((_packed(rows.assign(reported=broken)),))
    yield rows.assign(broken=broken, changed=changed).loc[
        changed != 0, ["seq", "game_id", "action_number", "broken", "changed"]]


def stream_rule_violations(events: DataFrame) -> DataFrame:
    """Added (``active``) and withdrawn alerts per micro-batch. Each game keeps what the
    rules need of its rows, so that a late row can confirm or refute earlier verdicts."""
    ship_package(events.sparkSession)
    kind = F.col("action_type")
    rows = rule_checks(events.where(F.col("game_id").isNotNull() & F.col("has_action") & F.col("action_number").isNotNull())
                       .withColumns({"running_points": F.lit(None).cast("long"), "repeated_special": F.lit(False)}))
    alone = F.aggregate(F.transform("rules", lambda rule: F.element_at(
        F.create_map(*[F.lit(x) for pair in RULE_BITS.items() for x in pair]), rule)), F.lit(0), lambda a, b: a + b)
    judged = rows.select(
        _neighbours(), "game_id", "seq", "action_number", points_step().alias("step"),
        F.when(F.coalesce(kind != START, F.lit(True)), F.col("points")).alias("points"),
        F.when(kind == SPECIAL, F.col("special_move")).alias("special_move"), alone.cast("long").alias("broken_alone"))
    changes = judged.groupBy("neighbours").applyInPandasWithState(
        _rule_updater, "seq long, game_id long, action_number int, broken long, changed long", "rows binary", "append",
        GroupStateTimeout.NoTimeout)
    alerts = F.array_compact(F.array(*[
        F.when(F.col("changed").bitwiseAND(bit) != 0, F.struct(
            F.lit(rule).alias("rule"), (F.col("broken").bitwiseAND(bit) != 0).alias("active")))
        for rule, bit in RULE_BITS.items()]))
    return changes.withColumn("alert", F.explode(alerts)).select(
        "seq", "alert.rule", "game_id", "action_number", "alert.active")


def land_records_batch(landed_path: str, quarantine_path: str):
    """``foreachBatch`` function landing a batch of raw game records: accepted
    rows and rejected bodies, each with its reason, go to per-batch folders, so a
    replayed batch overwrites its own output and every body lands exactly once.
    The batch is checked once for both."""
    from ..sources.records import GAME_MEMBERS, accepted_rows, checked_game_records, rejected_rows, with_game_reason

    def land(batch: DataFrame, batch_id: int) -> None:
        checked = with_game_reason(checked_game_records(batch)).persist()
        accepted_rows(checked, GAME_MEMBERS).write.mode("overwrite").parquet(f"{landed_path}/batch_id={batch_id}")
        rejected_rows(checked, keep_body=True).write.mode("overwrite").parquet(
            f"{quarantine_path}/batch_id={batch_id}")
        checked.unpersist()
    return land


def stream_ingest_game_records(records: DataFrame, landed_path: str, quarantine_path: str,
                               checkpoint: str, available_now: bool = True):
    """Land arriving record files continuously; returns the streaming query."""
    ship_package(records.sparkSession)
    writer = (records.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(land_records_batch(landed_path, quarantine_path)))
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query
