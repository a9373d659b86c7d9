"""Landing raw JSON records: strict typing and reasons for rejects.

Spark's JSON reader cannot tell a quoted ``"3"`` from a JSON number 3 in a
string field, nor reject text after the object, so strict validation of a
record body is a small Arrow-batched Python helper (``_check_*``). Spark
keeps the rest: filters, joins and aggregation over its struct output.

Every checked body yields: ``parsed`` (exactly one JSON object), ``bad``
(names of known members present with the wrong JSON type) and the typed
values of the known members (null when absent, null or wrong-typed).
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import ship_package

INT32 = (-(2 ** 31), 2 ** 31 - 1)
INT64 = (-(2 ** 63), 2 ** 63 - 1)


def _reject_constant(name):
    raise ValueError(f"not JSON: {name}")


def _load_object(text):
    """The JSON object in ``text`` or None: exactly one object, nothing after it."""
    try:
        value = json.loads(text, parse_constant=_reject_constant)
    except (ValueError, RecursionError):
        return None
    return value if isinstance(value, dict) else None


def _storable(text: str) -> str:
    """``text`` with any lone UTF-16 surrogate (a valid ``\\ud800`` escape that
    names no character) replaced by U+FFFD, which also takes one UTF-16 unit,
    so the string can be stored as UTF-8."""
    try:
        text.encode("utf-8")
        return text
    except UnicodeEncodeError:
        return text.encode("utf-16", "surrogatepass").decode("utf-16", "replace")


def _typed(value, kind):
    """(value, ok) for a member value; absent or null is ok."""
    if value is None:
        return None, True
    if kind == "str":
        return (_storable(value), True) if isinstance(value, str) else (None, False)
    if kind == "obj":
        return (value, True) if isinstance(value, dict) else (None, False)
    low, high = INT32 if kind == "int" else INT64
    if type(value) is int and low <= value <= high:
        return value, True
    return None, False


# Known members of a game record: output column, path in the object, JSON type.
GAME_MEMBERS = (
    ("game_id", ("game",), "long"),
    ("user_id", ("user",), "str"),
    ("action_type", ("action", "actionType"), "str"),
    ("action_number", ("action", "actionNumber"), "int"),
    ("points_added", ("action", "pointsAdded"), "int"),
    ("points", ("action", "points"), "int"),
    ("x", ("action", "location", "x"), "int"),
    ("y", ("action", "location", "y"), "int"),
    ("special_move", ("action", "move"), "str"),
    ("game_status", ("action", "gameStatus"), "str"),
)

# The same for records that carry their log position.
NUMBERED_GAME_MEMBERS = (("seq", ("seq",), "long"), *GAME_MEMBERS)

# Known members of a message record ("recepient" and "in-response" as written).
MESSAGE_MEMBERS = (
    ("message_id", ("messageId",), "long"),
    ("user_id", ("user",), "str"),
    ("status", ("status",), "str"),
    ("recipient", ("recepient",), "str"),
    ("in_response_to", ("in-response",), "long"),
    ("text", ("text",), "str"),
)

_SPARK_TYPES = {"str": T.StringType(), "int": T.IntegerType(), "long": T.LongType()}


def _check_schema(members, presence: str) -> T.StructType:
    fields = [T.StructField("parsed", T.BooleanType()),
              T.StructField(presence, T.BooleanType()),
              T.StructField("bad", T.ArrayType(T.StringType()))]
    fields += [T.StructField(name, _SPARK_TYPES[kind]) for name, _, kind in members]
    return T.StructType(fields)


def _check_body(obj, members, required: str):
    """Typed members of a parsed object, following nested objects by path."""
    row = {"parsed": obj is not None, "bad": []}
    if obj is None:
        row[f"has_{required}"] = False
        return row
    row[f"has_{required}"] = obj.get(required) is not None
    bad = []
    containers = {(): obj}
    for name, path, kind in members:
        parent = ()
        for step in path[:-1]:
            here = parent + (step,)
            if here not in containers:
                holder = containers.get(parent)
                value, ok = _typed(None if holder is None else holder.get(step), "obj")
                if not ok:
                    bad.append(step)
                containers[here] = value
            parent = here
        holder = containers.get(parent)
        value, ok = _typed(None if holder is None else holder.get(path[-1]), kind)
        if not ok:
            bad.append(path[-1])
        row[name] = value
    row["bad"] = bad
    return row


def _checker(members, required: str, trailing_comma: bool):
    schema = _check_schema(members, f"has_{required}")
    names = [f.name for f in schema.fields]
    kinds = {name: kind for name, _, kind in members}

    @F.pandas_udf(schema)
    def check(bodies: pd.Series) -> pd.DataFrame:
        rows = []
        for body in bodies:
            text = body
            if trailing_comma and text is not None:
                text = text.rstrip()
                if text.endswith(","):
                    text = text[:-1]
            obj = _load_object(text) if text is not None else None
            rows.append(_check_body(obj, members, required))
        columns = {}
        for name in names:
            values = [row.get(name) for row in rows]
            if name == "bad":
                columns[name] = pd.Series([v or [] for v in values], dtype=object)
            elif name in kinds and kinds[name] != "str":
                columns[name] = pd.array(values, dtype="Int64" if kinds[name] == "long" else "Int32")
            elif name in kinds:
                columns[name] = pd.Series(values, dtype=object)
            else:
                columns[name] = pd.array(values, dtype="boolean")
        out = pd.DataFrame(columns)
        return out

    # Marked nondeterministic only so the optimizer keeps one evaluation per
    # body instead of copying the call into every filter and projection.
    return check.asNondeterministic()


def check_game_body(body: Column, members=GAME_MEMBERS) -> Column:
    """Struct of ``parsed, has_game, bad`` and the typed game members."""
    return _checker(members, "game", trailing_comma=False)(body)


def check_message_body(body: Column) -> Column:
    """Struct of ``parsed, has_text, bad`` and the typed message members;
    one trailing comma after the object is allowed."""
    return _checker(MESSAGE_MEMBERS, "text", trailing_comma=True)(body)


def is_blank(body: Column) -> Column:
    return F.trim(F.regexp_replace(body, r"\s", " ")) == ""


def is_framing(body: Column) -> Column:
    """``[`` or ``]`` lines that open and close a bracketed message file."""
    return F.trim(F.regexp_replace(body, r"\s", " ")).isin("[", "]")


def checked_game_records(records: DataFrame, members=GAME_MEMBERS) -> DataFrame:
    """Non-blank game bodies with their check struct in column ``r``."""
    ship_package(records.sparkSession)
    return (records.where(~is_blank(F.col("body")))
            .withColumn("r", check_game_body(F.col("body"), members)))


def checked_message_records(records: DataFrame) -> DataFrame:
    """Non-framing, non-blank message bodies with their check struct ``r``."""
    ship_package(records.sparkSession)
    return (records.where(~is_blank(F.col("body")) & ~is_framing(F.col("body")))
            .withColumn("r", check_message_body(F.col("body"))))


def _reason(required: str) -> Column:
    return (F.when(~F.col("r.parsed"), F.lit("unparseable"))
            .when(~F.col(f"r.has_{required}"), F.lit(f"no_{required}"))
            .when(F.size("r.bad") > 0, F.lit("bad_type")))


def with_game_reason(checked: DataFrame) -> DataFrame:
    """Add ``reason``: null for an accepted body, else unparseable, no_game
    or bad_type (the first that applies)."""
    return checked.withColumn("reason", _reason("game"))


def with_message_reason(checked: DataFrame) -> DataFrame:
    return checked.withColumn("reason", _reason("text"))


def _ids(records: DataFrame) -> list[str]:
    """Record identity columns present: ``seq`` (log position) and ``file_name``."""
    return [c for c in ("seq", "file_name") if c in records.columns]


def accepted_rows(checked: DataFrame, members) -> DataFrame:
    """Typed member columns of the accepted bodies of a frame carrying ``reason``."""
    return checked.where(F.col("reason").isNull()).select(
        *_ids(checked), *[F.col(f"r.{name}").alias(name) for name, _, _ in members])


def rejected_rows(checked: DataFrame, keep_body: bool = False) -> DataFrame:
    cols = [*_ids(checked), "reason"] + (["body"] if keep_body else [])
    return checked.where(F.col("reason").isNotNull()).select(*cols)


def land_game_records(records: DataFrame) -> DataFrame:
    """Accepted game bodies as a typed flat table (``seq, file_name`` kept)."""
    return accepted_rows(with_game_reason(checked_game_records(records)), GAME_MEMBERS)


def game_record_rejects(records: DataFrame) -> DataFrame:
    return rejected_rows(with_game_reason(checked_game_records(records)))


def land_message_records(records: DataFrame) -> DataFrame:
    return accepted_rows(with_message_reason(checked_message_records(records)), MESSAGE_MEMBERS)


def message_record_rejects(records: DataFrame) -> DataFrame:
    return rejected_rows(with_message_reason(checked_message_records(records)))


def record_reject_summary(game_records: DataFrame, message_records: DataFrame) -> DataFrame:
    """Quarantined records per log, file and reason, to spot a broken
    producer or a bad file: ``log, file_name, reason, records``."""
    games = game_record_rejects(game_records).withColumn("log", F.lit("game"))
    messages = message_record_rejects(message_records).withColumn("log", F.lit("message"))
    return (games.unionByName(messages).groupBy("log", "file_name", "reason")
            .agg(F.count(F.lit(1)).alias("records")))
