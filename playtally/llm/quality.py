"""Quality rules with thresholds that adapt to each language and source.

Every text is measured once. A few base rules reject texts that are too short or
repeat themselves; all others are judged by ratios that depend little on length,
against what is usual for the same language and source. Usual is read off a
mergeable quantile sketch of each ratio: counts of values per logarithmic bucket,
so a quantile is known within one bucket's width, partial counts add up in any
order, and reruns agree. A text is rejected when a ratio lies beyond the upper
quartile by more than a few times the width of the middle half.

A source with few texts, or with much junk, would set itself a limit that lets the junk
pass. So the sketches are also added up per language and over all texts, and the
strictest limit holds. Ratios alone cannot tell a source that is all junk from one of
another kind, such as program code among prose; the caller names the latter, and each is
judged by its own limits alone. Word lengths are compared within a language only.

Edge cases: a null text has no words and fails the base rules; null languages and
sources are values of their own; rows that share an id are judged one by one;
an empty table gives an empty result. Extra columns are ignored by ``verdicts``
and kept by ``keep_good``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import stored
from .text import SPACE, words

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
WINDOW_WORDS = 3
#: Widest relative step between neighbouring buckets of a sketch.
BUCKET_STEP = 1.02
#: A ratio may exceed the upper quartile by this many widths of the middle half ...
FENCE = 4.0
#: ... or by this much, where a language and source hardly vary.
MARGINS = {"symbols": 0.1, "letters": 2.0, "repeated_lines": 0.4, "repeated_words": 0.4}


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` reads it."""
    return F.transform(F.array(value), use)[0]


def _repeated_words(tokens: Column) -> Column:
    """Words in windows of three words that occur twice or more in the array.

    Windows are compared by 64-bit hash: sorted by hash, repeated ones are
    neighbours, and the places that they cover are counted once."""
    def covered(placed: Column) -> Column:
        again = F.filter(placed, lambda x, i: F.coalesce(F.get(placed, i - 1)["h"] == x["h"], F.lit(False))
                         | F.coalesce(F.get(placed, i + 1)["h"] == x["h"], F.lit(False)))
        places = F.flatten(F.transform(again, lambda x: F.array(*[x["at"] + k for k in range(WINDOW_WORDS)])))
        return F.size(F.array_distinct(places))

    def repeated(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(_let(placed, covered))

    def hashed(w: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(w) - WINDOW_WORDS)
        return F.transform(starts, lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(WINDOW_WORDS)]))

    return F.when(F.size(tokens) >= WINDOW_WORDS, _let(hashed(tokens), repeated)).otherwise(0)


def measures(documents: DataFrame) -> DataFrame:
    """``doc_id, lang, source`` and the counts that the rules use, all long."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    split = documents.select("doc_id", "lang", "source", text.alias("text"), words(text).alias("words"),
                             lines.alias("lines"))
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.regexp_replace("text", SPACE + "+", "")),
        "n_symbols": F.length(F.regexp_replace("text", r"[^#*$%&|<>]+", "")),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _repeated_words(F.col("words")),
    }
    return split.select("doc_id", "lang", "source", *[c.cast("long").alias(n) for n, c in counts.items()])


def _ratios() -> dict[str, Column]:
    per = lambda a, b: F.coalesce(F.try_divide(a, b), F.lit(0.0))
    return {"symbols": per("n_symbols", "n_words"), "letters": per("word_chars", "n_words"),
            "repeated_lines": per("n_dup_lines", "n_lines"), "repeated_words": per("n_repeat_words", "n_words")}


def _spread(measured: DataFrame) -> DataFrame:
    """Number of documents, lower quartile and own limit of each ratio, per source of a
    language (``level`` 2), per language (1) and for all documents (0)."""
    value = F.explode(F.array(*[F.struct(F.lit(n).alias("ratio"), c.alias("value")) for n, c in _ratios().items()]))
    bucket = F.when(F.col("r.value") > 0, F.ceil(F.log(BUCKET_STEP, F.col("r.value"))).cast("int"))
    group = ["level", "lang", "source", "ratio"]
    sketch = (measured.select("lang", "source", value.alias("r"))
              .groupBy("lang", "source", F.col("r.ratio").alias("ratio"), bucket.alias("bucket"))
              .agg(F.count(F.lit(1)).alias("n"))
              .withColumn("level", F.explode(F.array(F.lit(0), F.lit(1), F.lit(2))))
              .groupBy("level", F.when(F.col("level") > 0, F.col("lang")).alias("lang"),
                       F.when(F.col("level") > 1, F.col("source")).alias("source"), "ratio", "bucket")
              .agg(F.sum("n").alias("n")))
    upto = F.sum("n").over(Window.partitionBy(*group).orderBy(F.asc_nulls_first("bucket"))
                           .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    total = F.sum("n").over(Window.partitionBy(*group))
    top = F.coalesce(F.pow(F.lit(BUCKET_STEP), F.col("bucket")), F.lit(0.0))
    quartile = lambda q: F.min(F.when(F.col("upto") >= q * F.col("total"), F.col("top")))
    spread = (sketch.select(*group, top.alias("top"), upto.alias("upto"), total.alias("total"))
              .groupBy(*group).agg(F.max("total").alias("total"), quartile(0.25).alias("q1"), quartile(0.75).alias("q3")))
    margin = F.element_at(F.create_map(*[F.lit(x) for item in MARGINS.items() for x in item]), F.col("ratio"))
    limit = F.col("q3") + F.greatest(FENCE * (F.col("q3") - F.col("q1")), margin)
    return spread.select(*group, "total", "q1", limit.alias("own"))


def thresholds(measured: DataFrame, other_kinds: tuple[str, ...] = ()) -> DataFrame:
    """The largest accepted value of each ratio per ``lang`` and ``source``.

    Sources in ``other_kinds`` are judged by their own limits alone."""
    spread = stored(_spread(measured), "spread")
    everywhere = spread.where("level = 0").select(F.col("ratio").alias("_ratio"), F.col("own").alias("wider"))
    languages = (spread.where("level = 1").join(F.broadcast(everywhere), F.col("ratio") == F.col("_ratio"))
                 .select(F.col("lang").alias("_lang"), F.col("ratio").alias("_ratio"),
                         F.when(F.col("ratio") == "letters", F.col("own")).otherwise(F.least("own", "wider")).alias("wider")))
    alone = F.coalesce(F.col("source").isin(*other_kinds), F.lit(False))
    limits = (spread.where("level = 2")
              .join(languages, F.col("lang").eqNullSafe(F.col("_lang")) & (F.col("ratio") == F.col("_ratio")))
              .select("lang", "source", "ratio", F.when(alone, F.col("own")).otherwise(F.least("own", "wider")).alias("limit")))
    return limits.groupBy("lang", "source").agg(
        *[F.max(F.when(F.col("ratio") == n, F.col("limit"))).alias(f"max_{n}") for n in MARGINS])


def verdicts(documents: DataFrame, other_kinds: tuple[str, ...] = ()) -> DataFrame:
    """Each document's counts, ``base_failed`` and ``kept``.

    ``other_kinds`` names sources that differ from all others on purpose, such as program code."""
    measured = stored(measures(documents), "measures")
    limits = thresholds(measured, other_kinds).withColumnsRenamed({"lang": "_lang", "source": "_source"})
    rows = measured.join(limits, F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source")))
    failed = ((F.col("n_words") < MIN_WORDS)
              | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))
    usual = F.lit(True)
    for name, ratio in _ratios().items():
        usual = usual & (ratio <= F.col(f"max_{name}"))
    return rows.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                       failed.alias("base_failed"), (~failed & usual).alias("kept"),
                       *[ratio.alias(f"{n}_ratio") for n, ratio in _ratios().items()],
                       *[f"max_{n}" for n in MARGINS])


def keep_good(documents: DataFrame, other_kinds: tuple[str, ...] = ()) -> DataFrame:
    """The documents that the rules keep. Rows that share an id stay if one of them does."""
    good = verdicts(documents, other_kinds).where("kept").select(F.col("doc_id").alias("kept")).distinct()
    return documents.select(F.struct("*").alias("row")).join(
        good, F.col("row.doc_id").eqNullSafe(F.col("kept")), "left_semi").select("row.*")
