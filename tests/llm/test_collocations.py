"""Phrase counts and scores against a plain count of every phrase."""

import random
import re
from collections import Counter

import pytest

from playtally.llm import collocations
from tests.llm.helpers import documents, odd_documents


def plain(rows, least, top=2000, covered=80):
    counts, totals = {}, Counter()
    for lang, text in rows:
        lang = lang or "und"
        found = counts.setdefault(lang, Counter())
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for k in range(1, 5):
                found.update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, found in counts.items():
        phrases = {p: a for p, a in found.items() if len(p) > 1 and a >= least}
        rows = []
        for phrase, a in phrases.items():
            around = [b for q, b in phrases.items() if len(q) > len(phrase)
                      and phrase in [q[i:i + len(phrase)] for i in range(len(q) - len(phrase) + 1)]]
            if any(100 * b >= covered * a for b in around):
                continue
            cuts = [(2000000 * a // (found[phrase[:k]] + found[phrase[k:]]), k) for k in range(1, len(phrase))]
            score, k = min(cuts)
            rows.append((-score, -a, " ".join(phrase).encode(), found[phrase[:k]], found[phrase[k:]]))
        out += [(lang, i, p.decode(), -a, l, r, totals[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(rows)[:top], 1)]
    return sorted(out)


def made_up_texts(seed, n=300):
    """Random texts of few words, with odd characters inside words and a passage that many share."""
    pick = random.Random(seed)
    words = ["a", "b", "C", "é", "d\x00", "d", "d\x01e", "\x00", "f-g", "日本", "x", "y"]
    gaps = [" ", " ", " ", " ", "  ", "\t", ". ", ",", "\n", "\r\n", "\x0b"]
    make = lambda: "".join(pick.choice(words) + pick.choice(gaps) for _ in range(pick.randrange(40)))
    return [make() + ("x y C d " * pick.randrange(4)) for _ in range(n)]


@pytest.mark.parametrize("least, top", [(2, 2000), (30, 5)])
def test_equals_plain_counts(spark, least, top):
    texts = [None, "", *made_up_texts(least)]
    langs = ["en", None, "und", "de"]
    table = spark.createDataFrame([(i % 50, t, langs[i % 4], "extra") for i, t in enumerate(texts)],
                                  "doc_id long, text string, lang string, phrase string").repartition(5)
    got = collocations.collocations(table, least, top)
    assert sorted(map(tuple, got.collect())) == plain([(langs[i % 4], t) for i, t in enumerate(texts)], least, top)


def test_portions_and_groups_do_not_matter(spark, monkeypatch):
    table = documents(spark, made_up_texts(7))
    want = sorted(map(tuple, collocations.collocations(table, 3).collect()))
    for name, value in {"PORTION": 50, "GATHERED": 200, "COUNTED": 100, "REMEMBERED": 3, "GROUP_BYTES": 900, "TABLE_BITS": 64}.items():
        monkeypatch.setattr(collocations, name, value)
    assert want and sorted(map(tuple, collocations.collocations(table, 3).collect())) == want


def test_odd_and_empty_tables(spark):
    assert collocations.collocations(documents(spark, [])).count() == 0
    rows = odd_documents(spark)
    got = sorted(map(tuple, collocations.collocations(rows, 2).collect()))
    assert got == plain([("en", r.text) for r in rows.collect()], 2)
