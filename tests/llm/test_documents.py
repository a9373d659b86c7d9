"""Operators on documents against brute force, exact round trips and held-out labels."""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest

from playtally.llm import bpe, licenses, mixing, quality, repeats, simhash, token_counts, toxicity

from .helpers import ODD_TEXTS, documents, needs_tokenizers, odd_documents


def _prose(rng, n, words=400):
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 7))) for _ in range(n)) if n else ""


def _shared_texts(seed=3, n=60):
    rng = random.Random(seed)
    passages = [_prose(rng, 14) for _ in range(4)]
    texts = []
    for i in range(n):
        text = _prose(rng, rng.randint(0, 60))
        if rng.random() < 0.6:
            text += " " + rng.choice(passages) + _prose(rng, 5)
        if texts and rng.random() < 0.2:
            text = rng.choice(texts)
        texts.append(text)
    return texts + ["ab " * 400, "ab " * 300 + "x", "é" * 70, "zé" + "é" * 70]


def _expected_cut(texts):
    seen, out = set(), []
    for text in texts:
        data = (text or "").encode()
        own = [data[i:i + 50] for i in range(len(data) - 49)]
        gone = np.zeros(len(data), bool)
        for i, part in enumerate(own):
            if part in seen:
                gone[i:i + 50] = True
        seen.update(own)
        runs = int((np.diff(np.concatenate(([0], gone.astype(int), [0]))) == 1).sum())
        out.append((len(data), int(gone.sum()), runs, bytes(np.frombuffer(data, np.uint8)[~gone])))
    return out


def test_repeated_passages_are_cut_as_by_brute_force(spark):
    texts = _shared_texts()
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept))
           for r in repeats.without_repeats(documents(spark, texts)).collect()}
    assert [got[i] for i in range(len(texts))] == _expected_cut(texts)


def test_cut_documents_keep_their_columns_and_whole_characters(spark):
    docs = documents(spark, ["x" + "é" * 60, "é" * 60 + "end", None])
    rows = {r.doc_id: r for r in repeats.drop_repeats(docs).collect()}
    assert rows[0].text == "x" + "é" * 60 and rows[1].text == "end" and rows[1].n_chars == 3
    assert rows[2].text is None and repeats.drop_repeats(docs).columns == docs.columns


def test_merged_spans_match_a_set_of_bytes():
    rng = np.random.default_rng(1)
    owner, start = rng.integers(0, 5, 80), rng.integers(0, 200, 80)
    stop = start + rng.integers(1, 9, 80)
    want = {(o, b) for o, s, e in zip(owner, start, stop) for b in range(s, e)}
    spans = repeats.merged(owner, start, stop)
    assert {(r.doc_id, b) for r in spans.itertuples() for b in range(r.start, r.stop)} == want
    assert (spans["stop"] - spans["start"]).sum() == len(want)


def test_previous_factors_match_a_search_for_every_string():
    rng = np.random.default_rng(5)
    for _ in range(40):
        pieces = [bytes(rng.integers(97, 99, rng.integers(12, 60)).astype(np.uint8)) for _ in range(12)]
        owners = rng.integers(-3, 5, len(pieces))
        got = repeats.previous_factors(np.frombuffer(b"".join(pieces), np.uint8), np.array([len(p) for p in pieces]), owners, 12)
        expected = [12 if len(piece) - at >= 12 and any(o < owner and piece[at:at + 12] in other for o, other in zip(owners, pieces))
                    else 0 for owner, piece in zip(owners, pieces) for at in range(len(piece))]
        assert got.tolist() == expected


def test_common_short_phrases_bring_no_text_together(spark):
    rng = random.Random(3)
    phrases = ["".join(rng.choices("abcdefgh", k=20)) for _ in range(8)]
    texts = ["".join(p + "".join(rng.choices("ijklmnop", k=60)) for p in phrases) for _ in range(6)]
    repeats.ship_package(spark)
    assert repeats._shared_keys(documents(spark, texts), 50, 1).count() == 0
    assert repeats._shared_keys(documents(spark, [*texts, texts[0]]), 50, 1).count() > 0


def test_recurring_starts_lose_no_repeated_string():
    data = np.random.default_rng(4).integers(97, 100, 3000).astype(np.uint8)
    starts = np.arange(0, len(data) - 11)
    strings = [data[at:at + 12].tobytes() for at in starts]
    repeated = {at for at, text in enumerate(strings) if strings.count(text) > 1}
    assert repeated and repeated <= set(repeats.recurring(data, starts, 12).tolist())


def test_similar_documents_match_all_pairs(spark):
    rng = random.Random(8)
    texts = [_prose(rng, rng.randint(0, 80)) for _ in range(80)]
    for _ in range(80):
        words = rng.choice(texts).split(" ")
        words[rng.randrange(len(words))] = "changed"
        texts.append(" ".join(words))
    got = {r.doc_id: r for r in simhash.near_duplicates(documents(spark, texts)).collect()}
    prints = [simhash.fingerprint(t) for t in texts]
    label = list(range(len(texts)))
    for _ in texts:
        label = [min(label[j] for j in range(len(texts)) if (prints[i] ^ prints[j]).bit_count() <= 3)
                 for i in range(len(texts))]
    assert [got[i].component_id for i in range(len(texts))] == label
    assert [got[i].fingerprint for i in range(len(texts))] == [f"{p:016x}" for p in prints]


def test_tiles_connect_a_dense_group_with_few_links():
    rng = np.random.default_rng(5)
    base = rng.integers(0, 1 << 63, 1, np.uint64)[0]
    near = np.unique(base ^ (np.uint64(1) << rng.integers(0, 64, 500).astype(np.uint64)))
    a, b = simhash.tile_links(near, near, 3)
    assert len(a) < 2 * len(near)
    assert len(set(simhash.forest(a, b, 2 * len(near)).tolist())) == 1


def test_quality_counts_match_plain_python(spark):
    texts = [*ODD_TEXTS, "a b c a b c x\na b\na b\n\n# $% <b>", *_shared_texts()]
    got = {r.doc_id: r for r in quality.verdicts(documents(spark, texts)).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        triples = Counter(zip(words, words[1:], words[2:]))
        again = {j + k for j, t in enumerate(zip(words, words[1:], words[2:])) if triples[t] > 1 for k in range(3)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        row = got[i]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(again))
        assert row.base_failed == (len(words) < 50 or 2 * len(again) > len(words))


def test_quality_rejects_what_is_unusual_for_its_source(spark):
    rng = random.Random(2)
    texts = [_prose(rng, 80) for _ in range(40)] + [_prose(rng, 80).replace(" ", "### ")]
    kept = {r.doc_id: r.kept for r in quality.verdicts(documents(spark, texts, sources=["s"] * 41)).collect()}
    assert kept == {i: i < 40 for i in range(41)}


def test_small_and_junk_heavy_sources_cannot_set_their_own_limits(spark):
    """Made up: a clean source, one with two fifths of junk, some of junk alone, and
    a source of texts that all have many symbols, which is named as of another kind."""
    rng = random.Random(5)
    junk = lambda: _prose(rng, 80).replace(" ", "### ")
    code = lambda: _prose(rng, 80).replace(" ", " | ")
    rows = [("clean", _prose(rng, 80), True) for _ in range(1000)]
    rows += [("mixed", _prose(rng, 80), True) for _ in range(36)] + [("mixed", junk(), False) for _ in range(24)]
    rows += [(f"junk {n}", junk(), False) for n in (1, 49, 50, 60) for _ in range(n)]
    rows += [("code", code(), True) for _ in range(60)]
    sources, texts, expected = zip(*rows)
    table = documents(spark, texts, sources=sources)
    kept = {r.doc_id: r.kept for r in quality.verdicts(table, other_kinds=("code",)).collect()}
    assert kept == dict(enumerate(expected))
    assert not any(r.kept for r in quality.verdicts(table).collect() if sources[r.doc_id] == "code")


def test_mix_meets_the_targets(spark):
    rng = random.Random(4)
    texts = [_prose(rng, rng.randint(0, 200)) for _ in range(300)]
    sources = [rng.choice(["a", "a", "a", "b", "c", None]) for _ in texts]
    rows = mixing.schedule(documents(spark, texts, sources=sources)).collect()
    total = sum(r.size for r in rows)
    taken, target, size = Counter(), {}, {}
    for r in rows:
        assert 0 <= r.taken <= 2 * r.size
        taken[r.source] += r.taken
        target[r.source], size[r.source] = r.target, r.source_size
    assert sum(target.values()) == pytest.approx(1.5 * total)
    assert all(abs(taken[s] - target[s]) <= 1 and target[s] <= 2 * size[s] for s in target)
    shared = {s: target[s] / w for s, w in zip(["a", "b", "c", None], [5, 2, 1, 5]) if target[s] < 2 * size[s] - 1e-6}
    assert max(shared.values()) == pytest.approx(min(shared.values()))
    assert [r.doc_id for r in rows] == [r.doc_id for r in mixing.schedule(documents(spark, texts, sources=sources)).collect()]


def test_mix_equals_a_queue_of_single_words(spark):
    """Every word is queued with its own virtual time, and the first ones up to the budget are played."""
    rng = random.Random(6)
    texts = [_prose(rng, rng.choice([0, 3, 40, 900])) for _ in range(120)]
    rows = mixing.schedule(documents(spark, texts, sources=[rng.choice("aaabc") for _ in texts])).collect()
    queues, words = {}, []
    for r in rows:
        queues.setdefault(r.source, []).append(r)
    for queue in queues.values():
        played = [r.doc_id for r in queue * 2 for _ in range(r.size)]
        words += [((i + 0.5) / queue[0].target, doc_id) for i, doc_id in enumerate(played)]
    budget = round(1.5 * sum(r.size for r in rows))
    taken = Counter(doc_id for _, doc_id in sorted(words)[:budget])
    assert sum(abs(r.taken - taken[r.doc_id]) for r in rows) <= 2 * len(queues)


@needs_tokenizers
def test_encoding_equals_the_library(spark):
    codec = None
    texts = [*ODD_TEXTS, "it's  'S\n\n x", *_shared_texts(), *[f"{chr(c)} a{chr(c)}b{chr(c) * 2} {chr(c)}'s" for c in range(0x250)]]
    got = {r.doc_id: r for r in bpe.encode(documents(spark, texts)).collect()}
    import os
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")) as file:
        codec = bpe.Tokenizer.from_str(file.read())
    for i, text in enumerate(texts):
        ids = codec.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(got[i].ids, "<u4").tolist() == ids
        assert bytes(got[i].decoded).decode() == codec.decode(ids, skip_special_tokens=False)


def test_segments_put_the_text_together_again():
    data = (_prose(random.Random(1), 3000) + "日本語" * 300).encode()
    parts = bpe.segments(data)
    assert b"".join(parts) == data and len(parts) > 5


@needs_tokenizers
def test_token_counts_equal_the_library(spark):
    import os
    texts = [*ODD_TEXTS, "a  b ", " lead", "x " * 5000, *_shared_texts()]
    got = {r.doc_id: r for r in token_counts.token_counts(documents(spark, texts)).collect()}
    model = token_counts.sentencepiece.SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    for i, text in enumerate(texts):
        n = len(model.encode(text or ""))
        assert (got[i].n_tokens, got[i].n_bytes, got[i].over_limit) == (n, len((text or "").encode()), n > 4096)


def test_toxic_words_are_learned_and_located(spark):
    """Invented insults stand for toxic language."""
    rng = random.Random(6)
    texts, marks = [], []
    for i in range(400):
        words = _prose(rng, 60).split(" ")
        if i % 4 == 0:
            words[rng.randrange(60)] = rng.choice(["zonkhead", "zonkface"])
        texts.append(" ".join(words))
        marks.append((i, int(i % 4 == 0)))
    docs, labels = documents(spark, texts), spark.createDataFrame(marks, "doc_id long, toxic int")
    rows = toxicity.scores(docs, labels).collect()
    assert 40 < sum(r.held_out for r in rows) < 120
    assert all(r.predicted == (r.doc_id % 4 == 0) for r in rows)
    assert all(texts[r.doc_id][s.start:s.end].startswith("zonk") for r in rows for s in r.spans)
    assert all(r.score < 0.5 for r in toxicity.scores(docs, labels.where("toxic = 0")).collect())


def test_forward_backward_equals_the_sum_over_all_labellings():
    rng = np.random.default_rng(0)
    weights, steps, lengths = rng.normal(size=9), rng.normal(size=(2, 2)), np.array([4, 0, 5])
    got, at = toxicity.marginals(weights, lengths, steps)[0], 0
    for n in lengths:
        total, toxic = 0.0, np.zeros(n)
        for code in range(2 ** n if n else 0):
            labels = [(code >> i) & 1 for i in range(n)]
            p = np.exp(np.dot(labels, weights[at:at + n]) + sum(steps[a, b] for a, b in zip(labels, labels[1:])))
            total, toxic = total + p, toxic + p * np.array(labels)
        assert np.allclose(got[at:at + n], toxic / (total or 1))
        at += n


def test_license_notices_are_found_at_their_place(spark):
    notice = "Licensed under CC BY-NC 4.0."
    texts = ["first line\n" + notice + "\nlast", "released under the MIT  licence", "the MIT license is short", None,
             "This work is licensed under the GNU General Public License, version 2."]
    got = {r.doc_id: r for r in licenses.license_notices(documents(spark, texts)).collect()}
    assert [got[i].license for i in range(5)] == ["CC-BY-NC-4.0", "MIT", None, None, "GPL-2.0"]
    assert texts[0][got[0].notices[0].start:got[0].notices[0].end] == notice and got[0].dice == 1.0


GNU_NOTICE = ("This program is free software{} you can redistribute it and/or modify it under the terms of the GNU {} "
              "Public License as published by the Free Software Foundation{} either version {} of the License, or "
              "(at your option) any later version.")


@pytest.mark.parametrize("name, text", [
    ("GPL-2.0", GNU_NOTICE.format(";", "General", ";", 2)), ("GPL-3.0", GNU_NOTICE.format(":", "General", ",", 3)),
    ("LGPL-2.1", GNU_NOTICE.format(";", "Lesser General", ";", 2.1).replace("program", "library")),
    ("LGPL-3.0", GNU_NOTICE.format(":", "Lesser General", ",", 3)),
    ("AGPL-3.0", GNU_NOTICE.format(":", "Affero General", ",", 3)), ("LGPL-2.1", "GNU Lesser General Public License, version 2.1"),
    ("BSD-2-Clause", licenses._BSD),
    ("BSD-3-Clause", licenses._BSD + "\n\n3. Neither the name of Example nor the names of its contributors may be used to "
     "endorse or promote products derived from this software without specific prior written permission.")])
def test_each_license_is_reported_under_its_own_name(name, text):
    found = licenses.TemplateIndex(licenses.TEMPLATES, 0.8).scan("Some words before. " + text + "\n\nAnd some after it.")
    assert [notice["license"] for notice in found] == [name]


@pytest.mark.parametrize("name, text", [
    ("MIT", "SPDX-License-Identifier: MIT"), ("LGPL-2.1", "SPDX-License-Identifier: LGPL-2.1-or-later"), ("MIT", "MIT License"),
    ("CC-BY-SA-3.0", "SPDX-License-Identifier: CC-BY-SA-3.0"), ("GPL-3.0", "SPDX-License-Identifier: GPL-3.0-only"),
    ("Apache-2.0", "                 Apache License\n           Version 2.0, January 2004"), ("MIT", "Released under the MIT Licence"),
    ("ISC", "Licensed under the ISC License"), ("BSL-1.0", "Boost Software License - Version 1.0"),
    ("EPL-2.0", "Eclipse Public License - v 2.0"), ("EPL-1.0", "Eclipse Public License - v 1.0"),
    ("CC-BY-3.0", "Licensed under CC BY 3.0"), ("CC-BY-2.5", "Licensed under CC BY 2.5"), ("CC-BY-2.0", "Licensed under CC BY 2.0"),
    ("CC-BY-NC-SA-3.0", "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 3.0 Unported License.")])
def test_tags_headings_and_short_notices_are_found(name, text):
    index = licenses.TemplateIndex(licenses.TEMPLATES, 0.8, licenses.HEADINGS)
    for whole in (text, "Some words.\n" + text + "\nMore words stand here."):
        assert [notice["license"] for notice in index.scan(whole)] == [name]


def test_windows_equal_a_comparison_at_every_word():
    """The texts are notices with words lost, repeated and put between, made up for the test."""
    rng, index = random.Random(8), licenses.TemplateIndex(licenses.TEMPLATES, 0.8, licenses.HEADINGS)
    for _ in range(60):
        words = []
        for _, text in rng.sample(licenses.TEMPLATES, 3):
            words += [w for w in licenses.tokens(text) for _ in range(rng.choice([1] * 18 + [0, 2]))] + ["other"] * rng.randint(0, 3)
        expected = set()
        for i, template in enumerate(index.sets):
            for at in range(len(words) - 1):
                window = words[at:at + index.lengths[i]]
                pairs = set(zip(window, window[1:]))
                if ((words[at], words[at + 1]) in template and not licenses.TELLING & set(window) - index.telling[i]
                        and 2 * len(pairs & template) / (len(pairs) + len(template)) >= 0.8 - 1e-12):
                    expected.add((i, at))
        assert {(i, at) for _, _, i, at, _ in index.matches(words)} == expected


def test_notices_are_found_inside_lines_and_comments():
    """The copyright lines are made up."""
    index = licenses.TemplateIndex(licenses.TEMPLATES, 0.8)
    line = "Copyright (c) 2020 Jane Doe. Released under the MIT License. See the LICENSE file for details."
    assert [line[n["start"]:n["end"]] for n in index.scan(line)] == ["Released under the MIT License."]
    grant = next(text for name, text in licenses.TEMPLATES if text.startswith("Permission is hereby"))
    comment = "# Copyright (c) 2020 Jane Doe\n#\n# " + re.sub(r"(.{60}\S*) ", r"\1\n# ", grant) + "\n#\n# The above\nimport x\n"
    assert [n["license"] for n in index.scan(comment)] == ["MIT"]


DOCUMENT_OPERATORS = [mixing.schedule, quality.verdicts, simhash.near_duplicates, repeats.without_repeats,
                      licenses.license_notices]


@pytest.mark.parametrize("operator", DOCUMENT_OPERATORS, ids=lambda f: f.__name__)
def test_odd_and_empty_tables_are_taken(spark, operator):
    odd = odd_documents(spark)
    assert operator(odd).count() == odd.count()
    assert operator(odd.limit(0)).count() == 0


@pytest.mark.parametrize("stage", [mixing.mix, quality.keep_good, simhash.drop_near_duplicates, repeats.drop_repeats],
                         ids=lambda f: f.__name__)
def test_filters_keep_the_columns_of_odd_tables(spark, stage):
    odd = odd_documents(spark)
    assert stage(odd).columns == odd.columns and stage(odd).count() <= 2 * odd.count()
    assert stage(odd.limit(0)).count() == 0


@pytest.mark.parametrize("stage", [mixing.mix, quality.keep_good, simhash.drop_near_duplicates, repeats.drop_repeats],
                         ids=lambda f: f.__name__)
def test_filters_take_any_extra_columns(spark, stage):
    rng = random.Random(1)
    names = ["row", "ranges", "kept", "_kept", "_first", "plays", "turn", "first", "id", "repeated_in", "words", "slot"]
    table = documents(spark, [_prose(rng, 90) for _ in range(20)])
    wide = table.withColumns({name: table.doc_id for name in names})
    got = stage(wide)
    assert got.columns == wide.columns and {r["ranges"] for r in got.collect()} == {r.doc_id for r in stage(table).collect()}


@needs_tokenizers
@pytest.mark.parametrize("operator", [bpe.encode, token_counts.token_counts], ids=lambda f: f.__name__)
def test_tokenizers_take_odd_and_empty_tables(spark, operator):
    odd = odd_documents(spark)
    assert operator(odd).count() == odd.count() and operator(odd.limit(0)).count() == 0


@needs_tokenizers
def test_long_pieces_are_not_remembered():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        costs = token_counts.PieceCosts(file.read(), [])
    assert costs.count("語" * 5000) == costs.count("語" * 5000) > 1000 and not costs
    assert costs.count("word word") == 2 and len(costs) == 1


def test_toxic_words_are_found_where_lower_case_is_longer():
    class Weights(dict):
        def __missing__(self, word):
            return -9.0

    text = "İstanbul is a nice zonk place"
    ((_, found),) = toxicity.SpanTagger().tag([text], Weights(zonk=9.0))
    assert [text[start:end] for start, end, _ in found] == ["zonk"]


def test_digest_of_an_untouched_text_is_that_of_its_bytes(spark):
    row = repeats.without_repeats(documents(spark, ["plain"])).first()
    assert hashlib.sha256(bytes(row.kept)).hexdigest() == hashlib.sha256(b"plain").hexdigest()
