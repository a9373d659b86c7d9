"""Toxic spans and document scores from a linear-chain conditional random field.

Labels exist for documents only, so tokens are labelled first: inside toxic
documents, those with a word or word beginning that occurs there far more often than
in clean ones. The chain then learns, from short stretches of such tokens, a weight
for each of these features and for each step between clean and toxic tokens. On a
text, forward-backward gives every token its marginal probability; the tokens above
one half are the offending spans. Their expected number, set against the length of
the text, and the largest marginal make the document's score.

The fit uses a bounded sample of labelled documents (``max_documents`` per class, by
hash of the id); scoring reads every text whole. Edge cases: null, empty and wordless
texts are scored as texts without toxic tokens; without labelled toxic documents all
scores are 0; rows that share an id are scored one by one; extra columns are ignored.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import zip_longest

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ship_package

WORD = re.compile(r"[^\W\d_]+")
#: Letters of the word beginnings used as features; a whole word is one as well.
BEGINNINGS = range(4, 9)
#: Least documents that a toxic feature occurs in, and least standard errors of its log odds.
MIN_DOCUMENTS, MIN_ERRORS = 8, 4.0
#: Different words remembered by a task before it starts afresh; bounds memory only.
REMEMBERED = 1_000_000
#: Tokens of a training stretch, most stretches, gradient steps, their size, and weight decay.
STRETCH, MAX_STRETCHES, STEPS, RATE, DECAY = 32, 4000, 150, 0.3, 1e-4


def marginals(weights: np.ndarray, lengths: np.ndarray, steps: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Forward-backward over chains laid end to end.

    ``weights`` has each token's log weight for the toxic label, ``lengths`` the tokens
    of each chain, ``steps`` the 2 x 2 log weights from label to label. With two
    labels, the ratio of toxic to clean is all that a pass has to carry. Returns the
    marginals and both ratios; all chains advance one token at a time together."""
    emit, (stay, enter, leave, remain) = np.exp(weights), np.exp(steps).ravel()
    order = np.argsort(-lengths, kind="stable")
    starts = (np.cumsum(lengths) - lengths)[order]
    ends, sizes = starts + lengths[order] - 1, lengths[order]
    ahead, behind = emit.copy(), np.ones(len(emit))
    active = np.searchsorted(-sizes, -np.arange(1, sizes.max(initial=0)), side="left")
    for at, n in enumerate(active.tolist(), 1):
        here = starts[:n] + at
        r = ahead[here - 1]
        ahead[here] *= (enter + remain * r) / (stay + leave * r)
        back = ends[:n] - at
        s = emit[back + 1] * behind[back + 1]
        behind[back] = (leave + remain * s) / (stay + enter * s)
    odds = ahead * behind
    return odds / (1 + odds), ahead, behind


def features(word: str) -> list[str]:
    """The whole word (marked by a final space) and its beginnings, longest first."""
    return [word + " ", *[word[:k] for k in reversed(BEGINNINGS) if len(word) >= k]]


class WordWeights(dict):
    """Log weight of each word met so far: that of its longest known feature."""

    def __init__(self, known: dict[str, float], other: float):
        super().__init__()
        self.known, self.other = known, other

    def __missing__(self, word: str) -> float:
        if len(self) > REMEMBERED:
            self.clear()
        weight = self[word] = next((self.known[f] for f in features(word) if f in self.known), self.other)
        return weight


def _summary(chance: np.ndarray) -> list[float]:
    """What a document's score depends on: expected toxic tokens, length, largest marginal."""
    return [1.0, np.log1p(chance.sum()), np.log1p(len(chance)), chance.max(initial=0.0)]


@dataclass
class SpanTagger:
    """A fitted chain: log weight of each feature, of any other word and of each step,
    and the weights that turn a document's marginals into its score."""

    known: dict[str, float] = field(default_factory=dict)
    other: float = -8.0
    steps: np.ndarray = field(default_factory=lambda: np.zeros((2, 2)))
    document: np.ndarray = field(default_factory=lambda: np.array([-20.0, 0, 0, 0]))

    def token_chances(self, texts: Iterable[str | None], weights: WordWeights) -> list[np.ndarray]:
        """Marginal probability of every token of each text."""
        rows = [np.array([weights[w] for w in lower_words(text)], float) for text in texts]
        lengths = np.array([len(r) for r in rows], np.int64)
        chance = marginals(np.concatenate([*rows, np.empty(0)]), lengths, self.steps)[0]
        return np.split(chance, np.cumsum(lengths)[:-1]) if rows else []

    def tag(self, texts: list[str | None], weights: WordWeights) -> Iterator[tuple[float, list[tuple[int, int, float]]]]:
        """Per text, its score and its offending tokens as (start, end, probability)."""
        for text, chance in zip(texts, self.token_chances(texts, weights)):
            score = 1 / (1 + np.exp(-float(self.document @ _summary(chance))))
            toxic = np.flatnonzero(chance >= 0.5)
            places = [m.span() for m in WORD.finditer(text)] if len(toxic) else []
            yield score, [(*places[i], float(chance[i])) for i in toxic if i < len(places)]


def lower_words(text: str | None) -> list[str]:
    """The words of a text in lower case, found before that may change the text's length."""
    return [word.lower() for word in WORD.findall(text or "")]


def without_copies(texts: list[str]) -> list[str]:
    """Texts of which most of the smallest hashes of word triples have not been seen in
    an earlier one: copies of one toxic document would make all its words look toxic."""
    seen, kept = set(), []
    for text in texts:
        tokens = lower_words(text)
        triples = {xxhash.xxh64_intdigest(" ".join(t)) for t in zip(tokens, tokens[1:], tokens[2:])}
        smallest = set(sorted(triples)[:16])
        if 4 * len(smallest & seen) <= len(smallest):
            kept.append(text)
        seen |= smallest
    return kept


def toxic_features(toxic: list[str], clean: list[str]) -> set[str]:
    """Features whose odds to occur in a toxic text exceed those in a clean one for certain."""
    toxic, clean = without_copies(toxic), without_copies(clean)
    bad, good = (Counter(f for t in texts for f in {f for w in set(lower_words(t)) for f in features(w)})
                 for texts in (toxic, clean))
    found = set()
    for feature, a in bad.items():
        if a >= MIN_DOCUMENTS:
            cells = np.array([a, len(toxic) - a, good[feature], len(clean) - good[feature]]) + 0.5
            odds = np.log(cells[0] * cells[3] / cells[1] / cells[2])
            if odds > MIN_ERRORS * np.sqrt((1 / cells).sum()):
                found.add(feature)
    return found


def _fit_chain(toxic: list[str], clean: list[str], marked: set[str]) -> SpanTagger:
    index = {f: i for i, f in enumerate(sorted(marked))}
    place = lambda word: next((index[f] for f in features(word) if f in index), len(index))
    hits, others = [], []
    for pair in zip_longest(toxic, clean):
        for text, is_toxic in zip(pair, (True, False)):
            places = [place(w) for w in lower_words(text)]
            for at in range(0, len(places), STRETCH):
                part = places[at:at + STRETCH]
                kept = hits if min(part) < len(index) else others
                if len(kept) < MAX_STRETCHES // 2:
                    kept.append((part, [is_toxic and p < len(index) for p in part]))
    stretches = hits + others
    feature = np.array([p for part, _ in stretches for p in part])
    truth = np.array([x for _, labels in stretches for x in labels], float)
    lengths = np.array([len(part) for part, _ in stretches])
    inner = np.setdiff1d(np.arange(len(truth) - 1), np.cumsum(lengths) - 1)
    pairs = lambda a, b: np.array([[(1 - a) * (1 - b), (1 - a) * b], [a * (1 - b), a * b]])
    wanted = pairs(truth[inner], truth[inner + 1]).sum(axis=2)
    count = np.bincount(feature, minlength=len(index) + 1)
    weights, steps = np.zeros(len(index) + 1), np.zeros((2, 2))
    for _ in range(STEPS):
        chance, ahead, behind = marginals(weights[feature], lengths, steps)
        gap = np.bincount(feature, truth - chance, len(weights)) / np.maximum(count, 1)
        after = np.exp(weights[feature])[inner + 1] * behind[inner + 1]
        joint = np.exp(steps)[:, :, None] * np.array([[np.ones(len(inner)), after],
                                                      [ahead[inner], ahead[inner] * after]])
        moved = (wanted - (joint / joint.sum(axis=(0, 1))).sum(axis=2)) / max(len(inner), 1)
        weights += RATE * 10 * gap - DECAY * weights
        steps += RATE * moved - DECAY * steps
    return SpanTagger({f: float(weights[i]) for f, i in index.items() if count[i]}, float(weights[-1]), steps)


def fit(toxic: list[str], clean: list[str]) -> SpanTagger:
    """Learn a tagger from the texts of toxic and of clean documents."""
    marked = toxic_features(toxic, clean)
    if not marked:
        return SpanTagger()
    tagger = _fit_chain(toxic, clean, marked)
    chances = tagger.token_chances([*toxic, *clean], WordWeights(tagger.known, tagger.other))
    rows = np.array([_summary(c) for c in chances])
    truth = np.arange(len(rows)) < len(toxic)
    fitted = np.zeros(rows.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-rows @ fitted))
        curve = (rows * (p * (1 - p))[:, None]).T @ rows + 1e-2 * np.eye(len(fitted))
        fitted += np.linalg.solve(curve, rows.T @ (truth - p) - 1e-2 * fitted)
    tagger.document = fitted
    return tagger


def held_out(doc_id: str = "doc_id") -> F.Column:
    """Whether labels of a document are kept from learning: one in five, by checksum of the id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def fit_tagger(documents: DataFrame, labels: DataFrame, max_documents: int = 1500) -> SpanTagger:
    """Fit on at most ``max_documents`` toxic and as many clean labelled documents that
    are not held out."""
    chosen = None
    for toxic in (1, 0):
        part = (labels.where((F.col("toxic") == toxic) & ~held_out()).select("doc_id", "toxic").distinct()
                .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_documents))
        chosen = part if chosen is None else chosen.unionByName(part)
    rows = (documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .orderBy("toxic", "doc_id").select("text", "toxic").collect())
    return fit([r.text for r in rows if r.toxic], [r.text for r in rows if not r.toxic])


def toxic_spans(documents: DataFrame, tagger: SpanTagger) -> DataFrame:
    """``doc_id, score`` and ``spans``, the offending tokens with character offsets."""
    shared = documents.sparkSession.sparkContext.broadcast(tagger)
    ship_package(documents.sparkSession)

    def tag(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        tagger = shared.value
        weights = WordWeights(tagger.known, tagger.other)
        for batch in texts:
            found = list(tagger.tag(batch.tolist(), weights))
            yield pd.DataFrame({
                "score": np.array([score for score, _ in found], float),
                "spans": [[{"start": a, "end": b, "chance": p} for a, b, p in spans] for _, spans in found]})

    both = F.pandas_udf(tag, "score double, spans array<struct<start: int, end: int, chance: double>>")
    return (documents.select("doc_id", both.asNondeterministic()("text").alias("found"))
            .select("doc_id", "found.score", "found.spans"))


def scores(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, held_out, score, predicted`` and the offending ``spans`` of every document."""
    found = toxic_spans(documents, fit_tagger(documents, labels))
    return found.select("doc_id", held_out().alias("held_out"), "score",
                        (F.col("score") >= 0.5).cast("int").alias("predicted"), "spans")
