"""Toxicity score: misspelled lexicon terms found by automata, weighed by the words around them.

The lexicon is learned from labelled texts: words, or stems that take many
endings, which are far commoner in toxic texts than in others. A Levenshtein
automaton walks the lexicon's trie, so that one pass over a word's letters finds
every term within one edit of it; the joint states are made when first needed.
A hit counts less if quotation marks within the window enclose it or a reporting
word stands directly before it, and more if the window holds further hits. A logistic layer turns a text's hits into a score.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TRAINING_ROWS = 8000
WINDOW = 8
QUOTES = "\"“”„«»‹›"
#: Words that report or discuss speech, in English, German, French and Spanish.
REPORTING = frozenset("said says quoted quote called word words term slur sagte zitat wort wörter dit citation mot mots dijo cita palabra palabras".split())
_EDGES = ".,;:!?()[]{}'`*-_%$&|" + QUOTES
_POINTS, _MARKS = ".,;:!?()", frozenset(QUOTES)
_CACHE_WORDS = 500_000


@dataclass
class Lexicon:
    """``terms``: each term's weights, spelled right and one edit away; one that ends in ``*`` matches words which begin with it."""

    terms: dict[str, tuple[float, float]]
    edit_length: int = 5
    _states: list = field(default_factory=list, repr=False)
    _numbers: dict = field(default_factory=dict, repr=False)
    _seen: dict = field(default_factory=dict, repr=False)

    def __post_init__(self) -> None:
        self._next, self._ends, self._open = [{}], [None], [False]
        for term, (weight, near) in self.terms.items():
            node, stem = 0, term.endswith("*")
            for letter in term.rstrip("*"):
                if letter not in self._next[node]:
                    self._next[node][letter] = len(self._next)
                    self._next.append({})
                    self._ends.append(None)
                    self._open.append(False)
                node = self._next[node][letter]
            self._ends[node], self._open[node] = (weight, near if len(term) >= self.edit_length and not stem else 0.0), stem
        self._start = self._number({(0, 0, False)})

    def _number(self, pairs: set[tuple[int, int, bool]]) -> int:
        """The joint state of (trie node, edits, inside an ending) triples, closed over letters the word leaves out."""
        for node, edits, ending in list(pairs):
            if not edits and not ending:
                pairs |= {(after, 1, False) for after in self._next[node].values()}
        key = frozenset(pairs)
        if key not in self._numbers:
            ends = [(edits, self._ends[node]) for node, edits, _ in key if self._ends[node]]
            right = max((weights[0] for edits, weights in ends if not edits), default=0.0)
            best = (right, 0.0 if right else max((weights[1] for edits, weights in ends if edits), default=0.0))
            self._numbers[key] = len(self._states)
            self._states.append(({}, key, best))
        return self._numbers[key]

    def _step(self, state: int, letter: str) -> int:
        pairs = set()
        for node, edits, ending in self._states[state][1]:
            if self._open[node]:
                pairs.add((node, edits, True))
            if ending:
                continue
            if letter in self._next[node]:
                pairs.add((self._next[node][letter], edits, False))
            if not edits:
                pairs.add((node, 1, False))
                pairs |= {(after, 1, False) for after in self._next[node].values()}
        return self._number(pairs) if pairs else -1

    def match(self, word: str) -> tuple[float, float]:
        """Weight of the best term that the word spells, and of the best that it misspells by one edit (0 for none)."""
        found = self._seen.get(word)
        if found is None:
            state = self._start
            for letter in word:
                steps = self._states[state][0]
                after = steps.get(letter)
                if after is None:
                    after = self._step(state, letter)
                    if len(steps) < 4096:
                        steps[letter] = after
                state = after
                if state < 0:
                    break
            found = self._states[state][2] if state >= 0 else (0.0, 0.0)
            if len(self._seen) >= _CACHE_WORDS:
                self._seen.clear()
            self._seen[word] = found
        return found


@dataclass
class ToxicityModel:
    """A lexicon and the logistic layer over :func:`text_features`."""

    lexicon: Lexicon
    weights: np.ndarray


def is_quoted(words: list[str], i: int) -> bool:
    """Whether word ``i`` follows a reporting word, or stands in quotation marks that open and close within the window."""
    if i and words[i - 1].strip(_EDGES) in REPORTING:
        return True
    opened = closed = False
    for k in range(i, max(-1, i - WINDOW - 1), -1):
        if k < i and words[k].rstrip(_POINTS)[-1:] in _MARKS:
            break
        if words[k].lstrip(_POINTS)[:1] in _MARKS:
            opened = True
            break
    for k in range(i, min(len(words), i + WINDOW + 1) if opened else i):
        if k > i and words[k].lstrip(_POINTS)[:1] in _MARKS:
            break
        if words[k].rstrip(_POINTS)[-1:] in _MARKS:
            closed = True
            break
    return closed


def text_features(text: str | None, lexicon: Lexicon) -> list[float]:
    """What a text's hits say: direct, misspelled and quoted weight, kinds of terms hit, hits for its length, and 1."""
    words = (text or "").lower().split()
    hits, match = [], lexicon.match
    known: dict[str, tuple[float, float]] = {}
    for word in set(words):
        exact, near = match(word.strip(_EDGES))
        if exact or near:
            known[word] = (exact, near)
    if known:
        hits = [i for i, word in enumerate(words) if word in known]
    direct = misspelled = quoted = 0.0
    for k, i in enumerate(hits):
        exact, near = known[words[i]]
        if is_quoted(words, i):
            quoted += exact or near
            continue
        company = 1 + 0.5 * ((k > 0 and i - hits[k - 1] <= WINDOW) + (k + 1 < len(hits) and hits[k + 1] - i <= WINDOW))
        direct += exact * company
        misspelled += near * company
    return [math.log1p(direct), math.log1p(misspelled), math.log1p(quoted), math.log1p(len(known)), (direct + misspelled) / math.sqrt(len(words) + 10), 1.0]


def toxicity_score(text: Column | str, model: ToxicityModel) -> Column:
    """Probability that each whole text is toxic; null and empty texts get the score of a text without hits."""

    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        odds = np.array([np.dot(text_features(text.as_py(), model.lexicon), model.weights) for text in column], float)
        return pa.array(1 / (1 + np.exp(-odds)), pa.float64())

    return score(text)


def learn_lexicon(words: list[set[str]], labels: np.ndarray, least_share: float = 0.01, cover: int = 3) -> Lexicon:
    """Choose terms one by one, each time the one that best explains toxic texts which hold fewer than ``cover`` terms so far.

    A text of the other label that holds the term counts twice against it. A term explains at
    least 3 texts and ``least_share`` of the toxic ones, so words that copies of one text share add little.
    A stem is taken instead of a word if it explains a quarter more. Words one edit from a term count by how
    much commoner they are in toxic texts, or half as much as the term where the texts hold none.
    """
    def forms(own: set[str]) -> set[str]:
        return {word for word in own if len(word) >= 4} | {f"{word[:n]}*" for word in own for n in range(4, min(len(word), 11))}

    other = Counter(form for own, label in zip(words, labels, strict=True) if not label for form in forms(own))
    texts = [[forms(own), cover] for own, label in zip(words, labels, strict=True) if label]
    toxic, clean = max(len(texts), 1), max(len(labels) - len(texts), 1)
    total = Counter(form for own, _ in texts for form in own)
    least, chosen = max(3, least_share * toxic), []
    able = {form for form, n in total.items() if n - 2 * other[form] >= least}
    for text in texts:
        text[0] &= able
    ratio = lambda hits, misses: math.log((hits + 0.5) / toxic / ((misses + 0.5) / clean))
    while texts:
        gains = {form: n - 2 * other[form] for form, n in Counter(form for own, _ in texts for form in own).items()
                 if not any(form.startswith(term.rstrip("*")) or form[-1] == "*" and term.startswith(form[:-1]) for term in chosen)}
        term = max(gains, key=lambda form: (gains[form] * (1 if form[-1] == "*" else 1.25), form), default="")
        if gains.get(term, 0) < least:
            break
        chosen.append(term)
        for text in texts:
            text[1] -= term in text[0]
        texts = [text for text in texts if text[1] > 0]
    probe, near = Lexicon({term: (0.0, k + 1.0) for k, term in enumerate(chosen)}), (Counter(), Counter())
    for own, label in zip(words, labels, strict=True):
        near[label].update({int(probe.match(word)[1]) for word in own if word not in probe.terms})
    return Lexicon({term: (max(0.1, exact := ratio(total[term], other[term])),
                           max(0.0, ratio(near[1][k + 1], near[0][k + 1])) if near[0][k + 1] + near[1][k + 1] else exact / 2)
                    for k, term in enumerate(chosen)})


def _distinct_words(column: pa.Array) -> pa.Array:
    return pa.array([sorted({word.strip(_EDGES) for word in (text.as_py() or "").lower().split()}) for text in column], pa.list_(pa.string()))


def fit_toxicity(labelled: DataFrame, text: str = "text", label: str = "label", most_rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Learn lexicon and weights from about ``most_rows`` rows of ``labelled`` at most, chosen by a hash of all columns but the label.

    Whole texts are read. The lexicon comes from one half of the rows and the weights from
    the other, so that chance terms of the first half get no credit; copies of a text are in the same half.
    """
    row = F.xxhash64(*[c for c in labelled.columns if c != label])  # with the id, so that copies of a text are not all in or all out
    chosen = labelled.where(F.col(label).isNotNull()).select(F.col(text).alias("text"), F.col(label).cast("int").alias("label"), row.alias("row"))
    share = most_rows / max(chosen.count(), 1)
    chosen = chosen.where(F.pmod("row", F.lit(1_000_000)) < int(min(share, 1) * 1_000_000))
    first = F.pmod(F.xxhash64("text", F.lit(1)), F.lit(2)) == 0
    table = chosen.where(first).select("label", F.arrow_udf(_distinct_words, "array<string>")("text").alias("words")).toArrow()
    lexicon = learn_lexicon([set(x.as_py()) for x in table["words"]], table["label"].to_numpy())

    @F.arrow_udf("array<double>")
    def features(column: pa.Array) -> pa.Array:
        return pa.array([text_features(text.as_py(), lexicon) for text in column], pa.list_(pa.float64()))

    rows = chosen.where(~first).select("label", features("text").alias("x")).toArrow()
    x = np.array(rows["x"].to_pylist(), float).reshape(-1, 6)
    y = rows["label"].to_numpy().astype(float)
    weights = np.zeros(6)
    for _ in range(30):  # Newton's steps of a ridge-penalised logistic regression
        p = 1 / (1 + np.exp(-x @ weights))
        penalty = np.diag([0.1] * 5 + [0.01])
        weights -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, x.T @ (p - y) + penalty @ weights)
    weights[:2] = np.maximum(weights[:2], 0)
    if weights[1] == 0:  # no misspelling among the rows: one counts half as much as the term itself
        weights[1] = weights[0] / 2
    return ToxicityModel(lexicon, weights)
