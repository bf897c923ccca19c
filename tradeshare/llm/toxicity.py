"""Toxicity scores from a weighted finite-state grammar over clauses.

The words of a clause are read as classes: insult, threat, target, negation,
reported speech or plain. Small transducers rewrite the class sequence one
after another: negation and reported speech mark the insults and threats in
their reach, and a target turns what it meets into an attack on somebody. They
are composed into one machine, whose outputs are the clause patterns counted
per document. Insulting words and the weights of the patterns are learned from
labelled documents.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tradeshare.llm.text import columns_of

INSULT, THREAT, TARGET, NEGATION, REPORT, PLAIN = "insult", "threat", "target", "negation", "report", "plain"
# General words of the grammar in English, German, French and Spanish.
CLASSES = {
    TARGET: "you your yours youre u du dich dir dein deine ihr euch tu toi te ton ta vous votre tú ti tus usted ustedes vosotros",
    NEGATION: "not no never isnt arent dont nicht kein keine nie pas jamais aucun nunca jamás tampoco",
    REPORT: "said says wrote claimed quoted called sagte sagt schrieb behauptete dit disait écrit dijo dice escribió",
    THREAT: "kill killing murder strangle stab umbringen töten erwürgen tuer égorger poignarder matar matarte apuñalar",
}
REACH = 3  # words that a negation reaches; reported speech reaches to the end of its clause
PATTERNS = tuple(f"{kind}{how}" for kind in (INSULT, THREAT) for how in ("", "+target", "+negation", "+report"))

TRAINING_ROWS = 20_000  # labelled documents that the model is fitted on at most
STEM_CHARS = range(3, 9)
STEM_PURITY = 0.92  # of the documents with a stem must be toxic
STEM_BOUND = 0.5  # lower confidence bound of that share; four documents reach it if all are toxic
CONFIDENCE = 1.96  # standard deviations of the bound
RIDGE = 0.1

# A transducer is a function of (state, symbol) to (state, symbol); 0 is its first state.


def _negating(state: int, symbol: str) -> tuple[int, str]:
    if symbol == NEGATION:
        return REACH, symbol
    return max(0, state - 1), f"{symbol}+negation" if state and symbol in (INSULT, THREAT) else symbol


def _reporting(state: int, symbol: str) -> tuple[int, str]:
    return int(state or symbol == REPORT), f"{symbol}+report" if state and symbol in (INSULT, THREAT) else symbol


def _targeting(state: int, symbol: str) -> tuple[int, str]:
    return int(state or symbol == TARGET), f"{symbol}+target" if state and symbol in (INSULT, THREAT) else symbol


def compose(*machines) -> dict[tuple, tuple]:
    """The table of the machine that feeds each transducer's output to the next."""
    table, open_states = {}, [(0,) * len(machines)]
    while open_states:
        states = open_states.pop()
        for symbol in (INSULT, THREAT, TARGET, NEGATION, REPORT, PLAIN):
            after, out = [], symbol
            for machine, state in zip(machines, states, strict=True):
                state, out = machine(state, out)
                after.append(state)
            table[states, symbol] = (tuple(after), out)
            if (tuple(after), PLAIN) not in table and tuple(after) not in open_states:
                open_states.append(tuple(after))
    return table


GRAMMAR = compose(_negating, _reporting, _targeting)
START = (0, 0, 0)
WORD = re.compile(r"[^\W\d_]+")
CLAUSE_END = re.compile(r"[.,;:!?\n]")
KNOWN = {word: kind for kind, words in CLASSES.items() for word in words.split()}
WORD_END = r"(?![^\W\d_])"


def _any_of(stems: set[str]) -> str:
    """A pattern for whole words, which end with a space here, and word beginnings.

    Letters that several have in common are read once, so its time hardly grows
    with their number. A beginning stands for all longer ones.
    """
    shared = os.path.commonprefix(list(stems))
    by_letter: dict[str, set[str]] = {}
    for stem in stems:
        rest = stem[len(shared) :]
        by_letter.setdefault(rest[:1], set()).add(rest)
    found = re.escape(shared).replace(r"\ ", WORD_END)
    return found if "" in by_letter else found + "(?:" + "|".join(_any_of(by_letter[c]) for c in sorted(by_letter)) + ")"


@dataclass(frozen=True)
class Model:
    """Insulting words or word beginnings and the weight of each clause pattern."""

    stems: frozenset[str]
    weights: tuple[float, ...]

    def __post_init__(self):
        options = {s[:-1] if s.endswith("*") else f"{s} " for s in {*self.stems, *CLASSES[THREAT].split()}}
        object.__setattr__(self, "trigger", re.compile(r"(?<![^\W\d_])" + _any_of(options)))

    def patterns(self, text: str) -> np.ndarray:
        """How often each clause pattern occurs in the text."""
        text = text.lower()
        counts = np.zeros(len(PATTERNS))
        done = 0
        for hit in self.trigger.finditer(text):
            if hit.start() < done:
                continue  # its clause has been read
            begin = max((m + 1 for m in (text.rfind(c, done, hit.start()) for c in ".,;:!?\n")), default=0) or done
            end = CLAUSE_END.search(text, hit.end())
            done = end.start() if end else len(text)
            state = START
            for word in WORD.finditer(text, max(begin, 0), done):
                kind = KNOWN.get(word[0]) or (INSULT if self.trigger.match(text, word.start()) else PLAIN)
                state, out = GRAMMAR[state, kind]
                if out in PATTERNS:
                    counts[PATTERNS.index(out)] += 1
        return counts

    def score(self, text: str) -> float:
        """Probability that the text is toxic."""
        return float(1 / (1 + np.exp(-_features(self.patterns(text)) @ np.array(self.weights))))


def _features(counts: np.ndarray) -> np.ndarray:
    return np.concatenate(([1.0], counts > 0, np.log1p(counts)))


def _stem_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents and toxic documents per word and word beginning (marked by a star)."""
    for texts, labels in columns_of(batches, "text", "toxic"):
        seen, toxic = Counter(), Counter()
        for text, label in zip(texts.to_pylist(), labels.to_pylist(), strict=True):
            words = set(WORD.findall((text or "").lower()))
            stems = {w for w in words if len(w) > 2}.union(*({w[:n] + "*" for w in words if len(w) >= n} for n in STEM_CHARS))
            seen.update(stems)
            if label:
                toxic.update(stems)
        yield pa.RecordBatch.from_arrays([pa.array(list(seen)), pa.array(list(seen.values())), pa.array([toxic[s] for s in seen])], ["stem", "n", "n_toxic"])


def _lower_bound(part: Column, of: Column) -> Column:
    """Wilson's lower confidence bound of a share."""
    share, z2 = part / of, CONFIDENCE**2
    return (share + z2 / (2 * of) - CONFIDENCE * F.sqrt(share * (1 - share) / of + z2 / (4 * of * of))) / (1 + z2 / of)


def _insults(training: DataFrame) -> frozenset[str]:
    """Stems of which it is sure enough that documents with them are toxic, however rare they are."""
    counts = training.select("text", "toxic").mapInArrow(_stem_counts, "stem string, n long, n_toxic long").groupBy("stem").agg(F.sum("n").alias("n"), F.sum("n_toxic").alias("n_toxic"))
    sure = _lower_bound(F.col("n_toxic"), F.col("n")) >= STEM_BOUND
    stems = {r.stem for r in counts.where((F.col("n_toxic") >= STEM_PURITY * F.col("n")) & sure).select("stem").collect()}
    # A beginning stands for all words and longer beginnings that start with it.
    return frozenset(s for s in stems if not any(f"{s[:n]}*" in stems for n in STEM_CHARS if n < len(s.rstrip("*")) + (s[-1] != "*")))


def _weights(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Ridge logistic regression by Newton's method."""
    weights = np.zeros(features.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-features @ weights))
        slope = features.T @ (p - labels) + RIDGE * weights
        curve = (features * (p * (1 - p))[:, None]).T @ features + RIDGE * np.eye(len(weights))
        weights -= np.linalg.solve(curve, slope)
    return weights


def fit(docs: DataFrame, labels: DataFrame) -> Model:
    """Learn a model from labelled documents: ``labels`` has ``doc_id`` and ``toxic``.

    At most ``TRAINING_ROWS`` labelled ids are used, chosen by a hash. Equal
    texts count once, so that copies don't make their rare words look like
    insults, and as toxic if any of them is. Null labels and ids are left out.
    """
    chosen = labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic")).orderBy(F.xxhash64("doc_id")).limit(TRAINING_ROWS)
    training = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").groupBy("text").agg(F.max("toxic").alias("toxic")).persist()
    try:
        draft = Model(_insults(training), ())

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for texts, toxic in columns_of(batches, "text", "toxic"):
                yield pa.RecordBatch.from_arrays([pa.array([draft.patterns(t or "").tolist() for t in texts.to_pylist()]), toxic.cast(pa.float64())], ["counts", "toxic"])

        # One short row per training document, at most TRAINING_ROWS.
        found = training.mapInArrow(count, "counts array<double>, toxic double").toArrow()
    finally:
        training.unpersist()
    if not len(found):
        return Model(draft.stems, (-3.0, *[0.0] * (2 * len(PATTERNS))))
    features = np.array([_features(np.array(c)) for c in found["counts"].to_pylist()])
    return Model(draft.stems, tuple(_weights(features, found["toxic"].to_numpy()).tolist()))


def add_toxicity(docs: DataFrame, model: Model, name: str = "score") -> DataFrame:
    """All columns and rows of ``docs`` and the toxicity ``name`` of the whole text, from 0 to 1.

    Null and empty texts get the score of a text without any pattern. An
    existing column called ``name`` is replaced. Each row is scored by itself.
    """
    schema = StructType([f for f in docs.schema if f.name != name] + [StructField(name, DoubleType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cached: dict[bytes, float] = {}
        for batch in batches:
            scores = []
            for text in batch.column(batch.schema.get_field_index("text")).to_pylist():
                counts = model.patterns(text or "")
                key = counts.tobytes()
                if key not in cached:
                    cached[key] = float(1 / (1 + np.exp(-_features(counts) @ np.array(model.weights))))
                scores.append(cached[key])
            kept = [n for n in batch.schema.names if n != name]
            yield pa.RecordBatch.from_arrays([*(batch.column(batch.schema.get_field_index(n)) for n in kept), pa.array(scores, pa.float64())], [*kept, name])

    return docs.mapInArrow(run, schema)
