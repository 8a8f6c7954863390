"""Toxicity scores from weak supervision.

Many simple voters each call a text toxic when they find their word or word
beginning in it: a list of common insults, and beginnings that stand out in
labelled toxic texts. A generative model of their votes estimates how reliable each
one is and which ones vote alike, and overrules wrong labels. Its posterior labels
then train a linear classifier over the votes.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlab.llm.language_id import fold_of
from cohortlab.llm.text_arrays import (ALPHANUMERIC, CHUNK_BYTES, LOWER, RangeHasher, chunks, find_words, map_texts, mix,
                                       ngrams)
from cohortlab.session import table_path

#: Common insults.
INSULTS = ["asshole", "bastard", "bitch", "clown", "disgusting", "dumb", "fool", "garbage", "idiot", "imbecile",
           "jerk", "loser", "moron", "pathetic", "pig", "scum", "shit", "stupid", "trash", "vermin", "worthless"]
#: Bytes of the word beginnings that voters may look for, besides whole words.
BEGINNINGS = (4, 5, 6, 8)
#: Labelled documents of each class used for learning, at most.
SAMPLE_DOCS = 4000
MAX_VOTERS = 400
#: Share of a learned voter's texts that must be labelled toxic.
MIN_PRECISION = 0.9


class Classifier(NamedTuple):
    voters: np.ndarray   # sorted hashes of words and word beginnings
    weights: np.ndarray
    bias: float


def _folded(data: np.ndarray) -> np.ndarray:
    """Lower case for A-Z and for the accented capitals that UTF-8 writes as 0xC3 and a second byte."""
    data = LOWER[data]
    capital = (data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[1:] != 0x97) & (data[:-1] == 0xC3)
    data[1:][capital] += 0x20
    return data


def _terms(data: np.ndarray, offsets: np.ndarray):
    """Words and hashes of each word and its beginnings, one array per length."""
    data = _folded(data)
    words, hasher = find_words(data, offsets, ALPHANUMERIC), RangeHasher(data)
    whole = hasher(words.starts, words.ends)
    sizes = words.ends - words.starts
    return words, whole, [(whole, words.docs)] + [
        (hasher(words.starts[sizes > k], words.starts[sizes > k] + k), words.docs[sizes > k]) for k in BEGINNINGS]


def _votes(data: np.ndarray, offsets: np.ndarray, voters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (document, voter) without repeats."""
    likely = np.zeros(1 << 16, dtype=bool)
    likely[(voters >> np.uint64(48)).astype(np.int64)] = True
    pairs = []
    for hashes, docs in _terms(data, offsets)[2]:
        near = likely[(hashes >> np.uint64(48)).astype(np.int64)]
        hashes, docs = hashes[near], docs[near]
        place = np.minimum(np.searchsorted(voters, hashes), len(voters) - 1)
        same = voters[place] == hashes
        pairs.append(docs[same] * len(voters) + place[same])
    found = np.unique(np.concatenate(pairs))
    return found // len(voters), found % len(voters)


def _insult_hashes() -> np.ndarray:
    data = " ".join(INSULTS).encode()
    return _terms(np.frombuffer(data, dtype=np.uint8), np.array([0, len(data)]))[1]


def choose_voters(data: np.ndarray, offsets: np.ndarray, toxic: np.ndarray, max_voters: int = MAX_VOTERS) -> np.ndarray:
    """The insults, and the terms that most clearly prefer toxic texts."""
    found = []
    for low, high in chunks(offsets, CHUNK_BYTES):
        terms = _terms(data[offsets[low]:offsets[high]], offsets[low:high + 1] - offsets[low])[2]
        keys, docs = (np.concatenate(x) for x in zip(*terms))
        _, first = np.unique(mix(keys + docs.astype(np.uint64)), return_index=True)
        own, inverse = np.unique(keys[first], return_inverse=True)
        is_toxic = toxic[low + docs[first]]
        found.append((own, np.bincount(inverse[is_toxic], minlength=len(own)),
                      np.bincount(inverse[~is_toxic], minlength=len(own))))
    keys, bad, good = (np.concatenate(x) for x in zip(*found))
    terms, inverse = np.unique(keys, return_inverse=True)
    bad, good = (np.bincount(inverse, weights=x, minlength=len(terms)) for x in (bad, good))
    # Bits by which chance is unlikely to deal a term to the classes like this.
    share, part = toxic.mean(), bad / (bad + good)
    with np.errstate(divide="ignore", invalid="ignore"):
        evidence = (bad + good) * (part * np.log2(part / share)
                                   + np.where(good > 0, (1 - part) * np.log2((1 - part) / (1 - share)), 0))
    # Of all terms that are frequent enough to tell, accept so many that at most a tenth are chance finds.
    testable = np.flatnonzero((bad + good >= 3) & (part > share))
    ranked = testable[np.argsort(-evidence[testable], kind="stable")]
    passing = np.flatnonzero(evidence[ranked] >= np.log2(10 * len(ranked) / np.arange(1, len(ranked) + 1)))
    usable = ranked[:passing.max() + 1] if len(passing) else ranked[:0]
    usable = usable[part[usable] >= MIN_PRECISION]
    return np.unique(np.concatenate([_insult_hashes(), terms[usable[:max_voters]]]))


def label_model(votes: np.ndarray, start: np.ndarray, rounds: int = 100, alike: float = 0.6) -> np.ndarray:
    """Posterior probability that each text is toxic, given the votes.

    Voters whose votes stay correlated within the toxic class (they look for
    overlapping terms) share one vote. How often each voter fires on toxic and on
    clean texts is then estimated by expectation maximization, which only begins at the
    given labels: a wrong label that no vote supports is overruled.
    """
    posterior = start.astype(float)
    weight = posterior[:, None]
    rate = (votes * weight).sum(0) / max(weight.sum(), 1)
    centred = (votes - rate) * np.sqrt(weight)
    spread = np.sqrt((centred ** 2).sum(0)) + 1e-9
    correlated = (centred.T @ centred) / np.outer(spread, spread)
    share = 1 / np.maximum(1, np.where(correlated > alike, correlated, 0).sum(0))
    silent = 1.0 - votes.any(1)
    for _ in range(rounds):
        prior = np.clip(posterior.mean(), 0.01, 0.99)
        fires_toxic = (posterior @ votes + 0.5) / (posterior.sum() + 1)
        fires_clean = ((1 - posterior) @ votes + 0.05) / ((1 - posterior).sum() + 1)
        fires_clean = np.minimum(fires_clean, fires_toxic)
        # One voter that finds nothing abstains, as its terms belong to one language or topic;
        # that no voter finds anything is a vote for clean.
        silent_toxic = (posterior @ silent + 0.5) / (posterior.sum() + 1)
        silent_clean = ((1 - posterior) @ silent + 0.5) / ((1 - posterior).sum() + 1)
        logit = (np.log(prior / (1 - prior)) + votes @ (share * np.log(fires_toxic / fires_clean))
                 + silent * np.log(silent_toxic / silent_clean))
        updated = 1 / (1 + np.exp(-np.clip(logit, -30, 30)))
        if np.abs(updated - posterior).max() < 1e-6:
            break
        posterior = updated
    return posterior


def fit_linear(votes: np.ndarray, target: np.ndarray, ridge: float = 1e-3, rounds: int = 50) -> tuple[np.ndarray, float]:
    """Logistic regression on soft labels, by Newton steps."""
    x = np.hstack([votes, np.ones((len(votes), 1))])
    coefficients = np.zeros(x.shape[1])
    penalty = np.full(x.shape[1], ridge * len(x))
    penalty[-1] = 1e-6
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ coefficients, -30, 30)))
        gradient = x.T @ (p - target) + penalty * coefficients
        step = np.linalg.solve((x * (p * (1 - p) + 1e-9)[:, None]).T @ x + np.diag(penalty), gradient)
        coefficients -= step
        if np.abs(step).max() < 1e-8:
            break
    return coefficients[:-1], float(coefficients[-1])


def _families(data: np.ndarray, offsets: np.ndarray, number: int) -> np.ndarray:
    """Smallest hash of each text's 3-word runs: most near copies have the same one. `number` is the first text's."""
    words, hashes, _ = _terms(data, offsets)
    grams, first = ngrams(hashes, words.docs, 3)
    smallest = mix(np.arange(number, number + len(offsets) - 1, dtype=np.uint64))
    docs = words.docs[first]
    order = np.lexsort((grams, docs))
    opens = np.flatnonzero(np.diff(docs[order], prepend=-1))
    smallest[docs[order][opens]] = grams[order][opens]
    return smallest


def learn_toxicity(docs: DataFrame, labels: DataFrame, sample_docs: int = SAMPLE_DOCS) -> Classifier:
    """Learn from at most `sample_docs` labelled documents of each class, chosen by a hash of their id.

    Labels of one document that disagree count as toxic. Without labelled toxic
    documents only the list of insults votes.
    """
    order = Window.partitionBy("toxic").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .withColumn("_place", F.row_number().over(order)).where(F.col("_place") <= sample_docs)
              .select("doc_id", "toxic"))
    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").where("text is not null")
            .orderBy("doc_id", "text").collect())
    if not any(r["toxic"] for r in rows):
        voters = np.unique(_insult_hashes())
        return Classifier(voters, np.full(len(voters), 4.0), -3.0)

    def packed(rows):
        texts = [r["text"].encode() for r in rows]
        return (np.frombuffer(b"".join(texts), dtype=np.uint8),
                np.concatenate([[0], np.cumsum([len(t) for t in texts])]).astype(np.int64))

    # One text of each family of copies, or their rare words would look like a pattern.
    data, offsets = packed(rows)
    families = np.concatenate([_families(data[offsets[low]:offsets[high]], offsets[low:high + 1] - offsets[low], low)
                               for low, high in chunks(offsets, CHUNK_BYTES)])
    one_each = np.sort(np.unique(families, return_index=True)[1])
    rows = [rows[k] for k in one_each]
    data, offsets = packed(rows)
    toxic = np.array([r["toxic"] > 0 for r in rows])
    voters = choose_voters(data, offsets, toxic)
    votes = np.zeros((len(rows), len(voters)))
    for low, high in chunks(offsets, CHUNK_BYTES):
        who, what = _votes(data[offsets[low]:offsets[high]], offsets[low:high + 1] - offsets[low], voters)
        votes[low + who, what] = 1
    return Classifier(voters, *fit_linear(votes, label_model(votes, toxic)))


def _scores(data: np.ndarray, offsets: np.ndarray, model: Classifier) -> list[np.ndarray]:
    docs, voters = _votes(data, offsets, model.voters)
    total = model.bias + np.bincount(docs, weights=model.weights[voters], minlength=len(offsets) - 1)
    return [1 / (1 + np.exp(-np.clip(total, -30, 30)))]


def score_toxicity(docs: DataFrame, model: Classifier, keep: list[str] | None = None) -> DataFrame:
    """Add `score`, the probability that the whole text is toxic; null and empty texts get the lowest."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return map_texts(docs, lambda d, o: _scores(d, o, shared.value), "score double", keep)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    model = learn_toxicity(docs, labels.where(fold_of(5) != 0))
    return (score_toxicity(docs, model, ["doc_id"])
            .select("doc_id", F.coalesce(fold_of(5) == 0, F.lit(False)).alias("held_out"), "score",
                    (F.col("score") >= 0.5).cast("int").alias("predicted")))
