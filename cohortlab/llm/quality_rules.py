"""Quality filtering with a learned decision list.

Text statistics of labelled documents are turned into an ordered list of
readable rules ("share of repeated words > 0.42 and mean word length < 5.1:
drop"). Rules are found by sequential covering: each rule is grown condition by
condition on one part of the labelled rows, pruned on the other part, and the
rows it covers are set aside before the next rule is sought. The list becomes one
ordered Spark conditional expression.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.llm.text_arrays import (AS_IS, NOT_SPACE, RangeHasher, covered, find_words, map_texts, mix, ngrams,
                                       per_document)
from cohortlab.session import table_path

STATISTICS = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
              "n_lines long, n_distinct_words long, n_upper long, n_digits long, n_marks long")
SYMBOLS = b"#*$%&|<>"
#: Labelled rows used for learning, at most.
SAMPLE_ROWS = 20_000


def _flags(characters: bytes) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[list(characters)] = True
    return table


_SYMBOL, _UPPER = _flags(SYMBOLS), _flags(bytes(range(0x41, 0x5B)))
_DIGIT, _MARK = _flags(b"0123456789"), _flags(b"!?.,;:")


def _measure(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    words = find_words(data, offsets, NOT_SPACE)
    bounds = np.concatenate([[0], np.cumsum(words.counts)])
    hasher = RangeHasher(data)
    hashes = hasher(words.starts, words.ends)

    grams, first = ngrams(hashes, words.docs, 3)
    _, inverse, counts = np.unique(mix(grams + words.docs[first].astype(np.uint64)), return_inverse=True,
                                   return_counts=True)
    repeated = covered(first[counts[inverse] > 1], 3, len(hashes))
    first_uses = np.unique(mix(hashes + words.docs.astype(np.uint64)), return_index=True)[1]
    distinct = np.bincount(words.docs[first_uses], minlength=len(offsets) - 1)

    # Lines that hold a word, found from the words' own lines.
    newline = np.concatenate([[0], np.cumsum(data == 0x0A)])
    line_of = newline[words.starts] + words.docs  # a new document is a new line
    opens = np.flatnonzero(np.diff(line_of, prepend=-1))
    line_docs = words.docs[opens]
    breaks = np.union1d(np.flatnonzero(data == 0x0A), offsets[1:])
    previous = np.union1d(np.flatnonzero(data == 0x0A) + 1, offsets[:-1])
    line_starts = previous[np.searchsorted(previous, words.starts[opens], side="right") - 1]
    line_ends = breaks[np.searchsorted(breaks, words.starts[opens], side="right")]
    lines = mix(hasher(line_starts, line_ends) + line_docs.astype(np.uint64))
    is_first = np.zeros(len(lines), dtype=bool)
    is_first[np.unique(lines, return_index=True)[1]] = True

    n_docs = len(offsets) - 1
    return [words.counts, per_document(NOT_SPACE[data] & ((data & 0xC0) != 0x80), offsets),
            per_document(_SYMBOL[data], offsets), np.bincount(line_docs[~is_first], minlength=n_docs),
            per_document(repeated, bounds), np.bincount(line_docs, minlength=n_docs), distinct,
            per_document(_UPPER[data], offsets), per_document(_DIGIT[data], offsets),
            per_document(_MARK[data], offsets)]


def text_statistics(docs: DataFrame, keep: list[str] | None = None, text: str = "text") -> DataFrame:
    """Word, line, symbol and repetition counts of every whole text; null counts as empty.

    Words are runs of anything but space and the characters 0x09 to 0x0D.
    `n_dup_lines` counts lines with a word that equal an earlier line of the text,
    `n_repeat_words` the words in any 3-word run that the text holds twice or more.
    """
    return map_texts(docs, _measure, STATISTICS, keep, text)


def features() -> dict[str, Column]:
    """The ratios that rules may test."""
    words = F.greatest(F.col("n_words"), F.lit(1)).cast("double")
    chars = F.greatest(F.col("word_chars"), F.lit(1)).cast("double")
    return {
        "words": F.col("n_words").cast("double"),
        "word_length": F.col("word_chars") / words,
        "symbols_per_word": F.col("n_symbols") / words,
        "duplicate_lines": F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1)),
        "repeated_words": F.col("n_repeat_words") / words,
        "distinct_words": F.col("n_distinct_words") / words,
        "upper_case": F.col("n_upper") / chars,
        "digits": F.col("n_digits") / chars,
        "marks_per_word": F.col("n_marks") / words,
    }


class Condition(NamedTuple):
    feature: str
    above: bool
    threshold: float

    def holds(self, values: dict[str, np.ndarray]) -> np.ndarray:
        return values[self.feature] > self.threshold if self.above else values[self.feature] <= self.threshold

    def column(self, columns: dict[str, Column]) -> Column:
        column = columns[self.feature]
        return column > F.lit(self.threshold) if self.above else column <= F.lit(self.threshold)


Rule = list[Condition]


def _covers(rule: Rule, values: dict[str, np.ndarray], n: int) -> np.ndarray:
    inside = np.ones(n, dtype=bool)
    for condition in rule:
        inside &= condition.holds(values)
    return inside


def _grow(values: dict[str, np.ndarray], bad: np.ndarray, rows: np.ndarray, cuts: int, longest: int) -> Rule:
    """Add the condition with the largest information gain until only bad rows are left."""
    rule: Rule = []
    inside = rows.copy()
    while len(rule) < longest and (inside & ~bad).any():
        hits, total = (inside & bad).sum(), inside.sum()
        best, best_gain = None, 1e-9
        for name, column in values.items():
            points = np.unique(np.quantile(column[inside], np.linspace(0, 1, cuts + 2)[1:-1]))
            order = np.sort(column[inside]), np.sort(column[inside & bad])
            low_all, low_bad = (np.searchsorted(o, points, side="right") for o in order)
            for above, n_all, n_bad in ((False, low_all, low_bad), (True, total - low_all, hits - low_bad)):
                with np.errstate(divide="ignore", invalid="ignore"):
                    gain = np.where(n_bad > 0, n_bad * (np.log2(n_bad / n_all) - np.log2(hits / total)), 0)
                if len(gain) and gain.max() > best_gain:
                    best, best_gain = Condition(name, above, float(points[gain.argmax()])), gain.max()
        if best is None:
            break
        rule.append(best)
        inside &= best.holds(values)
    return rule


def _prune(rule: Rule, values: dict[str, np.ndarray], bad: np.ndarray, rows: np.ndarray) -> Rule:
    """Keep the leading conditions that do best on rows that the rule was not grown on."""
    def worth(length: int) -> float:
        inside = rows & _covers(rule[:length], values, len(rows))
        hits = (inside & bad).sum()
        return (2 * hits - inside.sum()) / max(1, inside.sum())
    return rule[:max(range(1, len(rule) + 1), key=lambda k: (worth(k), -k))]


def learn_rules(values: dict[str, np.ndarray], bad: np.ndarray, min_precision: float = 0.8, min_rows: int = 3,
                max_rules: int = 30, cuts: int = 64, longest: int = 4, seed: int = 7) -> list[Rule]:
    """Sequential covering: rules for `bad` rows, in the order in which they apply."""
    growing = np.random.default_rng(seed).random(len(bad)) < 2 / 3
    left, rules = np.ones(len(bad), dtype=bool), []
    while len(rules) < max_rules and (left & bad & growing).sum() >= min_rows:
        rule = _grow(values, bad, left & growing, cuts, longest)
        if not rule:
            break
        rule = _prune(rule, values, bad, left & ~growing)
        inside = left & _covers(rule, values, len(bad))
        if inside.sum() < min_rows or (inside & bad).sum() < min_precision * inside.sum():
            break
        rules.append(rule)
        left &= ~inside
    return rules


def rules_expression(rules: list[Rule]) -> Column:
    """True for text to keep: the first rule that applies drops it."""
    columns, verdict = features(), None
    for rule in rules:
        condition = rule[0].column(columns)
        for more in rule[1:]:
            condition = condition & more.column(columns)
        verdict = F.when(condition, False) if verdict is None else verdict.when(condition, False)
    return F.lit(True) if verdict is None else verdict.otherwise(True)


def learn_from_labels(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> list[Rule]:
    """Learn from at most `sample_rows` labelled documents, chosen by a hash of their id.

    Rows with a null label or id are ignored; without labelled rows the list is empty.
    """
    chosen = (labels.where("quality is not null and doc_id is not null").groupBy("doc_id")
              .agg(F.min("quality").alias("quality")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows))
    labelled = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    columns = features()
    rows = (text_statistics(labelled, ["doc_id", "quality"])
            .select(*[c.alias(k) for k, c in columns.items()], (F.col("quality") == 0).alias("bad"), "doc_id")
            .orderBy("doc_id", *columns).toPandas())
    return learn_rules({k: rows[k].to_numpy() for k in columns}, rows["bad"].to_numpy(dtype=bool))


def judge(docs: DataFrame, rules: list[Rule], keep: list[str] | None = None) -> DataFrame:
    """Statistics of each document, whether it fails the fixed limits, and the verdict of limits and rules.

    Fixed limits: fewer than 50 words, or more than half of the words in repeated
    3-word runs. Null and empty texts fail them.
    """
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (text_statistics(docs, keep).withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & rules_expression(rules)))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are good enough to train on, judged by limits and learned rules."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    rules = learn_from_labels(docs, spark.read.parquet(table_path(data_dir, "labels")))
    return judge(docs, rules, ["doc_id"]).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
