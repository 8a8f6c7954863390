"""Finding and redacting personal data.

Format rules with their checks (address parts, check digits, lengths) give a fixed
base of spans. Wider generators then propose more candidates, which may overlap:
numbers without an international prefix, addresses with their @ written out.
Boosted trees score them by format and context; they learn from the candidates that
the rules accept or refuse, and a threshold calibrated on rows kept out of training
selects what is added to the base. What only tells the rules' own notation (a leading
+, an @ that is not written out) is hidden from the trees, so accepted candidates teach
them to find the same data in other notations. The trees are plain Spark conditional
expressions, so texts never leave the JVM.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.llm.tables import packed, stored
from cohortlab.session import table_path

KINDS = ("email", "ip", "card", "phone")
#: Share of the selected held-out candidates that the rules must confirm, of those that they can judge.
MIN_PRECISION = 0.98
#: What a number counts as an example against personal data if the rules can't judge its notation. Such
#: numbers show which formats are common, but may be personal data themselves.
UNJUDGED_WEIGHT = 0.25
CONTEXT = 24
#: More than a feature has values, so that the trees may split between any two of them.
MAX_BINS = 256

# A match begins where its run of characters begins or the last match ended. Possessive
# repetition gives the same matches as plain repetition here, without backtracking.
_NAME = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++"
PATTERNS = {
    "email": _NAME + r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9]){13,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
WIDE_PATTERNS = {
    "number": r"(?<![A-Za-z0-9])\+?\(?[0-9](?:[\x20().-]{0,2}[0-9]){6,24}+(?![A-Za-z0-9])",
    "address": _NAME + r"\x20?(?:@|\(at\)|\[at\])\x20?[A-Za-z0-9-]++(?:(?:\.|\x20?(?:\(dot\)|\[dot\])\x20?)[A-Za-z0-9-]++)++",
}
#: Texts without a match of these short patterns have no match of the long ones, which cost more.
HINTS = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": "[0-9]", "phone": r"\+[0-9]", "number": "[0-9]",
         "address": r"@|\(at\)|\[at\]"}


def find_all(text: Column, pattern: str, hint: str) -> Column:
    """All matches as structs of low, high (code points, end exclusive) and value.

    Between two matches lies one piece of the text split by the same pattern, so the
    lengths of pieces and matches add up to the positions.
    """
    found = F.when(text.rlike(hint), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)))
    pairs = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), found.alias("value"))
    zero = F.struct(F.lit(0).cast("long").alias("at"),
                    F.array().cast("array<struct<low: long, high: long, value: string>>").alias("spans"))

    def step(state: Column, pair: Column) -> Column:
        low = state["at"] + F.length(pair["gap"])
        high = low + F.length(pair["value"])
        span = F.struct(low.alias("low"), high.alias("high"), pair["value"].alias("value"))
        return F.struct(F.coalesce(high, low).alias("at"), F.when(
            pair["value"].isNull(), state["spans"]).otherwise(F.concat(state["spans"], F.array(span))).alias("spans"))

    return F.when(F.size(found) > 0, F.aggregate(pairs, zero, step, lambda state: state["spans"])).otherwise(
        zero["spans"])


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Every second digit from the right counts double, less 9 if above 9; the sum is a multiple of 10."""
    backwards = F.reverse(digits)

    def worth(at: Column) -> Column:
        digit = F.substr(backwards, at, F.lit(1)).cast("int")
        doubled = digit * 2
        return F.when(at % 2 == 1, digit).when(doubled > 9, doubled - 9).otherwise(doubled)

    total = F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda s, at: s + worth(at))
    return (F.length(digits) > 0) & (total % 10 == 0)


def is_valid(kind: str, value: Column) -> Column:
    digits = _digits(value)
    if kind == "ip":
        return value.rlike(r"^(0*(25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{1,2})(\.|$)){4}$")
    if kind == "card":
        return F.when(F.length(digits).between(14, 19), passes_luhn(digits)).otherwise(F.lit(False))
    if kind == "phone":
        return F.length(digits).between(10, 15)
    return F.lit(True)


def base_spans(text: Column) -> Column:
    """Spans that the rules accept, by start and then by kind."""
    def of_kind(rank: int, kind: str) -> Column:
        valid = F.filter(find_all(text, PATTERNS[kind], HINTS[kind]), lambda m: is_valid(kind, m["value"]))
        return F.transform(valid, lambda m: F.struct(*_span(m, rank, kind)))

    return F.array_sort(F.concat(*[of_kind(rank, kind) for rank, kind in enumerate(KINDS)]))


def _span(match: Column, rank: int, kind: str) -> list[Column]:
    return [match["low"].alias("low"), F.lit(rank).alias("rank"), match["high"].alias("high"), F.lit(kind).alias("kind")]


def candidates(text: Column) -> Column:
    """What the wide generators propose, with the text around each proposal."""
    def of_kind(rank: int, kind: str) -> Column:
        return F.transform(find_all(text, WIDE_PATTERNS[kind], HINTS[kind]), lambda m: F.struct(
            *_span(m, rank, kind), m["value"].alias("value"),
            F.substr(text, F.greatest(m["low"] - CONTEXT + 1, F.lit(1)).cast("int"),
                     F.least(m["low"], F.lit(CONTEXT)).cast("int")).alias("before"),
            F.substr(text, (m["high"] + 1).cast("int"), F.lit(CONTEXT)).alias("after")))

    return F.concat(*[of_kind(rank, kind) for rank, kind in enumerate(WIDE_PATTERNS, len(KINDS))])


def plain_notation(value: Column) -> Column:
    """A candidate without its leading +, and with @ and dots that are not written out."""
    value = F.regexp_replace(value, r"\x20?(?:@|\(at\)|\[at\])\x20?", "@")
    return F.regexp_replace(F.regexp_replace(value, r"\x20?(?:\(dot\)|\[dot\])\x20?", "."), r"^\+", "")


def features(c: Column) -> list[Column]:
    """Format and context of a candidate, as numbers that are the same in every notation."""
    value, digits = plain_notation(c["value"]), _digits(c["value"])
    flag = lambda condition: F.coalesce(condition, F.lit(False)).cast("double")
    return [
        F.length(digits).cast("double"), F.length(value).cast("double"),
        F.regexp_count(value, F.lit(r"\.")).cast("double"), F.regexp_count(value, F.lit(r"[\x20()-]")).cast("double"),
        flag(value.contains("@")), flag(value.rlike("[A-Za-z]")), flag(passes_luhn(digits)),
        flag(is_valid("ip", value)), flag(value.rlike("^[0-9]+$")), flag(F.substr(digits, F.lit(1), F.lit(1)) == "0"),
        F.regexp_count(c["before"], F.lit("[0-9]")).cast("double"), F.regexp_count(c["after"], F.lit("[0-9]")).cast("double"),
        flag(c["before"].rlike(r"(?i)(tel|phone|call|fax|mobil|card|mail|contact|ssn|iban|account)[^\n]*$")),
        flag(c["before"].rlike(r"[.!?\n]\s*$") | (c["before"] == "")),
    ]


class Trees(NamedTuple):
    """Boosted trees; a node is a number (a leaf) or (feature, threshold, left, right)."""
    nodes: list
    weights: list[float]
    threshold: float


def _read_node(node):
    if node.numDescendants() == 0:
        return float(node.prediction())
    split = node.split()
    return split.featureIndex(), float(split.threshold()), _read_node(node.leftChild()), _read_node(node.rightChild())


def _tree_column(node, values: Column) -> Column:
    if isinstance(node, float):
        return F.lit(node)
    feature, threshold, left, right = node
    return F.when(values[feature] <= threshold, _tree_column(left, values)).otherwise(_tree_column(right, values))


def margin(trees: Trees, values: Column) -> Column:
    total = F.lit(0.0)
    for node, weight in zip(trees.nodes, trees.weights):
        total = total + weight * _tree_column(node, values)
    return total


def learn_trees(docs: DataFrame, rounds: int = 12, depth: int = 3) -> Trees | None:
    """Boost trees on the candidates of all documents.

    Candidates with equal features count as one example with their number as its weight,
    so what the trees are given grows with the variety of formats, not with the documents.
    A candidate counts as personal data when a base span covers it. Others in a notation
    that the rules know are refused. Of the rest, numbers count less, addresses (which the
    rules never refuse) not at all, and none calibrates the threshold.
    Returns None when there are not both kinds of candidates to learn from and to calibrate on.
    """
    texts = docs.where("doc_id is not null and text is not null")
    spans = texts.select("doc_id", base_spans(F.col("text")).alias("base"), F.explode(candidates(F.col("text"))).alias("c"))
    covered = F.exists("base", lambda s: (s["low"] <= F.col("c")["low"] + 1) & (s["high"] >= F.col("c")["high"]))
    judged = covered | F.col("c.value").rlike("|".join(PATTERNS.values()))
    usable = spans.where(judged | (F.col("c.kind") == "number"))
    rows = usable.select("doc_id", covered.cast("double").alias("label"), judged.alias("judged"),
                        F.array(*features(F.col("c"))).alias("values"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 0
    rows = stored(rows.groupBy(held_out.alias("held_out"), "label", "judged", "values").agg(F.count("*").alias("n")),
                  "candidates")
    kinds = {(r["held_out"], r["label"]) for r in rows.select("held_out", "label").distinct().collect()}
    if len(kinds) < 4:
        return None
    n_features = len(features(F.col("c")))
    columns = [F.col("values")[i].alias(f"f{i}") for i in range(n_features)]
    table = VectorAssembler(inputCols=[f"f{i}" for i in range(n_features)], outputCol="features").transform(
        rows.where("not held_out").select(
            "label", (F.col("n") * F.when(F.col("judged"), 1.0).otherwise(UNJUDGED_WEIGHT)).alias("weight"), *columns))
    trainer = GBTClassifier(maxIter=rounds, maxDepth=depth, seed=11, maxBins=MAX_BINS, weightCol="weight")
    model = trainer.fit(table.coalesce(4))
    nodes = [_read_node(tree._java_obj.rootNode()) for tree in model.trees]
    trees = Trees(nodes, [float(w) for w in model.treeWeights], float("inf"))
    # The lowest threshold from which on enough of the selected held-out candidates are confirmed.
    scored = (rows.where("held_out and judged").select("label", "n", F.round(margin(trees, F.col("values")), 6).alias("m"))
              .groupBy("m").agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("label")).alias("hits"))
              .orderBy(F.desc("m")).collect())
    threshold, total, hits = float("inf"), 0, 0.0
    for row in scored:
        total, hits = total + row["n"], hits + row["hits"]
        if hits >= MIN_PRECISION * total and row["m"] > 0:
            threshold = row["m"] - 1e-6
    return trees._replace(threshold=threshold)


def find_personal_data(docs: DataFrame, trees: Trees | None, keep: list[str] | None = None) -> DataFrame:
    """Add `base` (spans by the rules) and `spans` (base and learned ones), each by start and then by kind.

    Spans have low, high (code points, end exclusive), kind and its rank. A learned
    span that overlaps a base span is left out. Null and empty texts have no spans.
    """
    kept = [c for c in (docs.columns if keep is None else keep) if c not in ("base", "spans")]
    text = F.coalesce("text", F.lit(""))
    columns = [F.col(f"`{c}`") for c in kept]
    if trees is None:
        return docs.select(*columns, base_spans(text).alias("base")).withColumn("spans", F.col("base"))
    found = docs.select(*columns, base_spans(text).alias("base"), candidates(text).alias("_wide"))
    free = F.filter("_wide", lambda c: ~F.exists("base", lambda s: (s["low"] < c["high"]) & (s["high"] > c["low"])))
    chosen = F.filter(free, lambda c: margin(trees, F.array(*features(c))) >= trees.threshold)
    more = F.transform(chosen, lambda c: F.struct(*[c[n].alias(n) for n in ("low", "rank", "high", "kind")]))
    return found.withColumn("spans", F.array_sort(F.concat("base", more))).drop("_wide")


def redact(text: Column, spans: Column) -> Column:
    """Replace each span by its kind in brackets; of overlapping spans the first one names the whole."""
    zero = F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("out"))

    def step(state: Column, s: Column) -> Column:
        gap = F.substr(text, (state["at"] + 1).cast("int"), (s["low"] - state["at"]).cast("int"))
        more = F.concat(state["out"], gap, F.lit("["), F.upper(s["kind"]), F.lit("]"))
        return F.struct(F.greatest(state["at"], s["high"]).alias("at"),
                        F.when(s["low"] >= state["at"], more).otherwise(state["out"]).alias("out"))

    finish = lambda state: F.concat(state["out"], F.substr(text, (state["at"] + 1).cast("int")))
    return F.when(F.size(spans) > 0, F.aggregate(spans, zero, step, finish)).otherwise(text)


def redact_documents(docs: DataFrame) -> DataFrame:
    """The documents with personal data replaced in `text`; null texts stay null."""
    found = find_personal_data(packed(docs, "text"), learn_trees(docs))
    return found.select("_row", redact(F.col("text"), F.col("spans")).alias("_text")).select(
        *[F.col("_text").alias("text") if c == "text" else F.col(f"_row.`{c}`") for c in docs.columns])


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind and all spans."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    found = find_personal_data(docs, learn_trees(docs), ["doc_id"])
    written = lambda spans: F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["low"], s["high"])), ",")
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long")
    counts = [count(kind).alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(written(F.col("base")), 256).alias("base_sha256"),
                        written(F.col("spans")).alias("spans"))
