"""Quality scores from a sparse ensemble of rules over text statistics.

Shallow trees are grown on labelled documents; every path from a root is a rule, a
conjunction of conditions on the statistics. A lasso-penalised logistic regression
keeps the few rules that matter. The result is one Spark column expression.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_TRAINING_ROWS = 20_000
TREES = 12
DEPTH = 3
LASSO = 0.002

Condition = tuple[str, bool, float]


@dataclass(frozen=True)
class RuleModel:
    """Weighted rules; a rule holds if every (statistic, is above, bound) in it does."""

    rules: tuple[tuple[float, tuple[Condition, ...]], ...]
    intercept: float

    def score(self) -> Column:
        """The chance that a row of ``text_statistics`` is of good quality, from 0 to 1."""
        total = F.lit(self.intercept)
        for weight, rule in self.rules:
            total = total + F.when(_holds(rule), F.lit(weight)).otherwise(F.lit(0.0))
        return 1 / (1 + F.exp(-total))


def text_statistics(text: Column) -> dict[str, Column]:
    """Numbers that describe a text; a null text counts as empty."""
    text = F.coalesce(text, F.lit(""))
    chars = F.length(text)
    words = F.split(text, r"[ \n]+")
    share = {"symbols": r"[^\p{L}\p{N}\s.,;:!?'\"()-]", "digits": r"[0-9]", "stops": r"[.!?]",
             "capitals": r"\p{Lu}"}
    found = {f"{name}_share": F.regexp_count(text, F.lit(pattern)) / F.greatest(chars, F.lit(1))
             for name, pattern in share.items()}
    return found | {
        "n_chars": chars, "n_words": F.size(words), "word_length": chars / F.size(words),
        "distinct_share": F.size(F.array_distinct(words)) / F.size(words),
        "line_length": chars / F.size(F.split(text, "\n"))}


def learn_rules(rows: DataFrame, names: list[str], max_rows: int = MAX_TRAINING_ROWS,
                seed: int = 7) -> RuleModel:
    """A rule model from ``rows`` with the statistics ``names``, doc_id and ``label`` 0 or 1.

    At most about ``max_rows`` rows are used, picked by a hash of their id. With
    one class only, or no rows, there are no rules and the score is the share of label 1.
    """
    rows = rows.where("label in (0, 1)")
    share = int(min(1.0, max_rows / max(1, rows.count())) * (1 << 20))
    rows = rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share) \
        .select(*[F.col(n).cast("double").alias(n) for n in names],
                F.col("label").cast("double").alias("label")).coalesce(4).persist()
    mean = rows.agg(F.avg("label")).first()[0]
    if mean in (None, 0.0, 1.0):
        rows.unpersist()
        return RuleModel((), {None: 0.0, 0.0: -20.0, 1.0: 20.0}[mean])
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=seed, labelCol="label")
    trees = forest.fit(VectorAssembler(inputCols=names, outputCol="features").transform(rows)).trees
    rules = sorted({rule for tree in trees
                    for rule in _paths(tree._call_java("rootNode"), names, ())})
    held = rows.select("label", *[_holds(rule).cast("double").alias(f"r{i}")
                                  for i, rule in enumerate(rules)])
    lasso = LogisticRegression(labelCol="label", elasticNetParam=1.0, regParam=LASSO, maxIter=60,
                               standardization=False)
    fitted = lasso.fit(VectorAssembler(inputCols=held.columns[1:], outputCol="features")
                       .transform(held))
    rows.unpersist()
    return RuleModel(tuple((float(w), rule) for w, rule in zip(fitted.coefficients, rules) if w),
                     float(fitted.intercept))


def _holds(rule: tuple[Condition, ...]) -> Column:
    held = F.lit(True)
    for name, above, bound in rule:
        held = held & (F.col(name) > bound if above else F.col(name) <= bound)
    return held


def _paths(node, names, path):
    """Every path from the root to a node below it, as a rule with its conditions in order."""
    if path:
        yield tuple(sorted(path))
    if node.subtreeDepth():
        split = node.split()
        for child, above in ((node.leftChild(), False), (node.rightChild(), True)):
            condition = (names[split.featureIndex()], above, float(split.threshold()))
            yield from _paths(child, names, (*path, condition))
