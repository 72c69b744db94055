"""URL filtering with allow/block rules, falling back to logistic regression on hashed character n-grams.

The model is trained with Spark ML on a bounded sample of labelled URLs. Inference is a single SQL projection with the
weights inlined as a literal, so it needs no shuffle or Python UDF and is unaffected by host skew.
"""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auscult.errors import InvalidInputError
from auscult.llm.expressions import ascii_lower, large_literal
from auscult.llm.tables import scratch_tables

HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
NGRAM_LENGTHS = (3, 4, 5)
N_FEATURES = 1 << 15

# Intercept magnitude used when the training data contains only one class.
SATURATED_LOG_ODDS = 20.0


class UrlModel(NamedTuple):
    """Logistic regression weights and intercept for hashed n-gram features."""

    weights: list[float]
    intercept: float

    def block_probability(self, host: Column, path: Column) -> Column:
        """Return the predicted probability that a URL with this host and path should be blocked."""
        weights = large_literal(self.weights, "array<double>")
        features = F.array_distinct(
            F.transform(
                _extract_ngram_terms(host, path),
                lambda term: F.pmod(F.hash(term), N_FEATURES),
            )
        )
        margin = F.aggregate(
            features, F.lit(self.intercept), lambda acc, feature: acc + weights[feature]
        )
        return 1 / (1 + F.exp(-margin))


def fit_url_model(
    labelled_urls: DataFrame, max_examples: int = 2_000, reg_param: float = 0.01
) -> UrlModel:
    """Train a classifier on the ``url`` and ``blocked`` columns, using balanced class weights.

    At most ``max_examples`` distinct URLs per class are sampled by hash. Rows with a null in either column are ignored.
    With no blocked examples the model allows every URL; with only blocked examples it blocks every URL.
    """
    valid = (
        labelled_urls.select("url", F.col("blocked").cast("boolean"))
        .dropna()
        .distinct()
    )
    allowed, blocked = (
        valid.where(F.col("blocked") == label)
        .orderBy(F.xxhash64("url"))
        .limit(max_examples)
        for label in (False, True)
    )
    with scratch_tables(labelled_urls.sparkSession) as store:
        examples = store(allowed.union(blocked))
        class_counts = dict(examples.groupBy("blocked").count().collect())
        if len(class_counts) < 2:
            return UrlModel(
                [0.0] * N_FEATURES,
                SATURATED_LOG_ODDS if True in class_counts else -SATURATED_LOG_ODDS,
            )
        training_data = examples.select(
            _extract_ngram_terms(*split_url(F.col("url"))).alias("terms"),
            F.col("blocked").cast("double").alias("label"),
            F.when(F.col("blocked"), 1 / class_counts[True])
            .otherwise(1 / class_counts[False])
            .alias("weight"),
        )
        hashing_tf = HashingTF(
            inputCol="terms", outputCol="features", numFeatures=N_FEATURES, binary=True
        )
        lr = LogisticRegression(
            weightCol="weight",
            regParam=reg_param,
            standardization=False,
            maxIter=50,
            tol=1e-4,
        )
        model = lr.fit(hashing_tf.transform(training_data))
    return UrlModel(
        model.coefficients.toArray().round(6).tolist(), round(model.intercept, 6)
    )


def classify_urls(
    pages: DataFrame, model: UrlModel, rules: Mapping[str, str], threshold: float = 0.5
) -> DataFrame:
    """Classify each row's ``url`` as ``allow`` or ``block``.

    ``rules`` maps a host and path prefix, such as ``example.org/en/``, to a verdict. A rule matches URLs with that path
    prefix on the host or any subdomain. The longest matching rule applies, with ties broken by rule order. If no rule
    matches, the URL is blocked when the model's probability is at least ``threshold``.

    Returns all input rows and columns, adding or overwriting ``host``, ``path``, ``rule`` (null if none matches),
    ``verdict`` and ``block_probability``. URLs that are null or lack ``://`` get an empty host and path and fall back
    to the model. Rows are classified independently, and empty input gives empty output.
    """
    if any(
        "/" not in rule or verdict not in ("allow", "block")
        for rule, verdict in rules.items()
    ):
        raise InvalidInputError(
            "A rule is a host with a path, like 'example.org/', and says 'allow' or 'block'"
        )
    host, path = F.col("host"), F.col("path")

    def matches_rule(rule: str) -> Column:
        domain, slash, path_prefix = rule.partition("/")
        return F.concat(F.lit("."), host).endswith(
            f".{domain.lower()}"
        ) & path.startswith(slash + path_prefix)

    rule_matches = [
        F.when(matches_rule(rule), rule)
        for rule in sorted(rules, key=len, reverse=True)
    ]
    rule_verdict = F.try_element_at(
        large_literal(dict(rules), "map<string, string>"), F.col("rule")
    )
    model_verdict = F.when(F.col("block_probability") >= threshold, "block").otherwise(
        "allow"
    )
    return (
        pages.withColumns(dict(zip(("host", "path"), split_url(F.col("url")))))
        .withColumn("rule", F.coalesce(*rule_matches, F.lit(None).cast("string")))
        .withColumn("block_probability", model.block_probability(host, path))
        .withColumn("verdict", F.coalesce(rule_verdict, model_verdict))
    )


def split_url(url: Column) -> tuple[Column, Column]:
    """Extract the ASCII-lowercased host (from the first ``://`` up to ``/``, ``?`` or ``#``) and the path."""
    host, path = (
        F.regexp_extract(F.coalesce(url, F.lit("")), HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    return ascii_lower(host), path


def _extract_ngram_terms(host: Column, path: Column) -> Column:
    """Hash host and path n-grams to integers, so ``HashingTF`` and SQL ``hash`` map them to the same features."""

    def hash_ngrams(name: str, text: Column, length: int) -> Column:
        ngrams = F.regexp_extract_all(
            F.concat(F.lit("^"), text, F.lit("$")), F.lit(f"(?s)(?=(.{{{length}}}))"), 1
        )
        return F.transform(ngrams, lambda ngram: F.hash(F.lit(name), ngram))

    parts = {"host": host, "path": ascii_lower(path)}
    return F.concat(
        *(
            hash_ngrams(name, text, length)
            for name, text in parts.items()
            for length in NGRAM_LENGTHS
        )
    )
