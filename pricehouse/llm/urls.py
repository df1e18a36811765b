"""URL filtering with allow/block rules, falling back to a trained model when no rule matches.

The model is a logistic regression on hashed character n-grams of the host and the path, so it
generalizes to URLs that resemble the labelled ones. Classification requires no shuffle.
"""

from __future__ import annotations

import re
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricehouse.sources.storage import materialize, create_scratch_folder

ALLOW, BLOCK = "allow", "block"
NGRAM_SIZES = (3, 4, 5)
_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"

# Host keywords that indicate gambling, drug spam, pornography, piracy and loan scams.
SPAM_WORDS = (
    *("bets", "betting", "casino", "jackpot", "lottery", "poker", "slots"),
    *("cialis", "pills", "viagra"),
    *("adult", "escort", "porn", "xxx"),
    *("keygen", "torrent", "warez"),
    *("loans", "payday"),
)


@dataclass(frozen=True)
class UrlRule:
    """An allow/block rule for paths starting with ``path`` on ``host`` and all its subdomains."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        """Host and path together, such as ``example.com/en/``."""
        return self.host + self.path


def apply_rules(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Add ``host``, ``path``, and the longest matching ``rule`` and its ``verdict`` (null if none).

    Ties go to the first rule. The host is ASCII-lowercased. A null ``url``, or one without ``://``,
    has an empty host and path. Existing columns with these four names are replaced.
    """
    host, path = (
        F.coalesce(F.regexp_extract("url", _HOST_AND_PATH_PATTERN, n), F.lit(""))
        for n in (1, 2)
    )
    host = F.translate(host, string.ascii_uppercase, string.ascii_lowercase)

    def match_rule(rule: UrlRule) -> Column:
        host_matches = F.concat(F.lit("."), "host").endswith("." + rule.host)
        path_matches = F.col("path").startswith(rule.path)
        return F.when(host_matches & path_matches, F.lit([rule.name, rule.verdict]))

    sorted_rules = sorted(rules, key=lambda rule: -len(rule.name))
    best_match = F.coalesce(
        *map(match_rule, sorted_rules), F.lit(None).cast("array<string>")
    )
    parsed_df = pages.withColumns({"host": host, "path": path})
    return parsed_df.withColumns({"rule": best_match[0], "verdict": best_match[1]})


def label_by_words(pages: DataFrame, words: Sequence[str] = SPAM_WORDS) -> DataFrame:
    """Generate (url, verdict) training rows for an unlabelled crawl by keyword matching.

    A host containing one of the lowercase ``words`` as a whole word is blocked, and a URL with none
    in its host or path is allowed. Other cases, such as a substring match or a match in the path,
    get no label and are left to the model. URLs without a host also get no label.
    """
    word_pattern = "|".join(map(re.escape, words)) or "(?!)"
    is_spam = F.col("host").rlike(f"(?<![a-z])(?:{word_pattern})(?![a-z])")
    is_clean = ~F.lower(F.concat("host", "path")).rlike(word_pattern)
    verdict = F.when(is_spam, BLOCK).when(is_clean, ALLOW).alias("verdict")
    parsed_df = apply_rules(pages.select("url"), [])
    return parsed_df.filter(F.col("host") != "").select("url", verdict).dropna()


def fit_url_model(
    labelled_df: DataFrame,
    max_examples: int = 20_000,
    n_features: int = 1 << 16,
    regularisation: float = 0.001,
) -> LogisticRegressionModel | None:
    """Fit a ``block`` probability model on (url, verdict) rows; return None if no row has both.

    Training uses at most ``max_examples`` distinct rows, sampled by lowest hash. Each class gets
    half of that limit, so the majority class cannot displace the minority class.
    """

    def sample_class(verdict: str) -> DataFrame:
        urls = (
            labelled_df.filter(F.col("verdict") == verdict)
            .select("url")
            .dropna()
            .distinct()
        )
        sample_df = urls.orderBy(F.xxhash64("url")).limit(max_examples // 2)
        return sample_df.withColumn("label", F.lit(float(verdict == BLOCK)))

    train_df = sample_class(ALLOW).union(sample_class(BLOCK))
    train_df, metrics = materialize(apply_rules(train_df, []), "examples")
    if not metrics["rows"]:
        return None
    estimator = LogisticRegression(
        maxIter=25, regParam=regularisation, standardization=False, family="binomial"
    )
    # A newly fitted model references its session, so reload it to make it serializable for tasks.
    path = f"{create_scratch_folder(labelled_df.sparkSession, 'urls')}/model"
    estimator.fit(_with_features(train_df, F.col("label"), n_features)).save(path)
    return LogisticRegressionModel.load(path)


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    model: LogisticRegressionModel | None,
    block_threshold: float = 0.5,
) -> DataFrame:
    """Run ``apply_rules``, add the model's ``block_probability``, and use it if no rule matches.

    Unmatched URLs are allowed if the probability is at most ``block_threshold`` or there is no
    model. Every row is kept and classified independently on its untruncated URL, so duplicates are
    preserved and empty input gives empty output. Other columns pass through, nulls included,
    unless an output column has the same name.
    """
    classified_df = apply_rules(pages.drop("block_probability"), rules)
    if model is None:
        classified_df = classified_df.withColumn(
            "block_probability", F.lit(None).cast("double")
        )
    else:
        features_df = _with_features(
            classified_df, F.struct("*").alias("page"), model.numFeatures
        )
        probability = vector_to_array(F.col("probability"))[1].alias(
            "block_probability"
        )
        classified_df = model.transform(features_df).select("page.*", probability)
    prediction = F.when(F.col("block_probability") > block_threshold, BLOCK).otherwise(
        ALLOW
    )
    return classified_df.withColumn("verdict", F.coalesce("verdict", prediction))


def _with_features(
    parsed_df: DataFrame, passthrough: Column, n_features: int
) -> DataFrame:
    """Select ``passthrough`` and hashed n-grams, delimiting host and path with reserved symbols."""
    delimited = F.concat(F.lit("#"), "host", F.lit("?"), "path", F.lit("#"))
    ngrams = (
        F.regexp_extract_all(delimited, F.lit(f"(?s)(?=(.{{{size}}}))"))
        for size in NGRAM_SIZES
    )
    hashing_tf = HashingTF(
        inputCol="grams", outputCol="features", numFeatures=n_features, binary=True
    )
    return hashing_tf.transform(
        parsed_df.select(passthrough, F.concat(*ngrams).alias("grams"))
    )
