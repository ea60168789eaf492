"""Allow and block decisions for URLs, in DataFrame expressions only.

Rules for hosts and paths come first.  URLs without a rule are judged by a
logistic regression on hashed character n-grams of host and path, trained from
a small labelled table of URLs.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, functions as F

from tessera.llm.common import ascii_lower, computed_once


class Rule(NamedTuple):
    """``verdict`` for a host with its subdomains, where the path starts with ``path``."""
    verdict: str
    host: str
    path: str


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    return ascii_lower(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[Rule], value: str) -> Column:
    """``value`` (verdict or name) of the longest rule that fits, NULL without one."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.lit(rule.verdict if value == "verdict" else rule.host + rule.path)).otherwise(found)
    return found


def url_ngrams(host: Column, path: Column, sizes: Sequence[int] = (3, 4, 5)) -> Column:
    """Character n-grams of host and path, each part marked and closed off by itself."""

    def grams(mark: str, part: Column, n: int) -> Column:
        letters = F.split(F.concat(F.lit("^"), ascii_lower(part), F.lit("$")), "")
        return computed_once(letters, lambda all_letters: F.transform(all_letters, lambda _, i: F.concat(
            F.lit(mark), *(F.coalesce(F.get(all_letters, i + j), F.lit("")) for j in range(n)))))

    return F.concat(*(grams(mark, part, n) for mark, part in (("h:", host), ("p:", path)) for n in sizes))


def train_url_model(labelled: DataFrame, url_col: str = "url", label_col: str = "blocked",
                    features: int = 1 << 14) -> PipelineModel:
    """A model from URLs labelled 1 (block) or 0 (allow); rows with a NULL are left out."""
    url = F.col(url_col)
    rows = labelled.where(url.isNotNull() & F.col(label_col).isNotNull()).select(
        url_ngrams(url_host(url), url_path(url)).alias("ngrams"), F.col(label_col).cast("double").alias("label"))
    return Pipeline(stages=[
        HashingTF(inputCol="ngrams", outputCol="counts", numFeatures=features, binary=True),
        LogisticRegression(featuresCol="counts", regParam=0.01, maxIter=50)]).fit(rows)


def judge_urls(pages: DataFrame, model: PipelineModel, rules: Sequence[Rule] = (),
               id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """``page_id, host, path, rule, verdict, block_probability`` per row of ``pages``.

    A NULL or unusual URL has an empty host and path, fits no rule and is judged
    by the model.  ``block_probability`` is the model's, also where a rule decides.
    """
    url = F.col(url_col)
    parts = pages.select(F.col(id_col).alias("page_id"), url_host(url).alias("host"), url_path(url).alias("path"))
    host, path = F.col("host"), F.col("path")
    scored = model.transform(parts.withColumn("ngrams", url_ngrams(host, path)))
    learned = F.when(F.col("prediction") > 0.5, "block").otherwise("allow")
    return scored.select(
        "page_id", "host", "path", matching_rule(host, path, rules, "name").alias("rule"),
        F.coalesce(matching_rule(host, path, rules, "verdict"), learned).alias("verdict"),
        vector_to_array("probability").getItem(1).alias("block_probability"))
