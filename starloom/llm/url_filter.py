"""URL filter: host and path rules first, boosted trees on lexical features for the rest.

URLs that a rule judges are the labelled examples. The trees see lengths, depth,
digits, entropy, parameters and how the host's suffix is used across all URLs, and
judge the URLs that no rule covers.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .boosting import Trees, fit_trees
from .tables import bounded_sample


class Rule(NamedTuple):
    verdict: str
    host: str
    path: str


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host, A-Z lower-cased, and path without query and fragment; empty where there is no '://'."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url)))
    host = F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1),
                       "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.coalesce(host, F.lit("")), F.coalesce(path, F.lit(""))


def longest_rule(host: Column, path: Column, rules: Sequence[Rule]) -> tuple[Column, Column]:
    """Text and verdict of the longest rule that fits, null if none does.

    A rule fits its host and all its subdomains when the path starts with its path.
    """
    text = verdict = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        text = F.when(fits, rule.host + rule.path).otherwise(text)
        verdict = F.when(fits, rule.verdict).otherwise(verdict)
    return text, verdict


def _entropy(text: str) -> float:
    seen = np.unique(np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8), return_counts=True)[1]
    share = seen / max(1, seen.sum())
    return float(-(share * np.log2(share)).sum())


def lexical_matrix(urls: pd.Series, hosts: pd.Series, paths: pd.Series, common: pd.Series,
                   secure: pd.Series) -> np.ndarray:
    """Features of URLs; ``common`` and ``secure`` describe the host's suffix."""
    rows = []
    for url, host, path, often, safe in zip(urls, hosts, paths, common, secure):
        url = url or ""
        query = url.partition("?")[2].partition("#")[0]
        rows.append([len(url), len(host), len(path), path.count("/"), host.count("."), host.count("-"),
                     sum(c.isdigit() for c in url) / max(1, len(url)), _entropy(url), _entropy(host),
                     query.count("=") + query.count("&"), len(query), "#" in url, url.startswith("https"),
                     len(path.strip("/").partition("/")[0]), often, safe])
    return np.array(rows, float).reshape(len(urls), 16)


def judge_urls(pages: DataFrame, rules: Sequence[Rule], id_col: str = "page_id", url_col: str = "url",
               fit_rows: int = 20_000) -> DataFrame:
    """(id, host, path, rule, score, verdict) per row; verdict is allow or block.

    The score is the trees' probability of block, learned from about ``fit_rows``
    URLs that rules judge; where rules judge none, it is one half and the verdict
    is allow. Null URLs and those without '://' have an empty host and path.
    """
    url = F.col(url_col)
    host, path = url_parts(url)
    rule, verdict = longest_rule(F.col("host"), F.col("path"), rules)
    parts = (pages.select(F.col(id_col).alias("id"), url.alias("url"), host.alias("host"), path.alias("path"))
             .withColumns({"rule": rule, "ruled": verdict, "suffix": F.substring_index("host", ".", -1)}))
    suffixes = parts.groupBy("suffix").agg(
        F.log1p(F.count(F.lit(1))).alias("common"),
        F.avg(F.coalesce(F.startswith("url", F.lit("https")), F.lit(False)).cast("double")).alias("secure"))
    known = parts.join(suffixes, "suffix")
    inputs = ["url", "host", "path", "common", "secure"]
    sample = bounded_sample(known.where("ruled is not null"), "id", fit_rows).select(
        *inputs, (F.col("ruled") == "block").cast("double").alias("label")).toPandas().sort_values(
            ["url", "label"], ignore_index=True)
    model: Trees | None = fit_trees(lexical_matrix(*[sample[c] for c in inputs]), sample["label"].to_numpy(
        float)) if len(sample) else None

    def score(urls: pd.Series, hosts: pd.Series, paths: pd.Series, common: pd.Series,
              secure: pd.Series) -> pd.Series:
        return pd.Series(model.score(lexical_matrix(urls, hosts, paths, common, secure)))

    scored = known.withColumn("score", F.pandas_udf(score, "double")(*inputs) if model else F.lit(0.5))
    judged = F.coalesce("ruled", F.when(F.col("score") > 0.5, "block").otherwise("allow"))
    return scored.select("id", "host", "path", "rule", "score", judged.alias("verdict"))
