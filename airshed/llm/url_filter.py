"""Allow or block web addresses: by rule where one fits, else by a learned judgement.

The learned part is a logistic regression on hashed character n-grams of host
and path, trained from a small table of labelled addresses.  Crawl lists name
far more hosts than any rule list, and their names share telling parts.

Nulls and odd rows: an address that is null or has no ``://`` has an empty host
and path, which fit no rule and hold no n-gram, so the bias alone decides; a
null id passes through; repeated rows are judged row by row; an empty table
gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Buckets that n-grams are hashed to.
BUCKETS = 1 << 16
#: Lengths of the n-grams.
SIZES = (3, 4, 5)
#: Labelled addresses that training reads at most.  The table is small by intent.
MOST_LABELLED = 100_000


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A to Z lower-cased) and path of an address; both empty if it is null or has no ``://``."""
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def fitting_rule(rules: Sequence[tuple[str, str]], host: Column, path: Column) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``, or null.

    A rule such as ``example.com/en/`` fits the host, its subdomains, and every
    path that starts with the rule's.
    """
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def ngrams(host: str, path: str) -> np.ndarray:
    """Buckets of the distinct n-grams of a host and of a path; the two never share an n-gram."""
    found = []
    for part, text in enumerate((f"^{host}$" if host else "", path)):
        codes = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64)
        for size in SIZES:
            if len(codes) >= size:
                grams = np.full(len(codes) - size + 1, 2 * size + part, np.uint64)
                for k in range(size):
                    grams = grams * np.uint64(0x9E3779B97F4A7C15) + codes[k: k + len(grams)]
                found.append((grams ^ (grams >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(48))
    return np.unique(np.concatenate(found)).astype(np.int64) if found else np.zeros(0, np.int64)


class UrlModel:
    """Weights per bucket; the score of an address is the probability that it should be blocked."""

    def __init__(self) -> None:
        self.weights, self.bias = np.zeros(BUCKETS, np.float32), 0.0

    def fit(self, hosts: Sequence[str], paths: Sequence[str], blocked: Sequence[bool], steps: int = 300) -> UrlModel:
        """Full-batch gradient descent on the logistic loss, both labels weighing the same, with a small ridge."""
        rows = [ngrams(h, p) for h, p in zip(hosts, paths)]
        row = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
        gram, share = np.concatenate(rows), np.repeat([1 / np.sqrt(max(len(r), 1)) for r in rows], [len(r) for r in rows])
        wanted = np.asarray(blocked, float)
        weight = np.where(wanted > 0, 0.5 / max(wanted.sum(), 1), 0.5 / max((1 - wanted).sum(), 1))
        weights, bias = np.zeros(BUCKETS), 0.0
        for _ in range(steps):
            logit = np.bincount(row, share * weights[gram], len(rows)) + bias
            off = weight * (1 / (1 + np.exp(-logit)) - wanted)
            weights -= 10 * (np.bincount(gram, share * off[row], BUCKETS) + 1e-4 * weights)
            bias -= off.sum()
        self.weights, self.bias = weights.astype(np.float32), float(bias)
        return self

    def score(self, host: str, path: str) -> float:
        grams = ngrams(host, path)
        logit = self.weights[grams].sum() / np.sqrt(max(len(grams), 1)) + self.bias
        return float(1 / (1 + np.exp(-logit)))


def train(labelled: DataFrame) -> UrlModel:
    """Fit on rows of ``url`` and ``blocked``, at most ``MOST_LABELLED`` of them; a larger table is an error."""
    rows = labelled.where("url is not null and blocked is not null").select(
        *[c.alias(n) for c, n in zip(host_and_path(F.col("url")), ("host", "path"))], "blocked",
    ).limit(MOST_LABELLED + 1).toPandas()
    if len(rows) > MOST_LABELLED:
        raise ValueError(f"more than {MOST_LABELLED} labelled addresses; train on a sample of them")
    if rows.empty:
        raise ValueError("no labelled addresses")
    return UrlModel().fit(rows["host"], rows["path"], rows["blocked"])


def judge(pages: DataFrame, rules: Sequence[tuple[str, str]], labelled: DataFrame, id_col: str = "page_id") -> DataFrame:
    """Per page its ``host``, ``path``, fitting ``rule``, ``verdict`` and ``block_score``.

    ``rules`` are pairs of ``allow`` or ``block`` and the rule, a list short
    enough to be part of the plan.
    """
    model = pages.sparkSession.sparkContext.broadcast(train(labelled))

    @F.pandas_udf("double")
    def block_score(parts: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for hosts, paths in parts:
            yield pd.Series([model.value.score(h, p) for h, p in zip(hosts, paths)], dtype="float64")

    host, path = host_and_path(F.col("url"))
    read = pages.select(F.col(id_col), host.alias("host"), path.alias("path"))
    ruled = read.withColumn("fit", fitting_rule(rules, F.col("host"), F.col("path")))
    scored = ruled.withColumn("block_score", block_score("host", "path"))
    learned = F.when(F.col("block_score") >= 0.5, "block").otherwise("allow")
    return scored.select(
        id_col, "host", "path", F.col("fit.rule").alias("rule"), F.coalesce("fit.verdict", learned).alias("verdict"), "block_score")
