"""URL filter: host and path rules first, then a ratio of two character language models."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm.text import ascii_lower


@dataclass(frozen=True)
class Rule:
    """Verdict for a host, its subdomains and the paths that begin with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(self.path)


def address(url: str | None) -> str:
    """What the models read: the URL without its scheme, digits as 0, between end marks."""
    return "\x02" + re.sub("[0-9]", "0", (url or "").partition("://")[2].lower()) + "\x03"


class MarkovModel:
    """Next-character probabilities from contexts of up to ``order`` characters.

    Each context is blended with the next shorter one by the number of
    different characters seen after it (Witten and Bell, 1991), so a long
    context counts only where it was seen often.
    """

    def __init__(self, urls: Sequence[str], order: int = 5):
        self.order = order
        self.follows: Counter = Counter()
        for url in urls:
            for end in range(1, len(url)):
                for size in range(min(order, end) + 1):
                    self.follows[url[end - size : end], url[end]] += 1
        self.seen: Counter = Counter()
        self.kinds: Counter = Counter()
        for (context, _), count in self.follows.items():
            self.seen[context] += count
            self.kinds[context] += 1

    def score(self, url: str) -> float:
        """Mean log-probability of the characters."""
        total = 0.0
        for end in range(1, len(url)):
            chance = 1 / 256
            for size in range(min(self.order, end) + 1):
                context = url[end - size : end]
                if context not in self.seen:
                    break
                kinds = self.kinds[context]
                chance = (self.follows.get((context, url[end]), 0) + kinds * chance) / (self.seen[context] + kinds)
            total += log(chance)
        return total / max(len(url) - 1, 1)


@dataclass(frozen=True)
class UrlRatio:
    """How much better the model of accepted URLs explains a URL than that of rejected ones."""

    accepted: MarkovModel
    rejected: MarkovModel
    threshold: float

    def score(self, url: str | None) -> float:
        text = address(url)
        return self.accepted.score(text) - self.rejected.score(text)


def fit_url_ratio(labelled: DataFrame, sample: int = 10_000, order: int = 5, false_blocks: float = 0.01) -> UrlRatio | None:
    """Fit on at most ``sample`` URLs of each verdict (columns ``url``, ``verdict``).

    The sample is the URLs with the smallest hashes. A fifth of it is held back
    to set the threshold: at most ``false_blocks`` of the held-back accepted
    URLs score below it. None if either verdict has too few URLs to fit.
    """
    parts = {}
    for verdict in ("allow", "block"):
        chosen = labelled.filter((F.col("verdict") == verdict) & F.col("url").isNotNull()).select("url")
        rows = chosen.distinct().orderBy(F.xxhash64("url"), "url").limit(sample).collect()
        parts[verdict] = [address(row.url) for row in rows]
    if min(map(len, parts.values())) < 10:
        return None
    fitted = {verdict: MarkovModel([u for i, u in enumerate(urls) if i % 5], order) for verdict, urls in parts.items()}
    held = [fitted["allow"].score(url) - fitted["block"].score(url) for url in parts["allow"][::5]]
    return UrlRatio(fitted["allow"], fitted["block"], min(0.0, float(np.quantile(held, false_blocks))))


def _scores(batches: Iterator[pa.RecordBatch], ratio: UrlRatio) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        scores = [None if rule else ratio.score(url) for url, rule in zip(batch["url"].to_pylist(), batch["rule"].to_pylist(), strict=True)]
        columns = {name: batch.column(name) for name in batch.schema.names}
        yield pa.RecordBatch.from_pydict(columns | {"score": pa.array(scores, pa.float64())})


def filter_urls(
    pages: DataFrame, rules: Sequence[Rule], id_column: str = "page_id", url_column: str = "url", **fit_options
) -> DataFrame:
    """Verdict of each page's URL: ``host``, ``path``, ``rule``, ``verdict`` and ``score``.

    The longest fitting rule decides. URLs without a rule get the score of
    ``fit_url_ratio``, fitted on the URLs that rules decide; below its threshold
    they are blocked. Without enough such URLs all others are allowed.

    Null URLs and URLs without '://' have an empty host and path. One row per
    input row. Other columns are ignored, whatever their names.
    """
    url = F.coalesce(F.col(url_column), F.lit(""))
    pattern = "(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = F.col("host"), F.col("path")
    longest_first = sorted(rules, key=lambda rule: -len(rule.name))
    named = F.coalesce(F.lit(None).cast("string"), *[F.when(r.fits(host, path), r.name) for r in longest_first])
    verdicts = F.coalesce(F.lit(None).cast("string"), *[F.when(F.col("rule") == r.name, r.verdict) for r in rules])
    judged = (
        pages.select(
            F.col(id_column).alias("id"),
            F.col(url_column).alias("url"),
            ascii_lower(F.regexp_extract(url, pattern, 1)).alias("host"),
            F.regexp_extract(url, pattern, 2).alias("path"),
        )
        .withColumn("rule", named)
        .withColumn("verdict", verdicts)
        .withColumn("score", F.lit(None).cast("double"))
    )
    ratio = fit_url_ratio(judged, **fit_options)
    threshold = 0.0
    if ratio:
        threshold = ratio.threshold
        judged = judged.mapInArrow(lambda batches: _scores(batches, ratio), judged.schema)
    by_score = F.when(F.col("score") < threshold, "block").otherwise("allow")
    return judged.select(
        F.col("id").alias(id_column), "host", "path", "rule", F.coalesce("verdict", by_score).alias("verdict"), "score"
    )
