"""URL filters: host and path rules first, then gradient-boosted trees on lexical features.

Everything runs as DataFrame expressions and Spark's own tree learner, without Python workers.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"
FEATURES = ("length", "depth", "digits", "entropy", "parameters", "labels", "host_length", "suffix_rate")


@dataclass(frozen=True)
class Rule:
    """``verdict`` for a host with all its subdomains, below a path prefix such as ``/en/``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith("." + self.host)) & path.startswith(self.path)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty if it is null or has no ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url)))
    rest = F.coalesce(rest, F.lit(""))
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), ascii_uppercase, ascii_lowercase)
    return host, F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def with_rules(urls: DataFrame, rules: Sequence[Rule], key: str, url: str) -> DataFrame:
    """Key, url, host, path, and the name and verdict of the longest rule that fits."""
    host, path = host_and_path(F.col(url))
    parts = urls.select(F.col(key), F.col(url).alias("url"), host.alias("host"), path.alias("path"))
    longest = sorted(rules, key=lambda r: (-len(r.name), -len(r.host), r.name))
    fits = [F.when(r.fits(F.col("host"), F.col("path")), F.struct(F.lit(r.name).alias("rule"), F.lit(r.verdict).alias("verdict"))) for r in longest]
    fit = F.coalesce(*fits) if fits else F.lit(None).cast("struct<rule: string, verdict: string>")
    return parts.withColumn("fit", fit).select("*", "fit.rule", F.col("fit.verdict").alias("ruled")).drop("fit")


def _entropy(text: Column) -> Column:
    """Bits per character."""
    size = F.length(text)
    count = lambda c: size - F.length(F.replace(text, c, F.lit("")))
    each = F.transform(F.array_distinct(F.split(text, "")), lambda c: F.when(c != "", count(c) * F.log2(count(c))).otherwise(0.0))
    return F.when(size > 0, F.log2(size) - F.aggregate(each, F.lit(0.0), lambda a, x: a + x) / size).otherwise(0.0)


class UrlClassifier:
    """Trees over lexical features; ``suffix_rates`` has the share of blocked URLs by last host label."""

    def __init__(self, model: GBTClassificationModel | None, suffix_rates: dict[str, float], prior: float):
        self.model, self.suffix_rates, self.prior = model, suffix_rates, prior

    @classmethod
    def learn(cls, labelled: DataFrame, most: int = 20_000, suffixes: int = 200) -> UrlClassifier:
        """Learn from rows with ``url``, ``host``, ``path`` and ``blocked`` (0.0 or 1.0).

        Of more than ``most`` rows, a share picked by the URL's hash is used, ``most`` on average.
        Rates are kept for the ``suffixes`` commonest last labels. If the rows have one class
        only, or there are none, no trees are grown and the prior decides.
        """
        share = min(1.0, most / max(1, labelled.count()))
        sample = labelled.where(F.pmod(F.xxhash64("url"), F.lit(1_000_000)) < int(share * 1_000_000)).cache()
        n, blocked = sample.agg(F.count("*"), F.coalesce(F.sum("blocked"), F.lit(0.0))).first()
        prior = blocked / n if n else 0.0
        rates = sample.groupBy(_suffix().alias("suffix")).agg(((F.sum("blocked") + prior) / (F.count("*") + 1)).alias("rate"), F.count("*").alias("n"))
        top = {r["suffix"]: r["rate"] for r in rates.orderBy(F.desc("n"), "suffix").limit(suffixes).collect()}
        learned = cls(None, top, prior)
        if 0 < blocked < n:
            trees = GBTClassifier(featuresCol="features", labelCol="blocked", maxIter=12, maxDepth=4, seed=7)
            learned.model = trees.fit(learned._vectors(sample))
        sample.unpersist()
        return learned

    def _vectors(self, urls: DataFrame) -> DataFrame:
        url, path = F.coalesce("url", F.lit("")), F.col("path")
        rates = F.create_map(*[F.lit(x) for pair in self.suffix_rates.items() for x in pair]) if self.suffix_rates else None
        columns = {
            "length": F.length(url),
            "depth": F.length(path) - F.length(F.replace(path, F.lit("/"), F.lit(""))),
            "digits": F.regexp_count(url, F.lit("[0-9]")) / F.greatest(F.length(url), F.lit(1)),
            "entropy": _entropy(url),
            "parameters": F.regexp_count(url, F.lit("[?&][^=&#]+=")),
            "labels": F.size(F.split("host", r"\.")),
            "host_length": F.length("host"),
            "suffix_rate": F.coalesce(rates[_suffix()], F.lit(self.prior)) if rates is not None else F.lit(self.prior),
        }
        wide = urls.withColumns({name: columns[name].cast("double") for name in FEATURES})
        return VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(wide)

    def judge(self, urls: DataFrame) -> DataFrame:
        """Add ``learned``, the verdict of the trees."""
        if self.model is None:
            return urls.withColumn("learned", F.lit(BLOCK if self.prior > 0.5 else ALLOW))
        judged = self.model.transform(self._vectors(urls))
        return judged.withColumn("learned", F.when(F.col("prediction") == 1.0, BLOCK).otherwise(ALLOW)).select(*urls.columns, "learned")


def _suffix() -> Column:
    return F.substring_index("host", ".", -1)


def filter_urls(urls: DataFrame, rules: Sequence[Rule], key: str = "page_id", url: str = "url") -> DataFrame:
    """Judge every URL: the key, host, path, the rule that decided (else null) and the verdict.

    URLs that a rule decides are the labelled examples from which the trees learn to judge the
    others. A null URL has an empty host and path, fits no rule and is judged as an empty text.
    Repeated rows are judged alike. Other columns aren't read.
    """
    ruled = with_rules(urls, rules, key, url)
    labelled = ruled.where("ruled is not null").withColumn("blocked", (F.col("ruled") == BLOCK).cast("double"))
    judged = UrlClassifier.learn(labelled).judge(ruled)
    return judged.select(key, "host", "path", "rule", F.coalesce("ruled", "learned").alias("verdict"))
