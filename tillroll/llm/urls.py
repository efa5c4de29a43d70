"""Allowing and blocking URLs by rules and, where none fits, by boosted trees on lexical features."""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.checkpoints import checkpointed
from tillroll.llm.samples import bounded_sample

ALLOW, BLOCK = "allow", "block"
FEATURES = ("url_length", "host_length", "path_length", "depth", "labels", "digits", "entropy", "parameters", "hyphens",
            "suffix_rate", "suffix_count")


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host (ASCII letters in lower case) and the path; both empty for NULL or text without ``://``."""
    part = lambda group: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))
    return F.translate(part(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), part(2)


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule ``host/path`` whose host is that of the URL or above it and whose path begins the URL's."""
    found = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        at = rule.index("/")
        fits = F.concat(F.lit("."), host).endswith("." + rule[:at]) & path.startswith(rule[at:])
        found.append(F.when(fits, F.lit(rule)))
    return F.coalesce(*found, F.lit(None).cast("string"))


def lexical_features(url: Column, host: Column, path: Column) -> dict[str, Column]:
    """What the characters of a URL tell, as doubles; entropy is in bits per character."""
    text = F.coalesce(url, F.lit(""))
    size = F.greatest(F.length(text), F.lit(1))
    count = lambda of, pattern: F.regexp_count(of, F.lit(pattern))
    share = lambda c: (F.length(text) - F.length(F.replace(text, c, F.lit("")))) / size
    entropy = F.aggregate(F.array_distinct(F.split(text, "")), F.lit(0.0),
                          lambda total, c: total - F.when(share(c) > 0, share(c) * F.log2(share(c))).otherwise(0.0))
    found = {"url_length": F.length(text), "host_length": F.length(host), "path_length": F.length(path),
             "depth": count(path, "/[^/]"), "labels": count(host, r"[^.]+"), "digits": count(text, "[0-9]") / size,
             "entropy": entropy, "parameters": count(text, r"[?&][^=&#]+="), "hyphens": count(text, "[-_]")}
    return {name: value.cast("double") for name, value in found.items()}


def judged(urls: DataFrame, rules: dict[str, str], url: str = "url", sample: int = 20_000, trees: int = 12) -> DataFrame:
    """``urls`` with ``host``, ``path``, ``rule`` and ``verdict`` (replacing any such columns).

    ``rules`` maps ``host/path`` to ``allow`` or ``block``; the longest that
    fits decides. URLs decided by a rule are the labelled ones: boosted trees
    are fitted to about ``sample`` of them, and judge the URLs without a
    rule. Besides the characters they see how often the host's last label is
    blocked in the sample. Where the labelled URLs are all alike or absent
    there is nothing to learn, and URLs without a rule get the one verdict
    seen, or ``allow``. Every row is returned once, NULL and empty URLs too.
    """
    host, path = host_and_path(F.col("_row")[url])
    known = (urls.select(F.struct("*").alias("_row")).withColumn("host", host).withColumn("path", path)
             .withColumn("rule", fitting_rule(F.col("host"), F.col("path"), rules))
             .withColumn("_suffix", F.substring_index("host", ".", -1)))
    verdict = F.coalesce(*[F.when(F.col("rule") == r, F.lit(v)) for r, v in rules.items()], F.lit(None).cast("string"))
    known = known.withColumn("_ruled", verdict)

    labelled = known.where("rule is not null").select(F.col("_row")[url].alias("url"), "host", "path", "_suffix",
                                                      (F.col("_ruled") == BLOCK).cast("double").alias("label"))
    fitted = checkpointed(bounded_sample(labelled, "url", sample).coalesce(4))
    seen = [r.label for r in fitted.select("label").distinct().collect()]
    if len(seen) < 2:
        other = F.lit(BLOCK if seen == [1.0] else ALLOW)
        return _named(known.withColumn("verdict", F.coalesce("_ruled", other)), urls)

    # The sample bounds the number of suffixes, so this table is safe to broadcast.
    suffixes = checkpointed(fitted.groupBy("_suffix").agg(((F.sum("label") + 1) / (F.count("*") + 2)).alias("suffix_rate"),
                                                          F.count("*").cast("double").alias("suffix_count")).coalesce(1))
    columns = VectorAssembler(inputCols=list(FEATURES), outputCol="_features")

    def with_features(rows: DataFrame, url: Column) -> DataFrame:
        rows = rows.join(F.broadcast(suffixes), "_suffix", "left").fillna({"suffix_rate": 0.5, "suffix_count": 0.0})
        return columns.transform(rows.withColumns(lexical_features(url, F.col("host"), F.col("path"))))

    train = checkpointed(with_features(fitted, F.col("url")).select("_features", "label"))
    model = GBTClassifier(featuresCol="_features", maxIter=trees, maxDepth=4, seed=5).fit(train)
    scored = model.transform(with_features(known, F.col("_row")[url]))
    learned = F.when(vector_to_array("probability")[1] >= 0.5, BLOCK).otherwise(ALLOW)
    return _named(scored.withColumn("verdict", F.coalesce("_ruled", learned)), urls)


def _named(rows: DataFrame, urls: DataFrame) -> DataFrame:
    new = ("host", "path", "rule", "verdict")
    return rows.select(*[F.col("_row")[c].alias(c) for c in urls.columns if c.lower() not in new], *new)
