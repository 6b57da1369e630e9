"""Allow or block web pages by their URL.

Rules name a host and the start of a path, hold for all subdomains, and the longest one that fits
decides. URLs that no rule fits are judged by gradient-boosted trees, trained on those that a rule
decides. The trees see lexical features only: lengths, depth, share of digits, entropy, parameters,
and statistics of all URLs with the same host ending.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mobilytics.llm.sampling import labelled_sample

RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}
TRAINING_URLS = 50_000

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)(.*)$"


def _rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, or null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        domain, slash, start = rule.partition("/")
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(slash + start)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def _entropy(text: Column) -> Column:
    """Bits for each character of a text, from the text's own character counts."""
    share = lambda c: (F.length(text) - F.length(F.replace(text, c, F.lit("")))) / F.length(text)
    return F.aggregate(F.array_distinct(F.split(text, "")), F.lit(0.0), lambda total, c: total - F.when(c != "", share(c) * F.log2(share(c))).otherwise(0.0))


def _features(pages: DataFrame) -> tuple[DataFrame, list[str]]:
    url, host, path, rest = F.coalesce("url", F.lit("")), F.col("host"), F.col("path"), F.col("rest")
    lexical = {
        "url_length": F.length(url), "host_length": F.length(host), "path_length": F.length(path),
        "host_depth": F.size(F.split(host, r"\.")), "path_depth": F.size(F.split(path, "/")) - 1,
        "digit_ratio": F.length(F.regexp_replace(url, "[^0-9]", "")) / F.greatest(F.length(url), F.lit(1)),
        "host_dashes": F.length(F.regexp_replace(host, "[^-]", "")), "parameters": F.size(F.split(rest, "=")) - 1,
        "fragment": rest.contains("#").cast("int"), "entropy": F.when(url == "", 0.0).otherwise(_entropy(url)), "host_entropy": F.when(host == "", 0.0).otherwise(_entropy(host)),
    }
    pages = pages.withColumns({k: v.cast("double") for k, v in lexical.items()}).withColumn("ending", F.regexp_extract(host, r"[^.]*$", 0))
    endings = pages.groupBy("ending").agg(
        F.log10(F.count("*")).alias("ending_urls"), F.avg("path_depth").alias("ending_depth"), F.avg("parameters").alias("ending_parameters"), F.avg("host_length").alias("ending_length")
    )
    return pages.join(endings, "ending"), [*lexical, *(c for c in endings.columns if c != "ending")]


def judge_urls(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", rules: dict[str, str] | None = None, training_urls: int = TRAINING_URLS) -> DataFrame:
    """id, ``host``, ``path``, ``rule``, ``verdict`` and the trees' ``block_score`` for every row.

    A null URL, or one without ``://``, has an empty host and path and fits no rule. Repeated rows give
    repeated results and other columns are ignored. At most about ``training_urls`` distinct URLs that rules
    decide train the trees; if rules decide all of them alike, or none, the rest are allowed.
    """
    rules = RULES if rules is None else rules
    parts = pages.select(pages[id_col].alias("id"), pages[url_col].cast("string").alias("url"))
    part = lambda k: F.coalesce(F.regexp_extract("url", PARTS, k), F.lit(""))
    parts = parts.withColumns({"host": F.translate(part(1), UPPER, LOWER), "path": part(2), "rest": part(3)})
    parts = parts.withColumn("rule", _rule(F.col("host"), F.col("path"), rules))
    by_rule = F.lit(None).cast("string")
    for rule, verdict in rules.items():
        by_rule = F.when(F.col("rule") == rule, verdict).otherwise(by_rule)
    parts = parts.withColumn("by_rule", by_rule)

    described, names = _features(parts)
    described = VectorAssembler(inputCols=names, outputCol="features").transform(described)
    labelled = described.where("rule is not null").select("url", "features", (F.col("by_rule") == "block").cast("double").alias("label"))
    sample, _, kinds = labelled_sample(labelled.dropDuplicates(["url"]), "url", "label", training_urls)
    if kinds == 2:
        model = GBTClassifier(maxIter=12, maxDepth=4, stepSize=0.3, seed=1).fit(sample)
        score = vector_to_array("probability")[1]
        described = model.transform(described)
    else:
        score = F.lit(0.0)
    judged = described.withColumn("block_score", score)
    verdict = F.coalesce("by_rule", F.when(F.col("block_score") > 0.5, "block").otherwise("allow"))
    return judged.select(F.col("id").alias(id_col), "host", "path", "rule", verdict.alias("verdict"), "block_score")


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, deciding rule and verdict for the URL of every page."""
    return judge_urls(spark.read.parquet(f"{folder}/pages.parquet"))
