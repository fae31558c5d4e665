"""Verdicts on URLs: fixed rules first, gradient-boosted trees for the URLs that no rule covers.

The URLs that rules judge are the labelled examples the trees learn from. The trees see how a URL is
written, never which rule fits: its length, depth, digits, entropy and parameters, and how often the
rules block the URLs with its host's suffix. Everything runs as DataFrame operations in the JVM.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fhirline.llm.shared import saved
from fhirline.sources.tables import read_table

ALLOW, BLOCK = "allow", "block"
#: Host and path prefix of each rule, and its verdict.
RULES = {"org/": ALLOW, "example.org/es/": BLOCK, "example.org/en/1": BLOCK, "com/fr/": ALLOW, "com/de/": BLOCK}
#: Expected number of labelled URLs the trees are fitted on; suffix statistics count all of them.
SAMPLE_URLS = 20_000
TREES, DEPTH = 15, 4
#: Labelled URLs that a suffix needs before its own share of blocked ones outweighs the overall share.
SUFFIX_PRIOR = 20.0
FEATURES = ["length", "depth", "digit_ratio", "entropy", "parameters", "host_labels", "suffix_blocked", "suffix_known"]


def host_of(url: Column) -> Column:
    """From the first '://' to the next '/', '?' or '#', in lower case; empty without '://'."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """From the end of the host to the next '?' or '#'; empty without '://'."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits: its host or a subdomain of it, and a path that begins like its own."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):  # the last, longest rule is asked first
        rule_host, slash, rest = rule.partition("/")
        fits = ((host == rule_host) | host.endswith(f".{rule_host}")) & path.startswith(slash + rest)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def entropy(text: Column) -> Column:
    """Bits for each character of the text, from the text's own character counts; 0 if it is empty."""
    size = F.char_length(text)
    share = lambda c: (size - F.char_length(F.replace(text, c, F.lit("")))) / size
    return F.when(size > 0, F.aggregate(
        F.array_distinct(F.split(text, "")), F.lit(0.0), lambda total, c: F.when(c == "", total).otherwise(total - share(c) * F.log2(share(c))))).otherwise(0.0)


def lexical_features(url: Column, host: Column, path: Column) -> dict[str, Column]:
    size = F.char_length(url)
    return {
        "length": size.cast("double"),
        "depth": F.regexp_count(path, F.lit("/[^/]")).cast("double"),
        "digit_ratio": F.when(size > 0, F.regexp_count(url, F.lit("[0-9]")) / size).otherwise(0.0),
        "entropy": entropy(url),
        "parameters": F.regexp_count(F.regexp_extract(url, r"(?s)\?([^#]*)", 1), F.lit("[^&]+")).cast("double"),
        "host_labels": F.regexp_count(host, F.lit(r"[^.]+")).cast("double"),
    }


def judge(pages: DataFrame, rules: dict[str, str], url_column: str = "url", sample_urls: int = SAMPLE_URLS) -> DataFrame:
    """`pages` with host, path, rule, verdict (allow or block) and block_score (0 to 1, null under a rule).

    A null URL counts as empty and is judged by the trees. If the rules label no URL, all others are
    allowed; if they label all alike, the others get that verdict. Columns of the new names are replaced.
    """
    pages = pages.drop("host", "path", "rule", "verdict", "block_score", "_features", "_url")
    url = F.coalesce(F.col(url_column), F.lit(""))
    rows = pages.withColumn("_url", url).withColumns({"host": host_of(F.col("_url")), "path": path_of(F.col("_url"))}) \
        .withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    blocked = F.create_map(*[F.lit(x) for rule, verdict in rules.items() for x in (rule, float(verdict == BLOCK))])[F.col("rule")]
    suffix = F.substring_index("host", ".", -1)

    labelled = rows.where("rule is not null").select(suffix.alias("_suffix"), blocked.alias("label"))
    suffixes = saved(labelled.groupBy("_suffix").agg(F.count(F.lit(1)).alias("_labelled"), F.sum("label").alias("_blocked")), "suffixes")
    count, total = suffixes.agg(F.coalesce(F.sum("_labelled"), F.lit(0)), F.coalesce(F.sum("_blocked"), F.lit(0.0))).first()
    if total in (0, count):
        only = BLOCK if count and total else ALLOW
        verdict, score = F.lit(only), F.lit(float(only == BLOCK))
    else:
        known = F.coalesce(F.col("_labelled"), F.lit(0))
        rows = rows.withColumn("_suffix", suffix).join(suffixes, "_suffix", "left").withColumns(
            lexical_features(F.col("_url"), F.col("host"), F.col("path")) | {
                "suffix_blocked": (F.coalesce("_blocked", F.lit(0.0)) + SUFFIX_PRIOR * total / count) / (known + SUFFIX_PRIOR),
                "suffix_known": F.log1p(known)})
        rows = VectorAssembler(inputCols=FEATURES, outputCol="_features").transform(rows)
        # As many of either verdict; weights give the verdicts their shares back.
        share = F.when(blocked == 1, min(1.0, sample_urls / 2 / total)).otherwise(min(1.0, sample_urls / 2 / (count - total)))
        picked = F.pmod(F.xxhash64(*pages.columns), F.lit(1_000_000)) < share * 1_000_000
        sample = saved(rows.where("rule is not null").where(picked).select(
            "_features", blocked.alias("label"), (1 / share).alias("weight")), "labelled-urls")
        trees = GBTClassifier(featuresCol="_features", labelCol="label", weightCol="weight", maxIter=TREES, maxDepth=DEPTH,
                              seed=1, predictionCol="_prediction").setRawPredictionCol("_raw").setProbabilityCol("_probability").fit(sample)
        rows = trees.transform(rows)
        verdict, score = F.when(F.col("_prediction") == 1, BLOCK).otherwise(ALLOW), vector_to_array("_probability")[1]
    ruled = F.when(blocked == 1, BLOCK).when(blocked == 0, ALLOW)
    return rows.withColumns({"verdict": F.coalesce(ruled, verdict), "block_score": F.when(F.col("rule").isNull(), score)}) \
        .select(*pages.columns, "host", "path", "rule", "verdict", "block_score")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by its URL."""
    return judge(read_table(spark, data_dir, "pages").select("page_id", "url"), RULES).drop("url")
