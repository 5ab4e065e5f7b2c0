"""Judge pages by URL rules, carried over to addresses that lead to the same page."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cropcast.llm.support import connected_components, join_sized, lower_ascii, read_table

RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"),
         ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def url_host(url: Column) -> Column:
    """Host: what follows the first `://` up to a slash, question or number sign, in lower case."""
    return F.coalesce(lower_ascii(F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0)), F.lit(""))


def url_path(url: Column) -> Column:
    """Path: what follows the host up to a question or number sign."""
    return F.coalesce(F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url)))


def match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """The longest rule that fits each url.

    `urls` has distinct (url, host, path), `rules` has (host, path, verdict). A
    rule fits its host and all subdomains where the path starts with the rule's.
    Returns (url, rule, verdict) for urls with a rule.
    """
    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)),
                           lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    rules = rules.select(F.col("host").alias("rule_host"), F.col("path").alias("rule_path"), "verdict").distinct()
    asked = urls.filter("host <> ''").select("url", "path", F.explode(suffixes).alias("rule_host"))
    found = join_sized(asked, rules, "rule_host", "inner").filter(F.expr("startswith(path, rule_path)"))
    rule = F.concat("rule_host", "rule_path")
    # On equal length an allow rule comes first.
    best = F.max(F.struct(F.length(rule).alias("length"), (F.col("verdict") == "allow").alias("allow"),
                          rule.alias("rule"), "verdict"))
    return found.groupBy("url").agg(best.alias("best")).select("url", "best.rule", "best.verdict")


def page_links(pages: DataFrame) -> DataFrame:
    """Edges (a, b) from each page's url to the addresses it declares to be the same page.

    These are the targets of redirects by a refresh tag and of canonical-link
    tags, without fragment. Relative targets are resolved against the page's url;
    `..` is kept as written. Targets of other schemes, such as `mailto:`, and
    pages whose url is null or has no `://` give no edge.
    """
    def target(tag: str, inside: str) -> Column:
        link = F.regexp_replace(F.regexp_extract(F.regexp_extract("html", tag, 0), inside, 1), r"^\./|#.*$", "")
        scheme = F.regexp_extract("url", r"^[^:]*:", 0)
        root = F.regexp_extract("url", r"^[^:]*://[^/?#]*", 0)
        page = F.regexp_extract("url", r"^[^?#]*", 0)
        folder = F.concat(root, F.regexp_extract(url_path(F.col("url")), r"^.*/", 0))
        return (F.when(link == "", None).when(link.startswith("//"), F.concat(scheme, link))
                .when(link.startswith("/"), F.concat(root, link)).when(link.startswith("?"), F.concat(page, link))
                .when(link.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), F.when(link.contains("://"), link))
                .when(folder.endswith("/") & (folder != root), F.concat(folder, link))
                .otherwise(F.concat(root, F.lit("/"), link)))

    refresh = target(r"(?i)<meta\b[^>]*http-equiv=[\"']?refresh[^>]*>", r"(?i)url=[\"']?([^\"'>\s]+)")
    canonical = target(r"(?i)<link\b[^>]*rel=[\"']?canonical[^>]*>", r"(?i)href=[\"']?([^\"'>\s]+)")
    return (pages.filter(F.col("url").contains("://")).select(F.col("url").alias("a"), F.explode(F.array(refresh, canonical)).alias("b"))
            .filter("a <> b"))


def judge_pages(pages: DataFrame, rules: DataFrame, links: DataFrame) -> DataFrame:
    """Allow or block every page.

    A page's own longest rule decides. A page without one shares the verdict of
    the addresses it is connected with over `links` (a, b), at any distance:
    allow if any of them has an allow rule, else block if any has a block rule,
    else allow. The components are found by star contraction; no group of
    aliases is ever gathered in one place. Rules are matched against every
    address in `links` that has a `://`, also those that are no page here.

    `pages` has page_id and url. Returns page_id, host, path, rule and verdict,
    one row for each row of `pages`. A url that is null or has no `://` has an
    empty host and path, no rule, and its aliases' verdict.
    """
    groups = connected_components(links).withColumnRenamed("node", "url")
    urls = (pages.select("url").union(groups.select("url").filter(F.col("url").contains("://")))
            .filter("url is not null").distinct()
            .withColumn("host", url_host(F.col("url"))).withColumn("path", url_path(F.col("url"))))
    ruled = match_rules(urls, rules)
    verdicts = (groups.join(ruled, "url").groupBy("component")
                .agg(F.max(F.col("verdict") == "allow").alias("allowed")))
    shared = groups.join(verdicts, "component").select("url", "allowed")
    decided = (urls.select("url").join(ruled, "url", "left").join(shared, "url", "left")
               .select("url", "rule", F.coalesce("verdict", F.when(~F.col("allowed"), "block")).alias("verdict")))
    return (pages.select("page_id", "url").join(decided, "url", "left")
            .select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"), "rule",
                    F.coalesce("verdict", F.lit("allow")).alias("verdict")))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on every page under RULES."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    return judge_pages(pages, rules, page_links(pages))
