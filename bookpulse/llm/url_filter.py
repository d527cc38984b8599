"""URL filter: explicit rules first, then templates of paths judged by purity.

Rules allow or block a host with all its subdomains below a path prefix.
URLs that no rule fits are judged by a path-template tree.  It is learned
from labelled pages: where a rule fits, its verdict is the label; elsewhere
a page counts as bad if its URL names a trade that ``SPAM_WORDS`` lists, or
if the text of its own ``html`` fails the heuristic quality rules.

1. Each path becomes a branch of templates, one for each of its segments.  Segments that
   vary (numbers, dates, long hexadecimal ids, slugs ending in a number)
   turn into wildcards, so ``/en/7817`` is ``/en/*``.
2. Sibling branches with statistically similar labels are merged: a
   template whose blocked share lies within two standard errors of its
   parent's is dropped, and its URLs are judged by the parent.
3. A URL is blocked if the smoothed blocked share of its deepest remaining
   template is at least ``BLOCK_SHARE``.  Each share is smoothed toward its
   parent's, the host towards all hosts, so templates without labels
   inherit a verdict instead of getting an arbitrary one.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bookpulse.llm.quality_rules import quality_rules
from bookpulse.llm.text_columns import ascii_lower


class UrlRule(NamedTuple):
    """``allow`` or ``block`` a host and its subdomains below a path prefix."""

    verdict: str
    host: str
    path: str


RULES = (
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)
PRIOR = 4.0          # labelled pages that a parent's share counts for
BLOCK_SHARE = 0.8
SALTS = 16           # tasks that the pages of one busy template are spread over
#: Words of hosts and paths that sell gambling, drugs, sex or advertisements.
SPAM_WORDS = ("ads", "adserver", "bet", "bets", "betting", "casino", "casinos", "escort", "payday",
              "pills", "poker", "porn", "sex", "slots", "viagra", "xxx")
#: Comments, scripts, styles and tags; an unclosed one reaches to the end.
MARKUP = r"(?is)<!--.*?(?:-->|\z)|<(script|style)\b.*?(?:</\1\s*>|\z)|</?[a-z][^>]*+>?"
VARIABLE = (r"^(?:[0-9][0-9._-]*|[0-9a-fA-F-]{12,}|.*[-_][0-9]+)"
            r"(?:\.[A-Za-z0-9]{1,5})?$")


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(url, F.lit(""))
    return ascii_lower(F.regexp_extract(url, pattern, 1)), F.regexp_extract(url, pattern, 2)


def fitting_rule(host: Column, path: Column, rules: tuple[UrlRule, ...] = RULES) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``; NULL if none."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"),
                                      F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def templates(path: Column) -> Column:
    """Templates of a whole path, from the root (``""``) to its last segment."""
    segments = F.array_remove(F.split(path, "/"), "")
    general = F.transform(segments, lambda s: F.when(s.rlike(VARIABLE), F.lit("*")).otherwise(s))
    return F.transform(F.sequence(F.lit(0), F.size(general)),
                       lambda i: F.array_join(F.slice(general, 1, i), "/"))


def labelled_branches(pages: DataFrame) -> DataFrame:
    """Labelled pages ``n`` and blocked ones ``b`` per ``host`` and ``branch``.

    ``pages`` has ``host``, ``path``, ``found`` (the fitting rule) and
    ``html``; pages without a rule, a listed word and ``html`` have no label.
    """
    words = F.split(ascii_lower(F.concat_ws("/", "host", "path")), "[^a-z0-9]+")
    spam = F.arrays_overlap(words, F.array(*[F.lit(w) for w in SPAM_WORDS]))
    ruled = pages.filter("found IS NOT NULL").select(
        "host", "path", (F.col("found.verdict") == "block").alias("blocked"))
    texts = pages.filter(F.col("found").isNull() & (F.col("html").isNotNull() | spam)).select(
        F.struct("host", "path", spam.alias("spam")).alias("doc_id"), F.regexp_replace("html", MARKUP, " ").alias("text"))
    judged = quality_rules(texts).select("doc_id.host", "doc_id.path",
                                         (F.col("doc_id.spam") | ~F.col("kept")).alias("blocked"))
    return ruled.unionByName(judged).groupBy("host", templates(F.col("path")).alias("branch")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if("blocked").alias("b"))


def judge_branches(branches: DataFrame, labelled: DataFrame, prior: float = PRIOR) -> DataFrame:
    """The template that decides on each branch, and its smoothed blocked ``share``.

    ``branches`` has distinct ``host`` and ``branch``, ``labelled`` is as
    ``labelled_branches`` gives it.  Each branch is walked from its root:
    a template's share is smoothed toward its parent's, and the deepest one
    that differs from its parent decides.  Branches on hosts without any
    label are left out.
    """
    counted = labelled.select("host", F.explode("branch").alias("template"), "n", "b").groupBy(
        "host", "template").agg(F.sum("n").alias("n"), F.sum("b").alias("b"))
    overall = labelled.agg(((F.coalesce(F.sum("b"), F.lit(0)) + 1)
                            / (F.coalesce(F.sum("n"), F.lit(0)) + 2)).alias("overall"))
    walked = (
        branches.select("host", "branch", F.posexplode("branch").alias("depth", "template"))
        .join(counted, ["host", "template"]).groupBy("host", "branch")
        .agg(F.sort_array(F.collect_list(F.struct("depth", "template", "n", "b"))).alias("levels"))
    )

    def step(parent: Column, level: Column) -> Column:
        up = parent["share"]
        share = (level["b"] + prior * up) / (level["n"] + prior)
        differs = (level["depth"] == 0) | (
            F.abs(level["b"] / level["n"] - up) > 2 * F.sqrt(up * (1 - up) / level["n"]))
        return F.struct(share.alias("share"), F.when(differs, level["template"]).otherwise(parent["template"]
                        ).alias("template"), F.when(differs, share).otherwise(parent["decided"]).alias("decided"))

    start = F.struct(F.col("overall").alias("share"), F.lit("").alias("template"), F.col("overall").alias("decided"))
    return walked.join(F.broadcast(overall)).select(
        "host", "branch", F.aggregate("levels", start, step).alias("last")).select(
        "host", "branch", "last.template", F.col("last.decided").alias("share"))


def url_filter(pages: DataFrame, rules: tuple[UrlRule, ...] = RULES,
               block_share: float = BLOCK_SHARE) -> DataFrame:
    """Verdict on the ``url`` of every page.

    Returns ``page_id``, ``host``, ``path``, ``rule`` (such as ``org/``, or
    NULL), ``verdict`` (``allow`` or ``block``), and for URLs without a rule
    the ``template`` that decided and its smoothed blocked ``share``.

    A NULL URL or one without ``://`` has an empty host and path, fits no
    rule and is judged with all others of its kind.  Repeated rows each get
    their verdict; other columns are ignored.  Without an ``html`` column
    only the rules give labels.  URLs on hosts without any labelled page are
    allowed: nothing speaks against them.
    """
    host, path = split_url(F.col("url"))
    html = F.col("html") if "html" in pages.columns else F.lit(None).cast("string")
    parsed = pages.select("page_id", host.alias("host"), path.alias("path"), html.alias("html")).withColumn(
        "found", fitting_rule(F.col("host"), F.col("path"), rules))
    branches = parsed.filter("found IS NULL").select("host", templates(F.col("path")).alias("branch")).distinct()
    judged = judge_branches(branches, labelled_branches(parsed)).withColumn(
        "salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    return (
        parsed.withColumn("branch", F.when(F.col("found").isNull(), templates(F.col("path"))))
        .withColumn("salt", F.pmod(F.xxhash64("page_id", "path"), F.lit(SALTS)).cast("int"))
        .join(judged, ["host", "branch", "salt"], "left")
        .select("page_id", "host", "path", "found.rule",
                F.coalesce("found.verdict", F.when(F.col("share") >= block_share, "block")
                           .otherwise("allow")).alias("verdict"),
                "template", "share")
    )
