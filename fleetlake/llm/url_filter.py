"""Filters URLs by rules and, where no rule fits, by a tree of path templates.

The tree has a host's path segments as branches. Segments that vary, such as
numbers, are generalised into wildcards. Sibling branches whose labelled shares
cannot be told apart statistically are merged into a wildcard as well, from the
deepest level up. What is left are templates, each rejected if the smoothed
share of bad pages among its labelled ones is too high.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.common import UPPER, written

#: What makes a text of a page, in this order: no elements around the article, lines where blocks end, no tags, single blanks.
MARKUP = (
    (r"(?is)<(head|script|style|nav|header|footer)\b.*?</\1\s*>|<!--.*?-->", " "),
    (r"(?i)<br\b[^>]*>|</(p|div|li|tr|h[1-6])\s*>", "\n"), ("<[^>]*>", ""), (r"[ \t\r]+", " "), (r" ?\n\s*", "\n"), (r"^\s+|\s+$", ""),
)
VARIABLE = r"[0-9a-fA-F]{8,}(-[0-9a-fA-F]{4,})*|[0-9]+"


class Rule(NamedTuple):
    pattern: str  # host and path, as in "example.com/en/"
    verdict: str  # allow or block


RULES = (
    Rule("com/", "allow"), Rule("example.com/en/", "block"), Rule("www.example.com/en/", "allow"),
    Rule("net/es/", "block"), Rule("net/fr/", "block"),
)


def judge_urls(
    pages: DataFrame, rules: Sequence[Rule] = RULES, bad: Column | None = None, depth: int = 4, weight: float = 4.0,
    reject: float = 0.8,
) -> DataFrame:
    """One row per row of ``pages``: page_id, host, path, rule, verdict, template, purity.

    The longest rule that fits decides, and the templates decide on all other
    pages. ``bad``, a condition on the columns of ``pages``, labels the tree; where
    it is NULL, a page has no label. A template's purity is the bad share of its labelled pages, drawn
    towards that of the same template on all hosts, and that towards one half,
    by ``weight`` pages each; from ``reject`` on its pages are blocked. Without labels none are. Segments
    below ``depth`` count as one. A URL that is NULL or has no ``://`` has an
    empty host and path and is judged like any other.
    """
    label = F.lit(None).cast("boolean") if bad is None else bad
    urls = pages.select("page_id", *_host_and_path(F.col("url")), label.alias("bad_page"))
    judged = urls.withColumn("rule", _longest_rule(rules)).withColumn(
        "ruled", F.coalesce(*[F.when(F.col("rule") == r.pattern, F.lit(r.verdict)) for r in rules], F.lit(None))
    )
    segments = F.split(F.regexp_replace(F.expr("substring(path, 2)"), VARIABLE, "*"), "/", depth)
    shaped = judged.withColumns({f"s{i}": F.coalesce(F.get(segments, F.lit(i)), F.lit("")) for i in range(depth)})
    levels = [f"s{i}" for i in range(depth)]
    tree = written(
        shaped.groupBy("host", *levels).agg(
            F.count("bad_page").alias("labelled"), F.count_if("bad_page").alias("bad")
        ), "path-tree",
    )
    leaves = tree.select("host", *levels, *[F.col(s).alias(f"t{s}") for s in levels], "labelled", "bad")
    for level in reversed(range(depth)):
        leaves = written(merge_siblings(leaves, level, levels), "path-tree")  # each level reads the one below several times
    template = F.concat_ws("/", *[f"t{s}" for s in levels])
    leaves = leaves.withColumn("template", F.concat(F.lit("/"), F.regexp_replace(template, "/+$", "")))
    everywhere = leaves.groupBy("template").agg(F.sum("bad").alias("b"), F.sum("labelled").alias("n")).select(
        "template", ((F.col("b") + weight / 2) / (F.col("n") + weight)).alias("prior")
    )
    purity = leaves.groupBy("host", "template").agg(F.sum("bad").alias("b"), F.sum("labelled").alias("n")).join(
        everywhere, "template"
    ).select("host", "template", ((F.col("b") + weight * F.col("prior")) / (F.col("n") + weight)).alias("purity"))
    known = leaves.select("host", *levels, "template").join(purity, ["host", "template"])
    return shaped.join(known, ["host", *levels]).select(
        "page_id", "host", "path", "rule",
        F.coalesce("ruled", F.when(F.col("purity") >= reject, "block").otherwise("allow")).alias("verdict"),
        "template", "purity",
    )


def merge_siblings(leaves: DataFrame, level: int, levels: list[str]) -> DataFrame:
    """Turns the branches of one level into a wildcard where their bad share is close to that of all their siblings.

    Close means within two standard errors; a branch without labels gives no evidence and stays as it is.
    """
    parent = ["host", *[f"s{i}" for i in range(level)]]
    branch = f"s{level}"
    branches = leaves.groupBy(*parent, branch).agg(F.sum("labelled").alias("n"), F.sum("bad").alias("b"))
    families = branches.groupBy(*parent).agg(
        F.sum("n").alias("all_n"), F.sum("b").alias("all_b"), F.count(F.when(F.col("n") > 0, 1)).alias("siblings")
    )
    share = (F.col("all_b") + 1) / (F.col("all_n") + 2)
    close = (F.col("n") > 0) & (
        F.abs(F.col("b") / F.greatest("n", F.lit(1)) - share) <= 2 * F.sqrt(share * (1 - share) / F.greatest("n", F.lit(1)))
    )
    similar = branches.join(families, parent).select(
        *parent, branch, ((F.col("siblings") > 1) & (F.col(branch) != "") & close).alias("similar")
    )
    return leaves.join(similar, [*parent, branch]).withColumn(
        f"t{branch}", F.when(F.col("similar"), "*").otherwise(F.col(f"t{branch}"))
    ).drop("similar")


def page_text(html: Column) -> Column:
    """The words of a page without markup, menus and footers."""
    text = html
    for pattern, instead in MARKUP:
        text = F.regexp_replace(text, pattern, instead)
    for name, sign in (("lt", "<"), ("gt", ">"), ("quot", '"'), ("nbsp", " "), ("amp", "&")):
        text = F.replace(text, F.lit(f"&{name};"), F.lit(sign))
    return text


def _host_and_path(url: Column) -> tuple[Column, Column]:
    after = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))
    host = F.translate(F.regexp_extract(after, r"^[^/?#]*", 0), UPPER, UPPER.lower())
    return host.alias("host"), F.regexp_extract(after, r"(?s)^[^/?#]*([^?#]*)", 1).alias("path")


def _longest_rule(rules: Sequence[Rule]) -> Column:
    """The pattern of the longest rule that fits a host, or one it is a subdomain of, and the start of the path."""
    fits = []
    for rule in sorted(rules, key=lambda r: -len(r.pattern)):
        host, slash, path = rule.pattern.partition("/")
        on_host = (F.col("host") == host) | F.col("host").endswith("." + host)
        fits.append(F.when(on_host & F.col("path").startswith(slash + path), F.lit(rule.pattern)))
    return F.coalesce(*fits, F.lit(None).cast("string"))
