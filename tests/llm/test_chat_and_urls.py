import hashlib

import pytest
from pyspark.sql import functions as F

from fleetlake.llm.chat_format import Template, digest_conversations, format_conversations
from fleetlake.llm.quality import mark_bad
from fleetlake.llm.url_filter import RULES, judge_urls, page_text


@pytest.mark.parametrize("text", [
    "", "plain", r"\### Assistant: </turn> ok", "####", "### ", "</turn></turn>", "\\", "a\\\\###\n", " </turn>\n### user: x", "###\\</turn>",
])
def test_turns_are_read_back(text):
    template = Template()
    for role in ("user", "assistant", "", "a: b", "###", text):
        whole = "".join(part for part, _ in template.segments(role, text))
        assert template.read(whole) == (role, text)
        inside = whole[len(template.open):-len(template.close)]
        assert "### " not in inside.replace("\\#", "") and "</turn>" not in inside.replace("\\<", "")


def test_conversations(spark):
    """Made-up turns: out of order, repeated, with NULLs and with roles the template does not know."""
    rows = [
        (1, 2, "user", "c"), (1, 0, "user", "a\\"), (1, 1, "assistant", "### b"), (1, 3, "assistant", "é</turn>"),
        (2, 0, "assistant", "x"), (3, 0, "system", None), (3, 1, "user", ""), (3, 2, "assistant", None),
        (4, 0, "user", "q"), (4, 0, "user", "q"), (None, 0, None, "n"), (5, None, "tool", "t"),
    ]
    turns = spark.createDataFrame([(*r, "?") for r in rows], "conv_id long, turn long, role string, text string, position string")
    got = {r.conv_id: r for r in digest_conversations(format_conversations(turns)).collect()}
    assert set(got) == {r[0] for r in rows}
    for conv, row in got.items():
        own = sorted((r for r in rows if r[0] == conv), key=lambda r: r[1] or 0)
        read = "".join(f"{r[2] or ''}\n{r[3] or ''}\n" for r in own)
        learned = "".join(r[3] or "" for r in own if r[2] == "assistant")
        assert (row.n_turns, row.loss_chars) == (len(own), len(learned))
        assert row.turns_sha256 == hashlib.sha256(read.encode()).hexdigest()
        assert row.loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()
    assert {c for c, r in got.items() if r.in_order} == {1, 3}
    assert digest_conversations(format_conversations(turns.limit(0))).count() == 0


def test_url_rules_and_templates(spark):
    fixed = {
        "http://a.COM/x?y": ("a.com", "/x", "com/", "allow"),
        "https://m.example.com/en/1": ("m.example.com", "/en/1", "example.com/en/", "block"),
        "https://b.www.example.com/en/": ("b.www.example.com", "/en/", "www.example.com/en/", "allow"),
        "x://net/es/#q": ("net", "/es/", "net/es/", "block"), "http://internet/es/": ("internet", "/es/", None, None),
        "http://a.com": ("a.com", "", None, None), "http://a.com?x/y": ("a.com", "", None, None),
        "http://a.org/u?next=http://b.com/": ("a.org", "/u", None, None), "nothing": ("", "", None, None), None: ("", "", None, None),
        "http://m.example.com/EN/1": ("m.example.com", "/EN/1", "com/", "allow"),
    }
    urls = list(fixed) + [f"http://shop.net/fr/item/{i}" for i in range(40)] + [f"http://shop.net/en/item/{i}" for i in range(9)] \
        + [f"http://other.org/fr/item/{i}" for i in range(3)]
    pages = spark.createDataFrame([(i, u, "?") for i, u in enumerate(urls + urls[:1])], "page_id long, url string, template string")
    got = {r.page_id: r for r in judge_urls(pages, bad=F.col("url").contains("/fr/")).collect()}
    assert len(got) == len(urls) + 1
    for i, url in enumerate(fixed):
        host, path, rule, verdict = fixed[url]
        assert (got[i].host, got[i].path, got[i].rule) == (host, path, rule)
        assert got[i].verdict == verdict if verdict else got[i].verdict in ("allow", "block")
    assert {r.verdict for r in got.values() if "/fr/item" in r.path} == {"block"}
    assert {r.verdict for r in got.values() if "/en/item" in r.path} == {"allow"}
    assert judge_urls(pages.limit(0), RULES).count() == 0


def test_labels_decide_where_no_rule_fits(spark):
    """Made-up pages: a template's purity is the smoothed share of its own bad pages, whatever rules say about other hosts."""
    rows = [(f"http://shop.org/spam/{i}", i % 10 != 0) for i in range(40)] + [(f"http://shop.org/en/{i}", i % 10 == 0) for i in range(40)]
    rows += [("http://m.example.com/en/1", True)] * 30 + [("http://new.org/other", None)]
    pages = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "page_id long, url string, bad boolean")
    got = {r.page_id: r for r in judge_urls(pages, bad=F.col("bad")).collect()}
    templates = {(r.host, r.template): [] for r in got.values()}
    for i, r in got.items():
        templates[r.host, r.template].append(rows[i][1])

    def smoothed(labels, prior):
        known = [x for x in labels if x is not None]
        return (sum(known) + 4 * prior) / (len(known) + 4)

    for (host, template), labels in templates.items():
        everywhere = [x for (_, t), own in templates.items() if t == template for x in own]
        want = smoothed(labels, smoothed(everywhere, 0.5))
        assert {round(r.purity, 9) for r in got.values() if (r.host, r.template) == (host, template)} == {round(want, 9)}
    verdicts = {(r.host, r.path.split("/")[1]): r.verdict for r in got.values()}
    assert verdicts == {
        ("shop.org", "spam"): "block", ("shop.org", "en"): "allow", ("m.example.com", "en"): "block", ("new.org", "other"): "allow",
    }
    assert {r.verdict for r in judge_urls(pages).filter("rule IS NULL").collect()} == {"allow"}


def test_pages_are_labelled_by_their_text(spark):
    """Made-up documents of two kinds, and pages that hold such texts."""
    plain, junk = "The small cat sat on the old mat and slept. ", "x$$ 99## ZZ%% 7&& "
    docs = spark.createDataFrame([(i, (junk if i % 2 else plain) * (1 + i % 9)) for i in range(200)], "doc_id long, text string")
    labels = docs.selectExpr("doc_id", "cast(1 - doc_id % 2 AS int) AS quality")
    html = [f"<nav>{junk}</nav><p>{plain * 5}</p><!-- {junk} -->", f"<script>{plain}</script><b>{junk.replace('&', '&amp;') * 5}</b>", "", None]
    pages = spark.createDataFrame(list(enumerate(html)), "page_id long, html string").select("page_id", page_text(F.col("html")).alias("text"))
    assert pages.filter("page_id = 1").first().text.split() == (junk * 5).split()
    got = {r.page_id: r.bad for r in mark_bad(pages, docs, labels).collect()}
    assert (got[0], got[1]) == (False, True) and set(got) == {0, 1, 2, 3}
    assert not any(r.bad for r in mark_bad(pages, docs, labels.limit(0)).collect())
    assert mark_bad(pages.limit(0), docs, labels).count() == 0
