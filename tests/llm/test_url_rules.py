"""URL verdicts from listed and mined rules. All addresses are made up for the tests."""

from __future__ import annotations

from itertools import combinations

import pytest
from pyspark.sql import functions as F

from carelens.llm import url_rules
from carelens.llm.url_rules import ALLOW, BLOCK, ListedRule

LISTED = [ListedRule("net", "/", BLOCK), ListedRule("good.net", "/en/", ALLOW), ListedRule("good.org", "/", ALLOW)]


def judged(spark, urls, **options):
    rows = spark.createDataFrame([(i, url, "clash") for i, url in enumerate(urls)], "id int, url string, verdict string")
    found = url_rules.judge_urls(rows.repartition(3), LISTED, **options).orderBy("id").collect()
    return [(r.host, r.path, r.rule, r.verdict) for r in found]


@pytest.mark.parametrize(
    "url, expected",
    [
        ("http://WWW.Good.NET/en/1?q=/x#y", ("www.good.net", "/en/1", "good.net/en/", ALLOW)),
        ("http://notgood.net/en/1", ("notgood.net", "/en/1", "net/", BLOCK)),
        ("http://good.net/EN/1", ("good.net", "/EN/1", "net/", BLOCK)),
        ("http://net", ("net", "", None, ALLOW)),
        ("http://a.com?x=http://b.net/", ("a.com", "", None, ALLOW)),
        ("http://ÄB.com/\n#c", ("Äb.com", "/\n", None, ALLOW)),
        ("good.net/en/", ("", "", None, ALLOW)),
        ("", ("", "", None, ALLOW)),
        (None, ("", "", None, ALLOW)),
    ],
)
def test_parts_and_listed_rules(spark, url, expected):
    assert judged(spark, [url, url]) == [expected] * 2


def test_mined_rules_decide_what_the_list_leaves_open(spark):
    labelled = [f"http://site{i % 7}.net/casino/{i}" for i in range(30)] + [f"http://good.org/news/{i}" for i in range(30)]
    *_, bad, fine, new = judged(spark, labelled + ["http://x.com/casino/1", "http://x.com/news/1", "http://x.com/other"])
    assert (bad[3], fine[3], new[3]) == (BLOCK, ALLOW, ALLOW)
    assert bad[2] is None


def test_the_end_of_long_urls_is_mined_too(spark):
    words = [f"{a}{b}" for a in "abcdef" for b in "vwxyz"]
    long = "/".join(words)
    labelled = [f"http://{host}/{long}/{last}" for host, last in (("a.net", "casino"), ("good.org", "news")) for _ in range(20)]
    # Words of both verdicts that don't always come together, and the two that tell them apart at the end.
    labelled += [f"http://{host}/{words[0]}" for host in ("a.net", "good.org")]
    *_, bad, fine = judged(spark, labelled + [f"http://x.com/{long}/casino", f"http://x.com/{long}/news"])
    assert (bad[3], fine[3]) == (BLOCK, ALLOW)


def test_pairs_at_the_end_decide_as_pairs_do(spark):
    filler = "/".join(f"{a}{b}" for a in "abcd" for b in "vwxyz")
    # Neither word decides alone; both together are always blocked.
    ends = [("a.net", "win/cash")] * 20 + [("good.org", "win")] * 20 + [("good.org", "cash")] * 20
    labelled = [f"http://{host}/{filler}/{end}" for host, end in ends]
    *_, both, one = judged(spark, labelled + ["http://x.com/win/cash", "http://x.com/win"])
    assert (both[3], one[3]) == (BLOCK, ALLOW)


def test_rules_equal_those_counted_by_hand(spark):
    examples = [(["a", "b"], BLOCK)] * 9 + [(["a"], ALLOW)] * 3 + [(["b", "c"], BLOCK)] * 2 + [(["c"], BLOCK), ([], ALLOW)]
    frame = spark.createDataFrame(examples, "tokens array<string>, verdict string")
    found = {(tuple(r.tokens), r.verdict): (r.confidence, r.support) for r in url_rules.mine_rules(frame, 0.1, 0.7).collect()}
    expected = {}
    for size in (1, 2, 3):
        for needed in combinations("abc", size):
            having = [verdict for tokens, verdict in examples if set(needed) <= set(tokens)]
            for verdict in (BLOCK, ALLOW):
                if (n := having.count(verdict)) >= 0.1 * len(examples) and n / len(having) >= 0.7:
                    expected[needed, verdict] = (n / len(having), n)
    assert found == expected and expected


def test_tokens_are_marked_and_numbers_left_out(spark):
    row = spark.range(1).select(url_rules.url_tokens(F.lit("https://m.Win-big.com/de/Big/p7/12?ref=x&utm_source=de#frag")).alias("t"))
    assert row.first().t == ["host:m", "host:win", "host:big", "host:com", "path:de", "path:big", "query:ref", "query:utm_source"]


def test_empty_table(spark):
    assert judged(spark, []) == []
