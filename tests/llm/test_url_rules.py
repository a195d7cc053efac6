import random

from enrichlake.llm.queries import URL_RULES
from enrichlake.llm.url_rules import judge_urls, split_url


def plain(url, rules):
    """Every rule tried against the address."""
    host, path = split_url(url)
    fits = [(len(h) + len(p), len(h), v == "block", h + p, v) for v, h, p in rules
            if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *(max(fits)[3:] if fits else (None, "allow")))


def test_split_url():
    assert split_url("HTTP://A.Ex.ORG/En?q=/x#y") == ("a.ex.org", "/En")
    assert split_url("x://h?/p") == ("h", "") and split_url("x://h#/p") == ("h", "")
    assert split_url("no scheme/") == split_url(None) == split_url("") == ("", "")
    assert split_url("a://b://c/d") == ("b:", "//c/d")


def test_trie_equals_trying_every_rule(spark):
    rng = random.Random(5)
    hosts = ["org", "example.org", "a.example.org", "xample.org", "com", "b.com", ""]
    paths = ["", "/", "/es", "/es/", "/en/1", "/en/12/x", "/en//1", "/de/"]
    rules = URL_RULES + [(rng.choice(["allow", "block"]), rng.choice(hosts[:-1]), rng.choice(paths)) for _ in range(12)]
    urls = [f"http://{h}{p}{t}" for h in hosts for p in paths for t in ("", "/", "9", "?a=/es/", "#/en/1")]
    urls += [None, "", "mailto:x", "http://.org/", "http://a..org/es/", "HTTP://EXAMPLE.ORG/es/x"]
    pages = spark.createDataFrame([(u, "kept") for u in urls + urls[:9]], "url string, judged string")
    for chosen in (URL_RULES, rules):
        got = [(r.url, tuple(r.judged)) for r in judge_urls(pages, chosen).collect()]
        assert got == [(u, plain(u, chosen)) for u, _ in got] and len(got) == len(urls) + 9
    assert judge_urls(pages.limit(0), rules).count() == 0
