import random

from reelrec.llm.url_rules import RULES, judge_urls

SCHEMA = "id long, url string, host string"


def judged(spark, urls, rules=RULES):
    rules = spark.createDataFrame(rules, "host string, path string, verdict string")
    rows = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(urls)], SCHEMA)
    return [tuple(r)[1:] for r in judge_urls(rows, rules, "id", "url").orderBy("id").collect()]


def test_rules_hosts_and_paths(spark):
    cases = {
        "http://a.Example.ORG/es/x?q=/en/1": ("a.example.org", "/es/x", "example.org/es/", "block"),
        "http://example.org/en/12": ("example.org", "/en/12", "example.org/en/1", "block"),
        "http://myexample.org/en/12": ("myexample.org", "/en/12", "org/", "allow"),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://x.com/de/a": ("x.com", "/de/a", "com/de/", "block"),
        "http://x.com/de": ("x.com", "/de", None, "allow"),
        "http://x.org": ("x.org", "", None, "allow"),
        "http://x.org#/a": ("x.org", "", None, "allow"),
        "a://b.org/://c.com/de/": ("b.org", "/://c.com/de/", "org/", "allow"),
        "no address": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
        "http://" + "a." * 3000 + "com/de/" + "x" * 50000: ("a." * 3000 + "com", "/de/" + "x" * 50000, "com/de/", "block"),
    }
    assert judged(spark, list(cases)) == list(cases.values())


def test_repeated_rows_no_rows_and_no_rules(spark):
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    twice = spark.createDataFrame([(1, "http://a.org/", None)] * 2 + [(1, "http://a.com/de/", None)], SCHEMA)
    assert sorted(r.verdict for r in judge_urls(twice, rules, "id", "url").collect()) == ["allow", "allow", "block"]
    assert judge_urls(twice.limit(0), rules, "id", "url").count() == 0
    assert judged(spark, ["http://a.com/de/"], [(None, None, None)]) == [("a.com", "/de/", None, "allow")]


def test_many_rules_match_a_plain_search(spark):
    """Made-up hosts and paths; rules of about 400 different shapes."""
    r = random.Random(4)
    host = lambda n: ".".join(r.choice("ab") for _ in range(n))
    path = lambda n: "/" + "".join(r.choice("x/") for _ in range(n))
    rules = sorted({(host(r.randint(1, 8)), path(r.randint(0, 50))[: r.randint(0, 50)]) for _ in range(1500)})
    urls = [(host(r.randint(1, 9)), path(r.randint(0, 60))) for _ in range(300)]
    found = judged(spark, [f"http://{h}{p}" for h, p in urls], [(h, p, "block") for h, p in rules])
    for (h, p), (_, _, rule, verdict) in zip(urls, found):
        fits = [(len(a) + len(b), len(a), a + b) for a, b in rules if (h == a or h.endswith("." + a)) and p.startswith(b)]
        assert (rule, verdict) == ((max(fits)[2], "block") if fits else (None, "allow"))
