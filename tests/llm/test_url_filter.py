from starloom.llm.jobs import URL_RULES
from starloom.llm.url_filter import judge_urls

CASES = {
    "http://a.example.net/en/1": ("a.example.net", "/en/1", "example.net/en/", "allow"),
    "http://A.Example.NET/de?x=/en/": ("a.example.net", "/de", "net/", "block"),
    "https://x.example.com/de/": ("x.example.com", "/de/", "example.com/de/", "block"),
    "https://notexample.com/de/": ("notexample.com", "/de/", None, None),
    "x://org/fr/a#b?c": ("org", "/fr/a", "org/fr/", "allow"),
    "http://a.net": ("a.net", "", None, None), "http://a.net?/": ("a.net", "", None, None),
    "no scheme net/": ("", "", None, None), None: ("", "", None, None), "http://É.net/a://b.org/fr/": (
        "É.net", "/a://b.org/fr/", "net/", "block"), "http://a.net:80/": ("a.net:80", "/", None, None)}


def test_rules_fit_hosts_and_paths(spark):
    pages = spark.createDataFrame(list(enumerate(CASES)), "page_id long, url string")
    got = {r["id"]: r for r in judge_urls(pages, URL_RULES).collect()}
    for key, (host, path, rule, verdict) in enumerate(CASES.values()):
        assert (got[key]["host"], got[key]["path"], got[key]["rule"]) == (host, path, rule)
        assert got[key]["verdict"] == verdict if verdict else got[key]["verdict"] in ("allow", "block")


def test_trees_learn_from_urls_that_rules_judge(spark):
    # Made-up URLs: blocked hosts are long and full of digits, others are short.
    rows = [(i, f"http://{'x7' * (i % 9 + 6)}.bad/p/{i}" if i % 2 else f"http://ab{i % 7}.good/p/{i}") for i in range(400)]
    rows += [(1000 + i, f"http://{'x7' * (i % 9 + 6)}.other/p/{i}" if i % 2 else f"http://ab.other/p/{i}") for i in range(100)]
    from starloom.llm.url_filter import Rule
    rules = [Rule("block", "bad", "/"), Rule("allow", "good", "/")]
    judged = judge_urls(spark.createDataFrame(rows, "page_id long, url string"), rules).where("rule is null").collect()
    assert sum((r["verdict"] == "block") == (r["id"] % 2 == 1) for r in judged) >= 95


def test_tables_without_urls_or_rules(spark):
    assert judge_urls(spark.createDataFrame([], "page_id long, url string"), URL_RULES).collect() == []
    one = judge_urls(spark.createDataFrame([(None, None)], "page_id long, url string"), []).collect()
    assert [(r["id"], r["verdict"]) for r in one] == [(None, "allow")]
