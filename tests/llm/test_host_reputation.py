"""URL rules case by case, and what shrinking does to hosts with few and many labels."""

from pyspark.sql import functions as F

from lakeshop.llm import host_reputation as rep

RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))


def test_rules_and_parts_of_urls(spark):
    cases = [("http://A.Example.NET/en/1?x#y", "a.example.net", "/en/1", "example.net/en/", "allow"),
             ("http://a.example.net/EN/1", "a.example.net", "/EN/1", "net/", "block"),
             ("https://xexample.com/de/", "xexample.com", "/de/", None, "allow"),
             ("x://example.com/de/?q=://b", "example.com", "/de/", "example.com/de/", "block"),
             ("http://net", "net", "", None, "allow"), ("http://b.org/fr/1", "b.org", "/fr/1", "org/fr/", "allow"),
             ("no scheme", "", "", None, "allow"), (None, "", "", None, "allow"), ("http://?a", "", "", None, "allow")]
    pages = spark.createDataFrame([(i, c[0]) for i, c in enumerate(cases)], "page_id long, url string").withColumn("url_verdict", F.lit(1))
    none = spark.createDataFrame([], "host string, bad int")
    got = rep.judge_urls(pages, none, RULES)
    assert got.columns[:3] == pages.columns
    v = got.columns[-1]
    assert [tuple(r) for r in got.orderBy("page_id").select(f"{v}.host", f"{v}.path", f"{v}.rule", f"{v}.verdict").collect()] == [
        c[1:] for c in cases]


def test_few_labels_shrink_to_the_domain_and_many_decide(spark):
    labels = [("bad.spam.com", 1)] * 60 + [("good.spam.com", 0)] * 60 + [("once.fine.com", 1)]
    labels += [(f"h{i}.fine.com", int(j == 0)) for i in range(20) for j in range(20)] + [(f"s{i}.evil.org", 1) for i in range(30) for _ in range(5)]
    labels += [(None, 1), ("null.fine.com", None)]
    outcomes = spark.createDataFrame(labels, "host string, bad int")
    hosts = ["bad.spam.com", "good.spam.com", "once.fine.com", "new.fine.com", "s1.evil.org"]
    pages = spark.createDataFrame([(h, f"http://{h}/a") for h in hosts], "host string, url string")
    got = {r.host: r.url_verdict.verdict for r in rep.judge_urls(pages, outcomes).collect()}
    assert got == {"bad.spam.com": "block", "good.spam.com": "allow", "once.fine.com": "allow", "new.fine.com": "allow", "s1.evil.org": "block"}
