import pytest
from pyspark.sql import functions as F

from airshed.llm import url_filter

RULES = [("allow", "com/"), ("block", "shop.com/en/"), ("allow", "www.shop.com/en/"), ("block", "net/es/")]


@pytest.fixture(scope="module")
def labelled(spark):
    """Made-up addresses."""
    bad, good = ("casino-win", "win-casino", "best-casino", "casino"), ("garden-club", "library", "museum", "club-garden")
    return spark.createDataFrame([(f"http://{h}.org/{k}", b) for hosts, b in ((bad, True), (good, False)) for h in hosts for k in range(3)], "url string, blocked boolean")


@pytest.mark.parametrize("url, host, path, rule, verdict", [
    ("HTTP://WWW.Shop.COM/en/1?q#x", "www.shop.com", "/en/1", "www.shop.com/en/", "allow"),
    ("https://m.shop.com/en/1", "m.shop.com", "/en/1", "shop.com/en/", "block"),
    ("https://myshop.com/en/1", "myshop.com", "/en/1", "com/", "allow"),
    ("http://a.net/es/", "a.net", "/es/", "net/es/", "block"),
    ("http://x.org?u=http://y.com/", "x.org", "", None, None),
    ("http://com", "com", "", None, None),
    ("mailto:x", "", "", None, None),
    (None, "", "", None, None),
    ("http://the-casino.org/9", "the-casino.org", "/9", None, "block"),
    ("http://garden.org/9", "garden.org", "/9", None, "allow"),
])
def test_verdicts(spark, labelled, url, host, path, rule, verdict):
    pages = spark.createDataFrame([(1, url, "clash")], "page_id long, url string, verdict string")
    row = url_filter.judge(pages, RULES, labelled).first()
    assert (row["host"], row["path"], row["rule"]) == (host, path, rule)
    assert row["verdict"] == verdict if verdict else row["verdict"] in ("allow", "block")


def test_empty_table(spark, labelled):
    pages = spark.range(3).select(F.col("id").alias("page_id"), F.lit("http://a.org").alias("url")).limit(0)
    assert url_filter.judge(pages, RULES, labelled).collect() == []
