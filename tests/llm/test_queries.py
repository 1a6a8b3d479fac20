"""Queries over a folder of made-up tables."""

import tempfile

from clientele.llm import queries


def test_site_boilerplate_takes_any_url(spark):
    folder = tempfile.mkdtemp(prefix="pages-")
    menu = "<nav>Home</nav>"
    pages = [(k, url, f"{menu}<p>{'Own words of this page ' * 3}{k}</p>") for k, url in enumerate(["http://a.com/x"] * 12 + ["http://a b/%%", "::", None])]
    spark.createDataFrame(pages, "page_id bigint, url string, html string").write.parquet(f"{folder}/pages.parquet")
    found = {r["page_id"]: r for r in queries.site_boilerplate(spark, folder).collect()}
    assert found.keys() == set(range(15)) and found[0]["host"] == "a.com" and found[14]["host"] is None
    assert "Home" not in found[0]["text"] and "Own words" in found[0]["text"]
