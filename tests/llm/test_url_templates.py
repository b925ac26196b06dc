from shelfcast.llm.url_templates import filter_urls


def test_rules_parts_and_templates(spark):
    urls = ["HTTPS://WWW.Example.COM/en/1?x=/a", "http://a.example.com/en/2#t", "http://example.com", "http://b.net/es/x", "http://bnet/es/x", "ftp://É.net/fr/", None, "no scheme", "http://a.org?u=http://b.com/"]
    pages = [(i, u, "h") for i, u in enumerate(urls)]
    pages += [(100 + i, f"http://site.org/{'spam' if i % 2 else 'news'}/{i}", "h") for i in range(400)]
    labels = [(f"http://site.org/{'spam' if i % 2 else 'news'}/{i}", i % 2) for i in range(200)] + [("http://site.org/news/1", None), (None, 1)]
    rules = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}
    got = {r.page_id: r for r in filter_urls(spark.createDataFrame(pages, "page_id long, url string, host string"), spark.createDataFrame(labels, "url string, bad int"), rules).collect()}
    assert len(got) == len(pages)
    assert [(got[i].host, got[i].path, got[i].rule) for i in range(9)] == [
        ("www.example.com", "/en/1", "www.example.com/en/"), ("a.example.com", "/en/2", "example.com/en/"), ("example.com", "", None), ("b.net", "/es/x", "net/es/"),
        ("bnet", "/es/x", None), ("É.net", "/fr/", "net/fr/"), ("", "", None), ("", "", None), ("a.org", "", None)]
    assert [got[i].verdict for i in (0, 1, 3, 5)] == ["allow", "block", "block", "block"]
    assert {got[100 + i].template for i in range(400)} == {"/spam/*", "/news/*"}
    assert all(got[100 + i].verdict == ("block" if i % 2 else "allow") for i in range(400))


def judged(spark, urls):
    """Verdicts by url; the made-up label of every second url follows its mark."""
    pages = spark.createDataFrame([(i, u) for i, (u, _) in enumerate(urls)], "page_id long, url string")
    got = filter_urls(pages, spark.createDataFrame(urls[::2], "url string, bad int"), {})
    return [r.verdict for r in got.orderBy("page_id").collect()]


def test_each_of_many_sections_is_judged_by_its_own_pages(spark):
    few_bad = [(f"http://a.org/part{i % 41}/{i}", int(i % 41 == 7)) for i in range(41 * 60)]
    few_clean = [(f"http://b.org/part{i % 41}/{i}", int(i % 41 != 7)) for i in range(41 * 60)]
    assert judged(spark, few_bad + few_clean) == ["block" if bad else "allow" for _, bad in few_bad + few_clean]


def test_bad_branches_are_found_at_any_depth(spark):
    urls = [(f"http://a.org/{2020 + i % 3}/{i % 5}/x/y/z/{'casino' if i % 4 < 1 else 'sport'}/{i}", int(i % 4 < 1)) for i in range(0, 1200)]
    urls = urls[::4] + urls[1::4]
    assert judged(spark, urls) == ["block" if bad else "allow" for _, bad in urls]


def test_empty_tables(spark):
    pages = spark.createDataFrame([], "page_id long, url string")
    assert filter_urls(pages, spark.createDataFrame([], "url string, bad int"), {}).collect() == []
