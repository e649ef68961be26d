from ledgerline.llm import url_filter


def plain_rule(host, path):
    """The longest of all rules that fit, tried one by one."""
    fits = []
    for verdict, rules in (("allow", url_filter.ALLOW_RULES), ("block", url_filter.BLOCK_RULES)):
        for rule in rules:
            name, _, start = rule.partition("/")
            if (host == name or host.endswith("." + name)) and path.startswith("/" + start):
                fits.append((len(rule), rule, verdict))
    return max(fits)[1:] if fits else (None, None)


def test_host_and_path_of_odd_urls():
    cases = {
        None: ("", ""), "": ("", ""), "no scheme/x": ("", ""), "http://": ("", ""),
        "HTTP://WWW.Ex.COM/A/b?c=/d#e": ("www.ex.com", "/A/b"), "a://b://c": ("b:", "//c"),
        "https://x.org?q=/y": ("x.org", ""), "https://x.org#/y": ("x.org", ""), "s://h/a\nb": ("h", "/a\nb"),
    }
    assert {url: url_filter.split_url(url) for url in cases} == cases


def test_the_longest_fitting_rule_decides(spark):
    hosts = ["org", "a.org", "example.org", "www.example.org", "badexample.org", "com", "x.com", "net", "example.orgs", "a..org"]
    paths = ["", "/", "/es/1", "/en/1", "/en/12", "/en/2", "/fr/", "/fr", "/de/9", "/es"]
    urls = [(i, f"http://{h}{p}") for i, (h, p) in enumerate((h, p) for h in hosts for p in paths)]
    for row in url_filter.judge_urls(spark.createDataFrame(urls, "page_id long, url string")).collect():
        rule, verdict = plain_rule(row.host, row.path)
        assert (row.rule, row.verdict) == (rule, verdict or "allow"), row


def test_terms_count_between_boundaries(spark):
    urls = [
        ("http://free.net/", "allow"), ("http://free-free.net/free", "allow"), ("http://free-pills.net", "block"),
        ("http://sussex.net/casinos", "allow"), ("http://a.net/x_CASINO.html", "block"), ("http://free.net/?q=bonus", "block"),
        ("casino", "block"), (None, "allow"), ("", "allow"), ("http://free.net/" + "a-" * 100_000 + "win", "block"),
        ("http://freewin.net", "allow"), ("http://free.net/" + "a-" * 100_000 + "wine", "allow"),
    ]
    # Two rows have the same id, one has none; a column has a name that the result uses as well.
    rows = [(None if i == 0 else max(i, 2), url, expected) for i, (url, expected) in enumerate(urls)]
    found = url_filter.judge_urls(spark.createDataFrame(rows, "page_id int, url string, verdict string"))
    assert [(r.page_id, r.verdict) for r in found.collect()] == [(r[0], r[2]) for r in rows]


def test_empty_table_and_empty_lists(spark):
    pages = spark.createDataFrame([], "page_id long, url string")
    assert url_filter.judge_urls(pages).count() == 0
    pages = spark.createDataFrame([(1, "http://casino.net/free-win")], "page_id long, url string")
    assert url_filter.judge_urls(pages, [], [], [], []).first().verdict == "allow"
