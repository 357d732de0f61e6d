"""Tests for URL allow/block rules and learned path templates. All URLs are synthetic."""

from tests.comparing import assert_same_rows, values
from tests.llm.corpus import prose, rows, with_conflicting_columns
from tillstar.llm import urls
from tillstar.llm.queries import URL_RULES

PAGES_SCHEMA = "page_id long, url string, is_bad boolean"


def make_section_pages(pattern, n_pages, bad_percent):
    """Generate page rows from a URL pattern, labelling every second page."""
    names = dict.fromkeys(prose(len(pattern), 5 * n_pages).split())
    return [
        (
            None,
            "http://" + pattern.format(name=name, n=n),
            n * 100 < bad_percent * n_pages if n % 2 else None,
        )
        for n, name in zip(range(n_pages), names)
    ]


def test_longest_matching_rule_takes_precedence(spark):
    cases = [
        (
            "https://WWW.Example.NET/en/A?x=/#y",
            "www.example.net",
            "/en/A",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://notexample.net/en/", "notexample.net", "/en/", "net/", "block"),
        ("http://example.net?/en/", "example.net", "", None, "allow"),
        ("http://net/", "net", "/", "net/", "block"),
        ("http://planet/", "planet", "/", None, "allow"),
        (
            "http://É.example.com/de/x://y",
            "É.example.com",
            "/de/x://y",
            "example.com/de/",
            "block",
        ),
        (
            "http://a.org/fr/" + "x/" * 50_000,
            "a.org",
            "/fr/" + "x/" * 50_000,
            "org/fr/",
            "allow",
        ),
        *(
            (url, "", "", None, "allow")
            for url in (None, None, "", "example.net/de/", "://")
        ),
    ]
    pages_df = with_conflicting_columns(
        rows(spark, PAGES_SCHEMA, [(1, case[0]) for case in cases]),
        "host path shape template rule verdict",
    )
    result_df = urls.classify_urls(pages_df, URL_RULES, urls.TreeSettings(depth=2))
    assert_same_rows(
        result_df.select("host", "path", "rule", "verdict").collect(),
        [case[1:] for case in cases],
    )


def test_templates_are_generalised_merged_and_blocked_per_host(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    pages = [
        *make_section_pages("a.test/story/{name}", 400, 4),
        *make_section_pages("a.test/tag/{name}/page{n}", 100, 96),
        *make_section_pages("a.test/search/{name}/page{n}", 100, 90),
        *make_section_pages("a.test/user/{name}/posts", 100, 0),
        *make_section_pages("a.test/user/{name}/login", 100, 100),
        *make_section_pages("b.test/tag/{name}", 100, 4),
        *make_section_pages("b.test/topic/{name}", 100, 6),
        *make_section_pages(
            "c.test/0f8fad5b-d9cb-469f-a165-70867728{n:04x}", 1500, 100
        ),
        *make_section_pages("c.test/{n}", 1500, 100),
        *make_section_pages("d.test/{name}", 2, 100),
    ]
    result_df = urls.classify_urls(
        rows(spark, PAGES_SCHEMA, pages), [urls.UrlRule(urls.ALLOW, "c.test", "/1499")]
    )
    assert values(
        result_df.groupBy("template", "verdict").count(), "template", "verdict", "count"
    ) == [
        ("a.test/search|+1/*/page{n}", "block", 200),
        ("a.test/story/*", "allow", 400),
        ("a.test/user/*/login", "block", 100),
        ("a.test/user/*/posts", "allow", 100),
        ("b.test/tag|+1/*", "allow", 200),
        ("c.test/{n}", "allow", 1),
        ("c.test/{n}", "block", 2999),
        ("d.test/*", "allow", 2),
    ]


def test_thin_content_word_count_excludes_markup_and_navigation(spark):
    text = prose(1, 49)
    bodies = [
        f"<p>{text}</p>one",
        f"<NAV>{text}</NAV><!-- {text} --><script>'</p>' {text}</script>{text}",
    ]
    pages_df = rows(
        spark,
        "pages",
        [(n, None, html) for n, html in enumerate([*bodies, "<" * 500_000, "", None])],
    )
    results = values(
        pages_df.withColumn("thin", urls.is_thin_content("html")), "page_id", "thin"
    )
    assert [is_thin for _, is_thin in results] == [False, True, True, True, None]


def test_empty_input_returns_no_rows(spark):
    assert urls.classify_urls(rows(spark, PAGES_SCHEMA, [])).collect() == []
