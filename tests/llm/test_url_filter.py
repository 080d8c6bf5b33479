"""Test URL filter rules and learned path templates on synthetic URLs and pages."""

import random
from itertools import product

import pyarrow.parquet as pq
import pytest

from scoreloom.llm import queries
from scoreloom.llm.page_labels import label_junk_pages
from scoreloom.llm.url_filter import (
    Rule,
    TemplateTree,
    TreeSettings,
    generate_weak_labels,
)
from scoreloom.operators import joins
from scoreloom.runtime import create_local_df
from tests.llm.plain_url_tree import ReferenceTree, reference_label
from tests.llm.support import (
    assert_clashing_columns_kept,
    run_corpus_sql,
    with_clashing_columns,
)
from tests.support import assert_same_rows, sample_dir

SLUGS = ["-".join(letters) for letters in product("uvwxyz", repeat=2)]
ARTICLE = (
    "<p>The council met on Monday and agreed to mend the old bridge before winter.</p>"
)


def make_urls(spark, urls):
    return create_local_df(spark, [(url,) for url in urls], "url STRING")


def make_pages(spark, rows):
    return create_local_df(spark, rows, "url STRING, html STRING")


def fit_tree(spark, rows, settings=TreeSettings()):
    return TemplateTree.fit(
        create_local_df(spark, rows, "url STRING, is_bad BOOLEAN"), settings
    )


@pytest.fixture(scope="module")
def labelled(spark):
    bad_rates = {
        "news": 0,
        "sport": 0.03,
        "forum": 0.4,
        "deals": 1,
        "offers": 0.97,
        "unseen": None,
    }
    rows = [
        (
            f"https://a.test/{section}/{slug}",
            None if bad_rate is None else i < bad_rate * len(SLUGS),
        )
        for section, bad_rate in bad_rates.items()
        for i, slug in enumerate(SLUGS)
    ]
    rows += [(f"https://b.test/deals/{number}.html", False) for number in range(20)]
    rows += [("https://c.test/once", True), (None, None)]
    return create_local_df(spark, rows, "url STRING, is_bad BOOLEAN")


@pytest.fixture(scope="module")
def tree(labelled):
    return TemplateTree.fit(labelled)


NEW_URLS = {
    "http://a.test/news/fresh": ("/{good}/*", "allow"),
    "http://a.test/sport/fresh/": ("/{good}/*", "allow"),
    "http://a.test/forum/fresh": ("/forum/*", "allow"),
    "http://A.test/deals/fresh?x=1": ("/{bad}/*", "block"),
    "http://a.test/offers/fresh": ("/{bad}/*", "block"),
    "http://a.test/unseen/fresh": ("/unseen/*", "allow"),
    "http://b.test/deals/98765.html": ("/deals/{n}.html", "allow"),
    "http://c.test/twice": ("/*", "allow"),
    "http://new.test/deals/fresh": ("/*/*", "allow"),
}


def assert_new_url_verdicts(spark, tree):
    rows = tree.judge(make_urls(spark, NEW_URLS)).collect()
    assert {row.url: (row.template, row.verdict) for row in rows} == NEW_URLS


def test_templates_generalise_to_new_urls_after_save_and_load(spark, tree, out):
    tree.save(out)
    assert_new_url_verdicts(spark, TemplateTree.load(out))


def test_tree_exceeding_broadcast_threshold(spark, labelled, out, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    tree = TemplateTree.fit(labelled, TreeSettings(max_task_shapes=100))
    tree.save(out)
    assert_new_url_verdicts(spark, TemplateTree.load(out))


@pytest.mark.parametrize(("max_task_shapes", "n_levels"), [(50_000, 0), (40, 2)])
def test_distinguishes_sections_at_any_depth(spark, max_task_shapes, n_levels):
    path_prefixes = {"http://a.test": "/a/b/c/d/e", "http://b.test": "/x" * 500}
    rows = [
        (f"{site}{path_prefixes[site]}/{section}/{slug}", section == "casino")
        for site, section, slug in product(path_prefixes, ["casino", "news"], SLUGS)
    ]
    rows += [("http://c.test" + "/loop" * length, False) for length in range(1, 200)]
    rows += [("http://d.test" + "/rare" * 5000, False)]
    tree = fit_tree(spark, rows, TreeSettings(max_task_shapes=max_task_shapes))
    expected = {
        "http://a.test/a/b/c": ("/a/b/c", "allow"),
        "http://a.test/a/b/other/d/e/casino/fresh": ("/a/b/*/*/*/*/*", "allow"),
        "http://c.test" + "/loop" * 197: ("/loop" * 195 + "/*/*", "allow"),
        "http://d.test" + "/rare" * 5000: ("/*" * 5000, "allow"),
    }
    for site, prefix in path_prefixes.items():
        expected[f"{site}{prefix}/casino/fresh"] = f"{prefix}/casino/*", "block"
        expected[f"{site}{prefix}/news/fresh"] = f"{prefix}/news/*", "allow"
    result_rows = tree.judge(make_urls(spark, expected)).collect()
    assert {row.url: (row.template, row.verdict) for row in result_rows} == expected
    assert tree.branches.select("depth").distinct().count() == n_levels


def random_crawl(seed, n_urls):
    """Generate (url, is_bad) rows skewed towards one host.

    Some path segments look like the tree's own placeholders, such as "*" and "{good}".
    """
    rng, rows = random.Random(seed), []
    bad_rates = {
        "news": 0.02,
        "blog": 0.06,
        "forum": 0.4,
        "deals": 0.95,
        "win": 1,
        "*": 0.3,
    }
    for _ in range(n_urls):
        host = rng.choice(["big.test"] * 6 + ["mid.test", f"{rng.choice(SLUGS)}.test"])
        choices = [
            *bad_rates,
            "{good}",
            str(rng.randrange(999)),
            "".join(rng.sample(SLUGS, 2)),
        ]
        path = rng.choices(choices, k=rng.randrange(4))
        bad_rate = next(
            (bad_rates[segment] for segment in path if segment in bad_rates), 0.1
        )
        label = None if rng.random() < 0.1 else rng.random() < bad_rate
        rows.append((f"http://{host}/{'/'.join(path)}", label))
    return rows


@pytest.mark.parametrize(
    ("max_task_shapes", "has_trunk"), [(50_000, False), (60, True)]
)
def test_templates_purities_and_verdicts_match_reference_tree(
    spark, max_task_shapes, has_trunk
):
    crawl = random_crawl(0, 4000)
    tree = fit_tree(spark, crawl, TreeSettings(max_task_shapes=max_task_shapes))
    assert tree.crowded.isEmpty() != has_trunk and not tree.subtrees.isEmpty()
    reference = ReferenceTree(crawl)
    counts = tree.templates.select(
        "host", "template", "n_urls", "n_labels", "n_bad"
    ).collect()
    assert {row[:2]: row[2:] for row in counts} == reference.totals()
    test_urls = [url for url, _ in crawl + random_crawl(1, 8000)]
    rows = tree.judge(make_urls(spark, test_urls)).collect()
    assert sorted(row.url for row in rows) == sorted(test_urls)
    for row in rows:
        assert (row.template, row.purity, row.verdict) == pytest.approx(
            reference.judge(row.url)
        )
    assert {"{good}", "{bad}", "forum", "*"} <= {
        segment for row in rows for segment in row.template.split("/")
    }
    assert {row.verdict for row in rows} == {"allow", "block"}


def test_spark_job_count_does_not_grow_with_branch_depth(spark):
    def count_jobs(n_forks):
        rows = [
            (f"http://a.test{'/on' * depth}/off/{slug}", depth == n_forks - 1)
            for depth, slug in product(range(n_forks), SLUGS)
        ]
        sc = spark.sparkContext
        job_group = f"forks-{n_forks}"
        sc.setLocalProperty("spark.jobGroup.id", job_group)
        try:
            result_rows = (
                fit_tree(spark, rows).judge(make_urls(spark, dict(rows))).collect()
            )
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        reference = ReferenceTree(rows)
        assert all(row.template == reference.judge(row.url)[0] for row in result_rows)
        return len(sc.statusTracker().getJobIdsForGroup(job_group))

    assert 0 < count_jobs(50) <= count_jobs(5)


def test_purity_is_smoothed_towards_host_and_prior(tree):
    host_purity = (1 + 2 * 0.1) / 3
    row = tree.templates.filter("host = 'c.test'").first()
    assert row.purity == pytest.approx((1 + 2 * host_purity) / 3)


def test_rules_and_edge_case_urls(spark, tree):
    deep_path = "/x" * 50_000
    rules = [
        *queries.URL_RULES,
        Rule("allow", "a.test", "/deals/ok"),
        Rule("allow", "net"),
    ]
    cases = [
        (
            "http://WWW.Example.NET/en/A?b#c",
            "www.example.net",
            "/en/A",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://notexample.net/en/", "notexample.net", "/en/", "net/", "block"),
        ("http://example.net?/en/", "example.net", "", None, "allow"),
        ("http://internet/", "internet", "/", None, "allow"),
        ("x://É.net:80/a\n://b", "É.net:80", "/a\n://b", None, "allow"),
        ("http://a.test/deals/ok", "a.test", "/deals/ok", "a.test/deals/ok", "allow"),
        ("http://a.test/deals/no", "a.test", "/deals/no", None, "block"),
        ("http://a.test/deals/no", "a.test", "/deals/no", None, "block"),
        (f"http://org/fr{deep_path}", "org", f"/fr{deep_path}", "org/fr/", "allow"),
        ("example.net/de/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    urls_df = with_clashing_columns(make_urls(spark, [case[0] for case in cases]))
    rows = tree.judge(urls_df.selectExpr("*", "'old' AS verdict"), rules).collect()
    assert_clashing_columns_kept(rows)
    actual = [(row.url, row.host, row.path, row.rule, row.verdict) for row in rows]
    assert sorted(actual, key=repr) == sorted(cases, key=repr)


def test_generate_weak_labels(spark):
    expected = {
        "http://big-casino.test/": True,
        "http://a.test/roads/1": False,
        "http://casino.org/fr/": False,
        "http://a.net/": True,
        "casino": None,
    }
    assert (
        dict(
            generate_weak_labels(
                make_urls(spark, expected), queries.URL_RULES
            ).collect()
        )
        == expected
    )


def test_junk_labels_are_based_on_visible_text(spark):
    cases = [
        (ARTICLE, False),
        (
            f"{ARTICLE}<script>{'x=1;' * 99}</script><!-- {'poker ' * 9} -->{'&#160;' * 99}",
            False,
        ),
        (f"{ARTICLE} A casino was refused.", False),
        (ARTICLE + "<script " * 50_000, False),
        ("<p>" + "".join(map(chr, range(0x4E00, 0x4E40))), False),
        (ARTICLE + "<td>".join(map(str, range(999))), False),
        (ARTICLE.upper(), True),
        (f"{ARTICLE} Casino, poker and pills.", True),
        (ARTICLE + "$$$ *** " * 30, True),
        (ARTICLE + "buy now " * 200_000, True),
        ("<p>MOVED</p>", None),
        ("", None),
        (None, None),
    ]
    pages_df = make_pages(spark, [(str(i), html) for i, (html, _) in enumerate(cases)])
    labels = dict(label_junk_pages(with_clashing_columns(pages_df)).collect())
    assert [labels[str(i)] for i in range(len(cases))] == [
        is_junk for _, is_junk in cases
    ]


@pytest.mark.parametrize(
    ("words", "expected"),
    [((), [False, False]), (("Free Money", "gagné"), [True, False])],
)
def test_spam_words_support_phrases_unicode_and_empty_list(spark, words, expected):
    texts = [
        f"{ARTICLE} FREE MONEY free money,GAGNÉ",
        f"{ARTICLE} regagné gagnée carefree money",
    ]
    labels = dict(
        label_junk_pages(
            make_pages(spark, [(text, text) for text in texts]), words
        ).collect()
    )
    assert [labels[text] for text in texts] == expected


def test_pages_without_visible_text_get_null_label(spark):
    for html in (None, "<br>"):
        assert label_junk_pages(make_pages(spark, [("a", html)])).collect() == [
            ("a", None)
        ]


def test_blocks_section_by_page_content_regardless_of_url(spark):
    rows = [
        (f"http://a.test/{section}/{slug}", ARTICLE.upper() if i < n_junk else ARTICLE)
        for section, n_junk in [("garden", 34), ("kitchen", 3)]
        for i, slug in enumerate(SLUGS)
    ]
    tree = TemplateTree.fit(generate_weak_labels(make_pages(spark, rows)))
    result_rows = tree.judge(
        make_urls(spark, [*dict(rows), "http://a.test/garden/unfetched"])
    ).collect()
    assert all((row.verdict == "block") == ("garden" in row.url) for row in result_rows)


def test_sample_pages(spark):
    data_dir = sample_dir("sf0.1")
    verdicts_df = queries.url_verdicts(spark, data_dir)
    rule_verdict_expr = "if(rule IS NULL, NULL, verdict) AS verdict"
    rule_verdicts = verdicts_df.selectExpr(
        "page_id", "host", "path", "rule", rule_verdict_expr
    ).toArrow()
    assert_same_rows(rule_verdicts, run_corpus_sql(queries.RULE_VERDICTS_SQL, data_dir))
    learned_counts = dict(
        verdicts_df.filter("rule IS NULL").groupBy("verdict").count().collect()
    )
    assert 0 < learned_counts["block"] < learned_counts["allow"] / 5

    rows_by_id = {row.page_id: row for row in verdicts_df.collect()}
    crawl = pq.read_table(f"{data_dir}/pages.parquet").to_pylist()
    crawl = [(page["url"], page["html"], rows_by_id[page["page_id"]]) for page in crawl]
    reference = ReferenceTree(
        (url, row.verdict == "block" if row.rule else reference_label(url, html))
        for url, html, row in crawl
    )
    for url, _, row in crawl:
        template, purity, verdict = reference.judge(url)
        assert (row.template, row.purity) == (template, pytest.approx(purity))
        assert row.rule or row.verdict == verdict


def test_empty_tables(spark, labelled):
    tree = TemplateTree.fit(labelled.limit(0), TreeSettings(max_depth=2))
    assert tree.judge(make_urls(spark, [])).collect() == []
    assert (
        tree.judge(make_urls(spark, ["http://a.test/deals/x"])).first().verdict
        == "allow"
    )
