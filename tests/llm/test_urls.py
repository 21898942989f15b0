"""Tests for URL rules and the gradient-boosted tree fallback. All URLs are synthetic."""

import random
from urllib.parse import urlsplit

from pyspark.sql.functions import col

from spokewatch.llm import queries, urls
from tests.compare import assert_same_rows
from tests.llm.corpora import create_df, stored, words

CASES = [
    (
        "HTTP://WWW.Example.ORG/es/x?a=/b#c",
        "www.example.org",
        "/es/x",
        "example.org/es/",
        "block",
    ),
    ("https://example.org/en/17", "example.org", "/en/17", "example.org/en/1", "block"),
    ("https://example.org/en/21", "example.org", "/en/21", "org/", "allow"),
    ("https://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
    ("https://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
    ("://com/de/\nx://org/", "com", "/de/\nx://org/", "com/de/", "block"),
    ("https://example.org?q=/es/", "example.org", "", None, None),
    ("https://É.example.org:80/", "É.example.org:80", "/", None, None),
    ("https://telecom/de/", "telecom", "/de/", None, None),
    (
        "http://" + "a." * 20_000 + "/" + "b" * 50_000,
        "a." * 20_000,
        "/" + "b" * 50_000,
        None,
        None,
    ),
    *[(url, "", "", None, None) for url in (None, "", "example.org/es/")],
]


def pages(spark, records):
    return create_df(spark, list(records), "page_id long, url string")


def generate_labelled_urls(count, seed):
    """Yield (url, blocked) pairs, blocking hosts with digits and deep paths with many params."""
    rng = random.Random(seed)
    for word in words(count, seed):
        has_digits, is_deep, has_many_params = (
            rng.random() < prob for prob in (0.2, 0.5, 0.5)
        )
        host = word + (str(rng.randrange(10**4, 10**6)) if has_digits else "")
        query = "&".join(["k=v"] * (5 if has_many_params else 1))
        url = f"https://{host}.example/{'dir/' * (6 if is_deep else 1)}?{query}"
        yield url, has_digits or (is_deep and has_many_params)


def test_model_classifies_unseen_urls_and_rules_take_precedence(spark):
    examples = [*generate_labelled_urls(600, 1), (None, True), ("x", None)]
    model = urls.fit_url_model(
        spark.createDataFrame(examples, "url string, blocked boolean")
    )
    holdout = list(generate_labelled_urls(300, 2))
    records = [
        *enumerate(url for url, _ in holdout),
        *[(None, case[0]) for case in CASES * 2],
    ]
    results = urls.classify_urls(
        pages(spark, records), queries.URL_RULES, model
    ).collect()

    holdout_rows = [row for row in results if row.page_id is not None]
    assert (
        sum((row.verdict == "block") == holdout[row.page_id][1] for row in holdout_rows)
        >= 294
    )
    edge_rows = [
        (*row[1:4], row.rule and row.verdict) for row in results if row.page_id is None
    ]
    assert_same_rows(edge_rows, [case[1:] for case in CASES * 2])
    assert all(
        row.verdict in ("allow", "block") and 0 <= row.score <= 1 for row in results
    )


def test_entropy_of_short_and_high_cardinality_strings(spark):
    diverse_text = "".join(map(chr, range(0x4E00, 0x4E00 + 2**14))) * 5
    expected = {"": 0.0, "aaa": 0.0, "abab": 1.0, "a🚲aé": 1.5, diverse_text: 14.0}
    actual_df = pages(spark, enumerate(expected)).select(
        "page_id", urls._entropy(col("url"))
    )
    assert_same_rows(actual_df, list(enumerate(expected.values())))


def test_allows_all_urls_without_training_data(spark):
    model = urls.fit_url_model(urls.generate_weak_labels(pages(spark, []), []))
    classified_df = urls.classify_urls(pages(spark, [(1, "http://a/")]), [], model)
    assert_same_rows(classified_df, [(1, "a", "/", None, "allow", 0.0)])
    assert urls.classify_urls(pages(spark, []), [], model).isEmpty()


def test_generates_weak_labels_from_suspicious_hosts_and_rules(spark):
    expected = {
        "http://best-casino.org/": True,
        "http://roads.org/": False,
        "http://www.bad.net/x": True,
    }
    records = enumerate([*expected, "http://a.net/", "http://a.com/de/", None])
    rules = [*queries.URL_RULES, urls.UrlRule(urls.BLOCK, "bad.net", "/")]
    assert_same_rows(
        urls.generate_weak_labels(pages(spark, records), rules), expected.items()
    )


def test_url_verdicts_classifies_every_page(spark, data_dir):
    expected = []
    for page_id, url in stored(data_dir, "pages", "page_id", "url"):
        _, host, path, *_ = urlsplit(url)
        matches = [
            (rule.host + rule.path, rule.verdict)
            for rule in queries.URL_RULES
            if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
        ]
        longest_match = max(
            matches, key=lambda match: len(match[0]), default=(None, None)
        )
        expected.append((page_id, host, path, *longest_match))
    results = queries.url_verdicts(spark, data_dir).collect()
    assert_same_rows(
        [(*row[:4], row.rule and row.verdict) for row in results], expected
    )
    # In this corpus, a site is spam if and only if its host contains a hyphen.
    assert all(
        (row.verdict == "block") == ("-" in row.host) for row in results if not row.rule
    )
