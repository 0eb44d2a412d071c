"""Tests for URL rules and path templates, using synthetic sites."""

import math
from collections import defaultdict
from random import Random

import pytest

from dugout.llm.jobs import url_verdicts
from dugout.llm.page_labels import label_pages
from dugout.llm.url_filter import ALLOW, BLOCK, Rule, judge_urls, learn_templates
from tests.llm.texts import random_text, with_clashing_columns, random_words
from tests.support import (
    assert_rows_equal,
    dicts,
    limited_session,
    physical_plan,
    run_statement,
    collect_sorted_tuples,
)

RULES = [
    Rule(ALLOW, "org"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(ALLOW, "a.example.org", "/e"),
    Rule(ALLOW, "example.org", "/es/ok"),
]

# Synthetic URL templates, mapped to the fraction of their pages labelled bad.
URL_TEMPLATE_RATES = {
    "shop.example/item/{number}": 0.05,
    "shop.example/item/{number}/print": 0.97,
    "shop.example/tag/{word}": 0.95,
    "shop.example/{word}/about": 0.05,
    "blog.example/tag/{word}": 0.05,
    "blog.example/session/{token}": 0.97,
    "spam.example/{word}/{word}.html": 0.97,
}


def generate_labelled_urls(count, seed):
    rng = Random(seed)
    for word in random_words(count, seed):
        template, bad_rate = rng.choice(list(URL_TEMPLATE_RATES.items()))
        url = template.format(
            word=word, number=rng.randrange(999), token=rng.randbytes(16).hex()
        )
        yield f"https://{url}?q=1", rng.random() < bad_rate, bad_rate > 0.5


def run_learn_templates(session, labelled_urls, **options):
    labelled_df = session.createDataFrame(
        list(labelled_urls), "url string, bad boolean"
    ).coalesce(2)
    return learn_templates(with_clashing_columns(labelled_df), **options)


def make_pages_df(session, urls):
    pages_df = session.createDataFrame(
        list(enumerate(urls)), "page_id long, url string"
    ).coalesce(2)
    return with_clashing_columns(
        pages_df.selectExpr("*", "'x' AS host", "'y' AS verdict")
    )


def test_classifies_unseen_urls_by_template_without_python_udfs(spark):
    tree = run_learn_templates(
        spark, (page[:2] for page in generate_labelled_urls(1500, seed=1))
    )
    holdout = list(generate_labelled_urls(300, seed=2))
    verdicts_df = judge_urls(make_pages_df(spark, (url for url, *_ in holdout)), tree)
    assert "EvalPython" not in physical_plan(
        verdicts_df
    ) and "Arrow" not in physical_plan(verdicts_df)
    rows = collect_sorted_tuples(verdicts_df, "page_id verdict host template")
    assert [row[1] == BLOCK for row in rows] == [
        should_block for *_, should_block in holdout
    ]
    assert {
        host + template for _, verdict, host, template in rows if verdict == BLOCK
    } == {
        "shop.example/*/{n}/print",
        "shop.example/tag/*",
        "blog.example/session/*",
        "spam.example/*/*",
    }


@pytest.mark.parametrize("group_rows", [1000, 2])
def test_purity_is_smoothed_towards_the_parent(spark, group_rows):
    session = limited_session(spark, group_rows)
    labelled_urls = [("x://h/bad/deep/er", True)] * 10 + [
        (f"x://h/{w}", False) for w in "abcdefghij"
    ]
    tree = run_learn_templates(session, [*labelled_urls, ("x://h/bad/deep/er", None)])
    urls = ["x://h/bad/deep/er", "x://h/other", "x://unknown/bad/deep/er"]
    assert collect_sorted_tuples(
        judge_urls(make_pages_df(session, urls), tree),
        "page_id template purity verdict",
    ) == [
        (0, "/bad/*/*", pytest.approx((10 + 2 * 0.5) / 12), BLOCK),
        (1, "/*", pytest.approx((0 + 2 * 0.5) / 12), ALLOW),
        (2, None, None, ALLOW),
    ]


@pytest.mark.parametrize("depth", [10, 3000])
def test_learns_template_at_any_depth_in_one_iteration(spark, depth):
    base_url = "x://h" + "/a" * (depth - 1)
    urls = [
        f"{base_url}/{section}/{word}"
        for section in ("tag", "post")
        for word in "abcdefghij"
    ]
    tree = run_learn_templates(spark, ((url, "/tag/" in url) for url in urls))
    verdicts_df = judge_urls(
        make_pages_df(
            spark, [f"{base_url}/tag/new", f"{base_url}/post/new", "x://h/a"]
        ),
        tree,
    )
    assert collect_sorted_tuples(verdicts_df, "page_id verdict") == [
        (0, BLOCK),
        (1, ALLOW),
        (2, ALLOW),
    ]
    assert collect_sorted_tuples(tree.nodes, "depth fork") == [
        (0, depth),
        (depth, None),
        (depth, None),
    ]


def reference_purity(path, labelled_paths, prior, depth=0):
    """Compute a path's smoothed purity, recursively building a single host's tree along that path."""
    purity = (sum(is_bad for _, is_bad in labelled_paths) + 2 * prior) / (
        len(labelled_paths) + 2
    )
    for level in range(depth, len(path)):
        level_rows = [row for row in labelled_paths if len(row[0]) > level]
        labels_by_segment = defaultdict(list)
        split_segments = set()
        for other_path, is_bad in level_rows:
            labels_by_segment[other_path[level]].append(is_bad)
        for segment, labels in labels_by_segment.items():
            bad_rate = sum(is_bad for _, is_bad in level_rows) / len(level_rows)
            count = len(labels)
            std_error = math.sqrt(
                count * bad_rate * (1 - bad_rate) * (1 - count / len(level_rows))
            )
            if (
                count >= 5
                and std_error
                and abs(sum(labels) - count * bad_rate) >= 3 * std_error
            ):
                split_segments.add(segment)
        if split_segments:
            child_segments = {
                path[level]
            } & split_segments or labels_by_segment.keys() - split_segments
            child_rows = [row for row in level_rows if row[0][level] in child_segments]
            return (
                reference_purity(path, child_rows, purity, level + 1)
                if child_rows
                else purity
            )
    return purity


def test_purities_match_reference_implementation(spark):
    rng = Random(5)
    paths = [
        "".join(rng.choices("aabcd", k=rng.randint(1, 4))) + "." for _ in range(1700)
    ]
    labelled_paths = [
        (path, rng.random() < (0.9 if "ab" in path else 0.1)) for path in paths[200:]
    ]
    urls = [f"x://h/{'/'.join(path[:-1])}" for path in paths]
    tree = run_learn_templates(
        spark, zip(urls[200:], (is_bad for _, is_bad in labelled_paths))
    )
    prior = (sum(is_bad for _, is_bad in labelled_paths) + 1) / (
        len(labelled_paths) + 2
    )
    actual = dict(
        collect_sorted_tuples(
            judge_urls(make_pages_df(spark, urls[:200]), tree), "page_id purity"
        )
    )
    expected = [reference_purity(path, labelled_paths, prior) for path in paths[:200]]
    assert list(actual.values()) == pytest.approx(expected)
    assert len(tree.generations) > 3


def test_labels_pages_by_visible_text_without_python_udfs(spark):
    text = random_text(60, seed=1)
    # Synthetic pages, some of them deliberately corrupted.
    cases = [
        (f"<script>{'1;' * 900}</script><p>{text}", False),
        (f"<nav>{text}</nav><p>Not found.", True),
        (f"<p>{'buy now ' * 200}", True),
        (f"<p>{' '.join(f'#{n}%' for n in range(99))} {text}", True),
        (f"<p>{text} casino", True),
        ("<" * 100_000, True),
        ("", True),
        (None, None),
    ]
    rows = [(str(n), html) for n, (html, _) in enumerate(cases)]
    labelled_df = label_pages(spark.createDataFrame(rows, "url string, html string"))
    assert [is_bad for _, is_bad in collect_sorted_tuples(labelled_df, "url bad")] == [
        is_bad for _, is_bad in cases
    ]
    assert "EvalPython" not in physical_plan(
        labelled_df
    ) and "Arrow" not in physical_plan(labelled_df)


def test_job_applies_matching_rules_and_falls_back_to_tree(spark, large_tables):
    rows = dicts(url_verdicts(spark, large_tables).drop("template", "purity"))
    assert {row["verdict"] for row in rows if row["rule"] is None} == {ALLOW, BLOCK}
    rule_verdicts = [row | {"verdict": row["rule"] and row["verdict"]} for row in rows]
    assert_rows_equal(rule_verdicts, run_statement(large_tables, "url_rule_verdicts"))


def test_uses_single_join_regardless_of_tree_depth(spark):
    session = limited_session(spark, group_rows=1000)
    tree = run_learn_templates(session, [("x://h/a/b/c", True)] * 20)
    verdicts_df = judge_urls(
        make_pages_df(session, ["x://h/a/b/1", "x://h/a/b/2"]), tree
    )
    assert physical_plan(verdicts_df).count("Join type") == 1
    assert (
        collect_sorted_tuples(verdicts_df, "template verdict")
        == [("/*/*/*", BLOCK)] * 2
    )


def test_longest_rule_takes_precedence_and_malformed_urls_have_empty_parts(spark):
    cases = [
        (
            "https://W.Example.ORG/es/1?x=/y#z",
            "w.example.org",
            "/es/1",
            "example.org/es/",
            BLOCK,
        ),
        (
            "http://example.org/es/ok2",
            "example.org",
            "/es/ok2",
            "example.org/es/ok",
            ALLOW,
        ),
        ("http://a.example.org/es/", "a.example.org", "/es/", "example.org/es/", BLOCK),
        ("http://badexample.org/es/", "badexample.org", "/es/", "org/", ALLOW),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", ALLOW),
        ("http://example.org?to=x://y/es/", "example.org", "", None, ALLOW),
        (
            "://É.Net:80/a\nb" + "/1" * 50_000,
            "É.net:80",
            "/a\nb" + "/1" * 50_000,
            None,
            ALLOW,
        ),
        ("example.org/es/", "", "", None, ALLOW),
        (None, "", "", None, ALLOW),
        (None, "", "", None, ALLOW),
    ]
    tree = run_learn_templates(spark, [])
    verdicts_df = judge_urls(
        make_pages_df(spark, (case[0] for case in cases)), tree, RULES
    )
    expected = [(n, *case[1:]) for n, case in enumerate(cases)]
    assert (
        collect_sorted_tuples(verdicts_df, "page_id host path rule verdict") == expected
    )
    assert judge_urls(make_pages_df(spark, []), tree, RULES).isEmpty()
