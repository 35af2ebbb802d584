"""Tests for URL filtering. All hostnames are synthetic."""

import itertools
import math

import pytest

from ringledger.llm import queries, recipe
from ringledger.llm.segmentation import LETTER_PROBABILITY, Lexicon, segment, viterbi
from ringledger.llm.url_filter import classify_urls, build_page_lexicon, create_rules_df
from tests.llm.corpus import documents, with_conflicting_columns
from tests.support import assert_rows_equal, make_df

WORDS = "best online jackpot lucky garden news daily city library cross roads cheap shop the a in"


@pytest.fixture(scope="module")
def lexicon(spark):
    return Lexicon.of(
        documents(spark, [(1, f"{WORDS} " * 50)]), ["casino", "ads", "pills"]
    )


def run_url_filter(spark, lexicon, urls, rules=(), **options):
    pages_df = with_conflicting_columns(
        make_df(spark, "page_id long, url string", enumerate(urls))
    )
    return sorted(
        classify_urls(
            pages_df, lexicon, create_rules_df(spark, rules), **options
        ).collect()
    )


def test_viterbi_finds_most_likely_segmentation():
    counts = {"the": 90, "there": 9, "rest": 7, "st": 2, "art": 5, "restart": 3}
    name = "therestart"

    def split_at(cuts):
        return [name[a:b] for a, b in itertools.pairwise([0, *cuts, len(name)])]

    def probability(words):
        return math.prod(
            counts.get(w, LETTER_PROBABILITY ** (len(w) - 1)) / 500 for w in words
        )

    cuts = (
        c
        for n in range(len(name))
        for c in itertools.combinations(range(1, len(name)), n)
    )
    assert viterbi(name, counts, 500) == max(map(split_at, cuts), key=probability)


def test_segment_splits_known_words_and_keeps_unknown_words_intact(spark, lexicon):
    splits = ["best online casino", "cheap zqxwv pills", "cross roads", "ßñ数"]
    names_df = make_df(
        spark, "name string", [(split.replace(" ", ""),) for split in splits * 2]
    )
    assert_rows_equal(
        segment(names_df, lexicon).select("words"),
        [(split.split(),) for split in splits],
    )


def test_lexicon_contains_only_visible_text(spark):
    html = '<script>var a="</p>"</script><p class="x">Free &amp; free bets at freebets.example.'
    lexicon = build_page_lexicon(
        make_df(spark, "html string", [(html,), (None,)]), terms=[]
    )
    assert_rows_equal(lexicon.counts, [("free", 2), ("bets", 1), ("at", 1)])


def test_longest_matching_rule_takes_precedence(spark, lexicon):
    cases = {
        "https://WWW.Example.com/en/a?b#c": (
            "www.example.com",
            "/en/a",
            "www.example.com/en/",
        ),
        "http://a.b.example.com/en/": ("a.b.example.com", "/en/", "example.com/en/"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/"),
        "http://example.com?x=/en/": ("example.com", "", None),
        "http://example.com:80/en/": ("example.com:80", "/en/", None),
        "x://net/fr/y://z": ("net", "/fr/y://z", "net/fr/"),
        "://Ä.internet/es/\n": ("Ä.internet", "/es/\n", None),
        "example.com/en/": ("", "", None),
        "": ("", "", None),
        None: ("", "", None),
    }
    rows = run_url_filter(spark, lexicon, cases, rules=recipe.URL_RULES)
    assert [row[1:4] for row in rows] == list(cases.values())
    assert [row.page_id for row in rows if row.verdict == "block"] == [1, 6]


def test_blocks_hosts_whose_words_cooccur_with_seed_terms(spark, lexicon, no_broadcast):
    benign_words = "garden news daily city shop".split()
    benign_names = ["".join(pair) for pair in itertools.permutations(benign_words, 2)]
    gambling_names = [
        "".join(p) for p in itertools.permutations(["lucky", "jackpot", "casino"])
    ]
    names = [*benign_names, "crossroads", *gambling_names, "luckyjackpot"]
    rows = run_url_filter(
        spark, lexicon, [f"https://{name}.example/" for name in names]
    )
    blocked = [name for name, row in zip(names, rows) if row.verdict == "block"]
    assert blocked == [*gambling_names, "luckyjackpot"]


def test_learns_host_and_path_words_from_labels(spark, lexicon):
    labels = [
        ("cheapshop.example", True),
        ("citynews.example", False),
        (None, True),
        ("x", None),
    ]
    urls = [
        "cheapshop.example/jackpot",
        "citynews.example/library",
        "bestcheap.example/",
    ]
    urls += ["dailynews.example/", "zzz.example/luckyjackpot", "zzz.example/thelibrary"]
    labels_df = make_df(spark, "host string, blocked boolean", labels)
    rows = run_url_filter(
        spark, lexicon, [f"http://{url}" for url in urls], labels=labels_df
    )
    assert [row.verdict for row in rows] == ["block", "allow"] * 3


def test_handles_duplicates_null_ids_long_urls_and_empty_input(spark, lexicon):
    long_url = f"http://{'news' * 50_000}.example{'/garden' * 100_000}"
    rows = [(1, "http://casino.example/")] * 2 + [(None, long_url)]
    pages_df = make_df(spark, "page_id long, url string", rows)
    verdicts_df = classify_urls(pages_df, lexicon, create_rules_df(spark, [])).select(
        "page_id", "verdict"
    )
    assert_rows_equal(verdicts_df, [(1, "block"), (1, "block"), (None, "allow")])
    assert run_url_filter(spark, lexicon, []) == []


def test_block_rule_takes_precedence_on_length_tie(spark, lexicon, no_broadcast):
    rules = [
        ("allow", "a.b", "/"),
        ("block", "b", "/xy"),
        ("allow", None, ""),
        ("allow", "b", ""),
    ]
    rows = run_url_filter(spark, lexicon, ["x://a.b/xy", "x://a.b/x", "x://b"], rules)
    assert [row[3:5] for row in rows] == [
        ("b/xy", "block"),
        ("a.b/", "allow"),
        ("b", "allow"),
    ]


def test_rejects_rule_with_unknown_verdict(spark):
    with pytest.raises(ValueError, match="allow or block"):
        create_rules_df(spark, [("deny", "example.com", "/")])


def test_url_verdicts_blocks_unwanted_hosts_without_matching_rule(spark, data_root):
    rows = (
        queries.url_verdicts(spark, str(data_root / "sf0.1"))
        .filter("rule IS NULL")
        .collect()
    )
    assert {row.verdict for row in rows} == {"allow", "block"}
    assert all((row.verdict == "block") == ("-" in row.host) for row in rows)
