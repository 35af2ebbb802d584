"""Allow or block pages by URL, using explicit rules first and a classifier as the fallback.

The host and path are segmented into words and scored with multinomial naive Bayes. The classifier
is trained on labelled hosts; without labels, a host is labelled as blocked if one of its words is
a seed term.
"""

import math
from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ringledger.llm.segmentation import Lexicon, extract_letter_runs, segment
from ringledger.operators.joins import salted_join
from ringledger.workspace import materialize

HOST_AND_PATH_PATTERN = r"://([^/?#]*+)([^?#]*+)"
VERDICTS = ("allow", "block")
# Matches HTML scripts, styles, tags and entities.
MARKUP_PATTERN = r"(?is)<(?:(script|style)\b.*?(?:</\1>|\z)|[^<>]*+>)|&\w++;"
# Words typical of advertising, adult, gambling, drug and spam hostnames.
SEED_TERMS = (
    "ads",
    "adult",
    "bets",
    "betting",
    "casino",
    "escort",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
    "warez",
    "xxx",
)
# Fraction of each class's probability mass that is spread uniformly over the vocabulary. Unlike
# add-one (Laplace) smoothing, this favours neither class when the classes are imbalanced.
SMOOTHING = 0.01


def create_rules_df(
    spark: SparkSession, rules: Sequence[tuple[str, str, str]]
) -> DataFrame:
    """Build the rules DataFrame for :func:`classify_urls` from a short ``(verdict, host, path)`` list."""
    if invalid_verdicts := {verdict for verdict, _, _ in rules} - set(VERDICTS):
        raise ValueError(f"A verdict is allow or block, not {invalid_verdicts.pop()!r}")
    columns = ("verdict", "host", "path")
    schema = pa.schema(dict.fromkeys(columns, pa.string()))
    records = [dict(zip(columns, rule)) for rule in rules]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def build_page_lexicon(pages: DataFrame, terms: Sequence[str] = SEED_TERMS) -> Lexicon:
    """Build a lexicon from the visible text in the pages' ``html`` and the seed terms."""
    return Lexicon.of(
        pages.select(F.regexp_replace("html", MARKUP_PATTERN, " ").alias("text")), terms
    )


def classify_urls(
    pages: DataFrame,
    lexicon: Lexicon,
    rules: DataFrame,
    labels: DataFrame | None = None,
    terms: Sequence[str] = SEED_TERMS,
) -> DataFrame:
    """Return ``page_id, host, path, rule, verdict, log_odds`` for each ``(page_id, url)`` row.

    ``rules (verdict, host, path)`` may be of any size. A rule matches its host and all subdomains
    when its path is a prefix of the page's path. The longest match wins, and block wins ties. Rules
    with a null field or an unknown verdict are ignored. If no rule matches, a page is blocked when
    its ``log_odds`` is positive. The classifier is trained on ``labels (host, blocked)`` if given,
    and on labels derived from ``terms`` otherwise.

    A URL that is null or lacks ``://`` has an empty host and path. A URL without letters has null
    ``log_odds`` and is allowed by default, as is every URL if only one class has examples. Rows
    with null or duplicate ids are preserved. Empty input produces empty output.
    """
    host, path = (
        F.regexp_extract(F.coalesce("url", F.lit("")), HOST_AND_PATH_PATTERN, n)
        for n in (1, 2)
    )
    parsed = pages.select(
        "page_id", F.translate(host, ascii_uppercase, ascii_lowercase), path
    )
    # URLs that differ only in the path's digits or punctuation share a key and are scored once.
    path_names = extract_letter_runs("path").alias("path_names")
    url_key = _hash_key(F.concat_ws("/", "host", path_names))
    keyed_pages = parsed.toDF("page_id", "host", "path").withColumn("address", url_key)

    host_key = _hash_key(F.col("host")).alias("site")
    tokens = _tokens(
        keyed_pages.select("address", host_key, "host", path_names).distinct(), lexicon
    )
    training_labels = (
        _build_seed_labels(tokens, terms)
        if labels is None
        else labels.select(host_key, "blocked")
    )
    rules_by_host = _collect_rules_by_host(keyed_pages.select("host").distinct(), rules)
    scores = materialize(_compute_log_odds(tokens, training_labels))
    scored = salted_join(keyed_pages, scores, "address", "page_id", "left")
    best_rule = F.array_max(
        F.filter("rules", lambda rule: F.col("path").startswith(rule["path"]))
    )
    predicted_verdict = F.when(F.col("log_odds") > 0, "block").otherwise("allow")
    return salted_join(scored, rules_by_host, "host", "page_id", "left").select(
        "page_id",
        "host",
        "path",
        best_rule["name"].alias("rule"),
        F.coalesce(best_rule["verdict"], predicted_verdict).alias("verdict"),
        "log_odds",
    )


def _hash_key(text: Column) -> Column:
    """Hash text to a fixed-size join key, so a long URL is not repeated for each of its words."""
    return F.unhex(F.sha2(text, 224))


def _collect_rules_by_host(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """Collect the ``rules`` for each ``host`` and its parent domains.

    Rules are structs that compare by precedence, so the maximum wins.
    """
    rule_name = F.concat("host", "path").alias("name")
    valid_rules = rules.dropna(subset=["host", "path"]).filter(
        F.col("verdict").isin(*VERDICTS)
    )
    rule = F.struct(F.length(rule_name).alias("length"), "verdict", rule_name, "path")
    # A domain suffix with more labels than the deepest rule cannot match any rule.
    (max_dots,) = valid_rules.agg(
        F.zeroifnull(F.max(F.regexp_count("host", F.lit(r"\."))))
    ).first()
    suffixes = (
        F.substring_index("host", ".", -depth) for depth in range(1, max_dots + 2)
    )
    parent_domains = hosts.withColumn(
        "parent", F.explode(F.array_distinct(F.array(*suffixes)))
    )
    domain_rules = valid_rules.select("host", rule).toDF("parent", "rule")
    matched_rules = salted_join(parent_domains, domain_rules, "parent", "host")
    return materialize(
        matched_rules.groupBy("host").agg(F.collect_set("rule").alias("rules"))
    )


def _tokens(urls: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return one row per word of each ``address``; a ``token`` pairs the word with its URL part."""
    parts = F.create_map(
        F.lit("host"), extract_letter_runs("host"), F.lit("path"), "path_names"
    )
    url_parts = urls.select("address", "site", F.explode(parts).alias("part", "names"))
    letter_runs = materialize(
        url_parts.withColumn("name", F.explode("names")).drop("names")
    )
    return materialize(
        salted_join(
            letter_runs, materialize(segment(letter_runs, lexicon)), "name", "address"
        )
        .withColumn("word", F.explode("words"))
        .select("address", "site", F.struct("part", "word").alias("token"))
    )


def _build_seed_labels(tokens: DataFrame, terms: Sequence[str]) -> DataFrame:
    is_seed = (F.col("token.part") == "host") & F.col("token.word").isin(*terms)
    return tokens.groupBy("site").agg(F.bool_or(is_seed).alias("blocked"))


def _compute_log_odds(tokens: DataFrame, labels: DataFrame) -> DataFrame:
    """Fit naive Bayes and return the ``log_odds`` that each ``address`` should be blocked.

    Each host is one training example with deduplicated tokens, so large sites do not dominate.
    """
    host_labels = materialize(
        labels.dropna().groupBy("site").agg(F.bool_or("blocked").alias("blocked"))
    )
    host_tokens = tokens.select("site", "token").distinct()
    examples = materialize(salted_join(host_tokens, host_labels, "site", "token"))
    is_blocked = F.col("blocked")
    token_counts = examples.groupBy("token").agg(
        F.count_if(is_blocked).alias("in_blocked"),
        F.count_if(~is_blocked).alias("in_allowed"),
    )
    class_sizes = (
        examples.groupBy("blocked")
        .agg(F.count_distinct("site"), F.count("*"))
        .collect()
    )
    if len(class_sizes) < 2:
        return tokens.select(
            "address", F.lit(None).cast("double").alias("log_odds")
        ).distinct()
    (_, allowed_hosts, allowed_tokens), (_, blocked_hosts, blocked_tokens) = sorted(
        class_sizes
    )
    min_probability = SMOOTHING / token_counts.count()

    def log_likelihood(count_col: str, total: int) -> Column:
        return F.log((1 - SMOOTHING) * F.col(count_col) / total + min_probability)

    weight = log_likelihood("in_blocked", blocked_tokens) - log_likelihood(
        "in_allowed", allowed_tokens
    )
    weights = materialize(token_counts.select("token", weight.alias("weight")))
    log_odds = math.log(blocked_hosts / allowed_hosts) + F.zeroifnull(F.sum("weight"))
    weighted_tokens = salted_join(tokens, weights, "token", "address", "left")
    return weighted_tokens.groupBy("address").agg(
        F.round(log_odds, 9).alias("log_odds")
    )
