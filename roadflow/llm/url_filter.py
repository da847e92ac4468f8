"""URL classification by a site allowlist and blocklist, falling back to association rules mined from labelled data.

A mined rule is an itemset of URL tokens whose matching examples are nearly all unwanted. Rules are matched through
an inverted index keyed on each rule's rarest token, so a URL is checked against only a few candidate rules.
Everything runs in the JVM.
"""

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from roadflow.llm.columns import add_struct_fields, null_to_empty
from roadflow.llm.urls import ascii_lower, url_host, url_path, url_tokens
from roadflow.scaling.lookup import Lookup, salted_join, get_unused_column_name
from roadflow.sources.scratch import materialize

# FP-growth enumerates all frequent itemsets. If there could be more than this, use a pruned level-wise search.
_MAX_LISTED_COMBINATIONS = 128_000


def classify_urls(
    pages: DataFrame, site_rules: DataFrame, mined_rules: DataFrame
) -> DataFrame:
    """Add `host`, `path`, `rule`, `verdict` and `mined_rule` to rows with a `url`.

    `site_rules` has `host`, `path` and a `verdict` of "allow" or "block". A site rule matches its host and all
    subdomains by path prefix. The longest match sets the verdict and is recorded in `rule`; "block" wins ties.
    If no site rule matches, the highest-confidence match in `mined_rules` blocks the URL and is recorded in
    `mined_rule`. All other URLs are allowed, including null and malformed ones. Duplicate rows get the same verdict,
    and empty input returns no rows.
    """
    urls = pages.select("url").filter("url IS NOT NULL")
    matches = _match_site_rules(urls, site_rules).unionByName(
        _match_mined_rules(urls, mined_rules), allowMissingColumns=True
    )
    best_match = expr(
        "max((rule IS NOT NULL AS is_listed, strength, verdict, rule, mined_rule))"
    )
    join_key = get_unused_column_name(pages, "judged_url")
    decision_column = get_unused_column_name(pages, "decision")
    decisions = matches.groupBy(col("url").alias(join_key)).agg(
        best_match.alias(decision_column)
    )
    joined = salted_join(
        pages.withColumn(join_key, null_to_empty("url")), decisions, [join_key], "left"
    )
    decision = col(decision_column)
    classification = struct(
        url_host(col("url")).alias("host"),
        url_path(col("url")).alias("path"),
        decision.rule.alias("rule"),
        coalesce(decision.verdict, lit("allow")).alias("verdict"),
        decision.mined_rule.alias("mined_rule"),
    )
    return add_struct_fields(joined, classification).drop(join_key, decision_column)


def mine_rules(
    examples: DataFrame,
    min_support: float = 0.002,
    min_confidence: float = 0.8,
    min_examples: int = 10,
) -> DataFrame:
    """Mine association rules from all examples of `url` and boolean `unwanted`, ignoring rows where either is null.

    A rule must cover at least a `min_support` fraction of the unwanted examples, and at least `min_examples` of them.
    At least `min_confidence` of the examples it covers must be unwanted, and it must not be a superset of another rule.
    Returns every such rule, with `tokens`, `index_token`, `n_unwanted`, `n_examples` and `confidence`.
    Duplicate examples are all counted, and empty input returns no rules.

    A token that is a rule by itself cannot be part of another, so it is dropped from the baskets. FP-growth runs on
    the remaining frequent tokens. Long URLs produce too many itemsets to enumerate, in which case rules are grown
    level-wise, one token at a time. Both strategies produce the same rules.
    """
    labelled = examples.filter("url IS NOT NULL AND unwanted IS NOT NULL")
    baskets = materialize(
        labelled.select(
            monotonically_increasing_id().alias("basket"),
            url_tokens(col("url")).alias("held"),
            "unwanted",
        )
    )
    min_count = max(
        min_examples, math.ceil(min_support * baskets.filter("unwanted").count()), 1
    )
    count_aggs = count_if("unwanted").alias("n_unwanted"), count("*").alias(
        "n_examples"
    )
    confidence = expr("n_unwanted / n_examples")
    is_confident = confidence >= min_confidence

    occurrences = baskets.select("basket", "unwanted", explode("held").alias("token"))
    frequent_tokens = materialize(
        occurrences.groupBy("token")
        .agg(*count_aggs)
        .filter(f"n_unwanted >= {min_count}")
    )
    singletons = frequent_tokens.selectExpr(
        "array(token) AS tokens", "token AS index_token", "n_unwanted", "n_examples"
    )
    low_confidence_tokens = frequent_tokens.filter(~is_confident)
    tokens_by_basket = (
        Lookup(low_confidence_tokens, ["token"])
        .join(occurrences, "semi")
        .groupBy("basket", "unwanted")
    )
    pruned_baskets = materialize(
        tokens_by_basket.agg(sort_array(collect_list("token")).alias("held")).filter(
            "size(held) > 1"
        )
    )
    basket_counts = pruned_baskets.groupBy("held").agg(*count_aggs)

    unwanted_baskets = pruned_baskets.filter("unwanted").selectExpr("held AS tokens")
    n_subsets = unwanted_baskets.selectExpr("sum(pow(2, size(tokens)))").first()[0] or 0
    if n_subsets / min_count <= _MAX_LISTED_COMBINATIONS:
        multi_token_rules = _select_minimal_rules(
            _mine_frequent_itemsets(unwanted_baskets, min_count),
            basket_counts,
            low_confidence_tokens,
            is_confident,
        )
    else:
        multi_token_rules = _grow_rules(
            materialize(basket_counts), low_confidence_tokens, min_count, is_confident
        )
    return materialize(
        singletons.filter(is_confident)
        .unionByName(multi_token_rules)
        .withColumn("confidence", confidence)
    )


def _select_minimal_rules(
    candidates: DataFrame,
    basket_counts: DataFrame,
    token_counts: DataFrame,
    is_confident: Column,
) -> DataFrame:
    """Return the candidates that meet the confidence threshold on all examples and have no proper subset that does."""
    candidate_tokens = Lookup(token_counts, ["token"]).join(
        candidates.withColumn("token", explode("tokens"))
    )
    index = candidate_tokens.groupBy("tokens").agg(
        expr("min_by(token, (n_examples, token)) AS index_token")
    )
    scored = (
        _join_covering_rules(basket_counts, materialize(index))
        .groupBy("tokens", "index_token")
        .agg(
            F.sum("n_unwanted").alias("n_unwanted"),
            F.sum("n_examples").alias("n_examples"),
        )
    )
    rules = materialize(scored.filter(is_confident))
    supersets = _join_covering_rules(rules.selectExpr("tokens AS held"), rules).filter(
        "tokens <> held"
    )
    return rules.join(supersets.selectExpr("held AS tokens"), "tokens", "anti")


def _grow_rules(
    basket_counts: DataFrame,
    token_counts: DataFrame,
    min_count: int,
    is_confident: Column,
) -> DataFrame:
    """Mine rules Apriori-style, extending the frequent itemsets that could still be part of a rule until none remain.

    An itemset is not extended if it is already a rule, or if none of the distinct baskets it covers meets the
    confidence threshold. It is also pruned if one of its tokens excludes no wanted example, since any rule would be at
    least as confident without that token.
    """
    frontier = token_counts.selectExpr(
        "array(token) AS tokens",
        "(n_examples, token) AS rarest",
        "n_unwanted",
        "n_examples",
    )
    rules = frontier.limit(0)
    while not frontier.isEmpty():
        matches = _join_covering_rules(
            basket_counts, frontier.selectExpr("tokens", "rarest.token AS index_token")
        )
        candidates = (
            matches.withColumn(
                "added",
                expr("explode(filter(held, token -> token > element_at(tokens, -1)))"),
            )
            .groupBy(expr("array_append(tokens, added) AS combination"))
            .agg(
                F.sum("n_unwanted").alias("n_unwanted"),
                F.sum("n_examples").alias("n_examples"),
                bool_or(is_confident).alias("is_promising"),
            )
            .filter(f"n_unwanted >= {min_count} AND is_promising")
        )
        subsets = expr(
            "explode(transform(combination, token -> array_remove(combination, token)))"
        )
        parents = frontier.selectExpr(
            "tokens", "rarest", "n_examples - n_unwanted AS n_wanted_before"
        )
        next_level = materialize(
            Lookup(parents, ["tokens"])
            .join(candidates.withColumn("tokens", subsets))
            .filter("n_examples - n_unwanted < n_wanted_before")
            .groupBy("combination", "n_unwanted", "n_examples")
            .agg(F.min("rarest").alias("rarest"), count("*").alias("n_stems"))
            .filter("n_stems = size(combination)")
            .selectExpr("combination AS tokens", "rarest", "n_unwanted", "n_examples")
        )
        rules = rules.unionByName(next_level.filter(is_confident))
        frontier = next_level.filter(~is_confident)
    return rules.selectExpr(
        "tokens", "rarest.token AS index_token", "n_unwanted", "n_examples"
    )


def _mine_frequent_itemsets(baskets: DataFrame, min_count: int) -> DataFrame:
    n_baskets = baskets.count()
    if n_baskets < min_count:
        return baskets.limit(0)
    n_partitions = int(baskets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    fp_growth = FPGrowth(
        itemsCol="tokens",
        minSupport=(min_count - 0.5) / n_baskets,
        numPartitions=n_partitions,
    )
    return fp_growth.fit(baskets).freqItemsets.select(
        sort_array("items").alias("tokens")
    )


def _join_covering_rules(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each row to the rules whose `tokens` are a subset of its `held` array."""
    probes = df.withColumn("index_token", explode("held"))
    return (
        Lookup(rules, ["index_token"])
        .join(probes)
        .filter("forall(tokens, token -> array_contains(held, token))")
    )


def _match_mined_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    matches = _join_covering_rules(
        urls.withColumn("held", url_tokens(col("url"))),
        rules.select("tokens", "index_token", "confidence"),
    )
    return matches.selectExpr(
        "url",
        "confidence AS strength",
        "'block' AS verdict",
        "array_join(tokens, ' ') AS mined_rule",
    )


def _match_site_rules(urls: DataFrame, site_rules: DataFrame) -> DataFrame:
    rules = site_rules.filter("host IS NOT NULL AND verdict IS NOT NULL").select(
        ascii_lower(col("host")).alias("domain"),
        null_to_empty("path").alias("prefix"),
        "verdict",
    )
    max_depth = rules.selectExpr("max(size(split(domain, '[.]')))").first()[0] or 1
    domains_sql = f"explode(array_distinct(transform(sequence(1, {max_depth}), n -> substring_index(host, '.', -n))))"
    probes = urls.select(
        "url", url_host(col("url")).alias("host"), url_path(col("url")).alias("path")
    )
    domain_matches = Lookup(rules, ["domain"]).join(
        probes.withColumn("domain", expr(domains_sql))
    )
    return domain_matches.filter("startswith(path, prefix)").selectExpr(
        "url",
        "double(length(domain || prefix)) AS strength",
        "verdict",
        "domain || prefix AS rule",
    )
