"""Filter URLs using site rules and association rules mined from labels, without Python UDFs.

Each unwanted URL is treated as a basket of tokens, and FP-growth finds frequent itemsets of any
length. Itemsets that meet the confidence threshold become rules, which are matched against URLs at
scale through an inverted index.

FP-growth enumerates every subset of a frequent itemset, which is intractable for many long, similar
URLs. These are *projected* first: URLs containing a given prefix (the ``stem`` column) are reduced
to their more frequent tokens and mined conditionally on that prefix. Prefixes that are already
rules are not extended.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import count
from math import ceil
from string import ascii_lowercase, ascii_uppercase
from typing import Literal, NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    array_join,
    array_remove,
    array_union,
    bit_xor,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    explode,
    expr,
    inline,
    isnull,
    lit,
    lower,
    map_keys,
    monotonically_increasing_id,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    sort_array,
    split,
    str_to_map,
    struct,
    transform,
    translate,
    trim,
    try_element_at,
    when,
    xxhash64,
)

from tillwatch.functions.evaluation import once
from tillwatch.operators.lookup import Lookup
from tillwatch.session import checkpoint, checkpoint_with_metrics

# An FP-tree is as deep as its longest basket, and Spark traverses it recursively.
MAX_TREE_DEPTH = 64


class SiteRule(NamedTuple):
    """An allow or block rule for a host and its subdomains, limited to the prefix ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


@dataclass(frozen=True)
class MiningSettings:
    """Thresholds for association rule mining.

    A rule can have any number of tokens. It must match at least a ``min_support`` fraction of the
    unwanted URLs, and no fewer than ``min_count``. At least a ``min_confidence`` fraction of the
    labelled URLs it matches must be unwanted. URLs are projected when a frequent itemset could
    exceed ``basket_tokens`` tokens; this affects performance only.
    """

    min_support: float = 0.002
    min_count: int = 10
    min_confidence: float = 0.8
    basket_tokens: int = 14


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, between the first ``://`` and ``/``, ``?`` or ``#``."""
    host = regexp_extract(coalesce(url, lit("")), "://([^/?#]*)", 1)
    return translate(host, ascii_uppercase, ascii_lowercase)


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return regexp_extract(coalesce(url, lit("")), "://[^/?#]*([^?#]*)", 1)


def url_tokens(url: Column) -> Column:
    """Extract distinct host, path and query tokens, such as ``host:shop`` and ``path:casino``."""

    def tokenize(part_name: str, part: Column) -> Column:
        words = regexp_extract_all(lower(part), lit(r"[\p{L}\p{N}]+"), 0)
        return transform(words, lambda word: concat(lit(f"{part_name}:"), word))

    query = regexp_extract(coalesce(url, lit("")), r"://[^?#]*+\??([^#]*)", 1)
    parts = {"host": url_host(url), "path": url_path(url), "query": query}
    return array_distinct(
        concat(*(tokenize(part_name, part) for part_name, part in parts.items()))
    )


def _token_bitmask(tokens: Column) -> Column:
    def set_token_bit(mask: Column, token: Column) -> Column:
        return mask.bitwiseOR(
            call_function("shiftleft", lit(1).cast("long"), F.hash(token))
        )

    return aggregate(tokens, lit(0).cast("long"), set_token_bit)


def _join_matching_rules(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each row to the rules its ``tokens`` satisfy, using the rule's rarest token as join key."""
    index = Lookup(
        rules.withColumn("needed", _token_bitmask(split("pattern", " "))), ["rarest"]
    )
    probes = df.withColumn("held", once(_token_bitmask(col("tokens"))))
    candidates = index.attach(probes.withColumn("rarest", explode("tokens")), "inner")
    missing_count = F.size(array_except(split("pattern", " "), "tokens"))
    # The bitmask prefilter rejects most candidates before any tokens are compared.
    return candidates.filter(when(expr("needed & held = needed"), missing_count == 0))


def _frequent_tokens(
    examples: DataFrame, min_count: int, min_confidence: float
) -> DataFrame:
    """Return each frequent token (``twin``), its count (``seen``) and whether it is a rule ``alone``.

    Tokens that occur in exactly the same examples form an equivalence class, with representative
    ``token`` and size ``kin``. A token that is a rule by itself is always in a class of its own.
    """
    token_stats = checkpoint(
        examples.select(explode("tokens").alias("twin"), "example", "unwanted")
        .groupBy("twin")
        .agg(
            F.count("*").alias("seen"),
            count_if("unwanted").alias("support"),
            bit_xor(xxhash64("example")).alias("holders"),
        )
        .filter(col("support") >= min_count)
        .withColumn("alone", col("support") / col("seen") >= min_confidence)
        .withColumn("rule", when(col("alone"), col("twin")).otherwise(""))
    )
    group_keys = ["seen", "holders", "rule"]
    representatives = token_stats.groupBy(group_keys).agg(
        F.min("twin").alias("token"), F.count("*").alias("kin")
    )
    return checkpoint(
        token_stats.join(representatives, group_keys).select(
            "twin", "token", "kin", "seen", "alone"
        )
    )


def _tokens_to_pattern(tokens: Column) -> Column:
    return array_join(sort_array(tokens), " ").alias("pattern")


def _flag_oversized_projections(
    projections: DataFrame, min_count: int, max_basket_size: int
) -> DataFrame:
    """Add a ``too_long`` flag for prefixes whose baskets are too large to mine exhaustively."""
    size = F.size("tokens")
    too_long = (count_if(size > max_basket_size) >= min_count) | (
        F.max(size) > MAX_TREE_DEPTH
    )
    prefix_flags = projections.groupBy("stem").agg(too_long.alias("too_long"))
    return Lookup(prefix_flags, ["stem"]).attach(projections)


def _mine_frequent_patterns(
    projections: DataFrame, token_lookup: Lookup, min_count: int
) -> DataFrame:
    """Run FP-growth on all projections and return each ``pattern`` with its ``rarest`` token.

    Each item combines a token with its prefix, so a single run mines every projection
    independently. Oversized projections yield only their frequent tokens, which extend the
    prefixes for the next iteration.
    """
    items = transform("tokens", lambda token: trim(concat_ws(" ", "stem", token)))
    singletons = transform(items, lambda item: array(item))
    basket = explode(when(col("too_long"), singletons).otherwise(array(items)))
    baskets, metrics = checkpoint_with_metrics(
        projections.select(basket.alias("items")), size=F.count("*")
    )
    fp_growth = FPGrowth(
        minSupport=(min_count - 0.5) / max(metrics["size"], min_count),
        numPartitions=baskets.sparkSession.sparkContext.defaultParallelism,
    )
    tokens = array_distinct(split(array_join("items", " "), " "))
    itemsets = fp_growth.fit(baskets).freqItemsets
    pattern_tokens = itemsets.select(_tokens_to_pattern(tokens), tokens.alias("tokens"))
    pattern_tokens = token_lookup.attach(
        pattern_tokens.select("pattern", explode("tokens").alias("token"))
    )
    return pattern_tokens.groupBy("pattern").agg(
        F.min(struct("seen", "token")).token.alias("rarest")
    )


def _extend_projections(projections: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Extend each prefix by any token that forms one of ``prefixes``, keeping the tokens after it."""
    extended_prefix = split(trim(concat_ws(" ", "stem", "token")), " ")
    candidates = projections.select("*", posexplode("tokens").alias("at", "token"))
    candidates = candidates.select(
        _tokens_to_pattern(extended_prefix), "at", "tokens", "stem_wanted"
    )
    return (
        Lookup(prefixes.select("pattern", "wanted"), ["pattern"])
        .attach(candidates, "inner")
        # A token that excludes no wanted URL cannot raise the confidence of longer patterns either.
        .filter("at + 1 < size(tokens) AND wanted < stem_wanted")
        .selectExpr("pattern", "slice(tokens, at + 2, size(tokens))", "wanted")
        .toDF("stem", "tokens", "stem_wanted")
    )


def _with_confidence(examples: DataFrame, patterns: DataFrame) -> DataFrame:
    """Add each pattern's ``support``, count of matching ``wanted`` examples, and ``confidence``."""
    support = count_if("unwanted")
    matches = _join_matching_rules(examples, patterns).groupBy(*patterns.columns)
    return matches.agg(
        support.alias("support"),
        (F.count("*") - support).alias("wanted"),
        (support / F.count("*")).alias("confidence"),
    )


def _drop_subsumed_patterns(patterns: DataFrame, rules: DataFrame) -> DataFrame:
    """Drop ``patterns`` that are strict supersets of any of the ``rules``."""
    tokenized = patterns.selectExpr(
        "pattern AS longer", "split(pattern, ' ') AS tokens"
    )
    supersets = _join_matching_rules(
        tokenized, rules.select("pattern", "rarest")
    ).filter("longer != pattern")
    return patterns.join(
        supersets.selectExpr("longer AS pattern").distinct(), "pattern", "anti"
    )


def _keep_minimal_rules(rules: DataFrame) -> DataFrame:
    """Drop rules that contain another rule, pruning one-token extensions first with an equi-join."""
    tokens = split("pattern", " ")
    subpatterns = transform(
        tokens, lambda token: array_join(array_remove(tokens, token), " ")
    )
    rule_subsets = rules.filter(F.size(tokens) > 1).select(
        "pattern", explode(subpatterns).alias("shorter")
    )
    extensions = rule_subsets.join(
        rules.selectExpr("pattern AS shorter"), "shorter", "semi"
    )
    remaining_rules = checkpoint(rules.join(extensions, "pattern", "anti"))
    return checkpoint(_drop_subsumed_patterns(remaining_rules, remaining_rules))


def _build_baskets(examples: DataFrame, token_lookup: Lookup) -> DataFrame:
    """Build a basket of frequent ``tokens`` for each unwanted URL, sorted rarest first.

    A token that is a rule by itself gets a separate basket.
    """
    unwanted_tokens = examples.filter("unwanted").select(
        "example", explode("tokens").alias("token")
    )
    sorted_tokens = sort_array(collect_list(struct("seen", "token"))).token.alias(
        "tokens"
    )
    items = token_lookup.attach(unwanted_tokens, "inner")
    return (
        items.groupBy("example", expr("IF(alone, token, '')"))
        .agg(sorted_tokens)
        .select("tokens")
    )


def _mine_minimal_rules(
    examples: DataFrame,
    wanted_count: int,
    token_lookup: Lookup,
    min_count: int,
    settings: MiningSettings,
) -> DataFrame:
    """Mine all rules over the tokens in ``token_lookup`` that contain no other rule."""
    initial_exprs = ["'' AS stem", "tokens", f"{wanted_count}L AS stem_wanted"]
    projections = checkpoint(
        _build_baskets(examples, token_lookup).selectExpr(*initial_exprs)
    )
    is_confident = col("confidence") >= settings.min_confidence
    rules = None
    for prefix_length in count(1):
        projections = _flag_oversized_projections(
            projections, min_count, settings.basket_tokens
        )
        patterns = _mine_frequent_patterns(projections, token_lookup, min_count)
        scored = checkpoint(_with_confidence(examples, patterns))
        rules = _keep_minimal_rules(
            (scored if rules is None else scored.unionByName(rules)).filter(
                is_confident
            )
        )
        if (oversized := projections.filter("too_long")).isEmpty():
            return rules.select("pattern", "rarest", "support", "confidence")
        prefixes = scored.filter(
            ~is_confident & (F.size(split("pattern", " ")) == prefix_length)
        )
        projections = checkpoint(
            _extend_projections(oversized, _drop_subsumed_patterns(prefixes, rules))
        )


def mine_url_rules(
    labelled_urls: DataFrame, settings: MiningSettings = MiningSettings()
) -> DataFrame:
    """Mine blocking rules from a DataFrame with a ``url`` column and a boolean ``unwanted`` label.

    Returns each rule's ``pattern`` (its sorted tokens, joined by spaces), ``rarest`` token,
    ``support`` as a row count, and ``confidence``. A rule that contains another is redundant and
    is pruned. Tokens that occur in exactly the same rows are indistinguishable by label, so only
    the lexicographically first is mined, and the ``twins`` column maps each equivalent token
    (``twin``) to its representative (``token``). Up to this equivalence, all rules are found
    regardless of length.

    Rows with a null label are ignored, and duplicate rows are counted separately. The result is
    empty if there are no unwanted rows. URLs are neither sampled nor truncated. Cost scales with
    the number of frequent itemsets that are not yet rules, which doubles with each token shared by
    many URLs of both labels; raise the minimum support if mining is too expensive.
    """
    examples = checkpoint(
        labelled_urls.filter(col("unwanted").isNotNull()).select(
            url_tokens(col("url")).alias("tokens"), "unwanted"
        )
    ).withColumn("example", monotonically_increasing_id())
    unwanted_count, wanted_count = examples.selectExpr(
        "count_if(unwanted)", "count_if(NOT unwanted)"
    ).first()
    min_count = max(settings.min_count, ceil(settings.min_support * unwanted_count), 1)
    frequent_tokens = _frequent_tokens(examples, min_count, settings.min_confidence)
    token_lookup = Lookup(
        frequent_tokens.filter("twin = token").select("token", "seen", "alone"),
        ["token"],
    )
    rules = _mine_minimal_rules(
        examples, wanted_count, token_lookup, min_count, settings
    )
    rule_tokens = rules.select("pattern", explode(split("pattern", " ")).alias("token"))
    equivalence_lookup = Lookup(
        frequent_tokens.filter("kin > 1").select("twin", "token"), ["token"]
    )
    equivalents = sort_array(
        collect_list(when(~isnull("twin"), struct("twin", "token")))
    )
    rule_equivalents = (
        equivalence_lookup.attach(rule_tokens)
        .groupBy("pattern")
        .agg(equivalents.alias("twins"))
    )
    return checkpoint(rules.join(rule_equivalents, "pattern"))


def _match_url_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Join ``urls`` to matching rules, rewriting each ``pattern`` with the URL's own ``tokens``."""
    if "twins" not in rules.columns:
        return _join_matching_rules(urls, rules)
    equivalence_lookup = Lookup(rules.select(inline("twins")).distinct(), ["twin"])
    rules = rules.drop("twins")
    if not equivalence_lookup.size:
        return _join_matching_rules(urls, rules)
    pairs = array_join(collect_list(concat_ws("=", "token", "twin")), " ")
    url_equivalents = (
        equivalence_lookup.attach(
            urls.select("url", explode("tokens").alias("twin")), "inner"
        )
        .groupBy("url", "token")
        .agg(F.min("twin").alias("twin"))
        .groupBy("url")
        .agg(pairs.alias("pairs"))
    )
    token_map = str_to_map("pairs", lit(" "), lit("="))
    tokens = coalesce(array_union("tokens", map_keys("own")), "tokens")
    mapped_urls = (
        Lookup(url_equivalents, ["url"])
        .attach(urls)
        .withColumn("own", token_map)
        .withColumn("tokens", tokens)
    )
    original_tokens = transform(
        split("pattern", " "),
        lambda token: coalesce(try_element_at("own", token), token),
    )
    return _join_matching_rules(mapped_urls, rules).withColumn(
        "pattern", array_join(sort_array(original_tokens), " ")
    )


def _match_site_rule(
    host: Column, path: Column, site_rules: Sequence[SiteRule]
) -> Column:
    def build_match_expr(rule: SiteRule) -> Column:
        is_match = (
            (host == rule.host) | host.endswith(f".{rule.host}")
        ) & path.startswith(rule.path)
        name = lit(rule.host + rule.path)
        verdict = lit(rule.verdict)
        return when(is_match, struct(name.alias("rule"), verdict.alias("verdict")))

    ranked_rules = sorted(
        site_rules, key=lambda rule: (len(rule.host + rule.path), rule), reverse=True
    )
    return coalesce(
        *map(build_match_expr, ranked_rules),
        lit(None).cast("struct<rule:string,verdict:string>"),
    )


def classify_urls(
    pages: DataFrame, mined_rules: DataFrame, site_rules: Sequence[SiteRule] = ()
) -> DataFrame:
    """Assign an allow or block ``verdict`` to each ``page_id`` and ``url``.

    The longest matching site rule takes precedence, with ties resolved in favour of blocking. If
    no site rule matches, a URL is blocked when it matches a mined rule. Also returns ``host``,
    ``path``, the site ``rule``, and the ``pattern`` and ``confidence`` of the highest-confidence
    mined rule, with ties broken lexicographically. Equivalent tokens listed in ``twins`` match in
    place of their representative, and the returned pattern uses the URL's own tokens.

    Returns one row per input row, including duplicates and rows with a null id. A URL that is null
    or lacks ``://`` has an empty host and path and is allowed. Other columns are ignored.
    """
    url = col("url")
    page_urls = pages.select("page_id", "url")
    best_match = F.min(
        struct((-col("confidence")).alias("rank"), "pattern", "confidence")
    )
    matches = _match_url_rules(
        page_urls.select("url", once(url_tokens(url)).alias("tokens")), mined_rules
    )
    match_lookup = Lookup(
        matches.groupBy("url").agg(best_match.alias("mined")), ["url"]
    )
    mined_verdict = when(col("mined").isNull(), "allow").otherwise("block")
    return (
        match_lookup.attach(page_urls)
        .withColumns({"host": url_host(url), "path": url_path(url)})
        .withColumn("site", _match_site_rule(col("host"), col("path"), site_rules))
        .withColumn("verdict", coalesce("site.verdict", mined_verdict))
        .select("page_id", "url", "host", "path", "site.rule", "verdict", "mined.*")
        .drop("rank")
    )
