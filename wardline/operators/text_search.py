"""Bulk matching of texts against terms or patterns, using joins on character n-grams instead of a cross join.

A text can only match a term or pattern if it contains all of its n-grams. The joins generate candidates, and each
is then verified in full, so results are exact. Texts are shuffled as hashes; a collision only adds a candidate.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardline.functions.names import named
from wardline.operators.frames import inline_table
from wardline.operators.joins import join_lookup
from wardline.scratch import materialize

TRIGRAM_INDEX = {"gram": "string", "text_hash": "bigint"}
RULES = {"rule_no": "bigint", "pattern": "string", "label": "string"}
# Each pattern is looked up by the largest of these n-gram widths that fits. Long n-grams stay selective at any scale.
ANCHOR_WIDTHS = (1, 2, 3, 4, 6, 8, 12)
# Target number of texts per salt bucket when joining texts to patterns on an n-gram.
TEXTS_PER_LANE = 10_000


def ngrams(text: Column, widths: Iterable[int | Column]) -> Column:
    """Return the distinct n-grams of a text for the given widths, measured in code points."""
    grams = (
        F.regexp_extract_all(text, F.format_string("(?s)(?=(.{%s})).", F.lit(width)), 1)
        for width in widths
    )
    return F.array_distinct(F.concat(F.array().cast("array<string>"), *grams))


def build_trigram_index(df: DataFrame, column: str) -> DataFrame:
    """Build a lowercase ``TRIGRAM_INDEX`` of a column's distinct values, with unigrams and bigrams for short terms."""
    grams = F.explode(ngrams(F.lower(named(column)), (1, 2, 3))).alias("gram")
    return (
        df.select(named(column))
        .distinct()
        .select(grams, F.xxhash64(named(column)).alias("text_hash"))
    )


def search_rows_by_terms(
    df: DataFrame, column: str, index: DataFrame, terms: Sequence[str]
) -> DataFrame:
    """Return each row once per ``term`` found in ``column`` as a case-insensitive literal substring.

    Only the index entries for the terms' n-grams are read.
    """
    if not all(terms):
        raise ValueError("a search term cannot be empty")
    lower_term = F.lower("term")
    terms_df = inline_table(
        df.sparkSession, [(term,) for term in dict.fromkeys(terms)], "term string"
    )
    probes_df = terms_df.withColumn(
        "grams", ngrams(lower_term, [F.least(F.length(lower_term), F.lit(3))])
    ).select("term", F.size("grams").alias("needed"), F.explode("grams").alias("gram"))
    postings_df = index.filter(
        F.col("gram").isin({probe.gram for probe in probes_df.collect()})
    ).distinct()
    counts_df = (
        postings_df.join(probes_df, "gram")
        .groupBy("term", "needed", "text_hash")
        .count()
    )
    candidates_df = counts_df.filter(F.col("count") == F.col("needed")).select(
        "term", "text_hash"
    )
    joined_df = df.join(
        candidates_df, F.xxhash64(named(column)) == F.col("text_hash")
    ).drop("text_hash")
    return joined_df.filter(F.lower(named(column)).contains(lower_term))


def find_first_matching_rules(
    df: DataFrame, column: str, rules: DataFrame
) -> DataFrame:
    """Return each distinct value that matches any of the ``RULES``, with the first match's ``rule_no`` and ``label``.

    A pattern must match the entire value. ``%`` matches any text and ``_`` matches one code point, including line
    breaks; all other characters are literal. Rules with a null number or pattern are ignored, and ties on ``rule_no``
    go to the smallest label. Neither the values nor the rules have to fit in memory.
    """
    texts = materialize(df.select(named(column).alias("text")).dropna().distinct())
    rules_by_pattern = rules.dropna(subset=["rule_no", "pattern"]).groupBy("pattern")
    literals = F.transform(
        F.split("pattern", "[%_]+"),
        lambda part: F.struct(F.length(part), part.alias("part")),
    )
    longest_literal = F.array_max(literals)["part"].alias("literal")
    patterns = rules_by_pattern.agg(
        F.min(F.struct("rule_no", "label")).alias("rule"), longest_literal
    )
    patterns = materialize(patterns)
    has_literal = F.col("literal") != ""

    is_match = F.when(
        F.contains("text", "literal"),
        F.regexp_like("text", _like_pattern_to_regex(F.col("pattern"))),
    )
    matches_df = (
        generate_candidate_pairs(texts, patterns.filter(has_literal))
        .filter(is_match)
        .select("text", "rule")
    )
    by_text = matches_df.union(
        _match_wildcard_only_patterns(texts, patterns.filter(~has_literal))
    ).groupBy("text")
    return by_text.agg(F.min("rule").alias("rule")).select(
        F.col("text").alias(column), "rule.*"
    )


def generate_candidate_pairs(texts: DataFrame, patterns: DataFrame) -> DataFrame:
    """Pair each ``pattern``, given its longest ``literal``, with every ``text`` that contains its rarest n-gram."""
    width = F.array_max(
        F.filter(F.lit(list(ANCHOR_WIDTHS)), lambda n: n <= F.length("literal"))
    )
    widths = [n for (n,) in patterns.select(width).distinct().collect()]
    pattern_grams = F.explode(ngrams(F.col("pattern"), [width]))
    probes_df = patterns.withColumn("gram", pattern_grams).filter(
        ~F.col("gram").rlike("[%_]")
    )
    hashed_df = texts.withColumn("text_hash", F.xxhash64("text"))
    text_grams_df = hashed_df.select(
        "text_hash", F.explode(ngrams(F.col("text"), widths)).alias("gram")
    )
    postings_df = materialize(
        join_lookup(
            text_grams_df, probes_df.select("gram").distinct(), ["gram"], "left_semi"
        )
    )

    gram_counts_df = join_lookup(
        probes_df, postings_df.groupBy("gram").count(), ["gram"]
    ).fillna(0, "count")
    rarest_df = gram_counts_df.groupBy(*patterns.columns).agg(
        F.min(F.struct("count", "gram")).alias("rarest")
    )
    num_salts = F.ceil(F.col("rarest.count") / TEXTS_PER_LANE).alias("lanes")
    anchors_df = materialize(
        rarest_df.select(*patterns.columns, "rarest.gram", num_salts).filter(
            F.col("lanes") > 0
        )
    )

    anchor_postings_df = join_lookup(
        postings_df, anchors_df.select("gram", "lanes").distinct(), ["gram"], "inner"
    )
    salted_postings_df = anchor_postings_df.select(
        "text_hash", "gram", F.pmod("text_hash", "lanes").alias("lane")
    )
    replicated_anchors_df = anchors_df.withColumn(
        "lane", F.explode(F.sequence(F.lit(0), F.col("lanes") - 1))
    )
    # Force a sort-merge join: the planner would use the anchors' size before the explode and broadcast them.
    pairs_df = salted_postings_df.join(
        replicated_anchors_df.hint("merge"), ["gram", "lane"]
    )
    return join_lookup(pairs_df, hashed_df, ["text_hash"], "inner").select(
        "text", *patterns.columns
    )


def _like_pattern_to_regex(pattern: Column) -> Column:
    """Convert a LIKE pattern to a regex. An atomic group matches each segment between two ``%`` at its first
    occurrence, which is always correct and avoids exponential backtracking on patterns with many wildcards.
    """
    escaped = F.translate(
        F.regexp_replace(pattern, r"[\p{Punct}&&[^%_]]", r"\\$0"), "_", "."
    )
    atomic_regex = F.regexp_replace(escaped, "%([^%]*+)(?=%)", "(?>.*?$1)")
    return F.concat(
        F.lit(r"(?s)\A"), F.replace(atomic_regex, F.lit("%"), F.lit(".*")), F.lit(r"\z")
    )


def _match_wildcard_only_patterns(texts: DataFrame, patterns: DataFrame) -> DataFrame:
    """Match wildcard-only patterns by exact or minimum length. The global window processes one row per length."""
    is_unbounded = F.col("pattern").contains("%")
    rule = F.col("rule")
    pattern_df = patterns.withColumn(
        "length", F.length(F.replace("pattern", F.lit("%")))
    )
    text_df = texts.withColumn("length", F.length("text"))
    by_length = pattern_df.unionByName(
        text_df.select("length"), allowMissingColumns=True
    ).groupBy("length")
    lengths_df = by_length.agg(
        F.min(rule).alias("exactly"),
        F.min(F.when(is_unbounded, rule)).alias("at_least"),
    )
    best = F.least("exactly", F.min("at_least").over(Window.orderBy("length"))).alias(
        "rule"
    )
    return join_lookup(
        text_df, lengths_df.select("length", best).dropna(), ["length"], "inner"
    ).select("text", "rule")
