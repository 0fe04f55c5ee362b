"""Remove boilerplate lines that recur across documents, even if they contain varying dates, numbers or names.

Template extraction is based on log parsing (He et al., "Drain", 2017). Tokens containing a digit are masked, and a
fixed-depth tree routes each line to a leaf by its token count and leading tokens. Within a leaf, a line's template
keeps the tokens that most other lines have at the same position and replaces the rest with wildcards. Templates depend
on counts rather than input order, so the algorithm is deterministic and needs only aggregations and joins.

Long lines are unlikely to repeat verbatim by chance, so they count as boilerplate once they appear in two texts, unless
those texts are near-duplicates.
"""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    is_valid_utf8,
    length,
    lit,
    md5,
    regexp_replace,
    size,
    split,
    substring_index,
    trim,
    unhex,
    when,
    xxhash64,
)

from setwright.errors import InputError
from setwright.llm.columns import unwrap_original_columns, wrap_original_columns
from setwright.operators import bloom
from setwright.skew import skew_join, repartition_by
from setwright.storage.scratch import materialize, materialize_with_cleanup

WILDCARD = "<*>"

# Maximum lines in a leaf parsed by a single task. Larger leaves are split across tasks, with identical results.
LINES_PER_LEAF = 2000
# When sizing a leaf, each full multiple of this many tokens in a line counts as one extra line.
_TOKENS_PER_LINE = 256
# Lines in skewed leaves are split into runs of this many tokens.
_TOKENS_PER_RUN = 8

_TOKEN_WITHOUT_DIGITS = r"(?<!\S)[^\s\d]++(?!\S)"
_TOKEN_WITH_DIGITS = r"(?<!\S)[^\s\d]*+\d\S*+"
_IRREGULAR_WHITESPACE = ("  ", "\t", "\v", "\f", "\r")


@dataclass(frozen=True)
class TemplateRules:
    """Thresholds for grouping lines into a recurring template.

    The lines must have the same token count and the same ``leading_tokens``, match on a ``similarity`` fraction of
    their tokens, and occur in at least ``min_documents`` distinct texts. Exact duplicate texts count once, so they are
    left to document deduplication instead of being emptied.

    A line with at least ``long_tokens`` tokens or ``long_chars`` characters is recurring if it appears with identical
    tokens in just two texts. For this rule, near-duplicates also count once. These are texts linked, directly or
    through other texts containing the line, by a Jaccard similarity of at least ``copy_similarity`` between their
    lowercased n-grams of ``ngram_words`` words.
    """

    min_documents: int = 5
    leading_tokens: int = 2
    similarity: float = 0.7
    long_tokens: int = 5
    long_chars: int = 40
    copy_similarity: float = 0.8
    ngram_words: int = 5

    def __post_init__(self) -> None:
        if (
            self.min_documents < 2
            or self.leading_tokens < 0
            or not 0 < self.similarity <= 1
        ):
            raise InputError(
                f"templates need two or more documents and a similarity in (0, 1], not {self}"
            )
        if (
            min(self.long_tokens, self.long_chars, self.ngram_words) < 1
            or not 0 < self.copy_similarity <= 1
        ):
            raise InputError(
                f"long lines need positive lengths and a similarity of copies in (0, 1], not {self}"
            )


class _ParsedCorpus(NamedTuple):
    """Parse results. The occurrence tables hold ``line_numbers`` and ``rank`` per ``template_key`` and text ``digest``."""

    occurrences: DataFrame
    long_occurrences: DataFrame
    near_copies: DataFrame
    spellings: DataFrame


def drop_template_lines(
    docs: DataFrame,
    rules: TemplateRules = TemplateRules(),
    text: str = "text",
    keep_first_by: str | None = None,
) -> DataFrame:
    """Remove lines matching recurring templates from ``text``, and add ``n_lines`` (before removal) and ``n_dropped``.

    Lines are split on LF and tokens on ASCII whitespace. Blank lines and lines that repeat only within one text are
    always kept. A line in which every token contains a digit is not masked, so it only matches identical tokens.

    If ``keep_first_by`` is set, each template is retained in the text with the smallest value in that column (nulls
    last, ties broken by text hash), so no template is removed from the corpus entirely. Near-duplicates then also keep
    their long lines if removing them could cause document deduplication to miss the match.

    All rows are preserved, including duplicates, and identical texts produce identical results. Null text stays null
    with 0 lines, and empty text stays empty with 1 line. Existing columns with the output names are overwritten.
    """
    parsed = _parse_corpus(docs, rules, text, keep_first_by)
    lines_to_drop = skew_join(
        parsed.occurrences,
        _filter_recurring(parsed.occurrences, rules.min_documents),
        ["template_key"],
    )
    long_lines_to_drop = parsed.long_occurrences.join(
        _find_recurring_long_lines(parsed), "template_key"
    )
    if keep_first_by:
        lines_to_drop = lines_to_drop.filter("digest != first_digest")
        long_lines_to_drop = _exclude_near_duplicate_lines(
            long_lines_to_drop.filter("digest != first_digest"),
            parsed.near_copies,
            rules,
        )
    drops_by_digest = materialize(
        lines_to_drop.unionByName(long_lines_to_drop.drop("n_tokens"))
        .groupBy("digest")
        .agg(expr("array_distinct(flatten(collect_list(line_numbers))) AS dropped"))
    )

    docs_with_drops = skew_join(
        wrap_original_columns(docs, digest=_digest(text)),
        drops_by_digest,
        ["digest"],
        "left",
    )
    original_text = col("original")[text]
    cleaned_text_expr = "array_join(transform(array_except(sequence(0, size(lines) - 1), dropped), number -> lines[number]), '\\n')"
    output_columns = {
        text: when(col("dropped").isNull(), original_text).otherwise(
            expr(cleaned_text_expr)
        ),
        "n_lines": expr("bigint(coalesce(array_size(lines), 0))"),
        "n_dropped": expr("bigint(coalesce(array_size(dropped), 0))"),
    }
    return unwrap_original_columns(
        docs_with_drops.withColumn("lines", split(original_text, "\n")), output_columns
    )


def find_recurring_templates(
    docs: DataFrame, rules: TemplateRules = TemplateRules(), text: str = "text"
) -> DataFrame:
    """Return each ``template`` that :func:`drop_template_lines` would remove, with its ``n_documents``, for review."""
    parsed = _parse_corpus(docs, rules, text, None)
    recurring = _filter_recurring(parsed.occurrences, rules.min_documents).unionByName(
        _find_recurring_long_lines(parsed)
    )
    return (
        skew_join(parsed.spellings, recurring, ["template_key"])
        .select("template", "n_documents")
        .distinct()
    )


def _digest(text: str) -> Column:
    return unhex(md5(coalesce(text, lit(""))))


def _mask_tokens(tokens: Column) -> Column:
    """Replace ``tokens`` containing digits with wildcards, or return the whole line if all its tokens have digits."""
    return when(
        col("maskable"), regexp_replace(tokens, _TOKEN_WITH_DIGITS, WILDCARD)
    ).otherwise(col("line"))


def _parse_corpus(
    docs: DataFrame, rules: TemplateRules, text: str, rank_by: str | None
) -> _ParsedCorpus:
    rank = col(rank_by) if rank_by else lit(0)
    texts = docs.select(
        _digest(text).alias("digest"), rank.alias("rank"), col(text).alias("text")
    )
    is_long = (col("n_tokens") >= rules.long_tokens) | (
        length("line") >= rules.long_chars
    )
    routed_lines = _route_lines_to_leaves(texts, rules).withColumn(
        "template_key", when(is_long, _digest("line"))
    )
    line_metadata = materialize(routed_lines.drop("line", "maskable"))

    lines = materialize(_filter_to_frequent_leaves(routed_lines, line_metadata, rules))
    templates = materialize_with_cleanup(
        docs.sparkSession, lambda: _extract_templates(lines, rules)
    )
    occurrences = (
        skew_join(lines, templates, ["line_key"])
        .groupBy("template_key", "digest")
        .agg(
            expr("collect_set(line_number) AS line_numbers"), expr("min(rank) AS rank")
        )
    )
    long_occurrences = materialize(_find_shared_long_lines(line_metadata, rules))
    return _ParsedCorpus(
        materialize(occurrences),
        long_occurrences,
        materialize_with_cleanup(
            docs.sparkSession,
            lambda: _find_near_duplicates(long_occurrences, texts, rules),
        ),
        templates.select("template_key", "template").union(
            routed_lines.select("template_key", "line")
        ),
    )


def _route_lines_to_leaves(texts: DataFrame, rules: TemplateRules) -> DataFrame:
    """Return each non-blank, whitespace-normalized ``line`` with its ``n_tokens`` and ``leaf`` (tree path hash)."""
    line = col("line")
    is_normalized = is_valid_utf8(line)
    for whitespace in _IRREGULAR_WHITESPACE:
        is_normalized &= ~line.contains(whitespace)
    normalized_line = trim(
        when(is_normalized, line).otherwise(regexp_replace(line, r"\s+", " "))
    )
    return (
        texts.selectExpr(
            "digest", "rank", "posexplode(split(text, '\\n')) AS (line_number, line)"
        )
        # explode() blocks predicate pushdown, so later filters on the leaf do not re-evaluate the normalization.
        .withColumn("line", explode(array(normalized_line)))
        .filter("line != ''")
        .withColumn("maskable", line.rlike(_TOKEN_WITHOUT_DIGITS))
        .selectExpr(
            "*",
            "octet_length(line) - octet_length(replace(line, ' ', '')) + 1 AS n_tokens",
        )
        .withColumn(
            "leaf",
            xxhash64(
                "n_tokens",
                _mask_tokens(substring_index(line, " ", rules.leading_tokens)),
            ),
        )
    )


def _filter_to_frequent_leaves(
    lines: DataFrame, places: DataFrame, rules: TemplateRules
) -> DataFrame:
    """Return the masked lines of leaves that occur in enough texts, filtering out most prose before the shuffle.

    Bloom filter false positives are harmless because their leaves are too rare to produce a recurring template.
    """
    doc_counts = places.select("leaf", "digest").distinct().groupBy("leaf").count()
    frequent_leaves = materialize(
        doc_counts.filter(col("count") >= rules.min_documents).select("leaf")
    )
    return (
        bloom.prefilter(
            lines.withColumn("leaf", explode(array("leaf"))), "leaf", frequent_leaves
        )
        .select(
            "digest",
            "rank",
            "line_number",
            "leaf",
            "n_tokens",
            _mask_tokens(col("line")).alias("line"),
        )
        .withColumn("line_key", _digest("line"))
    )


def _extract_templates(lines: DataFrame, rules: TemplateRules) -> DataFrame:
    """Extract a ``template`` for each distinct line (``line_key``) that shares enough tokens with others in its leaf.

    A token's support is the number of distinct (line, text) pairs in the leaf with that token at the same position.
    Each line keeps as many of its highest-support tokens as the similarity threshold requires, including ties.
    """
    leaf_sizes = lines.groupBy("leaf").agg(
        expr(f"sum(1 + n_tokens div {_TOKENS_PER_LINE}) AS load")
    )
    skewed_leaves = materialize(
        leaf_sizes.filter(f"load > {LINES_PER_LEAF}").select("leaf")
    )
    supported_slots = _find_supported_slots_in_small_leaves(
        skew_join(lines, skewed_leaves, ["leaf"], "left_anti"), rules
    )
    if not skewed_leaves.isEmpty():
        supported_slots = supported_slots.union(
            _find_supported_slots_in_skewed_leaves(
                skew_join(lines, skewed_leaves, ["leaf"], "left_semi"), rules
            )
        )

    min_tokens_expr = f"int(ceil(n_tokens * {rules.similarity}BD))"
    gap_wildcards_expr = f"repeat('{WILDCARD} ', slot.position - coalesce(get(kept, i - 1).position + 1, 0))"
    trailing_wildcards_expr = (
        f"repeat(' {WILDCARD}', n_tokens - 1 - element_at(kept, -1).position)"
    )
    template_expr = f"array_join(transform(kept, (slot, i) -> {gap_wildcards_expr} || slot.token), ' ') || {trailing_wildcards_expr}"
    return (
        supported_slots.selectExpr(
            "*",
            f"explode(slice(sort_array(slots.support, false), {min_tokens_expr}, 1)) AS cut",
        )
        .selectExpr("*", "filter(slots, slot -> slot.support >= cut) AS kept")
        .selectExpr("line_key", f"{template_expr} AS template")
        .withColumn("template_key", _digest("template"))
    )


def _find_supported_slots_in_small_leaves(
    lines: DataFrame, rules: TemplateRules
) -> DataFrame:
    """Return each line's ``slots`` that meet the minimum support, using a single shuffle of whole lines by leaf.

    All later steps are partition-local. As the corpus grows, more prose lines share a leaf by chance, so shuffling
    their tokens individually would be too expensive.
    """
    return (
        repartition_by(lines, "leaf")
        .groupBy("line_key", "leaf", "n_tokens", "line")
        .agg(expr("count(DISTINCT digest) AS count"))
        .selectExpr(
            "line_key",
            "leaf",
            "n_tokens",
            "count",
            "posexplode(split(line, ' ')) AS (position, token)",
        )
        .withColumn("slot", xxhash64("leaf", "position", "token"))
        .withColumn("support", F.sum("count").over(Window.partitionBy("slot", "leaf")))
        .filter(f"support >= {rules.min_documents}")
        .groupBy("line_key", "leaf", "n_tokens")
        .agg(
            expr("sort_array(collect_list(struct(position, token, support))) AS slots")
        )
    )


def _find_supported_slots_in_skewed_leaves(
    lines: DataFrame, rules: TemplateRules
) -> DataFrame:
    """Return each line's ``slots`` that meet the minimum support, distributing the aggregation across tasks.

    Lines in skewed leaves usually differ in only a few tokens, so they are split into token runs and each distinct run
    is looked up only once.
    """
    doc_counts = (
        lines.select("line_key", "digest").distinct().groupBy("line_key").count()
    )
    runs_expr = (
        f"regexp_extract_all(line, '[^ ]++(?: [^ ]++){{0,{_TOKENS_PER_RUN - 1}}}', 0)"
    )
    runs = materialize(
        lines.select("line_key", "leaf", "n_tokens", "line")
        .dropDuplicates(["line_key"])
        .join(doc_counts, "line_key")
        .selectExpr(
            "line_key",
            "leaf",
            "n_tokens",
            "count",
            f"posexplode({runs_expr}) AS (number, run)",
        )
        .withColumn("run_key", xxhash64("leaf", "number", "run"))
    )
    slots = (
        materialize(
            runs.groupBy("run_key", "leaf", "number", "run").agg(
                expr("sum(count) AS count")
            )
        )
        .selectExpr(
            "run_key",
            "leaf",
            "number",
            "count",
            "posexplode(split(run, ' ')) AS (place, token)",
        )
        .withColumn("position", col("number") * _TOKENS_PER_RUN + col("place"))
        .withColumn("slot", xxhash64("leaf", "position", "token"))
    )
    support_counts = (
        slots.groupBy("slot")
        .agg(expr("sum(count) AS support"))
        .filter(f"support >= {rules.min_documents}")
    )
    slots_by_run = (
        skew_join(slots, support_counts, ["slot"])
        .groupBy("run_key")
        .agg(expr("collect_list(struct(position, token, support)) AS slots"))
    )
    return (
        skew_join(runs, slots_by_run, ["run_key"])
        .groupBy("line_key", "leaf", "n_tokens")
        .agg(expr("sort_array(flatten(collect_list(slots))) AS slots"))
    )


def _filter_recurring(occurrences: DataFrame, min_documents: int) -> DataFrame:
    first_digest_expr = "min(struct(rank IS NULL, rank, digest)).digest AS first_digest"
    doc_counts = occurrences.groupBy("template_key").agg(
        expr("count(*) AS n_documents"), expr(first_digest_expr)
    )
    return doc_counts.filter(f"n_documents >= {min_documents}")


def _find_shared_long_lines(places: DataFrame, rules: TemplateRules) -> DataFrame:
    """Return the occurrences and ``n_tokens`` of long lines in at least two but fewer than ``min_documents`` texts."""
    long_lines = places.filter("template_key IS NOT NULL")
    doc_counts = (
        long_lines.select("template_key", "digest")
        .distinct()
        .groupBy("template_key")
        .count()
    )
    return (
        skew_join(
            long_lines,
            doc_counts.filter(f"count > 1 AND count < {rules.min_documents}"),
            ["template_key"],
        )
        .groupBy("template_key", "digest", "n_tokens")
        .agg(
            expr("collect_set(line_number) AS line_numbers"), expr("min(rank) AS rank")
        )
    )


def _generate_candidate_pairs(long_occurrences: DataFrame) -> DataFrame:
    """Self-join the occurrences to get all (``one``, ``other``) pairs among the few texts sharing each long line."""
    left, right = (
        long_occurrences.selectExpr("template_key", f"digest AS {side}")
        for side in ("one", "other")
    )
    return left.join(right, "template_key").filter("one < other")


def _find_near_duplicates(
    long_occurrences: DataFrame, texts: DataFrame, rules: TemplateRules
) -> DataFrame:
    """Return near-duplicate text pairs with their ``slack``, the number of shared n-grams above the required minimum."""
    candidate_digests = (
        long_occurrences.select("digest")
        .distinct()
        .withColumn("key", xxhash64("digest"))
    )
    prefiltered_texts = bloom.prefilter(
        texts.selectExpr("xxhash64(digest) AS key", "digest", "text"),
        "key",
        candidate_digests,
    )
    words_expr = (
        r"transform(regexp_extract_all(lower(text), '\\S+', 0), word -> xxhash64(word))"
    )
    starts_expr = f"sequence(1, greatest(size(words) - {rules.ngram_words} + 1, 1))"
    ngrams_expr = f"array_distinct(transform({starts_expr}, start -> xxhash64(slice(words, start, {rules.ngram_words}))))"
    ngram_sets = materialize(
        prefiltered_texts.select("digest", "text")
        # The join reuses this aggregation's partitioning, so the texts are shuffled only once.
        .dropDuplicates(["digest"])
        .join(candidate_digests.select("digest"), "digest")
        .selectExpr("digest", f"explode(array({words_expr})) AS words")
        .selectExpr("digest", f"explode(array({ngrams_expr})) AS ngrams")
        .withColumn("size", size("ngrams"))
    )

    def join_both_sides(pairs: DataFrame, column: str) -> DataFrame:
        for side in ("one", "other"):
            pairs = skew_join(
                pairs,
                ngram_sets.selectExpr(
                    f"digest AS {side}", f"{column} AS {side}_{column}"
                ),
                [side],
            )
        return pairs

    # Filter by set size first to avoid shuffling a huge text's n-grams to every small text it shares a line with.
    threshold_expr = f"{rules.copy_similarity}BD"
    pairs_with_sizes = join_both_sides(
        _generate_candidate_pairs(long_occurrences).select("one", "other").distinct(),
        "size",
    )
    similar_size_pairs = pairs_with_sizes.filter(
        f"least(one_size, other_size) >= {threshold_expr} * greatest(one_size, other_size)"
    )
    return (
        join_both_sides(similar_size_pairs, "ngrams")
        .selectExpr(
            "*",
            "explode(array(size(array_intersect(one_ngrams, other_ngrams)))) AS n_shared",
        )
        .selectExpr(
            "one",
            "other",
            f"n_shared - {threshold_expr} * (one_size + other_size - n_shared) AS slack",
        )
        .filter("slack >= 0")
    )


def _find_recurring_long_lines(parsed: _ParsedCorpus) -> DataFrame:
    """Return the long lines whose texts do not all belong to one connected component of near-duplicates."""
    duplicate_pairs = skew_join(
        _generate_candidate_pairs(parsed.long_occurrences),
        parsed.near_copies,
        ["one", "other"],
    )
    links = duplicate_pairs.groupBy("template_key").agg(
        expr("collect_list(array(one, other)) AS links")
    )
    expand_component_expr = "array_union(reached, flatten(filter(links, link -> arrays_overlap(link, reached))))"
    first_component_expr = f"aggregate(links, array(first_digest), (reached, step) -> {expand_component_expr})"
    counts_with_links = _filter_recurring(parsed.long_occurrences, 2).join(
        links, "template_key", "left"
    )
    return counts_with_links.filter(
        f"links IS NULL OR size({first_component_expr}) < n_documents"
    ).drop("links")


def _exclude_near_duplicate_lines(
    lines_to_drop: DataFrame, near_duplicates: DataFrame, rules: TemplateRules
) -> DataFrame:
    """Return ``lines_to_drop`` without the lines of near-duplicate pairs that could fall below the similarity threshold.

    Removing a line deletes the n-grams that overlap it and creates new ones across the gap. Both count against the
    pair's ``slack``.
    """
    lines_to_drop = materialize(lines_to_drop)
    loss_expr = (
        f"sum(size(line_numbers) * (n_tokens + {2 * (rules.ngram_words - 1)})) AS loss"
    )
    pair_members = near_duplicates.selectExpr(
        "*", "explode(array(one, other)) AS digest"
    )
    at_risk_pairs = (
        skew_join(
            pair_members,
            lines_to_drop.groupBy("digest").agg(expr(loss_expr)),
            ["digest"],
        )
        .groupBy("one", "other", "slack")
        .agg(expr("sum(loss) AS loss"))
        .filter("loss > slack")
    )
    return lines_to_drop.join(
        at_risk_pairs.selectExpr("explode(array(one, other)) AS digest"),
        "digest",
        "left_anti",
    )
