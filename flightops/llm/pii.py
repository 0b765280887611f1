"""Detect PII by bootstrapped contextual extraction, using only Spark SQL.

Strict rules find the seeds: email and IP addresses, card and phone numbers. The shape and surrounding words of each
seed and each candidate identifier form lexical patterns, and patterns and instances form a bipartite graph. A
pattern's confidence for a PII kind comes from its distinct instances, and an instance's confidence comes from its
best pattern (Agichtein and Gravano, "Snowball", 2000; Pantel and Pennacchiotti, "Espresso", 2006). Scoring the two
alternately lets high-confidence patterns find identifiers that the rules miss, which in turn support more patterns.
Context patterns find formats that no rule covers; shape patterns find adjacent numbers, which a rule matches as a
single value and rejects.

Texts are scanned once and never shuffled; all later steps operate on the extracted mentions.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    forall,
    get,
    isnotnull,
    lead,
    left,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from flightops.functions.measures import any_of
from flightops.llm.documents import ID, TEXT, text_or_empty
from flightops.operators.groups import KeyDistribution, salted_join
from flightops.storage.scratch import checkpoint_to_parquet


def _extract_digits(value: Column) -> Column:
    return regexp_extract_all(value, lit("[0-9]"), 0)


def _is_ip(value: Column) -> Column:
    return forall(
        split(value, r"\."),
        lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
    )


def _is_card(value: Column) -> Column:
    """Return whether the value has 12 to 19 digits and passes the Luhn check."""
    weighted_digits = transform(
        reverse(_extract_digits(value)),
        lambda digit, index: digit.cast("int") * (1 + index % 2),
    )
    checksum = aggregate(
        weighted_digits,
        lit(0),
        lambda acc, term: acc + when(term > 9, term - 9).otherwise(term),
    )
    return size(_extract_digits(value)).between(12, 19) & (checksum % 10 == 0)


def _is_phone(value: Column) -> Column:
    return size(_extract_digits(value)).between(9, 15)


@dataclass(frozen=True)
class Rule:
    """A detection rule: the leftmost, non-overlapping matches of ``pattern``, validated by ``accepts``."""

    pattern: str
    accepts: Callable[[Column], Column] = isnotnull

    def refutes(self, value: Column) -> Column:
        """Return whether the entire value matches the pattern but fails validation."""
        return value.rlike(rf"\A(?:{self.pattern})\z") & ~self.accepts(value)


# Possessive quantifiers keep long runs off the regex engine's stack, and the lookbehinds avoid retrying the match at
# every character of a run. Neither changes what is matched.
_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"
SEED_RULES = {
    "email": Rule(
        rf"(?:(?<!{_EMAIL_LOCAL_CHAR})|\G){_EMAIL_LOCAL_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
    ),
    "ip": Rule(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _is_ip),
    "card": Rule(r"[0-9](?:[\x20-]?[0-9])++", _is_card),
    "phone": Rule(r"\+[0-9][\x20().0-9-]+[0-9]", _is_phone),
}
# A candidate is a number in digit groups, or a run of identifier characters containing a digit or an @. A space next to
# a long unbroken number, or before a dotted address, separates two numbers rather than groups within one number.
_IDENTIFIER_CHAR = "[A-Za-z0-9._%+@:/-]"
_NUMBER_SEPARATOR = (
    r"\x20(?:(?<=[0-9]{12}\x20)|[0-9]{12}|[0-9]{1,3}(?:\.[0-9]{1,3}){3})"
)
_CANDIDATE_RULE = Rule(
    rf"(?<!{_IDENTIFIER_CHAR})(?:[+(]?[0-9](?:(?!{_NUMBER_SEPARATOR})[\x20().-]{{0,2}}[0-9]){{5,}}+(?![.:]?[A-Za-z0-9_@/-])"
    rf"|(?=[A-Za-z._%+:/-]*+[0-9@]){_IDENTIFIER_CHAR}{{5,}}[A-Za-z0-9])"
)
_PREFILTER_PATTERN = "[0-9@]"
_CONTEXT_CHARACTERS = 48


@dataclass(frozen=True)
class BootstrapConfig:
    """Settings for propagating confidence between patterns and instances.

    A pattern's confidence is ``sum(instance confidences) / (instance count + doubt)``, so the smoothing term ``doubt``
    penalizes patterns with few instances. Patterns that reach ``min_confidence`` propagate ``decay`` times their
    confidence to their instances. This repeats until no new instance is found, at most ``iterations`` times.
    """

    iterations: int = 3
    min_confidence: float = 0.7
    doubt: float = 1.0
    decay: float = 0.95


def find_pii(docs: DataFrame, config: BootstrapConfig = BootstrapConfig()) -> DataFrame:
    """Return each row's ``doc_id`` and the PII ``spans`` in its full text, each with a ``confidence`` (1 for seeds).

    Seeds of different kinds may overlap; a bootstrapped span overlaps no other, and takes the earlier kind on a tie.
    Null and empty texts have no spans. Duplicate rows each get an output row but count once as evidence, and ids may
    be null. Empty input returns an empty DataFrame.
    """
    scanned = checkpoint_to_parquet(_scan_documents(docs))
    mentions = checkpoint_to_parquet(_extract_mentions(scanned))
    seeds = mentions.filter("by_rule").withColumn("confidence", lit(1.0))
    candidates = mentions.filter(~col("by_rule")).drop("kind")
    bootstrapped = salted_join(
        candidates,
        _bootstrap(mentions, seeds, config),
        KeyDistribution.measure(candidates, ["value"]),
        "row",
    )

    kind_name = get(lit(list(SEED_RULES)), "kind").alias("kind")
    span = struct(kind_name, "start", "end", "by_rule", "confidence").alias("span")
    sorted_spans = sort_array(collect_list(struct("start", "kind", span)))["span"]
    spans = (
        seeds.unionByName(bootstrapped).groupBy("row").agg(sorted_spans.alias("spans"))
    )
    return scanned.join(spans, "row", "left").select(
        ID, coalesce("spans", array()).alias("spans")
    )


def _scan_documents(docs: DataFrame) -> DataFrame:
    """Return, per ``row``, the ``matches`` of each seed rule and then the candidate rule, with surrounding context."""
    text = col(TEXT)

    def find_matches(rule: Rule) -> Column:
        def build_match_struct(gap: Column, value: Column) -> Column:
            return struct(
                length(gap).alias("gap"),
                left(gap, lit(_CONTEXT_CHARACTERS)).alias("gap_start"),
                right(gap, lit(_CONTEXT_CHARACTERS)).alias("gap_end"),
                value.alias("value"),
                rule.accepts(value).alias("accepted"),
            )

        return zip_with(
            split(text, rule.pattern),
            regexp_extract_all(text, lit(rule.pattern), 0),
            build_match_struct,
        )

    matches_by_rule = when(
        text.rlike(_PREFILTER_PATTERN),
        array(*map(find_matches, [*SEED_RULES.values(), _CANDIDATE_RULE])),
    )
    texts = docs.select(ID, text_or_empty().alias(TEXT))
    return texts.select(
        monotonically_increasing_id().alias("row"), ID, matches_by_rule.alias("matches")
    )


def _extract_mentions(scanned: DataFrame) -> DataFrame:
    """Return seeds and candidates that overlap no seed, with offsets and ``patterns``. ``kind`` is the rule index."""
    matches = scanned.select("row", posexplode("matches").alias("kind", "pieces"))
    matches = matches.select("row", "kind", posexplode("pieces")).select(
        "row", "kind", "pos", "col.*"
    )
    match_window = Window.partitionBy("row", "kind").orderBy("pos")
    end_offset = F.sum(col("gap") + length("value")).over(match_window)
    with_offsets = matches.repartition("row").withColumns(
        {"end": end_offset, "after": lead("gap_start").over(match_window)}
    )
    valid_matches = with_offsets.filter("accepted").select(
        "row",
        "kind",
        "value",
        (col("end") - length("value")).alias("start"),
        "end",
        (col("kind") < len(SEED_RULES)).alias("by_rule"),
        _build_context_patterns(col("gap_end"), col("value"), col("after")).alias(
            "patterns"
        ),
    )
    # Sort seeds by start and candidates by end, so a candidate follows every seed that could overlap it.
    overlap_window = Window.partitionBy("row").orderBy(
        when(col("by_rule"), col("start")).otherwise(col("end") - 1)
    )
    with_coverage = valid_matches.withColumn(
        "covered",
        F.max(when(col("by_rule"), col("end")).otherwise(0)).over(overlap_window),
    )
    return with_coverage.filter(col("by_rule") | (col("covered") <= col("start"))).drop(
        "covered"
    )


def _build_context_patterns(
    left_context: Column, value: Column, right_context: Column
) -> Column:
    """Build a mention's patterns: the previous two words, the adjacent words, and the previous word plus value shape.

    The shape alone is also a pattern unless the value matches a rule but fails its validation, since any sixteen
    digits have the shape of a card number.
    """
    left_words, right_words = (
        regexp_extract_all(lower(context), lit(r"\p{L}+"), 0)
        for context in (left_context, right_context)
    )
    prev_word = get(reverse(left_words), 0)
    second_prev_word = get(reverse(left_words), 1)
    next_word = get(right_words, 0)
    shape = regexp_replace(regexp_replace(value, "[A-Za-z]+", "a"), "[0-9]", "9")
    space, placeholder = lit(" "), lit(" _ ")
    context_patterns = (
        concat(second_prev_word, space, prev_word, placeholder),
        concat(prev_word, placeholder, next_word),
        concat(prev_word, space, shape),
    )
    fails_validation = any_of(rule.refutes(value) for rule in SEED_RULES.values())
    return array_compact(array(*context_patterns, when(~fails_validation, shape)))


def _bootstrap(
    mentions: DataFrame, seeds: DataFrame, config: BootstrapConfig
) -> DataFrame:
    """Propagate confidence from the seeds. Return each seed or inferred ``value``, its ``kind`` and ``confidence``."""
    edges = checkpoint_to_parquet(
        mentions.select(explode("patterns").alias("pattern"), "value").distinct()
    )
    value_distribution = KeyDistribution.measure(edges, ["value"])
    pattern_distribution = KeyDistribution.measure(edges, ["pattern"])
    degrees = checkpoint_to_parquet(
        edges.groupBy("pattern")
        .agg(count("*").alias("degree"))
        .filter(col("degree") > 1)
    )
    instances = checkpoint_to_parquet(_select_highest_confidence(seeds))
    for _ in range(config.iterations):
        scored_edges = salted_join(edges, instances, value_distribution, "pattern")
        support = scored_edges.groupBy("pattern", "kind").agg(
            F.sum("confidence").alias("support")
        )
        confidence = col("support") / (col("degree") + config.doubt)
        confident_patterns = support.join(degrees, "pattern").filter(
            confidence >= config.min_confidence
        )
        pattern_scores = confident_patterns.select(
            "pattern", "kind", (config.decay * confidence).alias("confidence")
        )
        inferred_instances = salted_join(
            edges, pattern_scores, pattern_distribution, "value"
        ).drop("pattern")
        previous_count = instances.count()
        instances = checkpoint_to_parquet(
            _select_highest_confidence(instances.unionByName(inferred_instances))
        )
        if instances.count() == previous_count:
            break
    return instances


def _select_highest_confidence(instances: DataFrame) -> DataFrame:
    best = F.min(
        struct((-col("confidence")).alias("rank"), "kind", "confidence")
    ).alias("best")
    return (
        instances.groupBy("value")
        .agg(best)
        .select("value", "best.kind", "best.confidence")
    )
