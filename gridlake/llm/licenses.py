"""Sentence-based license detection (German, Manabe and Inoue, 2010), as Spark expressions.

Text is split into sentences. Those containing a license keyword are normalized and mapped to the
ids of known license sentences, and ordered rules are then matched against the sequence of ids.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_max,
    coalesce,
    col,
    concat,
    flatten,
    format_string,
    lit,
    lower,
    regexp_instr,
    regexp_replace,
    replace,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
)

from gridlake.llm.arrays import let
from gridlake.llm.frames import with_fields
from gridlake.llm.license_rules import (
    CATEGORIES,
    LICENSE_KEYWORDS,
    PROPRIETARY,
    RULES,
    SENTENCE_PATTERNS,
    LicenseRule,
)

# Matches terminal punctuation (except in "v. 2.0") or a line that is blank or has only comment
# markers. Notices are often line-wrapped, so a single newline does not end a sentence.
_SENTENCE_END = r"[.!?](?<!\b[vV]\.)\s|\n[ \t\r#*/;-]*+\n"
_NEGATION_LOOKBEHIND = (
    r"(?<!\bnot )(?<!\bnot \w{1,12} )(?<!\bnot \w{1,12} under (?:the )?)"
)


def scan_licenses(
    docs: DataFrame,
    rules: Sequence[LicenseRule] = RULES,
    sentence_patterns: Mapping[str, str] = SENTENCE_PATTERNS,
    keywords: Sequence[str] = LICENSE_KEYWORDS,
) -> DataFrame:
    """Detect licenses in the full ``text`` and add the results as columns, without a shuffle.

    ``sentence_ids`` lists the recognized sentences in text order. ``licenses`` lists the distinct
    matched licenses in rule order. ``license`` and ``category`` describe the most restrictive
    match, with ties broken by rule order. "All rights reserved" precedes many open licenses, so it
    is selected only if it is the sole match. ``needs_review`` flags recognized sentences that match
    no rule, as in a truncated or reworded license. Null text or text without a notice produces
    empty arrays and nulls.
    """
    unknown_ids = {name for rule in rules for name in rule.sentences.split()} - set(
        sentence_patterns
    )
    if unknown_ids:
        raise ValueError(f"the rules name unknown sentences: {sorted(unknown_ids)}")
    keyword_pattern = f"(?i){'|'.join(keywords)}"
    text = col("text")
    candidates = F.filter(
        split(text, _SENTENCE_END), lambda sentence: sentence.rlike(keyword_pattern)
    )
    matched_ids = transform(
        transform(candidates, normalize),
        lambda s: _match_sentence_ids(s, sentence_patterns),
    )
    sentence_ids = coalesce(flatten(matched_ids), array().cast("array<string>"))

    def build_result(ids: Column, state: Column) -> Column:
        matched_rules = state["found"]
        strictest = array_max(matched_rules)
        return struct(
            ids.alias("sentence_ids"),
            array_distinct(matched_rules["license"]).alias("licenses"),
            strictest["license"].alias("license"),
            strictest["category"].alias("category"),
            state["rest"].contains("<").alias("needs_review"),
        )

    return with_fields(
        docs,
        let(
            sentence_ids,
            lambda ids: let(_read(ids, rules), lambda state: build_result(ids, state)),
        ),
    )


def normalize(sentence: Column) -> Column:
    """Lowercase, collapse non-alphanumeric runs to spaces and standardize "licence" to "license"."""
    words = trim(regexp_replace(lower(sentence), r"[^\p{L}\p{N}]+", " "))
    return replace(words, lit("licenc"), lit("licens"))


def _match_sentence_ids(
    sentence: Column, sentence_patterns: Mapping[str, str]
) -> Column:
    """Return the matching sentence ids in text order. Several can match if periods are missing."""
    matches = (
        struct(
            regexp_instr(
                sentence, lit(rf"\b(?=(?:{pattern})\b){_NEGATION_LOOKBEHIND}")
            ).alias("at"),
            lit(name).alias("id"),
        )
        for name, pattern in sentence_patterns.items()
    )
    return sort_array(F.filter(array(*matches), lambda match: match["at"] > 0))["id"]


def _read(ids: Column, rules: Sequence[LicenseRule]) -> Column:
    """Apply the rules in order, returning matched rules (``found``) and unmatched ids (``rest``)."""

    def build_rule_struct(index: int, rule: LicenseRule) -> Column:
        strictness = (
            -1 if rule.category == PROPRIETARY else CATEGORIES.index(rule.category)
        )
        return struct(
            lit(strictness).alias("strictness"),
            lit(-index).alias("precedence"),
            lit(rule.license).alias("license"),
            lit(rule.category).alias("category"),
            lit("".join(f"<{name}>" for name in rule.sentences.split())).alias(
                "sequence"
            ),
        )

    def build_state(matched_rules: Column, remaining_ids: Column) -> Column:
        return struct(matched_rules.alias("found"), remaining_ids.alias("rest"))

    def apply_rule(state: Column, rule: Column) -> Column:
        remaining_ids = replace(state["rest"], rule["sequence"], lit("|"))
        next_state = build_state(concat(state["found"], array(rule)), remaining_ids)
        return when(state["rest"].contains(rule["sequence"]), next_state).otherwise(
            state
        )

    rule_structs = array(
        *(build_rule_struct(index, rule) for index, rule in enumerate(rules))
    )
    sequence = array_join(transform(ids, lambda name: format_string("<%s>", name)), "")
    return aggregate(
        rule_structs, build_state(F.slice(rule_structs, 1, 0), sequence), apply_rule
    )
