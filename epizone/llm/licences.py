"""Licence detection by sentence matching (German, Manabe and Inoue, 2010), using only Spark SQL functions.

Each text is split into sentences. Legal sentences are normalised and replaced by the IDs of the patterns they match,
and ordered rules map the ID sequence to licences. Matching ignores line wrapping, comment markers and case. An added
clause breaks the rule match, so the text is flagged for review instead of being mislabelled.
"""

import operator
import re
import uuid
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_remove,
    arrays_overlap,
    coalesce,
    col,
    concat_ws,
    explode,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    transform,
    trim,
    when,
)

from epizone.llm.licence_rules import (
    CATEGORIES,
    FALLBACK_RULE,
    LEGAL_KEYWORDS,
    OTHER_KEYWORDS,
    RULES,
    SENTENCE_PATTERNS,
    LicenceRule,
)

# IDs for legal sentences that match no pattern: one for those that mention a licence, one for the rest.
UNKNOWN_LICENCE = "UnknownLicence"
UNKNOWN_SENTENCE = "Unknown"
# Matches a full stop followed by whitespace (except in abbreviations), or a blank or comment-marker-only line.
SENTENCE_END_PATTERN = r"\.(?<!\bv\.|\binc\.|\bltd\.|\bcorp\.)\s|\n[ \t\r*#/;-]{0,80}\n"
# An SPDX tag line is treated as a complete sentence even though it has no full stop.
SPDX_TAG_PATTERN = r"spdx-license-identifier:[^\n]*"


def _contains_any(lower_text: Column, keywords: Iterable[str]) -> Column:
    return reduce(operator.or_, (lower_text.contains(keyword) for keyword in keywords))


def _normalise(sentence: Column) -> Column:
    return replace(
        trim(regexp_replace(sentence, "[^a-z0-9]+", " ")), lit("licenc"), lit("licens")
    )


def _classify_sentence(sentence: Column) -> Column:
    """Return the IDs that match a normalised sentence, each followed by a space."""
    matches = (
        when(sentence.rlike(rf"\b(?:{pattern})\b"), f"{name} ")
        for name, pattern in SENTENCE_PATTERNS.items()
    )
    matched_ids = concat_ws("", *matches)
    is_legal = sentence.rlike(rf"\b(?:{'|'.join(LEGAL_KEYWORDS)})")
    fallback_id = when(sentence.contains("licens"), f"{UNKNOWN_LICENCE} ").when(
        is_legal, f"{UNKNOWN_SENTENCE} "
    )
    return regexp_replace(matched_ids, lit("^$"), fallback_id.otherwise(""))


def _extract_sentence_ids(lower_text: Column) -> Column:
    """Return a text's sentence IDs. Keyword prefilters skip splitting most texts and matching most sentences."""
    keywords = LEGAL_KEYWORDS + OTHER_KEYWORDS
    sentences = split(
        regexp_replace(lower_text, SPDX_TAG_PATTERN, "$0. "), SENTENCE_END_PATTERN
    )
    candidates = F.filter(sentences, lambda sentence: _contains_any(sentence, keywords))
    sentence_ids = transform(transform(candidates, _normalise), _classify_sentence)
    return when(
        _contains_any(lower_text, keywords), array_join(sentence_ids, "")
    ).otherwise("")


def _apply_rule(sequence: Column, rule: LicenceRule) -> Column:
    """Replace each run of sentence IDs that matches the rule with the licence identifier in angle brackets."""
    patterns = (
        f"(?:{re.escape(token.rstrip('?'))} )" + "?" * token.endswith("?")
        for token in rule.sentences.split()
    )
    return regexp_replace(
        sequence, "(?<![^ ])" + "".join(patterns), f"<{rule.licence}> "
    )


def _match_licences(sequence: Column, rules: Iterable[LicenceRule]) -> Column:
    return array_distinct(
        regexp_extract_all(reduce(_apply_rule, rules, sequence), lit("<([^>]+)>"), 1)
    )


def scan_licences(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Scan the full text of each row for licences, without a shuffle, and add or overwrite three columns.

    - ``licences``: the distinct SPDX identifiers of the detected licences, in order of appearance.
    - ``licence_category``: the most restrictive of their ``CATEGORIES``; ``unrecognised`` if the text mentions a
      licence or contains licence sentences but no rule matches; otherwise ``none``.
    - ``licence_sentences``: the sequence of sentence IDs that the rules were matched against.

    Null and empty texts have no licences. All rows are kept, including duplicates.
    """
    temp_name = f"_{uuid.uuid4().hex}"
    temp_col = col(temp_name)

    def with_temp_column(df: DataFrame, expr: Column) -> DataFrame:
        """Evaluate ``expr`` once. Wrapping it in a generator stops Catalyst from inlining it at each reference."""
        return df.withColumn(temp_name, explode(array(expr)))

    df = with_temp_column(docs, lower(coalesce(col(text_col).cast("string"), lit(""))))
    df = with_temp_column(df, _extract_sentence_ids(temp_col))
    granted = when(temp_col != "", _match_licences(temp_col, RULES))
    df = with_temp_column(
        df, struct(temp_col.alias("sequence"), granted.alias("granted"))
    )

    sequence = temp_col["sequence"]
    detected = when(size(temp_col["granted"]) > 0, temp_col["granted"]).otherwise(
        _match_licences(sequence, [FALLBACK_RULE])
    )
    licences_by_category = {
        name: [
            rule.licence for rule in (*RULES, FALLBACK_RULE) if rule.category == name
        ]
        for name in CATEGORIES
    }
    categories = (
        when(arrays_overlap(detected, lit(licences)), name)
        for name, licences in licences_by_category.items()
    )
    has_no_licence_text = replace(sequence, lit(f"{UNKNOWN_SENTENCE} ")) == ""
    category = when(has_no_licence_text, "none").otherwise(
        coalesce(*categories, lit("unrecognised"))
    )
    return df.withColumns(
        {
            "licences": detected,
            "licence_category": category,
            "licence_sentences": array_remove(split(sequence, " "), ""),
        }
    ).drop(temp_name)
