"""Scan documents for licenses with ordered signature rules. It is one projection of built-in functions.

A rule's regular expression is tried only at the words that are its keyword, and only on the words that follow within
reach, so the cost is one set lookup for most words and never more than linear in a document's length.
"""

import json
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_max,
    array_sort,
    array_union,
    coalesce,
    exists,
    explode,
    flatten,
    from_json,
    get,
    greatest,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    regexp_substr,
    size,
    struct,
    transform,
    when,
    zeroifnull,
)

from footfall.llm.columns import let
from footfall.llm.license_rules import BASE_RULES, RULES, Rule

# The most words that a signature can span.
MAX_MATCH_WORDS = 48

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_RULES_BY_KEYWORD_SCHEMA = "map<string, array<struct<label: string, priority: int, regex: string, order: int, base: boolean>>>"


def scan_licenses(
    docs: DataFrame, rules: Sequence[Rule] = RULES, base: Sequence[Rule] = BASE_RULES
) -> DataFrame:
    """Add the struct ``licenses`` with what the rules find in each whole text.

    ``detections`` lists the ``label``, ``priority``, ``first_word`` and ``n_words`` of the matches that prevail. A
    match is suppressed by any overlapping one of higher priority, and by one of equal priority that contains it.
    ``base_matches`` lists all matches of the ``base`` rules, suppressed or not. ``labels`` are the sorted distinct
    labels of both, ``score`` is the highest priority as a share, or 0, and ``n_words`` counts the text's words.

    Words are runs of ASCII letters, digits and non-ASCII characters, in any case, counted from 0. A null or empty
    text has none and gives empty lists. Every row is scanned alone, whatever its other columns hold.
    """
    by_keyword = defaultdict(list)
    for order, rule in enumerate([*base, *rules]):
        entry = {
            **rule._asdict(),
            "regex": rule.regex(),
            "order": order,
            "base": order < len(base),
        }
        for keyword in rule.keywords():
            by_keyword[keyword].append(entry)

    def scan(words: Column) -> Column:
        return let(
            _find_rule_matches(words, by_keyword),
            lambda matches: _summarise_matches(size(words), matches),
        )

    words = regexp_extract_all(lower(coalesce("text", lit(""))), lit(_WORD_PATTERN), 0)
    # A generator keeps the optimiser from repeating the scan for each field that a later step reads.
    return docs.withColumn("licenses", explode(array(let(words, scan))))


def _find_rule_matches(words: Column, by_keyword: dict[str, list[dict]]) -> Column:
    """For each word at which any rule matches, the list of those matches."""
    table = from_json(lit(json.dumps(by_keyword)), _RULES_BY_KEYWORD_SCHEMA)

    def match(rule: Column, start: Column, ahead: Column) -> Column:
        return struct(
            rule["priority"].alias("priority"),
            regexp_count(regexp_substr(ahead, rule["regex"]), lit("[^ ]+")).alias(
                "n_words"
            ),
            (-rule["order"]).alias("precedence"),
            rule["label"].alias("label"),
            start.alias("first_word"),
            rule["base"].alias("base"),
        )

    def matches_at(start: Column) -> Column:
        rules = table[get(words, start)]
        ahead = array_join(F.slice(words, start + 1, MAX_MATCH_WORDS), " ")
        tried = let(
            ahead, lambda text: transform(rules, lambda rule: match(rule, start, text))
        )
        return F.filter(tried, lambda found: found["n_words"] > 0)

    starts = array_compact(
        transform(words, lambda word, place: when(word.isin(*by_keyword), place))
    )
    return F.filter(transform(starts, matches_at), lambda found: size(found) > 0)


def _resolve_overlapping_matches(matches: Column) -> Column:
    """The matches that no other suppresses. At most one begins at each word, so rivals are within reach in the list."""

    def suppresses(rival: Column, own: Column) -> Column:
        lead = own["first_word"] - rival["first_word"]
        overlaps = (lead < rival["n_words"]) & (-lead < own["n_words"])
        contains = (lead > 0) & (lead + own["n_words"] <= rival["n_words"])
        return (rival["priority"] > own["priority"]) & overlaps | (
            rival["priority"] == own["priority"]
        ) & contains

    def prevails(own: Column, place: Column) -> Column:
        nearby = F.slice(
            matches, greatest(place + 1 - MAX_MATCH_WORDS, lit(1)), 2 * MAX_MATCH_WORDS
        )
        return ~exists(nearby, lambda rival: suppresses(rival, own))

    return F.filter(matches, prevails)


def _summarise_matches(n_words: Column, matches: Column) -> Column:
    def listed(found: Column) -> Column:
        return transform(found, lambda match: match.dropFields("precedence", "base"))

    def with_verdict(found: Column) -> Column:
        labels = array_sort(
            array_union(found["detections"]["label"], found["base_matches"]["label"])
        )
        score = zeroifnull(array_max(found["detections"]["priority"])) / 100
        return found.withField("labels", labels).withField("score", score)

    found = struct(
        n_words.cast("bigint").alias("n_words"),
        listed(
            let(
                transform(matches, lambda rivals: array_max(rivals)),
                _resolve_overlapping_matches,
            )
        ).alias("detections"),
        listed(F.filter(flatten(matches), lambda match: match["base"])).alias(
            "base_matches"
        ),
    )
    return let(found, with_verdict)
