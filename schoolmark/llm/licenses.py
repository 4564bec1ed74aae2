"""Detect license statements by ordered signature rules, made of built-in functions only.

Running hundreds of regular expressions over every text would read it hundreds of times. Instead each word is
looked up once among the rules' keywords, and only a keyword's own rules are tried, on the few words around it.
Where detections overlap, the higher priority wins; between equals, one that contains the other, and otherwise the
earlier rule. All of it happens within a document's row, in time linear in the text.
"""

import json
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from schoolmark.llm.columns import (
    ALPHANUMERIC,
    ascii_lower,
    let,
    text_or_empty,
    extract_words,
)
from schoolmark.llm.frames import with_struct_fields
from schoolmark.llm.license_rules import MAX_CONTEXT_WORDS, RULES, LicenseRule

_RULE_SCHEMA = "struct<label:string,pattern:string,priority:int,precedence:int,confidence:double,pinned:boolean>"


def scan_licenses(
    docs: DataFrame,
    rules: Sequence[LicenseRule] = RULES,
    pinned: Sequence[LicenseRule] = (),
) -> DataFrame:
    """Find the license statements in every whole text.

    Words are separated by ASCII white space and punctuation, with A to Z lower-cased. `pinned` rules stand apart:
    all their matches are reported, and they suppress nothing.

    Adds `n_words`; `detections`, each with `label`, `first_word` and `last_word` (from 0), `confidence` and
    `pinned`; `licenses`, their distinct sorted labels; and `license_score`, their highest confidence or else 0.

    Null and empty texts have no words and no detections. Rows are scanned one by one, so repeated rows and null
    ids are nothing special, and an empty corpus gives no rows. Columns with the added names are replaced.
    """
    by_keyword = defaultdict(list)
    ordered = sorted(rules, key=lambda rule: -rule.priority)
    for precedence, rule in enumerate([*ordered, *pinned]):
        entry = rule._asdict() | {
            "pattern": f" ({rule.pattern}) ",
            "precedence": precedence,
        }
        for keyword in rule.keywords:
            by_keyword[keyword].append(entry | {"pinned": precedence >= len(ordered)})
    rules_of = F.from_json(
        F.lit(json.dumps(by_keyword)), f"map<string,array<{_RULE_SCHEMA}>>"
    )

    def scan(words: Column) -> Column:
        gates = F.array_compact(
            F.transform(words, lambda word, i: F.when(word.isin(list(by_keyword)), i))
        )
        matches = F.transform(
            gates,
            lambda position: _matches_at(words, position, rules_of[words[position]]),
        )
        detections = let(
            F.filter(matches, lambda found: F.size(found) > 0), _resolve_overlaps
        )
        return let(detections, lambda found: _summarize_matches(words, found))

    return with_struct_fields(
        docs, let(extract_words(ascii_lower(text_or_empty()), ALPHANUMERIC), scan)
    )


def _matches_at(words: Column, position: Column, rules: Column) -> Column:
    """What a keyword's rules match around one of its places."""
    before = F.slice(
        words,
        F.greatest(position - MAX_CONTEXT_WORDS, F.lit(0)) + 1,
        F.least(position, F.lit(MAX_CONTEXT_WORDS)),
    )
    after = F.slice(words, position + 2, MAX_CONTEXT_WORDS)
    context = F.concat_ws(
        " ", F.lit(""), before, F.concat(F.lit("@"), words[position]), after, F.lit("")
    )

    def spaces(text: Column) -> Column:
        return F.regexp_count(text, F.lit(" ")).cast("long")

    def detection(rule: Column, match: Column) -> Column:
        first = position - spaces(F.substring_index(match, "@", 1))
        last = position + spaces(F.substring_index(match, "@", -1))
        return F.when(
            match != "",
            F.struct(rule.alias("rule"), first.alias("first"), last.alias("last")),
        )

    def apply(rule: Column, text: Column) -> Column:
        match = F.call_function("regexp_extract", text, rule["pattern"], F.lit(1))
        return let(match, lambda found: detection(rule, found))

    return F.array_compact(
        let(context, lambda text: F.transform(rules, lambda rule: apply(rule, text)))
    )


def _resolve_overlaps(by_place: Column) -> Column:
    """Flatten the matches of successive keywords, less the suppressed. Only close places can overlap."""

    def survivors(matches: Column, i: Column) -> Column:
        nearby = F.flatten(
            F.slice(
                by_place,
                F.greatest(i - 2 * MAX_CONTEXT_WORDS, F.lit(0)) + 1,
                4 * MAX_CONTEXT_WORDS + 1,
            )
        )
        return F.filter(
            matches,
            lambda match: ~F.exists(nearby, lambda other: _suppresses(other, match)),
        )

    return F.filter(
        F.flatten(F.transform(by_place, survivors)),
        lambda match: match["rule"]["label"].isNotNull(),
    )


def _suppresses(winner: Column, loser: Column) -> Column:
    def covers(outer: Column, inner: Column) -> Column:
        return (outer["first"] <= inner["first"]) & (inner["last"] <= outer["last"])

    overlap = (winner["first"] <= loser["last"]) & (loser["first"] <= winner["last"])
    equals = winner["rule"]["priority"] == loser["rule"]["priority"]
    nested = equals & (covers(winner, loser) != covers(loser, winner))
    wins = F.when(nested, covers(winner, loser)).otherwise(
        winner["rule"]["precedence"] < loser["rule"]["precedence"]
    )
    return overlap & ~winner["rule"]["pinned"] & ~loser["rule"]["pinned"] & wins


def _summarize_matches(words: Column, matches: Column) -> Column:
    def describe(match: Column) -> Column:
        return F.struct(
            match["rule"]["label"].alias("label"),
            match["first"].alias("first_word"),
            match["last"].alias("last_word"),
            match["rule"]["confidence"].alias("confidence"),
            match["rule"]["pinned"].alias("pinned"),
        )

    return F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.transform(matches, describe).alias("detections"),
        F.sort_array(F.array_distinct(matches["rule"]["label"])).alias("licenses"),
        F.coalesce(F.array_max(matches["rule"]["confidence"]), F.lit(0.0)).alias(
            "license_score"
        ),
    )
