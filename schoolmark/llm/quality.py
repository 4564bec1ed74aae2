"""Line-first quality filtering, made of built-in functions only.

Lines that are navigation or boilerplate, are not punctuated like prose, or stutter are removed. A document is then
rejected if that cost it too much of its text, or if it was too short or too repetitive to begin with. Each
document is judged within its row, so nothing is shuffled.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from schoolmark.llm.columns import (
    NON_SPACE,
    count_matches,
    let,
    total,
    text_or_empty,
    extract_words,
)
from schoolmark.llm.frames import with_struct_fields, with_temp_column, replace_text

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

SYMBOL = r"[#*$%&|<>]"
IN_WORD = r"[\p{L}\p{N}]"
BETWEEN_WORDS = r"[^\p{L}\p{N}]"
SENTENCE_END = r"""[.!?…:;]["'”’»)\]]*+(?!\S)|[。！？؟।]"""
REPEATED_PUNCTUATION = r"[!?]{2,}"
REPEATED_WORD = r" (\S++)(?: \1){3}(?!\S)"
MENU_SEPARATOR = r" [|»›•·>](?!\S)"
MENU_ENTRIES = (
    "home",
    "menu",
    "search",
    "about( us)?",
    "contact( us)?",
    "(log|sign) ?(in|out|up)",
    "register",
    "share( this)?",
    "(next|previous)( page| post| article)?",
    "back to top",
    "skip to (main )?content",
    "(read|learn|show) more",
    r"page \d+ of \d+",
)
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "privacy policy",
    "(?<!in )terms of (use|service)",
    "cookie (policy|settings)",
    "uses? cookies",
    "accept (all )?cookies",
    "enable javascript",
    "javascript is (disabled|required)",
    "lorem ipsum",
    "subscribe to our newsletter",
    "follow us on",
    "alle rechte vorbehalten",
    "tous droits réservés",
    "todos los derechos reservados",
)


@dataclass(frozen=True)
class QualityRules:
    """Limits for documents, and for the lines that are removed from them."""

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    max_lost_percent: int = 30
    # Phrases mark a line as boilerplate only up to this length; a longer one is prose that mentions them.
    max_boilerplate_chars: int = 200
    # A line may have one separator, symbol, run of emphatic marks or word said four times for so many characters.
    chars_per_separator: int = 30
    chars_per_symbol: int = 8
    chars_per_emphasis: int = 30
    chars_per_stutter: int = 120


DEFAULT_RULES = QualityRules()


def assess_quality(docs: DataFrame, rules: QualityRules = DEFAULT_RULES) -> DataFrame:
    """Measure, clean and judge every text. Words are separated by ASCII white space, lines by line feeds.

    Adds these measures of the original text: `n_words`, `word_chars`, `n_symbols`, `n_dup_lines` (lines with a
    word that equal an earlier line), `n_repeat_words` (words inside any window of `repeat_window` words that occurs
    twice) and `base_failed` (too short or too repetitive). Then `removed_lines` (the number, from 0, and the
    broken rule of each), `clean_text`, `lost_chars` and the verdict `kept`.

    A null or empty text has no words and is rejected. A measure right on its limit passes. Rows are judged one by
    one, so repeated rows and null ids are nothing special, and an empty corpus gives no rows. Columns with the
    added names are replaced.
    """
    return with_struct_fields(docs, _assess_text(text_or_empty(), rules))


def filter_quality(docs: DataFrame, rules: QualityRules = DEFAULT_RULES) -> DataFrame:
    """The rows that `assess_quality` keeps, without their failing lines. No column is added or lost."""

    def fails_base(words: Column) -> Column:
        return _fails_base_rules(
            F.size(words).cast("long"),
            _count_repeated_words(words, rules.repeat_window),
            rules,
        )

    text = text_or_empty()
    docs, name = with_temp_column(
        docs, F.when(~let(extract_words(text), fails_base), _clean_lines(text, rules))
    )
    result = F.col(name)
    changed_text = F.when(F.size(result["removed_lines"]) > 0, result["clean_text"])
    return replace_text(docs.where(result["keeps_enough"]), changed_text).drop(name)


def first_failed_rule(line: Column, rules: QualityRules = DEFAULT_RULES) -> Column:
    """The first rule that a line breaks, or null. Blank lines break none."""

    def judge(length: Column) -> Column:
        def crowded(pattern: str, chars_per_match: int) -> Column:
            return count_matches(line, pattern) * chars_per_match > length

        short = length <= rules.max_boilerplate_chars
        menu_entry = short & line.rlike(
            f"(?i)^{BETWEEN_WORDS}*+({'|'.join(MENU_ENTRIES)}){BETWEEN_WORDS}*+$"
        )
        notice = short & F.lower(line).rlike(
            f"(?<!{IN_WORD})({'|'.join(BOILERPLATE_PHRASES)})(?!{IN_WORD})"
        )
        noisy = crowded(SYMBOL, rules.chars_per_symbol) | crowded(
            REPEATED_PUNCTUATION, rules.chars_per_emphasis
        )
        return (
            F.when(
                menu_entry | crowded(MENU_SEPARATOR, rules.chars_per_separator),
                "navigation",
            )
            .when(notice, "boilerplate")
            .when(noisy | ~line.rlike(SENTENCE_END), "punctuation")
            .when(crowded(REPEATED_WORD, rules.chars_per_stutter), "stutter")
        )

    return F.when(line.rlike(NON_SPACE), let(F.length(line), judge))


def _assess_text(text: Column, rules: QualityRules) -> Column:
    def verdict(measures: Column, cleaning: Column) -> Column:
        base_failed = _fails_base_rules(
            measures["n_words"], measures["n_repeat_words"], rules
        )
        return F.struct(
            *(measures[name].alias(name) for name in METRIC_COLUMNS),
            base_failed.alias("base_failed"),
            *(
                cleaning[name].alias(name)
                for name in ("removed_lines", "clean_text", "lost_chars")
            ),
            (~base_failed & cleaning["keeps_enough"]).alias("kept"),
        )

    measures = let(
        extract_words(text), lambda words: _compute_metrics(text, words, rules)
    )
    return let(
        measures,
        lambda found: let(
            _clean_lines(text, rules), lambda cleaning: verdict(found, cleaning)
        ),
    )


def _compute_metrics(text: Column, words: Column, rules: QualityRules) -> Column:
    with_words = F.filter(F.split(text, "\n"), lambda line: line.rlike(NON_SPACE))
    duplicates = let(
        with_words, lambda lines: F.size(lines) - F.size(F.array_distinct(lines))
    )
    return F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.length(F.concat_ws("", words)).cast("long").alias("word_chars"),
        count_matches(text, SYMBOL).alias("n_symbols"),
        duplicates.cast("long").alias("n_dup_lines"),
        _count_repeated_words(words, rules.repeat_window).alias("n_repeat_words"),
    )


def _fails_base_rules(
    n_words: Column, n_repeat_words: Column, rules: QualityRules
) -> Column:
    return (n_words < rules.min_words) | (
        100 * n_repeat_words > rules.max_repeat_percent * n_words
    )


def _clean_lines(text: Column, rules: QualityRules) -> Column:
    def judge(line: Column, i: Column) -> Column:
        return F.struct(
            i.alias("number"),
            line.alias("line"),
            first_failed_rule(line, rules).alias("rule"),
        )

    def outcome(lines: Column) -> Column:
        removed = F.filter(lines, lambda line: line["rule"].isNotNull())
        lost_chars = total(F.transform(removed, lambda line: F.length(line["line"])))
        return F.struct(
            F.transform(removed, lambda line: line.dropFields("line")).alias(
                "removed_lines"
            ),
            F.concat_ws(
                "\n", F.filter(lines, lambda line: line["rule"].isNull())["line"]
            ).alias("clean_text"),
            lost_chars.alias("lost_chars"),
            (
                100 * lost_chars <= rules.max_lost_percent * F.length(text).cast("long")
            ).alias("keeps_enough"),
        )

    return let(F.transform(F.split(text, "\n"), judge), outcome)


def _count_repeated_words(words: Column, width: int) -> Column:
    """Count the words inside repeated windows. Windows are told apart by a 64-bit hash."""

    def covered_by_repeats(ordered: Column) -> Column:
        def has_twin(window: Column, i: Column) -> Column:
            return window["hash"].isin(
                F.get(ordered, i - 1)["hash"], F.get(ordered, i + 1)["hash"]
            )

        def new_words(starts: Column) -> Column:
            return F.transform(
                starts,
                lambda start, i: F.least(start - F.get(starts, i - 1), F.lit(width)),
            )

        return total(let(F.sort_array(F.filter(ordered, has_twin)["start"]), new_words))

    def count(hashes: Column) -> Column:
        windows = F.transform(
            hashes, lambda value, i: F.struct(value.alias("hash"), i.alias("start"))
        )
        return F.when(
            F.size(F.array_distinct(hashes)) < F.size(hashes),
            let(F.sort_array(windows), covered_by_repeats),
        )

    return F.coalesce(
        F.when(F.size(words) > width, let(_hash_windows(words, width), count)), F.lit(0)
    )


def _hash_windows(words: Column, width: int) -> Column:
    """A hash of every window, made from those of its two halves, so that each word is hashed only once."""
    if width == 1:
        return F.transform(words, lambda word: F.xxhash64(word))
    step = width // 2

    def combine(halves: Column) -> Column:
        count = F.size(halves) - step
        return F.zip_with(
            F.slice(halves, 1, count),
            F.slice(halves, step + 1, count),
            lambda a, b: F.xxhash64(a, b),
        )

    return let(_hash_windows(words, width - step), combine)
