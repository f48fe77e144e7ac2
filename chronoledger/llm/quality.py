"""Quality filtering: remove lines that violate a rule, then reject documents that lose too much.

The approach follows Raffel et al., "Exploring the Limits of Transfer Learning", JMLR 2020, and
Penedo et al., "The RefinedWeb Dataset", NeurIPS 2023. No transformation here requires a shuffle.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chronoledger.llm.columns import (
    WORD,
    count_matches,
    or_empty,
    unique_column_name,
    with_fields,
    word_count,
)
from chronoledger.llm.workers import iter_texts, prepare_workers

SYMBOL = r"[#*$%&|<>]"
REPEAT_WINDOW_WORDS = 5

# Longer lines are treated as prose even if they contain one of the phrases below.
MAX_NAVIGATION_CHARS = 60
MAX_NOTICE_CHARS = 200

# Prefixes that identify navigation lines.
NAVIGATION_PHRASES = (
    *(
        "back to top",
        "click here",
        "continue reading",
        "follow us",
        "leave a comment",
        "log in",
    ),
    *(
        "next page",
        "previous page",
        "read more",
        "share this",
        "sign in",
        "sign up",
        "skip to",
    ),
)

# Phrases that identify legal, cookie, browser and placeholder notices.
NOTICE_PHRASES = (
    *("©", "all rights reserved", "licensed under", "released under the"),
    *("privacy policy", "terms of service", "terms of use"),
    *("cookie policy", "use cookies", "use of cookies", "uses cookies"),
    *("enable javascript", "javascript is disabled", "subscribe to our", "lorem ipsum"),
)

_SENTENCE_END = r"""[.!?…؟।]["'”’»«)\]]*+(?:\s|$)|[。！？]|:\s*+$"""
_MENU_SEPARATOR = r"\||\s[>›•·]\s"

LineRule = Callable[[Column], Column]


def unpunctuated(line: Column) -> Column:
    """Check whether the line contains no sentence-ending punctuation."""
    return ~line.rlike(_SENTENCE_END)


def _pattern_density_rule(pattern: str, at_least: int, chars_apart: int) -> LineRule:
    """Build a rule that flags lines where a pattern meets both a minimum count and density."""
    return lambda line: count_matches(line, pattern) >= F.greatest(
        F.lit(at_least), F.length(line) / chars_apart
    )


def _short_line_rule(pattern: str, max_chars: int) -> LineRule:
    """Build a rule that flags short lines matching a pattern, ignoring case."""
    return lambda line: (F.length(line) <= max_chars) & line.rlike(f"(?i){pattern}")


LINE_RULES: Mapping[str, LineRule] = {
    "menu": _pattern_density_rule(_MENU_SEPARATOR, at_least=2, chars_apart=40),
    "navigation": _short_line_rule(
        rf"^\W*(?:{'|'.join(NAVIGATION_PHRASES)})\b", MAX_NAVIGATION_CHARS
    ),
    "notice": _short_line_rule("|".join(NOTICE_PHRASES), MAX_NOTICE_CHARS),
    "symbols": _pattern_density_rule(SYMBOL, at_least=3, chars_apart=8),
    "shouting": _pattern_density_rule(r"[!?]{2,}+", at_least=2, chars_apart=40),
    "unpunctuated": unpunctuated,
}


def clean_lines(
    docs: DataFrame,
    rules: Mapping[str, LineRule] = LINE_RULES,
    max_lost_share: float = 0.3,
) -> DataFrame:
    """Add ``clean_text, broken_rules, lost_share, lines_passed`` to rows with ``text``.

    ``clean_text`` excludes lines that violate a rule. Lines without words are exempt, so a text
    with no violations is unchanged. ``lost_share`` is the fraction of characters removed, and
    a document passes if that is at most ``max_lost_share`` and at least one word remains.

    Null text is treated as empty: nothing is removed and it does not pass. Each row is evaluated
    independently and in full, so duplicate rows are preserved and empty input yields empty output.
    """
    text = or_empty("text")

    def evaluate_line(line: Column) -> Column:
        violated_rule = F.when(~line.rlike(WORD), F.lit(None).cast("string"))
        for name, rule in rules.items():
            violated_rule = violated_rule.when(rule(line), name)
        return F.struct(line.alias("line"), violated_rule.alias("rule"))

    temp_name = unique_column_name(docs, "lines")
    lines = F.col(temp_name)
    docs = with_fields(
        docs, F.struct(F.transform(F.split(text, "\n"), evaluate_line).alias(temp_name))
    )
    valid_lines = F.filter(lines, lambda line: line["rule"].isNull())["line"]
    removed_ratio = (F.length(text) - F.length("clean_text")) / F.greatest(
        F.length(text), F.lit(1)
    )
    passed = (F.col("lost_share") <= max_lost_share) & F.col("clean_text").rlike(WORD)
    return (
        docs.withColumn("clean_text", F.array_join(valid_lines, "\n"))
        .withColumn("broken_rules", F.array_distinct(F.array_compact(lines["rule"])))
        .withColumn("lost_share", removed_ratio)
        .withColumn("lines_passed", passed)
        .drop(temp_name)
    )


def text_statistics(docs: DataFrame) -> DataFrame:
    """Add document-level counts for ``text``, all 0 where it is null or empty.

    ``n_words`` and ``word_chars`` count words and their code points, and ``n_symbols`` counts
    ``SYMBOL`` matches. ``n_dup_lines`` counts non-blank lines that duplicate an earlier line.
    ``n_repeat_words`` counts the words covered by any 5-gram that occurs more than once.
    """
    prepare_workers(docs.sparkSession)
    text = or_empty("text")
    nonblank_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    n_dup_lines = F.size(nonblank_lines) - F.size(F.array_distinct(nonblank_lines))
    n_repeats = F.arrow_udf(_repeat_word_counts, "long")(text.cast("binary"))
    filter_stats = F.struct(
        word_count("text").alias("n_words"), n_repeats.alias("n_repeat_words")
    )
    # No quality filter uses these, so as plain columns they are pruned unless selected.
    report_stats = {
        "word_chars": F.length(F.regexp_replace(text, r"\s+", "")).cast("long"),
        "n_symbols": count_matches(text, SYMBOL),
        "n_dup_lines": n_dup_lines.cast("long"),
    }
    return with_fields(docs, filter_stats).withColumns(report_stats)


def evaluate_quality(
    docs: DataFrame,
    rules: Mapping[str, LineRule] = LINE_RULES,
    max_lost_share: float = 0.3,
    min_words: int = 10,
    max_repeat_percent: int = 20,
) -> DataFrame:
    """Add the ``text_statistics`` and ``clean_lines`` columns, plus ``base_failed`` and ``kept``.

    A document fails the base check if its raw text is too short or too repetitive. Null and empty
    texts count as too short. A document is kept if it passes both that check and line cleaning.
    """
    n_words = F.col("n_words")
    failed = (n_words < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * n_words
    )
    return (
        clean_lines(text_statistics(docs), rules, max_lost_share)
        .withColumn("base_failed", failed)
        .withColumn("kept", F.col("lines_passed") & ~F.col("base_failed"))
    )


def _repeat_word_counts(texts: pa.Array) -> pa.Array:
    return pa.array(
        [_count_repeated_words(text.split()) for text in iter_texts(texts)], pa.int64()
    )


def _count_repeated_words(words: list[bytes]) -> int:
    ngrams = list(zip(*(words[shift:] for shift in range(REPEAT_WINDOW_WORDS))))
    if len(set(ngrams)) == len(ngrams):
        return 0
    counts = Counter(ngrams)
    is_repeated = [counts[ngram] > 1 for ngram in ngrams]
    return int(np.count_nonzero(np.convolve(is_repeated, np.ones(REPEAT_WINDOW_WORDS))))
