"""Tests that cleaning removes only low-quality lines and rejects documents that lose too much."""

import pytest

from chronoledger.llm.quality import clean_lines, evaluate_quality
from tests.llm.support import make_documents, prose, table, with_conflicting_columns
from tests.support.comparing import values

# Synthetic lines mapped to the rule they violate, or None if they pass.
LINE_CASES = {
    "Home | News | Sport | Contact.": "menu",
    "Start > Shop > Shoes": "menu",
    "» Read more.": "navigation",
    "© 2020 Nobody. All rights reserved.": "notice",
    "This site uses cookies to work.": "notice",
    "buy### now$$$ cheap***.": "symbols",
    "BEST!! DEAL!! EVER!!": "shouting",
    "three likes": "unpunctuated",
    "It costs $5, which is 10% more.": None,
    "She said: “It is late.”": None,
    "One sentence ends. Another is cut": None,
    "Il dit « oui » et puis « non ».": None,
    "今天下雨。": None,
    "You will need these:": None,
    "Sign interpreters are scarce.": None,
    " \t\r": None,
    f"The privacy policy was debated at length: {prose(0, 39)}": None,
}


def test_each_rule_removes_only_matching_lines(spark):
    cleaned = clean_lines(
        make_documents(spark, [f"First.\n{line}\nLast." for line in LINE_CASES])
    )
    assert values(cleaned, "doc_id", "broken_rules", "clean_text") == [
        (n, [rule], "First.\nLast.") if rule else (n, [], f"First.\n{line}\nLast.")
        for n, (line, rule) in enumerate(LINE_CASES.items())
    ]


# text -> (n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed)
EXPECTED_STATISTICS = {
    None: (0, 0, 0, 0, 0, True),
    " \n \n": (0, 0, 0, 0, 0, True),
    "a\xa0b\x0b<é😀>\nx\n\nx\n\nx \nx": (6, 11, 2, 2, 0, True),
    "a a a a a a": (6, 6, 0, 0, 6, True),
    "a b c d e x a b c\nd e": (11, 11, 0, 0, 10, True),
    "a b c d e " * 2 + " ".join(map(str, range(10, 50))): (50, 90, 0, 0, 10, False),
}


def test_statistics_count_code_points_duplicate_lines_and_repeated_words(spark):
    columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    actual = values(
        evaluate_quality(make_documents(spark, EXPECTED_STATISTICS)), "doc_id", *columns
    )
    assert [row[1:] for row in actual] == list(EXPECTED_STATISTICS.values())


def test_rejects_short_repetitive_or_boilerplate_heavy_documents(spark):
    menus = "\n".join(f"a{n} | b{n} | c{n}" for n in range(30))
    cases = {
        prose(1): True,
        f"{prose(2)}\nRead more": True,
        f"{prose(3, 200_000)}\n{menus}": True,
        f"{prose(4)}\n{menus}": False,
        f"{prose(5)}\n{prose(5)}": False,
        prose(6, 9): False,
        "": False,
        None: False,
    }
    result = evaluate_quality(make_documents(spark, cases))
    assert values(result, "doc_id", "kept") == list(enumerate(cases.values()))


def test_max_lost_share_is_inclusive_with_custom_rules(spark):
    docs = make_documents(spark, ["abc\nxx", "abc\nxxx"])
    cleaned = clean_lines(
        docs, {"crosses": lambda line: line.contains("x")}, max_lost_share=0.5
    )
    assert values(cleaned, "lost_share", "lines_passed") == [
        (0.5, True),
        (pytest.approx(4 / 7), False),
    ]


def test_handles_duplicate_rows_conflicting_columns_and_empty_input(spark):
    docs = table(spark, "doc_id long, text string", [(None, prose(0))] * 2)
    result = evaluate_quality(
        with_conflicting_columns(docs, "lines", "fields", "KEPT", "n_words", "line")
    )
    assert (
        values(result, "kept", "n_words", "lines", "fields")
        == [(True, 80, "mine", "mine")] * 2
    )
    assert evaluate_quality(docs.limit(0)).collect() == []
