"""Tests for line-level and document-level quality filters. All texts, including the spam, are synthetic."""

from collections import Counter

from tallyward.llm.quality import clean_documents
from tallyward.llm.queries import read_table
from tests.llm.support import EDGE_CASE_TEXTS, index_by_id, prose, table, split_words

METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
LINE_CASES = {
    "Home | News | Sport | Contact us": "navigation",
    "Start » Recipes » Soups": "navigation",
    "Back to top": "navigation",
    "© 2031 Example Press. All rights reserved.": "boilerplate",
    "This site uses cookies.": "boilerplate",
    "buy### cheap$$$ pills&&& today.": "punctuation",
    "THIS IS THE BEST OFFER EVER.": "punctuation",
    "posted by admin": "punctuation",
    "She said, “It costs $5 & is worth it.”": None,
    "Both x > y and y > z hold, so the first of the three is the greatest.": None,
    "Write to ann@example.org or see https://example.org/a_b?c=d for the rest.": None,
    "今日は良い天気です。": None,
    "": None,
}


def compute_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    base_failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_metrics_match_python_reference(spark):
    passage = prose("half", 15, 10**9)
    texts = [
        *EDGE_CASE_TEXTS,
        *(prose(count, count) for count in (2, 3, 49, 50, 400_000)),
        *(
            f"{passage}\n{passage} {prose(1, n_unique_words, 10**9)}"
            for n_unique_words in (29, 30)
        ),
        *(
            "a a a",
            "a a a a",
            "x y\nz x\ny z\n\n \n \nx y\nx y ",
            "#*$%&|<> @!",
            prose(1, 500, 4),
        ),
    ]
    rows = [*enumerate(texts), (0, "the same id"), (4, "one"), (None, prose(9, 70))]
    actual = (
        clean_documents(table(spark, rows))
        .select("doc_id", *METRIC_COLUMNS, "kept")
        .collect()
    )
    assert Counter(row[:-1] for row in actual) == Counter(
        (doc_id, *compute_metrics(text)) for doc_id, text in rows
    )
    assert all(row.kept != row.base_failed for row in actual)


def test_removes_and_counts_failing_lines_by_rule_and_keeps_article(spark):
    article = prose(1, 80)
    cleaned_df = clean_documents(
        table(
            spark,
            [(doc_id, f"{line}\n{article}") for doc_id, line in enumerate(LINE_CASES)],
        )
    )
    rules = ["navigation", "boilerplate", "punctuation"]
    assert index_by_id(
        cleaned_df, "text", "kept", *[f"n_{rule}_lines" for rule in rules]
    ) == {
        doc_id: (
            article if failed_rule else f"{line}\n{article}",
            True,
            *[int(rule == failed_rule) for rule in rules],
        )
        for doc_id, (line, failed_rule) in enumerate(LINE_CASES.items())
    }


def test_rejects_document_when_removed_characters_exceed_threshold(spark):
    article = " ".join(f"w{i:03d}." for i in range(60))
    cleaned_df = clean_documents(
        table(
            spark, [(n_chars, f"{article}\n{'x' * n_chars}") for n_chars in (200, 201)]
        )
    )
    actual = index_by_id(cleaned_df, "lost_chars", "base_failed", "kept")
    assert actual == {200: (200, False, True), 201: (201, False, False)}


def test_filter_results_agree_with_quality_labels(spark, samples):
    documents_df, labels_df = (
        read_table(spark, str(samples / "sf0.1"), name)
        for name in ("documents", "labels")
    )
    labeled_df = (
        clean_documents(documents_df)
        .filter("not base_failed")
        .join(labels_df, "doc_id")
    )
    keep_rates = dict(
        labeled_df.selectExpr("quality", "int(kept) as kept")
        .groupBy("quality")
        .avg("kept")
        .collect()
    )
    assert keep_rates[1] > 0.99
    assert keep_rates[0] < 0.1
