import random

import pytest

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_equal_unordered,
    documents,
    generate_words,
    with_clashing_columns,
)
from tillworks.llm.license_texts import NOTICES, LicenseTemplate
from tillworks.llm.licenses import find_licenses


def matches(docs, **options):
    rows = find_licenses(docs, **options).collect()
    return [
        (row.doc_id, [(match.label, match.start, match.end) for match in row.licenses])
        for row in rows
    ]


def test_finds_all_occurrences_of_exact_templates(spark, as_if_large):
    rng = random.Random(5)
    phrases = [
        ["by"],
        ["cc", "by"],
        ["cc", "cc", "cc"],
        ["mit", "cc", "mit", "cc"],
        ["by", "mit", "cc", "by", "by"],
    ]
    texts = [
        (i % 50 or None, rng.choices(["cc", "by", "mit"], k=rng.randint(0, 60)))
        for i in range(60)
    ]
    texts += texts[:5]
    templates = [
        LicenseTemplate(" ".join(phrase), "-".join(phrase), exact=True)
        for phrase in phrases
    ]
    docs = documents(
        spark, [(doc_id, ",\n".join(words).upper()) for doc_id, words in texts]
    )

    def find_expected_matches(words):
        spans = [
            (phrase, pos, pos + len(phrase))
            for pos in range(len(words))
            for phrase in phrases
        ]
        return [
            (" ".join(phrase), start, end)
            for phrase, start, end in spans
            if words[start:end] == phrase
        ]

    expected = [(doc_id, find_expected_matches(words)) for doc_id, words in texts]
    assert_equal_unordered(
        matches(with_clashing_columns(docs), templates=templates), expected
    )


def test_matches_edited_notice_as_one_span_and_ignores_fragments_and_reorderings(spark):
    notice = next(template.text for template in NOTICES if template.label == "bsd")
    words = notice.split()
    edited = (
        words[:8]
        + ["as", "shipped"]
        + words[8:17]
        + words[18:28]
        + ["original"]
        + words[28:]
    )
    reordered = [
        word
        for pos in range(0, 40, 10)
        for word in words[pos + 5 : pos + 10] + words[pos : pos + 5]
    ]
    filler = generate_words(random.Random(6), 100_000)
    texts = [filler + edited, words[:15], reordered, words + words]
    actual = dict(
        matches(
            documents(
                spark, [(doc_id, " ".join(text)) for doc_id, text in enumerate(texts)]
            )
        )
    )
    n_words = len(words)
    assert actual[0] == [("bsd", 100_000, 100_002 + n_words)]
    assert actual[1] == actual[2] == []
    assert actual[3] == [("bsd", 0, n_words), ("bsd", n_words, 2 * n_words)]


def test_finds_no_licenses_in_edge_case_rows_or_empty_input(spark):
    assert_equal_unordered(
        matches(documents(spark, EDGE_CASE_ROWS)),
        [(doc_id, []) for doc_id, _ in EDGE_CASE_ROWS],
    )
    assert matches(documents(spark, [])) == []


def test_rejects_template_without_words(spark):
    with pytest.raises(ValueError, match="must have a word"):
        find_licenses(documents(spark, []), [LicenseTemplate("none", "?")])
