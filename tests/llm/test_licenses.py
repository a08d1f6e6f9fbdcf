"""Test the prefiltered license join against a brute-force scan of every block of words."""

import random

import pytest

from playtally.llm import queries
from playtally.llm.license_templates import (
    NOTICE_TEMPLATES,
    TEMPLATES,
    LicenseTemplate,
    build_name_template,
)
from playtally.llm.licenses import scan_licenses
from tests.llm.texts import (
    perturb_words,
    with_conflicting_columns,
    make_df,
    reference_words,
    random_prose,
    read_rows,
)
from tests.tables import collect_rows, sorted_rows


def brute_force_matches(text: str | None, templates) -> list[tuple]:
    words, matches = reference_words(text), []
    for template_index, template in enumerate(templates):
        template_words = reference_words(template.text)
        for start in range(max(len(words) - len(template_words), 0) + 1):
            block = words[start : start + len(template_words)]
            containment = len(set(block) & set(template_words)) / len(
                set(template_words)
            )
            if containment >= template.containment - 1e-9 and (
                block == template_words or not template.verbatim
            ):
                matches.append(
                    (
                        template_index,
                        template.label,
                        start,
                        start + len(block),
                        containment,
                    )
                )
    return matches


def scan_texts(spark, texts: list, templates=TEMPLATES) -> list[list[tuple]]:
    docs = with_conflicting_columns(make_df(spark, "documents", enumerate(texts)))
    result_df = scan_licenses(docs, templates).orderBy("doc_id")
    rows = collect_rows(result_df, "n_words", "licenses")
    assert [n_words for n_words, _ in rows] == [
        len(reference_words(text)) for text in texts
    ]
    return [[tuple(match.values()) for match in matches] for _, matches in rows]


def test_prefilters_have_no_false_negatives_with_frequent_words(spark):
    rng = random.Random(0)

    def random_letters(count: int, alphabet: str) -> str:
        return " ".join(rng.choices(alphabet, range(1, len(alphabet) + 1), k=count))

    templates = [
        LicenseTemplate(f"t{size}", random_letters(size, "abcdefghijkl"), containment)
        for size in (1, 3, 8, 20)
        for containment in (0.3, 0.7, 1.0)
    ]
    templates.append(build_name_template("twice", "l l"))
    texts = [random_letters(rng.randint(0, 60), "xabcydefzghijkl") for _ in range(80)]
    assert scan_texts(spark, texts, templates) == [
        brute_force_matches(text, templates) for text in texts
    ]


def test_detects_notices_when_reworded_line_wrapped_or_in_long_texts(spark):
    rng = random.Random(1)
    texts = [
        f"{random_prose(rng, 2)}\n# "
        + perturb_words(rng, notice.text.split(), 2).replace(" ", "\n# ")
        for notice in NOTICE_TEMPLATES
    ]
    texts.append(f"{random_prose(rng, 1500)} MIT\n\nLICENSE")
    texts += ["License: mit", "mit licenseé", None, "", "mit"]
    actual = scan_texts(spark, texts)
    assert actual == [brute_force_matches(text, TEMPLATES) for text in texts]
    labels = [{match[1] for match in matches} for matches in actual]
    assert all(
        notice.label in doc_labels
        for notice, doc_labels in zip(NOTICE_TEMPLATES, labels)
    )
    assert labels[len(NOTICE_TEMPLATES) :] == [{"mit"}, *[set()] * 5]


def test_rejects_template_without_words(spark):
    with pytest.raises(ValueError, match="needs a word"):
        scan_licenses(make_df(spark, "documents"), [LicenseTemplate("empty", "...")])


def test_query_reports_all_license_family_mentions(spark, corpus_dir):
    label_by_name = {
        "mit license": "mit",
        "apache license": "apache",
        "general public license": "gpl",
    }
    expected = []
    for doc_id, text in sorted(read_rows(corpus_dir, "documents")):
        words = reference_words(text)
        mentions = {
            start: label
            for name, label in label_by_name.items()
            for start in range(len(words))
            if words[start : start + name.count(" ") + 1] == name.split()
        }
        position_bounds = min(mentions, default=None), max(mentions, default=None)
        labels = ",".join(sorted(set(mentions.values())))
        expected.append((doc_id, len(words), len(mentions), *position_bounds, labels))
    actual = sorted_rows(queries.license_mentions(spark, corpus_dir))
    assert [row[:6] for row in actual] == expected
    for *_, base_labels, labels, score in actual:
        assert set(base_labels.split(",")) - {""} <= set(
            labels.split(",")
        ) and score == bool(labels)
    assert any("cc-by-nc" in row[6] for row in actual)
