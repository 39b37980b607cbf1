"""Test license scanning on notices injected into synthetic texts."""

import pytest

from cardiolake.llm.license_templates import Template, common_templates
from cardiolake.llm.licenses import scan_licenses
from cardiolake.llm.queries import license_notices
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    sorted_ids,
    generate_text,
)
from tests.support import get_physical_plan, read_table_rows


def run_license_scan(spark, texts, **settings):
    return sorted(
        scan_licenses(documents(spark, enumerate(texts)), **settings).collect()
    )


def test_every_template_matches_its_license_regardless_of_formatting(spark):
    templates = common_templates()
    notices = ["\n# ".join(template.wording.upper().split()) for template in templates]
    texts = [
        f"é {generate_text(i, 12)} {notice}\n{generate_text(-i, 12)}"
        for i, notice in enumerate(notices)
    ]
    for template, notice, text, row in zip(
        templates, notices, texts, run_license_scan(spark, texts), strict=True
    ):
        assert [(finding.license, finding.verdict) for finding in row.findings] == [
            (template.license, "exact")
        ]
        assert text[row.findings[0].start : row.findings[0].end] == notice.rstrip(".")
        assert row.findings[0].saved_bytes > 0


def test_distinguishes_reworded_from_altered_notices(spark):
    mit_text = common_templates()[0].wording
    texts = [
        mit_text.replace("any person", "anyone"),
        mit_text.replace("is hereby granted", "is not hereby granted"),
        "Licensed under the Apache License, Version 1.1.",
        "This is not released under the MIT License.",
    ]
    reworded, *altered = run_license_scan(spark, texts)
    assert reworded.licenses == ["MIT"]
    assert (reworded.findings[0].verdict, reworded.findings[0].differences) == (
        "reworded",
        [("any person", "anyone")],
    )
    assert [(row.licenses, row.findings[0].verdict) for row in altered] == [
        ([], "altered")
    ] * 3


def test_detects_each_notice_in_long_text_exactly_once(spark):
    notices = [
        "Released under the MIT licence.",
        "All rights reserved.",
        "Licensed under CC BY-NC 4.0.",
    ]
    text = LONG_TEXT + " ".join(
        f"{generate_text(i, i % 7)} {notices[i % 3]}" for i in range(60)
    )
    (row,) = run_license_scan(spark, [text])
    expected = ["MIT", "LicenseRef-All-Rights-Reserved", "CC-BY-NC-4.0"]
    assert [finding.license for finding in row.findings] == expected * 20


def test_cue_words_alone_produce_no_findings(spark):
    texts = [
        "The table is reserved, and a driving license needs permission.",
        "license " * 5_000,
        "CC: the Commons",
    ]
    assert [row.findings for row in run_license_scan(spark, texts)] == [[]] * 3


def test_custom_templates_require_a_cue_word(spark):
    custom_templates = [Template("House", "For use within the house only")]
    (row,) = run_license_scan(
        spark,
        ["(for use within the HOUSE only)"],
        templates=custom_templates,
        cue_words=["house"],
    )
    assert row.licenses == ["House"]
    with pytest.raises(ValueError, match="cue word"):
        run_license_scan(spark, [], templates=custom_templates)
    with pytest.raises(ValueError, match="above 0"):
        run_license_scan(spark, [], min_similarity=0)


def test_edge_case_rows_produce_no_findings(spark):
    result_df = scan_licenses(documents(spark, EDGE_CASE_ROWS))
    assert sorted_ids(
        row for row in result_df.collect() if row[1:] == ([], [])
    ) == sorted_ids(EDGE_CASE_ROWS)
    assert "Exchange" not in get_physical_plan(result_df)
    assert run_license_scan(spark, []) == []


def test_detects_mit_notices_in_sample_corpus(spark, sample_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_table_rows(sample_dir, "documents")
    }
    expected_ids = {
        doc_id for doc_id, text in texts.items() if "under the MIT License." in text
    }
    actual_ids = {
        row.doc_id
        for row in license_notices(spark, sample_dir).collect()
        if "MIT" in row.licenses
    }
    assert actual_ids == expected_ids != set()
