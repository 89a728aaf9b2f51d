"""Tests for license scanning."""

import re
from random import Random

import pytest

from tests.llm.corpus import (
    assert_columns_preserved,
    create_partitioned_df,
    random_text,
    with_conflicting_columns,
    words,
)
from trendmill.llm.__main__ import main
from trendmill.llm.license_notices import PHRASES, TEMPLATES
from trendmill.llm.licenses import scan_licenses


def reference_tokenize(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def reference_matches(text: str | None, percent: int) -> list[tuple]:
    """Find license matches by brute force, comparing every token block with every template."""
    tokens, matches = reference_tokenize(text), []
    for template_id, (label, notice) in enumerate(TEMPLATES):
        notice_tokens = reference_tokenize(notice)
        stride = next(size for size in (16, 32, 64) if size >= len(notice_tokens))
        for start in range(0, max(len(tokens) - stride, 1), stride):
            block = tokens[start : start + 2 * stride]
            if 100 * (overlap := len({*block} & {*notice_tokens})) >= percent * len(
                {*notice_tokens}
            ):
                matches.append(
                    (
                        start,
                        start + len(block),
                        template_id,
                        label,
                        overlap / len({*notice_tokens}),
                    )
                )
    return sorted(matches)


@pytest.mark.parametrize("percent", [60, 90, 100])
def test_block_and_phrase_matches_equal_brute_force(spark, percent):
    rng, texts = Random(percent), []
    for _ in range(150):
        parts = words(rng, rng.randint(0, 40))
        for _, notice in rng.sample(TEMPLATES, 2):
            parts += [word for word in notice.split() if rng.random() < 0.92]
            parts += words(rng, rng.randint(0, 20))
        texts.append(rng.choice(" \n").join(parts))
    results = scan_licenses(
        create_partitioned_df(spark, list(enumerate(texts))), threshold=percent / 100
    ).collect()
    assert len(results) == len(texts) and any(row.matches for row in results)
    for row in results:
        assert list(map(tuple, row.matches)) == reference_matches(row.text, percent)
        tokens = reference_tokenize(row.text)
        labels_by_offset = {
            i: label
            for phrase, label in PHRASES.items()
            for i in range(len(tokens))
            if tokens[i : i + len(phrase.split())] == phrase.split()
        }
        first_offset = min(labels_by_offset, default=None)
        last_offset = max(labels_by_offset, default=None)
        assert row[2:7] == (
            len(tokens),
            len(labels_by_offset),
            first_offset,
            last_offset,
            ",".join(sorted({*labels_by_offset.values()})),
        )
        assert {*labels_by_offset.values()} <= {*row.labels.split(",")}


def test_edge_case_rows_return_expected_results(spark):
    filler = random_text(Random(15), 70_000)
    expected = {
        None: (0, 0, None, None, "", "", 0),
        "": (0, 0, None, None, "", "", 0),
        "ends with mit": (3, 0, None, None, "", "", 0),
        "license: submit license, mit licenseé": (5, 0, None, None, "", "", 0),
        "MIT_LICENSE; Apache\nLicense mit-license": (
            6,
            3,
            0,
            4,
            "apache,mit",
            "apache,mit",
            1,
        ),
        "Licensed under CC BY-NC 4.0.": (7, 0, None, None, "", "cc-by-nc", 1),
        f"all rights {filler} reserved, MIT license": (
            70_005,
            1,
            70_003,
            70_003,
            "mit",
            "mit",
            1,
        ),
    }
    docs = [(None, text) for text in expected] * 2
    results = scan_licenses(
        with_conflicting_columns(create_partitioned_df(spark, docs, partitions=1))
    ).collect()
    assert len(results) == len(docs)
    assert_columns_preserved(results, replaced=["score"])
    for row in results:
        assert row[-8:-1] == expected[row.text]


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(create_partitioned_df(spark, [])).collect() == []


def test_cli_writes_findings_for_all_documents(spark, sample_tables, tmp_path):
    main(["license_findings", sample_tables, str(tmp_path / "found")], spark)
    findings_df = spark.read.parquet(str(tmp_path / "found"))
    docs_df = spark.read.parquet(f"{sample_tables}/documents.parquet")
    assert findings_df.count() == docs_df.count()
    apache_rows = (
        docs_df.where("contains(text, 'Apache License')")
        .join(findings_df, "doc_id")
        .collect()
    )
    assert apache_rows and all("apache" in row.base_labels for row in apache_rows)
