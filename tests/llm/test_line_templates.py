"""Tests for recurring-line removal. The names and notices in these texts are synthetic."""

from collections import Counter
from random import Random

import pytest

from tests.llm.corpus import (
    assert_columns_preserved,
    create_partitioned_df,
    random_text,
    with_conflicting_columns,
    words,
)
from trendmill.llm.line_templates import drop_recurring_lines, find_recurring_lines

BANNER = "Accept all cookies to continue"


@pytest.fixture(scope="module")
def corpus():
    """Return ``(doc_id, lines)`` pairs, where each line is a ``(text, is_boilerplate)`` tuple."""
    rng, docs = Random(4), []
    rare_line = random_text(rng, 9)
    long_line = random_text(rng, 20_000)
    for n in range(24):
        lines = [(random_text(rng, rng.randint(6, 30)), False), ("", False)]
        lines += [(f" {BANNER}\r" if n % 2 else BANNER.replace(" ", " \t"), True)]
        lines += [(f"Updated on 2024-01-{n} at {n}:15", True)]
        lines += [(f"Posted by {words(rng, 1)[0]} in the forum for gardeners", True)]
        # Names and towns recur individually, but each (town, name) pair is unique.
        lines += [
            (
                f"Sent from town{'abcd'[n % 4]} with love by name{'abcdef'[n // 4]} today",
                True,
            )
        ]
        lines += [(f"It was {random_text(rng, 6)}", False), (f"{n} {n + 100}", False)]
        lines += [(rare_line, False)] * 3 * (n < 4) + [
            (long_line, True),
            ("Home", True),
        ] * (n < 5)
        rng.shuffle(lines)
        docs.append((n, lines))
    duplicate_doc_lines = [(random_text(rng, 12), False), (BANNER, True)]
    docs += [(100 + n, duplicate_doc_lines) for n in range(8)]
    docs += [
        docs[7],
        (None, [(BANNER, True), ("no id", False)]),
        (200, [(BANNER, True)]),
    ]
    return docs + [
        (201, [("", False)]),
        (202, []),
        (7, [("the same id", False), (BANNER, True)]),
    ]


def join_lines(lines):
    return "\n".join(line for line, _ in lines) if lines else None


@pytest.mark.parametrize("keep_first", [False, True])
def test_drops_only_boilerplate_lines(spark, corpus, keep_first, as_on_a_cluster):
    docs_df = with_conflicting_columns(
        create_partitioned_df(
            spark, [(doc_id, join_lines(lines)) for doc_id, lines in corpus]
        )
    )
    cleaned_df = drop_recurring_lines(docs_df, keep_first=keep_first)
    results = cleaned_df.collect()

    def build_expected_row(doc_id, lines):
        keep_all = keep_first and doc_id == 0
        dropped_indices = tuple(
            i
            for i, (_, is_boilerplate) in enumerate(lines)
            if is_boilerplate and not keep_all
        )
        cleaned_text = "\n".join(
            line for i, (line, _) in enumerate(lines) if i not in dropped_indices
        )
        return doc_id, len(lines), dropped_indices, cleaned_text if lines else None

    actual = Counter(
        (row.doc_id, row.n_lines, tuple(row.dropped_lines), row.text) for row in results
    )
    assert actual == Counter(build_expected_row(*doc) for doc in corpus)
    assert_columns_preserved(results)
    assert "Python" not in cleaned_df._jdf.queryExecution().executedPlan().toString()


def test_templates_replace_variable_fields_with_wildcards(spark, corpus):
    docs_df = create_partitioned_df(
        spark, [(doc_id, join_lines(lines)) for doc_id, lines in corpus]
    )
    templates = find_recurring_lines(docs_df, min_texts=20).templates.collect()
    assert {row.template: row.n_texts for row in templates} == {
        BANNER: 28,
        "Updated on <*> at <*>": 24,
        "Posted by <*> in the forum for gardeners": 24,
        "Sent from <*> with love by <*> today": 24,
    }


def test_empty_input_returns_no_rows(spark):
    assert drop_recurring_lines(create_partitioned_df(spark, [])).collect() == []
