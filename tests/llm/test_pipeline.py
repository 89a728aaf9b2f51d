"""Tests for each stage of the corpus pipeline."""

from random import Random

import corpus_pipeline
from tests.llm.corpus import (
    replace_random_words,
    create_partitioned_df,
    random_text,
    with_conflicting_columns,
    words,
)
from trendmill.llm.groups import stored

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
BANNER = "Thanon reing the haed inat"


def write_tables(spark, folder, docs, items) -> str:
    docs_df = with_conflicting_columns(
        create_partitioned_df(spark, docs, DOCUMENT_SCHEMA)
    )
    docs_df.write.parquet(str(folder / "documents.parquet"))
    create_partitioned_df(spark, items, "item_id long, text string").write.parquet(
        str(folder / "benchmark.parquet")
    )
    return str(folder)


def test_each_stage_removes_only_its_target_documents(spark, tmp_path):
    rng = Random(16)
    languages = {n: ("en", "de")[n % 2] for n in range(60)}
    clean_texts = {
        n: random_text(rng, 200, language) for n, language in languages.items()
    }
    clean_texts |= {None: random_text(rng, 200), 60: random_text(rng, 50_000)}
    benchmark_item = words(rng, 30)
    removed_by_stage = {
        "language_id": {
            100: None,
            101: "",
            102: "12 34",
            103: random_text(rng, 50, "ru"),
        },
        "line_dedup": {110: BANNER},
        "near_dedup": {
            120: clean_texts[20],
            121: " ".join(replace_random_words(rng, clean_texts[22].split(), 3)),
        },
        "decontamination": {
            130: " ".join(benchmark_item[15:] + words(rng, 100) + benchmark_item[:15])
        },
    }
    texts = clean_texts | {
        n: text for removed in removed_by_stage.values() for n, text in removed.items()
    }
    raw_texts = texts | {n: f"{BANNER}\n{clean_texts[n]}" for n in range(8)}
    rows = [
        (n, text, languages.get(n), "ab"[len(text or "") % 2], 0)
        for n, text in raw_texts.items()
    ]
    tables_dir = write_tables(
        spark, tmp_path, rows + [rows[30]], [(1, " ".join(benchmark_item))]
    )

    docs_df, remaining_ids = spark.read.parquet(f"{tables_dir}/documents.parquet"), set(
        texts
    )
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = stored(stage(spark, docs_df, tables_dir), name)
        remaining_ids -= set(removed_by_stage[name])
        assert (
            docs_df.schema.simpleString()
            == create_partitioned_df(spark, [], DOCUMENT_SCHEMA).schema.simpleString()
        )
        assert {row.doc_id for row in docs_df.collect()} == remaining_ids
    results = docs_df.collect()
    assert len(results) == len(clean_texts)
    assert {row.doc_id: row.text for row in results} == clean_texts | {0: raw_texts[0]}
    assert all(
        row.n_chars == len(row.text) for row in results if row.doc_id in range(1, 8)
    )

    mix = corpus_pipeline.STAGES[-1][1](spark, docs_df, tables_dir).collect()
    assert {row[:-1] for row in mix} <= set(map(tuple, results))
    assert {row.copy for row in mix} == {0, 1} and len(set(mix)) == len(mix)


def test_empty_input_returns_empty_mix(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], [])).collect()
        == []
    )
