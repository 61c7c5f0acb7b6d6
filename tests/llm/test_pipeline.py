"""Test each pipeline stage on a synthetic corpus with low-quality text, duplicates, benchmark contamination and PII."""

from collections import Counter

import corpus_pipeline
from tests.llm.corpus import collect_sorted_by_id, generate_text, replace_random_words
from tillwatch.llm.sentence_pieces import decode
from tillwatch.llm.tables import CORPUS_SCHEMAS, read_corpus_table
from tillwatch.workspace import create_small_dataframe, stage_to_parquet


def write_corpus(spark, corpus_dir, **tables):
    for name in ("documents", "labels", "benchmark"):
        create_small_dataframe(
            spark, tables.get(name, []), CORPUS_SCHEMAS[name]
        ).write.parquet(f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir)


def test_stages_produce_expected_rows_and_preserve_columns(
    spark, tmp_path, piece_model
):
    benchmark_item = generate_text("item", 30)
    clean = {doc_id: generate_text(doc_id, 120) for doc_id in range(40)}
    low_quality = {
        doc_id: generate_text(doc_id, 60).upper().replace(" ", "!! ")
        for doc_id in range(100, 130)
    } | {130: None}
    duplicates = {200: clean[0], 201: replace_random_words(clean[1], 1, 1)}
    contaminated = {300: f"{generate_text(300, 50)} {benchmark_item}"}
    texts = (
        clean
        | low_quality
        | duplicates
        | contaminated
        | {400: f"{generate_text(400, 90)} kim@nowhere.example"}
    )
    rows = [
        (doc_id, text, None, "web", len(text or "")) for doc_id, text in texts.items()
    ]
    labels = [
        (doc_id, int(doc_id in clean), 0) for doc_id in (*range(25), *range(100, 120))
    ]
    corpus_dir = write_corpus(
        spark,
        tmp_path,
        documents=[*rows, rows[2]],
        labels=labels,
        benchmark=[(0, benchmark_item)],
    )

    colliding_columns = [
        "'mine' AS score",
        "'mine' AS contaminated",
        "'mine' AS redacted",
        "'mine' AS row",
    ]
    docs = input_df = read_corpus_table(spark, corpus_dir, "documents").selectExpr(
        "*", *colliding_columns
    )
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [low_quality, [2, *duplicates], contaminated, []]
    ):
        counts_before, docs = Counter(
            row.doc_id for row in docs.collect()
        ), stage_to_parquet(stage(spark, docs, corpus_dir))
        assert Counter(row.doc_id for row in docs.collect()) == counts_before - Counter(
            list(dropped_ids)
        )
        assert docs.dtypes == input_df.dtypes
    redacted_text = f"{generate_text(400, 90)} <EMAIL>"
    assert collect_sorted_by_id(docs)[-1] == (
        400,
        redacted_text,
        None,
        "web",
        len(redacted_text),
        *["mine"] * 4,
    )
    encoded_df = corpus_pipeline.STAGES[-1][1](spark, docs, corpus_dir)
    assert {
        row.doc_id: row.text for row in decode(encoded_df, piece_model).collect()
    } == clean | {400: redacted_text}


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path)).collect() == []
