from pyspark.sql.functions import lit

import corpus_pipeline
from gridlake.llm.frames import store
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    apply_random_edits,
    generate_prose,
)


def test_each_stage_processes_previous_stage_output(spark):
    # The password and the low-quality text are synthetic test data.
    secret_text = f"{generate_prose(3)} password: hunter2hunter2"
    long_text = generate_prose(4, 9000)
    rows = [
        (1, generate_prose(1).replace(" ", "### ")),
        (2, generate_prose(2)),
        (2, generate_prose(2)),
    ]
    rows += [
        (3, apply_random_edits(generate_prose(2), 1, 1)),
        (4, secret_text),
        (None, long_text),
    ]
    rows += enumerate(EDGE_CASE_TEXTS, 10)
    docs_df = make_documents_df(
        spark,
        [text for _, text in rows],
        [doc_id for doc_id, _ in rows],
        [None] * len(rows),
    ).withColumns(dict.fromkeys(("kept", "domain", "length", "ids"), lit("own")))

    input_dtypes, stage_outputs = docs_df.dtypes, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = store(stage(spark, docs_df, "unused"))
        stage_outputs.append(docs_df.orderBy("doc_id").collect())
    filtered, deduplicated, redacted, chunks = stage_outputs

    assert [row.doc_id for row in filtered] == [None, 2, 2, 3, 4]
    assert [row.doc_id for row in deduplicated] == [None, 2, 4]
    assert [row.text for row in redacted] == [
        long_text,
        generate_prose(2),
        f"{generate_prose(3)} password: [REDACTED]",
    ]
    assert all(row.n_chars == len(row.text) and row.kept == "own" for row in redacted)
    assert {row.doc_id for row in chunks} == {None, 2, 4}


def test_pipeline_packs_sample_corpus(spark, sample, sample_texts):
    chunks = corpus_pipeline.run_pipeline(spark, sample).collect()
    token_counts = {row.doc_id: row.doc_tokens for row in chunks}
    assert (
        len(sample_texts) / 2
        < len(token_counts)
        == len({sample_texts[n] for n in token_counts})
    )
    assert sum(row.length for row in chunks) == sum(token_counts.values())


def test_empty_table_returns_no_chunks(spark, tmp_path):
    make_documents_df(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run_pipeline(spark, str(tmp_path)).collect() == []
