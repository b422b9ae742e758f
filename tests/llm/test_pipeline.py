import random

import corpus_pipeline
from tests.helpers import create_df, collect_tuples
from tests.llm.corpora import documents, generate_text
from viatico.llm.runtime import CheckpointStore

DOCS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_corpus_folder(
    spark, path, docs: list[tuple], labels: list[tuple], benchmark_items: list[tuple]
) -> str:
    documents(spark, docs, DOCS_SCHEMA).write.parquet(f"{path}/documents.parquet")
    create_df(spark, "doc_id long, toxic int", labels).write.parquet(
        f"{path}/labels.parquet"
    )
    create_df(spark, "item_id long, text string", benchmark_items).write.parquet(
        f"{path}/benchmark.parquet"
    )
    return str(path)


def test_each_stage_affects_only_its_target_rows(spark, tmp_path):
    rng = random.Random(14)
    texts = {doc_id: generate_text(rng, 100, 10**6) for doc_id in range(100)}
    benchmark_text = generate_text(rng, 30, 10**6)
    passage = texts[50][:300]
    # "grumph" is a made-up insult.
    texts |= {
        doc_id: f"{generate_text(rng, 9)} grumph {texts[doc_id]}"
        for doc_id in range(20)
    }
    texts |= {
        100: texts[40],
        101: f"{texts[41]} ka",
        102: f"«{passage}»",
        103: f"So: {benchmark_text}",
        104: None,
        None: "",
    }
    rows = [(doc_id, text, None, "web", None) for doc_id, text in texts.items()]
    data_dir = write_corpus_folder(
        spark,
        tmp_path,
        [*rows, rows[60]],
        [(n, int(n < 20)) for n in range(100)],
        [(1, benchmark_text)],
    )

    docs = input_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    dropped_ids = []
    checkpoints = CheckpointStore(spark)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        previous_df, docs = docs, checkpoints.save(stage(spark, docs, data_dir))
        assert docs.dtypes == input_df.dtypes
        dropped_ids.append(
            sorted(
                doc_id
                for (doc_id,) in collect_tuples(
                    previous_df.select("doc_id").exceptAll(docs.select("doc_id"))
                )
            )
        )
    assert dropped_ids == [list(range(20)), [60, 100, 101], [], [103]]
    changed_rows = [
        row
        for row in collect_tuples(docs.select("doc_id", "text", "n_chars"))
        if row[1] != texts[row[0]]
    ]
    assert changed_rows == [(102, "«»", 2)]

    token_counts = dict(
        collect_tuples(
            corpus_pipeline.tokenize(spark, docs, data_dir).select("doc_id", "n_tokens")
        )
    )
    assert (
        len(token_counts) == 83
        and token_counts[104] == token_counts[None] == 0
        and token_counts[102] > 0
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    result = corpus_pipeline.run_pipeline(
        spark, write_corpus_folder(spark, tmp_path, [], [], [])
    )
    assert "token_ids" in result.columns and not collect_tuples(result)
