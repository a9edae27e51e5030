import random
from collections import Counter

import corpus_pipeline
from reachline.session import materialize
from tests.llm.corpus import (
    replace_words,
    documents,
    make_edge_case_rows,
    generate_text,
    split_words,
)


def write_tables(spark, data_dir, rows, labels, benchmark_items):
    documents(spark, rows, clashing=True).write.parquet(f"{data_dir}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    spark.createDataFrame(benchmark_items, "item_id long, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = random.Random(16)
    benchmark_text = generate_text(rng, 30)
    clean = [(i, generate_text(rng, 200), f"s{i % 3}") for i in range(150)]
    # Synthetic text, deliberately corrupted for this test.
    corrupted = [
        (i, generate_text(rng, 200).replace(" ", "### "), "s0") for i in range(150, 200)
    ]
    duplicates = [
        (200, clean[0][1], "s1"),
        (201, replace_words(rng, clean[1][1], [9]), "s1"),
    ]
    contaminated = [
        (
            202,
            f"{generate_text(rng, 100)} {replace_words(rng, benchmark_text, [6, 13, 20])}",
            "s2",
        )
    ]
    edge_cases = [row for row in make_edge_case_rows(3_000) if row[0] != -9]
    labels = [(i, int(i < 150)) for i in range(200)]
    data_dir = write_tables(
        spark,
        tmp_path,
        clean + corrupted + duplicates + contaminated + edge_cases,
        labels,
        [(0, benchmark_text)],
    )

    stage_dfs = [spark.read.parquet(f"{data_dir}/documents.parquet")]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], data_dir)))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    rows = [df.collect() for df in stage_dfs]
    id_counts = [Counter(row.doc_id for row in stage_rows) for stage_rows in rows]
    assert sorted(id_counts[0] - id_counts[1]) == list(range(150, 200))
    assert sorted((id_counts[1] - id_counts[2]).elements()) == [-7, -4, 200, 201]
    assert sorted(id_counts[2] - id_counts[3]) == [202]
    words_before, words_after = (
        sum(len(split_words(row.text)) for row in stage_rows)
        for stage_rows in rows[3:5]
    )
    assert 1.4 < words_after / words_before < 1.6 and all(
        id_counts[4][i] <= 2 * id_counts[3][i] for i in id_counts[4]
    )
    assert id_counts[5] == id_counts[4] and {row.shard for row in rows[5]} == set(
        range(16)
    )


def test_empty_tables_produce_empty_shards(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], [], [])).collect()
        == []
    )
