import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

import corpus_pipeline
from reelstar.llm import byte_bpe
from reelstar.llm.queries import multilingual_ranks


def test_stages_hand_on_documents(spark, sf01):
    docs = given = spark.read.parquet(f"{sf01}/documents.parquet")
    sizes = [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, sf01), name)
        assert docs.dtypes == given.dtypes
        assert docs.select("doc_id").distinct().count() == docs.count()
        sizes.append(docs.count())
    assert sizes[0] > sizes[1] > sizes[2] == sizes[3] == sizes[4] > 0
    tokens = byte_bpe.decode(corpus_pipeline.encode(spark, docs, sf01), multilingual_ranks(), errors="strict")
    assert tokens.join(docs, "doc_id").where(F.col("decoded") != F.col("text")).count() == 0


def test_odd_rows_pass_through(spark, sf01):
    rows = [(None, None, None), (1, "", "a"), (2, "é" * 900, None), (3, "é" * 900 + " x", "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("kept", F.lit(1))
    for _, stage in corpus_pipeline.STAGES[1:]:
        assert stage(spark, docs, sf01).count() == 4


def test_positions_give_the_order_of_a_table_of_several_files(spark, tmp_path):
    rows = [(f, k) for f, n in enumerate([3, 400, 50, 2000]) for k in range(n)]  # larger files are read first
    for f in range(4):
        ids = [i for i, (file, _) in enumerate(rows) if file == f]
        pq.write_table(pa.table({"doc_id": ids, "text": [f"{i} word" for i in ids]}), tmp_path / f"part-{f:05}-c000.parquet")
    mixed = spark.read.parquet(str(tmp_path))
    assert [r.doc_id for r in mixed.collect()] != list(range(len(rows)))
    got = corpus_pipeline.encode(spark, mixed, "").select("doc_id", "position").collect()
    assert sorted((r.position, r.doc_id) for r in got) == [(i, i) for i in range(len(rows))]


def test_rows_loaded_twice_keep_one_text(spark, sf01):
    texts = [" ".join(f"w{k}x{i}" for i in range(120)) for k in range(3)]
    rows = [(5, texts[0]), (6, texts[1]), (None, texts[2]), (7, ""), (8, "")] * 2 + [(9, texts[1]), (5, "another text")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("n_chars", F.length("text").cast("long"))
    kept = corpus_pipeline.stored(corpus_pipeline.keep_one_of_each_group(spark, docs, sf01), "kept")
    got = corpus_pipeline.cut_repeated_passages(spark, kept, sf01).select("doc_id", "text").collect()
    assert sorted(map(tuple, got), key=str) == sorted(
        [(5, texts[0]), (5, "another text"), (6, texts[1]), (None, texts[2]), (7, ""), (8, "")], key=str)


def test_passages_of_fifty_words_go(spark, sf01):
    passage = " ".join(f"word{k % 10}" if k % 3 else f"x{k}" for k in range(52))
    assert len(passage) < 300
    rows = [(k, f"{k} start {k}\n{passage}\n{k} end") for k in range(3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.text for r in corpus_pipeline.cut_repeated_passages(spark, docs, sf01).collect()}
    assert all("word4" not in text and text.startswith(f"{k} start {k}") and text.endswith(f"{k} end") for k, text in got.items())
