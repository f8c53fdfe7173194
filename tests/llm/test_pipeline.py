"""The whole way from documents to token ids, over tables that the test writes."""

from __future__ import annotations

import random

import numpy as np

import corpus_pipeline
from salesmart.llm import byte_bpe, queries

from .conftest import made_up_text

COLUMNS = "doc_id long, text string, n_chars long, holds_last string, kept_id long, leaked int, component_id long, row int"


def write(spark, folder, texts, labels, items):
    rows = [(i, t, len(t or ""), "h", 1, 2, 3, 4) for i, t in texts]
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")


def test_from_documents_to_ids(spark, tmp_path, tokenizers):
    rng = random.Random(4)
    good = [made_up_text(rng, 80) for _ in range(300)]
    item, line = made_up_text(rng, 30), made_up_text(rng, 9)
    texts = dict(enumerate(good))
    texts |= {i: "!!!! ".join(["$$"] * 60) + str(i) for i in range(300, 400)}  # junk
    texts |= {400: good[0], 401: f"{good[1]} {item} {good[2]}", 402: " " * 1_200_000, None: good[3] + " more words"}
    texts |= {i: f"{texts[i]}\n{line}" for i in (10, 11, 12)}
    labels = [(i, int(i < 300)) for i in range(400)]
    write(spark, tmp_path, texts.items(), labels, [(1, item)])
    found = {r["doc_id"]: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert 0 not in found and 401 not in found and 400 in found
    assert not [i for i in found if i is not None and 300 <= i < 400]
    assert len(set(range(1, 300)) - set(found)) < 10 and None in found
    encoding = byte_bpe.load_encoding(f"{tokenizers}/byte_bpe_multi_50k.tiktoken")
    for i, row in found.items():
        ids = np.frombuffer(row["ids"], "<u4")
        assert len(ids) == row["n_tokens"] and byte_bpe.decode(encoding, ids) == bytes(row["decoded"])
    assert bytes(found[12]["decoded"]).decode() == texts[12]
    assert line.strip() not in bytes(found[10]["decoded"]).decode()


def test_empty_tables(spark, tmp_path):
    write(spark, tmp_path, [], [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
    assert queries.quality_scores(spark, str(tmp_path)).collect() == []
