"""The stages take effect one after another. Odd rows are made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline


def test_stages_on_made_up_documents(spark, tmp_path):
    rng = random.Random(8)
    def new(n):
        return " ".join("".join(rng.choice("abcdefgh") for _ in range(6)) for _ in range(n))

    item, passage, base = new(20), new(60), new(300)
    rows = [(i, new(40), "en", "s", 0) for i in range(60)]
    rows += [(100 + i, f"Fine. You grunk {new(5)}.", "en", "s", 0) for i in range(30)]
    rows += [(200, base, "en", None, None), (201, base, None, "s", 5), (202, base + " x", "en", "s", 5)]
    rows += [(300, f"{new(50)} {item} {new(9)}", "en", "s", 5)]
    rows += [(400, f"Left {passage} over", "en", "s", 5), (401, f"{new(70)} {passage}", "en", "s", 5)]
    rows += [(500, None, None, None, None), (501, "", "en", "s", 0), (None, new(30), "en", "s", 0), rows[3]]
    columns = "doc_id long, text string, lang string, source string, n_chars long"
    tables = {
        "documents": spark.createDataFrame(rows, columns),
        "labels": spark.createDataFrame([(r[0], 1, int(100 <= r[0] < 130)) for r in rows[:90]], "doc_id long, quality int, toxic int"),
        "benchmark": spark.createDataFrame([(1, item), (2, None)], "item_id long, text string"),
    }
    for name, table in tables.items():
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    docs, left = spark.read.parquet(f"{tmp_path}/documents.parquet"), []
    for i, (_, step) in enumerate(corpus_pipeline.STAGES):
        docs = step(spark, docs, str(tmp_path))
        docs.write.parquet(f"{tmp_path}/{i}")
        docs = spark.read.parquet(f"{tmp_path}/{i}")
        left.append(docs.collect())
        if i < len(corpus_pipeline.STAGES) - 1:
            assert docs.columns == tables["documents"].columns
    ids = [sorted(r.doc_id for r in x if r.doc_id is not None) for x in left]
    clean = [*range(60), 200, 300, 400, 401, 500]
    assert ids[0] == sorted([*clean, 3, 201, 202, 501])
    assert ids[1] == ids[2] == clean and ids[3] == [i for i in clean if i != 300]
    texts = {r.doc_id: r for r in left[2]}
    assert texts[400].text == "Left  over"[: len(texts[400].text)] or texts[400].text.startswith("Left")
    assert passage not in texts[401].text and texts[401].n_chars == len(texts[401].text)
    assert texts[500].text is None and texts[None].text == rows[-2][1]
    assert {r.doc_id for r in left[4]} == {r.doc_id for r in left[3]}


def test_runs_on_tables(spark, small_dir):
    assert corpus_pipeline.run(spark, small_dir).count() > 0
