"""The whole pipeline over a small table, stage by stage."""

import corpus_pipeline

#: Columns of a user's own, named like some that the operators use.
OWN = ["toxicity", "n_lines", "_key", "key", "others", "_mix_key", "_keep", "size", "odd name.x"]


def test_stages_take_effect(spark, tmp_path):
    # Invented texts: prose, one near copy, one shared line and insults made up for the test.
    prose = [" ".join(f"w{i * 37 % 101}x{j * i % 89}" for j in range(60)) for i in range(40)]
    rows = [(i, f"{t}\nA line that every single document has", "en", f"s{i % 2}", 9) for i, t in enumerate(prose)]
    rows += [(100, prose[3] + " more", "en", "s1", 9), (101, None, None, None, None)]
    toxic = [(200 + i, f"dreadful fool nasty brute {prose[i][:200]} dreadful brute", "en", "s0", 9) for i in range(40)]
    spark.createDataFrame(rows + toxic, "doc_id long, text string, lang string, source string, n_chars long"
                          ).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(r[0], 1, 0) for r in rows] + [(r[0], 0, 1) for r in toxic],
                          "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    docs = docs.select("*", *[docs["doc_id"].alias(name) for name in OWN])
    seen = {}
    for name, stage in corpus_pipeline.STAGES:
        before, docs = docs.columns, stage(spark, docs, str(tmp_path)).checkpoint()
        seen[name] = docs.collect()
        assert name == "encoding" or docs.columns == before
        assert name == "encoding" or all(r[c] == r.doc_id for r in seen[name] for c in OWN)
    assert {r.doc_id for r in seen["toxicity"]} == {r[0] for r in rows}
    assert sum("every single" in r.text for r in seen["line dedup"]) == 1
    assert {r.doc_id for r in seen["near duplicates"]} == {*range(40), 101}
    assert {r.source for r in seen["source mix"]} == {"s0", "s1"}
    assert len(seen["encoding"]) == len(seen["source mix"]) and all(r.ids for r in seen["encoding"])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == len(seen["encoding"])


def test_empty_tables_give_an_empty_result(spark, tmp_path):
    for name, schema in (("documents", "doc_id long, text string, lang string, source string, n_chars long"),
                         ("labels", "doc_id long, quality int, toxic int")):
        spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
