"""The stages of a corpus pipeline in a row, over small made-up documents."""

from __future__ import annotations

from taxilens.llm import jobs, quality

PROSE = "the river runs past old mills and quiet fields where birds rest before the long night comes again to us".split()


def test_stages_keep_clean_documents_and_their_columns(spark, scratch):
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    texts = {i: " ".join(PROSE[i % 7 :] + [f"place{i}x{k}" if k % 3 else PROSE[k % 20] for k in range(60)]) + "." for i in range(40)}
    junk = {100 + i: "WIN!! " * (50 + i) for i in range(20)}
    copies = {200: texts[1] + " more", 201: texts[2]}
    contact = {300: texts[39].replace("place39x1 ", "mail a.b@example.org now ")}
    rows = [(key, text, "en", "web", len(text)) for key, text in (texts | junk | copies | contact).items()] + [(400, None, None, None, None)]
    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint"
    docs = spark.createDataFrame(rows, schema)
    labels = spark.createDataFrame([(i, int(i < 100)) for i in (*range(0, 40, 2), *range(100, 120, 2))], "doc_id bigint, quality int")
    labels.write.parquet(f"{scratch}/labels.parquet")
    try:
        kept = []
        for stage in (jobs.quality_stage, jobs.near_copies_stage, jobs.personal_data_stage):
            stage(spark, docs, scratch).write.parquet(f"{scratch}/{stage.__name__}")
            docs = spark.read.parquet(f"{scratch}/{stage.__name__}")
            assert docs.columns == [field.split()[0] for field in schema.split(", ")]
            kept.append({row["doc_id"]: row["text"] for row in docs.collect()})
        good, single, hidden = kept
        assert set(texts) <= set(good) and not set(junk) & set(good)
        assert set(texts) <= set(single) and not set(copies) & set(single)
        assert set(hidden) == set(single) and all(hidden[i] == texts[i] for i in range(39))
        assert not any("@" in (text or "") for text in hidden.values())
        packed = jobs.pack_stage(spark, docs, scratch).select("doc_id").distinct().count()
        assert packed == len(hidden)
        assert jobs.near_copies_stage(spark, docs.limit(0), scratch).count() == 0
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)


def test_quality_measures_each_text_once(spark):
    docs = spark.createDataFrame([(i, " ".join(PROSE[i:]), "en", "web") for i in range(9)], "doc_id bigint, text string, lang string, source string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(9)], "doc_id bigint, quality int")
    model, _ = quality.fit_quality(spark, docs, labels)
    plan = quality.keep_good(spark, docs, model)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython [") == 1
