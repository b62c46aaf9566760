"""The corpus pipeline's stages on small invented rows."""

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"
PASSAGE = " ".join(f"shared{i}" for i in range(60))


def rows():
    texts = {1: "the cat sat on the mat with a hat", 2: "the cat sat on the mat with a hat", 3: None, 4: "12 34",
             5: f"start one\ntwo {PASSAGE}", 6: f"other words here {PASSAGE} and an end", 7: "keep\n  my   layout"}
    out = [(i, t, "en", None, len(t or "")) for i, t in texts.items()]
    return [*out, out[-1], (None, "a row without an id", None, "s", 19)]


def test_stages(spark):
    documents = spark.createDataFrame(rows(), SCHEMA)
    for name, stage in pipeline.STAGES[:-1]:
        found = stage(spark, documents, "")
        assert found.columns == documents.columns, name
        documents = spark.createDataFrame(found.collect(), SCHEMA)
    got = {r["doc_id"]: r for r in documents.collect()}
    assert documents.count() == len(got) == 5 and set(got) == {2, 5, 6, 7, None}
    assert got[6]["text"] == "other words here and an end" and got[6]["n_chars"] == 27
    assert got[7]["text"] == "keep\n  my   layout" and got[5]["text"].endswith(PASSAGE)
    packed = pipeline.STAGES[-1][1](spark, documents, "").collect()
    assert {r["doc_id"] for r in packed} == set(got)


def test_missing_languages_are_filled_in(spark):
    # made-up rows in two languages, two of them without a given one
    texts = [(i, "the cat sat on the mat", "en") for i in range(6)] + [(i, "der hund lag unter dem tisch", "de") for i in range(6, 12)]
    given = [*texts, (20, "the mat and the cat", None), (21, "dem hund", None), (22, "99", "en")]
    documents = spark.createDataFrame([(*r, None, 0) for r in given], SCHEMA)
    got = {r["doc_id"]: r["lang"] for r in pipeline.known_language(spark, documents, "").collect()}
    assert got == {i: lang for i, _, lang in texts} | {20: "en", 21: "de"}


def test_run_applies_all_stages(spark, tmp_path):
    spark.createDataFrame(rows(), SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    packed = pipeline.run(spark, str(tmp_path)).collect()
    assert {r["doc_id"] for r in packed} == {2, 5, 6, 7, None}
    assert all(sum(r["length"] for r in packed if r["doc_id"] == i) == next(r["doc_tokens"] for r in packed if r["doc_id"] == i)
               for i in (2, 5, 6, 7))


def test_a_near_copy_does_not_take_another_document_along(spark):
    text = " ".join(f"w{i}" for i in range(400))
    rows = [(1, text), (5, text + " end"), (5, "quite another text with this id"), (9, text + " stop")]  # made-up rows that share an id
    documents = spark.createDataFrame([(i, t, "en", None, 0) for i, t in rows], SCHEMA)
    assert {(r["doc_id"], r["text"]) for r in pipeline.without_near_copies(spark, documents, "").collect()} == set(rows[:3])


def test_stages_on_an_empty_table(spark):
    documents = spark.createDataFrame([], SCHEMA)
    for _, stage in pipeline.STAGES:
        assert stage(spark, documents, "").count() == 0
