import os

import corpus_pipeline


def test_each_stage_acts_on_what_the_last_one_kept(spark, tmp_path):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    odd = spark.createDataFrame([(None, None, None, None, None), (10**6, "Write to someone@mail.example.com, a made-up address.", "en", "s", 1)], docs.schema)
    docs = docs.union(odd)
    sizes = [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, folder)
        out.write.parquet(str(tmp_path / name))
        out = spark.read.parquet(str(tmp_path / name))
        assert name == "tokens" or out.columns == docs.columns
        docs = out
        sizes.append(docs.count())
        if name == "personal_data":
            assert docs.where("doc_id = 1000000").first().text == "Write to [EMAIL], a made-up address."
    assert sizes[0] >= sizes[1] > sizes[2] > sizes[3] == sizes[4] == sizes[5] > 0.7 * sizes[0]
    assert docs.where("doc_id IS NULL").count() == 1
