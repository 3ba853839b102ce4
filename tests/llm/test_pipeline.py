"""The corpus pipeline from end to end, on a small corpus made up here."""

import random

import corpus_pipeline


def made_up_corpus():
    """Rows of documents and labels: toxic texts (they hold a made-up insult),
    clean ones, exact copies that differ in white space, and near copies."""
    rng = random.Random(8)
    words = ["".join(rng.choices("aeioudlmnrst", k=rng.randint(3, 8))) for _ in range(600)]
    text = lambda: " ".join(rng.choices(words, k=60))
    clean = {i: text() for i in range(400)}
    toxic = {}
    for i in range(1000, 1200):
        parts = text().split()
        parts.insert(rng.randrange(len(parts)), "grobnak")
        toxic[i] = " ".join(parts)
    copies = {2000 + i: clean[i].replace(" ", "\n", 2) for i in range(30)}
    near = {3000 + i: clean[100 + i] + " " + rng.choice(words) for i in range(30)}
    docs = [(i, t, "en", "ab"[i % 2], len(t)) for i, t in (clean | toxic | copies | near).items()]
    return docs, [(i, 1, int(i in toxic)) for i, *_ in docs], set(clean), set(toxic)


def test_toxic_texts_and_copies_go_and_clean_texts_stay(spark, scratch):
    docs, labels, clean, toxic = made_up_corpus()
    odd = [(9001, None, None, None, None), (9002, "", "en", "a", 0)]
    spark.createDataFrame(docs + odd, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    kept, documents = {}, spark.read.parquet(f"{scratch}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:3]:
        documents = corpus_pipeline.written(stage(spark, documents, scratch), "pipeline-test")
        assert documents.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        kept[name] = {r.doc_id for r in documents.select("doc_id").collect()}
    assert not kept["toxicity"] & toxic and clean <= kept["toxicity"]
    group = lambda i: i - 2000 if 2000 <= i < 3000 else i - 2900 if 3000 <= i < 4000 else i
    assert sorted(map(group, kept["near copies"] - {9001, 9002})) == sorted(clean)  # one of each group

    tokens = corpus_pipeline.run(spark, scratch).collect()
    assert {r.doc_id for r in tokens} <= kept["near copies"]
    assert all(r.n_tokens == len(r.ids) for r in tokens) and len(tokens) > 300


def test_empty_corpus_gives_no_tokens(spark, scratch):
    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    assert corpus_pipeline.run(spark, scratch).collect() == []
