"""The corpus pipeline over the small tables."""

import random

import corpus_pipeline


def test_pipeline_keeps_most_documents_and_packs_each_once(spark, root):
    packed = corpus_pipeline.run(spark, root)
    total = spark.read.parquet(f"{root}/documents.parquet").count()
    kept = packed.select("doc_id").distinct().count()
    assert 0.6 * total < kept < total
    assert packed.groupBy("doc_id", "start").count().where("count > 1").isEmpty()


def test_near_duplicates_are_removed_by_row(spark, root):
    words = [f"w{i}" for i in range(100)]
    text, near, other = " ".join(words), " ".join([*words[:-1], "v"]), " ".join(reversed(words))
    docs = spark.createDataFrame([(1, text), (2, near), (2, other), (3, "same"), (3, "same")], "doc_id long, text string")
    kept = corpus_pipeline.distinct_documents(spark, docs, root).collect()
    assert sorted(map(tuple, kept)) == [(1, text), (2, other), (3, "same")]


def test_texts_in_no_known_language_are_dropped(spark, root):
    # Made up for the test: word lists of two labelled languages and one without labels, and random letters.
    words = {"en": "the and of water house with green that".split(), "de": "der und von wasser haus mit grün dass".split(),
             None: "ja että vesi talo vihreä kanssa joka mutta".split()}
    rng = random.Random(8)
    rows = [(lang, " ".join(rng.choice(known) for _ in range(rng.choice([5, 40, 200]))))
            for lang, known in words.items() for _ in range(40 if lang else 5)]
    rows += [(None, " ".join("".join(rng.choices("bcdfghjklmnpqrstvwxz", k=7)) for _ in range(40))) for _ in range(5)]
    docs = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id long, lang string, text string")
    kept = corpus_pipeline.known_languages(spark, docs, root).collect()
    assert sorted(r.doc_id for r in kept) == list(range(80))
