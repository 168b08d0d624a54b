"""The corpus pipeline on a small table with odd rows."""

import corpus_pipeline


def test_stages_keep_columns_and_take_effect(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    odd = spark.createDataFrame([(10**6, None, None, None, None), (10**6 + 1, "", "en", "new", 0)], docs.schema)
    # A made-up credential, in a document that is otherwise like the others.
    secret = docs.where("length(text) > 500").limit(1).selectExpr(
        f"{10**6 + 2} as doc_id", "concat(text, ' password=made0up0value') as text", "lang", "source", "n_chars")
    docs, sizes = docs.union(odd).union(secret).cache(), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, sf0001).cache()
        assert after.columns == docs.columns, name
        sizes.append((docs.count(), after.count()))
        docs = after
    (a, b), (_, c), (d, e), (_, f) = sizes
    assert b < a and c < b and d == e and f > e
    assert docs.where("text like '%made0up0value%'").count() == 0
    assert corpus_pipeline.STAGES[-1][1](spark, docs, sf0001).select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()
