import corpus_pipeline
import pytest


@pytest.fixture(scope="module")
def folder(spark, docs, tmp_path_factory):
    """Documents with odd rows and some made-up clean prose, and labels for the prose."""
    path = str(tmp_path_factory.mktemp("corpus"))
    prose = spark.range(100, 300).selectExpr(
        "id doc_id",
        "concat('the ', if(id % 2 = 0, 'quick fox ', 'lazy dog '), 'number ', id, ' ran over hill ', id * 7 % 90) text",
        "'en' lang",
        "concat('s', id % 3) source",
        "'x' id",
        "'y' digest",
        "'z' bits",
        "1 kept",
    )
    passage = " ".join(f"shared{i}" for i in range(60))
    # a language without trusted text, so that quality rejects none of these
    rows = [(400, f"first {passage} end"), (401, f"other words before {passage} and after"), (402, "same"), (403, "SAME")]
    rows += [(None, "nothing names this row")]
    shared = spark.createDataFrame([(*r, "xx") for r in rows], "doc_id long, text string, lang string")
    table = docs.unionByName(prose).unionByName(shared, allowMissingColumns=True).selectExpr("*", "cast(length(text) as long) n_chars")
    table.write.parquet(f"{path}/documents.parquet")
    prose.selectExpr("doc_id", "1 quality", "0 toxic").write.parquet(f"{path}/labels.parquet")
    return path


def test_stages_keep_columns_and_clean_documents(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    sizes = [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = corpus_pipeline.stored(stage(spark, docs, folder), name)
        assert kept.columns == docs.columns
        assert stage(spark, docs.limit(0), folder).count() == 0
        docs = kept
        sizes.append(docs.count())
    rows = {r.doc_id: r for r in docs.collect()}
    assert sizes == sorted(sizes, reverse=True) and None in rows
    assert len([i for i in rows if i is not None and 100 <= i < 300]) == 200
    assert 402 in rows and 403 not in rows
    assert "shared5 " in rows[400].text and rows[401].text == "other words before and after" and rows[401].n_chars == 28


def test_packed_windows_hold_all_that_was_kept(spark, folder):
    pieces = corpus_pipeline.run(spark, folder).toPandas()
    own = pieces.dropna(subset=["id"]).groupby("id")
    assert (own.length.sum() == own.doc_tokens.first()).all()
    assert pieces.groupby("sequence_id").length.sum().max() <= 2048 and 401 in own.groups


def test_rows_with_repeated_or_missing_ids_are_decided_one_by_one(spark, tmp_path):
    passage = " ".join(f"shared{i}" for i in range(60))
    rows = [(1, "loaded twice"), (1, "loaded twice"), (None, "loaded twice"), (2, "LOADED twice"), (2, "another text under this id")]
    ends = [" ".join(f"{name}{i}" for i in range(90)) for name in "abcd"]
    rows += [(i, f"{passage} {end}") for i, end in zip((3, 4, 4, None), ends)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'en' lang", "length(text) + 0L n_chars").repartition(3)
    found = docs
    for stage in (corpus_pipeline.drop_exact_copies, corpus_pipeline.drop_near_copies, corpus_pipeline.cut_repeated_passages):
        found = corpus_pipeline.stored(stage(spark, found, str(tmp_path)), "test-keys")
    kept = [(1, "loaded twice"), (2, "another text under this id"), (3, f"{passage} {ends[0]}")]
    kept += zip((4, 4, None), ends[1:])
    assert sorted(((r.doc_id, r.text) for r in found.collect()), key=str) == sorted(kept, key=str)

    # made-up prose and made-up noise; the noise has no id, or that of a clean text
    clean = [(i, f"the {'cat' if i % 3 else 'dog'} sat on the {'mat' if i % 2 else 'rug'} and slept {i}") for i in range(300)]
    noise = [(None, "#$% QZX ~~ ||| 0xF %%% @@@"), (7, "#$% QZX ~~ ||| 0xF @@@ %%%")]
    docs = spark.createDataFrame(clean + noise, "doc_id long, text string").selectExpr("*", "'en' lang")
    labels = spark.range(300).where("id != 7").selectExpr("id doc_id", "1 quality")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    left = [r.doc_id for r in corpus_pipeline.reject_low_quality(spark, docs, str(tmp_path)).collect()]
    assert None not in left and left.count(7) == 1


@pytest.mark.parametrize("last_id", [3, 2])
def test_columns_named_like_the_keys_are_kept(spark, tmp_path, last_id):
    """With ids of their own, and with a repeated one."""
    words = [" ".join(f"{name}{i}" for i in range(60)) for name in "abc"]
    rows = [(1, words[0]), (2, words[1]), (last_id, f"{words[0]} {words[2]}")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr(
        "*", "'en' lang", "0L n_chars", "'k' Row_Key", "'p' place", "'c' cut_text", "'g' gone_key", "'u' cut_key"
    )
    docs.selectExpr("doc_id", "1 quality").limit(0).write.parquet(f"{tmp_path}/labels.parquet")
    found = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        found = corpus_pipeline.stored(stage(spark, found, str(tmp_path)), "test-columns")
        assert found.columns == docs.columns
    left = found.collect()
    assert {r.text for r in left} == set(words) and {tuple(r)[4:] for r in left} == {("k", "p", "c", "g", "u")}
