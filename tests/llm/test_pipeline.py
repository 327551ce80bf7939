"""The corpus pipeline's filtering stages, each on rows that the test adds to real ones."""

import os

import pytest

import corpus_pipeline
from hexfleet.llm import jobs

ODD = 10_000_000


@pytest.fixture(scope="module")
def given(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    docs = jobs.read_table(spark, data_dir, "documents").select(corpus_pipeline.COLUMNS)
    return data_dir, docs


def with_texts(spark, docs, texts):
    """The documents and one more for each of the texts, from number ``ODD`` on."""
    rows = [(ODD + i, text, None, "made-up", 0) for i, text in enumerate(texts)]
    return docs.unionByName(spark.createDataFrame(rows, docs.schema))


def ids(found):
    assert found.columns == corpus_pipeline.COLUMNS
    return {r["doc_id"] for r in found.select("doc_id").collect()}


def test_texts_in_no_language_go(spark, given):
    data_dir, docs = given
    english = docs.filter("lang = 'en'").orderBy("doc_id").first()["text"]
    found = ids(corpus_pipeline.keep_known_languages(spark, with_texts(spark, docs, [None, "", "12 34 !", english]), data_dir))
    assert found & set(range(ODD, ODD + 9)) == {ODD + 3}
    assert len(found) >= 0.9 * docs.count()


def test_one_of_each_group_of_copies_stays(spark, given):
    data_dir, docs = given
    text = " ".join(f"word{i}" for i in range(200))
    copies = [text, text, text.replace("word7 ", "other "), text.upper(), None, None, ""]
    found = ids(corpus_pipeline.keep_one_copy(spark, with_texts(spark, docs.limit(0), copies), data_dir))
    # Texts without words are copies of nothing.
    assert found == {ODD, ODD + 4, ODD + 5, ODD + 6}


def test_documents_with_benchmark_items_go(spark, given):
    data_dir, docs = given
    item = jobs.read_table(spark, data_dir, "benchmark").orderBy("item_id").first()["text"]
    texts = [f"before {item} after", " ".join(item.split()[:4]), None]
    assert ids(corpus_pipeline.drop_leaks(spark, with_texts(spark, docs.limit(0), texts), data_dir)) == {ODD + 1, ODD + 2}
