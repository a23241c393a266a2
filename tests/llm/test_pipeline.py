"""Stages of the corpus pipeline over odd rows whose columns share the names of results."""

import re

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline
from marquee.llm.bpe import PART_ROWS, coder


@pytest.fixture(scope="module")
def docs(odd_documents):
    return odd_documents.withColumns({"score": F.lit(0.25), "lang_pred": F.lit("own"), "first_id": F.lit(7), "n_chars": F.char_length("text").cast("long")})


def test_each_stage_keeps_columns_and_takes_odd_rows_and_none(spark, docs):
    for _, stage in pipeline.STAGES[:-1]:
        kept = stage(spark, docs, "")
        assert kept.columns == docs.columns
        assert kept.filter("not (score = 0.25 and lang_pred = 'own' and first_id = 7)").count() == 0
        assert kept.count() > 0
        assert stage(spark, docs.limit(0), "").count() == 0


def test_stages_drop_what_they_judge(spark, docs):
    known = {r.doc_id for r in pipeline.keep_known_languages(spark, docs, "").collect()}
    assert known.isdisjoint({0, 1, 2, 8})
    assert {3, 4, 5, 9, 10} <= known
    single = [r.doc_id for r in pipeline.keep_one_of_similar(spark, docs, "").collect()]
    assert single.count(3) == 1
    assert 4 not in single
    assert {0, 1, 2, 5, 9, 10} <= set(single)


def test_encoding_gives_every_row_its_ids(spark, docs, tokenizer):
    coded = pipeline.encode(spark, docs, "")
    assert coded.count() == docs.count()
    assert {r.n_tokens for r in coded.filter("doc_id < 2").collect()} == {0}


def test_each_text_is_judged_once(spark, docs, capsys):
    pipeline.keep_known_languages(spark, docs, "").explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1


def test_texts_are_exchanged_once_beside_their_lines(spark, docs, capsys):
    pipeline.drop_common_lines(spark, docs, "").explain("formatted")
    carried = [line for line in capsys.readouterr().out.splitlines() if line.startswith("Input") and "doc#" in line]
    assert carried
    assert not [line for line in carried if re.search(r"\btext#", line)]


def test_ids_are_handed_on_in_small_parts(spark, tokenizer):
    # Made-up texts.
    texts = pa.array([None if i % 9 == 0 else f"text {i}" for i in range(5 * PART_ROWS + 1)])
    both = coder(spark, tokenizer)
    for encode in (both.encode, both.encode_and_decode):
        parts = [len(part) for part in encode.func(iter([texts]))]
        assert sum(parts) == len(texts)
        assert max(parts) <= PART_ROWS
