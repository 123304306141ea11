"""The corpus pipeline on small made-up documents: what each stage keeps, and a run from end to end."""

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, source string, n_chars long"


def text(seed, words=80):
    return " ".join(f"w{x}" for x in random.Random(seed).sample(range(10_000), words))


A, B, C = text(1), text(2), text(3)
NEAR_A = A + " more"
SECRET = "AKIA" + "Z" * 16  # not a real key


def table(spark, rows):
    return spark.createDataFrame([(i, t, s, None if t is None else len(t)) for i, t, s in rows], SCHEMA)


def left(stage, docs):
    found = stage(docs.sparkSession, docs, "")
    assert found.columns == docs.columns
    return sorted(((r.doc_id, r.text) for r in found.collect()), key=str)


def test_quality_stage(spark):
    docs = table(spark, [(1, A, "s"), (1, A, "s"), (2, None, "s"), (3, "", None), (4, B, None), (5, "too short", "t")])
    assert left(corpus_pipeline.good_documents, docs) == [(1, A), (1, A), (4, B)]


def test_one_document_of_each_group_stays(spark):
    docs = table(spark, [(1, B, "s"), (2, A, "s"), (2, B, "s"), (5, C, "s"), (5, C, "s"), (6, None, "s"), (7, "", "s"), (None, NEAR_A, None)])
    found = left(corpus_pipeline.distinct_documents, docs)
    assert [t for _, t in found if t in (A, NEAR_A)] in ([A], [NEAR_A])
    assert [x for x in found if x[1] not in (A, NEAR_A)] == [(1, B), (5, C), (6, None), (7, "")]
    plain = table(spark, [(3, NEAR_A, "s"), (2, A, "s"), (9, A, "t"), (4, B, "s")])
    assert left(corpus_pipeline.distinct_documents, plain) == [(2, A), (4, B)]


def test_secrets_stage(spark):
    docs = table(spark, [(1, f"{A} {SECRET} b", "s"), (1, None, "s"), (2, B, None), (2, B, None)])
    assert left(corpus_pipeline.masked_documents, docs) == [(1, f"{A} [access] b"), (1, None), (2, B), (2, B)]


def test_mixing_stage(spark):
    docs = table(spark, [(i, text(i), "a") for i in range(60)] + [(100 + i, text(100 + i), "b") for i in range(20)] + [(200, None, "b"), (201, "", None)])
    found = left(corpus_pipeline.mixed_documents, docs)
    share = {s: sum((i >= 100) == (s == "b") for i, _ in found) for s in "ab"}
    assert share["a"] == pytest.approx(80 / 3, abs=1) and share["b"] == pytest.approx(160 / 3, abs=3)
    assert {i for i, _ in found if i >= 100} == set(range(100, 120))


def test_whole_run(spark, tmp_path):
    rows = [(1, A, "s"), (2, NEAR_A, "s"), (3, f"{B} {SECRET}", "s"), (4, None, "s"), (5, C, None), (6, "short", "t")]
    table(spark, rows).write.parquet(str(tmp_path / "some" / "documents.parquet"))
    packed = corpus_pipeline.run(spark, str(tmp_path / "some")).collect()
    assert {r.doc_id for r in packed} <= {1, 3, 5} and packed
    table(spark, []).write.parquet(str(tmp_path / "none" / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path / "none")).count() == 0
