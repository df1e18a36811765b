"""Tests for resuming a multi-stage pipeline after a simulated failure."""

import pytest
from pyspark.sql import functions as F

from pricehouse.llm.queries import read_documents
from pricehouse.llm.stages import run_stages


def shout(spark, docs, data_dir):
    return docs.withColumn("text", F.upper("text"))


def drop_first(spark, docs, data_dir):
    return docs.filter("doc_id > 0")


def fail_while_writing(spark, docs, data_dir):
    return docs.filter(F.assert_true(F.col("doc_id") < 2, "stopped").isNull())


@pytest.fixture
def data_dir(corpus, tmp_path):
    docs = corpus(["a", "b", "c"]).withColumn("_metadata", F.lit("extra"))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    return str(tmp_path)


@pytest.fixture
def run(spark, data_dir, target):
    def run_pipeline(**stages):
        return run_stages(
            list(stages.items()), read_documents(spark, data_dir), data_dir, target
        )

    return run_pipeline


def test_failed_run_resumes_after_last_completed_stage(run):
    with pytest.raises(Exception, match="stopped"):
        run(first=shout, second=fail_while_writing)
    results = run(first=fail_while_writing, second=drop_first)
    assert results["first"].count() == 3
    assert sorted(row.text for row in results["second"].collect()) == ["B", "C"]


def test_rejects_existing_target_when_stages_or_input_change(run, corpus, data_dir):
    run(first=shout)
    with pytest.raises(ValueError, match="new target"):
        run(earlier=drop_first, first=shout)
    corpus([(3, "d")]).write.mode("append").parquet(f"{data_dir}/documents.parquet")
    with pytest.raises(ValueError, match="new target"):
        run(first=shout)
