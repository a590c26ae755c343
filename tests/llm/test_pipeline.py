"""The stages that turn documents into a training mix, each on rows with odd ones among them."""

import corpus_pipeline
import pytest
from pyspark.sql import functions as F
from test_text_operators import DOCS, docs, empty, rows

STAGES = dict(corpus_pipeline.STAGES)


@pytest.fixture(scope="module")
def folder(spark, rows, tmp_path_factory):
    """A data folder whose benchmark holds a passage of one document."""
    path = str(tmp_path_factory.mktemp("corpus"))
    passage = " ".join(next(r[1] for r in rows if len((r[1] or "").split()) > 60).split()[20:45])
    spark.createDataFrame([(1, passage), (2, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


@pytest.mark.parametrize("name", STAGES)
def test_stage_keeps_whole_rows(spark, docs, empty, folder, name):
    """Columns named like results of the operators pass through, and so does an empty table."""
    added = ["copies"] if name.startswith("mixing") else []
    clashing = docs.withColumns({c: F.lit("mine") for c in ("row", "kept", "fp", "n_words", "lang_pred", "n_hit", "key")})
    kept = STAGES[name](spark, clashing, folder)
    assert kept.columns == clashing.columns + added
    assert 0 < kept.count() < clashing.count()
    assert kept.drop(*added).exceptAll(clashing).isEmpty()
    assert STAGES[name](spark, empty, folder).count() == 0


def test_what_stages_reject(spark, docs, folder):
    ids = lambda df: {r.doc_id for r in df.select("doc_id").collect()}
    good = STAGES["quality rules"](spark, docs, folder)
    assert good.where("text is null or trim(text) = ''").isEmpty()
    single = STAGES["SimHash near-dedup"](spark, docs.where("length(text) > 100"), folder)
    assert single.count() == single.select(F.lower("text")).distinct().count()
    leaked = ids(docs) - ids(STAGES["benchmark decontamination"](spark, docs, folder))
    assert leaked


def test_whole_pipeline(spark, data_dir):
    mix = corpus_pipeline.run(spark, f"{data_dir}/sf0.001")
    documents = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
    assert mix.columns == [*documents.columns, "copies"]
    assert mix.where("copies not between 1 and 3").isEmpty() and mix.count() == mix.select("doc_id").distinct().count() > 0
