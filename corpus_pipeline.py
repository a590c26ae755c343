"""Turn raw documents into a training mix, stage by stage.

Every stage takes a session, the documents that the one before kept, and the data
folder; its result is written and read again, so a lost executor repeats one stage
at most. All stages but the last return the columns they got. The last one adds
``copies``: how often a training run reads the document.

Null, empty and blank texts go in the first stage. Null sources and languages are groups of
their own. Repeated rows are judged alike, and near-dedup keeps one of them, as of all ties.
Texts are read whole, whatever their length. An empty table passes through all stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookflow.llm import decontaminate, language_id, mixing, quality_rules, simhash
from bookflow.llm.queries import table
from bookflow.session import cut_lineage, scratch_path


def packed(docs: DataFrame, *columns: str) -> DataFrame:
    """The columns a stage works on, and the whole row: no column name can clash."""
    return docs.select(*columns, F.struct("*").alias("row"))


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules of their language and source."""
    # The bounds need all measures first; measuring a text costs more than storing the result.
    path = scratch_path(spark, "measured")
    quality_rules.measure(packed(docs, "text", "lang", "source")).drop("text").write.parquet(path)
    measured = spark.read.parquet(path)
    bounds = quality_rules.upper_bounds(quality_rules.quartile_sketches(measured))
    return quality_rules.judge(measured, bounds).where("kept").select("row.*")


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that the labelled ones teach; mixtures and non-text go."""
    model = language_id.train(docs)
    if not model.languages:
        return docs
    return language_id.identify(packed(docs, "text"), model).where("lang_pred <> 'und' and score >= 0.5").select("row.*")


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose fingerprints link within two bits."""
    return simhash.keep_one(docs, simhash.near_duplicates(docs, shingle_words=3))


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that share no passage with the benchmark."""
    return decontaminate.find_leaks(packed(docs, "text"), table(spark, sf_dir, "benchmark")).where("not contaminated").select("row.*")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the mix takes, and how often; a column ``copies`` of the input is replaced."""
    plan = mixing.plan_mix(cut_lineage(mixing.add_running(cut_lineage(mixing.queue_items(docs)))))
    return mixing.with_copies(mixing.queue_items(docs, F.struct("*").alias("row")), plan).where("copies > 0").select(F.col("row").dropFields("copies").alias("row"), "copies").select("row.*", "copies")


STAGES = [
    ("quality rules", keep_good),
    ("language ID", keep_known_languages),
    ("SimHash near-dedup", keep_one_of_near_copies),
    ("benchmark decontamination", keep_uncontaminated),
    ("mixing sources to target weights", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.lower().replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
