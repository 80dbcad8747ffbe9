"""Build a training mix from raw documents: ``spark-submit corpus_pipeline.py TABLES OUTPUT``.

Each stage takes the Spark session, the previous stage's output, and the input table directory. All but the
last preserve the schema of ``documents``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from tillworks.llm.decontamination import decontaminate
from tillworks.llm.jaccard import drop_near_duplicates
from tillworks.llm.mixing import mix_sources
from tillworks.llm.queries import read_table
from tillworks.llm.secret_labels import build_weakly_labelled_findings
from tillworks.llm.secret_scan import mask_secrets, train_scanner
from tillworks.llm.toxicity import drop_toxic_documents, train_toxicity
from tillworks.session import build_session
from tillworks.sources.scratch import releasing_copies, new_scratch_path


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on ``labels``. If there are no labels, keep all rows."""
    return drop_toxic_documents(
        docs, train_toxicity(docs, read_table(spark, sf_dir, "labels"))
    )


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate group. Rows with no words or a null ID are always kept."""
    return drop_near_duplicates(docs)


def without_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages matching ``benchmark`` and drop mostly contaminated documents. Rows with null text are kept."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask all secrets without dropping rows. Text that is null or contains no secrets is unchanged."""
    return mask_secrets(docs, train_scanner(build_weakly_labelled_findings(docs)))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample and upsample documents to flatten the source distribution. Null counts as its own source."""
    return mix_sources(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("jaccard_join", without_near_duplicates),
    ("decontamination", without_benchmark_passages),
    ("secret_scan", without_secrets),
    ("source_mixing", mixed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``. Each result is written to shared storage as Parquet and read back."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = new_scratch_path(spark, name)
        with releasing_copies(spark):
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, clean and mix a corpus."
    )
    parser.add_argument(
        "tables",
        help="a folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="a new folder for the training mix")
    arguments = parser.parse_args()
    run(build_session("corpus pipeline"), arguments.tables).write.parquet(
        arguments.output
    )
