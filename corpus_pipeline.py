"""Five-stage pipeline that turns raw documents into a packing plan for training sequences.

Each stage takes a Spark session, the previous stage's output and the corpus directory. All stages but the last
return the ``documents`` schema and ignore extra columns. Empty input produces empty output.
"""

import argparse
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.llm.decontamination import drop_contaminated
from hazeline.llm.packing import pack_sequences
from hazeline.llm.pii import fit_tagger, mask_pii, generate_synthetic_examples
from hazeline.llm.quality import QUALITY_THRESHOLD
from hazeline.llm.queries import quality_model
from hazeline.llm.tables import DOCUMENT_COLUMNS, load
from hazeline.llm.text_dedup import drop_near_duplicates
from hazeline.llm.tokens import count_tokens
from hazeline.session import build_session
from hazeline.sources.files import Location
from hazeline.workspace import run_folder


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a text quality classifier trained on the corpus labels. Null text is scored as empty."""
    input_df = docs.select(F.struct(*DOCUMENT_COLUMNS).alias("row"), "text")
    return (
        quality_model(spark, sf_dir)
        .score(input_df, ("row",))
        .filter(F.col("score") >= QUALITY_THRESHOLD)
        .select("row.*")
    )


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, by lowest ID. Rows with no words or a null ID are always kept."""
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Rows with null or empty text are kept."""
    return drop_contaminated(
        docs.select(*DOCUMENT_COLUMNS), load(spark, sf_dir, "benchmark")
    )


def mask_people(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII with placeholders such as ``<EMAIL>`` and recompute ``n_chars``. Preserves all rows and null text."""
    masked_df = mask_pii(
        docs.select(*DOCUMENT_COLUMNS), fit_tagger(generate_synthetic_examples(docs))
    )
    return masked_df.withColumn(
        "n_chars", F.coalesce(F.length("text").cast("bigint"), "n_chars")
    )


def plan_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Count tokens per document, treating null text as empty, and pack the documents into sequences."""
    return pack_sequences(count_tokens(docs))


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_each_class),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", mask_people),
    ("packing", plan_sequences),
]


def run_pipeline_stages(
    spark: SparkSession, sf_dir: str, destination: str
) -> DataFrame:
    """Run the stages in order, materializing each as Parquet in ``<destination>/<stage>``, and return the last output.

    Output is staged and renamed only once complete, so an interrupted job resumes after its last completed stage.
    """
    df = load(spark, sf_dir, "documents")
    output_dir = Location(spark, destination)
    for name, stage in STAGES:
        if not (output_dir / name).exists():
            staging_dir = output_dir / f"_drafts/{name}-{uuid.uuid4().hex}"
            stage(spark, df, sf_dir).write.parquet(staging_dir.path)
            staging_dir.move_to(output_dir / name)
        df = spark.read.parquet((output_dir / name).path)
    return df


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on ``sf_dir``, writing stage outputs to the shared workspace, and return the packing plan."""
    return run_pipeline_stages(spark, sf_dir, run_folder(spark, "corpus"))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "corpus",
        help="a folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("destination", help="the folder for the result of each stage")
    arguments = parser.parse_args()
    run_pipeline_stages(
        build_session("corpus pipeline"), arguments.corpus, arguments.destination
    )
