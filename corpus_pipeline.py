"""Convert raw documents to training sequences: filter, deduplicate, decontaminate and pack.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the output of the previous stage and
``sf_dir`` is the data directory containing ``documents``, ``labels`` and ``benchmark``. Every stage
except the last preserves its input columns. See each stage's underlying operator for how it
handles nulls, duplicate rows and empty tables.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length, lit

from aislecast.llm.decontamination import drop_contaminated
from aislecast.llm.jaccard_join import drop_near_duplicates
from aislecast.llm.line_dedup import drop_repeated_lines
from aislecast.llm.packing import pack_documents
from aislecast.llm.queries import read_corpus_table, fit_corpus_classifier
from aislecast.llm.site_quality import Sites, filter_by_quality
from aislecast.llm.stages import stored, temporary_tables
from aislecast.session import build_session
from aislecast.sources.folders import exists, publishing


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the classifier rejects as low quality, toxic or missing text."""
    return filter_by_quality(
        docs, fit_corpus_classifier(spark, sf_dir), Sites.from_columns()
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines within edit distance 1 of an earlier line, dropping documents left empty.

    ``n_chars`` is recomputed. Documents whose text was already null or blank are kept.
    """
    return drop_repeated_lines(docs).withColumn("n_chars", length("text").cast("long"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the earliest document per near-duplicate cluster. Documents with no words are kept."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a word 10-gram, or an entire shorter item, from the benchmark."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into token ID sequences with power-of-two lengths, up to 1024."""
    metadata_columns = {"offset": lit(0).cast("long"), "ids_crc32": crc32("ids")}
    return pack_documents(docs).withColumns(metadata_columns)


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", remove_repeated_lines),
    ("ngram_jaccard_join", remove_near_duplicates),
    ("benchmark_decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing intermediate Parquet to the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *upstream_stages, (_, final_stage) = STAGES
    with temporary_tables(spark) as materialize:
        for _, stage in upstream_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return stored(final_stage(spark, docs, sf_dir))


def run_resumably(spark: SparkSession, sf_dir: str, work_folder: str) -> DataFrame:
    """Run the pipeline like ``run``, checkpointing each stage's output in ``work_folder``.

    A stage's output is published only when complete. A rerun resumes after the last such stage.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        checkpoint_dir = f"{work_folder}/{name}"
        if not exists(spark, checkpoint_dir):
            with publishing(spark, checkpoint_dir) as staging_dir:
                stage(spark, docs, sf_dir).write.parquet(staging_dir)
        docs = spark.read.parquet(checkpoint_dir)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run or resume the pipeline from the command line and print each stage's output row count."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training sequences."
    )
    parser.add_argument(
        "--data-dir", required=True, help="holds documents, labels and benchmark"
    )
    parser.add_argument(
        "--work-folder", required=True, help="gets one subfolder per stage"
    )
    args = parser.parse_args(argv)
    spark = build_session()
    run_resumably(spark, args.data_dir, args.work_folder)
    print("documents", read_corpus_table(spark, args.data_dir, "documents").count())
    for name, _ in STAGES:
        print(name, spark.read.parquet(f"{args.work_folder}/{name}").count())


if __name__ == "__main__":
    main()
