"""Transform raw documents into shuffled training blocks using five ``firmograph.llm`` stages.

Each stage is checkpointed as Parquet under ``spark.checkpoint.dir`` and read back by the next, so
losing an executor recomputes at most part of one stage. All stages process full texts of any length
and accept empty input. All but the last preserve their input columns, including any extra ones.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from firmograph.llm.boilerplate import filter_boilerplate
from firmograph.llm.decontamination import decontaminate
from firmograph.llm.languages import fit_languages, filter_by_language
from firmograph.llm.mixing import assign_cyclic_weights, plan_mix
from firmograph.llm.near_duplicates import drop_near_duplicates
from firmograph.llm.queries import HELD_OUT, read_corpus
from firmograph.session import build_session
from firmograph.sources.scratch import scratch_folder, scratch_scope


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are not classified as one of the corpus languages.

    Texts that are null, empty or contain no letters are dropped. Rows with a null ``lang`` are
    excluded from training but still classified. Duplicate rows and null ids are classified as usual.
    """
    return filter_by_language(
        docs, fit_languages(docs.filter(f"({HELD_OUT}) IS NOT TRUE"))
    )


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines per source and drop documents that contain only boilerplate.

    A null source forms its own group, duplicate texts count once, and null and empty texts are kept.
    """
    return filter_boilerplate(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near duplicates.

    Rows are also deduplicated by id. Rows with a null id or no words never match other rows.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_overlaps(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from the benchmark in ``sf_dir``.

    Each row is checked independently, even with a null or duplicate id. Null and empty texts are kept.
    """
    return decontaminate(docs, read_corpus(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Build training blocks by shard and slot, assigning source weights 1, 2 and 3 round-robin.

    The null source sorts last, duplicate rows count once, and null and blank texts produce no output.
    """
    return plan_mix(docs, assign_cyclic_weights(docs)).blocks()


STAGES = [
    ("language_id", identify_languages),
    ("line_dedup", remove_boilerplate),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_overlaps),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the training blocks."""
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        checkpoint_path = scratch_folder(spark, name).path
        with scratch_scope():
            result = stage(spark, docs, sf_dir)
            result.write.parquet(checkpoint_path)
        docs = spark.read.schema(result.schema).parquet(checkpoint_path)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training blocks."
    )
    parser.add_argument(
        "tables", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output", help="new folder for the blocks, with a sub-folder per shard"
    )
    args = parser.parse_args()
    blocks = run(build_session("corpus pipeline"), args.tables).repartition("shard")
    blocks.sortWithinPartitions("shard", "slot").write.parquet(
        args.output, partitionBy="shard"
    )


if __name__ == "__main__":
    main()
