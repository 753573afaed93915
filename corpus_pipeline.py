"""From raw documents to packed training sequences, in five stages.

Each stage consumes the full output of the previous one. All but the last preserve the schema of
the documents table, so the corpus can be inspected or used after any of them. No stage truncates
long texts, and empty input always produces empty output. Extra columns may have any names: the
filter stages pass them through, and packing ignores them.

    spark-submit corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from bayledger.llm import (
    decontamination,
    jaccard,
    language,
    line_dedup,
    packing,
    queries,
)
from bayledger.llm.tasks import use_small_batches
from bayledger.session import build_session
from bayledger.workspace import ScratchSpace


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language identifier on the labelled documents and drop those matching no language.

    Texts that are null, empty or have no letters are dropped, and rows with a null ``lang`` are
    excluded from training. Each row is classified independently on its full text, so IDs may be
    null or duplicated. A tie between languages does not drop the row. Extra columns are preserved,
    and empty input produces empty output.
    """
    use_small_batches(spark)
    return language.drop_rejected(docs, language.fit_language_identifier(docs))


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate repeated sequences of lines and drop any documents left empty as a result.

    The occurrence in the document with the lowest ID is kept, with ties broken by text hash. Null
    or empty texts and rows with a null ID pass through unchanged, and duplicate rows get identical
    edits. Long texts are processed in full. Extra columns are preserved, ``n_chars`` is recomputed,
    and empty input produces empty output.
    """
    deduplicated_df = line_dedup.remove_repeated_lines(docs, drop_emptied=True)
    if "n_chars" not in docs.columns:
        return deduplicated_df
    return deduplicated_df.withColumn("n_chars", length("text").cast("long"))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near duplicates, keeping the document with the lowest ID in each cluster.

    Clusters are built from both the input texts and the originals in ``sf_dir``, because line
    deduplication removes exactly the lines that near duplicates share. Duplicate rows collapse to
    one. Null or empty texts and null IDs never match, and long texts are compared in full. Extra
    columns are preserved, and empty input produces empty output.
    """
    return jaccard.drop_near_duplicates(
        docs, uncut=queries.read(spark, sf_dir, "documents")
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark in ``sf_dir``.

    Null and empty texts count as uncontaminated, and long texts are searched in full. Each row is
    checked independently, so there are no ties and IDs may be null or duplicated. Extra columns are
    preserved, and empty input produces empty output.
    """
    use_small_batches(spark)
    return decontamination.drop_contaminated(
        docs, queries.build_benchmark_index(spark, sf_dir)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences of up to 4,096 tokens, each a row of token IDs and ``doc_ids``.

    A null or empty text encodes to just the end token, and long texts are split into chunks. Every
    row is packed, even with a null or duplicate ID, and ties in length are broken by ID. Extra
    columns are ignored, and empty input produces empty output.
    """
    use_small_batches(spark)
    return packing.pack_documents(docs, queries.build_packing_encoder())


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", cut_repeated_lines),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in the data directory ``sf_dir``.

    Each stage's output is materialised as Parquet under ``spark.checkpoint.dir``, so losing an
    executor never triggers recomputation of an earlier stage.
    """
    docs = queries.read(spark, sf_dir, "documents")
    *filter_stages, (last_name, last_stage) = STAGES
    with ScratchSpace(spark) as scratch:
        for name, stage in filter_stages:
            docs = scratch.table(stage(spark, docs, sf_dir), name)
        return scratch.result(last_stage(spark, docs, sf_dir), last_name)


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the packed sequences")
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    args = parser.parse_args()
    run(build_session(args.local), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
