"""Queries that run each operator with production settings on a full table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    floor,
    get,
    lit,
    posexplode,
    sha2,
    size,
    transform,
)

from bayledger.functions.numbers import clamp
from bayledger.llm import (
    chat,
    decontamination,
    jaccard,
    language,
    line_dedup,
    packing,
    pivot_search,
    sentence_pieces,
    toxicity,
    training_order,
    warc_reader,
    warc_writer,
    whitening,
)
from bayledger.llm.tasks import use_small_batches
from bayledger.llm.tokens import Encoder, get_tokenizer_path
from bayledger.workspace import materialise, create_scratch_dir


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Configure the session for large rows and read a Parquet table from ``data_dir``."""
    use_small_batches(spark)
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def build_packing_encoder() -> Encoder:
    """Build the word-level BPE encoder, with id 1 as the end-of-document token."""
    return Encoder(get_tokenizer_path("word_bpe_49k.json"), end_id=1)


def build_benchmark_index(
    spark: SparkSession, data_dir: str
) -> decontamination.BenchmarkIndex:
    items = decontamination.split_question_answer(read(spark, data_dir, "benchmark"))
    return decontamination.BenchmarkIndex(items)


def _in_fold(n_folds: int, fold: int) -> Column:
    return crc32(col("doc_id").cast("string")) % n_folds == fold


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the 25% marked ``held_out`` from training."""
    docs = read(spark, data_dir, "documents")
    is_held_out = _in_fold(4, 2)
    identifier = language.fit_language_identifier(docs.filter(~is_held_out))
    return language.identify_languages(docs, identifier).select(
        "doc_id",
        is_held_out.alias("held_out"),
        col("lang").alias("lang_pred"),
        "score",
        "rejected",
        "entropy",
    )


def training_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as shuffled token shards, then read them back as one row per slot."""
    path = create_scratch_dir(spark, "training-shards")
    encoder = Encoder(get_tokenizer_path("byte_bpe_50k.json"), end_id=50256)
    docs = read(spark, data_dir, "documents")
    training_order.write_training_shards(docs, path, encoder, key="epoch-0")
    sequences = training_order.read_training_shards(spark, path)
    return sequences.withColumn("ids_crc32", crc32("token_ids")).drop("token_ids")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, excluding the 20% marked ``held_out`` from training."""
    docs = read(spark, data_dir, "documents")
    is_held_out = _in_fold(5, 0)
    model = toxicity.fit_toxicity_model(
        docs, read(spark, data_dir, "labels").filter(~is_held_out)
    )
    scores = toxicity.score_toxicity(docs, model)
    return scores.select("doc_id", is_held_out.alias("held_out"), "score", "predicted")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 4,096-token sequences and return each piece's sequence and offset."""
    sequences = packing.pack_documents(
        read(spark, data_dir, "documents"), build_packing_encoder()
    )
    checksum = crc32("token_ids").alias("ids_crc32")
    return packing.unpack_pieces(sequences).select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset"
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of linked documents."""
    return jaccard.cluster_near_duplicates(read(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each document for benchmark contamination and report the matching item."""
    docs = read(spark, data_dir, "documents")
    return decontamination.find_leaks(docs, build_benchmark_index(spark, data_dir))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 other embeddings by inner product for each id divisible by 100."""
    vectors = pivot_search.quantise(read(spark, data_dir, "embeddings"))
    queries = vectors.filter(col("vec_id") % 100 == 0)
    return pivot_search.build_pivot_table(vectors).search(queries, k=10)


def formatted_conversations(
    spark: SparkSession, data_dir: str, more: DataFrame | None = None
) -> DataFrame:
    """Format all conversations, including any in ``more``, and return their round-trip digests.

    Conversations longer than 1,024 turns are split into multiple examples.
    """
    turns = read(spark, data_dir, "conversations")
    if more is not None:
        turns = turns.unionByName(more, allowMissingColumns=True)
    return chat.compute_conversation_digests(
        chat.format_conversations(turns, window=1024)
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as WARC archives, then read them back as one row per record."""
    path = create_scratch_dir(spark, "archives")
    warc_writer.write_warc_files(read(spark, data_dir, "pages"), path)
    return warc_reader.read_archives(spark, path).select(
        warc_writer.parse_page_id("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        warc_writer.parse_page_id("refers_to").alias("refers_to"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the runs of lines that already appeared earlier in the corpus."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    return line_dedup.remove_repeated_lines(docs, count_as="lines_removed")


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each embedding onto the top 32 whitened components and include fit diagnostics.

    Embeddings are converted to fixed point as ``floor(64 * x) + 1000000``, with the first term
    clamped to +/-2^61. ``deviation`` is exactly n² times the squared distance from the mean.
    """

    def to_fixed_point(x: Column) -> Column:
        return floor(clamp(x * 64.0, -(2.0**61), 2.0**61)) + 1_000_000

    vectors = whitening.filter_valid_vectors(read(spark, data_dir, "embeddings"))
    vectors = vectors.withColumn("vector", transform("vector", to_fixed_point))
    vectors = materialise(vectors, "fixed-point")
    model = whitening.fit_whitening(vectors, n_components=32)
    whitened = whitening.whiten(vectors, model)
    return (
        whitened.select(
            "vec_id", "whitened", model.scaled_deviation("vector").alias("deviation")
        )
        .select(
            "vec_id", "deviation", posexplode("whitened").alias("place", "whitened")
        )
        .select(
            "vec_id",
            (col("place") + 1).alias("component"),
            lit(model.moments.n).cast("long").alias("n"),
            "deviation",
            "whitened",
            get(lit(model.explained), "place").alias("explained"),
            lit(whitening.identity_error(whitened)).alias("identity_error"),
        )
    )


def sentence_piece_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip each document through SentencePiece and hash both the ids and the decoded text."""
    codec = sentence_pieces.SentencePieceCodec(
        get_tokenizer_path("piece_bpe_32k.model")
    )
    broadcast_codec = sentence_pieces.BroadcastSentencePieceCodec(spark, codec)
    ids = col("ids")
    return sentence_pieces.encode_documents(
        read(spark, data_dir, "documents"), broadcast_codec
    ).select(
        "doc_id",
        size(ids).cast("long").alias("n_tokens"),
        sha2(array_join(ids.cast("array<string>"), " "), 256).alias("ids_sha256"),
        sha2(broadcast_codec.decode(ids), 256).alias("decoded_sha256"),
    )
