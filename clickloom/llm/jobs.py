"""Jobs that run each corpus operator on the tables in a data directory and return per-document reports.

When an operator's output is as large as the corpus, the report contains counts and digests instead.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.llm import chat, packing, sentence_pieces, toxicity
from clickloom.llm.corpus import select_texts
from clickloom.llm.exact_dedup import exact_duplicates
from clickloom.llm.licenses import scan_licenses
from clickloom.llm.line_dedup import remove_common_blocks
from clickloom.llm.near_dedup import find_near_duplicates
from clickloom.llm.quality import score_quality
from clickloom.llm.substring_dedup import remove_repeated_passages


def read(spark: SparkSession, data_dir: str, table: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def exact_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's exact-duplicate group and text digest."""
    docs = read(spark, data_dir)
    digests = select_texts(docs).select(
        "doc_id", _digest(F.col("text")).alias("text_sha256")
    )
    return exact_duplicates(docs).join(digests, "doc_id")


def packing_report(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Report each document chunk's position in packed 2,048-token sequences, with a checksum of its token ids."""
    chunks = packing.tokenize_and_split(
        read(spark, data_dir), tokenizer_path=tokenizer_path
    )
    return packing.pack(chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def sentence_piece_report(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Report each document's token count and the digests of its token ids and decoded text."""
    return sentence_pieces.encode(
        read(spark, data_dir), model_path, round_trip=True
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        _digest(F.concat_ws(",", F.col("ids").cast("array<string>"))).alias(
            "ids_sha256"
        ),
        _digest(F.col("text")).alias("decoded_sha256"),
    )


def common_block_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document after removing the blocks of lines it shares with earlier documents."""
    cleaned = remove_common_blocks(read(spark, data_dir))
    return cleaned.withColumn("n_removed", F.size("removed_lines").cast("long"))


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate group, based on 80% similarity of four-word shingles."""
    return find_near_duplicates(read(spark, data_dir), shingle_words=4)


def chat_report(turns: DataFrame) -> DataFrame:
    """Format conversations, parse the output back and summarize each conversation.

    Digests cover whole conversations, so this report concatenates the parts that the formatter keeps separate.
    """
    turn_strings = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    part = F.struct(
        "part",
        F.array_join(turn_strings, "").alias("listing"),
        "loss_text",
        "formatted",
    )
    grouped = chat.parse_conversations(chat.format_conversations(turns)).groupBy(
        "conv_id"
    )
    conversations = grouped.agg(
        F.sum(F.size("turns")).alias("n_turns"),
        F.sort_array(F.collect_list(part)).alias("parts"),
    )
    transcript, loss_text, formatted = (
        F.array_join(f"parts.{name}", "")
        for name in ("listing", "loss_text", "formatted")
    )
    return conversations.select(
        "conv_id",
        "n_turns",
        _digest(transcript).alias("turns_sha256"),
        F.length(loss_text).cast("long").alias("loss_chars"),
        _digest(loss_text).alias("loss_sha256"),
        F.length(formatted).cast("long").alias("formatted_chars"),
        formatted.alias("formatted"),
    )


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each conversation as training text with its loss mask spans."""
    return chat.format_conversations(read(spark, data_dir, "conversations"))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's text statistics and whether they are typical for its language and source."""
    return score_quality(read(spark, data_dir))


def toxicity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a classifier chain trained on the ``labels`` table."""
    docs = read(spark, data_dir)
    return toxicity.score(docs, toxicity.train(docs, read(spark, data_dir, "labels")))


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licenses that each document mentions or quotes."""
    return (
        scan_licenses(read(spark, data_dir))
        .withColumn("n_matches", F.size("matches").cast("long"))
        .drop("matches")
    )


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the bytes removed as repeats (50+ bytes) of earlier documents, and a digest of the remaining text."""
    removed_bytes = F.col("n_bytes") - F.octet_length("kept")
    return remove_repeated_passages(read(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        removed_bytes.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        _digest(F.col("kept")).alias("kept_sha256"),
    )


def _digest(content: Column) -> Column:
    return F.sha2(content, 256)
