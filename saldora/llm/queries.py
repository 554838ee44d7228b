"""Queries that run the operators on full tables in a dataset directory and summarise the output."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import sha2

from saldora.llm import chat, main_text, mixing, packing, quality, sharding
from saldora.llm.multi_index import MultiIndex
from saldora.llm.near_duplicates import SimilarityRule, find_near_duplicate_groups
from saldora.llm.pivot_index import PivotIndex
from saldora.llm.substrings import remove_repeated_passages
from saldora.llm.vectors import is_finite_vector
from saldora.llm.words import normalise_whitespace, word_count
from saldora.session import checkpoint_as_table

# Hold out 20% of the documents from training to evaluate the classifier.
HOLDOUT_CONDITION = "crc32(cast(string(doc_id) as binary)) % 5 = 0"
QUALITY_THRESHOLD = 0.3

SHARD_COUNT, ROW_OVERHEAD_BYTES = 40, 16
SOURCE_WEIGHTS = (5, 2, 1)
MIX_BUDGET = 1.5
MAX_COPIES = 2
TOKENIZER = "byte_bpe_50k.json"
SEQUENCE_LENGTH = 1024
END_ID = 0
MAX_PADDING = 0.005
IS_QUERY, NEIGHBOURS = "vec_id % 100 = 0", 10


def read_corpus(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def tokenizer_file(tokenizer_dir: str | None = None) -> str:
    """Return the tokenizer file's path in ``tokenizer_dir``, which defaults to $TOKENIZER_DIR."""
    return str(Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / TOKENIZER)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the quality model on labels outside the holdout set, then score every document."""
    docs = read_corpus(spark, data_dir)
    labels = read_corpus(spark, data_dir, "labels")
    model = quality.fit_quality_model(docs, labels.filter(f"not ({HOLDOUT_CONDITION})"))
    return quality.score_quality(docs, model).selectExpr(
        "doc_id",
        f"{HOLDOUT_CONDITION} as held_out",
        "score",
        f"int(score >= {QUALITY_THRESHOLD}d) as predicted",
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 40 shards balanced by byte size, co-locating identical texts."""
    doc_sizes = read_corpus(spark, data_dir).selectExpr(
        "doc_id",
        f"nvl(octet_length(text), 0) + {ROW_OVERHEAD_BYTES}L as size",
        "crc32(cast(nvl(text, '') as binary)) as text_crc32",
        "xxhash64(nvl(text, '')) as group",
    )
    return sharding.assign_shards(
        checkpoint_as_table(doc_sizes), shard_count=SHARD_COUNT
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' as law",
        "shard",
        "slot",
        "int(null) as grown_shard",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled per document for a 150% budget and source weights 5, 2, 1, ..."""
    doc_sizes = read_corpus(spark, data_dir).select(
        "doc_id", "source", word_count("text").alias("size")
    )
    mix_plan = mixing.plan_mix(
        checkpoint_as_table(doc_sizes),
        SOURCE_WEIGHTS,
        budget=MIX_BUDGET,
        max_copies=MAX_COPIES,
    )
    return mix_plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies as taken",
        "source",
        "rate",
    )


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, then hash the turns and loss text parsed back from the output."""
    examples = chat.join_segments(chat.build_chat_segments(turns))
    parsed = examples.withColumns(
        {"turns": chat.parse_turns("text"), "loss": chat.extract_loss_text("segments")}
    )
    transcript = (
        r"array_join(transform(turns, t -> concat(t.role, '\n', t.text, '\n')), '')"
    )
    return parsed.selectExpr(
        "conv_id",
        "bigint(size(turns)) as n_turns",
        f"sha2({transcript}, 256) as turns_sha256",
        "bigint(length(loss)) as loss_chars",
        "sha2(loss, 256) as loss_sha256",
        "bigint(length(text)) as formatted_chars",
        "valid",
    )


def passage_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word windows that occur in an earlier document and hash the remaining text."""
    deduped = remove_repeated_passages(
        read_corpus(spark, data_dir).select("doc_id", "text"), window=13
    )
    digest = sha2(normalise_whitespace("text"), 256).alias("kept_sha256")
    return deduped.select("doc_id", "n_words", "n_removed", digest)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack tokenised documents into 1,024-token sequences and return each piece's position."""
    docs = read_corpus(spark, data_dir)
    pieces = packing.tokenise_into_pieces(
        docs, tokenizer_file(), SEQUENCE_LENGTH, END_ID
    )
    return packing.place_pieces(pieces, SEQUENCE_LENGTH, MAX_PADDING).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) as ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using 4-word shingles and an 80% similarity threshold."""
    return find_near_duplicate_groups(
        read_corpus(spark, data_dir), SimilarityRule(shingle_words=4)
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search for the 10 nearest neighbours of every 100th embedding by Euclidean distance."""
    embeddings = read_corpus(spark, data_dir, "embeddings")
    return MultiIndex.build(embeddings, k=NEIGHBOURS).search(
        embeddings.filter(IS_QUERY), NEIGHBOURS
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    pages = read_corpus(spark, data_dir, "pages")
    extracted = main_text.extract_main_text(
        pages, main_text.fit_block_classifier(pages)
    )
    return extracted.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) as n_chars"
    )


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 inner products for every 100th embedding, quantising vectors to 1/1024."""
    embeddings = read_corpus(spark, data_dir, "embeddings").filter(
        is_finite_vector("embedding")
    )
    quantised = embeddings.selectExpr(
        "vec_id", "transform(embedding, x -> floor(1024 * double(x))) as embedding"
    )
    return PivotIndex.build(quantised).search(quantised.filter(IS_QUERY), NEIGHBOURS)
