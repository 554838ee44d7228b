"""Build packed training sequences from raw documents using the ``saldora.llm`` operators.

Each stage takes the session, the previous stage's output and the dataset directory. All stages
except the last preserve the input columns exactly, including any extra ones. No stage truncates
long texts, and empty input produces empty output.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from saldora.llm import mixing, packing, quality
from saldora.llm.frames import carried
from saldora.llm.near_duplicates import drop_near_duplicates
from saldora.llm.queries import (
    END_ID,
    HOLDOUT_CONDITION,
    MAX_COPIES,
    MAX_PADDING,
    MIX_BUDGET,
    QUALITY_THRESHOLD,
    SEQUENCE_LENGTH,
    SOURCE_WEIGHTS,
    read_corpus,
    tokenizer_file,
)
from saldora.llm.substrings import remove_repeated_passages
from saldora.llm.words import word_count
from saldora.session import build_session, checkpoint_as_table

PASSAGE_WORDS = 50


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the dataset's labels.

    The threshold is inclusive. Null text is scored as empty text, and duplicate rows get the same
    result. If there are no usable labels, all documents are kept.
    """
    labels = read_corpus(spark, sf_dir, "labels").filter(f"not ({HOLDOUT_CONDITION})")
    model = quality.fit_quality_model(docs, labels)
    scored = quality.score_quality(docs.select(carried(docs), "text"), model)
    return scored.filter(col("score") >= QUALITY_THRESHOLD).select("row.*")


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents whose 5-word shingles overlap by 80%, keeping the lowest id.

    Duplicate rows are reduced to one. Documents with no words or a null id are always kept.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate passages of 50 or more words, keeping each in the first document containing it.

    Documents emptied by the removal are dropped, and ``n_chars`` is recomputed for modified ones.
    Null and empty texts pass through unchanged, rows that share an id are not deduplicated against
    each other, and null ids sort last.
    """
    deduplicated = remove_repeated_passages(
        docs.select(carried(docs, without=["text"]), "doc_id", "text"), PASSAGE_WORDS
    )
    remaining_docs = deduplicated.filter("n_removed = 0 or n_removed < n_words")
    fields = {name: col("row")[name] for name in docs.columns} | {"text": col("text")}
    if "n_chars" in fields:
        char_count = when(col("n_removed") > 0, length("text")).otherwise(
            fields["n_chars"]
        )
        fields["n_chars"] = char_count
    return remaining_docs.select(*(value.alias(name) for name, value in fields.items()))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents so each source's word count is proportional to its weight.

    Null is treated as a separate source. Documents with no words are included once, and duplicate
    rows get the same result.
    """
    docs_with_size = docs.select(
        carried(docs), "doc_id", "source", word_count("text").alias("size")
    )
    mix_plan = mixing.plan_mix(
        docs_with_size, SOURCE_WEIGHTS, budget=MIX_BUDGET, max_copies=MAX_COPIES
    )
    return mixing.replicate_rows(mix_plan).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise every row and pack the token chunks into padded sequences.

    Each copy of a document is packed independently. Null or empty text yields only the end token.
    """
    pieces = packing.tokenise_into_pieces(
        docs, tokenizer_file(), SEQUENCE_LENGTH, END_ID
    )
    placements = packing.place_pieces(pieces, SEQUENCE_LENGTH, MAX_PADDING)
    return packing.assemble_sequences(placements, SEQUENCE_LENGTH, pad_id=END_ID)


STAGES = [
    ("quality", keep_good_quality),
    ("near_dedup", keep_one_per_group),
    ("substring_dedup", cut_repeated_passages),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the dataset's documents, checkpointing each result as Parquet."""
    docs = read_corpus(spark, sf_dir)
    for _, stage in STAGES:
        docs = checkpoint_as_table(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output_dir", help="new folder for the sequences")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir).write.parquet(arguments.output_dir)
