"""Pipeline that converts raw documents into packed training sequences.

    python corpus_pipeline.py DATA_DIR OUTPUT_DIR

Each stage consumes the previous stage's output, and all but the last preserve the `documents`
schema. This module is part of `cartwake.llm`.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwake.llm import jobs, packing, simhash, substrings
from cartwake.llm.quality import fit_quality_model
from cartwake.llm.tables import read_table, settle
from cartwake.llm.toxicity import fit_toxicity_model
from cartwake.session import build_session
from cartwake.storage import scratch_space


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that the co-trained classifier accepts.

    Rows are scored independently, with nulls treated as empty. Without labels, all rows are kept.
    """
    model = fit_quality_model(docs, read_table(spark, sf_dir, "labels"))
    return model.keep(docs, jobs.QUALITY_THRESHOLD)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a vote of their nearest labelled neighbours.

    Rows are scored independently, with null text treated as empty. Without labels, all rows are
    kept.
    """
    model = fit_toxicity_model(docs, read_table(spark, sf_dir, "labels"))
    return model.keep(docs, jobs.TOXICITY_THRESHOLD)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ID in each SimHash cluster. Texts with no words form a single cluster.

    IDs are unique after this stage: rows with a null ID are dropped, and rows that share an ID are
    deduplicated by keeping the text that sorts last.
    """
    return simhash.without_near_duplicates(
        docs, jobs.SHINGLE_WORDS, jobs.MAX_HAMMING_DISTANCE
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated passages after their first occurrence and recompute `n_chars`.

    Documents are kept even if all their text is removed, and null text stays null.
    """
    deduplicated_df = substrings.deduplicate_text(docs, jobs.REPEAT_WORDS)
    return deduplicated_df.withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token `ids` and position in a packed sequence.

    Null or empty text yields a single chunk containing only the end-of-document token.
    """
    tokenizer_path = jobs.resolve_tokenizer_path("byte_bpe_50k.json")
    chunks_df = packing.tokenize_and_chunk(
        docs, tokenizer_path, jobs.END_OF_DOCUMENT, jobs.SEQUENCE_TOKENS
    )
    return packing.pack(
        chunks_df.withColumn("ids_crc32", F.crc32("ids")), jobs.SEQUENCE_TOKENS
    )


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to `documents`, materializing each result to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = settle(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output_dir", help="a new folder for the sequences")
    args = parser.parse_args()
    spark = build_session()
    with scratch_space(spark):
        packing.sequences(run(spark, args.data_dir)).write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
