"""Jobs that run the corpus operators on stored tables with production settings."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwake.llm import byte_bpe, maxscore, packing, ppm, simhash, substrings
from cartwake.llm.quality import fit_quality_model
from cartwake.llm.tables import in_fold, read_table
from cartwake.llm.toxicity import fit_toxicity_model

QUALITY_THRESHOLD = 0.5
TOXICITY_THRESHOLD = 0.3
SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 3
REPEAT_WORDS = 20
SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in `tokenizer_dir`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality, holding out a quarter of the labels for evaluation."""
    documents = read_table(spark, data_dir, "documents")
    is_held_out = in_fold(4, 2)
    model = fit_quality_model(
        documents, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    return model.score(documents).withColumns(
        {"keep": F.col("score") >= QUALITY_THRESHOLD, "held_out": is_held_out}
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with PPM and unigram models trained on six of seven folds."""
    return ppm.score_documents(
        read_table(spark, data_dir, "documents"), held_out=in_fold(7, 2)
    )


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated passages; return per-document word counts and a digest of the kept words."""
    deduplicated = substrings.remove_repeats(
        read_table(spark, data_dir, "documents"), REPEAT_WORDS
    )
    normalized_text = F.regexp_replace(
        F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "
    )
    digest = F.sha2(F.trim(normalized_text), 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity with evidence, holding out a quarter of the labels."""
    documents = read_table(spark, data_dir, "documents")
    is_held_out = in_fold(4, 2)
    model = fit_toxicity_model(
        documents, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return model.score(documents).select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted, "cues", "evidence"
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, and return digests of its token ids and decoded bytes."""
    vocabulary_path = resolve_tokenizer_path("byte_bpe_50k.tiktoken", tokenizer_dir)
    vocabulary = byte_bpe.Vocabulary.from_file(vocabulary_path)
    return byte_bpe.encode(read_table(spark, data_dir, "documents"), vocabulary).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(vocabulary.serialize("ids"), 256).alias("ids_sha256"),
        F.sha2(vocabulary.decode("ids"), 256).alias("decoded_sha256"),
    )


def sequence_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into sequences; return each chunk's position and a checksum of its ids."""
    chunks = packing.tokenize_and_chunk(
        read_table(spark, data_dir, "documents"),
        resolve_tokenizer_path("byte_bpe_50k.json", tokenizer_dir),
        END_OF_DOCUMENT,
        SEQUENCE_TOKENS,
    )
    return packing.pack(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 10 nearest neighbours of every 100th embedding by quantized inner product."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", maxscore.quantize("embedding", 1024).alias("vector")
    )
    return maxscore.find_top_matches(
        vectors.filter(F.col("vec_id") % 100 == 0), vectors, k=10
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id in its near-duplicate group."""
    documents = read_table(spark, data_dir, "documents")
    groups = simhash.find_near_duplicates(
        documents, SHINGLE_WORDS, MAX_HAMMING_DISTANCE
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )
