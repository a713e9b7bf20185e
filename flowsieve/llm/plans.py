"""Plans that run each corpus operator with default settings on a folder's `documents` table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, sha2, size

from flowsieve.llm.attribution import (
    TokenOverlapPolicy,
    attribute_tokens,
    split_sentences,
)
from flowsieve.llm.digest_index import DigestIndex
from flowsieve.llm.divergence import check_quality
from flowsieve.llm.documents import DOCUMENTS, LABELS
from flowsieve.llm.learning import in_fold, get_consistent_labels
from flowsieve.llm.licences import scan_licences
from flowsieve.llm.mixing import mix_sources, tempered_weights
from flowsieve.llm.packing import bucket_sequences, tokenize_and_chunk
from flowsieve.llm.preferences import classify_quality
from flowsieve.llm.repeats import remove_duplicate_substrings
from flowsieve.llm.simhash import group_near_duplicates
from flowsieve.llm.tokenizer import read_tokenizer
from flowsieve.llm.toxicity import score_toxicity, train_toxicity
from flowsieve.workspace import resolve_output_folder

SHINGLE_WORDS = 4
MAX_HAMMING_DISTANCE = 4
MIN_REPEAT_BYTES = 400
SOURCE_EXPONENT = 0.5
SEQUENCE_LENGTH = 2048
END_OF_DOCUMENT = 1
TOXICITY_THRESHOLD = 0.3


def divergence_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Check each document's quality by length, repetition and divergence from typical prose."""
    return check_quality(DOCUMENTS.read(spark, folder))


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate group."""
    docs = DOCUMENTS.read(spark, folder)
    return group_near_duplicates(docs, SHINGLE_WORDS, MAX_HAMMING_DISTANCE).drop(
        "row_key"
    )


def licence_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Label each document with the licences it mentions."""
    return scan_licences(DOCUMENTS.read(spark, folder)).drop("notices")


def binary_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Pack the documents into unpadded sequences whose lengths are powers of two."""
    return bucket_sequences(
        build_checksummed_chunks(DOCUMENTS.read(spark, folder)).drop("ids")
    )


def build_checksummed_chunks(docs: DataFrame) -> DataFrame:
    """Tokenize and chunk documents with default settings, adding a CRC-32 of each chunk's ids."""
    chunks = tokenize_and_chunk(
        docs, read_tokenizer(), END_OF_DOCUMENT, SEQUENCE_LENGTH
    )
    checksum = crc32("ids").alias("ids_crc32")
    return chunks.select("doc_id", "start", "length", checksum, "doc_tokens", "ids")


def preference_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Train a quality classifier on two thirds of the labels and score every document."""
    held_out = in_fold(1, 3)
    labels = get_consistent_labels(
        LABELS.read(spark, folder).filter(~held_out), "quality"
    )
    scored = classify_quality(DOCUMENTS.read(spark, folder), labels)
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", "predicted", "strength"
    )


def exact_copies(
    spark: SparkSession, folder: str, index: str | None = None
) -> DataFrame:
    """Flag exact duplicates by adding documents to the digest index at `index`, or a new one."""
    digest_index = DigestIndex.open(resolve_output_folder(spark, index, "digest-index"))
    return digest_index.admit(DOCUMENTS.read(spark, folder)).drop("row_key")


def sentence_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokenize each document as a whole and count the tokens attributed to each sentence."""
    docs = DOCUMENTS.read(spark, folder)
    sentences = split_sentences(col("text"))
    return attribute_tokens(
        docs, sentences, read_tokenizer(), TokenOverlapPolicy.LARGEST
    )


def toxic_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Train on 75% of the toxicity labels, then score every document and flag its toxic spans."""
    docs = DOCUMENTS.read(spark, folder)
    held_out = in_fold(2, 4)
    labels = get_consistent_labels(
        LABELS.read(spark, folder).filter(~held_out), "toxic"
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int")
    return score_toxicity(docs, train_toxicity(docs, labels)).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "spans",
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Report how much text substring deduplication removes from each document."""
    return remove_duplicate_substrings(
        DOCUMENTS.read(spark, folder), MIN_REPEAT_BYTES
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Resample and shuffle the corpus, weighting each source by the square root of its size."""
    mixture = mix_sources(
        DOCUMENTS.read(spark, folder), tempered_weights(SOURCE_EXPONENT)
    )
    return mixture.select("document.*", *mixture.drop("document").columns)
