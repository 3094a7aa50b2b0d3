"""Predefined corpus queries. Each applies one operator to the full ``documents`` table in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm import bpe, mixing, packed_tokens
from tillbook.llm.block_naming import mark_exact_copies, normalize_white_space
from tillbook.llm.documents import read_documents, text_or_empty
from tillbook.llm.line_templates import drop_template_lines
from tillbook.llm.near_duplicates import mark_near_copies
from tillbook.llm.pseudonyms import pseudonymise
from tillbook.llm.quality import apply_quality_rules
from tillbook.llm.repeated_passages import remove_repeated_passages
from tillbook.llm.tile_links import SimilarityConfig
from tillbook.llm.token_counts import count_tokens
from tillbook.llm.vocabulary import get_tokenizer_path
from tillbook.scratch import create_scratch_dir

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
SOURCE_WEIGHTS = (5, 2, 1)
PSEUDONYM_SECRET_CONF = "spark.tillbook.pseudonyms.secret"

_PUBLIC_TRIAL_KEY = "a key for trials, known to everyone"
_CONTEXT_TOKENS = 512
_EOS_TOKEN_ID = 2


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text with its PII pseudonymised, along with the replaced spans.

    The key is read from the Spark config ``spark.tillbook.pseudonyms.secret``. If it is unset, a public
    trial key is used, so anyone can recover the original values.
    """
    key = spark.conf.get(PSEUDONYM_SECRET_CONF, _PUBLIC_TRIAL_KEY).encode()
    pseudonymised = pseudonymise(read_documents(spark, data_dir), key)
    return pseudonymised.select(
        "doc_id",
        "text",
        F.size("pii_spans").cast("long").alias("n_replaced"),
        "pii_spans",
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, counts of source boilerplate, and whether it passes the quality rules."""
    return apply_quality_rules(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        F.size("removed_lines").cast("long").alias("n_removed_lines"),
        "n_removed_words",
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates after whitespace normalisation and flag the document to keep in each group."""
    docs = read_documents(spark, data_dir).select(
        "doc_id",
        "text",
        F.sha2(normalize_white_space(text_or_empty()), 256).alias("text_sha256"),
    )
    return mark_exact_copies(docs).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates at 85% five-word shingle similarity and flag the document to keep in each cluster."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return mark_near_copies(docs, SimilarityConfig(percent=85)).select(
        "doc_id", "n_shingles", "component_id", "kept"
    )


def documents_without_template_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines whose template recurs across documents, returning the cleaned text and removed line count."""
    cleaned = drop_template_lines(read_documents(spark, data_dir))
    return cleaned.select(
        "doc_id", "text", F.size("removed_lines").cast("long").alias("n_removed_lines")
    )


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count and SHA-256 digests of its token ids and decoded text."""
    return bpe.encode_and_decode(
        read_documents(spark, data_dir), get_tokenizer_path(WORD_TOKENIZER)
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds a 512-token context window."""
    docs = read_documents(spark, data_dir).withColumn(
        "n_bytes", F.octet_length(text_or_empty()).cast("long")
    )
    token_counts = count_tokens(docs, get_tokenizer_path(BYTE_TOKENIZER))
    return token_counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > _CONTEXT_TOKENS).alias("over_limit"),
    )


def packed_token_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as bit-packed token files, then read back each document's offset, token count and checksum."""
    path = f"{create_scratch_dir(spark, 'tokens')}/corpus"
    packed_tokens.write_tokens(
        read_documents(spark, data_dir),
        path,
        get_tokenizer_path(WORD_TOKENIZER),
        _EOS_TOKEN_ID,
    )
    return packed_tokens.read_tokens(spark, path).select(
        "doc_id",
        "start",
        F.size("ids").cast("long").alias("n_tokens"),
        F.col("crc32").alias("ids_crc32"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sampled word count per document, using round-robin source weights 5, 2, 1 and at most three epochs."""
    docs = read_documents(spark, data_dir)
    return mixing.plan_mix(
        docs, mixing.assign_round_robin_weights(docs, SOURCE_WEIGHTS)
    ).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (F.col("size") * F.col("copies")).alias("taken"),
        "source",
        "copies",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicated 400-byte substrings, returning the remaining text, its digest and removal counts.

    ``n_bytes`` is the length before removal. The digest covers the raw remaining bytes, whereas ``text``
    contains U+FFFD wherever a removal split a multi-byte character.
    """
    docs = read_documents(spark, data_dir).withColumn(
        "n_bytes", F.octet_length(text_or_empty()).cast("long")
    )
    return remove_repeated_passages(docs).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept_bytes")).alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
        "text",
    )
