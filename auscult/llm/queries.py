"""Entry points that run each operator with its production settings on a full table in a data directory."""

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auscult.llm.bpe import encode_and_decode
from auscult.llm.grid_join import find_near_duplicate_vectors
from auscult.llm.jaccard import jaccard_join
from auscult.llm.language_model import compute_backoff_scores
from auscult.llm.languages import fit_language_dictionaries, identify_languages
from auscult.llm.licenses import license_report
from auscult.llm.mixing import build_mixing_plan
from auscult.llm.neighbours import nearest_neighbours
from auscult.llm.pii import pseudonymise
from auscult.llm.urls import fit_url_model, classify_urls
from auscult.sources.tables import read_table

logger = logging.getLogger(__name__)

KEY_SETTING = "spark.auscult.pseudonym.secret"
DEMO_KEY = "a public key for trial runs"

MIX_CONFIG = {"weights": (3, 1, 2), "total_epochs": 1.5, "max_epochs": 2}

URL_RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}


def read_documents(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    """Read the ``documents`` table with ``doc_id``, ``text`` and any extra columns."""
    return read_table(spark, data_dir, "documents", ("doc_id", "text", *extra_columns))


def get_default_tokenizer_path() -> str:
    """Return the path of the byte-level BPE tokenizer under ``$TOKENIZER_DIR``."""
    return f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"


def get_pseudonym_key(spark: SparkSession) -> str:
    """Return the pseudonymisation key from the Spark config. If unset, warn and fall back to the public demo key."""
    key = spark.conf.get(KEY_SETTING, None)
    if not key:
        logger.warning(
            "%s is not set, so anybody can undo these pseudonyms", KEY_SETTING
        )
    return key or DEMO_KEY


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose 4-word shingles have a Jaccard similarity of at least 0.85."""
    return jaccard_join(
        read_documents(spark, data_dir), shingle_words=4, threshold=0.85
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licences referenced or quoted in each document."""
    return license_report(read_documents(spark, data_dir))


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the PII in every document with pseudonyms."""
    return pseudonymise(
        read_documents(spark, data_dir), get_pseudonym_key(spark)
    ).select("doc_id", "text", "n_pii", "pii")


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Encode and decode every document, returning its token count and SHA-256 digests of the ids and decoded text."""
    documents = read_documents(spark, data_dir).select("doc_id", "text")
    return encode_and_decode(
        documents, tokenizer_path or get_default_tokenizer_path()
    ).select(
        "doc_id",
        (F.length("token_bytes") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_bytes", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of every embedding whose id is divisible by 50."""
    embeddings = read_table(spark, data_dir, "embeddings", ("vec_id", "embedding"))
    return nearest_neighbours(embeddings, is_query=F.col("vec_id") % 50 == 0, k=5)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a data mix of 1.5x the total word count, cycling source weights 3, 1, 2 with at most 2 epochs per source."""
    return build_mixing_plan(read_documents(spark, data_dir, "source"), **MIX_CONFIG)


def duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate embeddings (cosine similarity >= 0.98) within each label, keeping the first per group."""
    embeddings = read_table(
        spark, data_dir, "embeddings", ("vec_id", "embedding", "label")
    )
    return find_near_duplicate_vectors(embeddings, threshold=0.98, within="label")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document using dictionaries fitted on an 80% training split."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(True))
    documents = read_documents(spark, data_dir, "lang").withColumn("held_out", held_out)
    dictionaries = fit_language_dictionaries(documents.where("NOT held_out"))
    return identify_languages(
        documents.select("doc_id", "held_out", "text"), dictionaries
    ).drop("text")


def page_verdicts(
    spark: SparkSession, data_dir: str, labelled_urls: DataFrame
) -> DataFrame:
    """Allow or block pages by ``URL_RULES``, falling back to a model fitted on labelled URLs (``url``, ``blocked``)."""
    pages = read_table(spark, data_dir, "pages", ("page_id", "url"))
    classified = classify_urls(pages, fit_url_model(labelled_urls), URL_RULES)
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "block_probability"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a leave-one-out trigram language model."""
    return compute_backoff_scores(read_documents(spark, data_dir), order=3)
