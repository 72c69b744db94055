"""Convert raw documents to training tokens: filter by language, drop near duplicates, pseudonymise, mix and tokenize.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All stages but the last
return the same columns as ``documents``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auscult.llm.bpe import encode_and_decode
from auscult.llm.jaccard import drop_near_duplicates
from auscult.llm.languages import drop_unidentified, fit_language_dictionaries
from auscult.llm.mixing import mix_sources
from auscult.llm.pii import pseudonymise
from auscult.llm.queries import (
    MIX_CONFIG,
    get_default_tokenizer_path,
    get_pseudonym_key,
    read_documents,
)
from auscult.llm.tables import scratch_tables, stored


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit language dictionaries on the labelled documents and drop documents that match no language by a clear margin.

    Texts that are null or contain no letters are dropped. If no document has a language label, all are dropped.
    """
    return drop_unidentified(docs, fit_language_dictionaries(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id document of each near-duplicate cluster (Jaccard threshold 0.8 on 5-word shingles).

    Duplicate rows are also removed. Texts without words never match as near duplicates and are kept.
    """
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII in ``text`` with pseudonyms of equal length, preserving all rows and all other columns."""
    pseudonymised_df = pseudonymise(
        docs.select("text", F.struct("*").alias("row")), get_pseudonym_key(spark)
    )
    return pseudonymised_df.select(
        F.col("row").withField("text", F.col("text")).alias("row")
    ).select("row.*")


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source, including null, to its target. Repeated documents keep their id."""
    return mix_sources(docs, **MIX_CONFIG)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as little-endian 32-bit token ids and flag lossless round trips. Null text counts as empty."""
    return encode_and_decode(
        docs.select("doc_id", "lang", "source", "text"), get_default_tokenizer_path()
    ).select(
        "doc_id",
        "lang",
        "source",
        (F.length("token_bytes") / 4).cast("long").alias("n_tokens"),
        "token_bytes",
        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("lossless"),
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("pii", replace_personal_data),
    ("mixing", mix_to_weights),
    ("bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, writing each result to Parquet in the shared folder. Only the last is kept."""
    docs = read_documents(spark, sf_dir, "lang", "source")
    *intermediate_stages, final_stage = (stage for _, stage in STAGES)
    with scratch_tables(spark) as materialise:
        for stage in intermediate_stages:
            docs = materialise(stage(spark, docs, sf_dir))
        return stored(final_stage(spark, docs, sf_dir))
