"""Reports over whole tables: each applies one operator and keeps its key columns.

Every function takes the session and the folder that holds ``<table>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stocknet.llm.bpe import transcode
from stocknet.llm.embedding_dedup import embedding_groups
from stocknet.llm.html_wrappers import extract_text
from stocknet.llm.language_id import identify_language, train_profiles
from stocknet.llm.line_dedup import drop_common_lines
from stocknet.llm.line_quality import quality_rules
from stocknet.llm.mixing import mix_sources
from stocknet.llm.simhash_dedup import simhash_groups
from stocknet.llm.toxicity import score_toxicity, train_toxicity
from stocknet.llm.warc import read_archives, write_archives
from stocknet.session import fresh_folder

#: Vocabulary file below the folder that TOKENIZER_DIR names.
VOCABULARY = "byte_bpe_50k.json"
#: Levels of the source mix: texts by length, then language, then source.
MIX_LEVELS = {
    "domain": "CASE WHEN length(text) < 1000 THEN 'brief' WHEN length(text) < 10000 THEN 'article' ELSE 'long' END",
    "lang": "lang",
    "source": "source",
}
#: Long texts count double; everything else is shared evenly.
MIX_WEIGHTS = {("long",): 2.0}


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def _fold(folds: int) -> Column:
    """A document's fold by its id; documents without an id are in none."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def vocabulary_path(folder: str | None = None) -> str:
    """The vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learnt from three of four folds; the rest is held out."""
    docs = _table(spark, root, "documents").select("doc_id", "text", "lang")
    profiles = train_profiles(docs.where(_fold(4) != 2))
    return (identify_language(docs.select("doc_id", "text"), profiles)
            .select("doc_id", F.coalesce(_fold(4) == 2, F.lit(False)).alias("held_out"), "lang_pred",
                    F.col("lang_score").alias("score")))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """The documents of a mix as large as the corpus, with their copies and levels."""
    docs = _table(spark, root, "documents").select("doc_id", "text", "lang", "source")
    return (mix_sources(docs, MIX_LEVELS, MIX_WEIGHTS)
            .select("doc_id", F.expr(MIX_LEVELS["domain"]).alias("domain"), "lang", "source", "copies"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash_groups(_table(spark, root, "documents").select("doc_id", "text"))


def token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Token count of every document and digests of its ids and of the text decoded from them."""
    return (transcode(_table(spark, root, "documents").select("doc_id", "text"), vocabulary_path())
            .select("doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"),
                    F.sha2(F.col("decoded_text").cast("binary"), 256).alias("decoded_sha256")))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Word statistics of every document and whether the quality rules keep it."""
    return (quality_rules(_table(spark, root, "documents").select("doc_id", "text", "source"))
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                    "kept", "n_recurring_words"))


def lines_deduplicated(spark: SparkSession, root: str) -> DataFrame:
    """How many lines of every document are common to many, and a digest of the text without them."""
    return (drop_common_lines(_table(spark, root, "documents").select("doc_id", "text"))
            .select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("clean_text").cast("binary"), 256).alias("kept_sha256")))


def embedding_links(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate links and group of every embedding."""
    return embedding_groups(_table(spark, root, "embeddings").select("vec_id", "embedding"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels of four of five folds; the rest is held out."""
    docs = _table(spark, root, "documents").select("doc_id", "text", "lang")
    model = train_toxicity(docs, _table(spark, root, "labels").where(_fold(5) != 0))
    return (score_toxicity(docs.select("doc_id", "text"), model)
            .select("doc_id", F.coalesce(_fold(5) == 0, F.lit(False)).alias("held_out"),
                    F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted")))


def page_articles(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page."""
    return (extract_text(_table(spark, root, "pages").select("page_id", "url", "html"))
            .select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars")))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every page after a round trip through web archives."""
    folder = fresh_folder(spark, "archives")
    write_archives(_table(spark, root, "pages").select("page_id", "url", "html"), folder)
    return read_archives(spark, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
