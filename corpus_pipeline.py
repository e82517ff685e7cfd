"""From raw documents to a tokenized training mix, one stage at a time.

Every stage takes the session, the documents that its predecessor kept and the
folder of input tables, and returns a DataFrame. ``run`` writes each result as
Parquet into the cluster's shared folder and hands it to the next stage. All
stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocknet.llm.bpe import transcode
from stocknet.llm.language_id import UNDETERMINED, identify_language, train_profiles
from stocknet.llm.line_quality import quality_rules
from stocknet.llm.mixing import mix_sources
from stocknet.llm.queries import MIX_LEVELS, MIX_WEIGHTS, vocabulary_path
from stocknet.llm.simhash_dedup import drop_near_duplicates
from stocknet.llm.storage import stored

#: Cosine with the nearest language below which a text is in none of the corpus's languages.
MIN_LANGUAGE_SCORE = 0.2


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules, without the lines that recur on their host."""
    judged = quality_rules(docs).where("kept").withColumn("text", F.col("clean_text"))
    return judged.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in one of the corpus's languages, labelled with the language that their text shows.

    Where no document names a language, none can be learnt: all texts with letters stay, without a label.
    """
    profiles = train_profiles(docs)
    if not profiles.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = identify_language(docs, profiles)
    known = (F.col("lang_pred") != UNDETERMINED) & (F.col("lang_score") >= MIN_LANGUAGE_SCORE)
    return found.where(known).withColumn("lang", F.col("lang_pred")).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The weighted mix: a document that it repeats has that many rows."""
    mixed = mix_sources(docs, MIX_LEVELS, MIX_WEIGHTS)
    return mixed.withColumn("copies", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select(docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, checked by decoding them."""
    coded = transcode(docs.select("doc_id", "lang", "source", "text"), vocabulary_path())
    return coded.select("doc_id", "lang", "source", "n_tokens", "token_ids",
                        F.coalesce(F.col("decoded_text") == F.coalesce("text", F.lit("")), F.lit(False)).alias("restored"))


STAGES = [
    ("quality rules", keep_good_documents),
    ("language identification", keep_known_languages),
    ("near-duplicate removal", keep_one_of_each_group),
    ("source mixing", mix_to_weights),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
