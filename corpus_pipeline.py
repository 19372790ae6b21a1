"""From a document table to packed training windows, in four stages.

Every stage reads the documents that the stage before it kept and returns those it keeps,
with the same columns; only the quality rules change a text, by removing failed lines. The
last stage returns the packing plan. ``run`` writes each stage's
result as Parquet to the shared work folder and reads it back, so a lost executor repeats
part of one stage at most.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealmart.llm.language import UNDETERMINED, learn_profiles, with_language
from dealmart.llm.packing import pack_documents
from dealmart.llm.quality import shared_lines, with_quality
from dealmart.llm.shingles import similar_documents
from dealmart.session import new_work_dir

# Working columns get this prefix, so that they never meet a column of the documents.
NEW = "__stage_"

# Texts of a known language score above this, also short or noisy ones.
LEAST_SCORE = 0.3


def keep_known_languages(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    languages: Collection[str] | None = None,
    least_score: float = LEAST_SCORE,
) -> DataFrame:
    """Keep texts written in one of ``languages``, or in any language that the labels teach.

    A text whose letters fit no known language well scores below ``least_score`` and goes, for
    example one in another script. So do null texts and texts without a letter. Documents
    without any language label teach no profile; then every text with a letter stays.
    """
    profiles = learn_profiles(docs)
    if not profiles:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = with_language(docs, profiles, prefix=NEW)
    wanted = (F.col(f"{NEW}lang_pred") != UNDETERMINED) & (F.col(f"{NEW}score") >= least_score)
    if languages is not None:
        wanted &= F.col(f"{NEW}lang_pred").isin(*languages)
    return found.where(wanted).select(docs.columns)


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the line-first quality rules reject, and the failed lines of the others."""
    others = [c for c in docs.columns if c != "text"]
    kept = with_quality(docs, keep=others, prefix=NEW, boilerplate=shared_lines(docs)).where(f"{NEW}kept")
    return kept.withColumnRenamed(f"{NEW}clean_text", "text").select(docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each similarity group.

    Of repeated rows with one id, one stays. Rows without an id go.
    """
    first = similar_documents(docs).where("doc_id = component_id").select("doc_id").distinct()
    kept = docs.join(first, "doc_id", "left_semi")
    return kept.dropDuplicates(["doc_id"]).select(docs.columns)


def pack_windows(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every token of the remaining documents in a training window."""
    return pack_documents(docs)


STAGES = [
    ("language id", keep_known_languages),
    ("quality rules", keep_good_texts),
    ("n-gram jaccard join", keep_one_of_similar),
    ("packing", pack_windows),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    work = new_work_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{work}/{i}")
        docs = spark.read.parquet(f"{work}/{i}")
    return docs
