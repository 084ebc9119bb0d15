"""From raw documents to packed training sequences, in five stages.

Each stage takes what the one before kept and returns rows with the columns of
``documents``, whatever these are named; the last one returns the packed pieces.
Null and empty texts count as one text: the quality score decides, then one of
them stays.  Of repeated rows one stays.  An empty table gives no pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalframe.llm.exact_duplicates import exact_duplicate_groups
from signalframe.llm.near_duplicates import near_duplicate_groups
from signalframe.llm.packing import packed_documents
from signalframe.llm.passages import row_key, shared_passages, without_passages
from signalframe.llm.quality import ACCEPT, fit_on, held_out, with_quality
from signalframe.llm.scratch import TEXTS_AT_ONCE, batches_of, free_name, written


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose probability of good quality is under the accepted one.

    Only the keys of good documents are written, as a second copy of their texts would stay on disk beside the result.
    """
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(~held_out())
    scored = with_quality(docs.select(row_key().alias("row"), "text"), fit_on(docs, labels))
    with batches_of(spark, TEXTS_AT_ONCE):
        good = written(scored.where(F.col("score") >= ACCEPT).select("row").distinct(), "good_documents")
    key = free_name("row", docs.columns)
    rows = docs.withColumn(key, row_key())
    return rows.join(good.withColumnRenamed("row", key).hint("shuffle_hash"), key, "left_semi").select(*docs.columns)


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of texts that are equal apart from white space, keep one."""
    return _kept(docs, exact_duplicate_groups(docs))


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near duplicates, keep one."""
    return _kept(docs, near_duplicate_groups(docs))


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that another document keeps."""
    return without_passages(docs, shared_passages(docs))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' tokens into training sequences."""
    return packed_documents(docs, with_ids=True)


def _kept(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """The documents that verdicts keep, one each of equal rows.

    Few rows are dropped, so those are what is joined, as a hash table: whole texts need not be sorted.
    """
    verdicts = written(verdicts.select(F.col("doc_id").alias("of"), "text_hash", "kept"), "verdicts")
    rows = docs.select(F.struct("*").alias("document"), F.col("doc_id").cast("long").alias("id"), F.xxhash64("text").alias("hash"))
    key = F.col("id").eqNullSafe(F.col("of")) & (F.col("hash") == F.col("text_hash"))
    rest = rows.join(verdicts.where("not kept").select("of", "text_hash").distinct().hint("shuffle_hash"), key, "left_anti")
    repeated = written(verdicts.where("kept").groupBy("of", "text_hash").count().where("count > 1").drop("count"), "repeated_rows")
    if not repeated.isEmpty():
        rest = rest.join(repeated, key, "left_anti").unionByName(rest.join(repeated, key, "left_semi").dropDuplicates(["id", "hash"]))
    return rest.select("document.*")


STAGES = [
    ("quality classifier", good_quality),
    ("exact deduplication", without_copies),
    ("near-duplicate removal", without_near_copies),
    ("repeated passage removal", without_repeated_passages),
    ("sequence packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each on the written result of the one before."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return STAGES[-1][1](spark, docs, sf_dir)
