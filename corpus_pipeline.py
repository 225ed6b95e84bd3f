"""Prepares a document table for training: clean, deduplicate, decontaminate, tokenise.

``STAGES`` lists the steps in order.  Each takes ``(spark, docs, base)`` and returns the
documents it keeps, with the columns it was given; the last returns token ids instead.
``base`` is the folder of the stored tables, from which a step reads what it needs besides
the documents.  ``run`` applies all of them, storing the documents after each step.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickforge.llm.decontamination import find_contamination
from tickforge.llm.line_quality import clean_lines
from tickforge.llm.near_duplicates import near_duplicates
from tickforge.llm.repeated_text import remove_repeated
from tickforge.llm.sentence_pieces import encode_texts, read_model
from tickforge.session import new_work_dir, stored
from tickforge.sources.tables import read_table


#: A passage of over 50 words that repeats across documents has at least so many bytes.
PASSAGE_BYTES = 240


def _neutral(docs: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """The documents under column names that no operator uses for its results, and these names."""
    names = {c: f"_document_{i}" for i, c in enumerate(docs.columns)}
    return docs.toDF(*names.values()), names


def _named(done: DataFrame, names: dict[str, str], text: Column | None = None) -> DataFrame:
    """The documents under their own names again, with a new text and its length if given."""
    new = {} if text is None else {"text": text, "n_chars": F.length(text).cast("long")}
    return done.select(*(new.get(c, F.col(n)) for c, n in names.items())).toDF(*names)


def apply_quality_rules(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents that the line rules reject, and failing lines from the others.

    A null, empty or blank text is rejected.
    """
    plain, names = _neutral(docs)
    kept = clean_lines(plain, names["text"]).where("line_quality.kept")
    return _named(kept, names, F.col("line_quality.text"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep one document of each class: one with the least id, or any if none has an id.

    A text without words is in no class and stays.  Ids may be missing or shared.
    """
    plain, names = _neutral(docs)
    # rows get a key of their own, stored to stay the same in every use
    keyed = stored(plain.withColumn("_row", F.monotonically_increasing_id()), "numbered-documents")
    own_id = F.col(names["doc_id"])
    classes = near_duplicates(keyed.select(F.col("_row").alias("doc_id"), F.col(names["text"]).alias("text"))).select(
        F.col("doc_id").alias("_row"), "component_id")
    order = F.struct(own_id.isNull().alias("unnamed"), own_id, "_row")
    kept = classes.join(keyed.select("_row", names["doc_id"]), "_row").groupBy("component_id").agg(
        F.min(order).alias("first")).select("first._row")
    copies = keyed.select("_row").join(kept, "_row", "left_anti")
    return _named(keyed.join(copies, "_row", "left_anti"), names)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, base: str, length: int = PASSAGE_BYTES) -> DataFrame:
    """Remove passages of ``length`` bytes or more that occur more than once.

    A document may end up with an empty text, as a null one does.
    """
    plain, names = _neutral(docs)
    others = tuple(n for c, n in names.items() if c != "text")
    done = remove_repeated(plain, names["text"], others, whole_characters=True, length=length)
    return _named(done, names, F.col("kept").cast("string"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark; null and empty texts stay."""
    plain, names = _neutral(docs)
    found = find_contamination(plain, read_table(spark, base, "benchmark"), names["text"], tuple(names.values()))
    return _named(found.where(~F.col("contaminated")), names)


def encode_documents(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Token ids of every document; a null or empty text has just the end id."""
    done = encode_texts(docs, read_model(), spans=False)
    return done.select("doc_id", F.size("ids").alias("n_tokens"), "ids")


STAGES = [
    ("quality rules", apply_quality_rules),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("suffix-array dedup", cut_repeated_passages),
    ("benchmark decontamination", drop_contaminated),
    ("SentencePiece encoding", encode_documents),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to the stored documents and return the result of the last."""
    docs = read_table(spark, base, "documents")
    path = new_work_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, base).write.parquet(f"{path}/{i}")
        docs = spark.read.parquet(f"{path}/{i}")
    return docs
