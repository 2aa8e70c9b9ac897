"""From raw documents to the token ids of a training corpus, in five stages.

Every stage reads what the one before it kept, as a written table, and all but
the last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paygl.llm import bpe, line_dedup, mixture, ngram_join, toxicity
from paygl.llm.shared import Workspace


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a machine trained on the labelled ones doesn't take for toxic."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    model = toxicity.train(*toxicity.training_sample(docs, labels))
    scored = toxicity.toxicity_scores(docs, model)
    return scored.where(F.col("toxicity") < toxicity.TOXIC_SCORE).drop("toxicity")


def without_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that an earlier one has; their sizes are counted anew."""
    return line_dedup.without_repeated_passages(docs).withColumn("n_chars", F.length("text").cast("long"))


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents whose five-word shingles are alike by 0.8 or more, the one with the smallest id; equal rows once."""
    groups = ngram_join.similar_documents(docs)
    others = groups.where("component_id <> doc_id").select("doc_id").distinct()
    return docs.join(others.hint("merge"), "doc_id", "left_anti").dropDuplicates(["doc_id", "text"]).select(docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or thinned towards more even sources, in random order."""
    return mixture.mixed(docs)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document's token ids in the vocabulary that TOKENIZER_DIR holds."""
    encoded = bpe.encode(docs.select("doc_id", "source", "text"), bpe.Vocabulary.load(bpe.tokenizer_file()))
    return encoded.select("doc_id", "source", F.size("token_ids").cast("long").alias("n_tokens"), "token_ids")


STAGES = [
    ("toxicity", without_toxic),
    ("line dedup", without_repeated_lines),
    ("n-gram Jaccard join", one_of_each_group),
    ("mixing sources to target weights", mixed_sources),
    ("BPE encoding and decoding", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents below sf_dir; each result but the last is a written table."""
    workspace = Workspace(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = workspace.write(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
