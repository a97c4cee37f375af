"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage reads the previous stage's output, and all but the last preserve the input schema.
Outputs are checkpointed as Parquet under `spark.checkpoint.dir`, so losing an executor never reruns an earlier stage.
"""

from pyspark.sql import DataFrame, SparkSession

from tallywing.llm.decontamination import drop_contaminated
from tallywing.llm.languages import fit_languages, filter_by_language
from tallywing.llm.queries import SECRET_VOCABULARY, packing_plan
from tallywing.llm.secrets import redact_secrets
from tallywing.llm.simhash import drop_near_duplicates
from tallywing.llm.tables import read_corpus_table
from tallywing.llm.tokens import vocabulary_path
from tallywing.sources.scratch import materialize


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language classifier on the labelled documents and keep documents written mostly in one known language.

    Documents whose text is null or has no letters are dropped. If no document is labelled, the result is empty.
    """
    return filter_by_language(docs, fit_languages(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate near-identical documents, keeping a single row with the smallest id per group."""
    return drop_near_duplicates(docs, shingle=4, radius=4)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with the benchmark table in `sf_dir`."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a redaction marker and update `n_chars` for modified text. No documents are dropped."""
    return redact_secrets(
        docs, vocabulary_path(SECRET_VOCABULARY), length_column="n_chars"
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all tokens into sequences of at most 4,096 and return each document chunk with its token `ids`."""
    return packing_plan(docs, with_ids=True)


STAGES = [
    ("language_id", identify_languages),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", decontaminate),
    ("secret_scan", remove_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`. Empty input produces an empty result."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
