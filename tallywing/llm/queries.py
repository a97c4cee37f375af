"""Jobs that run the corpus operators on a data directory with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywing.llm import (
    decontamination,
    katz,
    languages,
    neighbours,
    packing,
    simhash,
    token_files,
)
from tallywing.llm.html_text import extract_main_text
from tallywing.llm.license_templates import BASE_PHRASES, TEMPLATES
from tallywing.llm.licenses import scan_licenses
from tallywing.llm.tables import read_corpus_table
from tallywing.llm.tokens import token_count, vocabulary_path
from tallywing.sources.scratch import new_scratch_path

PACKING_VOCABULARY = "word_bpe_49k.json"
EXPORT_VOCABULARY = "byte_bpe_50k.json"
SECRET_VOCABULARY = "byte_bpe_50k.tiktoken"


def _is_held_out(fold_count: int) -> Column:
    """Flag one of `fold_count` folds as held out, based on the CRC32 of `doc_id`. Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % fold_count).eqNullSafe(1)


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the licenses it names or quotes, and locate matches of the three base phrases."""
    base_template_ids = [TEMPLATES.index(phrase) for phrase in BASE_PHRASES]

    def format_labels(matches_col: str) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(f"{matches_col}.label")), ",")

    return (
        scan_licenses(read_corpus_table(spark, data_dir, "documents"))
        .withColumn(
            "base",
            F.filter(
                "matches", lambda match: match["template"].isin(base_template_ids)
            ),
        )
        .select(
            "doc_id",
            "n_words",
            F.size("base").cast("long").alias("n_base"),
            F.array_min("base.start").alias("first_word"),
            F.array_max("base.start").alias("last_word"),
            format_labels("base").alias("base_labels"),
            format_labels("matches").alias("labels"),
            F.coalesce(F.array_max("matches.similarity"), F.lit(0.0)).alias("score"),
        )
    )


def packing_plan(
    documents: DataFrame, tokenizer_dir: str | None = None, with_ids: bool = False
) -> DataFrame:
    """Return each document chunk's sequence assignment and token id checksum, plus its `ids` if `with_ids` is set."""
    examples = packing.build_document_examples(
        documents, vocabulary_path(PACKING_VOCABULARY, tokenizer_dir)
    )
    extra_cols = ["ids"] if with_ids else []
    chunks = packing.split_oversized_examples(examples).select(
        "example_id",
        "example_tokens",
        "start",
        "length",
        "loss_tokens",
        F.crc32("ids").alias("ids_crc32"),
        *extra_cols,
    )
    assigned = packing.assign_to_sequences(chunks).withColumnsRenamed(
        {"example_id": "doc_id", "example_tokens": "doc_tokens"}
    )
    return assigned.select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        *extra_cols,
    )


def sequence_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into sequences of at most 4,096 tokens."""
    return packing_plan(read_corpus_table(spark, data_dir, "documents"), tokenizer_dir)


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    texts = read_corpus_table(spark, data_dir, "pages").select(
        "page_id", "url", extract_main_text("html").alias("text")
    )
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten approximate nearest neighbours of each embedding whose id is divisible by 100."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    results = neighbours.search_index(
        neighbours.build_index(embeddings),
        embeddings.filter(F.col("vec_id") % 100 == 0),
    )
    return results.withColumnRenamed("distance", "score")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's overlap with the benchmark and summarize the matched items."""
    documents, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.with_benchmark_hits(
        documents.select("doc_id", "text"), benchmark
    ).select(
        "doc_id",
        "hits.n_words",
        "hits.n_hit",
        F.size("hits.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("hits.items", ","), 256).alias("items_sha256"),
        decontamination.is_contaminated(F.col("hits")).alias("contaminated"),
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, holding out a third of them from training."""
    documents = read_corpus_table(spark, data_dir, "documents")
    prediction = languages.identify_language(
        spark, "text", languages.fit_languages(documents.filter(~_is_held_out(3)))
    )
    labelled = documents.select("doc_id", prediction.alias("found"))
    return labelled.select(
        "doc_id",
        _is_held_out(3).alias("held_out"),
        F.col("found.lang").alias("lang_pred"),
        "found.score",
    )


def katz_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a Katz bigram model trained on four fifths of the corpus."""
    model, scores = katz.fit_and_score(
        read_corpus_table(spark, data_dir, "documents"), ~_is_held_out(5)
    )
    return scores.select(
        "doc_id",
        _is_held_out(5).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.summary.train_tokens).cast("long").alias("train_tokens"),
        F.col("unigram_score").alias("base_score"),
        "score",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the smallest id in its near-duplicate group."""
    groups = simhash.near_duplicates(read_corpus_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def token_export(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Export documents to compressed token files, read them back, and return each document's offset and checksum."""
    output_dir = new_scratch_path(spark, "tokens")
    documents = read_corpus_table(spark, data_dir, "documents")
    token_files.write_token_files(
        documents, output_dir, vocabulary_path(EXPORT_VOCABULARY, tokenizer_dir)
    )
    return token_files.read_token_files(spark, output_dir).select(
        "doc_id",
        "start",
        token_count("ids").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )
