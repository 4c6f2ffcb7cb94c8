"""Each operator over a whole table of the corpus: functions of (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcraft.llm import decontamination, harmonic_packing, languages, licenses, near_duplicates, packing, personal_data, repeated_passages, similar_vectors, token_files, toxicity, vector_codes
from tripcraft.llm.storage import new_path


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: finds of each kind, a checksum of the base kinds' places, and all places."""
    found = personal_data.find_personal_data(table(spark, data_dir, "documents"))
    spans = F.col("spans")

    def count(kind: str) -> Column:
        return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    base = F.filter(spans, lambda s: s["kind"].isin(*personal_data.BASE_KINDS))
    return found.select(
        "doc_id",
        *map(count, personal_data.BASE_KINDS),
        F.sha2(personal_data.written(base), 256).alias("base_sha256"),
        personal_data.written(spans).alias("spans"),
    )


def token_id_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents' token ids to bit-packed files; per document, what the files hold."""
    path = new_path(spark, "token-ids")
    token_files.write_token_files(table(spark, data_dir, "documents"), path)
    return token_files.read_documents(spark, path)


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences named in each document."""
    return licenses.find_licenses(table(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens; one row per piece."""
    return packing.pack_documents(table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity, learnt from two thirds of the labelled ones; the last third is held out."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    labels = table(spark, data_dir, "labels").where(~held_out)
    scores = toxicity.score_toxicity(table(spark, data_dir, "documents"), labels)
    return scores.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def text_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document (doc_id) and every web page (page_id); ``kept`` is false where none is known."""
    documents = languages.identify_languages(languages.document_texts(table(spark, data_dir, "documents")))
    pages = languages.identify_languages(languages.page_texts(table(spark, data_dir, "pages")))
    return documents.unionByName(pages, allowMissingColumns=True).withColumn("kept", F.col("language") != languages.UNKNOWN)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and how much of it."""
    return decontamination.find_leaks(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def similar_vectors_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector's number of near duplicates, and its group; the group's first vector is kept."""
    linked = similar_vectors.link_vectors(table(spark, data_dir, "embeddings"))
    return linked.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's group of near duplicates; the group's first document is kept."""
    groups = near_duplicates.near_duplicates(table(spark, data_dir, "documents"))
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without passages that stand earlier in the corpus: how much goes, and a checksum of the rest."""
    left = repeated_passages.remove_repeats(table(spark, data_dir, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def compressed_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable vector as four bytes, its error, the error of all with its label, and a checksum of the codebooks."""
    vectors = table(spark, data_dir, "embeddings")
    books = vector_codes.learn_codebooks(vectors)
    coded = vector_codes.with_label_errors(vector_codes.encode_vectors(vectors, books))
    return coded.select("vec_id", "code", "error", "label_error", F.lit(vector_codes.codebooks_sha256(books)).alias("codebooks_sha256"))


def sequences_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens by length class; one row per piece."""
    return harmonic_packing.pack_by_class(table(spark, data_dir, "documents"))
