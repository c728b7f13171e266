"""The corpus operators applied to whole tables under a root folder.

Each function takes (spark, root), where ``root`` holds ``documents``,
``labels``, ``pages``, ``benchmark`` and ``embeddings`` as Parquet.
Conversations are passed as a table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from oeeforge.llm.collocations import mine_phrases
from oeeforge.llm.conversation_trie import build_trie, node_digests
from oeeforge.llm.decontamination import find_contamination
from oeeforge.llm.extraction import extract_text
from oeeforge.llm.language_id import identify, learn_languages, read_pieces
from oeeforge.llm.line_dedup import drop_repeats
from oeeforge.llm.mixing import mix_sources
from oeeforge.llm.near_dedup import near_duplicates
from oeeforge.llm.neighbours import nearest_neighbours
from oeeforge.llm.quality import learn_quality, quality_score
from oeeforge.llm.secret_scan import find_secrets, labelled_samples, learn_models
from oeeforge.llm.toxicity import learn_toxicity, toxicity_score
from oeeforge.llm.url_filter import judge_urls
from oeeforge.sources.tables import read_table

#: Rules on where pages may come from: host, path, verdict.
URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def _remainder(divisor: int) -> Column:
    """A fixed fold of the documents, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % divisor, F.lit(-1))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Documents without passages of 50 words or more that earlier text has,
    with the number of words and the places deleted."""
    return drop_repeats(read_table(spark, root, "documents").select("doc_id", "text"))


def near_duplicate_classes(spark: SparkSession, root: str) -> DataFrame:
    """The group of copies and near copies that each document belongs to."""
    return near_duplicates(read_table(spark, root, "documents"))


def secrets_in_documents(spark: SparkSession, root: str) -> DataFrame:
    """Credentials in each document: counts, a digest of the spans found by
    fixed rules, and all spans."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    found = find_secrets(docs, learn_models(labelled_samples(docs)))
    return found.select(
        "doc_id", "n_assign", "n_access", "n_hex", F.sha2("rule_spans", 256).alias("base_sha256"), "spans", "n_random"
    )


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of each document, learned from four fifths of the
    labels; the rest is held out."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    held_out = _remainder(5) == 0
    model = learn_quality(docs, read_table(spark, root, "labels").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page may be used, by its URL."""
    urls = read_table(spark, root, "pages").select(F.col("page_id").alias("row"), "url")
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return judge_urls(urls, rules).withColumnRenamed("row", "page_id")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of each document, learned from three quarters of the
    labelled ones; the rest is held out."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "lang")
    held_out = _remainder(4) == 2
    model = learn_languages(docs.where(~held_out), read_pieces())
    guessed = docs.select("doc_id", held_out.alias("held_out"), identify(F.col("text"), model).alias("guess"))
    return guessed.select("doc_id", "held_out", F.col("guess.lang").alias("lang_pred"), F.col("guess.score").alias("score"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of each page."""
    return extract_text(read_table(spark, root, "pages").select("page_id", "url", "html"))


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """Uses of each document in a training mixture of the corpus's size."""
    docs = read_table(spark, root, "documents").select("doc_id", "source", "text")
    return mix_sources(docs).drop("text")


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark text in each document."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    found = find_contamination(docs, read_table(spark, root, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated",
    )


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    return nearest_neighbours(read_table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of each document, learned from the toxic documents in
    four fifths of the labels and from unlabelled text; the rest is held
    out."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    held_out = _remainder(5) == 0
    model = learn_toxicity(docs.where(~held_out), read_table(spark, root, "labels").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def language_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return mine_phrases(read_table(spark, root, "documents"))


def conversation_prefixes(turns: DataFrame, everyone: DataFrame | None = None) -> DataFrame:
    """The beginnings that conversations share: one row for each node of
    their prefix trie, with a digest of the conversations that end there."""
    trie = build_trie(turns, everyone)
    nodes = trie.nodes.join(node_digests(trie.ends), ["conv_id", "depth"], "left")
    return nodes.withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)))
