"""Jobs over a folder of corpus tables: each applies one operator to a whole table.

Tables: documents (doc_id, text, lang, source), pages (page_id, url), benchmark (item_id,
text), labels (doc_id, toxic) and embeddings (vec_id, embedding, label).
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstack.llm import mixing, toxicity
from tripstack.llm.benchmark_leaks import find_leaks
from tripstack.llm.byte_repeats import remove_repeated_bytes
from tripstack.llm.fill_in_middle import fill_in_middle, restored
from tripstack.llm.fingerprints import fingerprint
from tripstack.llm.language_model import score_texts
from tripstack.llm.licenses import find_licenses
from tripstack.llm.repeated_passages import remove_repeats
from tripstack.llm.similarity_join import similar_groups
from tripstack.llm.tables import saved
from tripstack.llm.token_counts import count_tokens
from tripstack.llm.url_filter import judge_urls
from tripstack.llm.vector_codes import compress
from tripstack.operators.joins import small_side

URL_RULES = [
    ("org/", "allow"),
    ("example.org/es/", "block"),
    ("example.org/en/1", "block"),
    ("com/fr/", "allow"),
    ("com/de/", "block"),
]
LANGUAGE_SHARES = {"en": 0.5, "de": 0.2, "fr": 0.2, "es": 0.1}
TOPIC_SHARES = {"legal": 0.02, "contact": 0.08, "tabular": 0.1}
LARGEST_SOURCE = 0.2


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, fitting rule and verdict of every page."""
    return judge_urls(_table(spark, folder, "pages"), spark.createDataFrame(URL_RULES, "rule string, verdict string"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the group of near copies it belongs to."""
    return similar_groups(_table(spark, folder, "documents"))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Words and tokens of every document."""
    return count_tokens(_table(spark, folder, "documents"))


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that documents name or quote."""
    return find_licenses(_table(spark, folder, "documents"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's log probability, learned from six sevenths of them."""
    return score_texts(_table(spark, folder, "documents"), toxicity.id_remainder("doc_id", 7) == 2)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How often a training mix takes each document, to meet shares of source, language and topic."""
    return _drawn(_table(spark, folder, "documents")).select("doc_id", "source", "lang", "topic", "mix_weight", "mix_copies")


def _drawn(docs: DataFrame) -> DataFrame:
    """Every document as ``row``, beside what this module's shares go by and how often the mix takes it."""
    text = F.col("text")
    docs = docs.select(F.struct("*").alias("row"), "doc_id", "source", "lang", mixing.topic(text).alias("topic"), mixing.token_estimate(text).alias("tokens"))
    tokens = F.col("tokens")
    sources = mixing.capped_shares(docs, "source", tokens, LARGEST_SOURCE)
    return mixing.mix(docs, {"source": sources, "lang": LANGUAGE_SHARES, "topic": TOPIC_SHARES}, tokens)


def mixed(docs: DataFrame) -> DataFrame:
    """Documents with ``mix_weight`` and ``mix_copies`` under this module's shares.  Those of an earlier mix give way."""
    new = ["mix_weight", "mix_copies"]
    return _drawn(docs).select(*[F.col("row")[c].alias(c) for c in docs.columns if c not in new], *new)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's word count, the words removed as repeated passages, and a digest of what is left."""
    found = remove_repeats(_table(spark, folder, "documents"))
    return found.select("rest.doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint before and after an edit, and how alike they are."""
    return fingerprint(_table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item or a paraphrase of one."""
    return find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity, learned from the labels of four fifths of them."""
    docs = _table(spark, folder, "documents")
    weights = toxicity.fit(toxicity.with_labels(docs, _table(spark, folder, "labels")))
    score = F.col("score")
    held_out = toxicity.id_remainder("doc_id", 5) == 0
    return toxicity.score(docs, weights).select("row.doc_id", "score").select("doc_id", held_out.alias("held_out"), score, (score >= 0.5).cast("int").alias("predicted"))


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's short code and error, the error of all vectors with its label, and a digest of the codebooks."""
    coded, books = compress(_table(spark, folder, "embeddings"))
    coded = saved(coded.select("row.vec_id", "row.label", "code", "error"), "vector-codes")
    by_label = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return coded.join(small_side(by_label), F.col("label").eqNullSafe(F.col("of"))).select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def byte_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's size, the bytes removed because the corpus holds them earlier, and a digest of what is left."""
    found = remove_repeated_bytes(_table(spark, folder, "documents"))
    return found.select("rest.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def fill_in_middle_texts(spark: SparkSession, folder: str) -> DataFrame:
    """How every document is rearranged for fill-in-middle training, with digests of the new and the restored text."""
    made = fill_in_middle(_table(spark, folder, "documents"))
    back = restored(F.col("output"), F.col("form"))
    return made.select("rest.doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"), F.sha2(back, 256).alias("restored_sha256"))
