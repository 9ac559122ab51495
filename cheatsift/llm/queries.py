"""Predefined reports on a directory of corpus tables. Long outputs are returned as SHA-256 digests."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cheatsift.llm.corpus import (
    WHITESPACE_PATTERN,
    read_corpus_table,
    get_tokenizer_path,
)
from cheatsift.llm.jaccard_join import cluster_near_duplicates
from cheatsift.llm.line_dedup import deduplicate_lines
from cheatsift.llm.mixing import plan_mix, build_cyclic_weights
from cheatsift.llm.quality import fit_quality_model, assess_quality
from cheatsift.llm.sentence_pieces import SentencePieceModel, round_trip
from cheatsift.llm.substring_dedup import remove_repeated_passages
from cheatsift.llm.url_filter import filter_urls, is_junk_page, create_rule_table
from cheatsift.runtime import repartition_if_small

URL_RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]
SOURCE_WEIGHTS = [5.0, 2.0, 1.0]
PIECE_MODEL = "piece_bpe_32k.model"


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page URL by rule, falling back to the junk rate of similar pages."""
    pages = read_corpus_table(spark, data_dir, "pages")
    return filter_urls(pages, create_rule_table(spark, URL_RULES), is_junk_page("html"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report words sampled per document for a mix of 150% of the corpus, capped at two copies."""
    docs = read_corpus_table(spark, data_dir, "documents")
    plan = plan_mix(docs, build_cyclic_weights(docs, SOURCE_WEIGHTS))
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "rate", "copies"
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate cluster and match count (5-gram Jaccard >= 0.8)."""
    return cluster_near_duplicates(
        repartition_if_small(read_corpus_table(spark, data_dir, "documents"))
    )


def shared_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after deduplicating long lines shared by five or more documents."""
    deduped = deduplicate_lines(read_corpus_table(spark, data_dir, "documents"))
    return deduped.select(
        "doc_id", "n_lines", "n_dropped", _sha256("text", "kept_sha256")
    )


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SentencePiece token ids, including EOS, and their decoded text."""
    result = round_trip("text", SentencePieceModel(get_tokenizer_path(PIECE_MODEL)))
    docs = repartition_if_small(read_corpus_table(spark, data_dir, "documents"))
    return docs.select("doc_id", result.alias("both")).select(
        "doc_id",
        F.size("both.ids").cast("bigint").alias("n_tokens"),
        _sha256(
            F.array_join(F.col("both.ids").cast("array<string>"), " "), "ids_sha256"
        ),
        _sha256("both.decoded", "decoded_sha256"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's statistics and whether it passes the rules and isolation forest."""
    docs = repartition_if_small(read_corpus_table(spark, data_dir, "documents"))
    model = fit_quality_model(docs, read_corpus_table(spark, data_dir, "labels"))
    stat_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return assess_quality(docs, model).select(
        "doc_id", *stat_cols, "base_failed", "kept", "anomaly"
    )


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing previously seen 20-word windows."""
    deduped = remove_repeated_passages(read_corpus_table(spark, data_dir, "documents"))
    normalized_text = F.trim(
        F.regexp_replace("text", rf"{WHITESPACE_PATTERN}{{2,}}|[\x09-\x0D]", " ")
    )
    return deduped.select(
        "doc_id", "n_words", "n_removed", _sha256(normalized_text, "kept_sha256")
    )


def _sha256(text: Column | str, name: str) -> Column:
    return F.sha2(text, 256).alias(name)
