"""Training corpus pipeline: filter, deduplicate, mix and tokenize raw documents.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables.
Every stage except the last preserves its input columns, including extra columns of any name.
Texts are never truncated, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cheatsift.llm.corpus import read_corpus_table, text_or_empty, get_tokenizer_path
from cheatsift.llm.jaccard_join import drop_near_duplicates
from cheatsift.llm.line_dedup import drop_shared_lines
from cheatsift.llm.mixing import mix_sources, build_cyclic_weights
from cheatsift.llm.quality import drop_low_quality
from cheatsift.llm.queries import PIECE_MODEL, SOURCE_WEIGHTS
from cheatsift.llm.sentence_pieces import SentencePieceModel, round_trip
from cheatsift.runtime import scratch_folder


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, empty, short, repetitive and anomalous texts, regardless of document id."""
    return drop_low_quality(docs, read_corpus_table(spark, sf_dir, "labels"))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep long lines shared by 5+ ids only under the highest id. Null-id rows are unchanged."""
    return drop_shared_lines(docs)


def jaccard_join(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row, with the lowest id, per near-duplicate cluster. Null-id rows are all kept."""
    return drop_near_duplicates(docs)


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row 0, 1 or 2 times to match its source's weight. Drop rows with no words."""
    return mix_sources(docs, build_cyclic_weights(docs, SOURCE_WEIGHTS))


def piece_encoding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode text as ``ids`` ending in EOS and flag lossless round trips. Treat null as empty."""
    round_trip_col = round_trip(
        "text", SentencePieceModel(get_tokenizer_path(PIECE_MODEL))
    )
    return docs.select("doc_id", "text", round_trip_col.alias("both")).select(
        "doc_id",
        "both.ids",
        F.size("both.ids").cast("bigint").alias("n_tokens"),
        (F.col("both.decoded") == text_or_empty("text")).alias("lossless"),
    )


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("jaccard_join", jaccard_join),
    ("source_mixing", source_mixing),
    ("piece_encoding", piece_encoding),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the final stage's output.

    Each stage writes Parquet to ``<out_dir>/<name>``, which must not exist, and the next stage reads
    it back. ``out_dir`` defaults to a new directory under ``spark.checkpoint.dir``.
    """
    out_dir = out_dir or scratch_folder(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result_df = stage(spark, docs, sf_dir)
        result_df.write.parquet(f"{out_dir}/{name}")
        docs = spark.read.schema(result_df.schema).parquet(f"{out_dir}/{name}")
    return docs
