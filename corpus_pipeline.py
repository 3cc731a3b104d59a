"""From raw documents to training tokens, in five stages.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the
``documents``, ``labels`` and ``benchmark`` tables, and processes the full output of the previous stage.
Every stage except the last preserves its input columns, regardless of their names. Texts are never
truncated. Null and duplicate ids are allowed, and rows are evaluated on their text. Empty input
produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from tillworks import filesystem
from tillworks.llm.decontamination import drop_contaminated
from tillworks.llm.piece_sampling import encode_pieces
from tillworks.llm.queries import SENTENCEPIECE_VOCABULARY, train_toxicity_model
from tillworks.llm.secret_scan import redact_secrets
from tillworks.llm.simhash import drop_near_duplicates
from tillworks.llm.tokenizer import resolve_vocabulary_path
from tillworks.session import get_session
from tillworks.sinks.files import write_parquet
from tillworks.sources.files import read_parquet_table
from tillworks.workspace import make_unique_dir_path


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of 0.5 or higher.

    Documents with no words are kept. If there are no labels, nothing is dropped.
    """
    return train_toxicity_model(spark, sf_dir).drop_toxic(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each SimHash group. Texts with no words form one group."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with benchmark passages."""
    return drop_contaminated(docs, read_parquet_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact every secret and update ``n_chars``. No rows are dropped, and null text stays null."""
    return redact_secrets(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's id and sampled SentencePiece ids. Null or empty text produces no tokens."""
    return encode_pieces(docs, resolve_vocabulary_path(SENTENCEPIECE_VOCABULARY))


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_contaminated),
    ("secret_scan", mask_secrets),
    ("sentencepiece_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the final stage's result.

    Each result is written as Parquet to ``<output>/<stage>`` and read back. Pass the ``output`` of an
    interrupted run to resume after its last completed stage. It defaults to a new shared directory.
    """
    output = output or make_unique_dir_path(spark, "corpus")
    docs = read_parquet_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_dir = f"{output}/{name}"
        if not filesystem.is_complete(spark, stage_dir):
            write_parquet(stage(spark, docs, sf_dir), stage_dir, overwrite=True)
            filesystem.mark_complete(spark, stage_dir)
        docs = spark.read.parquet(stage_dir)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "sf_dir", help="the folder of the documents, labels and benchmark tables"
    )
    parser.add_argument("output", help="a new folder, or that of a stopped run")
    run(get_session("corpus pipeline"), **vars(parser.parse_args()))
