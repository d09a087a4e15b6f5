"""Build a training mixture from raw documents in five stages, persisting each stage's output.

Every stage takes the session, the previous stage's output and the data directory, and returns
documents with the same columns. Extra columns pass through unchanged regardless of their names,
and empty input produces empty output. Text is never truncated.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlens.llm.decontamination import drop_contaminated
from lendlens.llm.language_id import drop_unidentified, train_language_model
from lendlens.llm.line_dedup import drop_common_lines
from lendlens.llm.queries import mix_documents
from lendlens.llm.rows import unpack_rows
from lendlens.llm.simhash import drop_near_duplicates
from lendlens.session import build_session
from lendlens.sources.outputs import Outputs
from lendlens.sources.tables import read_table


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Train a language ID model on the labelled documents and drop the documents it rejects.

    Rows whose text is null or has no letters are dropped. A null ``lang`` only excludes a row from
    training. Duplicate rows are kept or dropped together.
    """
    return drop_unidentified(docs, train_language_model(docs))


def remove_common_lines(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate lines that occur in at least three documents, and update ``n_chars``.

    Each such line is kept only in the last document that contains it. No rows are dropped, even if
    their text becomes empty. Null text stays null, and rows that share an id count as one document.
    """
    cleaned_df = drop_common_lines(docs, min_documents=3, min_chars=20)
    return cleaned_df.withColumn("n_chars", F.length("text").cast("long"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each group.

    Null and blank texts form one group. Rows with a null id are kept without being compared.
    """
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop rows that contain a 10-word n-gram from a benchmark item, or a shorter item in full.

    Matching depends only on each row's text. Rows with null or empty text are kept.
    """
    return drop_contaminated(
        docs, read_table(spark, data_dir, "benchmark"), window_words=10
    )


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sample half the corpus by word count to match target source, language and topic weights.

    A null source or language is its own category. Duplicate rows are kept or dropped together.
    """
    return unpack_rows(mix_documents(docs).where("sampled"))


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_common_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("source_mixing", mix_sources),
]


def run_pipeline(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply ``STAGES`` to the ``documents`` table in ``sf_dir`` and return the training mixture.

    Each stage's output is written as Parquet under the stage name, in ``output_dir`` or by default
    in the cluster's shared directory, and is read back by the next stage.
    """
    outputs = Outputs(spark, output_dir)
    docs = read_table(spark, sf_dir, "documents", spread=True)
    for name, stage in STAGES:
        docs = outputs.publish(name, stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line and print the document count after each stage."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="folder that holds the tables documents and benchmark"
    )
    parser.add_argument(
        "output_dir", help="folder for the documents that each stage keeps"
    )
    args = parser.parse_args()
    spark = build_session()
    run_pipeline(spark, args.data_dir, args.output_dir)
    for name, _ in STAGES:
        print(name, read_table(spark, args.output_dir, name).count())


if __name__ == "__main__":
    main()
