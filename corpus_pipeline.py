"""From raw documents to packed training sequences.

Each stage consumes the full output of the previous one. Results are checkpointed to shared storage,
so losing an executor only recomputes part of one stage. Every stage processes texts of any length
without truncation and returns an empty result for empty input. All stages except the last preserve
the input columns, including extra columns of any name.

    spark-submit corpus_pipeline.py TABLES OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from cupcast.llm import queries
from cupcast.llm.exact_dedup import drop_exact_duplicates
from cupcast.llm.simhash import drop_near_duplicates
from cupcast.llm.toxicity import ToxicityModel
from cupcast.scratch import ScratchTable
from cupcast.session import build_session


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents below their language's toxicity threshold, using a model fit on `labels`.

    Null or empty text is scored as having no words, and a null language uses the default threshold.
    Scores equal to the threshold are dropped. Duplicate rows are all kept or all dropped.
    """
    labels = queries.read_table(spark, sf_dir, "labels")
    model = ToxicityModel.fit(docs, labels)
    return model.drop_toxic(docs, model.calibrate(docs, labels))


def without_exact_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents by text, ignoring whitespace. Null text is treated as empty.

    Keeps exactly one row per text: the longest, with ties broken by lowest id (nulls last).
    """
    return drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by SimHash cluster. Null and empty texts form a single cluster.

    Keeps exactly one row per cluster: the one with the lowest id (nulls last).
    """
    return drop_near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.MAX_HAMMING_DISTANCE
    )


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times according to the source mixture.

    A null source is treated as a separate source, and null or empty text has no words. Duplicate
    rows all count towards their source and are sampled the same number of times.
    """
    return queries.plan_mix(docs).documents(queries.MIX_BUDGET)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row and return chunks of token ids with their packed sequence positions.

    Null or empty text yields only the EOS token, and text longer than one sequence is split. Rows
    with null or duplicate ids are packed normally. Chunks of equal length are ordered by id.
    """
    return queries.pack_with_checksums(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("exact_dedup", without_exact_copies),
    ("near_dedup", without_near_copies),
    ("mixing", mixed),
    ("packing", packed),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, storing at most two results at once."""
    docs = queries.read_table(spark, sf_dir)
    scratch_table = ScratchTable()
    for _, stage in STAGES:
        docs = scratch_table.store(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "tables", help="the folder of documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    args = parser.parse_args()
    run_pipeline(build_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
