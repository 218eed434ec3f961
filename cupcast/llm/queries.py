"""Each operator on a whole table, as a function of (spark, data_dir) that returns its report.

Texts, ids and spans are reduced to checksums here, so that two runs can be compared row by row.
Files go to scratch storage. Where a result can be stated exactly, `sql/` states it for DuckDB.
"""

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cupcast.llm.bm25 import Bm25Index
from cupcast.llm.exact_dedup import find_exact_duplicates
from cupcast.llm.language_id import LanguageModel
from cupcast.llm.mixing import SourceMixture, round_robin_weights
from cupcast.llm.packing import pack_documents
from cupcast.llm.page_archive import write_page_archive, read_page_archive
from cupcast.llm.pii import BASE_PII_KINDS, detect_pii
from cupcast.llm.simhash import find_near_duplicates
from cupcast.llm.token_files import read_token_files, write_token_files
from cupcast.llm.toxicity import (
    DEFAULT_THRESHOLD,
    ToxicityModel,
    tune_language_thresholds,
    apply_thresholds,
)
from cupcast.scratch import materialize, new_scratch_path

SOURCE_WEIGHTS = (5, 2, 1)
MIX_BUDGET = 1.5
MAX_EPOCHS = 2

STORAGE_TOKENIZER = "byte_bpe_50k.json"
PACKING_TOKENIZER = "word_bpe_49k.json"
EOS_TOKEN_ID = 2
SEQUENCE_LENGTH = 4096

SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 3

QUERY_STRIDE = 20
HITS_PER_QUERY = 10


def get_equivalent_sql(query: str) -> str:
    """SQL that gives the rows of `query` from views named like the tables."""
    return (
        files(__package__).joinpath("sql", f"{query}.sql").read_text(encoding="utf-8")
    )


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out(folds: int, fold: int) -> Column:
    """Whether a document is in the `fold` that a model doesn't see. One without an id is not."""
    remainder = F.crc32(F.col("doc_id").cast("string")) % folds
    return remainder.eqNullSafe(fold).alias("held_out")


def plan_mix(docs: DataFrame) -> SourceMixture:
    return SourceMixture(
        docs, round_robin_weights(*SOURCE_WEIGHTS), [MIX_BUDGET], MAX_EPOCHS
    )


def pack_with_checksums(docs: DataFrame) -> DataFrame:
    """The pieces of `pack_documents`, with a checksum of their ids."""
    pieces = pack_documents(docs, PACKING_TOKENIZER, EOS_TOKEN_ID, SEQUENCE_LENGTH)
    return pieces.selectExpr(
        *("doc_id", "start", "length", "crc32(ids) AS ids_crc32", "doc_tokens"),
        *("sequence_id", "offset", "ids"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words taken of each document when the sources share 150% of the corpus by weight."""
    return plan_mix(read_table(spark, data_dir)).report(MIX_BUDGET)


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as Huffman-coded token files, and list each document as it is read back."""
    folder = new_scratch_path(spark, "tokens")
    write_token_files(
        read_table(spark, data_dir), folder, STORAGE_TOKENIZER, EOS_TOKEN_ID
    )
    stored = read_token_files(spark, folder)
    return stored.selectExpr("doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document and of its spans, learned from two thirds of the corpus."""
    docs = read_table(spark, data_dir)
    unseen = held_out(3, 1)
    found = LanguageModel.fit(docs.where(~unseen)).identify(docs)
    return found.select("doc_id", unseen, "lang_pred", "score", "spans")


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return pack_with_checksums(read_table(spark, data_dir)).drop("ids")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's toxicity, learned from three quarters of the labels.

    `predicted` applies the default threshold, and `rejected` that of the document's language.
    """
    docs = read_table(spark, data_dir)
    unseen = held_out(4, 2)
    labels = read_table(spark, data_dir, "labels").where(~unseen)
    score = ToxicityModel.fit(docs, labels).score("text")
    scores = materialize(docs.select("doc_id", "lang", score.alias("score")))
    predicted = (F.col("score") >= DEFAULT_THRESHOLD).cast("int").alias("predicted")
    judged = apply_thresholds(scores, tune_language_thresholds(scores, labels))
    return judged.select("doc_id", unseen, "score", predicted, "threshold", "rejected")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, the one that stays among those with the same text."""
    return find_exact_duplicates(read_table(spark, data_dir))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's SimHash and the group of near copies that it belongs to."""
    found = find_near_duplicates(
        read_table(spark, data_dir), SHINGLE_WORDS, MAX_HAMMING_DISTANCE
    )
    digits = "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint"
    return found.selectExpr("doc_id", digits, "component_id")


def page_archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages as a WARC archive with revisits, and list each record as it is read back."""
    folder = new_scratch_path(spark, "archive")
    write_page_archive(
        read_table(spark, data_dir, "pages"), folder, min_revisit_bytes=0
    )
    return read_page_archive(spark, folder)


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best documents by BM25 for the whole text of every twentieth, itself included."""
    docs = read_table(spark, data_dir)
    asking = docs.where(F.col("doc_id") % QUERY_STRIDE == 0)
    return Bm25Index(docs).search(
        asking.selectExpr("doc_id AS query_id", "text"), HITS_PER_QUERY
    )


def pii_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the counts and a checksum of the base spans, and all spans as text."""
    found = detect_pii(read_table(spark, data_dir))
    base = F.filter("spans", lambda span: span["base"])

    def count(kind: str) -> Column:
        return F.size(F.filter(base, lambda span: span["kind"] == kind)).cast("long")

    def listed(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(entries, ",")

    return found.select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in BASE_PII_KINDS),
        F.sha2(listed(base), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )
