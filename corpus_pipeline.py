"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the input table directory. All
stages except the last preserve the input schema, so any columns besides `doc_id`, `text` and
`source` pass through regardless of their names. Empty input produces empty output.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, input_file_name, lit, regexp_extract

from songmart.cli import main
from songmart.llm import quality_rules, secret_scan, simhash
from songmart.llm.columns import word_count
from songmart.llm.queries import build_curriculum, pack_with_defaults, read_table
from songmart.storage.files import fingerprint_files
from songmart.storage.release import Release
from songmart.storage.scratch import resolve_output_folder


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that fail the quality rules, including null and empty texts.

    The rules are learned from the documents' `labels`. Duplicate rows are all kept or all dropped.
    """
    return (
        quality_rules.QualityRules()
        .learn(docs, read_table(spark, sf_dir, "labels"))
        .kept(docs)
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the row with the smallest ID in each group.

    Identical rows count as duplicates, as do all texts with no words, including nulls.
    """
    return simhash.remove_near_duplicates(docs, shingle_words=3, max_distance=2)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact all detected secrets. No rows are dropped, and null texts stay null."""
    return secret_scan.scan(docs).redacted()


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents according to the curriculum and return them in training order.

    Repeated documents keep their `doc_id`. A null source is treated as its own source, and texts
    with no words are excluded.
    """
    return build_curriculum(docs, word_count()).in_training_order()


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return training sequence segments with their token IDs, treating each row as a document.

    The mixing stage numbers its part files in training order. A sequence's `phase` is its file
    number, so reading in phase order follows the curriculum. Rows not from a part file get phase 0.
    """
    file_number = regexp_extract(input_file_name(), r"/part-(\d+)[^/]*$", 1)
    return pack_with_defaults(
        docs, phase=coalesce(file_number.try_cast("long"), lit(0))
    )


STAGES = [
    ("quality_rules", drop_low_quality),
    ("simhash_near_dedup", drop_near_copies),
    ("secret_scans", redact_secrets),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on `documents` and return the final output.

    Each stage's output is written as Parquet and read back by the next stage. The outputs form one
    release in `output_dir`, or are temporary if it is not set. Rerunning after an interruption
    resumes from the first incomplete stage, provided the input tables are unchanged.
    """
    version = fingerprint_files(
        spark, [f"{sf_dir}/{name}.parquet" for name in ("documents", "labels")]
    )
    release = Release.begin(spark, resolve_output_folder(spark, output_dir), version)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = release.write(name, partial(stage, spark, docs, sf_dir))
    release.publish()
    return docs


if __name__ == "__main__":
    main(topics={"Prepare training data": (run,)}, program="corpus_pipeline.py")
