"""Run the corpus operators with production settings on a directory of Parquet tables.

The directory contains `documents(doc_id, text, lang, source)`, `labels(doc_id, quality)`,
`pages(page_id, url, html)` and `embeddings(vec_id, embedding)`. Each query returns a report on a
whole table, with checksums in place of long values.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_min,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    md5,
    octet_length,
    sha2,
    transform,
    unhex,
)

from songmart.llm import (
    html_extraction,
    language,
    mixing,
    neighbours,
    packing,
    quality_classifier,
    quality_rules,
    secret_scan,
    sharding,
    simhash,
)
from songmart.llm.columns import text_or_empty, word_count
from songmart.llm.secret_patterns import DETECTORS
from songmart.storage.scratch import Scratch

# Assigned to sources round-robin. Weights start equal and average 3, 1 and 2 over training.
SCHEDULES = ((2, 4), (2, 0), (2, 2))
MIX_VOLUME = 1.5
MAX_EPOCHS = 2

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1

SHARDS = 16
GOOD_SCORE_THRESHOLD = 0.7
QUERY_SAMPLE_INTERVAL = 100


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the file or directory `<name>.parquet` from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on the two thirds that are not `held_out`."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(1, of=3)
    model = language.learn_languages(docs.filter(~held_out))
    predictions = language.identify_languages(docs, model)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text counts, quality verdict and rejecting rule, if any."""
    docs = read_table(spark, data_dir, "documents")
    rules = quality_rules.QualityRules().learn(
        docs, read_table(spark, data_dir, "labels")
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return rules.verdicts(docs).select(
        "doc_id", *count_columns, "base_failed", "kept", "rejected_by"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, along with its character count."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    texts = html_extraction.extract_main_text(pages)
    return texts.withColumn("n_chars", length("text").cast("long"))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts of likely live secrets and copied examples.

    Each document is treated as a repository, and its source as the owner.
    """

    def format_spans(secrets: Column) -> Column:
        spans = transform(
            secrets, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(spans, ",")

    def count_secrets(field: str, value: str | bool) -> Column:
        return F.size(F.filter("secrets", lambda secret: secret[field] == value)).cast(
            "long"
        )

    findings = secret_scan.scan(read_table(spark, data_dir, "documents")).findings()
    return findings.select(
        "doc_id",
        *(
            count_secrets("kind", d.kind).alias(f"n_{d.kind}")
            for d in DETECTORS
            if d.base
        ),
        sha2(format_spans(F.filter("secrets", lambda s: s["base"])), 256).alias(
            "base_sha256"
        ),
        format_spans(col("secrets")).alias("spans"),
        count_secrets("live", True).alias("n_live"),
        count_secrets("live", False).alias("n_examples"),
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(
        read_table(spark, data_dir, "documents")
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def build_curriculum(docs: DataFrame, size: Column) -> mixing.Mix:
    """Build the training data mix for `docs` with production settings."""
    schedules = mixing.assign_schedules_round_robin(docs, SCHEDULES)
    return mixing.mix(docs, schedules, size, MIX_VOLUME, MAX_EPOCHS)


def mix_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and its first and last curriculum positions."""
    docs = read_table(spark, data_dir, "documents")
    sizes = Scratch(spark).keep(
        docs.select("doc_id", "source", word_count().alias("size"))
    )
    plan = build_curriculum(sizes, col("size")).plan()
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        "taken",
        "source",
        array_min("positions").alias("first_position"),
        array_max("positions").alias("last_position"),
    )


def pack_with_defaults(
    docs: DataFrame, phase: Column | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack `docs` with production settings, returning each piece with its `ids` and their checksum.

    The tokenizer is loaded from `tokenizer_dir`, which defaults to `$TOKENIZER_DIR`.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return packing.pack(docs, tokenizer_path, END_ID, phase=phase).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "phase",
        "ids",
    )


def packing_plan(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document piece in the 2,048-token training sequences."""
    docs = read_table(spark, data_dir, "documents")
    return pack_with_defaults(docs, tokenizer_dir=tokenizer_dir).drop("phase", "ids")


def shard_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot, co-locating identical texts and balancing by bytes."""
    text = text_or_empty()
    metadata = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (octet_length(text).cast("long") + 1).alias("size"),
        crc32(text).alias("text_crc32"),
        unhex(md5(text)).alias("content"),
    )
    materialized = Scratch(spark).keep(metadata)
    return sharding.assign_shards(
        materialized, col("content"), col("size"), SHARDS
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, training on the three quarters that are not `held_out`."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, of=4)
    labels = read_table(spark, data_dir, "labels").filter(~held_out)
    network = quality_classifier.train_classifier(docs, labels)
    return quality_classifier.score_quality(docs, network).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= GOOD_SCORE_THRESHOLD).cast("int").alias("predicted"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of each embedding whose id is divisible by 100.

    `index_recall` is the recall of the tuning queries, measured against brute-force search.
    """
    embeddings = read_table(spark, data_dir, "embeddings")
    index = neighbours.build_index(embeddings)
    ratio, recall = index.tune()
    results = index.search(
        embeddings.filter(col("vec_id") % QUERY_SAMPLE_INTERVAL == 0), ratio
    )
    return results.withColumn("index_recall", lit(recall)).orderBy("query_id", "rank")


def _in_fold(fold: int, of: int) -> Column:
    """Check whether the CRC32 of `doc_id` modulo `of` equals `fold`. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
