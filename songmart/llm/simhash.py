"""Group near-duplicate documents by their SimHash fingerprints (Charikar, 2002).

Fingerprints are deduplicated before the similarity search, so each distinct text is searched once
and pairs of exact duplicates are never enumerated.
"""

from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct, xxhash64
from xxhash import xxh64_intdigest

from songmart.llm.columns import unwrap_rows, wrap_rows
from songmart.llm.joins import salted_join
from songmart.llm.links import sparsify_edges
from songmart.llm.pigeonhole import FINGERPRINT_BITS, find_similar_pairs
from songmart.llm.tasks import Batches, rebatch_by_bytes, map_batches, utf8_bytes
from songmart.operators.graphs import connected_components
from songmart.operators.ranking import deduplicate_by_key
from songmart.storage.scratch import Scratch

HASH_SEED = 42

# Small enough that a batch's per-bit counts fit in uint16.
_SHINGLES_PER_BATCH = 50_000


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """Return the SimHash as a signed long: the bits set in over half of the shingles' XXH64 hashes.

    Only ASCII letters are lowercased, and repeated shingles count each time. A text shorter than
    `shingle_words` words is a single shingle; a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    num_shingles = len(words) - width + 1
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    for start in range(0, num_shingles, _SHINGLES_PER_BATCH):
        batch_words = words[start : start + _SHINGLES_PER_BATCH + width - 1]
        shingles = map(
            b" ".join, zip(*(batch_words[offset:] for offset in range(width)))
        )
        hashes = np.fromiter(
            map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, FINGERPRINT_BITS)
            .sum(0, dtype=np.uint16)
        )
    return int(np.packbits(2 * bit_counts > num_shingles).view(np.int64)[0])


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id` for each row of `docs(doc_id, text)`.

    Fingerprints within Hamming distance `max_distance` share an edge, and each connected component
    is identified by its smallest `doc_id`.

    Null and empty texts have fingerprint 0, which is matched like any other. Duplicate rows are
    preserved. `component_id` is null only if all ids in the component are. Other columns are ignored.
    """
    fingerprints, roots, representatives = _find_components(
        docs, shingle_words, max_distance
    )
    with_representative = salted_join(roots, representatives, "root", "fingerprint")
    component_ids = with_representative.select(
        "fingerprint", col("leader.doc_id").alias("component_id")
    )
    grouped = salted_join(fingerprints, component_ids, "fingerprint", "document")
    return grouped.select("document.doc_id", "fingerprint", "component_id")


def remove_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the row with the smallest `doc_id` in each `find_near_duplicate_groups` group.

    Exactly one row per group is returned, unchanged, even if ids are null or duplicated.
    """
    _, _, representatives = _find_components(docs, shingle_words, max_distance)
    keys_to_keep = representatives.select(col("leader").alias("document"))
    # With identical key types on both sides, the join can reuse the deduplication shuffle.
    rows = wrap_rows(
        docs, document=_document_key().cast(keys_to_keep.schema["document"].dataType)
    )
    return unwrap_rows(
        deduplicate_by_key(rows, ["document"]).join(keys_to_keep, "document")
    )


def _document_key() -> Column:
    """Build a key that identifies a document and sorts by id, nulls last."""
    doc_id = col("doc_id")
    return struct(
        doc_id.isNull().alias("unnamed"), doc_id, xxhash64("text").alias("content")
    )


def _find_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Map `document` to `fingerprint`, fingerprint to `root`, and root to its representative (`leader`)."""
    scratch = Scratch(docs.sparkSession)
    fingerprints = scratch.keep(_compute_fingerprints(docs, shingle_words))
    unique_fingerprints = scratch.keep(
        fingerprints.groupBy("fingerprint").agg(F.min("document").alias("first"))
    )
    edges = find_similar_pairs(
        unique_fingerprints.select(col("fingerprint").alias("a")), max_distance
    )
    components = connected_components(sparsify_edges(edges), scratch).withColumnRenamed(
        "node", "fingerprint"
    )
    with_root = unique_fingerprints.join(components, "fingerprint", "left")
    roots = scratch.keep(with_root.withColumn("root", coalesce("root", "fingerprint")))
    return (
        fingerprints,
        roots.drop("first"),
        roots.groupBy("root").agg(F.min("first").alias("leader")),
    )


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    def hash_texts(batches: Batches) -> Batches:
        for batch in rebatch_by_bytes(batches):
            values = [
                fingerprint(text, shingle_words) for text in utf8_bytes(batch["text"])
            ]
            yield batch.select(["document"]).append_column(
                "fingerprint", pa.array(values, "int64")
            )

    texts = docs.select(_document_key().alias("document"), "text")
    schema = texts.select("document").schema.add("fingerprint", "long")
    return map_batches(texts, hash_texts, schema)
