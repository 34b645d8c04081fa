"""Score the quality of whole documents with a byte-level network trained on labelled data."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, octet_length, xxhash64

from songmart.llm.byte_network import Network, fit
from songmart.llm.columns import text_or_empty
from songmart.llm.tasks import Batches, rebatch_by_bytes, map_batches, utf8_bytes
from songmart.operators.frames import union_by_name
from songmart.operators.ranking import first_per_group
from songmart.storage.scratch import Scratch

# Batches are sized so that training reads at most about this multiple of the sample's byte limit.
_READINGS_OF_LIMIT = 4


def train_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 6000,
    max_bytes: int = 32 * 2**20,
    steps: int = 400,
    seed: int = 0,
) -> Network:
    """Train a network on `docs(doc_id, text)` and `labels(doc_id, quality)`; 1 is good, 0 is poor.

    Training uses a stratified random sample of whole texts, capped at `max_rows` and `max_bytes`,
    with half of each limit per class. The odds are then adjusted to the class priors of all
    labelled documents. If either class is missing, every text is scored with the prior.

    Training runs all `steps` with a batch size of 24. If that would read more than four times
    `max_bytes`, the batch size is reduced, to a minimum of one text per class.

    Null text is treated as empty. Labels other than 0 and 1, including nulls, are ignored. If a
    document has several labels, the lowest is used.
    """
    valid_labels = labels.filter(col("quality").isin(0, 1))
    doc_labels = valid_labels.groupBy("doc_id").agg(F.min("quality").alias("quality"))
    with Scratch(docs.sparkSession) as scratch:
        doc_labels = scratch.keep(
            doc_labels.join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        )
        class_counts = dict(doc_labels.groupBy("quality").count().collect())
        sample = _sample_by_label(
            docs, doc_labels, max_rows // 2, max_bytes // 2, seed, scratch
        )
    poor_texts, good_texts = (
        utf8_bytes(sample.filter(pc.field("quality") == q)["text"]) for q in (0, 1)
    )
    network = Network.untrained(seed)
    if good_texts and poor_texts:
        network = fit(
            good_texts, poor_texts, steps, _READINGS_OF_LIMIT * max_bytes, seed
        )
    return network.with_odds_times(
        (class_counts.get(1, 0) + 1) / (class_counts.get(0, 0) + 1)
    )


def score_quality(docs: DataFrame, network: Network) -> DataFrame:
    """Return `doc_id` and `score`, the probability of good quality, for `docs(doc_id, text)`.

    The score depends only on the text, which is never truncated. Null text is treated as empty.
    Duplicate rows are preserved, and other columns are ignored. No shuffle is required.
    """

    def score_batches(batches: Batches) -> Batches:
        for batch in rebatch_by_bytes(batches):
            # Round because the last digits of a matrix product depend on the batch's other rows.
            scores = network.probabilities(utf8_bytes(batch["text"])).round(10)
            yield batch.select(["doc_id"]).append_column("score", pa.array(scores))

    schema = docs.select("doc_id").schema.add("score", "double")
    return map_batches(docs.select("doc_id", "text"), score_batches, schema)


def _sample_by_label(
    docs: DataFrame,
    labels: DataFrame,
    rows: int,
    size: int,
    seed: int,
    scratch: Scratch,
) -> pa.Table:
    """Sample up to `rows` texts and `size` bytes per `quality` class, in a deterministic order.

    Only the sampled ids are broadcast, so unsampled texts are never shuffled.
    """
    order = [xxhash64("doc_id", lit(seed)), col("doc_id")]
    sampled_labels = union_by_name(
        labels.filter(col("quality") == q).orderBy(*order).limit(rows) for q in (0, 1)
    )
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    candidates = texts.join(broadcast(sampled_labels), "doc_id").filter(
        octet_length("text") <= size
    )
    deduplicated = scratch.keep(first_per_group(candidates, ["doc_id"], ["text"]))

    sizes = deduplicated.select("doc_id", "quality", octet_length("text").alias("size"))
    cumulative_size = F.sum("size").over(Window.partitionBy("quality").orderBy(*order))
    within_limit = (
        sizes.coalesce(1)
        .withColumn("so_far", cumulative_size)
        .filter(col("so_far") <= size)
    )
    sample = deduplicated.join(broadcast(within_limit.select("doc_id")), "doc_id")
    return sample.toArrow().sort_by("doc_id")
