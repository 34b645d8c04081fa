"""Distinguish live credentials from widely copied examples using corpus-wide ownership counts.

A value shared by many unrelated owners is treated as a documentation example. A value with a
single owner is likely live, no matter how many repositories contain it.
"""

from codecs import BOM_UTF32_BE
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    decode,
    encode,
    inline,
    lit,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
    substring,
    when,
    zip_with,
)

from songmart.llm.columns import let, text_or_empty, unwrap_rows, wrap_rows
from songmart.llm.joins import salted_join
from songmart.llm.secret_patterns import (
    DETECTORS,
    find_candidates,
    matches_any_detector,
)
from songmart.storage.scratch import Scratch

# Bytes per code point in UTF-32.
_WIDTH = 4


@dataclass(frozen=True)
class SecretScan:
    """Results of a secret scan.

    `ownership` has one row per candidate value: its `digest`, the number of `repositories` and
    `owners` that have it, and whether it is classified as `live`.
    """

    ownership: DataFrame
    _suspects: DataFrame
    _others: DataFrame

    def findings(self) -> DataFrame:
        """Return every row with a `secrets` array, sorted by start offset, then `DETECTORS` order.

        Each secret has a `kind` and the `start` and exclusive `end` of its match in code points.
        The credential itself begins at `value_start`, after any assignment prefix. `base` flags
        matches from a base detector and `live` flags likely live values. Kinds may overlap.
        """
        clean_rows = wrap_rows(self._others, secrets=array())
        return unwrap_rows(self._suspects.unionByName(clean_rows), "secrets")

    def redacted(self, mask: str = "[SECRET]") -> DataFrame:
        """Return every row with each credential span in its text replaced by `mask`.

        `n_chars`, if present, is recomputed for redacted rows. Rows without secrets are unchanged.
        """
        rows = self._suspects
        has_secrets = size("secrets") > 0
        masked_text = when(
            has_secrets, _mask_secrets(col("row.text"), col("secrets"), mask)
        )
        redacted_row = col("row").withField("text", col("masked"))
        row_schema = rows.schema["row"].dataType
        if "n_chars" in row_schema.names:
            length = F.length("masked").cast(row_schema["n_chars"].dataType)
            redacted_row = redacted_row.withField("n_chars", length)
        row = when(has_secrets, redacted_row).otherwise(col("row"))
        return self._others.union(
            unwrap_rows(rows.withColumn("masked", masked_text).withColumn("row", row))
        )


def scan(
    docs: DataFrame,
    repository_col: str = "doc_id",
    owner_col: str = "source",
    min_example_owners: int = 3,
    min_example_repositories: int = 5,
) -> SecretScan:
    """Scan the full `text` of `docs` for secrets, attributed by `repository_col` and `owner_col`.

    A value is classified as an example if it has at least `min_example_owners` owners and
    `min_example_repositories` repositories, and as live otherwise. Base detector matches are
    always reported; matches from other detectors are reported only if live.

    Only the few rows that match a detector are materialized and shuffled; the rest are re-read
    from `docs`. Owners and repositories are deduplicated before counting, so a very common value
    does not skew a single task.

    Null text has no secrets. A null owner or repository counts as a regular value. Duplicate rows
    get the same findings and do not affect ownership counts. Other columns pass through.
    """
    ownership_cols = {"repository": col(repository_col), "owner": col(owner_col)}
    has_match = matches_any_detector(text_or_empty())
    scanned = wrap_rows(
        docs.filter(has_match),
        candidates=find_candidates(text_or_empty()),
        **ownership_cols
    )
    scratch = Scratch(docs.sparkSession)
    matched_rows = scratch.keep(
        scanned.withColumn("row_id", monotonically_increasing_id())
    )

    candidates = matched_rows.select("row_id", *ownership_cols, inline("candidates"))
    is_example = (col("owners") >= min_example_owners) & (
        col("repositories") >= min_example_repositories
    )
    ownership = _count_ownership(candidates).withColumn("live", ~is_example)
    reported = scratch.keep(
        _select_reported_secrets(salted_join(candidates, ownership, "digest", "row_id"))
    )

    secrets = coalesce("secrets", array()).alias("secrets")
    flagged_rows = matched_rows.join(reported, "row_id", "left").select("row", secrets)
    return SecretScan(ownership, flagged_rows, docs.filter(~has_match))


def _count_ownership(candidates: DataFrame) -> DataFrame:
    occurrences = candidates.select("digest", "owner", "repository").distinct()
    by_owner = occurrences.groupBy("digest", "owner").count()
    return by_owner.groupBy("digest").agg(
        F.sum("count").alias("repositories"), count("*").alias("owners")
    )


def _select_reported_secrets(candidates: DataFrame) -> DataFrame:
    """Collect base detector matches and live matches into a sorted `secrets` array per `row_id`."""
    detector_index = col("detector")
    enriched = candidates.withColumns(
        {
            "kind": lit([detector.kind for detector in DETECTORS])[detector_index],
            "base": lit([detector.base for detector in DETECTORS])[detector_index],
        }
    )
    secret = struct("start", "detector", "value_start", "end", "kind", "base", "live")
    by_row = enriched.filter("base OR live").groupBy("row_id")
    return by_row.agg(sort_array(collect_list(secret)).alias("secrets"))


def _mask_secrets(text: Column, secrets: Column, mask: str) -> Column:
    """Replace each secret in `text` with `mask`. Overlapping secrets share one mask.

    With starts and ends sorted separately, the text to keep runs from end n to start n + 1. It is
    sliced from UTF-32, whose fixed width allows seeking to an offset without scanning the prefix.
    """

    def unmasked_segments(utf32: Column) -> Column:
        def decode_segment(start: Column, end: Column) -> Column:
            segment = substring(utf32, _WIDTH * start + 1, _WIDTH * (end - start))
            # Prepend a byte order mark so that decoding does not strip one that is part of the text.
            return when(
                start <= end, decode(concat(lit(BOM_UTF32_BE), segment), "UTF-32")
            )

        length = (F.length(utf32) / _WIDTH).cast("int")
        segment_starts = array_prepend(sort_array(secrets["end"]), 0)
        segment_ends = array_append(sort_array(secrets["value_start"]), length)
        return zip_with(segment_starts, segment_ends, decode_segment)

    return array_join(let(encode(text, "UTF-32"), unmasked_segments), mask)
