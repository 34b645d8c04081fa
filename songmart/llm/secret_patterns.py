"""Detect candidate credentials and their offsets in text using Spark expressions."""

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    concat,
    length,
    lit,
    regexp_extract_all,
    sequence,
    sha2,
    size,
    split,
    sqrt,
    struct,
    transform,
    unhex,
    when,
    zip_with,
)

from songmart.llm.columns import let, total


@dataclass(frozen=True)
class Detector:
    """A regex for one kind of secret, whose value (the final `group`) must reach `min_length`.

    Matches from `base` detectors are always reported; others depend on corpus-level checks. If
    `clues` are given, every match contains one of these substrings, so they are a cheap prefilter.
    """

    kind: str
    pattern: str
    clues: tuple[str, ...] = ()
    group: int = 0
    min_length: int = 1
    base: bool = False

    def matches_in(self, text: Column) -> Column:
        """Check whether the pattern matches anywhere in `text`."""
        matches = text.rlike(self.pattern)
        return (
            reduce(or_, map(text.contains, self.clues)) & matches
            if self.clues
            else matches
        )


# Publicly documented prefixes of service tokens.
_TOKEN_PREFIXES = tuple(
    "AIza gho_ ghp_ ghr_ ghs_ ghu_ github_pat_ glpat- rk_live_ sk- sk_live_ xoxb- xoxp-".split()
)

DETECTORS = (
    Detector(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        clues=(":", "="),
        group=2,
        min_length=8,
        base=True,
    ),
    Detector("access", "AKIA[A-Z0-9]{12,}", clues=("AKIA",), base=True),
    Detector("hex", "[0-9a-f]{32,}", base=True),
    Detector(
        "service",
        rf"(?<![\w-])(?:{'|'.join(_TOKEN_PREFIXES)})(?=[\w-]*\d)[\w-]{{20,}}",
        clues=("_", "-", "AIza"),
    ),
    Detector(
        "jwt", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{16,}", clues=(".eyJ",)
    ),
    Detector(
        "bearer", r"Bearer\x20+((?=[\w.~+/-]*\d)[\w.~+/-]{20,}=*)", ("Bearer",), group=1
    ),
    Detector("url", r"://[^\s:/@]+:([^\s/@\[]{6,})(?=@)", clues=("://",), group=1),
    # A long mixed-case alphanumeric string that is not part of a path or an address.
    Detector(
        "random",
        r"""(?<![^\s"'=:])(?=\p{Alnum}{24})(?=\p{Alnum}*[a-z])(?=\p{Alnum}*[a-z0-9][A-Z])"""
        r"(?=\p{Alnum}*\d\p{Alpha})\p{Alnum}++(?![/@_+-])",
    ),
)


def matches_any_detector(text: Column) -> Column:
    """Check whether any detector matches non-null `text`. If none does, it has no candidates."""
    return reduce(or_, (detector.matches_in(text) for detector in DETECTORS))


def find_candidates(text: Column) -> Column:
    """Return an array of all candidate secrets in non-null `text`.

    Each has `start`, `value_start` and `end` offsets in code points, the `detector` index, and the
    SHA-256 `digest` of its value, so plaintext credentials are never output. Each detector finds
    the leftmost non-overlapping matches; a match that is too short still consumes its text.
    """
    return concat(
        *(_find_detector_matches(index, text) for index in range(len(DETECTORS)))
    )


def _find_detector_matches(detector_index: int, text: Column) -> Column:
    """Find one detector's matches. Spark returns no offsets, so derive them from gap lengths."""
    detector = DETECTORS[detector_index]

    def build_candidate(match: Column, end: Column) -> Column:
        return struct(
            (end - length(match["match"])).alias("start"),
            lit(detector_index).alias("detector"),
            (end - length(match["value"])).alias("value_start"),
            end.alias("end"),
            unhex(sha2(match["value"], 256)).alias("digest"),
        )

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(split(text, detector.pattern), 1, size(matches))
        offset_deltas = zip_with(
            gaps, matches, lambda gap, match: length(gap) + length(match["match"])
        )
        spans = zip_with(matches, let(offset_deltas, _prefix_sums), build_candidate)
        return F.filter(
            spans, lambda s: s["end"] - s["value_start"] >= detector.min_length
        )

    matches_and_values = arrays_zip(
        regexp_extract_all(text, lit(detector.pattern), 0).alias("match"),
        regexp_extract_all(text, lit(detector.pattern), detector.group).alias("value"),
    )
    return when(
        detector.matches_in(text), let(matches_and_values, locate_matches)
    ).otherwise(array())


def _prefix_sums(numbers: Column) -> Column:
    """Compute prefix sums in blocks to avoid quadratic time on texts with many matches."""
    zero = lit(0)
    block_size = (sqrt(size(numbers)) + 1).cast("int")

    def prefix_sum_at(index: Column, block_sums: Column) -> Column:
        full_blocks = F.slice(block_sums, 1, (index / block_size).cast("int"))
        remainder = F.slice(
            numbers, index - index % block_size + 1, index % block_size + 1
        )
        return total(full_blocks, zero) + total(remainder, zero)

    block_starts = sequence(lit(1), size(numbers), block_size)
    block_totals = transform(
        block_starts, lambda start: total(F.slice(numbers, start, block_size), zero)
    )
    return let(
        block_totals,
        lambda sums: transform(numbers, lambda _, index: prefix_sum_at(index, sums)),
    )
