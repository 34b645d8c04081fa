"""Test secret detection against a Python regex reference. All credentials here are fake."""

import hashlib
import random
import re

import pytest

from songmart.llm.queries import secret_findings
from songmart.llm.secret_scan import scan
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, with_conflicting_columns
from tests.support.plans import get_physical_plan
from tests.support.shops import rows_of

HEX = "0123456789abcdef" * 2
FAKE_ACCESS_KEY = "AKIAMADEUP123456"
ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def reference_spans(text: str) -> list[str]:
    detectors = [
        (
            "assign",
            re.finditer(ASSIGNMENT_PATTERN, text, re.IGNORECASE | re.ASCII),
            2,
            8,
        ),
        ("access", re.finditer("AKIA[A-Z0-9]+", text), 0, 16),
        ("hex", re.finditer("[0-9a-f]+", text), 0, 32),
    ]
    spans = sorted(
        (match.start(), priority, f"{kind}:{match.start()}:{match.end()}")
        for priority, (kind, matches, group, min_length) in enumerate(detectors)
        for match in matches
        if len(match[group]) >= min_length
    )
    return [span for _, _, span in spans]


def test_base_spans_match_regex_reference(spark, tmp_path):
    rng = random.Random(1)
    fragments = [
        HEX,
        HEX[1:],
        FAKE_ACCESS_KEY,
        FAKE_ACCESS_KEY[:-1],
        "token=",
        "Api_KEY",
        "ſecret:",
        "passwd",
        "short",
    ]
    fragments += [" ", " ", ":", " = ", '"', "'", "\n", "\U0001f3b5", "é"]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(400)),
        "token=secret: longenough",
        f"token={FAKE_ACCESS_KEY}",
        f"{HEX} \U0001f3b5 " * 20_000,
    ]
    make_documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    rows = sorted(secret_findings(spark, str(tmp_path)).collect())
    for text, row in zip(texts, rows, strict=True):
        expected = reference_spans(text or "")
        counts = [
            sum(span.startswith(k) for span in expected)
            for k in ("assign", "access", "hex")
        ]
        assert [row.n_assign, row.n_access, row.n_hex] == counts
        assert (
            row.base_sha256 == hashlib.sha256(",".join(expected).encode()).hexdigest()
        )
        assert re.findall(r"(?:assign|access|hex):\d+:\d+", row.spans) == expected


@pytest.mark.parametrize(
    "kind, before, value, after",
    [
        ("service", "use ", "ghp_" + "madeup0" * 5, "."),
        ("jwt", "with ", "eyJmade-up-0.eyJmade-up-0.made-up-signature", ""),
        ("bearer", "Bearer ", "made.up-0" * 3, " next"),
        ("url", "db://me:", "made-up", "@example.org"),
        ("random", "key '", "MadeUp0x" * 4, "'"),
    ],
)
def test_non_base_candidates_are_filtered_by_ownership(
    spark, kind, before, value, after
):
    single_source = before + value + after
    multi_source = before + value[:-1] + "q" + after
    sources = ["one"] * 6 + ["one", "two", None] * 2
    result = scan(
        make_documents(spark, [single_source] * 6 + [multi_source] * 6, sources=sources)
    )
    assert rows_of(result.ownership.drop("digest")) == [(6, 1, True), (6, 3, False)]
    for row in result.findings().collect():
        actual = [
            (secret.kind, row.text[secret.value_start : secret.end])
            for secret in row.secrets
        ]
        assert actual == ([(kind, value)] if row.text == single_source else [])


def test_widely_copied_base_secret_is_reported_as_not_live(large_scale):
    texts = [f"{FAKE_ACCESS_KEY} {number:032x}" for number in range(300)]
    result = scan(make_documents(large_scale, texts, sources=["a", "b", "c"]))
    assert rows_of(result.findings().select("secrets.live").distinct()) == [
        ([False, True],)
    ]


def test_duplicate_rows_do_not_inflate_ownership_counts(spark):
    result = scan(
        make_documents(spark, [HEX] * 9, ids=[7] * 9, sources=["a", "b", "c"])
    )
    assert rows_of(result.ownership.drop("digest")) == [(3, 3, True)]
    assert [len(row.secrets) for row in result.findings().collect()] == [1] * 9


def test_redaction_masks_only_secrets(spark, stored_plans):
    cases = {
        f"\U0001f3b5 token = '{HEX}' é\n{FAKE_ACCESS_KEY}": "\U0001f3b5 token = '[SECRET]' é\n[SECRET]",
        f"secret=x{HEX}-{HEX}x rest": "secret=[SECRET] rest",
        HEX: "[SECRET]",
        f"\ufeff{HEX}\ufeff\x00{HEX}\ufffe": "\ufeff[SECRET]\ufeff\x00[SECRET]\ufffe",
        f"{HEX} " * 5000: "[SECRET] " * 5000,
        "getElementsByTagNameInTheWholeDocument": "getElementsByTagNameInTheWholeDocument",
        **{text: text for text in EDGE_CASE_TEXTS},
    }
    docs, expected = (
        make_documents(spark, list(texts)) for texts in (cases, cases.values())
    )
    redacted = scan(with_conflicting_columns(docs)).redacted()
    assert rows_of(redacted) == rows_of(with_conflicting_columns(expected))
    assert not re.search(
        "Python|Arrow|Pandas", "".join(stored_plans) + get_physical_plan(redacted)
    )
    assert scan(redacted).ownership.isEmpty()


def test_empty_input_returns_no_findings(spark):
    result = scan(make_documents(spark, []))
    assert result.findings().isEmpty() and result.redacted().isEmpty()
