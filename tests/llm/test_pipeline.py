"""End-to-end tests that each corpus pipeline stage processes the previous stage's output."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from songmart.llm.queries import read_table
from songmart.llm.simhash import find_near_duplicate_groups
from songmart.storage.release import Release
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support.shops import get_file_mtimes, rows_of
from tests.support.stops import stopping_at

STAGE_NAMES = [name for name, _ in corpus_pipeline.STAGES]


def test_handles_injected_defects_and_preserves_clean_documents(large_scale, tmp_path):
    rng = random.Random(1)
    clean = [generate_text(rng, 400) for _ in range(60)]
    # The low-quality texts, duplicates and password are synthetic test data.
    low_quality = [text.replace(" ", " | ") for text in clean[:12]]
    text_with_secret = generate_text(rng, 100) + " password=made-up-1"
    texts = [
        *clean,
        text_with_secret,
        *low_quality,
        clean[0],
        clean[1].title(),
        *EDGE_CASE_TEXTS,
    ]
    docs = with_conflicting_columns(
        make_documents(large_scale, texts, sources=["a", "b", None])
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    label_rows = [(doc_id, int(doc_id <= 60)) for doc_id in range(70)]
    labels = table(large_scale, label_rows, "doc_id long, quality int")
    labels.write.parquet(f"{tmp_path}/labels.parquet")

    pieces = corpus_pipeline.run(
        large_scale, str(tmp_path), f"{tmp_path}/out"
    ).collect()
    stage_outputs = [
        Release.latest(large_scale, f"{tmp_path}/out").read(name)
        for name in STAGE_NAMES[:4]
    ]
    assert all(df.dtypes == docs.dtypes for df in stage_outputs)
    filtered, deduplicated, masked, mixed = map(rows_of, stage_outputs)
    assert filtered == rows_of(docs.filter("doc_id <= 60 OR doc_id IN (73, 74)"))
    assert deduplicated == filtered[:61] and masked[:60] == filtered[:60]
    assert masked[60][1] == text_with_secret.replace("made-up-1", "[SECRET]")
    assert set(mixed) < set(masked) and set(Counter(mixed).values()) == {1, 2}
    assert Counter(p.doc_id for p in pieces if p.start == 0) == Counter(
        row[0] for row in mixed
    )

    # The first source's weight increases during training, while the second's decreases.
    phases = [[p.phase for p in pieces if p.doc_id % 3 == source] for source in (0, 1)]
    assert sum(phases[0]) / len(phases[0]) > sum(phases[1]) / len(phases[1])


def test_interrupted_run_resumes_and_keeps_one_document_per_duplicate_group(
    spark, training_dir, tmp_path
):
    with stopping_at("secret_scans"):
        corpus_pipeline.run(spark, training_dir, str(tmp_path))
    mtimes_before = get_file_mtimes(tmp_path)
    pieces = corpus_pipeline.run(spark, training_dir, str(tmp_path))
    written_files = get_file_mtimes(tmp_path).items() - mtimes_before.items()
    assert {
        part for path, _ in written_files for part in path.parts if part in STAGE_NAMES
    } == set(STAGE_NAMES[2:])

    filtered, deduplicated = map(
        Release.latest(spark, str(tmp_path)).read, STAGE_NAMES[:2]
    )
    canonical_ids = (
        find_near_duplicate_groups(filtered).select("component_id").distinct()
    )
    assert rows_of(deduplicated.select("doc_id")) == rows_of(canonical_ids)
    assert (
        deduplicated.count()
        < filtered.count()
        < read_table(spark, training_dir, "documents").count()
    )
    assert not pieces.isEmpty()


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES, ids=STAGE_NAMES)
def test_stage_handles_edge_cases_and_empty_input(spark, sample_dir, name, stage):
    ids = [*range(len(EDGE_CASE_TEXTS) - 1), None] * 2
    edge_case_docs = make_documents(
        spark, EDGE_CASE_TEXTS * 2, ids, sources=[None], langs=[None]
    )
    expected = dict(zip(STAGE_NAMES, [{0}, {8}, {20}, set(range(15, 28)), {20}]))
    assert (
        len(
            stage(spark, with_conflicting_columns(edge_case_docs), sample_dir).collect()
        )
        in expected[name]
    )
    assert stage(spark, make_documents(spark, []), sample_dir).isEmpty()
