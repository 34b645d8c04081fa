"""Command-line entry point for the corpus reports: `python -m songmart.llm --help`."""

from songmart.cli import main
from songmart.llm import queries

TOPICS = {
    "Describe and judge documents": (
        queries.page_texts,
        queries.document_languages,
        queries.rule_verdicts,
        queries.quality_scores,
        queries.secret_findings,
    ),
    "Find what is alike": (queries.near_copies, queries.nearest_embeddings),
    "Lay out the training data": (
        queries.mix_plan,
        queries.packing_plan,
        queries.shard_plan,
    ),
}

if __name__ == "__main__":
    main(topics=TOPICS, program="python -m songmart.llm")
