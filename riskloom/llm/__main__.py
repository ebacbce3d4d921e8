"""CLI entry point that registers the text jobs alongside the standard jobs."""

import sys

from riskloom.cli import main
from riskloom.jobs import job
from riskloom.llm import queries

TEXT_JOBS = (
    queries.training_conversations,
    queries.page_texts,
    queries.language_model_scores,
    queries.toxicity_scores,
    queries.packed_documents,
    queries.exact_duplicate_groups,
    queries.document_languages,
    queries.near_duplicate_groups,
    queries.benchmark_contamination,
    queries.pseudonymized_documents,
)

if __name__ == "__main__":
    for text_job in TEXT_JOBS:
        job(text_job)
    sys.exit(main())
