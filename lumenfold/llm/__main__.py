"""CLI entry point: `python -m lumenfold.llm JOB --input DIR --output DIR [--set NAME=VALUE ...]`."""

from collections.abc import Sequence

from lumenfold.__main__ import run_command
from lumenfold.llm import queries

JOBS = (
    queries.document_languages,
    queries.url_verdicts,
    queries.deduplicated_lines,
    queries.repeated_substrings,
    queries.near_duplicate_documents,
    queries.embedding_duplicates,
    queries.benchmark_leaks,
    queries.language_model_scores,
    queries.packed_sequences,
    queries.token_file_digests,
    queries.piece_round_trips,
    queries.compressed_embeddings,
    queries.source_divergences,
)


def main(argv: Sequence[str] | None = None) -> None:
    run_command("lumenfold.llm", {job.__name__: job for job in JOBS}, argv)


if __name__ == "__main__":
    main()
