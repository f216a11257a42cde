"""Command-line entry point for the corpus queries: ``python -m stowage.llm COMMAND ROOT [options]``."""

from stowage.cli import main
from stowage.llm import queries

COMMANDS = {
    command.__name__: command
    for command in (
        queries.embedding_near_duplicates,
        queries.token_length_histogram,
        queries.page_main_text,
        queries.personal_data_report,
        queries.toxicity_scores,
        queries.shard_assignment,
        queries.source_mix,
        queries.simhash_groups,
        queries.benchmark_contamination,
        queries.document_languages,
    )
}

if __name__ == "__main__":
    main(commands=COMMANDS)
