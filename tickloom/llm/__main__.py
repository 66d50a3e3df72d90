"""Apply a training-corpus operator to the tables in a data directory."""

from collections.abc import Sequence

from tickloom.cli import add_commands, create_parser, run_command
from tickloom.llm.decontamination import benchmark_contamination
from tickloom.llm.language import document_languages
from tickloom.llm.line_dedup import deduplicated_lines
from tickloom.llm.mixing import mixing_rates
from tickloom.llm.near_duplicates import near_duplicate_classes
from tickloom.llm.quality import quality_verdicts
from tickloom.llm.token_counts import token_totals
from tickloom.llm.training_order import training_shards
from tickloom.llm.url_filter import url_verdicts
from tickloom.llm.web_archive import archived_pages

COMMANDS = (
    archived_pages,
    url_verdicts,
    document_languages,
    quality_verdicts,
    deduplicated_lines,
    near_duplicate_classes,
    benchmark_contamination,
    mixing_rates,
    token_totals,
    training_shards,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser, subparsers = create_parser("python -m tickloom.llm", __doc__)
    add_commands(subparsers, COMMANDS)
    run_command(parser.parse_args(argv))


if __name__ == "__main__":
    main()
