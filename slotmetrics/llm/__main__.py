"""Command-line interface: ``python -m slotmetrics.llm <job> <data folder> [options]``."""

import argparse
from collections.abc import Sequence
from datetime import datetime

from slotmetrics.cli import discover_jobs, run_command, add_subcommands
from slotmetrics.llm import queries

# argparse settings for each keyword-only job parameter.
_OPTIONS = {
    "anchor_every": {
        "type": int,
        "help": "rows whose id is a multiple of this are anchors",
    },
    "budget": {"type": int, "help": "the most tokens in a window"},
    "captured_at": {
        "type": datetime.fromisoformat,
        "help": "when the pages were fetched, in UTC",
    },
    "file_bytes": {
        "type": int,
        "help": "the most bytes of records in a WARC file, before compression",
    },
    "location": {"help": "a new folder for the archive and its WARC files"},
    "seekable": {
        "action": "store_true",
        "help": "compress each WARC record on its own",
    },
    "tokenizer": {"help": "the ranks file of a public tokenizer"},
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job over the corpus tables in a data directory."""
    parser = argparse.ArgumentParser(
        "slotmetrics.llm", description="Preparing training text on Spark."
    )
    run_command(
        add_subcommands(parser, discover_jobs(queries), _OPTIONS).parse_args(argv)
    )


if __name__ == "__main__":
    main()
