"""CLI entry point for corpus jobs: `python -m ledgerwatch.llm JOB ...`."""

from ledgerwatch.cli import main
from ledgerwatch.llm.jobs import JOBS

OPTIONS = {
    "count_links": {"action": "store_true", "help": "also count each document's links"},
    "index_dir": {"help": "folder of a hash index to check against and add to"},
    "ranks": {"help": "file of BPE ranks; by default the one in $TOKENIZER_DIR"},
}

if __name__ == "__main__":
    main(jobs=JOBS, more_options=OPTIONS)
