"""CLI entry point for `python -m ledgerwatch` and `spark-submit`."""

from ledgerwatch.cli import main

if __name__ == "__main__":
    main()
