"""CLI entry point: run ``python -m tallybook <command> ...`` or pass this file to ``spark-submit``."""

from tallybook.cli import main

if __name__ == "__main__":
    main()
