"""CLI entry point for ``python -m chaintally`` and ``spark-submit``."""

from chaintally.cli import main

main()
