"""CLI entry point for ``python -m roadpace`` and ``spark-submit``."""

from roadpace.cli import main

main()
