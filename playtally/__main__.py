"""CLI entry point for ``python -m playtally`` and ``spark-submit playtally/__main__.py``."""

from playtally.cli import main

main()
