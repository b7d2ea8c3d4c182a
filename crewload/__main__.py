"""Entry point for ``python -m crewload`` and ``spark-submit``."""

from crewload.cli import main

main()
