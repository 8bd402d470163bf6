"""CLI entry point for ``python -m tritally`` and ``spark-submit``."""

from tritally.cli import main

if __name__ == "__main__":
    main()
