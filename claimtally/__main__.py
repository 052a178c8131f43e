"""CLI entry point for ``python -m claimtally`` and ``spark-submit``."""

from claimtally.cli import main

if __name__ == "__main__":
    main()
