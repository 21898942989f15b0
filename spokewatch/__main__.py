"""CLI entry point for ``python -m spokewatch`` and ``spark-submit``."""

from spokewatch.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
