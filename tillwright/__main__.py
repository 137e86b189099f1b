"""CLI entry point for ``python -m tillwright`` and ``spark-submit``."""

from tillwright.cli import main

if __name__ == "__main__":
    main()
