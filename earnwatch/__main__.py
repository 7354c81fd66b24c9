"""CLI entry point for ``python -m earnwatch`` and ``spark-submit``."""

from earnwatch.cli import main

if __name__ == "__main__":
    main()
