"""CLI entry point for ``python -m logitloom`` and ``spark-submit``."""

from logitloom.cli import main

if __name__ == "__main__":
    main()
