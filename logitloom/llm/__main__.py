"""CLI entry point for ``python -m logitloom.llm`` and ``spark-submit``."""

from logitloom.llm.cli import main

if __name__ == "__main__":
    main()
