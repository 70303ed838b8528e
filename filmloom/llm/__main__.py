"""Corpus CLI entry point for ``python -m filmloom.llm`` and ``spark-submit``."""

from filmloom.llm.cli import main

if __name__ == "__main__":
    main()
