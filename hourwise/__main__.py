"""CLI entry point for ``python -m hourwise`` and ``spark-submit``."""

from hourwise.cli import main

if __name__ == "__main__":
    main()
