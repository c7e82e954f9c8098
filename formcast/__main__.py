"""CLI entry point for ``python -m formcast`` and ``spark-submit``."""

from formcast.cli import main

if __name__ == "__main__":
    main()
