"""CLI entry point for ``python -m skymart`` and spark-submit."""

from skymart.cli import main

if __name__ == "__main__":
    main()
