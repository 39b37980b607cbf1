"""CLI entry point for ``python -m cardiolake`` and ``spark-submit``."""

from cardiolake.cli.main import main

if __name__ == "__main__":
    main()
