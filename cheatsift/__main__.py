"""CLI entry point for ``python -m cheatsift`` and ``spark-submit``."""

from cheatsift.cli import main

if __name__ == "__main__":
    main()
