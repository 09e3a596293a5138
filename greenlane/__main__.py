"""CLI entry point for ``python -m greenlane`` and ``spark-submit``."""

from greenlane.cli import main

if __name__ == "__main__":
    main()
