"""CLI entry point for ``python -m buspulse`` and ``spark-submit buspulse/__main__.py``."""

from buspulse.cli import main

if __name__ == "__main__":
    main()
