"""CLI entry point for ``python -m martkit`` and ``spark-submit``."""

import sys

from martkit.cli import main

if __name__ == "__main__":
    sys.exit(main())
