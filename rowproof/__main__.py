"""CLI entry point for ``python -m rowproof`` and ``spark-submit``."""

import sys

from rowproof.cli import main

if __name__ == "__main__":
    sys.exit(main())
