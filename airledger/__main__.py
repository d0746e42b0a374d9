"""CLI entry point for ``python -m airledger`` and ``spark-submit``."""

import sys

from airledger.cli import main

if __name__ == "__main__":
    sys.exit(main())
