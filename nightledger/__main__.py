"""CLI entry point for ``python -m nightledger`` and ``spark-submit``."""

import sys

from nightledger.cli import main

if __name__ == "__main__":
    sys.exit(main())
