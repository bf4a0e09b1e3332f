"""Entry point for running the CLI with ``python -m orderlake`` or ``spark-submit``."""

import sys

from orderlake.cli import main

if __name__ == "__main__":
    sys.exit(main())
