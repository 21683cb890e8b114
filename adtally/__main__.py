"""CLI entry point. Run with ``python -m adtally`` or pass this file to spark-submit."""

import sys

from adtally.cli import main

if __name__ == "__main__":
    sys.exit(main())
